"""Tests that topic modelling recovers known topics from synthetic forum data."""

import random
from itertools import combinations

from tests.support import (
    STUB_SENTIMENT_MODEL,
    assert_same_rows,
    make_comment,
    create_comments_df,
    list_scratch_tables,
    write_tables,
)
from threadlens.cluster import create_local_df
from threadlens.operators.comments import prepare_comments
from threadlens.operators.scoring import score
from threadlens.operators.threads import thread_totals
from threadlens.operators.topics import topic_sentiment
from threadlens.queries.text import thread_topic_sentiment

# Each topic's words, keyed by the word that determines the sentiment of its comments.
TOPIC_WORDS = {
    "good": ["school", "teacher", "pupil", "exam"],
    "bad": ["tax", "budget", "debt", "tariff"],
    "okay": ["road", "bridge", "rail", "harbour"],
}
COMMON_WORDS = "the a of and people think really".split()


def test_recovers_known_topics_and_their_sentiment(spark, empty_folder):
    rng = random.Random(2)
    comments = [
        make_comment("spam", "people " * 5_000 + "tax debt bad", link_id="t3_bad0"),
        make_comment("wordless", "?!", link_id="t3_quiet"),
        make_comment("homeless", "tax", link_id=None),
    ]
    for sentiment, words in TOPIC_WORDS.items():
        for i in range(300):
            body = " ".join(
                [*rng.choices(COMMON_WORDS, k=6), *rng.sample(words, 2), sentiment]
            )
            comments.append(
                make_comment(f"{sentiment}{i}", body, link_id=f"t3_{sentiment}{i % 20}")
            )
    titles = [
        (f"{sentiment}{n}", f"On {TOPIC_WORDS[sentiment][0]}")
        for sentiment in TOPIC_WORDS
        for n in range(20)
    ]

    prepared_df = prepare_comments(create_comments_df(spark, comments))
    threads_df = thread_totals(score(prepared_df, STUB_SENTIMENT_MODEL))
    submissions_df = create_local_df(spark, titles, "id string, title string")
    report_df = topic_sentiment(prepared_df, threads_df, submissions_df, n_leading=5)

    topics_by_terms = {
        frozenset(row.leading_terms): row
        for row in report_df.filter("subject = 'dem'").collect()
    }
    for sentiment, words in TOPIC_WORDS.items():
        topic = topics_by_terms[frozenset([sentiment, *words])]
        assert (topic.n_threads, topic.busiest_title) == (20, f"On {words[0]}")
        assert (topic.avg_pos, topic.avg_neg) == (
            sentiment == "good",
            sentiment == "bad",
        )
    assert len(topics_by_terms) == 4 and topics_by_terms[frozenset()][1:6] == (
        None,
        [],
        1,
        1,
        "quiet",
    )

    empty_report_df = thread_topic_sentiment(spark, empty_folder)
    assert empty_report_df.isEmpty() and empty_report_df.dtypes == report_df.dtypes


def test_single_topic_word_yields_one_topic(spark, tmp_path):
    comments = [
        make_comment(
            f"c{n}", "the tax" if n % 12 < 3 else "the", link_id=f"t3_{n % 12}"
        )
        for n in range(120)
    ]
    report_df = thread_topic_sentiment(
        spark, write_tables(tmp_path, {"forum_comments": comments})
    )
    topics_df = report_df.filter("subject = 'dem'").select(
        "topic", "leading_terms", "n_threads"
    )
    assert_same_rows(topics_df, [(0, ["tax"], 3), (None, [], 9)])


def test_sample_topics_cover_all_threads_and_have_distinctive_top_terms(spark, sample):
    scratch_before = list_scratch_tables(spark)
    topics = (
        thread_topic_sentiment(spark, sample.folder).filter("subject = 'dem'").collect()
    )
    threads = sample.threads().collect()
    assert sum(topic.n_threads for topic in topics) == len(threads)
    assert sum(topic.n_comments for topic in topics) == sum(
        row.n_comments for row in threads
    )
    top_terms = [set(topic.leading_terms[:3]) for topic in topics]
    assert len(top_terms) > 5
    assert max(len(left & right) for left, right in combinations(top_terms, 2)) <= 1
    assert len(list_scratch_tables(spark) - scratch_before) == 1
