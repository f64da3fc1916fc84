"""Compare reports on small synthetic datasets with hand-computed values."""

import datetime
import math

from tests.support import (
    STUB_SENTIMENT_MODEL,
    NEW_YEAR_TIMESTAMP,
    assert_same_rows,
    make_comment,
    create_comments_df,
)
from threadlens.cluster import create_local_df
from threadlens.functions.dates import SECONDS_PER_DAY
from threadlens.operators import authors, labels, moderation, states
from threadlens.operators.comments import prepare_comments
from threadlens.operators.scoring import score
from threadlens.sources import schemas
from threadlens.tags import Tag


def scored(spark, comments: list[dict]):
    return score(
        prepare_comments(create_comments_df(spark, comments)), STUB_SENTIMENT_MODEL
    )


def test_krippendorffs_alpha(spark):
    ratings = {"a": "1 1", "b": "1 0", "c": "0 0 -1", "d": "-1 -1 n/a", "alone": "1"}
    rows = [
        (comment_id, value, "0", None)
        for comment_id, values in ratings.items()
        for value in values.split()
    ]
    # There are nine pairable values, three per stance. The coincidence matrix has 2 + 1 + 2 on
    # its diagonal, so observed disagreement is 4/9. Disagreement expected by chance is 54/72.
    assert_same_rows(
        labels.rater_agreement(
            create_local_df(spark, rows, schemas.to_ddl(schemas.LABELS))
        ),
        [
            ("dem", 4, 9, 5 / 9, 1 / 4, 1 - (4 / 9) / (54 / 72)),
            ("gop", 4, 10, 1.0, 1.0, None),
        ],
    )


def test_rater_reliability_compares_latest_rating_with_other_raters(spark):
    rating_log = [
        (1, 5, "a", "0"),
        (1, 6, "a", "1"),
        (2, None, "a", "+1"),
        (3, 5, "a", "-1"),
    ]
    rating_log += [
        (1, 5, "b", "0"),
        (3, 5, "b", "0"),
        (2, 5, "b", "n/a"),
        (4, 5, "alone", "1"),
    ]
    rows = [(i, *entry, None, None) for i, entry in enumerate(rating_log)]
    assert_same_rows(
        labels.rater_reliability(
            create_local_df(spark, rows * 2, schemas.to_ddl(schemas.RATING_LOG))
        ),
        [(1, 2, (1 / 2 + 1) / 2), (2, 1, 1 / 2), (3, 2, (0 + 1) / 2)],
    )


def test_margin_of_error_is_clustered_by_author(spark):
    posts = (
        [("ann", "good")] * 3
        + [("bob", "good"), ("bob", "x")]
        + [("[deleted]", "x")] * 2
    )
    comments = [
        make_comment(f"c{i}", body, author=author, author_flair_text="Ohio")
        for i, (author, body) in enumerate([*posts, (None, "x")])
    ]
    comments.append(make_comment("only", "good", author_flair_text="Utah"))
    report_df = states.state_sentiment_intervals(
        scored(spark, comments), states.us_states(spark)
    )
    # Half the Ohio comments are flagged. Each comment with a deleted or null author is its own
    # cluster, so the five cluster residuals are 3 - 1.5, 1 - 1, and -0.5 three times.
    margin = 1.96 * math.sqrt(5 / 4 * (1.5**2 + 0 + 3 * 0.5**2)) / 8
    assert_same_rows(
        report_df.filter("tag = 'demP'").drop("tag"),
        [("Ohio", 8, 5, 0.5, margin), ("Utah", 1, 1, 1.0, None)],
    )


def test_tag_gap_across_subjects(spark):
    bodies = ["good", "bad", "bad", "good bad", "bad"]
    comments = [make_comment("c", body, author_flair_text="Ohio") for body in bodies]
    totals_df = states.state_totals(scored(spark, comments), states.us_states(spark))
    gap_df = states.tag_gap(totals_df, Tag("dem", "P"), Tag("djt", "N"))
    assert_same_rows(gap_df, [("demP", "djtN", "Ohio", 4 / 5 - 2 / 5)])


def test_authors_stay_in_first_month_cohort(spark):
    february_start = NEW_YEAR_TIMESTAMP + 31 * SECONDS_PER_DAY
    comments = [
        make_comment("a", "good", created_utc=february_start - 1),
        make_comment("b", "bad", created_utc=february_start),
        make_comment("c", "plain", created_utc=february_start),
        make_comment("d", "good", author="bob", created_utc=february_start),
        make_comment("e", "good", author="bob", created_utc=None),
        make_comment("f", "good", author="[deleted]"),
    ]
    january = datetime.date(2017, 1, 1)
    february = datetime.date(2017, 2, 1)
    assert_same_rows(
        authors.cohort_sentiment(scored(spark, comments))
        .filter("subject = 'dem'")
        .drop("subject"),
        [
            (january, january, 1, 1, 1.0, 0.0),
            (january, february, 1, 2, 0.0, 0.5),
            (february, february, 1, 1, 1.0, 0.0),
        ],
    )


def test_sentiment_uses_original_body_and_moderation_status_uses_latest_fetch(spark):
    original_bodies = {
        "same": "good",
        "edited": "good",
        "gone": "bad",
        "lost": "x",
        "banned": "bad",
    }
    recrawled_bodies = {
        "same": "good",
        "edited": "bad",
        "gone": "[deleted]",
        "lost": None,
        "banned": "x",
    }
    first_crawl = [
        make_comment(*row, retrieved_on=5)
        for row in [*original_bodies.items(), ("stale", "bad")]
    ]
    recrawl = [make_comment(*row, retrieved_on=6) for row in recrawled_bodies.items()]
    recrawl += [
        make_comment("banned", "[removed]", retrieved_on=7),
        make_comment("stale", retrieved_on=4),
    ]
    crawl_dfs = (
        create_comments_df(spark, first_crawl),
        create_comments_df(spark, recrawl),
    )
    assert_same_rows(
        moderation.sentiment_by_moderation_status(*crawl_dfs, STUB_SENTIMENT_MODEL)
        .filter("subject = 'dem'")
        .drop("subject"),
        [
            ("unchanged", 1, 1.0, 0.0),
            ("edited", 1, 1.0, 0.0),
            ("deleted", 2, 0.0, 0.5),
            ("removed", 1, 0.0, 1.0),
        ],
    )
