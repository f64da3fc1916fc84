"""Test that approximate reports match exact results within their stated error bounds."""

import datetime
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_comment,
    create_comments_df,
    settings,
    write_tables,
)
from threadlens.operators import estimates
from threadlens.plans.corpus import Corpus
from threadlens.queries import reports, text
from threadlens.tags import TAGS


@pytest.fixture(scope="module", params=["sample", "awkward"])
def corpus(request) -> Corpus:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def scored(corpus) -> list:
    return corpus.scored().collect()


@pytest.fixture(scope="module")
def grams(corpus) -> Counter:
    """Return exact n-gram counts keyed by (month, n-gram size, term)."""
    return Counter(
        (get_utc_month(row), size, term)
        for row in corpus.comments().collect()
        for size, terms in enumerate(brute_force.extract_ngram_lists(row.body), start=1)
        for term in terms
    )


def get_utc_date(row) -> datetime.date | None:
    if row.created_utc is None:
        return None
    return datetime.datetime.fromtimestamp(
        row.created_utc, datetime.timezone.utc
    ).date()


def get_utc_month(row) -> datetime.date | None:
    return get_utc_date(row) and get_utc_date(row).replace(day=1)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_flagged_authors(corpus, scored):
    authors = defaultdict(list)
    for row in scored:
        if row.author not in (None, "[deleted]") and row.created_utc is not None:
            for period in (
                ("day", get_utc_date(row)),
                ("month", get_utc_month(row)),
                ("all", None),
            ):
                for tag in filter(lambda tag: row[tag.flag], TAGS):
                    authors[tag.name, *period].append(row.author)
    result = reports.approx_flagged_authors(corpus.spark, corpus.folder).collect()
    assert {row[:3]: row[3:] for row in result} == {
        key: (len(names), approx_count(len(set(names))))
        for key, names in authors.items()
    }


def test_score_percentiles(corpus, scored):
    groups = defaultdict(list)
    for row in scored:
        for tag in TAGS if row.score is not None else ():
            groups[tag.name, row[tag.flag] == 1].append(row.score)
    result = reports.approx_score_quantiles(corpus.spark, corpus.folder).collect()
    assert len(result) == len(groups) * len(estimates.PERCENTILES)
    for row in result:
        scores = np.array(groups[row.tag, row.flagged])
        rank = len(scores) * row.pct / 100
        tolerance = len(scores) / 1000 + 1
        assert row.n_comments == len(scores) and row.score in scores
        assert (
            np.sum(scores < row.score) - tolerance
            <= rank
            <= np.sum(scores <= row.score) + tolerance
        )


@pytest.mark.parametrize("batch_size", ["200", "10000"])
def test_frequent_ngrams(corpus, grams, batch_size):
    exact_counts, totals = Counter(), Counter()
    for (_, size, term), count in grams.items():
        exact_counts[size, term] += count
        totals[size] += count
    with settings(
        corpus.spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    ):
        result = text.approx_frequent_ngrams(corpus.spark, corpus.folder).collect()

    frequent_keys = {
        key for key, count in exact_counts.items() if count > 0.001 * totals[key[0]]
    }
    assert frequent_keys and frequent_keys <= {row[:2] for row in result}
    for size, term, occurrences, total in result:
        assert total == totals[size] and exact_counts[size, term] >= 0.0005 * total
        assert 0 <= exact_counts[size, term] - occurrences <= 0.00025 * total


def test_vocabulary_growth(corpus, grams):
    n_tokens, terms = Counter(), defaultdict(set)
    for (month, size, term), count in grams.items():
        if month:
            n_tokens[month, size] += count
            terms[month, size].add(term)
    result = sorted(
        text.approx_vocabulary_growth(corpus.spark, corpus.folder).collect()
    )
    assert {row[:2]: row.n_tokens for row in result} == n_tokens
    cumulative_terms = defaultdict(set)
    for month, size, _, n_terms, n_terms_to_date in result:
        cumulative_terms[size] |= terms[month, size]
        assert n_terms == approx_count(len(terms[month, size]))
        assert n_terms_to_date == approx_count(len(cumulative_terms[size]))


def test_sampled_monthly_sentiment(corpus, scored):
    rows_by_month = defaultdict(list)
    for row in scored:
        rows_by_month[get_utc_month(row)].append(row)
    result = reports.sampled_monthly_sentiment(corpus.spark, corpus.folder).collect()
    assert len(result) == len(rows_by_month) * len(TAGS)
    for row in result:
        flags = [
            scored_row[f"{row.tag.lower()}_pred"]
            for scored_row in rows_by_month[row.month]
        ]
        assert (row.n_comments, row.n_sampled) == (len(flags), -(-len(flags) // 10))
        assert row.share == pytest.approx(np.mean(flags), abs=2.5 / row.n_sampled**0.5)
    assert_same_rows(
        reports.sampled_monthly_sentiment(corpus.spark, corpus.folder), result
    )


def test_stratified_sample_selects_lowest_sampling_keys_under_skew(spark):
    month = F.when(F.col("id") % 2 == 0, datetime.date(2017, 1, 1)).alias("month")
    sample_df = estimates.stratified_sample_by_month(
        spark.range(101).select(month, F.col("id").alias("draw"))
    )
    assert sorted(row.draw for row in sample_df.collect()) == list(range(11))


def test_duplicate_comments_get_distinct_sampling_keys(spark, tmp_path):
    folder = write_tables(tmp_path, {"forum_comments": [make_comment("same")] * 50})
    keyed_df = estimates.with_sampling_key(
        Corpus(spark, folder).table("forum_comments")
    )
    assert keyed_df.select("draw").distinct().count() == 50


def test_month_without_tokens_reports_zero_counts(spark, tmp_path):
    folder = write_tables(
        tmp_path, {"forum_comments": [make_comment("a", "?!"), make_comment("b", "")]}
    )
    growth_df = text.approx_vocabulary_growth(spark, folder).drop("month")
    assert_same_rows(growth_df, [(size, 0, 0, 0) for size in (1, 2, 3)])
    assert text.approx_frequent_ngrams(spark, folder).isEmpty()


def test_frequent_ngrams_merges_counts_for_same_underscore_joined_term(spark):
    term = "a_b_c_d_e_f"
    bodies = [f"{term[:pos]} {term[pos + 1 :]}" for pos in (1, 3, 5, 7, 9)] * 2
    bodies += [f"filler {i}" for i in range(8_990)]
    comments_df = create_comments_df(
        spark, [make_comment("c", body) for body in bodies]
    ).coalesce(1)
    bigrams_df = estimates.frequent_ngrams(comments_df).filter("gram_size = 2")
    assert_same_rows(bigrams_df, [(2, term, 10, 9_000)])
