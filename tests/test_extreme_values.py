"""Test that reports handle extreme timestamps and scores without failing."""

import pytest

from tests.support import (
    NEW_YEAR_TIMESTAMP,
    assert_same_rows,
    make_comment,
    write_tables,
)
from threadlens.queries import reports, text

LOWEST, HIGHEST = -(2**63), 2**63 - 1


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    comments = [
        make_comment(
            f"c{n}",
            author=f"u{n}",
            author_flair_text="Ohio",
            created_utc=value,
            score=value,
        )
        for n, value in enumerate([LOWEST, -1, 0, NEW_YEAR_TIMESTAMP * 1_000, HIGHEST])
    ]
    tables = {
        "forum_comments": comments,
        "submissions": [{"id": "a", "created_utc": -1, "score": HIGHEST}],
        "state_names": [{"state_name": "Ohio"}],
    }
    return write_tables(tmp_path_factory.mktemp("extreme"), tables)


def test_date_is_null_only_for_out_of_range_timestamps(spark, folder):
    daily_df = reports.daily_sentiment(spark, folder).filter("subject = 'dem'")
    assert_same_rows(
        daily_df.select(daily_df.date.cast("string"), "n_comments"),
        [("1969-12-31", 1), ("1970-01-01", 1), ("+48971-08-26", 1), (None, 2)],
    )


def test_rolling_sentiment_fills_date_gaps_through_far_future_date(spark, folder):
    rolling_df = reports.rolling_sentiment(spark, folder).filter("subject = 'dem'")
    totals = rolling_df.selectExpr("count(*)", "sum(n_day)", "sum(n_window)").first()
    assert totals == (NEW_YEAR_TIMESTAMP * 1_000 // 86_400 + 2, 3, 7 + 7 + 1)


def test_thread_ages_do_not_overflow(spark, folder):
    ages_df = reports.sentiment_by_thread_age(spark, folder).filter("subject = 'dem'")
    assert_same_rows(
        ages_df.select("age_hours", "n_comments"), [(-1, 1), (0, 2), (48, 2)]
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.sampled_monthly_sentiment,
        reports.sentiment_by_score_bucket,
        reports.score_sentiment_correlation,
        reports.approx_score_quantiles,
        reports.state_month_sentiment_totals,
        reports.author_sentiment,
        reports.approx_flagged_authors,
        text.approx_vocabulary_growth,
    ],
)
def test_report_returns_rows(spark, folder, query):
    # Collect as Arrow because Python dates cannot represent years after 9999.
    assert query(spark, folder).toArrow().num_rows
