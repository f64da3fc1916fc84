"""Reports on the scored comments: by time, thread, votes, state and author."""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import authors, estimates, states, threads, timeline, votes
from threadlens.operators.comments import prepare_comments
from threadlens.plans.corpus import Corpus
from threadlens.plans.reporting import (
    summarize_reports,
    write_reports,
    write_state_gaps,
)
from threadlens.sources.report_files import ReportFolder
from threadlens.tags import TAGS


def report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 34 standard reports as CSV, and return their row counts and control totals."""
    corpus = Corpus(spark, folder)
    reports = ReportFolder(spark, corpus.output_path("reports"))
    write_reports(
        corpus.scored(),
        corpus.submissions(),
        corpus.states(),
        reports,
        corpus.threads(),
    )
    return summarize_reports(reports)


def daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily shares of positive and negative comments per subject."""
    return timeline.daily_sentiment(Corpus(spark, folder).scored())


def rolling_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute seven-day rolling sentiment shares per subject, with missing dates filled in."""
    return timeline.rolling_sentiment(Corpus(spark, folder).scored())


def sentiment_spike_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a tag's share spikes above its trailing four-week baseline.

    Each spike is reported with its top contributing thread.
    """
    corpus = Corpus(spark, folder)
    return timeline.spike_days(corpus.scored(), corpus.submissions())


def sampled_monthly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly shares by scoring a 10% random sample of each month's comments."""
    corpus = Corpus(spark, folder)
    comments = prepare_comments(
        estimates.with_sampling_key(corpus.table("forum_comments")), "draw"
    )
    return estimates.sampled_monthly_sentiment(comments, corpus.model())


def top_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles of the top ten threads by flagged share, per tag and minimum size."""
    corpus = Corpus(spark, folder)
    return threads.top_threads(corpus.threads(), corpus.submissions())


def top_threads_backfilled(spark: SparkSession, folder: str) -> DataFrame:
    """Return full top-ten lists by excluding threads without a submission from the ranking."""
    corpus = Corpus(spark, folder)
    return threads.top_threads_backfilled(corpus.threads(), corpus.submissions())


def divisive_threads_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most polarized threads per month and subject."""
    corpus = Corpus(spark, folder)
    return threads.divisive_threads(corpus.scored(), corpus.submissions())


def link_host_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate comment sentiment by the host of the submission's link."""
    corpus = Corpus(spark, folder)
    return threads.host_sentiment(corpus.threads(), corpus.submissions())


def sentiment_by_thread_age(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sentiment by the hours elapsed since the submission was posted."""
    corpus = Corpus(spark, folder)
    return threads.sentiment_by_thread_age(corpus.scored(), corpus.submissions())


def title_vs_comment_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare thread sentiment by whether the comment model flags the thread's title."""
    corpus = Corpus(spark, folder)
    return threads.compare_title_and_comment_sentiment(
        corpus.threads(), corpus.submissions(), corpus.model()
    )


def sentiment_by_comment_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the positive and negative shares for each comment score."""
    return votes.sentiment_by_comment_score(Corpus(spark, folder).scored())


def sentiment_by_score_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the positive and negative shares per comment-score bucket of width 100."""
    return votes.sentiment_by_score_bucket(Corpus(spark, folder).scored())


def sentiment_by_submission_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each thread's positive and negative shares with its submission score."""
    return votes.sentiment_by_submission_score(
        _threads_with_submission_score(Corpus(spark, folder))
    )


def combined_sentiment_by_submission_score(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Return each thread's submission score and combined sentiment for the two allied subjects."""
    return votes.combined_sentiment_by_submission_score(
        _threads_with_submission_score(Corpus(spark, folder))
    )


def score_sentiment_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation and linear fit of votes and sentiment, for comments and threads."""
    corpus = Corpus(spark, folder)
    return votes.score_correlation(
        corpus.scored(), _threads_with_submission_score(corpus)
    )


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate vote score percentiles for flagged and unflagged comments."""
    return estimates.score_percentiles(Corpus(spark, folder).scored())


def state_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the flagged share per state and tag."""
    return states.state_sentiment(_state_totals(Corpus(spark, folder)))


def state_sentiment_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the difference between the positive and negative shares per state and subject."""
    return states.state_sentiment_gap(_state_totals(Corpus(spark, folder)))


def state_gap_between_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-state share difference for each pair of tags as CSV, and read it back."""
    corpus = Corpus(spark, folder)
    reports = ReportFolder(spark, corpus.output_path("state_gaps"))
    write_state_gaps(_state_totals(corpus), combinations(TAGS, 2), reports)
    return reduce(DataFrame.union, reports.read().values())


def state_sentiment_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute state shares with confidence intervals, to separate real differences from noise."""
    corpus = Corpus(spark, folder)
    return states.state_sentiment_intervals(corpus.scored(), corpus.states())


def state_map_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a choropleth intensity per state and tag, including states without comments."""
    corpus = Corpus(spark, folder)
    return states.map_intensity(_state_totals(corpus), corpus.states())


def state_month_sentiment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all six shares over a state and month cube, including subtotals and a grand total."""
    corpus = Corpus(spark, folder)
    return states.state_month_cube(corpus.scored(), corpus.states())


def state_sentiment_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Compute state sentiment with authors weighted equally, so prolific posters don't dominate."""
    corpus = Corpus(spark, folder)
    return states.state_sentiment_by_author(corpus.scored(), corpus.states())


def author_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute activity and sentiment shares per author."""
    return authors.author_sentiment(Corpus(spark, folder).scored())


def author_cohort_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly shares by first-post cohort, to separate opinion shifts from turnover."""
    return authors.cohort_sentiment(Corpus(spark, folder).scored())


def approx_flagged_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct author counts for each tag per day, per month and overall."""
    return estimates.approx_flagged_author_counts(Corpus(spark, folder).scored())


def _threads_with_submission_score(corpus: Corpus) -> DataFrame:
    return votes.with_submission_score(corpus.threads(), corpus.submissions())


def _state_totals(corpus: Corpus) -> DataFrame:
    return states.state_totals(corpus.scored(), corpus.states())
