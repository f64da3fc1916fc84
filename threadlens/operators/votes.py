"""Sentiment by vote score: scatter plot data and linear trends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.operators.totals import (
    unpivot_by_tag,
    subject_shares,
    tag_shares,
    totals_by,
)
from threadlens.tags import TAGS, Tag

ALLIED_SUBJECTS = ("djt", "gop")


def sentiment_by_comment_score(scored: DataFrame) -> DataFrame:
    """Return sentiment shares by subject and comment score; null scores form their own group."""
    return subject_shares(totals_by(scored, "score"), "score", "n_comments")


def sentiment_by_score_bucket(scored: DataFrame, width: int = 100) -> DataFrame:
    """Return sentiment shares by subject and `bucket` (score floored to a multiple of `width`)."""
    bucket = F.try_subtract("score", F.pmod("score", F.lit(width))).alias("bucket")
    return subject_shares(totals_by(scored, bucket), "bucket", "n_comments")


def with_submission_score(threads: DataFrame, submissions: DataFrame) -> DataFrame:
    """Join thread totals to the submission `score`, producing one row per submission fetch.

    Both sides have about a row per thread, so neither is worth broadcasting through the driver.
    """
    scores = submissions.select(F.col("id").alias("link_id"), "score")
    return threads.join(scores.hint("merge"), "link_id")


def sentiment_by_submission_score(threads_with_score: DataFrame) -> DataFrame:
    """Return each thread's score and per-subject shares from `with_submission_score` output."""
    return subject_shares(threads_with_score, "link_id", "score")


def combined_sentiment_by_submission_score(
    threads_with_score: DataFrame, subjects: Sequence[str] = ALLIED_SUBJECTS
) -> DataFrame:
    """Return each thread's score and mean flags per comment (not shares) across `subjects`."""

    def mean_flags(polarity: str) -> Column:
        counts = [F.col(Tag(subject, polarity).column("count")) for subject in subjects]
        return sum(counts) / F.col("n_comments")

    return threads_with_score.select(
        "link_id",
        "score",
        mean_flags("P").alias("avg_pos"),
        mean_flags("N").alias("avg_neg"),
    )


def score_correlation(scored: DataFrame, threads_with_score: DataFrame) -> DataFrame:
    """Compute Pearson correlation and OLS fit of sentiment on votes at comment and thread grain."""
    thread_points = threads_with_score.select("score", *tag_shares())
    return _fit_linear_trend(scored, "pred", "comment").union(
        _fit_linear_trend(thread_points, "share", "thread")
    )


def _fit_linear_trend(points: DataFrame, kind: str, grain: str) -> DataFrame:
    def variance(name: str) -> Column:
        # Rounding error can give a constant column a tiny variance, so compare min and max instead.
        return F.when(F.min(name) < F.max(name), F.var_pop(name))

    moments = [
        F.count("*").alias("n_points"),
        F.avg("score").alias("mean_x"),
        variance("score").alias("variance_x"),
    ]
    for tag in TAGS:
        y = tag.column(kind)
        moments += [
            F.avg(y).alias(tag.column("mean_y")),
            variance(y).alias(tag.column("variance_y")),
            F.covar_pop("score", y).alias(tag.column("covariance")),
        ]
    wide_stats = points.dropna(subset="score").agg(*moments)
    slope = F.col("covariance") / F.col("variance_x")
    correlation = F.col("covariance") / F.sqrt(
        F.col("variance_x") * F.col("variance_y")
    )
    return unpivot_by_tag(wide_stats, "mean_y", "variance_y", "covariance").select(
        "tag",
        F.lit(grain).alias("grain"),
        "n_points",
        correlation.alias("correlation"),
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
    )
