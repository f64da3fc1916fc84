"""Sentiment by author and cohort. Deleted accounts share one username, so they are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.dates import utc_month
from threadlens.operators.comments import has_known_author
from threadlens.operators.totals import (
    sum_totals,
    count_flags,
    subject_shares,
    tag_shares,
    totals_by,
)


def author_sentiment(scored: DataFrame) -> DataFrame:
    """Compute activity metrics and the six tag shares per author.

    Pre-aggregating by author and thread gives a distinct thread count without collecting all of a
    prolific author's threads in a single task.
    """
    per_thread = (
        scored.filter(has_known_author())
        .groupBy("author", "link_id")
        .agg(
            F.min("created_utc").alias("first_utc"),
            F.max("created_utc").alias("last_utc"),
            F.sum(F.coalesce("score", F.lit(0))).alias("total_score"),
            *count_flags(),
        )
    )
    activity_aggs = {
        "n_threads": F.count("link_id"),
        "first_utc": F.min("first_utc"),
        "last_utc": F.max("last_utc"),
        "total_score": F.sum("total_score"),
    }
    return (
        per_thread.groupBy("author")
        .agg(*[expr.alias(name) for name, expr in activity_aggs.items()], *sum_totals())
        .select("author", "n_comments", *activity_aggs, *tag_shares())
    )


def cohort_sentiment(scored: DataFrame) -> DataFrame:
    """Compute shares by subject, month and `cohort` (the month of an author's first comment).

    A shift in the monthly series appears within cohorts if authors changed their opinions, and only
    between cohorts if the mix of authors changed.
    """
    monthly_totals = totals_by(scored.filter(has_known_author()), "author", utc_month())
    cohort_totals = (
        monthly_totals.dropna(subset="month")
        .withColumn("cohort", F.min("month").over(Window.partitionBy("author")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("n_authors"), *sum_totals())
    )
    return subject_shares(cohort_totals, "cohort", "month", "n_authors", "n_comments")
