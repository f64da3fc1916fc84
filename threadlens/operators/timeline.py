"""Sentiment over time, computed from scored comments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.cluster import materialize
from threadlens.functions.dates import utc_date
from threadlens.operators.threads import with_title
from threadlens.operators.totals import (
    sum_totals,
    unpivot_by_subject,
    unpivot_by_tag,
    share,
    subject_shares,
    totals_by,
)
from threadlens.tags import TAGS


def daily_shares(daily_totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the daily sentiment report from totals by `date`."""
    names = ("sentiment_p", "sentiment_n")
    return subject_shares(daily_totals, "date", "n_comments", *extra_cols, names=names)


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """Compute sentiment shares per subject and UTC day. Unknown timestamps get a null date."""
    return daily_shares(totals_by(scored, utc_date()))


def rolling_sentiment(scored: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute shares over a trailing window ending on each day, including days with no comments."""
    daily_totals = totals_by(scored, F.unix_date(utc_date()).alias("day")).dropna(
        subset="day"
    )
    active_days = materialize(daily_totals, "day-totals")
    start_day, end_day = active_days.agg(F.min("day"), F.max("day") + 1).first()
    calendar = scored.sparkSession.range(start_day or 0, end_day or 0)
    day_offset = F.col("age")
    window_totals = (
        active_days.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy((F.col("day") + day_offset).alias("id"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("n_comments"))).alias("n_day"),
            *sum_totals()
        )
    )
    return unpivot_by_subject(
        calendar.join(window_totals, "id", "left").fillna(0)
    ).select(
        "subject",
        F.date_from_unix_date(F.col("id").cast("int")).alias("date"),
        "n_day",
        F.col("n_comments").alias("n_window"),
        F.try_divide("positive", "n_comments").alias("sentiment_p"),
        F.try_divide("negative", "n_comments").alias("sentiment_n"),
    )


def spike_days(
    scored: DataFrame,
    submissions: DataFrame,
    baseline_days: int = 28,
    min_comments: int = 10,
    min_z: float = 3.0,
) -> DataFrame:
    """Find days when a tag's share is over `min_z` standard errors above its trailing baseline.

    Each spike is reported with the thread that had the most flagged comments that day.
    """
    top_thread_exprs = [
        F.min(
            F.when(
                F.col("link_id").isNotNull() & (F.col(tag.column("count")) > 0),
                F.struct((-F.col(tag.column("count"))).alias("rank"), "link_id"),
            )
        )["link_id"].alias(tag.column("link_id"))
        for tag in TAGS
    ]
    daily_totals = (
        totals_by(scored, utc_date(), "link_id")
        .dropna(subset="date")
        .groupBy("date")
        .agg(*sum_totals(), *top_thread_exprs)
    )
    window = (
        Window.partitionBy("tag")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    trailing_share = F.sum("count").over(window) / F.sum("n_comments").over(window)
    baseline = F.col("baseline")
    standard_error = F.sqrt(baseline * (1 - baseline) / F.col("n_comments"))
    spikes = (
        unpivot_by_tag(daily_totals, "count", "link_id")
        .withColumns({"share": share(), "baseline": trailing_share})
        .withColumn("z", F.try_divide(F.col("share") - baseline, standard_error))
        .filter((F.col("n_comments") > min_comments) & (F.round("z", 6) > min_z))
    )
    return with_title(spikes, submissions).select(
        "tag", "date", "n_comments", "share", "baseline", "z", "link_id", "title"
    )
