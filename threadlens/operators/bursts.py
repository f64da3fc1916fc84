"""Sessionize each thread's comments into bursts separated by inactivity gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.totals import sum_totals, count_flags, tag_shares

MAX_GAP_SECONDS = 1_800
MIN_COMMENTS = 3


def aggregate_partial_bursts(
    scored: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Compute totals, `start_utc` and `end_utc` per thread and `max_gap`-second time bucket.

    Comments in the same bucket always belong to the same burst, so even the busiest thread is
    reduced to one row per bucket before sorting.
    """
    time_bucket = F.floor(F.col("created_utc") / max_gap).alias("slot")
    time_bounds = (
        F.min("created_utc").alias("start_utc"),
        F.max("created_utc").alias("end_utc"),
    )
    valid_comments = scored.dropna(subset=["link_id", "created_utc"])
    return (
        valid_comments.groupBy("link_id", time_bucket)
        .agg(*time_bounds, *count_flags())
        .drop("slot")
    )


def merge_bursts(
    bursts: DataFrame, max_gap: int = MAX_GAP_SECONDS, *extra_aggs: Column
) -> DataFrame:
    """Merge a thread's partial or full bursts that overlap or are at most `max_gap` seconds apart.

    `extra_aggs` are additional aggregations over the rows merged into each burst.
    """
    thread_window = Window.partitionBy("link_id").orderBy("start_utc", "end_utc")
    latest_end = F.max("end_utc").over(
        thread_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = F.col("start_utc").cast("double") - latest_end > max_gap
    time_bounds = (
        F.min("start_utc").alias("start_utc"),
        F.max("end_utc").alias("end_utc"),
    )
    return (
        bursts.withColumn("after_pause", is_new_burst)
        .withColumn("burst", F.count_if("after_pause").over(thread_window))
        .groupBy("link_id", "burst")
        .agg(*time_bounds, *sum_totals(), *extra_aggs)
        .drop("burst")
    )


def compute_burst_updates(
    bursts: DataFrame, partial_bursts: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return the bursts created or updated by the incoming `partial_bursts`.

    `former_starts` lists the start times of the existing bursts merged into each result, at most
    one per time bucket.
    """
    former_start = F.col("former_start")
    thread_bounds = partial_bursts.groupBy(F.col("link_id").alias("thread")).agg(
        (F.min("start_utc").cast("double") - max_gap).alias("earliest"),
        (F.max("end_utc").cast("double") + max_gap).alias("latest"),
    )
    overlaps_bounds = F.expr(
        "link_id = thread AND end_utc >= earliest AND start_utc <= latest"
    )
    candidates = bursts.join(thread_bounds, overlaps_bounds, "semi").withColumn(
        "former_start", F.col("start_utc")
    )
    merged = merge_bursts(
        partial_bursts.unionByName(candidates, allowMissingColumns=True),
        max_gap,
        F.collect_list(former_start).alias("former_starts"),
        F.bool_or(former_start.isNull()).alias("has_new_piece"),
    )
    return merged.filter("has_new_piece").drop("has_new_piece")


def burst_report(bursts: DataFrame, min_comments: int = MIN_COMMENTS) -> DataFrame:
    """Return the six tag shares for each burst with at least `min_comments` comments."""
    return bursts.filter(F.col("n_comments") >= min_comments).select(
        "link_id", "start_utc", "end_utc", "n_comments", *tag_shares()
    )
