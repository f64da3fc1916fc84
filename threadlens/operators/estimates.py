"""Approximate aggregations with bounded error, using mergeable sketches or sampling.

Sketches are bounded in size, so the shuffle volume of these reports is independent of author and
term cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.cluster import materialize
from threadlens.functions.dates import utc_date, utc_month
from threadlens.operators.comments import has_known_author
from threadlens.operators.scoring import Model, score
from threadlens.operators.terms import is_ngram, partial_token_counts, sum_tokens_where
from threadlens.operators.totals import unpivot_by_tag, count_flags, share, totals_by
from threadlens.tags import TAGS

# 2^14 registers give distinct counts a standard error below 1%.
HLL_PRECISION = 14

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# Each month's sampling keys are counted in 2^14 equal-width histogram buckets.
_SAMPLE_BUCKET_BITS = 14


def approx_flagged_author_counts(scored: DataFrame) -> DataFrame:
    """Count flagged rows and estimate their distinct authors per tag, by day, month and overall."""
    # Hash author names first because the sketch ignores empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.col(tag.flag) == 1, F.xxhash64("author")), HLL_PRECISION
        ).alias(tag.column("sketch"))
        for tag in TAGS
    ]
    daily_totals = (
        scored.filter(has_known_author())
        .groupBy(utc_date())
        .agg(*count_flags(), *sketches)
    )
    period_starts = {
        "day": F.col("date"),
        "month": F.trunc("date", "month"),
        "all": F.lit(None),
    }
    periods = F.create_map(
        *[
            expr
            for grain in period_starts
            for expr in (F.lit(grain), period_starts[grain])
        ]
    )
    return (
        unpivot_by_tag(daily_totals.dropna(subset="date"), "count", "sketch")
        .filter(F.col("count") > 0)
        .select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("tag", "grain", "period_start")
        .agg(
            F.sum("count").alias("n_flagged"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_authors"),
        )
    )


def score_percentiles(
    scored: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate vote score percentiles for flagged and unflagged comments, per tag.

    The relative rank error is 1/`accuracy`.
    """
    fractions = [pct / 100 for pct in percentiles]
    group_stats = (
        unpivot_by_tag(scored.dropna(subset="score"), "pred")
        .groupBy("tag", (F.col("pred") == 1).alias("flagged"))
        .agg(
            F.count("*").alias("n_comments"),
            F.percentile_approx("score", fractions, accuracy).alias("scores"),
        )
    )
    percentile_entries = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "scores")
    )
    return group_stats.select("*", percentile_entries.alias("pct", "score")).select(
        "tag", "flagged", "pct", "n_comments", "score"
    )


def frequent_ngrams(comments: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the frequent terms (heavy hitters) for each n-gram size using lossy counting.

    Returns every term above `min_share` of the tokens and none below `min_share / 2`. If a term
    makes up at most `min_share / 4` of a batch, its tokens count only towards the total. This keeps
    the long tail out of the shuffle and undercounts a term by at most `min_share / 4` of the total.
    """
    error_bound = min_share / 4
    is_frequent_in_batch = F.col("n_tokens") > error_bound * F.col("n_in_batch")
    # Count all tokens under a null term so the total stays exact even if a retry rebatches them.
    term_keys = F.array_distinct(
        F.array(F.lit(None), F.when(is_frequent_in_batch, F.col("term")))
    )
    counts = (
        partial_token_counts(comments)
        .filter(is_ngram())
        .withColumn("term", F.explode(term_keys))
        .groupBy("gram_size", "term")
        .agg(F.sum("n_tokens").alias("occurrences"))
    )
    counts = materialize(counts, "ngram-counts")
    totals = counts.filter(F.isnull("term")).select(
        "gram_size", F.col("occurrences").alias("total")
    )
    return (
        counts.dropna(subset="term")
        .join(totals, "gram_size")
        .filter(F.col("occurrences") > (min_share - error_bound) * F.col("total"))
    )


def vocabulary_growth(comments: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct term counts for each n-gram size."""
    dated_comments = comments.select(utc_month(), "body").dropna(subset="month")
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("gram_size").orderBy("month")
    )
    return (
        partial_token_counts(dated_comments, "month")
        .groupBy("month", "gram_size")
        .agg(
            sum_tokens_where(is_ngram()).alias("n_tokens"),
            F.hll_sketch_agg(F.when(is_ngram(), F.col("term")), HLL_PRECISION).alias(
                "sketch"
            ),
        )
        .withColumn("n_terms", F.hll_sketch_estimate("sketch"))
        .withColumn("n_terms_to_date", F.hll_sketch_estimate(cumulative_sketch))
        .drop("sketch")
    )


def with_sampling_key(scan: DataFrame, seed: int = 0) -> DataFrame:
    """Add `draw`, a pseudorandom 64-bit sampling key, to a Parquet scan.

    The key hashes the row's `id`, file name and row index. Duplicate rows therefore get independent
    keys, and each key is stable across passes, task attempts and reruns, regardless of how the
    files are split or moved.
    """
    row_location = (F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return scan.withColumn("draw", F.xxhash64(F.lit(seed), "id", *row_location))


def stratified_sample_by_month(df: DataFrame, downsample_factor: int = 10) -> DataFrame:
    """Sample exactly `ceil(month_rows / downsample_factor)` rows per `month`, by lowest `draw`.

    To avoid sorting a whole month, a histogram of the sampling keys locates the bucket where the
    month's quota is reached, and only that bucket is ranked to find the cutoff key. The full rows
    are only filtered, never shuffled. Adds `month_rows`, the month's row count before sampling.
    """
    bucket = F.shiftright("draw", 64 - _SAMPLE_BUCKET_BITS).alias("range")
    bucketed_keys = df.select("month", "draw", bucket)
    month_window = Window.partitionBy("month")
    month_rows = F.sum("count").over(month_window)
    preceding_rows = F.sum("count").over(month_window.orderBy("range")) - F.col("count")
    quotas = (
        bucketed_keys.groupBy("month", "range")
        .count()
        .withColumns(
            {
                "month_rows": month_rows,
                "left": F.ceil(month_rows / downsample_factor) - preceding_rows,
            }
        )
        .filter(F.col("left").between(1, F.col("count")))
        .withColumnsRenamed({"month": "quota_month", "range": "last_range"})
    )
    # Quotas and cutoffs have at most one row per calendar month, so they are safe to broadcast.
    same_month = F.col("month").eqNullSafe(F.col("quota_month"))
    cutoffs = (
        bucketed_keys.join(
            F.broadcast(quotas), same_month & (F.col("range") == F.col("last_range"))
        )
        .withColumn("place", F.row_number().over(month_window.orderBy("draw")))
        .filter(F.col("place") == F.col("left"))
        .select("quota_month", "month_rows", F.col("draw").alias("last_draw"))
    )
    is_sampled = same_month & (F.col("draw") <= F.col("last_draw"))
    return df.join(F.broadcast(cutoffs), is_sampled).select(*df.columns, "month_rows")


def sampled_monthly_sentiment(
    comments: DataFrame, model: Model, downsample_factor: int = 10
) -> DataFrame:
    """Estimate monthly shares by scoring a sample of comments. Requires the `draw` sampling key."""
    sample = stratified_sample_by_month(
        comments.select(utc_month(), "draw", "body"), downsample_factor
    )
    return unpivot_by_tag(
        totals_by(score(sample, model), "month", "month_rows"), "count"
    ).select(
        "tag",
        "month",
        F.col("month_rows").alias("n_comments"),
        F.col("n_comments").alias("n_sampled"),
        share().alias("share"),
    )
