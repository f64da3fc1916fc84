"""Build verified clusters of similar items from locality-sensitive hashing (LSH) buckets.

Two items that share a bucket and meet the threshold always end up in the same cluster, without
generating all pairs in a bucket:

1. Compare each member with a few pivots, the most central members of its bucket. This resolves
   small buckets and merges a large group of duplicates in linear time.
2. Apply an exact prefix filter (Xiao et al., "Efficient similarity joins for near duplicate
   detection", 2008) to members of buckets that still span multiple clusters. It generates only
   cross-cluster candidate pairs that share a rare element and whose sizes allow enough overlap.

This module uses only the DataFrame API. Skewed keys occur only in partial aggregations and in joins
of materialized tables, where Spark splits skewed partitions.
"""

from collections.abc import Callable
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.cluster import Scratch, MaterializedTable
from threadlens.llm.union_find import UnionFind
from threadlens.operators.membership import bloom_filter_join

_N_PIVOTS = 3
_SIZE_STEP = 1.01
_KEY_BITS = 44
# Prevent floating-point error from dropping pairs exactly at the threshold.
_TOLERANCE = 1e-9


class Similarity(Protocol):
    """An unweighted or weighted Jaccard similarity between items."""

    def elements(self, items: DataFrame) -> DataFrame:
        """Explode each `item` into one row per distinct `key`, with the item's `total`.

        `total` is the sum of the keys' positive `weight`, or the key count without that column.
        """

    def reaching(self, pairs: DataFrame, threshold: float) -> DataFrame:
        """Return the pairs whose `left` and `right` items meet the similarity threshold."""


class Jaccard(NamedTuple):
    """A `Similarity` computed by a single column expression.

    `of(left, right)` is the sum of element-wise minimum weights divided by the sum of the maximums.
    """

    elements: Callable[[DataFrame], DataFrame]
    of: Callable[[Column, Column], Column]

    def reaching(self, pairs: DataFrame, threshold: float) -> DataFrame:
        return pairs.filter(self.of(pairs.left, pairs.right) >= threshold)


def cluster_similar_items(
    signatures: DataFrame,
    load_items: Callable[[MaterializedTable], DataFrame],
    jaccard: Similarity,
    threshold: float,
    scratch: Scratch,
) -> UnionFind:
    """Cluster the ids in `signatures` (unique `id`, `buckets`) whose items meet the threshold.

    `load_items(ids)` returns one `id, item` row per id in the given table. It is called only for
    ids that share a bucket.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    threshold -= _TOLERANCE
    clusters = UnionFind(signatures.sparkSession, scratch)
    members = _find_shared_bucket_members(signatures, scratch)
    if not members.n_rows:
        return clusters
    candidate_ids = scratch.save(members.rows.filter("is_first").select("id"))
    items = scratch.save(load_items(candidate_ids)).rows

    def verify_and_merge(pairs: DataFrame) -> None:
        item_pairs = pairs.join(items.toDF("a", "left"), "a").join(
            items.toDF("b", "right"), "b"
        )
        clusters.union(jaccard.reaching(item_pairs, threshold).select("a", "b"))

    verify_and_merge(_generate_pivot_pairs(members.rows, scratch))
    unresolved = _find_unresolved_members(members.rows, clusters, scratch)
    if unresolved.n_rows:
        elements = jaccard.elements(items.join(unresolved.join_side, "id"))
        verify_and_merge(
            _generate_prefix_pairs(
                _build_prefix_index(elements, threshold, scratch), threshold, scratch
            )
        )
    return clusters


def _find_shared_bucket_members(
    signatures: DataFrame, scratch: Scratch
) -> MaterializedTable:
    """Return members of non-singleton buckets, with `centrality` as the sum of their bucket sizes."""
    members = signatures.select("id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    item_window = Window.partitionBy("id")
    return scratch.save(
        bloom_filter_join(members, scratch.save(shared_buckets), "bucket").withColumns(
            {
                "centrality": F.sum("size").over(item_window),
                "is_first": F.col("bucket") == F.min("bucket").over(item_window),
            }
        )
    )


def _generate_pivot_pairs(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair each member `a` with every higher-ranked pivot `b` in its buckets."""
    rank_window = Window.partitionBy("bucket").orderBy(
        F.desc("centrality"), F.desc("id")
    )
    pivots = scratch.save(
        members.withColumn("rank", F.row_number().over(rank_window))
        .filter((F.col("rank") <= _N_PIVOTS) & (F.col("rank") < F.col("size")))
        .select(
            "bucket", F.col("centrality").alias("b_centrality"), F.col("id").alias("b")
        )
    )
    return (
        members.join(pivots.join_side, "bucket")
        .filter(F.array("centrality", "id") < F.array("b_centrality", "b"))
        .select(F.col("id").alias("a"), "b")
        .distinct()
    )


def _find_unresolved_members(
    members: DataFrame, clusters: UnionFind, scratch: Scratch
) -> MaterializedTable:
    """Return `id, root` for members of buckets with uncompared pairs and multiple clusters."""
    large_buckets = clusters.find(members.filter(F.col("size") > _N_PIVOTS + 1), "id")
    unresolved = scratch.save(_find_cross_cluster_keys(large_buckets, "bucket"))
    if not unresolved.n_rows:
        return unresolved
    return scratch.save(
        large_buckets.join(unresolved.join_side, "bucket")
        .select("id", "root")
        .distinct()
    )


def _find_cross_cluster_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that occur in multiple clusters, with their `frequency`."""
    has_multiple_roots = (F.min("root") < F.max("root")).alias("differ")
    key_stats = df.groupBy(key).agg(F.count("*").alias("frequency"), has_multiple_roots)
    return key_stats.filter("differ").drop("differ")


def _build_prefix_index(
    elements: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return `key, id, root, total, rest` for elements that could be the rarest in an overlap.

    `rest` is the total weight of the element and all more frequent ones, which is an upper bound on
    that overlap.
    """
    shared_keys = scratch.save(_find_cross_cluster_keys(elements, "key"))
    select_prefixes = (
        _weighted_prefixes if "weight" in elements.columns else _unweighted_prefixes
    )
    prefixes = select_prefixes(elements.join(shared_keys.join_side, "key"), threshold)
    return scratch.save(prefixes.select("key", "id", "root", "total", "rest")).rows


def _weighted_prefixes(elements: DataFrame, threshold: float) -> DataFrame:
    frequency_window = Window.partitionBy("id").orderBy(F.desc("frequency"), "key")
    suffix_weight = F.sum("weight").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return elements.withColumn("rest", suffix_weight).filter(
        F.col("rest") >= threshold * F.col("total")
    )


def _unweighted_prefixes(elements: DataFrame, threshold: float) -> DataFrame:
    """Select prefixes by shuffling and sorting each item as one array; position determines `rest`.

    The frequency replaces the high bits of each key. Any ordering that is consistent across items
    is valid, and key collisions only generate extra candidate pairs.
    """
    frequency = F.least("frequency", F.lit(2 ** (63 - _KEY_BITS) - 1))
    rank = F.shiftleft(frequency, _KEY_BITS).bitwiseOR(
        F.col("key").bitwiseAND(2**_KEY_BITS - 1)
    )
    items = elements.withColumn("rank", rank).groupBy("id", "root", "total")
    n_shared = F.size("ranks")
    prefix_length = F.greatest(
        n_shared - F.ceil(threshold * F.col("total")) + 1, F.lit(0)
    )
    prefix = F.slice(F.sort_array("ranks"), 1, prefix_length.cast("int"))
    return (
        items.agg(F.collect_list("rank").alias("ranks"))
        .withColumn("n_shared", n_shared)
        .select(
            "id",
            "root",
            "total",
            "n_shared",
            F.posexplode(prefix).alias("n_rarer", "key"),
        )
        .withColumn("rest", F.col("n_shared") - F.col("n_rarer"))
    )


def _generate_prefix_pairs(
    prefixes: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Generate cross-cluster candidate pairs `a, b`, where `b` has at most the total weight of `a`.

    Similar items overlap by at least `threshold / (1 + threshold)` of their combined weight. This
    bounds a candidate's weight, so the join key also includes a narrow weight bin. That avoids
    joining an item that has diverged from a large cluster with that cluster's members.
    """
    overlap_ratio = threshold / (1 + threshold)

    def bin_weight(weight: Column) -> Column:
        return F.floor(F.log(_SIZE_STEP, weight))

    larger = prefixes.toDF("key", "a", "a_root", "a_total", "a_rest")
    smaller = prefixes.toDF("key", "b", "b_root", "b_total", "b_rest")
    a_total = F.col("a_total")
    b_total = F.col("b_total")
    smaller = smaller.filter(F.col("b_rest") >= 2 * overlap_ratio * b_total).withColumn(
        "step", bin_weight(b_total)
    )
    weight_bins = scratch.save(smaller.select("key", "step").distinct())
    max_b_total = F.least(a_total, F.col("a_rest") / overlap_ratio - a_total)
    return (
        larger.join(weight_bins.join_side, "key")
        .filter(
            F.col("step").between(
                bin_weight(threshold * a_total), bin_weight(max_b_total)
            )
        )
        .join(smaller, ["key", "step"])
        .filter(
            "a_root != b_root AND (b_total < a_total OR b_total = a_total AND b < a)"
        )
        .filter(F.least("a_rest", "b_rest") >= overlap_ratio * (a_total + b_total))
        .select("a", "b")
        .distinct()
    )
