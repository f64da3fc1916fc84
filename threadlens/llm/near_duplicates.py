"""Cluster near-duplicate documents using weighted MinHash over TF-IDF word shingles."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.cluster import Scratch, MaterializedTable, save_table
from threadlens.functions.reuse import evaluate_once, temp_column_name
from threadlens.llm.batches import cache_per_worker, mix64
from threadlens.llm.columns import join_results, join_sparse_results, text_or_empty
from threadlens.llm.similarity import Jaccard, cluster_similar_items
from threadlens.llm.term_tables import TermLookup, with_lookup
from threadlens.llm.weighted_shingles import (
    WeightedMinHashSampler,
    find_frequent_shingles,
    shingle_bags,
    tf_idf,
)
from threadlens.operators.membership import bloom_filter_join


class NearDuplicateConfig(NamedTuple):
    """Similarity and LSH parameters for near-duplicate detection.

    Two documents match if their TF-IDF-weighted shingles of `shingle_size` words have a weighted
    Jaccard similarity of at least `threshold`, which downweights boilerplate. Relative document
    frequency is floored at `min_share`, so weights are comparable across corpus sizes. The default
    bands give 99.96% recall at similarity 0.8.
    """

    threshold: float = 0.8
    shingle_size: int = 5
    min_share: float = 0.001
    n_bands: int = 20
    band_size: int = 5


def classify_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Add `class_id` (the minimum `doc_id` in the row's cluster) and `class_size`.

    Clusters are the connected components of verified matches. Case and punctuation are ignored,
    and texts are never truncated. Texts shorter than a shingle match texts with the same words,
    and wordless texts only match identical texts. Null text is treated as empty. Duplicate rows
    share a cluster and all count toward its size. A cluster with only null ids has a null
    `class_id`, and empty input returns an empty DataFrame.
    """

    def build_columns(match: Column) -> dict[str, Column]:
        return {
            "class_id": F.coalesce(match["class_id"], F.col("doc_id")),
            "class_size": F.coalesce(match["class_size"], F.lit(1)),
        }

    return join_results(
        docs,
        _text_id(),
        _find_duplicate_clusters(docs, config).join_side,
        build_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep exactly one row per cluster found by `classify_near_duplicates`.

    The row with the minimum `doc_id` is kept, with nulls last and ties broken by text hash. Among
    rows with the same id and text, an arbitrary one is kept.
    """
    role_col = temp_column_name(docs, "role")

    def build_columns(match: Column) -> dict[str, Column]:
        is_first = match["is_first_text"] & match["class_id"].eqNullSafe(
            F.col("doc_id")
        )
        return {role_col: F.when(match.isNull(), "alone").when(is_first, "first")}

    marked = join_sparse_results(
        docs, _text_id(), _find_duplicate_clusters(docs, config), build_columns
    )
    representatives = marked.filter(F.col(role_col) == "first").dropDuplicates(["text"])
    return (
        marked.filter(F.col(role_col) == "alone").union(representatives).drop(role_col)
    )


def _text_id() -> Column:
    return F.xxhash64("text")


def _find_duplicate_clusters(
    docs: DataFrame, config: NearDuplicateConfig
) -> MaterializedTable:
    """Return `id, class_id, class_size, is_first_text` for texts in clusters with multiple rows."""
    docs = docs.select("doc_id", _text_id().alias("id"), text_or_empty().alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        doc_freqs = scratch.save(
            find_frequent_shingles(docs, config.shingle_size, config.min_share)
        )
        texts = scratch.save(
            _with_lsh_buckets(docs, doc_freqs, config)
            .groupBy("id", "buckets")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows"))
        ).rows

        def fetch_weighted_sets(ids: MaterializedTable) -> DataFrame:
            candidates = bloom_filter_join(
                docs.select("id", "text"), ids, "id"
            ).distinct()
            return _with_weighted_set(candidates, doc_freqs, config).select(
                "id", "item"
            )

        jaccard = Jaccard(
            _explode_weighted_elements, F.arrow_udf(_weighted_jaccard, "double")
        )
        clusters = cluster_similar_items(
            texts, fetch_weighted_sets, jaccard, config.threshold, scratch
        )
        texts = clusters.find(texts, "id")
        first = F.min(
            F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "id")
        ).alias("first")
        cluster_stats = texts.groupBy("root").agg(
            first, F.sum("n_rows").alias("class_size")
        )
        members = bloom_filter_join(
            texts, scratch.save(cluster_stats.filter("class_size > 1")), "root"
        ).select(
            "id",
            F.col("first.doc_id").alias("class_id"),
            "class_size",
            (F.col("first.id") == F.col("id")).alias("is_first_text"),
        )
        return save_table(members, "duplicate-classes")


def _with_lsh_buckets(
    docs: DataFrame, doc_freqs: MaterializedTable, config: NearDuplicateConfig
) -> DataFrame:
    _, size, min_share, n_bands, band_size = config
    get_sampler = cache_per_worker(
        docs.sparkSession, WeightedMinHashSampler, n_bands * band_size
    )
    build_bags = partial(shingle_bags, size=size)

    def compute_buckets(texts: pa.Array, lookup: TermLookup) -> pa.Array:
        bags = build_bags(texts)
        samples = get_sampler()(
            bags.keys, tf_idf(bags, lookup, min_share), bags.offsets
        )
        bands = (
            mix64(samples + np.arange(n_bands * band_size))
            .reshape(-1, band_size)
            .sum(1)
        )
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1) * n_bands, bands)

    return with_lookup(
        docs, "buckets", compute_buckets, "array<long>", doc_freqs, build_bags
    )


def _with_weighted_set(
    docs: DataFrame, doc_freqs: MaterializedTable, config: NearDuplicateConfig
) -> DataFrame:
    build_bags = partial(shingle_bags, size=config.shingle_size)
    min_share = config.min_share

    def build_weighted_sets(texts: pa.Array, lookup: TermLookup) -> pa.Array:
        bags = build_bags(texts)
        fields = [bags.keys, tf_idf(bags, lookup, min_share)]
        elements = pa.StructArray.from_arrays(fields, ["key", "weight"])
        return pa.ListArray.from_arrays(bags.offsets, elements)

    item_type = "array<struct<key: long, weight: double>>"
    return with_lookup(
        docs, "item", build_weighted_sets, item_type, doc_freqs, build_bags
    )


def _explode_weighted_elements(items: DataFrame) -> DataFrame:
    total_weight = F.aggregate(
        "item", F.lit(0.0), lambda acc, element: acc + element["weight"]
    )
    with_total = items.withColumn("total", evaluate_once(total_weight))
    return with_total.select("*", F.inline("item")).drop("item")


def _weighted_jaccard(lefts: pa.Array, rights: pa.Array) -> pa.Array:
    similarities = []
    for left, right in zip(lefts, rights, strict=True):
        left_keys, left_weights = (field.to_numpy() for field in left.values.flatten())
        right_keys, right_weights = (
            field.to_numpy() for field in right.values.flatten()
        )
        idx = np.searchsorted(right_keys[:-1], left_keys)
        overlap = np.minimum(left_weights, right_weights[idx])[
            right_keys[idx] == left_keys
        ].sum()
        similarities.append(
            overlap / (left_weights.sum() + right_weights.sum() - overlap)
        )
    return pa.array(similarities, pa.float64())
