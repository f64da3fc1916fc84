"""Remove near-duplicate lines across a corpus, keeping the first occurrence."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.cluster import Scratch, MaterializedTable, save_table
from threadlens.functions.reuse import bind_once, evaluate_once
from threadlens.llm.columns import join_sparse_results
from threadlens.llm.line_shingles import ArrowShingles, SqlShingles
from threadlens.llm.similarity import cluster_similar_items
from threadlens.llm.union_find import UnionFind
from threadlens.operators.membership import bloom_filter_join


def drop_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 10,
    n_bands: int = 10,
    band_size: int = 4,
    native: bool = True,
    count_name: str = "n_removed_lines",
) -> DataFrame:
    """Deduplicate similar lines in `text`, keeping one per cluster, and count the removed lines.

    Two lines match if their sets of `shingle_size`-character shingles have a Jaccard similarity of
    at least `threshold`. Clusters are the connected components of these matches. Candidates come
    from MinHash LSH, with a default recall of 99.5% at similarity 0.8 and 99.998% at 0.9. Every
    match is verified exactly. Lines shorter than a shingle only match identical lines.

    With `native=True`, only DataFrame functions are used. Otherwise shingles are hashed with NumPy,
    which takes about two thirds of the CPU time.

    Each cluster keeps its first line, ordered by `doc_id` (nulls last, ties broken by a text hash)
    and position. Lines are split on line feeds and may have any length. Blank lines are always
    kept. Rows with the same id and text count as one document and get the same result. Null and
    empty texts are unchanged, no rows are dropped, and empty input returns an empty DataFrame.
    """
    lines = _explode_lines(docs)
    shingles = (SqlShingles if native else ArrowShingles)(
        shingle_size, n_bands, band_size
    )

    def fetch_lines(ids: MaterializedTable) -> DataFrame:
        return bloom_filter_join(
            lines.select("id", F.col("line").alias("item")), ids, "id"
        ).distinct()

    with Scratch(docs.sparkSession) as scratch:
        signatures = scratch.save(shingles.band_buckets(lines)).rows
        clusters = cluster_similar_items(
            signatures, fetch_lines, shingles.jaccard(), threshold, scratch
        )
        duplicates = _find_duplicate_lines(lines, clusters, scratch).groupBy("document")
        removals = save_table(
            duplicates.agg(F.collect_set("position").alias("gone")), "line-repeats"
        )
    return join_sparse_results(
        docs, _document_key(), removals, partial(_remove_lines, count_name)
    )


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return `doc_id, document, position, line, id` per non-blank line; `id` is the line's hash."""
    return (
        docs.select("doc_id", "text", evaluate_once(_document_key()).alias("document"))
        .select(
            "doc_id",
            "document",
            F.posexplode(F.split("text", "\n")).alias("position", "line"),
        )
        .filter(F.ltrim("line", F.lit(" \t\r")) != "")
        .withColumn("id", evaluate_once(F.xxhash64("line")))
    )


def _find_duplicate_lines(
    lines: DataFrame, clusters: UnionFind, scratch: Scratch
) -> DataFrame:
    """Return `document, position` for every line except the first in its cluster."""
    occurrences = scratch.save(clusters.find(lines.drop("line"), "id").drop("id")).rows
    sort_key = F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", "document", "position"
    )
    counts = occurrences.groupBy("root").count()
    repeated = bloom_filter_join(
        occurrences, scratch.save(counts.filter("count > 1").select("root")), "root"
    )
    first_lines = scratch.save(
        repeated.groupBy("root").agg(F.min(sort_key).alias("first"))
    )
    duplicates = bloom_filter_join(occurrences, first_lines, "root").filter(
        sort_key != F.col("first")
    )
    return duplicates.select("document", "position")


def _remove_lines(count_name: str, removal: Column) -> dict[str, Column]:
    def remove_duplicates(lines: Column) -> Column:
        keep_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removal["gone"]
        )
        return F.array_join(
            F.transform(keep_positions, lambda position: lines[position]), "\n"
        )

    cleaned_text = bind_once(F.split("text", "\n"), remove_duplicates)
    return {
        "text": F.when(removal.isNull(), F.col("text")).otherwise(cleaned_text),
        count_name: F.coalesce(F.array_size(removal["gone"]), F.lit(0)).cast("long"),
    }
