"""Join computed results onto documents, independently of their ids and other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.cluster import MaterializedTable, fits_broadcast
from threadlens.functions.reuse import temp_column_name
from threadlens.operators.membership import split_by_bloom_filter

ColumnBuilder = Callable[[Column], dict[str, Column]]


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def content_hash(text: Column) -> Column:
    """Hash text into a SHA-256 join key, to use instead of ids that may be null or ambiguous."""
    return F.unhex(F.sha2(text, 256))


def join_results(
    docs: DataFrame, key: Column, results: DataFrame, build_columns: ColumnBuilder
) -> DataFrame:
    """Left join `results` on `key` and set the columns returned by `build_columns(match)`.

    The first column of `results` is its join key and must be unique. `match` is the matching row
    as a struct, or null if there is none. The key is computed before the join, so text that is
    only needed for the key isn't shuffled.
    """
    name = temp_column_name(docs, "found")
    lookup = results.select(results[0].alias(f"{name}_key"), F.struct("*").alias(name))
    joined = docs.withColumn(f"{name}_key", key).join(lookup, f"{name}_key", "left")
    return joined.withColumns(build_columns(F.col(name))).drop(name, f"{name}_key")


def join_sparse_results(
    docs: DataFrame,
    key: Column,
    results: MaterializedTable,
    build_columns: ColumnBuilder,
) -> DataFrame:
    """Like `join_results`, but optimized for when many documents have no match.

    The results are broadcast if their combined row and array element count is small enough.
    Otherwise the documents are scanned twice, so that rows ruled out by a Bloom filter skip the
    shuffle.
    """
    sizes = [
        F.size(name) for name, dtype in results.rows.dtypes if dtype.startswith("array")
    ]
    n_elements = (sizes and results.rows.agg(F.sum(sum(sizes))).first()[0]) or 0
    if fits_broadcast(docs.sparkSession, results.n_rows + n_elements):
        return join_results(docs, key, F.broadcast(results.rows), build_columns)
    candidates, non_candidates = split_by_bloom_filter(
        docs, key, results.rows, results.n_rows
    )
    unmatched = join_results(non_candidates, key, results.rows.limit(0), build_columns)
    return join_results(candidates, key, results.rows, build_columns).union(unmatched)
