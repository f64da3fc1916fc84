"""Column expressions for Spark ML sparse count vectors, which have no built-in SQL functions."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlens.functions.counting import matrix_to_list_array


def nonzero_indices(vector_col: str) -> Column:
    """Return the indices of a sparse vector's stored entries, in ascending order."""
    return F.unwrap_udt(vector_col)["indices"]


def nonzero_values(vector_col: str) -> Column:
    """Return the values at `nonzero_indices`."""
    return F.unwrap_udt(vector_col)["values"]


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector by parsing its UDT struct from JSON, as SQL has no constructor."""
    udt_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = F.to_json(F.struct(udt_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def lookup_terms(spark: SparkSession, indices: Column, terms: list[str]) -> Column:
    """Map an array of vocabulary indices to the corresponding `terms`."""
    broadcast_terms = spark.sparkContext.broadcast(pa.array(terms, pa.string()))

    @F.arrow_udf("array<string>")
    def decode_indices(index_lists: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            index_lists.offsets, broadcast_terms.value.take(index_lists.values)
        )

    return decode_indices(indices)


def vector_dot_products(
    spark: SparkSession, vector_col: str, group: Column, weights: np.ndarray
) -> Column:
    """Compute a vector's dot product with `weights[group, model]` for each model in its `group`."""
    broadcast_weights = spark.sparkContext.broadcast(weights.swapaxes(0, 1))

    @F.arrow_udf("array<double>")
    def compute_dot_products(
        groups: pa.Array, indices: pa.Array, values: pa.Array
    ) -> pa.Array:
        row_ids = pc.list_parent_indices(indices).to_numpy()
        weight_indices = groups.to_numpy()[row_ids], indices.flatten().to_numpy()
        counts = values.flatten().to_numpy()
        sums = [
            np.bincount(row_ids, model[weight_indices] * counts, len(groups))
            for model in broadcast_weights.value
        ]
        return matrix_to_list_array(np.column_stack(sums))

    return compute_dot_products(
        group, nonzero_indices(vector_col), nonzero_values(vector_col)
    )
