"""Compute corpus-level term counts and look up term statistics for each document."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.cluster import MaterializedTable, materialize
from threadlens.llm.batches import apply_text_udf, cache_per_worker, map_text_batches
from threadlens.llm.columns import join_results, content_hash, text_or_empty
from threadlens.llm.words import BagsOfWords

_SLOT_BITS = 22
# Number of keys a worker buffers before emitting partial counts.
_GATHERED_KEYS = 4_000_000


class TermLookup:
    """Vectorized lookup table from term hashes to values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = values[order]
        # Prefilter: most missing keys map to an empty slot and skip the binary search.
        self._taken = np.zeros(1 << _SLOT_BITS, bool)
        self._taken[keys >> (64 - _SLOT_BITS)] = True

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        candidates = np.flatnonzero(self._taken[keys >> (64 - _SLOT_BITS)])
        idx = np.searchsorted(self._keys[:-1], keys[candidates])
        values = np.full(len(keys), default)
        values[candidates] = np.where(
            self._keys[idx] == keys[candidates], self._values[idx], default
        )
        return values


def document_frequencies(
    docs: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the document frequency of each key as `key, n_docs` rows.

    `extract_keys(texts)` must return the distinct keys of each text.
    """

    def count_keys(batches: Iterable[pa.Array]) -> Iterator[pa.RecordBatch]:
        for keys in _rebatch_arrays(map(extract_keys, batches)):
            yield pa.record_batch([*np.unique(keys, return_counts=True)], ["key", "n"])

    partial_counts = map_text_batches(docs, count_keys, "key long, n long")
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n_docs"))


def with_lookup(
    docs: DataFrame,
    output_column: str,
    func: Callable[[pa.Array, TermLookup], pa.Array],
    return_type: str,
    table: MaterializedTable,
    extract_bags: Callable[[pa.Array], BagsOfWords],
    text_column: str = "text",
) -> DataFrame:
    """Set `output_column` to `func(texts, lookup)`, using the `key, value` rows of `table`.

    A small table is broadcast. A larger one is joined on each text's keys, as returned by
    `extract_bags(texts)`. Both strategies produce the same result.
    """
    text = text_or_empty(text_column)
    if table.is_small:
        columns = table.rows.select("key", "value").toArrow().columns
        get_lookup = cache_per_worker(
            docs.sparkSession, TermLookup, *(column.to_numpy() for column in columns)
        )
        result = apply_text_udf(
            lambda texts: func(texts, get_lookup()), return_type, text
        )
        return docs.withColumn(output_column, result)

    def list_keys(texts: pa.Array) -> pa.Array:
        bags = extract_bags(texts)
        return pa.ListArray.from_arrays(bags.offsets, bags.keys)

    def apply_lookup(texts: pa.Array, entries: pa.Array) -> pa.Array:
        return func(
            texts,
            TermLookup(*(field.to_numpy() for field in entries.flatten().flatten())),
        )

    keys = F.explode(apply_text_udf(list_keys, "array<long>", text))
    matched_entries = (
        docs.select(content_hash(text).alias("digest"), text.alias(text_column))
        .select("digest", keys.alias("key"))
        .join(table.rows, "key")
        .groupBy("digest")
        .agg(F.collect_set(F.struct("key", "value")).alias("entries"))
    )
    return join_results(
        docs,
        content_hash(text),
        materialize(matched_entries, "text-terms"),
        lambda matched: {
            output_column: apply_text_udf(
                apply_lookup, return_type, text, matched["entries"]
            )
        },
    )


def _rebatch_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    pending, n_keys = [], 0
    for keys in arrays:
        pending.append(keys)
        if (n_keys := n_keys + len(keys)) >= _GATHERED_KEYS:
            yield np.concatenate(pending)
            pending, n_keys = [], 0
    if pending:
        yield np.concatenate(pending)
