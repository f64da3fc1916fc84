"""Run NumPy code on Arrow batches of texts, using sub-batches to bound worker memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.columns import text_or_empty

_SUB_BATCH_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to twice the sub-batch size, unless the session already sets a limit.

    At Spark's default size, document batches use hundreds of megabytes of off-heap memory per task.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * _SUB_BATCH_BYTES)


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply `func(texts, *extra_cols)` as an Arrow UDF, replacing invalid UTF-8 with U+FFFD."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(array[chunk] for array in arrays))
                for chunk in split_batch(arrays[0])
            ]
        )

    configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)(F.make_valid_utf8(text), *extra_cols)


def map_text_batches(
    docs: DataFrame,
    func: Callable[[Iterable[pa.Array]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's text sub-batches and return its output as a DataFrame."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            b["text"][chunk] for b in batches for chunk in split_batch(b["text"])
        )

    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(F.make_valid_utf8(text_or_empty()).alias("text")).mapInArrow(
        apply, schema
    )


def cache_per_worker(spark: SparkSession, factory: Callable, *data) -> Callable:
    """Broadcast raw `data` and return a getter that caches `factory(*data)` once per worker."""
    broadcast_data = spark.sparkContext.broadcast({"data": data})

    def get_or_create():
        cache = broadcast_data.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create


def split_batch(texts: pa.Array, target_bytes: int = _SUB_BATCH_BYTES) -> list[slice]:
    """Split a batch into slices of about `target_bytes` each, without splitting any text."""
    _, offsets = text_bytes(texts)
    split_indices = np.flatnonzero(np.diff(offsets[:-1] // target_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and offsets, where text `i` is `[offsets[i]:offsets[i + 1]]`."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `text_bytes`, but return Unicode code points and character offsets."""
    utf32_bytes = text_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def strings_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of `text_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def gather_segment_indices(
    offsets: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated element indices of the given segments, and their new offsets."""
    lengths = np.diff(offsets)[segment_ids]
    new_offsets = lengths_to_offsets(lengths)
    return (
        np.repeat(offsets[segment_ids] - new_offsets[:-1], lengths)
        + np.arange(new_offsets[-1]),
        new_offsets,
    )


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of `size` consecutive values."""
    values = values.astype(np.int64, copy=False)
    hashes = values[: len(values) - size + 1].copy()
    for shift in range(1, size):
        hashes *= 0x2545F4914F6CDD1D
        hashes += values[shift : len(hashes) + shift]
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a deterministic bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)
