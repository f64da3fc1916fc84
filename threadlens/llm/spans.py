"""Helpers for representing detected text spans and redacting them."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINDINGS_TYPE = (
    "spans array<struct<kind: string, start: long, end: long>>, rewritten string"
)

_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_FINDINGS_ARROW_TYPE = pa.struct(
    {"spans": pa.list_(_SPAN_ARROW_TYPE), "rewritten": pa.string()}
)


class Span(NamedTuple):
    """A code point range `[start:end]` in a text, with its replacement string."""

    kind: str
    start: int
    end: int
    replacement: str


def build_findings(texts: pa.Array, spans_by_row: dict[int, list[Span]]) -> pa.Array:
    """Build a `FINDINGS_TYPE` array. `rewritten` is null for texts without spans."""
    rows = [([], None)] * len(texts)
    for row, spans in spans_by_row.items():
        if spans:
            rows[row] = (
                [span[:3] for span in spans],
                _replace_spans(texts[row].as_py(), spans),
            )
    return pa.array(rows, _FINDINGS_ARROW_TYPE)


def unpack_findings(docs: DataFrame, output_column: str) -> DataFrame:
    """Unpack the `FINDINGS_TYPE` column `spans` into the span array and the rewritten text."""
    rewritten = F.coalesce(F.col("spans")["rewritten"], F.col("text"))
    return docs.withColumns(
        {"spans": F.col("spans")["spans"], output_column: rewritten}
    )


def code_point_offsets(
    text: bytes | np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    continuations = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    return byte_offsets - np.searchsorted(continuations, byte_offsets)


def _replace_spans(text: str, spans: list[Span]) -> str:
    """Replace spans, merging overlaps and using the earliest span's replacement (longest on ties)."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
