"""Split texts into chunks that a byte-level tokenizer encodes independently.

Most chunks are a single word, and most words repeat. Caching lets the expensive BPE merges run once
per distinct chunk on each worker, and the remaining work is vectorized.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadlens.llm.batches import strings_from_bytes, text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CACHED_CHUNKS = 500_000
_MAX_CACHED_CHUNK_LENGTH = 40
_MAX_CACHE_ARRAYS = 100

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WIDE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_NON_SPACE = bytes(
    byte > 0x20 and byte not in _WIDE_SPACE_LEAD_BYTES for byte in range(256)
)
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))


class Chunks(NamedTuple):
    """Per-chunk results. For text `i`, `codes[offsets[i]:offsets[i + 1]]` indexes `results`."""

    results: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def read_tokenizer(path: str | None = None) -> str:
    """Load and validate a byte-level BPE tokenizer's JSON, from `$TOKENIZER_DIR` by default.

    Only the driver reads the file. Other tokenizer types are rejected because their tokens may
    span chunk boundaries.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    config = json.loads(Path(path).read_text("utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return json.dumps(config | {"truncation": None, "padding": None})


class ChunkCache:
    """Applies `function` to text chunks and memoizes the results in a bounded cache.

    Entries are stored as Arrow arrays, which use a fifth of the memory of a dict.
    """

    def __init__(
        self, function: Callable, result_type: pa.DataType, special_tokens: list[str]
    ):
        self._function = function
        self._specials = [token.encode() for token in special_tokens]
        self._known = pa.schema(
            {"chunk": pa.string(), "result": result_type}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> Chunks:
        data, offsets = text_bytes(texts)
        boundaries = self._safe_cuts(data, offsets)
        chunks = strings_from_bytes(data, boundaries).dictionary_encode()
        results = self._results(chunks.dictionary.cast(pa.string()))
        return Chunks(
            results, chunks.indices.to_numpy(), np.searchsorted(boundaries, offsets)
        )

    def _results(self, unique_chunks: pa.Array) -> pa.Array:
        indices = pc.index_in(self._known["chunk"], unique_chunks)
        hit_indices = indices.drop_null().to_numpy()
        cached = self._known.filter(indices.is_valid())
        miss_indices = np.delete(np.arange(len(unique_chunks)), hit_indices)
        uncached_chunks = unique_chunks.take(miss_indices)
        results = list(
            map(self._function, uncached_chunks.to_numpy(zero_copy_only=False))
        )
        new_entries = pa.table([uncached_chunks, results], schema=self._known.schema)
        self._remember(new_entries)
        all_results = pa.concat_tables([cached, new_entries])["result"].combine_chunks()
        return all_results.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _remember(self, entries: pa.Table) -> None:
        cache = self._known
        if len(cache) >= _CACHED_CHUNKS:
            # Frequent chunks tend to be cached first, so evict the newer half.
            cache = cache[: _CACHED_CHUNKS // 2]
        if cache["chunk"].num_chunks > _MAX_CACHE_ARRAYS:
            cache = cache.combine_chunks()
        is_short = pc.less_equal(
            pc.binary_length(entries["chunk"]), _MAX_CACHED_CHUNK_LENGTH
        )
        self._known = pa.concat_tables([cache, entries.filter(is_short)])

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find boundaries after ASCII words and before leading spaces, avoiding special tokens."""
        raw = data.tobytes()
        is_letter = np.frombuffer(raw.translate(_IS_LETTER), bool)
        is_non_space = np.frombuffer(raw.translate(_IS_NON_SPACE), bool)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[:-2] |= (data[:-1] == 0x20) & is_non_space[1:]
        for token in self._specials:
            pos = -1
            while (pos := raw.find(token, pos + 1)) >= 0:
                is_boundary[max(pos - 1, 0) : pos + len(token)] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)
