"""TF-IDF weighting and consistent weighted sampling (weighted MinHash) of word shingles."""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix64,
    map_text_batches,
    window_hashes,
)
from threadlens.llm.term_tables import TermLookup, document_frequencies
from threadlens.llm.words import (
    BagsOfWords,
    hash_strings,
    split_words,
    to_bags_of_words,
)

_N_COUNTERS = 1 << 21
_N_SLICES = 256
_N_RANDOM_VALUES = 1 << 20
_SHINGLES_PER_BLOCK = 1024


def shingle_bags(texts: pa.Array, size: int) -> BagsOfWords:
    """Return a bag of hashed `size`-word shingles for each text.

    A text with fewer words yields a single shingle. A text with no words yields a single shingle
    hashed from its raw characters.
    """
    keys, word_offsets, _ = split_words(texts)
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that shingles don't cross document boundaries.
    hashes = window_hashes(np.insert(keys, np.repeat(word_offsets[1:], size), 0), size)
    offsets = lengths_to_offsets(np.maximum(n_words - size + 1, 1))
    n_skipped = word_offsets + size * np.arange(len(offsets)) - offsets
    shingles = hashes[
        np.arange(offsets[-1]) + n_skipped[offsets_to_segment_ids(offsets)]
    ]
    no_word_indices = np.flatnonzero(n_words == 0)
    shingles[offsets[no_word_indices]] = hash_strings(texts.take(no_word_indices))
    return to_bags_of_words(shingles, offsets)


def find_frequent_shingles(docs: DataFrame, size: int, min_share: float) -> DataFrame:
    """Return shingles (`key`) whose exact relative document frequency (`value`) exceeds `min_share`.

    Nearly all shingles are rare, and shuffling them would move more data than the corpus itself.
    The first pass therefore counts them in a fixed number of hash buckets. A bucket's count is an
    upper bound on the frequency of its shingles, so the second pass only needs exact counts for
    shingles in buckets above the threshold.
    """
    n_docs = docs.count()
    bucket_counts = map_text_batches(
        docs, partial(_count_by_bucket, size=size), "slice int, counts binary"
    )

    def flag_frequent_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_N_COUNTERS // _N_SLICES, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                totals += np.frombuffer(counts.as_buffer(), np.uint32)
        mask = np.packbits(totals > min_share * n_docs).tobytes()
        yield pa.record_batch([batch["slice"][:1], [mask]], ["slice", "high"])

    slices = (
        bucket_counts.groupBy("slice")
        .applyInArrow(flag_frequent_buckets, "slice int, high binary")
        .collect()
    )
    bitmap = b"".join(mask for _, mask in sorted(slices)).ljust(_N_COUNTERS // 8, b"\0")

    def extract_candidate_keys(texts: pa.Array) -> np.ndarray:
        keys = shingle_bags(texts, size).keys
        return keys[
            np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)[
                _bucket_indices(keys)
            ]
        ]

    frequent = document_frequencies(docs, extract_candidate_keys).filter(
        F.col("n_docs") > min_share * n_docs
    )
    return frequent.select("key", (F.col("n_docs") / n_docs).alias("value"))


def tf_idf(bags: BagsOfWords, doc_shares: TermLookup, min_share: float) -> np.ndarray:
    """Compute each shingle's TF-IDF weight as `count * (1 - ln(share of documents))`.

    Rare shingles, which are missing from `doc_shares`, default to `min_share`.
    """
    return bags.counts * (1 - np.log(doc_shares.get(bags.keys, min_share)))


class WeightedMinHashSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    The probability that two weighted sets produce the same sample equals their weighted Jaccard
    similarity. The method needs three random values per shingle and sample. These are precomputed,
    and each shingle's key selects a window into them.
    """

    def __init__(self, n_samples: int, seed: int = 0):
        self._n_samples = n_samples
        # Hashing is deterministic across machines. A sum of two exponentials is Gamma(2, 1).
        counters = np.arange(_N_RANDOM_VALUES + n_samples - 1) + (seed << 40)
        uniform = (
            ((mix64(mix64(counters) + stream) & (2**52 - 1)) + 0.5) / 2**52
            for stream in range(1, 6)
        )
        r = -np.log(next(uniform) * next(uniform))
        log_c = np.log(-np.log(next(uniform) * next(uniform)))
        beta = next(uniform)
        self._r, self._beta, self._base = (
            sliding_window_view(draws.astype(np.float32), n_samples)
            for draws in (r, beta, log_c - r * (1 - beta))
        )

    def __call__(
        self, keys: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return one signature (a row of hashed samples) per set. All sets must be non-empty."""
        window_indices = keys & (_N_RANDOM_VALUES - 1)
        log_weights = np.log(weights).astype(np.float32)
        sample_indices = np.arange(self._n_samples)
        selected = np.empty((len(offsets) - 1, self._n_samples), np.int64)
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            running_min = np.full(self._n_samples, math.inf, np.float32)
            for block_start in range(start, end, _SHINGLES_PER_BLOCK):
                block = slice(block_start, min(block_start + _SHINGLES_PER_BLOCK, end))
                log_a = self._log_a(window_indices[block], log_weights[block])
                block_argmin = log_a.argmin(axis=0)
                block_min = log_a[block_argmin, sample_indices]
                np.copyto(
                    selected[row],
                    block_start + block_argmin,
                    where=block_min < running_min,
                )
                np.minimum(running_min, block_min, out=running_min)
        param_indices = window_indices[selected], sample_indices
        level = np.floor(
            log_weights[selected] / self._r[param_indices] + self._beta[param_indices]
        )
        return mix64(keys[selected] + level.astype(np.int64))

    def _log_a(self, window_indices: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
        """Compute ln a = ln c - r (t - beta + 1), with level t = floor(ln weight / r + beta)."""
        r = self._r[window_indices]
        level = log_weights[:, None] / r
        level += self._beta[window_indices]
        r *= np.floor(level, out=level)
        return np.subtract(self._base[window_indices], r, out=r)


def _bucket_indices(keys: np.ndarray) -> np.ndarray:
    return keys & (_N_COUNTERS - 1)


def _count_by_bucket(
    portions: Iterable[pa.Array], size: int
) -> Iterator[pa.RecordBatch]:
    counters = np.zeros(_N_COUNTERS, np.uint32)
    for texts in portions:
        np.add.at(
            counters, _bucket_indices(shingle_bags(texts, size).keys), np.uint32(1)
        )
    if counters.any():
        slices = [part.tobytes() for part in np.split(counters, _N_SLICES)]
        yield pa.record_batch(
            [np.arange(_N_SLICES, dtype=np.int32), slices], ["slice", "counts"]
        )
