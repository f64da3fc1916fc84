"""MinHash LSH and exact Jaccard similarity over character shingles, in Spark SQL or NumPy.

Shingles are n-grams of `size` characters; a shorter line is a single shingle. Signatures use one
permutation hashing (Li, Owen and Zhang, 2012): the hash range is split into bins, and each bin's
minimum is one MinHash value. Densification fills each empty bin from the first non-empty bin in its
own random probe order (Shrivastava, 2017), so for lines of any length the collision probability
per bin equals their Jaccard similarity.

Both implementations give the same similarities and recall. The SQL version needs no Python on the
executors, but must compare every shingle against every bin.
"""

import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.reuse import bind_once, evaluate_once
from threadlens.llm.batches import (
    code_points,
    apply_text_udf,
    split_batch,
    mix64,
    window_hashes,
)
from threadlens.llm.similarity import Jaccard, Similarity

_CHARACTER_BYTES = 4
_BIN_WIDTH = 1 << 32
_SHINGLES_PER_ROW = 32
# Sized so that a block's hashes fit in the CPU cache.
_BLOCK_BYTES = 64 << 10


@dataclass(frozen=True)
class _Shingles:
    size: int
    n_bands: int
    band_size: int

    def _bin_orders(self) -> list[list[int]]:
        """Return each bin's probe order: the bin itself, then the others in seeded random order."""
        rng = random.Random(0)
        bins = range(self.n_bands * self.band_size)
        return [
            list(dict.fromkeys([bin_id, *rng.sample(bins, len(bins))]))
            for bin_id in bins
        ]


class SqlShingles(_Shingles):
    def band_buckets(self, lines: DataFrame) -> DataFrame:
        """Return `id` and LSH `buckets` per distinct line."""
        orders = self._bin_orders()
        bins = [f"bin_{i}" for i in range(len(orders))]
        densified = [
            f"coalesce({', '.join(bins[i] for i in order)})" for order in orders
        ]
        df = self._bin_minima(lines, bins)
        buckets = [f"band_{i}" for i in range(self.n_bands)]
        # Computing all bands in one step would generate a method too large for the JVM to compile.
        for band_id, bucket in enumerate(buckets):
            band = ", ".join(densified[band_id :: self.n_bands])
            df = df.withColumn(
                bucket, evaluate_once(F.expr(f"xxhash64({band_id}, {band})"))
            )
        return df.select("id", F.array(*buckets).alias("buckets"))

    def _bin_minima(self, lines: DataFrame, bins: list[str]) -> DataFrame:
        """Return `id` and the minimum hash per bin (null if empty). Only these are shuffled.

        A hash's high bits are its bin index. XOR clears them for hashes in the target bin and
        leaves all others out of range, so `least` skips those on a predictable branch. Each row
        holds a run of shingles to amortize the much higher cost of updating an aggregate. The run
        is sliced out first, so offsets within it are constants and need no overflow check.
        """
        characters = F.col("characters")
        run = F.col("run")
        span = self.size * _CHARACTER_BYTES

        def build_binned_hash(index: int) -> Column:
            start = F.least(F.lit(1 + index * _CHARACTER_BYTES), F.col("last"))
            return F.shiftrightunsigned(_hash_shingle(run, start, span), 32) * len(bins)

        hashes = {f"hash_{i}": build_binned_hash(i) for i in range(_SHINGLES_PER_ROW)}
        stride = _SHINGLES_PER_ROW * _CHARACTER_BYTES
        run_bytes = stride + span - _CHARACTER_BYTES
        runs = (
            lines.select("id", _encode_fixed_width(F.col("line")).alias("characters"))
            .withColumn("start", F.explode(_starts(characters, span, stride)))
            .withColumn("run", F.substring(characters, F.col("start"), run_bytes))
            .withColumn("last", _last_shingle_start(run, span))
            .withColumns(hashes)
        )

        def build_bin_min(bin_id: int) -> Column:
            xor_exprs = ", ".join(f"{name} ^ {bin_id * _BIN_WIDTH}L" for name in hashes)
            return F.expr(
                f"nullif(min(least({_BIN_WIDTH}, {xor_exprs})), {_BIN_WIDTH})"
            )

        return runs.groupBy("id").agg(
            *(build_bin_min(i).alias(name) for i, name in enumerate(bins))
        )

    def jaccard(self) -> Similarity:
        return _SqlJaccard(self.size)


@dataclass(frozen=True)
class _SqlJaccard:
    """Exact Jaccard similarity in Spark SQL.

    Set operations are kept out of lambdas and generators, where Spark would skip codegen for them.
    """

    size: int

    def elements(self, items: DataFrame) -> DataFrame:
        hashes = self._hashes(_encode_fixed_width(F.col("item")), _CHARACTER_BYTES)
        hashed = items.withColumn("item", evaluate_once(hashes))
        return _unit_weight_elements(F.array_distinct("item"))(hashed)

    def reaching(self, pairs: DataFrame, threshold: float) -> DataFrame:
        """Filter to pairs with a Jaccard similarity of at least `threshold`.

        The union size gives an upper bound on the intersection, which prunes most pairs early.
        """
        sides = ("left", "right")
        combined = F.concat(*map(F.make_valid_utf8, sides))
        pairs = pairs.withColumn(
            "is_ascii", F.length(combined) == F.octet_length(combined)
        )
        for side in sides:
            ascii_hashes = self._hashes(F.col(side).cast("binary"), 1)
            utf32_hashes = self._hashes(
                _encode_fixed_width(F.col(side)), _CHARACTER_BYTES
            )
            hashes = F.when(F.col("is_ascii"), ascii_hashes).otherwise(utf32_hashes)
            pairs = pairs.withColumn(side, evaluate_once(hashes))
        union_size = F.col("n_either")
        return (
            pairs.withColumn("n_either", evaluate_once(F.size(F.array_union(*sides))))
            .filter(
                (F.size("left") + F.size("right") - union_size) / union_size
                >= threshold
            )
            .withColumn("n_both", evaluate_once(F.size(F.array_intersect(*sides))))
            .filter(F.col("n_both") / union_size >= threshold)
        )

    def _hashes(self, characters: Column, width: int) -> Column:
        """Hash every shingle, including duplicates, given `width` bytes per character."""
        span = self.size * width

        def hash_shingles(encoded: Column) -> Column:
            return F.transform(
                _starts(encoded, span, width),
                lambda start: _hash_shingle(encoded, start, span),
            )

        return bind_once(characters, hash_shingles)


class ArrowShingles(_Shingles):
    def band_buckets(self, lines: DataFrame) -> DataFrame:
        """Return `id` and LSH `buckets` per distinct line, without shuffling the text."""
        compute_buckets = partial(
            _compute_lsh_buckets, self.size, self.n_bands, np.array(self._bin_orders())
        )
        buckets = apply_text_udf(compute_buckets, "array<long>", F.col("line"))
        return lines.select("id", buckets.alias("buckets")).distinct()

    def jaccard(self) -> Similarity:
        build_sets = partial(_sorted_shingle_sets, self.size)

        def compute_keys(lines: pa.Array) -> pa.Array:
            return pa.array(build_sets(lines), pa.list_(pa.int64()))

        def score_pairs(lefts: pa.Array, rights: pa.Array) -> pa.Array:
            return pa.array(
                map(_jaccard, build_sets(lefts), build_sets(rights)), pa.float64()
            )

        return Jaccard(
            _unit_weight_elements(
                apply_text_udf(compute_keys, "array<long>", F.col("item"))
            ),
            lambda left, right: apply_text_udf(
                score_pairs, "double", left, F.make_valid_utf8(right)
            ),
        )


def _encode_fixed_width(line: Column) -> Column:
    """Encode as UTF-32 for constant-time indexing; UTF-8 strings must be scanned from the start."""
    return F.encode(F.make_valid_utf8(line), "UTF-32")


def _starts(characters: Column, span: int, stride: int) -> Column:
    return F.sequence(F.lit(1), _last_shingle_start(characters, span), F.lit(stride))


def _last_shingle_start(characters: Column, span: int) -> Column:
    return F.greatest(F.length(characters) - (span - 1), F.lit(1))


def _hash_shingle(characters: Column, start: Column, span: int) -> Column:
    return F.xxhash64(F.substring(characters, start, span))


def _unit_weight_elements(keys: Column) -> Callable[[DataFrame], DataFrame]:
    def explode_elements(items: DataFrame) -> DataFrame:
        columns = {"total": F.size("item"), "key": F.explode("item")}
        return (
            items.withColumn("item", evaluate_once(keys))
            .withColumns(columns)
            .drop("item")
        )

    return explode_elements


def _hashes(size: int, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of the concatenated lines and each line's start and end index."""
    characters, offsets = code_points(pc.utf8_rpad(lines, size, "\n"))
    return window_hashes(characters, size), np.column_stack(
        [offsets[:-1], offsets[1:] - size + 1]
    )


def _compute_lsh_buckets(
    size: int, n_bands: int, orders: np.ndarray, lines: pa.Array
) -> pa.Array:
    n_bins = len(orders)
    blocks = [
        _bin_minima(size, n_bins, lines[block])
        for block in split_batch(lines, _BLOCK_BYTES)
    ]
    signatures = (
        _fill_empty_bins(np.concatenate(blocks), orders)
        + np.arange(n_bins) * _BIN_WIDTH
    )
    bands = (
        mix64(signatures).reshape(len(lines), n_bins // n_bands, n_bands).sum(axis=1)
    )
    return pa.ListArray.from_arrays(np.arange(len(lines) + 1) * n_bands, bands.ravel())


def _bin_minima(size: int, n_bins: int, lines: pa.Array) -> np.ndarray:
    """Return the minimum hash per line and bin, with `_BIN_WIDTH` marking empty bins."""
    hashes, bounds = _hashes(size, lines)
    line_ids = np.repeat(np.arange(len(lines)), bounds[:, 1] - bounds[:, 0])
    binned = (
        hashes[np.arange(len(line_ids)) + line_ids * (size - 1)] & (_BIN_WIDTH - 1)
    ) * n_bins
    minima = np.full(len(lines) * n_bins, _BIN_WIDTH)
    np.minimum.at(
        minima, line_ids * n_bins + binned // _BIN_WIDTH, binned & (_BIN_WIDTH - 1)
    )
    return minima.reshape(len(lines), n_bins)


def _fill_empty_bins(minima: np.ndarray, orders: np.ndarray) -> np.ndarray:
    densified = minima.copy()
    line_ids, bin_ids = np.nonzero(minima == _BIN_WIDTH)
    for probe_bins in orders.T[1:]:
        densified[line_ids, bin_ids] = values = minima[line_ids, probe_bins[bin_ids]]
        line_ids = line_ids[values == _BIN_WIDTH]
        bin_ids = bin_ids[values == _BIN_WIDTH]
    return densified


def _sorted_shingle_sets(size: int, lines: pa.Array) -> list[np.ndarray]:
    hashes, bounds = _hashes(size, lines)
    sorted_hashes = (np.sort(hashes[start:end]) for start, end in bounds.tolist())
    return [
        values[np.append(True, values[1:] != values[:-1])] for values in sorted_hashes
    ]


def _jaccard(one: np.ndarray, other: np.ndarray) -> float:
    intersection_size = np.count_nonzero(other[other[:-1].searchsorted(one)] == one)
    return intersection_size / (len(one) + len(other) - intersection_size)
