"""Train many logistic regressions on one dataset, keeping their weights on the executors.

The training rows are cached once, and the fit states form a second, partitioned RDD. Each pass
evaluates every data split against every group of fits, then shuffles the summed gradients to the
fits' partitions for the next optimizer step. The driver receives only a count of active fits.

The objective, initialization and optimizer steps match Spark ML's `LogisticRegression`, which
instead collects one value per term to the driver for every evaluation of every fit.
"""

import math
import pickle
import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.cluster import Scratch
from threadlens.functions.counting import matrix_to_list_array
from threadlens.functions.descent import LbfgsOptimizer
from threadlens.functions.vectors import nonzero_indices, nonzero_values

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An active fit keeps up to 26 values per weight in executor storage.
CONCURRENT_FITS_CONF = "spark.threadlens.concurrentFits"
_MAX_CONCURRENT_WEIGHTS = 8_000_000
_WEIGHTS_PER_TASK = 700_000
# Each pass is a Spark job, so tasks that evaluate fewer rows would be mostly overhead.
_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 500_000
# Small enough for a block's entries to fit in the CPU cache.
_ROWS_PER_BLOCK = 1_000
_CELLS_PER_RECORD = 2_000_000
_PASSES_PER_SAVE = 32
# Pickled arrays gain nothing from being serialized and compressed again.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# A variance below this fraction of the squared mean is rounding error on a constant feature.
_ROUNDING_TOLERANCE = 1e-10


class RegressionSpec(NamedTuple):
    """Settings for one regression: a binary label's index, L2 penalty and optional held-out fold.

    With `balanced_softmax`, the label may have several classes, all weighted equally.
    """

    label: int
    strength: float
    max_iterations: int
    held_out: int | None = None
    balanced_softmax: bool = False


class TrainingDataset:
    """Cached rows of term counts, labels and a fold. See `training_rows`."""

    def __init__(
        self, spark: SparkSession, records: RDD, n_terms: int, scratch: Scratch
    ):
        self._spark = spark
        self._records = records
        self._n_terms = n_terms
        self._scratch = scratch
        self._sizes = records.map(_count_classes).fold(Counter(), Counter.__add__)

    def class_sizes(self, label: int, held_out: int | None = None) -> Counter:
        """Count the rows in each class of a label, excluding the `held_out` fold."""
        sizes = Counter()
        for (label_index, fold, value), n_rows in self._sizes.items():
            if label_index == label and fold != held_out:
                sizes[value] += n_rows
        return sizes

    def fit(self, specs: Sequence[RegressionSpec]) -> RDD:
        """Fit each regression and return its index and a row of raw weights, intercept last.

        A softmax has one such row per class, in ascending order. A single-class label gets zero
        weights and an infinite intercept.
        """
        default_limit = max(1, _MAX_CONCURRENT_WEIGHTS // (self._n_terms + 1))
        limit = int(self._spark.conf.get(CONCURRENT_FITS_CONF, str(default_limit)))
        fit_args = [
            *enumerate(
                (spec, self.class_sizes(spec.label, spec.held_out)) for spec in specs
            )
        ]
        batches = [
            self._fit_together(fit_args[i : i + limit])
            for i in range(0, len(fit_args), limit)
        ]
        sc = self._spark.sparkContext
        return sc.union(batches) if batches else sc.emptyRDD()

    def held_out_margins(self, groups: Sequence[Sequence[RegressionSpec]]) -> DataFrame:
        """Fit groups of regressions and score each group's shared held-out fold.

        Each output row has a `group` index, and `labels` and `margins` arrays in the order of that
        group's regressions.
        """
        specs = [spec for group in groups for spec in group]
        group_ids = [group_id for group_id, group in enumerate(groups) for _ in group]
        n_partitions = math.ceil(len(specs) * (self._n_terms + 1) / _WEIGHTS_PER_TASK)
        models = self.fit(specs).groupBy(
            lambda model: group_ids[model[0]], min(n_partitions, len(groups))
        )
        pairs = self._splits(len(groups), models.getNumPartitions()).cartesian(models)
        serialized = pairs.flatMap(
            lambda pair: _score_held_out_fold(groups, pair[0], *pair[1])
        )
        return self._spark.createDataFrame(serialized, "batch binary").mapInArrow(
            lambda batches: (
                pickle.loads(blob.as_py()) for batch in batches for blob in batch[0]
            ),
            "group long, labels array<int>, margins array<double>",
        )

    def _fit_together(self, fit_args: list[tuple]) -> RDD:
        n_fits, n_terms = len(fit_args), self._n_terms
        min_groups = math.ceil(n_fits * (n_terms + 1) / _WEIGHTS_PER_TASK)
        # Each data split shuffles a full gradient, so use spare cores for more fit groups instead.
        n_groups = min(n_fits, max(min_groups, self._n_tasks(n_fits) // 2))
        splits = self._splits(n_fits, n_groups)
        args_rdd = self._spark.sparkContext.parallelize(fit_args, 1).partitionBy(
            n_groups
        )
        fits = args_rdd.mapValues(lambda args: _FitState(*args, n_terms))
        persisted, n_passes = [], 0
        try:
            while True:
                trials = fits.persist(_STORAGE_LEVEL).mapPartitions(_get_active_trials)
                persisted += [fits, trials.persist(_STORAGE_LEVEL)]
                if not trials.count():
                    return self._scratch.save_objects(
                        fits.mapValues(lambda fit: fit.weights)
                    )
                while len(persisted) > 2:
                    persisted.pop(0).unpersist()
                sums = (
                    splits.cartesian(trials)
                    .mapPartitions(_compute_partial_sums)
                    .partitionBy(n_groups)
                )
                # Both RDDs share a partitioner, so the fits are not shuffled.
                combined = (
                    sums.mapPartitions(_merge_partial_sums, True)
                    .union(fits)
                    .partitionBy(n_groups)
                )
                fits, n_passes = combined.mapPartitions(_step_fits, True), n_passes + 1
                if n_passes % _PASSES_PER_SAVE == 0:
                    fits = self._scratch.save_objects(fits).partitionBy(n_groups)
        finally:
            for rdd in persisted:
                rdd.unpersist()

    def _n_tasks(self, n_scans: int) -> int:
        max_tasks = math.ceil(
            n_scans * self.class_sizes(0).total() / _MIN_ROWS_PER_TASK
        )
        return min(max_tasks, self._spark.sparkContext.defaultParallelism)

    def _splits(self, n_scans: int, n_groups: int) -> RDD:
        n_splits_by_size = math.ceil(self.class_sizes(0).total() / _MAX_ROWS_PER_TASK)
        n_splits_by_cores = math.ceil(self._n_tasks(n_scans) / n_groups)
        return self._records.coalesce(max(1, n_splits_by_size, n_splits_by_cores))


@contextmanager
def training_rows(
    rows: DataFrame, n_terms: int, labels: Sequence[Column | str]
) -> Iterator[TrainingDataset]:
    """Cache the `features`, integer `labels` and optional `fold` until the context exits."""
    counts = nonzero_values("features")
    terms = F.coalesce(nonzero_indices("features"), F.transform(counts, lambda _, i: i))
    fold = F.col("fold") if "fold" in rows.columns else F.lit(0)
    fold_and_labels = F.array(fold, *labels).cast("array<int>")
    sparse_rows = rows.select(terms, counts, fold_and_labels).toDF(
        "terms", "counts", "marks"
    )
    serialized = sparse_rows.mapInArrow(
        partial(_serialize_blocks, n_terms), "record binary"
    )
    records = serialized.rdd.map(lambda row: row.record).persist(_STORAGE_LEVEL)
    try:
        with Scratch(rows.sparkSession) as scratch:
            yield TrainingDataset(rows.sparkSession, records, n_terms, scratch)
    finally:
        records.unpersist()


class _SparseBlock:
    """Sparse rows from a single fold, each with a trailing 1 for the intercept."""

    def __init__(self, terms, counts, lengths, fold_and_labels):
        self.terms = terms.astype(np.intp)
        self.counts = counts.astype(float)
        self.lengths = lengths
        self.starts = np.cumsum(lengths) - lengths
        self.fold = int(fold_and_labels[0, 0])
        self.labels = fold_and_labels[:, 1:]

    def margins(self, weights: Iterable[np.ndarray]) -> np.ndarray:
        products = (weight_row.take(self.terms) * self.counts for weight_row in weights)
        return np.array([np.add.reduceat(product, self.starts) for product in products])

    def add_per_term(
        self, sums: np.ndarray, row_factors: np.ndarray, counts: np.ndarray
    ) -> None:
        np.add.at(sums, self.terms, np.repeat(row_factors, self.lengths) * counts)


class _FitState:
    """State of one fit. `weights` apply to raw counts; the optimizer uses standardized features."""

    def __init__(self, spec: RegressionSpec, sizes: Counter, n_terms: int):
        self.regression = spec
        self.sizes = sizes
        self.is_done = len(sizes) < 2
        self._descent = None
        if self.is_done:
            intercepts = [math.inf if sizes[1] else -math.inf]
        elif spec.balanced_softmax:
            intercepts = [0.0] * len(sizes)
        else:
            intercepts = [math.log(sizes[1] / sizes[0])]
        self.weights = np.column_stack(
            [np.zeros((len(intercepts), n_terms)), intercepts]
        )

    def trial(self) -> tuple:
        return self.regression, self.sizes, self.weights, self._descent is None

    def advance(self, sums: np.ndarray) -> None:
        """Step the optimizer, given `_compute_partial_sums` for the `trial` summed over all rows."""
        loss = sums[0]
        gradient = sums[1:].reshape(-1, self.weights.shape[1])
        if self._descent is None:
            self._standardise(*gradient[-2:, :-1])
            self._descent = LbfgsOptimizer(self.weights, self.regression.max_iterations)
            gradient = gradient[:-2]
        reg_param = self.regression.strength
        coefficients = self._descent.trial[:, :-1]
        scaled_gradient = (
            gradient[:, :-1] - gradient[:, -1:] * self._mean
        ) * self._scale
        self._descent.advance(
            loss + reg_param / 2 * np.vdot(coefficients, coefficients),
            np.column_stack(
                [scaled_gradient + reg_param * coefficients, gradient[:, -1]]
            ),
        )
        trial, self.is_done = self._descent.trial, self._descent.is_done
        raw_weights = trial[:, :-1] * self._scale
        self.weights = np.column_stack(
            [raw_weights, trial[:, -1] - raw_weights @ self._mean]
        )

    def _standardise(self, mean: np.ndarray, mean_square: np.ndarray) -> None:
        n_rows = self.sizes.total()
        if self.regression.balanced_softmax:
            # Use the effective sample size of the class-weighted rows.
            n_rows = len(self.sizes) ** 2 / sum(
                1 / size for size in self.sizes.values()
            )
        variance = (mean_square - mean**2) * n_rows / (n_rows - 1)
        self._mean = mean
        self._scale = (
            np.where(variance > _ROUNDING_TOLERANCE * mean**2, variance, np.inf) ** -0.5
        )


def _accumulate_block(sums: np.ndarray, block: _SparseBlock, trial: tuple) -> None:
    """Add a block's contribution to the mean loss, gradient and (first pass) feature moments."""
    spec, sizes, weights, is_first_pass = trial
    if block.fold == spec.held_out:
        return
    margins = block.margins(weights)
    labels = block.labels[:, spec.label]
    sample_weights = np.full(len(labels), 1 / sizes.total())
    if spec.balanced_softmax:
        classes, n_rows = np.array(sorted(sizes.items())).T
        targets = classes[:, None] == labels
        log_sum_exp = np.logaddexp.reduce(margins)
        sample_weights *= (n_rows.mean() / n_rows) @ targets
    else:
        targets = labels
        log_sum_exp = np.logaddexp(0, margins[0])
    sums[0] += sample_weights @ (log_sum_exp - (targets * margins).sum(axis=0))
    residuals = sample_weights * (np.exp(margins - log_sum_exp) - targets)
    term_sums = sums[1:].reshape(-1, weights.shape[1])
    for class_index, class_residuals in enumerate(residuals):
        block.add_per_term(term_sums[class_index], class_residuals, block.counts)
    if is_first_pass:
        block.add_per_term(term_sums[-2], sample_weights, block.counts)
        block.add_per_term(term_sums[-1], sample_weights, block.counts**2)


def _split_by_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folds = pc.list_element(batch["marks"], 0)
        for fold in folds.unique():
            rows = batch.filter(pc.equal(folds, fold))
            for start in range(0, len(rows), _ROWS_PER_BLOCK):
                yield rows.slice(start, _ROWS_PER_BLOCK)


def _serialize_blocks(
    n_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pickle several blocks into each record, since the weights are reread for every record."""
    blocks = []
    for batch in _split_by_fold(batches):
        terms, counts, fold_and_labels = (
            column.flatten().to_numpy() for column in batch.columns
        )
        lengths = batch["terms"].value_lengths().to_numpy()
        row_ends = np.cumsum(lengths)
        counts_u16 = counts.astype(np.uint16)
        counts = np.insert(
            counts_u16 if np.array_equal(counts_u16, counts) else counts, row_ends, 1
        )
        terms = np.insert(terms, row_ends, n_terms)
        blocks.append(
            (terms, counts, lengths + 1, fold_and_labels.reshape(len(batch), -1))
        )
        if sum(len(block[0]) for block in blocks) >= _CELLS_PER_RECORD:
            yield pa.record_batch({"record": [pickle.dumps(blocks)]})
            blocks = []
    if blocks:
        yield pa.record_batch({"record": [pickle.dumps(blocks)]})


def _deserialize_blocks(record: bytes) -> Iterator[_SparseBlock]:
    return (_SparseBlock(*arrays) for arrays in pickle.loads(record))


def _count_classes(record: bytes) -> Counter:
    sizes = Counter()
    for block in _deserialize_blocks(record):
        for label_index, labels in enumerate(block.labels.T):
            for value, n_rows in Counter(labels.tolist()).items():
                sizes[label_index, block.fold, value] += n_rows
    return sizes


def _get_active_trials(fits: Iterable[tuple[int, _FitState]]) -> list[dict]:
    active_trials = {fit_id: fit.trial() for fit_id, fit in fits if not fit.is_done}
    return [active_trials] if active_trials else []


def _compute_partial_sums(
    pairs: Iterable[tuple[bytes, dict]],
) -> Iterable[tuple[int, np.ndarray]]:
    sums = {}
    for record, trials in pairs:
        for fit_id, trial in trials.items():
            if fit_id not in sums:
                *_, weights, is_first_pass = trial
                sums[fit_id] = np.zeros(
                    1 + (len(weights) + 2 * is_first_pass) * weights.shape[1]
                )
            for block in _deserialize_blocks(record):
                _accumulate_block(sums[fit_id], block, trial)
    return sums.items()


def _merge_partial_sums(
    parts: Iterable[tuple[int, np.ndarray]],
) -> Iterable[tuple[int, np.ndarray]]:
    totals = {}
    for fit_id, partial_sum in parts:
        totals[fit_id] = totals.get(fit_id, 0) + partial_sum
    return totals.items()


def _step_fits(sums_and_fits: Iterable[tuple]) -> Iterator[tuple[int, _FitState]]:
    sums, fits = {}, {}
    for fit_id, value in sums_and_fits:
        (sums if isinstance(value, np.ndarray) else fits)[fit_id] = value
    for fit_id, fit in fits.items():
        if not fit.is_done:
            fit.advance(sums[fit_id])
        yield fit_id, fit


def _score_held_out_fold(
    groups: Sequence[Sequence[RegressionSpec]],
    record: bytes,
    group: int,
    models: Iterable[tuple],
) -> Iterator[tuple[bytes]]:
    weights = [model_weights[0] for _, model_weights in sorted(models)]
    label_indices = [spec.label for spec in groups[group]]
    for block in _deserialize_blocks(record):
        if block.fold == groups[group][0].held_out:
            columns = {
                "group": np.full(len(block.labels), group),
                "labels": matrix_to_list_array(block.labels[:, label_indices]).cast(
                    pa.list_(pa.int32())
                ),
                "margins": matrix_to_list_array(block.margins(weights).T),
            }
            yield (pickle.dumps(pa.record_batch(columns)),)
