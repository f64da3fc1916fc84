"""Shard balancing with longest-processing-time (LPT) scheduling.

LPT is sequential: it assigns the largest remaining group to the least-loaded shard. Groups of equal
size are interchangeable, so it can run on a histogram of sizes. A corpus of T bytes has fewer than
sqrt(2 T) distinct sizes, and individual groups are never collected to the driver.
"""

import heapq
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.cluster import (
    Scratch,
    MaterializedTable,
    fits_broadcast,
    materialize,
    save_table,
)
from threadlens.functions.reuse import temp_column_name
from threadlens.llm.columns import join_results

# `monotonically_increasing_id` stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def assign_shards(
    df: DataFrame, group_key: Column, size: Column, n_shards: int = 16
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based row index within each shard.

    Rows with the same `group_key` share a shard. Shards are balanced by total `size` using LPT, so
    the maximum load is at most 4/3 of the optimum. Ties between groups are broken by key hash, and
    ties between shards by lowest shard id.

    Null keys form a regular group, and null or negative sizes count as 0. Duplicate rows get
    separate slots. A group larger than the average shard gets its own shard, but is never forced
    into a single task. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    join_key = F.struct(group_key.alias("value"))
    total_size = F.sum(F.greatest(size.cast("long"), F.lit(0)))
    with Scratch(df.sparkSession) as scratch:
        groups = scratch.save(
            df.groupBy(join_key.alias("group")).agg(total_size.alias("size"))
        )
        shards = materialize(_assign_groups_to_shards(groups, n_shards), "group-shards")
    return _with_slots(
        join_results(df, join_key, shards, lambda result: {"shard": result["shard"]})
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet dataset partitioned as `shard=S/block=B`, with files sorted by slot."""
    block_col = temp_column_name(sharded, "block")
    blocks = sharded.withColumn(block_col, F.floor(F.col("slot") / rows_per_file))
    ordered = blocks.repartition("shard", block_col).sortWithinPartitions(
        "shard", block_col, "slot"
    )
    ordered.write.partitionBy("shard", block_col).parquet(path)


def schedule_groups(
    histogram: Iterable[tuple[int, int]], n_shards: int
) -> Iterator[list[int]]:
    """Yield per-shard group counts for each (size, group count), given in descending size order."""
    heap = [(0, shard) for shard in range(n_shards)]
    for size, count in histogram:
        shard_counts = [0] * n_shards
        if not size:
            shard_counts[heap[0][1]] = count
        elif count > 8 * n_shards:
            shard_counts = _fill_evenly(heap, size, count)
            heap = sorted(
                (load + size * shard_counts[shard], shard) for load, shard in heap
            )
        for _ in range(count - sum(shard_counts)):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            shard_counts[shard] += 1
        yield shard_counts


def _fill_evenly(loads: list[tuple[int, int]], size: int, count: int) -> list[int]:
    """Return per-shard group counts that fill shards to the highest level `count` groups can reach.

    This makes the same assignments as the heap, but in bulk rather than one group at a time.
    """
    shard_loads = [load for load, _ in sorted(loads, key=lambda entry: entry[1])]

    def count_to_level(level: int) -> list[int]:
        return [max(0, -((load - level) // size)) for load in shard_loads]

    levels = range(min(shard_loads), min(shard_loads) + size * count + 1)
    return count_to_level(
        levels[
            bisect_right(levels, count, key=lambda level: sum(count_to_level(level)))
            - 1
        ]
    )


def _assign_groups_to_shards(groups: MaterializedTable, n_shards: int) -> DataFrame:
    """Return `group, shard`, assigning each group by its rank among groups of the same size."""
    spark = groups.rows.sparkSession
    histogram = (
        groups.rows.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    bins = zip(
        histogram["size"].to_pylist(), histogram["count"].to_pylist(), strict=True
    )
    counts = np.fromiter(
        schedule_groups(bins, n_shards), np.dtype((np.int64, (n_shards,)))
    )
    ends = pa.ListArray.from_arrays(
        np.arange(len(counts) + 1) * n_shards, counts.cumsum(1).ravel()
    )
    shard_bounds = spark.createDataFrame(
        pa.table({"size": histogram["size"], "ends": ends})
    )
    if fits_broadcast(spark, counts.size):
        shard_bounds = F.broadcast(shard_bounds)

    # Partition by hash range to avoid skew when many groups share a size. Ranges preserve order.
    range_bits = max((groups.n_rows // 100_000).bit_length(), 4)
    hashed = groups.rows.withColumn(
        "range", F.shiftright(F.xxhash64("group"), 64 - range_bits)
    )
    range_window = Window.partitionBy("size", "range").orderBy(
        F.xxhash64("group"), "group"
    )
    ranked = (
        hashed.withColumn("place", F.row_number().over(range_window))
        .join(
            _with_row_offsets(hashed.groupBy("size", "range").count()),
            ["size", "range"],
        )
        .join(shard_bounds, "size")
    )
    preceding_ends = F.filter(
        "ends", lambda end: end < F.col("before") + F.col("place")
    )
    return ranked.select("group", F.size(preceding_ends).alias("shard"))


def _with_slots(sharded: DataFrame) -> DataFrame:
    """Add `slot` by numbering a shard's rows within each partition, offset by earlier partitions.

    The numbered rows are materialized first so that their ids are stable across reads.
    """
    sorted_df = sharded.sortWithinPartitions("shard")
    numbered = materialize(
        sorted_df.withColumn("slot", F.monotonically_increasing_id()), "shards"
    )
    partition_id = F.shiftright("slot", _ROW_BITS).alias("task")
    partition_stats = numbered.groupBy("shard", partition_id).agg(
        F.count("*"), F.min("slot")
    )
    offsets = _with_row_offsets(
        partition_stats.toDF("shard", "task", "count", "first")
    ).select(
        F.struct("shard", "task").alias("part"),
        (F.col("before") - F.col("first")).alias("shift"),
    )
    return join_results(
        numbered,
        F.struct("shard", partition_id),
        save_table(offsets, "slot-shifts").join_side,
        lambda result: {"slot": F.col("slot") + result["shift"]},
    )


def _with_row_offsets(counts: DataFrame) -> DataFrame:
    """Add `before`, the exclusive running total of `count`.

    The window is partitioned by the first column and ordered by the second.
    """
    running_total = F.sum("count").over(
        Window.partitionBy(counts[0]).orderBy(counts[1])
    )
    return counts.withColumn("before", running_total - F.col("count"))
