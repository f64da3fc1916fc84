"""Test sharding against a greedy reference scheduler that assigns one group at a time."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.support import assert_same_rows, settings
from threadlens.cluster import create_local_df
from threadlens.llm import queries
from threadlens.llm.sharding import assign_shards, schedule_groups, write_shards


def reference_schedule(sizes, n_shards: int) -> Counter:
    """Return group counts by (size, shard), assigning largest first to the least-loaded shard."""
    loads, group_counts = [0] * n_shards, Counter()
    for size in sorted(sizes, reverse=True):
        shard = loads.index(min(loads))
        loads[shard] += size
        group_counts[size, shard] += 1
    return group_counts


def assert_valid_shard_assignment(rows: list[tuple], n_shards: int) -> None:
    """Check (group, size, shard, slot) rows for co-location, balance and contiguous slots."""
    group_sizes = Counter()
    shard_by_group = {}
    slots_by_shard = defaultdict(list)
    for group, size, shard, slot in rows:
        group_sizes[group] += max(size or 0, 0)
        assert shard_by_group.setdefault(group, shard) == shard
        slots_by_shard[shard].append(slot)
    group_counts = Counter(
        (group_sizes[group], shard) for group, shard in shard_by_group.items()
    )
    assert group_counts == reference_schedule(group_sizes.values(), n_shards)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("n_shards", [1, 3, 16])
def test_histogram_schedule_matches_per_group_schedule(n_shards):
    rng = random.Random(n_shards)
    histogram = [
        (9_000, 1),
        *((size, rng.choice([1, 2, 400])) for size in range(30, -1, -1)),
    ]
    group_counts = {
        (size, shard): count
        for (size, _), shard_counts in zip(
            histogram, schedule_groups(histogram, n_shards), strict=True
        )
        for shard, count in enumerate(shard_counts)
        if count
    }
    assert group_counts == reference_schedule(
        Counter(dict(histogram)).elements(), n_shards
    )


def test_scheduling_scales_to_a_trillion_equal_sized_groups():
    assert list(schedule_groups([(10, 1), (2, 10**12 + 5)], 2)) == [
        [1, 0],
        [10**12 // 2, 10**12 // 2 + 5],
    ]


@pytest.mark.parametrize(
    "overrides", [{}, support.NO_BROADCAST_CONF], ids=["broadcast", "joined"]
)
def test_skewed_groups_are_not_split_across_shards(spark, overrides):
    rng = random.Random(0)
    rows = [
        (rng.randrange(900), rng.choice([None, -1, *range(20)])) for _ in range(2_000)
    ]
    df = create_local_df(spark, rows + [(None, 3)] * 1_000, "family int, bytes int")
    with settings(spark, overrides):
        sharded_rows = assign_shards(df, F.col("family"), F.col("bytes"), 5).collect()
    assert Counter(row[:2] for row in sharded_rows) == Counter(map(tuple, df.collect()))
    assert_valid_shard_assignment(sharded_rows, 5)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(spark.range(50), F.col("id"), F.lit(1), 2)
    write_shards(sharded_df, f"{tmp_path}/shards", rows_per_file=10)
    files = sorted(tmp_path.glob("shards/shard=1/block=*/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(25))


def test_handles_edge_case_rows(spark):
    group_col = F.col("text")
    size_col = F.octet_length("text")
    rows = assign_shards(
        support.create_edge_case_documents(spark), group_col, size_col, 3
    ).collect()
    support.assert_other_columns_preserved(rows, "shard", "slot")
    assert Counter(row[:2] for row in rows) == Counter(support.EDGE_CASE_ROWS)
    assert_valid_shard_assignment(
        [(r.text, len((r.text or "").encode()), *r[-2:]) for r in rows], 3
    )
    assert (
        assign_shards(
            support.create_documents_df(spark, []), group_col, size_col
        ).collect()
        == []
    )


def test_assigns_sample_documents_to_balanced_shards(spark, sample_folder):
    result = queries.balanced_shards(spark, sample_folder)
    assert_valid_shard_assignment(
        result.select("text_crc32", "size", "shard", "slot").collect(), 16
    )
    docs = queries.read_documents(spark, sample_folder).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in docs
    ]
    assert_same_rows(result.drop("shard", "slot"), expected)
