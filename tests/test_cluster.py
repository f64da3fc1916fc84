"""Test cluster utilities, including that scratch tables use storage shared by all executors."""

from unittest.mock import Mock

import pytest

from tests.support import list_scratch_tables, settings
from threadlens.cluster import (
    BROADCAST_ROWS_SETTING,
    Scratch,
    materialize,
    get_shared_dir,
    spread,
)
from threadlens.operators.membership import BLOOM_FILTER_WORDS_CONF, apply_bloom_filter
from threadlens.queries import replies, reports


def test_materialize_writes_to_configured_checkpoint_dir(spark, checkpoint_folder):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(checkpoint_folder in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    session = Mock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_local_session_reuses_temp_dir_without_setting_checkpoint_dir():
    session = Mock()
    session.sparkContext.master = "local[2]"
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    assert get_shared_dir(session) == get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_skips_repartition_when_input_has_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert spread(df) is df


def test_failed_job_cleans_up_only_its_own_scratch_tables(spark):
    existing_df = materialize(spark.range(3), "numbers")
    tables_before = list_scratch_tables(spark)
    with pytest.raises(InterruptedError), Scratch(spark) as scratch:
        assert [scratch.save(spark.range(n)).n_rows for n in (0, 5)] == [0, 5]
        raise InterruptedError
    assert list_scratch_tables(spark) == tables_before and existing_df.count() == 3


@pytest.mark.parametrize(
    ("query", "n_left"),
    [(reports.report_suite, 0), (replies.reply_subtree_sentiment, 1)],
)
def test_query_retains_only_scratch_tables_backing_its_result(
    spark, awkward_folder, query, n_left
):
    tables_before = list_scratch_tables(spark)
    assert query(spark, awkward_folder).collect()
    assert len(list_scratch_tables(spark) - tables_before) == n_left


def test_broadcast_row_threshold_is_inclusive(spark):
    with Scratch(spark) as scratch, settings(spark, {BROADCAST_ROWS_SETTING: "3"}):
        assert [scratch.save(spark.range(n)).is_small for n in (3, 4)] == [True, False]


@pytest.mark.parametrize(("max_words", "most_kept"), [("9999", 11_500), ("5", 100_000)])
def test_bloom_filter_has_no_false_negatives(spark, max_words, most_kept):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 10)
    with settings(spark, {BLOOM_FILTER_WORDS_CONF: max_words}):
        filtered_df = apply_bloom_filter(df, df.id, keys_df, 10_000)
    assert (
        filtered_df.filter("id % 10 = 0").count() == 10_000
        and filtered_df.count() <= most_kept
    )
