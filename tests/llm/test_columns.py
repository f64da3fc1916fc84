"""Test shuffle behavior when joining results that are too large to broadcast."""

import re

from pyspark.sql import functions as F

from tests.llm import support
from tests.support import assert_same_rows, settings
from threadlens.cluster import BROADCAST_ROWS_SETTING, materialize, save_table
from threadlens.llm.columns import join_results, join_sparse_results


def test_text_used_only_for_join_key_is_not_shuffled(spark):
    docs = materialize(
        support.create_documents_from_texts(spark, ["a", "bb"]), "documents"
    )
    with settings(spark, support.NO_BROADCAST_CONF):
        joined_df = join_results(
            docs, F.length("text"), spark.range(2), lambda matched: {"n": matched["id"]}
        )
        projected_df = joined_df.drop("text")
        assert not re.search("Exchange.*text", support.get_executed_plan(projected_df))
        assert_same_rows(projected_df, [(0, 1), (1, None)])


def test_sparse_join_attaches_large_arrays_without_shuffling_unmatched_documents(spark):
    docs = support.create_edge_case_documents(spark)
    join_key = F.col("doc_id")
    results = save_table(
        spark.range(5, 6).withColumn("list", F.lit([1, 2, 3])), "results"
    )
    with settings(spark, support.NO_BROADCAST_CONF | {BROADCAST_ROWS_SETTING: "3"}):
        joined_df = join_sparse_results(
            docs, join_key, results, lambda matched: {"list": matched["list"]}
        )
        assert support.get_executed_plan(joined_df).count("SortMergeJoin") == 1
        assert support.get_executed_plan(joined_df).count("BroadcastHashJoin") == 2
        rows = joined_df.collect()
    support.assert_other_columns_preserved(rows, "list")
    expected = [
        (doc_id, [1, 2, 3] if doc_id == 5 else None)
        for doc_id, _ in support.EDGE_CASE_ROWS
    ]
    assert_same_rows([(row.doc_id, row.list) for row in rows], expected)
