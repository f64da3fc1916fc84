"""Tests for physical plan properties that only matter at scale."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from tests.support import make_comment, settings, write_tables
from threadlens.cluster import MaterializedTable
from threadlens.functions import counting
from threadlens.operators.comments import prepare_comments
from threadlens.operators.scoring import score
from threadlens.operators.vocabulary import tokenize
from threadlens.queries import inputs, replies, reports, scoring, text, training

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_scoring_is_single_pass_without_shuffle(awkward, plan_of):
    plan = plan_of(
        score(prepare_comments(awkward.table("forum_comments")), awkward.model())
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "PushedFilters: [IsNotNull(body)" in plan


def test_tokenization_runs_in_jvm_without_shuffle(awkward, plan_of):
    plan = plan_of(tokenize(awkward.table("forum_comments")))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_report_scan_prunes_unused_columns(spark, awkward_folder, plan_of):
    plan = plan_of(reports.daily_sentiment(spark, awkward_folder))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.findall(r"(\w+)(?<!_pred)#", scanned_columns) == ["created_utc"]
    assert plan.count("Exchange") == 1 and "partial_count" in plan


@pytest.mark.parametrize(
    "query",
    [reports.top_threads, reports.divisive_threads_by_month, text.trending_terms],
)
def test_top_n_limit_is_applied_before_shuffle(
    spark, awkward_folder, plan_of, monkeypatch, query
):
    # Materializing the top-N rows before the title join would hide the limit from the final plan.
    monkeypatch.setattr(
        "threadlens.operators.threads.save_table",
        lambda df, _: MaterializedTable(df, 0),
    )
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(query(spark, awkward_folder))
    )


@pytest.mark.parametrize(
    "query", [scoring.flag_driving_terms, reports.sampled_monthly_sentiment]
)
def test_scoring_udf_is_evaluated_once(spark, awkward_folder, plan_of, query):
    assert plan_of(query(spark, awkward_folder)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "query",
    [
        inputs.sentiment_by_later_fate,
        reports.sentiment_by_submission_score,
        reports.sentiment_by_thread_age,
        reports.link_host_sentiment,
        replies.reply_sentiment_transitions,
    ],
)
def test_broadcast_is_not_forced_for_unbounded_tables(
    spark, awkward_folder, plan_of, query
):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        assert not re.search(
            "Broadcast|Cartesian", plan_of(query(spark, awkward_folder))
        )


def test_submission_score_join_does_not_broadcast(spark, awkward_folder, plan_of):
    assert "Broadcast" not in plan_of(
        reports.sentiment_by_submission_score(spark, awkward_folder)
    )


def test_label_join_broadcasts_only_bounded_filter_and_shuffles_few_unlabelled_rows(
    spark, sample, plan_of
):
    with settings(
        spark, {"spark.sql.adaptive.enabled": "false"} | NO_AUTO_BROADCAST_CONF
    ):
        labelled_df = training.labelled_comments(spark, sample.folder)
        n_labelled = len(labelled_df.collect())
    (broadcast_join,) = re.findall("BroadcastHashJoin.*", plan_of(labelled_df))
    assert "filter_word" in broadcast_join

    node = labelled_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    n_shuffled = node.metrics().apply("shuffleRecordsWritten").value()
    assert "body" in node.output().toString()
    assert 0 < n_shuffled < 1.2 * n_labelled < sample.comments().count() / 5


def test_thread_age_join_splits_skewed_partition(spark, tmp_path, plan_of):
    comments = [
        make_comment(f"c{n}", link_id=f"t3_{n % 3 and n % 500}", created_utc=n)
        for n in range(9_000)
    ]
    submissions = [{"id": str(n), "created_utc": 0} for n in range(500)]
    folder = write_tables(
        tmp_path, {"forum_comments": comments, "submissions": submissions}
    )
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, NO_AUTO_BROADCAST_CONF | skew_join_conf):
        report_df = reports.sentiment_by_thread_age(spark, folder)
        assert sum(row.n_comments for row in report_df.collect()) == 3 * len(comments)
    final_plan = plan_of(report_df).split("Initial Plan")[0]
    assert "skew=true" in final_plan
    assert final_plan.count("Exchange hashpartitioning(link_id") == 2


@pytest.mark.parametrize(
    "query",
    [
        reports.top_threads_backfilled,
        reports.divisive_threads_by_month,
        reports.sentiment_spike_days,
    ],
)
def test_submissions_are_filtered_before_titles_are_shuffled(
    spark, awkward_folder, plan_of, query
):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        aggregate_input_plan = plan_of(query(spark, awkward_folder)).split(
            "partial_min(title"
        )[1]
    assert re.search("BroadcastHashJoin .*LeftSemi", aggregate_input_plan)
    assert "Exchange hashpartitioning" not in aggregate_input_plan


def test_task_code_unpickles_without_package_installed():
    unpickle_script = "import pickle, sys; sys.modules['threadlens'] = None; pickle.load(sys.stdin.buffer)"
    pickled_func = cloudpickle.dumps(counting.tally_batches)
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_func,
        check=True,
        timeout=60,
    )
