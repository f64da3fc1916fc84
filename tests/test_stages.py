"""Test that saved stages are reused if and only if they are complete and up to date."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_comment,
    get_file_mtimes,
    settings,
    write_rows,
    write_tables,
)
from threadlens.plans.corpus import STAGE_DIR_CONF, Corpus
from threadlens.plans.stages import AsParquet, Input, Workspace, parquet_input
from threadlens.plans.training import TrainingStages
from threadlens.sources import schemas
from threadlens.tags import TAGS, THRESHOLDS

MODEL_STAGES = {f"model_{tag.name}" for tag in TAGS}


class InterruptedWriteFormat(AsParquet):
    def save(self, spark, rows, path):
        super().save(spark, rows.limit(1), path)
        raise InterruptedError


def unchanged(rows):
    return rows


def at_least(rows, min_score):
    return rows.filter(F.col("score") >= min_score)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs two chained stages in a shared folder and returns the log."""
    comments = [make_comment("a"), make_comment("b", score=9)]
    write_rows(tmp_path / "in" / "a.parquet", schemas.COMMENTS, comments)

    def run_stages(min_score=0, storage_format=None):
        workspace = Workspace(spark, f"{tmp_path}/stages")
        source = parquet_input(spark, schemas.COMMENTS, f"{tmp_path}/in")
        copy_stage = workspace.stage("copy", unchanged, source)
        popular_stage = workspace.stage(
            "popular", at_least, copy_stage, form=storage_format, min_score=min_score
        )
        for stage in (copy_stage, popular_stage):
            stage.get()
        return workspace.log()

    return run_stages


def test_rerun_loads_all_stages_without_rewriting_files(run, tmp_path):
    assert_same_rows(run(), [("copy", "built", 2), ("popular", "built", 2)])
    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(run(), [("copy", "loaded", 2), ("popular", "loaded", 2)])
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_changed_setting_rebuilds_only_affected_stage(run):
    run()
    assert_same_rows(run(min_score=5), [("copy", "loaded", 2), ("popular", "built", 1)])


@pytest.mark.parametrize(("file", "n_rows"), [("a.parquet", 1), ("b.parquet", 3)])
def test_rewritten_or_added_file_rebuilds_all_downstream_stages(
    run, tmp_path, file, n_rows
):
    run()
    write_rows(tmp_path / "in" / file, schemas.COMMENTS, [make_comment("c")])
    assert_same_rows(run(), [("copy", "built", n_rows), ("popular", "built", n_rows)])


def test_partially_written_stage_is_rebuilt(run):
    with pytest.raises(InterruptedError):
        run(storage_format=InterruptedWriteFormat())
    assert_same_rows(run(), [("copy", "loaded", 2), ("popular", "built", 2)])


def test_model_change_invalidates_scored_table(spark, tmp_path):
    corpus = Corpus(
        spark,
        write_tables(tmp_path / "tables", {"forum_comments": [make_comment("a")]}),
    )
    with settings(spark, {STAGE_DIR_CONF: f"{tmp_path}/stages"}):
        assert corpus.scored().first().demp_pred == 1
        intercepts = [{"tag": "demP", "intercept": -9.0}]
        path = tmp_path / "tables" / "tag_intercepts.parquet"
        write_rows(path, schemas.TABLES["tag_intercepts"], intercepts)
        assert corpus.scored().first().demp_pred == 0
        assert all(
            f"{tmp_path}/stages" in file for file in corpus.scored().inputFiles()
        )


def test_threshold_change_invalidates_scored_table(spark, tmp_path, monkeypatch):
    corpus = Corpus(
        spark, write_tables(tmp_path, {"forum_comments": [make_comment("a")]})
    )
    assert corpus.scored().first().demp_pred == 1
    monkeypatch.setitem(THRESHOLDS, "P", 0.6)
    assert corpus.scored().first().demp_pred == 0


@pytest.mark.parametrize(
    ("setting", "affected"),
    [
        (
            {"thresholds": THRESHOLDS | {"P": 0.5}},
            {"scored", *(m for m in MODEL_STAGES if "P" in m)},
        ),
        ({"max_iterations": 3}, {"validation", "scored", *MODEL_STAGES}),
        ({"strength": 0.5}, {"validation", "scored", *MODEL_STAGES}),
        ({"folds": 3}, {"validation"}),
        ({"seed": 1}, {"validation"}),
    ],
)
def test_training_setting_changes_cache_keys_of_affected_stages(
    spark, setting, affected
):
    def get_cache_keys(**overrides) -> set[tuple[str, str]]:
        inputs = Input("comments", list), Input("labels", list)
        stages = TrainingStages(Workspace(spark, "unused"), *inputs, **overrides)
        all_stages = [*stages.up_to_classifiers(), stages.validation, stages.scored]
        return {(stage.name, stage.key) for stage in all_stages}

    assert {
        name for name, _ in get_cache_keys(**setting) - get_cache_keys()
    } == affected


def test_different_steps_have_distinct_cache_keys(spark):
    source = Input("rows", list)
    workspace = Workspace(spark, "unused")
    steps = [
        source.through(unchanged),
        source.through(at_least, min_score=1),
        source.through(at_least, min_score=2),
        workspace.stage("same", unchanged, source),
        workspace.stage("same", at_least, source),
    ]
    assert len({step.key for step in steps}) == len(steps)
    for anonymous_func in (lambda rows: rows, partial(at_least, min_score=1)):
        with pytest.raises(TypeError, match="module-level"):
            source.through(anonymous_func)
        with pytest.raises(TypeError, match="module-level"):
            workspace.stage("stage", anonymous_func, source)
