"""End-to-end tests of the pipeline and CLI commands, from synthetic raw files to reports."""

import csv
import json
import math
import shutil
from pathlib import Path

import pytest

from tests.support import (
    NEW_YEAR_TIMESTAMP,
    assert_same_rows,
    make_comment,
    get_file_mtimes,
    write_lines,
    write_tables,
)
from threadlens import cli
from threadlens.functions.dates import SECONDS_PER_DAY
from threadlens.operators.timeline import daily_sentiment
from threadlens.plans.full_run import SentimentRun
from threadlens.plans.reporting import read_daily_reports, summarize_reports
from threadlens.plans.saved_models import SavedModel, deploy_model
from threadlens.plans.stages import AsJson, Workspace
from threadlens.sources.dumps import LABEL_HEADER
from threadlens.sources.report_files import ReportFolder
from threadlens.tags import TAGS

OPINIONS = [
    ("what a fine idea", 1),
    ("such an awful mess", -1),
    *[("see you there", 0)] * 6,
]


@pytest.fixture(scope="module")
def raw(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("raw")
    comments, ratings = [], [LABEL_HEADER]
    for i, (body, stance) in enumerate(OPINIONS * 15):
        created_utc = NEW_YEAR_TIMESTAMP - i % 3 * SECONDS_PER_DAY
        comments.append(
            make_comment(
                f"c{i}", body, created_utc=created_utc, author_flair_text="Utah"
            )
        )
        ratings.append(f"c{i},{stance},0,0")
    write_lines(
        folder / "comments" / "a.json", [*map(json.dumps, comments), '{"id":"cut']
    )
    write_lines(
        folder / "submissions" / "a.json",
        ['{"id":"a","title":"Yes, \\"no\\"","score":3}'],
    )
    write_lines(folder / "labels" / "a.csv", ratings[:81])
    return folder


@pytest.fixture(scope="module")
def output(spark, raw, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("run")
    cli.main(["run", str(raw), str(folder)])
    return folder


def load_scored_table(spark, raw: Path, stages_dir: Path):
    return SentimentRun.from_dumps(
        Workspace(spark, str(stages_dir)), str(raw)
    ).report_inputs()[0]


def read_report_csv(spark, output_dir: Path, report_name: str) -> list[dict]:
    files = Path(
        ReportFolder(spark, f"{output_dir}/reports").location(), report_name
    ).glob("*.csv")
    return [
        row
        for file in sorted(files)
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_run_learns_labels_and_writes_all_reports(spark, raw, output):
    reports = ReportFolder(spark, f"{output}/reports")
    scored_df = load_scored_table(spark, raw, output / "stages")
    assert len(reports.read()) == 34 and "body" not in scored_df.columns
    assert_same_rows(read_daily_reports(reports), daily_sentiment(scored_df))

    assert [
        list(row.values())
        for row in read_report_csv(spark, output, "sentiment-time-dem")
    ] == [
        ["dem", date, "40", "0.125", "0.125"]
        for date in ("2016-12-30", "2016-12-31", "2017-01-01")
    ]
    assert [row["title"] for row in read_report_csv(spark, output, "top_10-demP")] == [
        'Yes, "no"'
    ]
    assert [
        row["state"] for row in read_report_csv(spark, output, "map_data_demN")
    ] == ["Utah"]


def test_rerun_does_not_rewrite_stages_or_model(raw, output):
    mtimes_before = [get_file_mtimes(output / name) for name in ("stages", "model")]
    cli.main(["run", str(raw), str(output)])
    assert [
        get_file_mtimes(output / name) for name in ("stages", "model")
    ] == mtimes_before


def test_run_resumed_after_interrupted_save_matches_uninterrupted_run(
    spark, raw, output, tmp_path, monkeypatch
):
    def fail_on_gop_model_save(self, spark, value, path, original_save=AsJson.save):
        if "/model_gopP/" in path:
            write_lines(Path(path, "value.json"), ['{"tag": "go'])
            raise InterruptedError
        original_save(self, spark, value, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AsJson, "save", fail_on_gop_model_save)
        load_scored_table(spark, raw, tmp_path)
    mtimes_before = get_file_mtimes(tmp_path)

    resumed_workspace = Workspace(spark, str(tmp_path))
    scored_df, _ = SentimentRun.from_dumps(resumed_workspace, str(raw)).report_inputs()
    built_stages = [
        stage.name
        for stage, action in resumed_workspace.actions.items()
        if action == "built"
    ]
    assert built_stages == [
        "model_gopP",
        "model_gopN",
        "model_djtP",
        "model_djtN",
        "scored",
    ]
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert_same_rows(scored_df, load_scored_table(spark, raw, output / "stages"))


def test_saved_model_scores_new_dump(spark, output, tmp_path, capsys):
    bodies = {
        "for": "What a fine idea!",
        "against": "Such an awful mess.",
        "neither": "see you",
    }
    write_lines(
        tmp_path / "new.json",
        [json.dumps(make_comment(*row)) for row in bodies.items()],
    )
    cli.main(["score", f"{output}/model", f"{tmp_path}/new.json", f"{tmp_path}/scored"])
    scored_df = spark.read.parquet(capsys.readouterr().out.split()[-1])
    assert_same_rows(
        scored_df.select("id", "demp_pred", "demn_pred"),
        [("for", 1.0, 0.0), ("against", 0.0, 1.0), ("neither", 0.0, 0.0)],
    )


def test_predictions_match_before_and_after_saving_model(spark, raw, output, tmp_path):
    vocabulary, classifiers = SavedModel(spark, f"{output}/model").load()
    model_copy = SavedModel(spark, f"{tmp_path}/model")
    workspace = Workspace(spark, str(tmp_path))
    assert_same_rows(
        deploy_model(workspace, vocabulary, classifiers, model_copy, f"{raw}/comments"),
        [
            (
                tag.name,
                tag.threshold,
                len(vocabulary),
                120,
                15 if tag.subject == "dem" else 0,
                0,
            )
            for tag in TAGS
        ],
    )


@pytest.mark.parametrize(
    ("command", "n_rows"), [("ingest", 121), ("watch", 121), ("sanitize", 120)]
)
def test_file_commands_print_output_table_path(
    spark, raw, tmp_path, capsys, command, n_rows
):
    cli.main([command, f"{raw}/comments", str(tmp_path)])
    assert spark.read.parquet(capsys.readouterr().out.split()[-1]).count() == n_rows


def test_listed_query_can_be_run_and_saved(spark, awkward, tmp_path, capsys):
    cli.main(["list"])
    assert "\ndaily_sentiment: " in capsys.readouterr().out
    cli.main(
        ["query", "daily_sentiment", awkward.folder, "--output", f"{tmp_path}/daily"]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/daily"), daily_sentiment(awkward.scored())
    )


def test_report_command_requires_only_saved_tables(
    spark, raw, output, tmp_path, capsys
):
    # Use standalone copies that do not depend on the raw dumps or saved stages.
    load_scored_table(spark, raw, output / "stages").write.parquet(f"{tmp_path}/scored")
    (submissions_dir,) = (output / "stages" / "submissions").glob("*/data-*")
    shutil.copytree(submissions_dir, tmp_path / "submissions")
    mtimes_before = get_file_mtimes(tmp_path)

    cli.main(
        [
            "report",
            *(f"{tmp_path}/{name}" for name in ("scored", "submissions", "reports")),
        ]
    )
    assert capsys.readouterr().out.split()[-1] == f"{tmp_path}/reports/set-000001"
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    folders = (ReportFolder(spark, f"{root}/reports") for root in (tmp_path, output))
    assert_same_rows(*map(summarize_reports, folders))


def test_catalog_queries_can_use_published_model(spark, output, tmp_path, capsys):
    comments = [make_comment(str(stance), body) for body, stance in OPINIONS[:3]]
    tables_dir = write_tables(tmp_path / "tables", {"forum_comments": comments})
    cli.main(["publish", f"{output}/model"])
    model_dir = capsys.readouterr().out.split()[-1]
    cli.main(
        [
            "query",
            "score_comments",
            tables_dir,
            "--model",
            model_dir,
            "--output",
            f"{tmp_path}/flags",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/flags").select(
            "id", "demp_pred", "demn_pred", "gopp_pred"
        ),
        [("1", 1.0, 0.0, 0.0), ("-1", 0.0, 1.0, 0.0), ("0", 0.0, 0.0, 0.0)],
    )
    intercepts = spark.read.parquet(f"{model_dir}/tag_intercepts.parquet").collect()
    assert all(math.isfinite(row.intercept) for row in intercepts)
