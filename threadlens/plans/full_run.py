"""End-to-end pipeline from raw files to classifiers, a scored table and all reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators.comments import prepare_comments
from threadlens.operators.states import us_states
from threadlens.plans.corpus import Corpus
from threadlens.plans.ingest import accepted, ingest
from threadlens.plans.reporting import write_reports
from threadlens.plans.saved_models import SavedModel
from threadlens.plans.stages import Input, Workspace
from threadlens.plans.training import TrainingStages
from threadlens.sources.report_files import ReportFolder


class SentimentRun:
    """Stages of the main pipeline. A restarted run loads completed stages and builds the rest."""

    def __init__(
        self, workspace: Workspace, comments: Input, submissions: Input, labels: Input
    ):
        self._sources = (comments, submissions, labels)
        self._submissions = submissions
        self.stages = TrainingStages(workspace, comments, labels)

    @classmethod
    def from_dumps(cls, workspace: Workspace, folder: str) -> "SentimentRun":
        """Create a run from raw files in the `comments`, `submissions` and `labels` subfolders."""
        kinds = ("comments", "submissions", "labels")
        sources = [
            ingest(workspace, kind, f"{folder}/{kind}").through(accepted)
            for kind in kinds
        ]
        return cls(workspace, *sources)

    @classmethod
    def from_tables(cls, workspace: Workspace, corpus: Corpus) -> "SentimentRun":
        """Create a run from already parsed tables, staging a copy of each in the workspace."""

        def stage_table(
            name: str, table: str, transform: Callable = _identity
        ) -> Input:
            return workspace.stage(name, transform, corpus.input(table))

        return cls(
            workspace,
            stage_table("comments", "forum_comments", prepare_comments),
            stage_table("submissions", "submissions"),
            stage_table("labels", "hand_labels"),
        )

    def report_inputs(self) -> tuple[DataFrame, DataFrame]:
        """Return the scored table and submissions, skipping training if scoring is complete."""
        if not self.stages.scored.is_finished():
            for stage in (*self._sources, *self.stages.up_to_classifiers()):
                stage.get()
        return self.stages.scored.get(), self._submissions.get()


def run_sentiment_pipeline(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    states: DataFrame | None = None,
) -> ReportFolder:
    """Ingest the raw files, train and cross-validate, score every comment and write the reports.

    Writes `stages`, the trained `model` and the `reports` under `output_folder`.
    """
    run = SentimentRun.from_dumps(
        Workspace(spark, f"{output_folder}/stages"), input_folder
    )
    classifiers = run.stages.fit_and_validate()
    scored, submissions = run.report_inputs()
    SavedModel(spark, f"{output_folder}/model").save(
        run.stages.vocabulary.get(), classifiers
    )

    reports = ReportFolder(spark, f"{output_folder}/reports")
    write_reports(
        scored, submissions, us_states(spark) if states is None else states, reports
    )
    return reports


def _identity(rows: DataFrame) -> DataFrame:
    return rows
