"""Persist trained models to their own path so they can be used without the training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.cluster import create_local_df, spread
from threadlens.operators.evaluation import model_shift
from threadlens.operators.scoring import score
from threadlens.operators.totals import unpivot_by_tag, totals_by
from threadlens.operators.training import (
    Classifier,
    ClassifierSpec,
    to_linear_model,
    to_model_tables,
    fit_classifiers,
)
from threadlens.operators.validation import select_best_reg_params
from threadlens.operators.vocabulary import Vocabulary
from threadlens.plans.ingest import accepted, ingest
from threadlens.plans.stages import Input, Stage, Workspace
from threadlens.plans.training import TrainingStages
from threadlens.sources import files
from threadlens.sources.versions import VersionedOutput
from threadlens.tags import TAGS

REG_PARAM_GRID = (0.01, 0.1, 1.0, 10.0)


class SavedModel:
    """Versioned storage for a vocabulary, its six classifiers and their thresholds."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionedOutput(spark, path)

    def save(self, vocabulary: Vocabulary, classifiers: Sequence[Classifier]) -> None:
        """Save the model as a new version, unless it equals the current version."""
        if self._versions.count() and self.load() == (vocabulary, list(classifiers)):
            return
        folder = self._versions.new_folder()
        payload = {
            "vocabulary": vars(vocabulary),
            "classifiers": [*map(vars, classifiers)],
        }
        files.write_json(
            self._spark, self._versions.path(f"{folder}/model.json"), payload
        )
        self._versions.publish([folder])

    def load(self) -> tuple[Vocabulary, list[Classifier]]:
        return self._read(*self._versions.current()["folders"])

    def as_input(self) -> Input:
        """Return a stage input that loads the current version as a linear model for scoring."""
        (folder,) = self._versions.current()["folders"]
        return Input(folder, lambda: to_linear_model(*self._read(folder)))

    def publish_tables(self) -> str:
        """Export the current version as `term_weights` and `tag_intercepts` tables.

        The tables are written once per version. Returns their folder, from which a `Corpus` can
        load its model.
        """
        (folder,) = self._versions.current()["folders"]
        root, name = self._versions.path(folder), "tables"

        def write_tables(path: str) -> None:
            for table, df in to_model_tables(self._spark, *self._read(folder)).items():
                df.write.parquet(f"{path}/{table}.parquet")

        if not files.exists(self._spark, f"{root}/{name}"):
            files.write_folder_atomically(self._spark, root, name, write_tables)
        return f"{root}/{name}"

    def _read(self, folder: str) -> tuple[Vocabulary, list[Classifier]]:
        payload = files.read_json(
            self._spark, self._versions.path(f"{folder}/model.json")
        )
        classifiers = [Classifier(**fields) for fields in payload["classifiers"]]
        return Vocabulary(**payload["vocabulary"]), classifiers


def score_dump(workspace: Workspace, model: Input, path: str) -> Stage:
    """Return a stage that scores the comments under `path` with an already trained model."""
    return workspace.stage(
        "scored_dump", score, _comments_input(workspace, path), model
    )


def deploy_model(
    workspace: Workspace,
    vocabulary: Vocabulary,
    classifiers: Sequence[Classifier],
    model: SavedModel,
    path: str,
) -> DataFrame:
    """Save new classifiers to `model`, reload them, and score the comments under `path`.

    Returns a per-tag summary of the loaded model and the scored output. `n_changed` counts the
    flags that differ between the in-memory and reloaded models.
    """
    model.save(vocabulary, classifiers)
    flag_counts = unpivot_by_tag(
        totals_by(score_dump(workspace, model.as_input(), path).get()), "count"
    )

    original = to_linear_model(vocabulary, classifiers)
    reloaded = to_linear_model(*model.load())
    shift_df = model_shift(_comments_input(workspace, path).get(), original, reloaded)
    n_changed = F.sum(F.col("n_gained") + F.col("n_lost")).alias("n_changed")
    settings = [
        (tag.name, threshold, len(reloaded.terms))
        for tag, threshold in zip(TAGS, reloaded.thresholds, strict=True)
    ]
    return (
        create_local_df(
            workspace.spark, settings, "tag string, threshold double, n_terms bigint"
        )
        .join(
            flag_counts.withColumnsRenamed(
                {"n_comments": "n_scored", "count": "n_flagged"}
            ),
            "tag",
        )
        .join(shift_df.groupBy("tag").agg(n_changed), "tag", "left")
        .fillna(0, "n_changed")
    )


def tune_reg_params(
    stages: TrainingStages,
    best_model: SavedModel,
    reg_params: Sequence[float] = REG_PARAM_GRID,
) -> DataFrame:
    """Tune regularization per tag by cross-validation, refit on all rows and save the best model.

    Returns the cross-validation results for all candidate values.
    """
    cv_results = select_best_reg_params(stages.validation_of(reg_params).get())
    best_params = dict(cv_results.filter("chosen").select("tag", "strength").collect())
    vocabulary = stages.vocabulary.get()
    specs = [ClassifierSpec(tag, best_params[tag.name]) for tag in TAGS]
    best_model.save(
        vocabulary, fit_classifiers(stages.training.get(), vocabulary, specs)
    )
    return cv_results


def _comments_input(workspace: Workspace, path: str) -> Input:
    return ingest(workspace, "comments", path).through(accepted).through(spread)
