"""Access to a directory of forum tables and the materialised stages shared by its queries."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.cluster import get_shared_dir, spread
from threadlens.operators import replies
from threadlens.operators.comments import prepare_comments
from threadlens.operators.labels import binarize_ratings
from threadlens.operators.scoring import (
    Model,
    load_model,
    margins_to_probabilities,
    score,
)
from threadlens.operators.threads import thread_totals
from threadlens.plans.stages import Input, Workspace, digest, file_input
from threadlens.plans.training import TrainingStages
from threadlens.sources import schemas
from threadlens.tags import TAGS

# Persistent directory for stage outputs, so that later applications can reuse them.
STAGE_DIR_CONF = "spark.threadlens.stageDir"
# Directory whose `term_weights` and `tag_intercepts` tables override those in the corpus.
MODEL_DIR_CONF = "spark.threadlens.modelDir"

_MODEL_TABLES = ("term_weights", "tag_intercepts")


class Corpus:
    """The tables in `schemas.TABLES`, each stored at `<folder>/<name>.parquet`.

    Expensive intermediate tables, especially the scored comments, are materialised as stages, so
    text is scored once and each report reads only the few narrow columns it needs. Stages are
    stored in the application's shared directory unless `STAGE_DIR_CONF` is set, and are rebuilt
    when an input table changes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model_folder: str | None = None
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._model_folder = model_folder or spark.conf.get(MODEL_DIR_CONF, self.folder)

    @property
    def workspace(self) -> Workspace:
        stage_dir = self.spark.conf.get(STAGE_DIR_CONF, None)
        return Workspace(
            self.spark, stage_dir or f"{get_shared_dir(self.spark)}/stages"
        )

    def path(self, table: str) -> str:
        return f"{self._model_folder if table in _MODEL_TABLES else self.folder}/{table}.parquet"

    def output_path(self, name: str) -> str:
        """Return the corpus-specific path of an output that is overwritten on each run."""
        return f"{self.workspace.root}/{name}/{digest(self.folder)}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schemas.TABLES[name])).parquet(
            self.path(name)
        )

    def input(self, table: str) -> Input:
        return file_input(self.spark, [self.path(table)], lambda: self.table(table))

    def submissions(self) -> DataFrame:
        return self.table("submissions")

    def states(self) -> DataFrame:
        return self.table("state_names")

    def comments(self) -> DataFrame:
        """Return the prepared comments with enough partitions for text processing."""
        return spread(prepare_comments(self.table("forum_comments")))

    def model(self) -> Model:
        """Load the pretrained model from `term_weights` and `tag_intercepts`."""
        return self.model_input().get()

    def model_input(self) -> Input:
        weights, intercepts = map(self.input, _MODEL_TABLES)
        return weights.through(
            load_model, intercepts, thresholds=[tag.threshold for tag in TAGS]
        )

    def scored(self) -> DataFrame:
        """Return the prepared comments with `body` replaced by the pretrained model's flags."""
        return self._scored().get()

    def threads(self) -> DataFrame:
        """Return per-thread totals of the scored comments."""
        return self.workspace.stage(
            "thread_totals", thread_totals, self._scored()
        ).get()

    def probabilities(self) -> DataFrame:
        """Return each prepared comment's `id` and the pretrained model's six probabilities."""
        inputs = (self._prepared(), self.model_input())
        return self.workspace.stage(
            "probabilities", _predict_probabilities, *inputs
        ).get()

    def training(self) -> TrainingStages:
        """Return the stages that train new classifiers on `hand_labels`."""
        return TrainingStages(
            self.workspace, self._prepared(), self.input("hand_labels")
        )

    def judged(self) -> DataFrame:
        """Return labelled comments with their six labels and the pretrained model's six margins."""
        inputs = (self.training().labelled, self.model_input())
        return self.workspace.stage("judged", _score_labelled_comments, *inputs).get()

    def reply_depths(self) -> DataFrame:
        nodes = self.input("forum_comments").through(replies.reply_nodes)
        return self.workspace.stage("reply_depths", replies.reply_depth, nodes).get()

    def scored_reply_nodes(self) -> DataFrame:
        inputs = (self.input("forum_comments").through(spread), self.model_input())
        return self.workspace.stage(
            "reply_nodes", replies.scored_reply_nodes, *inputs
        ).get()

    def _prepared(self) -> Input:
        return self.input("forum_comments").through(prepare_comments)

    def _scored(self) -> Input:
        comments = self._prepared().through(spread)
        return self.workspace.stage("flagged", score, comments, self.model_input())


def _predict_probabilities(comments: DataFrame, model: Model) -> DataFrame:
    margins = model.with_margins(spread(comments.select("id", "body")))
    return margins_to_probabilities(margins).drop("body")


def _score_labelled_comments(labelled: DataFrame, model: Model) -> DataFrame:
    return model.with_margins(binarize_ratings(spread(labelled))).drop("body")
