"""Training pipeline from prepared comments and hand labels to classifiers and a scored table."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame

from threadlens.cluster import run_concurrently, spread
from threadlens.operators.labels import binarize_ratings, match_labels
from threadlens.operators.scoring import score
from threadlens.operators.training import (
    MAX_ITERATIONS,
    REG_PARAM,
    Classifier,
    ClassifierSpec,
    to_linear_model,
    fit_classifiers,
)
from threadlens.operators.validation import N_FOLDS, SEED, cross_validate
from threadlens.operators.vocabulary import (
    MAX_TERMS,
    MIN_DOC_FREQ,
    Vocabulary,
    fit_vocabulary,
    tokenize,
    vectorize,
)
from threadlens.plans.stages import AsJson, Input, Stage, Workspace, digest
from threadlens.tags import TAGS, THRESHOLDS


class TrainingStages:
    """Defines the training stages. Requesting one builds it and any missing upstream stages.

    Each setting is included only in the cache keys of the stages it affects. `thresholds` holds one
    decision threshold for the positive tags (`P`) and one for the negative tags (`N`).
    """

    def __init__(
        self,
        workspace: Workspace,
        comments: Input,
        labels: Input,
        min_doc_freq: int = MIN_DOC_FREQ,
        strength: float = REG_PARAM,
        thresholds: Mapping[str, float] = THRESHOLDS,
        max_terms: int = MAX_TERMS,
        max_iterations: int = MAX_ITERATIONS,
        folds: int = N_FOLDS,
        seed: int = SEED,
    ):
        self._workspace = workspace
        stage = workspace.stage
        self.labelled = stage("labelled", match_labels, comments, labels)
        self.clean = stage("clean", tokenize, self.labelled.through(spread))
        self.vocabulary = stage(
            "vocabulary",
            fit_vocabulary,
            self.clean,
            form=AsJson(Vocabulary),
            min_doc_freq=min_doc_freq,
            max_terms=max_terms,
        )
        self.vectorized = stage("vectorized", vectorize, self.clean, self.vocabulary)
        self.training = stage("training", binarize_ratings, self.vectorized)
        self.classifiers = self._classifier_stages(
            thresholds, strength=strength, max_iterations=max_iterations
        )
        self._validating = {
            "folds": folds,
            "seed": seed,
            "max_iterations": max_iterations,
        }
        self.validation = self.validation_of([strength])
        self.scored = stage(
            "scored",
            _score_all,
            comments.through(spread),
            self.vocabulary,
            *self.classifiers,
        )

    def validation_of(self, reg_params: Sequence[float]) -> Stage:
        """Return the stage that cross-validates the given regularization strengths."""
        inputs = (self.training, self.vocabulary)
        settings = self._validating
        return self._workspace.stage(
            "validation",
            cross_validate,
            *inputs,
            strengths=list(reg_params),
            **settings,
        )

    def up_to_classifiers(self) -> list[Stage]:
        """Return the stages up to and including the classifiers, in dependency order."""
        upstream = [
            self.labelled,
            self.clean,
            self.vocabulary,
            self.vectorized,
            self.training,
        ]
        return upstream + self.classifiers

    def fit_and_validate(self) -> list[Classifier]:
        """Run fitting and cross-validation concurrently, and return the six classifiers."""
        self.training.location()

        def materialize(stages: list[Stage]) -> list:
            return [stage.get() for stage in stages]

        return run_concurrently(
            self._workspace.spark, materialize, [self.classifiers, [self.validation]]
        )[0]

    def _classifier_stages(
        self, thresholds: Mapping[str, float], **fit_params
    ) -> list[Stage]:
        """Return one stage per tag. The first one built fits all missing classifiers at once."""

        @cache
        def fit_missing() -> dict[str, Classifier]:
            missing = [
                ClassifierSpec(tag, **fit_params)
                for tag in TAGS
                if not stages[tag].is_finished()
            ]
            fitted = fit_classifiers(
                self.training.get(), self.vocabulary.get(), missing
            )
            return {classifier.tag: classifier for classifier in fitted}

        stages = {
            tag: self._workspace.stage(
                f"model_{tag.name}",
                _pick_classifier,
                Input(digest(self.training.key, fit_params), fit_missing),
                form=AsJson(Classifier),
                tag=tag.name,
                threshold=thresholds[tag.polarity],
            )
            for tag in TAGS
        }
        return list(stages.values())


def _pick_classifier(
    fitted: dict[str, Classifier], tag: str, threshold: float
) -> Classifier:
    return replace(fitted[tag], threshold=threshold)


def _score_all(
    comments: DataFrame, vocabulary: Vocabulary, *classifiers: Classifier
) -> DataFrame:
    return score(comments, to_linear_model(vocabulary, classifiers))
