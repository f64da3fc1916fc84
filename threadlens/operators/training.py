"""Fit one thresholded logistic regression classifier per tag."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.cluster import create_local_df
from threadlens.functions.vectors import vector_dot_products
from threadlens.operators.regression import RegressionSpec, training_rows
from threadlens.operators.scoring import LinearModel
from threadlens.operators.vocabulary import Vocabulary
from threadlens.sources.schemas import TABLES, to_ddl
from threadlens.tags import TAGS, Tag, tag_columns

REG_PARAM = 1.0
MAX_ITERATIONS = 10

# Log-odds large enough for the probability to be exactly 0 or 1 in double precision.
_SINGLE_CLASS_MARGIN = 1_000.0


class ClassifierSpec(NamedTuple):
    """Training settings: tag, L2 penalty strength, optional held-out `fold` and iteration limit."""

    tag: Tag
    strength: float = REG_PARAM
    held_out: int | None = None
    max_iterations: int = MAX_ITERATIONS


DEFAULT_CLASSIFIER_SPECS = tuple(map(ClassifierSpec, TAGS))


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier for one tag. `weights` apply to the raw counts of the vocabulary's terms.

    If all training rows belong to one class, the weights are zero, `intercept` is None and
    `only_class` holds that class.
    """

    tag: str
    threshold: float
    strength: float
    weights: list[float]
    intercept: float | None
    only_class: int | None = None

    @property
    def base_margin(self) -> float:
        """The log-odds when all term counts are zero; infinite for a single-class classifier."""
        if self.only_class is None:
            return self.intercept
        return math.inf if self.only_class else -math.inf


def fit_classifiers(
    training: DataFrame,
    vocabulary: Vocabulary,
    specs: Sequence[ClassifierSpec] = DEFAULT_CLASSIFIER_SPECS,
) -> list[Classifier]:
    """Fit one classifier per spec on rows with `features`, the six labels and an optional `fold`.

    All fits share one cached copy of the data and each pass over it. Only the final weights are
    collected to the driver.
    """
    regression_specs = [
        RegressionSpec(TAGS.index(tag), strength, max_iterations, held_out)
        for tag, strength, held_out, max_iterations in specs
    ]
    with training_rows(training, len(vocabulary), tag_columns("label")) as dataset:
        fit_results = dataset.fit(regression_specs).collectAsMap()
    return [_build_classifier(spec, fit_results[i][0]) for i, spec in enumerate(specs)]


def _build_classifier(spec: ClassifierSpec, coefficients: np.ndarray) -> Classifier:
    *weights, intercept = coefficients.tolist()
    common_args = (spec.tag.name, spec.tag.threshold, spec.strength, weights)
    if math.isinf(intercept):
        return Classifier(*common_args, None, int(intercept > 0))
    return Classifier(*common_args, intercept)


def to_linear_model(
    vocabulary: Vocabulary, classifiers: Sequence[Classifier]
) -> LinearModel:
    """Combine six classifiers, given in tag order, into a `LinearModel` for scoring text."""
    return LinearModel(
        vocabulary.terms,
        np.array([classifier.weights for classifier in classifiers]),
        [classifier.base_margin for classifier in classifiers],
        [classifier.threshold for classifier in classifiers],
    )


def to_model_tables(
    spark: SparkSession, vocabulary: Vocabulary, classifiers: Sequence[Classifier]
) -> dict[str, DataFrame]:
    """Convert six classifiers, in tag order, to the tables `load_model` reads, keyed by name."""
    rows = {
        "term_weights": zip(
            vocabulary.terms, *[clf.weights for clf in classifiers], strict=True
        ),
        "tag_intercepts": [
            (
                clf.tag,
                min(max(clf.base_margin, -_SINGLE_CLASS_MARGIN), _SINGLE_CLASS_MARGIN),
            )
            for clf in classifiers
        ],
    }
    return {
        name: create_local_df(spark, rows[name], to_ddl(TABLES[name])) for name in rows
    }


def features_to_margins(
    df: DataFrame,
    groups: Sequence[Sequence[Classifier]],
    group_index: Column | None = None,
) -> DataFrame:
    """Replace `features` with six margin columns.

    Each row is scored by the classifiers in `groups[group_index]`, by default the first group.
    """
    group_index = F.lit(0) if group_index is None else group_index
    weights = np.array(
        [[classifier.weights for classifier in group] for group in groups]
    )
    products = vector_dot_products(df.sparkSession, "features", group_index, weights)
    margins = {
        name: F.col("products")[i]
        + F.lit([group[i].base_margin for group in groups])[group_index]
        for i, name in enumerate(tag_columns("margin"))
    }
    return (
        df.withColumn("products", products)
        .withColumns(margins)
        .drop("features", "products")
    )


def weights_table(
    spark: SparkSession, vocabulary: Vocabulary, classifiers: Sequence[Classifier]
) -> DataFrame:
    """Return the classifier weights as a DataFrame with one row per tag and term."""
    rows = (
        (classifier.tag, term, weight, classifier.intercept, classifier.threshold)
        for classifier in classifiers
        for term, weight in zip(vocabulary.terms, classifier.weights, strict=True)
    )
    schema = (
        "tag string, term string, weight double, intercept double, threshold double"
    )
    return create_local_df(spark, rows, schema)
