"""Score text with six linear classifiers in a single pass."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.cluster import Scratch, materialize
from threadlens.functions.counting import text_dot_products
from threadlens.functions.text import feature_tokens
from threadlens.operators.vocabulary import MAX_TERMS
from threadlens.tags import TAGS, tag_columns

DEFAULT_THRESHOLDS = tuple(tag.threshold for tag in TAGS)


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear model with a tag-by-term `weights` matrix and one intercept per tag.

    The model is broadcast, so scoring is a projection and needs no shuffle.
    """

    terms: list[str]
    weights: np.ndarray
    intercepts: list[float]
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS

    def with_margins(self, rows: DataFrame, text: str = "body") -> DataFrame:
        """Add `<tag>_margin`, the log-odds of each tag. The `text` column must be non-null."""
        products = text_dot_products(
            rows.sparkSession, F.col(text), self.terms, self.weights
        )
        return (
            rows.withColumn("products", products)
            .withColumns(self.margins())
            .drop("products")
        )

    def margins(self, first: int = 0) -> dict[str, Column]:
        """Build the six margin expressions from the `products` array, starting at index `first`."""
        return {
            name: F.col("products")[first + i] + self.intercepts[i]
            for i, name in enumerate(tag_columns("margin"))
        }

    def saving_to(self, scratch: Scratch) -> "LinearModel":
        """Return this model unchanged; unlike `JoinedModel`, it has nothing to materialize."""
        return self


@dataclass(frozen=True, eq=False)
class JoinedModel:
    """A model with too many terms to broadcast, whose weights are kept in a DataFrame."""

    term_weights: DataFrame
    intercepts: list[float]
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS
    scratch: Scratch | None = None

    def with_margins(self, rows: DataFrame, text: str = "body") -> DataFrame:
        """Add `<tag>_margin` columns by joining the terms of each distinct text to the weights."""
        keyed = rows.withColumn("text_key", F.sha2(text, 256))
        products = (
            keyed.dropDuplicates(["text_key"])
            .select("text_key", F.explode(feature_tokens(F.col(text))).alias("term"))
            .join(self.term_weights, "term")
            .groupBy("text_key")
            .agg(
                *[
                    F.sum(tag.column("weight")).alias(tag.column("margin"))
                    for tag in TAGS
                ]
            )
        )
        margins = {
            name: F.coalesce(name, F.lit(0.0)) + intercept
            for name, intercept in zip(
                tag_columns("margin"), self.intercepts, strict=True
            )
        }
        saved = (
            self.scratch.save(products).rows
            if self.scratch
            else materialize(products, "sums")
        )
        return (
            keyed.join(saved, "text_key", "left").withColumns(margins).drop("text_key")
        )

    def saving_to(self, scratch: Scratch) -> "JoinedModel":
        """Return a copy that materializes intermediate results in `scratch`, e.g. for one batch.

        Rows scored by the copy can only be read while `scratch` is open.
        """
        return replace(self, scratch=scratch)


Model = LinearModel | JoinedModel


def load_model(
    term_weights: DataFrame,
    tag_intercepts: DataFrame,
    max_terms: int = MAX_TERMS,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> Model:
    """Load a model from its term weight and intercept tables. Missing entries default to 0."""
    is_known_tag = F.col("tag").isin([tag.name for tag in TAGS])
    intercept_by_tag = dict(
        tag_intercepts.filter(is_known_tag).select("tag", "intercept").collect()
    )
    intercepts = [intercept_by_tag.get(tag.name, 0.0) for tag in TAGS]

    weights_df = term_weights.select("term", *tag_columns("weight"))
    rows = weights_df.take(max_terms + 1)
    if len(rows) > max_terms:
        return JoinedModel(weights_df, intercepts, thresholds)
    weights = np.array([[row[name] for row in rows] for name in tag_columns("weight")])
    return LinearModel([row.term for row in rows], weights, intercepts, thresholds)


def probability(margin_col: str = "margin") -> Column:
    """Apply the logistic function to a margin column. Extreme margins give exactly 0 or 1."""
    return 1 / (1 + F.exp(-F.col(margin_col)))


def margins_to_probabilities(rows: DataFrame) -> DataFrame:
    """Replace the six margin columns with `<tag>_prob` columns."""
    probabilities = {
        tag.column("prob"): probability(tag.column("margin")) for tag in TAGS
    }
    return rows.withColumns(probabilities).drop(*tag_columns("margin"))


def with_flags(
    rows: DataFrame,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
    suffix: str = "pred",
) -> DataFrame:
    """Derive `<tag>_<suffix>` from each margin: 1.0 above the probability threshold, else 0.0."""
    return rows.withColumns(
        {
            tag.column(suffix): (probability(tag.column("margin")) > threshold).cast(
                "double"
            )
            for tag, threshold in zip(TAGS, thresholds, strict=True)
        }
    )


def flag(
    rows: DataFrame, model: Model, text: str = "body", suffix: str = "pred"
) -> DataFrame:
    """Add the model's six flags for the `text` column, which must be non-null."""
    flagged = with_flags(model.with_margins(rows, text), model.thresholds, suffix)
    return flagged.drop(*tag_columns("margin"))


def with_flags_per_model(
    rows: DataFrame, models: Mapping[str, Model], text: str = "body"
) -> DataFrame:
    """Add `<tag>_<name>` for each named model. Broadcast models share one pass over the text."""
    linear_models = {
        name: model for name, model in models.items() if isinstance(model, LinearModel)
    }
    for name in sorted(models.keys() - linear_models.keys()):
        rows = flag(rows, models[name], text, name)
    if not linear_models:
        return rows
    terms = sorted({term for model in linear_models.values() for term in model.terms})
    term_index = {term: i for i, term in enumerate(terms)}
    weights = np.zeros((len(linear_models), len(TAGS), len(terms)))
    for model_weights, model in zip(weights, linear_models.values(), strict=True):
        model_weights[:, [term_index[term] for term in model.terms]] = model.weights
    products = text_dot_products(
        rows.sparkSession, F.col(text), terms, np.concatenate(weights)
    )
    rows = rows.withColumn("products", products)
    for i, (name, model) in enumerate(linear_models.items()):
        margins = model.margins(first=i * len(TAGS))
        rows = with_flags(rows.withColumns(margins), model.thresholds, name)
    return rows.drop("products", *tag_columns("margin"))


def score(rows: DataFrame, model: Model, text: str = "body") -> DataFrame:
    """Replace the `text` column with its six predicted flags."""
    return flag(rows, model, text).drop(text)
