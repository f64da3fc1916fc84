"""Queries that apply the existing model and evaluate it against the hand labels."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import evaluation, terms
from threadlens.operators.training import to_linear_model
from threadlens.plans.corpus import Corpus


def score_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the persisted table of prepared comments and their six flags, read by all reports."""
    return Corpus(spark, folder).scored()


def tag_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's six tag probabilities.

    They are persisted so that thresholds can be changed without rescoring the text.
    """
    return Corpus(spark, folder).probabilities()


def flag_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion matrix counts, precision, recall and F1 per tag."""
    return evaluation.confusion_metrics(Corpus(spark, folder).judged())


def roc_auc_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact area under the ROC curve per tag."""
    return evaluation.auc_by_tag(Corpus(spark, folder).judged())


def probability_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted probabilities with observed label rates, in ten bins per tag."""
    return evaluation.calibration_curve(Corpus(spark, folder).judged())


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the flagged share, precision and recall at each candidate threshold."""
    corpus = Corpus(spark, folder)
    return evaluation.threshold_sweep(corpus.probabilities(), corpus.judged())


def error_corrected_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly shares corrected for classification errors measured on the hand labels."""
    corpus = Corpus(spark, folder)
    return evaluation.error_corrected_shares(corpus.scored(), corpus.judged())


def flag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each pair of tags is flagged on the same comment."""
    return evaluation.flag_cooccurrence(Corpus(spark, folder).scored())


def flag_driving_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 terms per tag that contribute most to the margins of its flagged comments."""
    corpus = Corpus(spark, folder)
    return terms.top_contributing_terms(
        corpus.comments(), corpus.model(), corpus.table("term_weights")
    )


def retrained_model_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Count the flags per month that differ between the existing model and a retrained one."""
    corpus = Corpus(spark, folder)
    stages = corpus.training()
    retrained = to_linear_model(
        stages.vocabulary.get(), [stage.get() for stage in stages.classifiers]
    )
    return evaluation.model_shift(corpus.comments(), corpus.model(), retrained)
