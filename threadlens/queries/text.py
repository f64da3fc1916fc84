"""Queries for preprocessing and analysing comment text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.cluster import spread
from threadlens.functions import text
from threadlens.operators import cleaning, estimates, terms, topics
from threadlens.operators.comments import prepare_comments
from threadlens.operators.vocabulary import count_terms, tokenize
from threadlens.plans.corpus import Corpus


def prepared_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out sarcastic and quoting comments, and strip thread and parent id prefixes."""
    return prepare_comments(Corpus(spark, folder).table("forum_comments"))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalised text of every comment, without filtering."""
    comments = spread(Corpus(spark, folder).table("forum_comments"))
    return comments.select("id", text.clean_text(F.col("body")).alias("clean"))


def feature_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each prepared comment into the unigrams, bigrams and trigrams used as features."""
    return tokenize(Corpus(spark, folder).comments().select("id", "body"))


def restore_contractions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each prepared comment's cleaned text with apostrophes restored in contractions."""
    corpus = Corpus(spark, folder)
    return cleaning.restore_contractions(
        corpus.comments(), corpus.table("contractions")
    )


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count terms in each prepared comment, using the vocabulary fitted on labelled comments."""
    corpus = Corpus(spark, folder)
    return count_terms(
        corpus.comments().select("id", "body"), corpus.training().vocabulary.get()
    )


def vocabulary_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the training vocabulary's monthly coverage; a drop means new labels are needed."""
    corpus = Corpus(spark, folder)
    return terms.vocabulary_coverage(
        corpus.comments(), corpus.training().vocabulary.get()
    )


def trending_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty fastest-growing terms per month."""
    return terms.trending_terms(Corpus(spark, folder).comments())


def approx_frequent_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate counts for n-grams that make up over 0.1% of all n-grams of the same order."""
    return estimates.frequent_ngrams(Corpus(spark, folder).comments())


def approx_vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative distinct n-gram counts, for sizing a vocabulary."""
    return estimates.vocabulary_growth(Corpus(spark, folder).comments())


def thread_topic_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a topic model on threads, and return each topic's top terms and sentiment per subject."""
    corpus = Corpus(spark, folder)
    return topics.topic_sentiment(
        corpus.comments(), corpus.threads(), corpus.submissions()
    )
