"""Queries on the reply trees. Comments are deduplicated, keeping the latest fetch of each."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import influence, replies
from threadlens.plans.corpus import Corpus


def reply_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's root ancestor and its depth in the reply tree."""
    return Corpus(spark, folder).reply_depths()


def reply_subtree_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the subtree size and sentiment for each comment that has replies."""
    return replies.subtree_totals(Corpus(spark, folder).scored_reply_nodes())


def sentiment_by_reply_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sentiment by reply depth, to show whether deeper replies are more negative."""
    corpus = Corpus(spark, folder)
    return replies.sentiment_by_depth(
        corpus.scored_reply_nodes(), corpus.reply_depths()
    )


def reply_sentiment_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sentiment transitions from parent comments to their replies."""
    return replies.stance_transitions(Corpus(spark, folder).scored_reply_nodes())


def author_reply_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each author's PageRank in the reply graph, along with their sentiment."""
    return influence.author_influence(Corpus(spark, folder).scored_reply_nodes())
