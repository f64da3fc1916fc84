"""Queries for input data quality checks and table maintenance."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.cluster import new_scratch_path, spread
from threadlens.operators import moderation, quality
from threadlens.plans.corpus import Corpus
from threadlens.plans.recrawl import CommentTable, ScoredTable
from threadlens.sources import dumps

LINE_TABLES = {
    "comments": "comment_lines",
    "submissions": "submission_lines",
    "labels": "label_lines",
}


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return a quarantine table of rejected raw lines and their rejection reasons."""
    corpus = Corpus(spark, folder)
    inputs = [corpus.input(table) for table in LINE_TABLES.values()]
    return corpus.workspace.stage("quarantine", _union_rejects, *inputs).get()


def json_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and value types in the JSON dumps to detect schema drift."""
    corpus = Corpus(spark, folder)
    comments, submissions = (
        corpus.table(LINE_TABLES[source]).select(
            F.lit(source).alias("source"), "raw_line"
        )
        for source in ("comments", "submissions")
    )
    return quality.profile_json(spread(comments.union(submissions)))


def comment_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the sarcasm and quote filter's intended removals and false positives per month."""
    return quality.filter_audit(Corpus(spark, folder).table("forum_comments"))


def input_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate and orphaned keys across comments, submissions and labels."""
    tables = map(
        Corpus(spark, folder).table, ("forum_comments", "submissions", "hand_labels")
    )
    return quality.integrity_report(*tables)


def upsert_recrawled_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Store the comments, upsert the recrawl, and return each comment with its change status."""
    corpus = Corpus(spark, folder)
    table = CommentTable(spark, new_scratch_path(spark, "comments"))
    table.merge(corpus.table("forum_comments"))
    table.merge(corpus.table("comment_recrawls"))
    return table.read_with_changes()


def rescore_recrawled_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Store the scored comments and upsert the recrawl, scoring only new and edited bodies."""
    corpus = Corpus(spark, folder)
    table = ScoredTable(spark, new_scratch_path(spark, "scored"), corpus.model())
    table.merge(spread(corpus.table("forum_comments")))
    table.merge(corpus.table("comment_recrawls"))
    return table.read()


def sentiment_by_later_fate(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sentiment by comment status in the recrawl: unchanged, edited or removed."""
    corpus = Corpus(spark, folder)
    crawls = map(corpus.table, ("forum_comments", "comment_recrawls"))
    return moderation.sentiment_by_moderation_status(*crawls, corpus.model())


def _union_rejects(*tables: DataFrame) -> DataFrame:
    def get_rejected_lines(source: str, lines: DataFrame) -> DataFrame:
        rejected_df = dumps.PARSERS[source](spread(lines)).dropna(subset="reason")
        return rejected_df.select(
            F.lit(source).alias("source"), "line_id", "file_name", "reason", "raw_line"
        )

    return reduce(DataFrame.union, map(get_rejected_lines, LINE_TABLES, tables))
