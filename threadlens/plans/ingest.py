"""Ingest raw dumps into Parquet and quarantine invalid lines.

Accepted and rejected rows share one table partitioned by `outcome`, so each line is parsed once,
no caching is needed, and both outputs are committed together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators.cleaning import sanitize
from threadlens.operators.comments import is_scorable, select_working_columns
from threadlens.plans.stages import AsParquet, Input, Stage, Workspace, file_input
from threadlens.sources import dumps

OUTCOME = "outcome"
_QUARANTINE_COLUMNS = ("file_name", "reason", "raw_line")


def sort_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Parse `comments`, `submissions` or `labels` lines and mark them as accepted or rejected.

    Valid comments that aren't scorable are dropped. Supports batch and streaming input.
    """
    is_rejected = F.col("reason").isNotNull()
    parsed = dumps.PARSERS[kind](lines).select(
        "record.*",
        *[F.when(is_rejected, F.col(name)).alias(name) for name in _QUARANTINE_COLUMNS],
        F.when(is_rejected, "rejected").otherwise("accepted").alias(OUTCOME),
    )
    if kind == "comments":
        parsed = parsed.filter(is_rejected | is_scorable())
        parsed = select_working_columns(parsed, *_QUARANTINE_COLUMNS, OUTCOME)
    return parsed


def accepted(ingested: DataFrame) -> DataFrame:
    """Return the accepted rows of an ingested table."""
    return ingested.filter(F.col(OUTCOME) == "accepted").drop(
        *_QUARANTINE_COLUMNS, OUTCOME
    )


def quarantined(ingested: DataFrame) -> DataFrame:
    """Return the quarantined lines with their source file and rejection reason."""
    return ingested.filter(F.col(OUTCOME) == "rejected").select(*_QUARANTINE_COLUMNS)


def ingest(workspace: Workspace, kind: str, path: str) -> Stage:
    """Return a stage, named after `kind`, that ingests the dump files under `path`."""
    lines = _dump_input(workspace.spark, path)
    return workspace.stage(
        kind, sort_lines, lines, form=AsParquet((OUTCOME,)), kind=kind
    )


def sanitize_files(workspace: Workspace, path: str) -> Stage:
    """Return a stage with the clean text and n-grams of every comment under `path`, unfiltered."""
    return workspace.stage(
        "sanitized", _sanitize_lines, _dump_input(workspace.spark, path)
    )


def _sanitize_lines(lines: DataFrame) -> DataFrame:
    return sanitize(
        dumps.parse_comments(lines).filter(F.isnull("reason")).select("record.*")
    )


def _dump_input(spark: SparkSession, path: str) -> Input:
    return file_input(spark, [path], lambda: dumps.read_lines(spark.read, path))
