"""Input data quality checks: field profiling, filter auditing, and duplicate or orphaned keys."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.cluster import materialize
from threadlens.functions.dates import utc_month
from threadlens.functions.fields import json_field_types
from threadlens.operators.comments import (
    QUOTE_MARKER,
    SARCASM_MARKER,
    strip_type_prefix,
    is_scorable,
)
from threadlens.operators.totals import sum_columns


def profile_json(lines: DataFrame) -> DataFrame:
    """Count JSON objects by `source`, top-level field and JSON type."""
    # Append a null sentinel field to every object; its count is the total number of objects.
    fields = F.array_append(json_field_types(F.col("raw_line")), F.lit(None))
    counts = (
        lines.select("source", F.inline(fields))
        .groupBy("source", "field_name", "json_type")
        .agg(F.count("*").alias("n_lines"))
    )
    counts = materialize(counts, "json-fields")
    totals = counts.filter(F.isnull("json_type")).select(
        "source", F.col("n_lines").alias("n_all")
    )
    return (
        counts.dropna(subset="json_type")
        .join(totals, "source")
        .withColumn("share", F.col("n_lines") / F.col("n_all"))
        .drop("n_all")
    )


def filter_audit(comments: DataFrame) -> DataFrame:
    """Count raw comments by month and filter outcome: kept, or the reason they were dropped.

    The filter is a plain substring test, so it also drops links such as `http://site`. Those count
    as `accidental`; only a standalone marker counts as `sarcasm`.
    """
    body = F.col("body")
    sarcasm_pattern = rf"(?<![^ \t\r\n]){re.escape(SARCASM_MARKER)}(?![A-Za-z0-9])"
    outcome = (
        F.when(is_scorable(), "kept")
        .when(body.isNull(), "null_body")
        .when(body.contains(QUOTE_MARKER), "quote")
        .when(body.rlike(sarcasm_pattern), "sarcasm")
        .otherwise("accidental")
    )
    monthly_total = F.sum("n_comments").over(Window.partitionBy("month"))
    return (
        comments.groupBy(utc_month(), outcome.alias("outcome"))
        .agg(F.count("*").alias("n_comments"))
        .withColumn("share", F.col("n_comments") / monthly_total)
    )


def integrity_report(
    comments: DataFrame, submissions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count the duplicate and orphaned keys that would cause joins to fan out or drop rows."""
    n_comments = F.col("comments")
    n_scorable = F.col("kept")
    n_labels = F.col("labels")
    n_submissions = F.col("submissions")

    def count_duplicates(n_rows: Column) -> Column:
        return F.when(F.col("key").isNotNull() & (n_rows > 1), n_rows - 1)

    def count_unmatched(n_rows: Column, n_matches: Column) -> Column:
        return F.when(F.col("key").isNull() | (n_matches == 0), n_rows)

    by_comment = _counts_per_key(
        _select_key_counts(
            comments, "comments", F.col("id"), is_scorable().cast("int").alias("kept")
        ),
        _select_key_counts(labels, "labels", F.col("input_id")),
    )
    by_thread = _counts_per_key(
        _select_key_counts(comments, "comments", strip_type_prefix("link_id")),
        _select_key_counts(submissions, "submissions", F.col("id")),
    )
    comment_checks = _aggregate_checks(
        by_comment,
        comment_id_repeats=(count_duplicates(n_comments), n_comments),
        label_id_repeats=(count_duplicates(n_labels), n_labels),
        label_without_comment=(count_unmatched(n_labels, n_comments), n_labels),
        label_lost_to_filter=(
            F.when((n_comments > 0) & (n_scorable == 0), n_labels),
            n_labels,
        ),
    )
    thread_checks = _aggregate_checks(
        by_thread,
        submission_id_repeats=(count_duplicates(n_submissions), n_submissions),
        comment_without_submission=(
            count_unmatched(n_comments, n_submissions),
            n_comments,
        ),
        submission_without_comment=(
            count_unmatched(n_submissions, n_comments),
            n_submissions,
        ),
    )
    return comment_checks.union(thread_checks)


def _select_key_counts(
    df: DataFrame, count_col: str, key: Column, *extra_counts: Column
) -> DataFrame:
    return df.select(key.alias("key"), F.lit(1).alias(count_col), *extra_counts)


def _counts_per_key(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum both tables' counts per key. Unlike a join, an aggregation is robust to key skew."""
    combined = left.unionByName(right, allowMissingColumns=True).fillna(0)
    return combined.groupBy("key").agg(*sum_columns(*combined.columns[1:]))


def _aggregate_checks(
    key_counts: DataFrame, **checks: tuple[Column, Column]
) -> DataFrame:
    check_structs = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(F.sum(n_bad), F.lit(0)).alias("n_bad"),
            F.coalesce(F.sum(n_rows), F.lit(0)).alias("n_rows"),
        )
        for name, (n_bad, n_rows) in checks.items()
    ]
    return key_counts.agg(F.array(*check_structs).alias("checks")).select(
        F.inline("checks")
    )
