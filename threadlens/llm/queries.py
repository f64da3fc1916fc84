"""Audit queries over a directory containing the `documents`, `labels` and `benchmark` tables.

Each query applies one operator to all documents and returns digests instead of large outputs.
"""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.cluster import spread
from threadlens.llm import personal_data, quality, secret_scan
from threadlens.llm.columns import content_hash, text_or_empty
from threadlens.llm.decontamination import mark_contamination
from threadlens.llm.line_dedup import drop_repeated_lines
from threadlens.llm.near_duplicates import classify_near_duplicates
from threadlens.llm.packing import pack_documents
from threadlens.llm.sharding import assign_shards
from threadlens.llm.token_counts import count_tokens

SEQUENCE_TOKENS = 1024
MIN_QUALITY = 0.7
N_SHARDS = 16

# DuckDB SQL equivalent of `benchmark_overlap`, used as a reference in tests.
BENCHMARK_OVERLAP_SQL = (
    Path(__file__).with_name("benchmark_overlap.sql").read_text("utf-8")
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the deterministic 25% holdout set. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.SubwordModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.fit_quality_model(read_documents(spark, data_dir), labels)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the sequence length."""
    return count_tokens(read_documents(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the credentials detected in each document."""
    scanned = secret_scan.scan_secrets(read_documents(spark, data_dir))
    return _summarize_spans(scanned, [rule.kind for rule in secret_scan.GENERIC_RULES])


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = pack_documents(read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS)
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return classify_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "class_id"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near duplicates of earlier lines removed."""
    return drop_repeated_lines(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the personal data in each document and the terms that could disclose it."""
    docs = read_documents(spark, data_dir)
    sanitized = personal_data.sanitize(
        docs, personal_data.compute_term_disclosure(docs)
    )
    return _summarize_spans(
        sanitized, [detector.kind for detector in personal_data.DETECTORS]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality and whether it meets `MIN_QUALITY`."""
    docs = read_documents(spark, data_dir)
    return quality.score_quality(docs, train_quality_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        content_hash(text_or_empty()).alias("digest"),
    )
    return assign_shards(sizes, F.col("digest"), F.col("size"), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return mark_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def _summarize_spans(docs: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Count and hash the `spans` of `base_kinds`, and format all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return docs.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
