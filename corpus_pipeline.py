"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output (`doc_id`, `text` and any other
columns), and the directory containing the `documents`, `labels` and `benchmark` tables. All stages
except the last preserve the input columns. Every stage processes texts without truncation, accepts
nulls in any column, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.cluster import Scratch, materialize, spread
from threadlens.functions.reuse import temp_column_name
from threadlens.llm import queries
from threadlens.llm.decontamination import drop_contaminated
from threadlens.llm.line_dedup import drop_repeated_lines
from threadlens.llm.near_duplicates import drop_near_duplicates
from threadlens.llm.packing import pack_documents
from threadlens.llm.quality import score_quality


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop documents that score below 0.7.

    Null text is scored as an empty string, and duplicate rows are all kept or all dropped. If
    `sf_dir` has no labelled documents to train on, the input is returned unfiltered.
    """
    model = queries.train_quality_model(spark, sf_dir)
    score_col = temp_column_name(docs, "score")
    if not model.is_trained:
        return docs
    scored_df = score_quality(spread(docs), model, score_col)
    return scored_df.filter(F.col(score_col) >= queries.MIN_QUALITY).drop(score_col)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first line in each cluster of near-duplicate lines and update `n_chars`.

    Documents left blank by deduplication are dropped; those already null or blank are kept. Rows
    with the same id and text are treated as one document and are deduplicated by the next stage.
    """
    n_removed_col = temp_column_name(docs, "n_removed")
    deduped_df = drop_repeated_lines(docs, count_name=n_removed_col)
    is_unchanged = F.col(n_removed_col) == 0
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S")).drop(
        n_removed_col
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster; null and empty texts share a cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts are kept, and duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token ids and position in a packed sequence.

    All rows are packed, including duplicates. Null or empty text yields only the EOS token.
    """
    return pack_documents(docs, queries.SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.save(stage(spark, docs, sf_dir)).rows
        return materialize(final_stage(spark, docs, sf_dir), "packed-corpus")
