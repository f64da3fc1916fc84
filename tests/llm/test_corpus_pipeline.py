"""Test that each pipeline stage removes exactly the test data injected for it."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import support
from threadlens.cluster import materialize, create_local_df

FOOTER = "kalo mine tura vizé pado kami lone"
BENCHMARK_TEXT = support.generate_text(-1.5, 20)
CLEAN_DOCS = {
    n: f"{support.generate_text(n, 60)}\n{support.generate_text(1_000 + n, 60)}"
    for n in range(40)
}
# Deliberately corrupted texts that the classifier should reject.
LOW_QUALITY_DOCS = {
    n: support.generate_text(n, 40).upper().replace(" ", "!! ") for n in range(40, 70)
}
INJECTED_DOCS = {
    100: f"{support.generate_text(100, 30)}\n{FOOTER}",
    101: f"{support.generate_text(101, 30)}\n{FOOTER}.",
    102: CLEAN_DOCS[0],
    103: CLEAN_DOCS[1].replace("\n", " "),
    104: f"{support.generate_text(104, 60)} {BENCHMARK_TEXT}",
    105: support.generate_text(105, 20_000),
    None: support.generate_text(106, 30),
}
EXPECTED_DOCS = (
    CLEAN_DOCS
    | {n: INJECTED_DOCS[n] for n in (100, 105, None)}
    | {101: support.generate_text(101, 30)}
)


def write_corpus(spark, folder, rows: list[tuple]) -> str:
    extra_columns = dict.fromkeys(
        [*support.CONFLICTING_COLUMN_NAMES, "score", "n_removed"], F.lit("mine")
    )
    extra_columns |= {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    labels = (
        [(n, 1) for n in CLEAN_DOCS]
        + [(n, 0) for n in [*LOW_QUALITY_DOCS, 200, 201, 202]]
        + [(None, None)]
    )
    tables = {
        "documents": support.create_documents_df(spark, rows).withColumns(
            extra_columns
        ),
        "labels": create_local_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_local_df(
            spark, [(1, BENCHMARK_TEXT), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rows = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
        (2, CLEAN_DOCS[2]),
        (200, None),
        (201, ""),
        (202, " "),
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_each_filter_drops_expected_rows_and_preserves_schema(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected_ids = [row.doc_id for row in docs.collect()]
    expected_dtypes = docs.dtypes
    dropped_ids_by_stage = [[*LOW_QUALITY_DOCS, 200, 201, 202], [102], [2, 103], [104]]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, folder), name)
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        rows = docs.collect()
        assert sorted(str(row.doc_id) for row in rows) == sorted(
            map(str, expected_ids)
        ), name
        assert docs.dtypes == expected_dtypes
        assert all(row.n_chars == len(row.text) and row.score == "mine" for row in rows)


def test_pipeline_packs_exactly_the_retained_documents(spark, folder, token_ids):
    tokens_by_doc = defaultdict(list)
    for segment in (
        corpus_pipeline.run_pipeline(spark, folder).orderBy("start").collect()
    ):
        tokens_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*token_ids(text), 0] for doc_id, text in EXPECTED_DOCS.items()
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(spark, tmp_path, [])).collect()
        == []
    )


def test_quality_filter_keeps_all_rows_without_labelled_documents(spark, tmp_path):
    unlabelled_folder = write_corpus(spark, tmp_path, [(999, FOOTER)])
    filtered_df = corpus_pipeline.filter_quality(
        spark, support.create_edge_case_documents(spark), unlabelled_folder
    )
    assert filtered_df.count() == len(support.EDGE_CASE_ROWS)


def test_all_stages_handle_edge_case_rows(spark, folder, token_ids):
    docs = support.create_edge_case_documents(spark).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    quality_filtered, line_deduped, doc_deduped, decontaminated, segments = (
        stage(spark, docs, folder).collect() for _, stage in corpus_pipeline.STAGES
    )
    assert Counter(line_deduped) == Counter(decontaminated) == Counter(docs.collect())
    assert Counter(quality_filtered) < Counter(decontaminated) and Counter(
        doc_deduped
    ) < Counter(decontaminated)
    assert sum(segment.length for segment in segments) == sum(
        len(token_ids(row.text)) + 1 for row in decontaminated
    )
