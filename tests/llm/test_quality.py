"""Test the subword quality classifier on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import support
from threadlens.cluster import create_local_df
from threadlens.llm import quality, queries

# Transformations used to generate low-quality examples.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "$$ "),
    lambda text: " ".join([text.split()[0]] * 30),
]


def example(number: int) -> str:
    text = support.generate_text(number, 10 + number % 50)
    return text if number % 2 else TEXT_CORRUPTIONS[number % 3](text)


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def docs(spark):
    return support.create_documents_from_texts(spark, map(example, range(400)))


@pytest.fixture(scope="module")
def model(spark, docs):
    rows = [(n, n % 2) for n in range(200)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (3, 7),
        (999, 0),
    ]
    return quality.fit_quality_model(docs, labels(spark, rows), n_steps=3_000)


def test_classifies_unseen_clean_and_corrupted_documents(docs, model):
    scored_df = quality.score_quality(docs, model)
    assert [
        round(score)
        for score in support.collect_ordered_by_doc_id(scored_df, "score")[200:]
    ] == [0, 1] * 100
    support.assert_no_shuffle(scored_df)


def test_score_matches_softmax_of_averaged_embeddings(spark, model):
    texts = ["kalo MINE tura", "vi vi vi$$ é", "zépa"]
    logits = np.array(
        [
            weights @ model.embeddings[features] @ model.output + model.bias
            for features, weights in quality._build_feature_bags(
                pa.array(texts), len(model.embeddings)
            )
        ]
    )
    scores = support.collect_ordered_by_doc_id(
        quality.score_quality(support.create_documents_from_texts(spark, texts), model),
        "score",
    )
    assert scores == pytest.approx(
        1 / (1 + np.exp(logits[:, 0] - logits[:, 1])), abs=1e-4
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, docs):
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(400)])
    row_limited = quality._sample_training_data(docs, labels_df, "quality", 99, 1 << 20)
    byte_limited = quality._sample_training_data(
        docs.union(docs).repartition(3), labels_df, "quality", 99, 16_000
    )
    assert len(row_limited) == 99 and byte_limited == row_limited[: len(byte_limited)]
    assert (
        15_000
        < sum(len(text.encode()) for text in byte_limited["text"].to_pylist())
        <= 16_000
    )


def test_handles_edge_case_rows(spark, model):
    docs = support.create_edge_case_documents(spark)
    empty_df = support.create_documents_df(spark, [])
    rows = quality.score_quality(docs, model).collect()
    support.assert_other_columns_preserved(rows, "score")
    assert (
        all(0 <= row.score <= 1 for row in rows)
        and len({row.score for row in rows[:3]}) == 1
    )

    edge_case_labels = labels(spark, [(1, 0), (2, 0), (5, 1), (9, 1), (9, 0)])
    fitted_model = quality.fit_quality_model(docs, edge_case_labels, n_steps=200)
    assert quality.score_quality(docs, fitted_model).first().score < 0.5
    untrained_model = quality.fit_quality_model(empty_df, edge_case_labels)
    assert {
        row.score for row in quality.score_quality(docs, untrained_model).collect()
    } == {0.5}
    assert quality.score_quality(empty_df, model).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark, sample_folder, tmp_path):
    labels_df = queries.read_table(spark, sample_folder, "labels")
    flipped_label = F.when(queries.is_held_out(), 1 - labels_df.quality).otherwise(
        labels_df.quality
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.read_documents(spark, sample_folder).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    rows = (
        queries.quality_scores(spark, str(tmp_path)).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.97
    )
