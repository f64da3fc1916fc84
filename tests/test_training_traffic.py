"""Tests for how much data training jobs collect to the driver when the vocabulary is large."""

import json

import pytest

from tests.support import make_comment, settings, traffic, write_lines, write_tables
from threadlens.operators.vocabulary import fit_vocabulary
from threadlens.plans.corpus import Corpus
from threadlens.plans.full_run import SentimentRun
from threadlens.plans.stages import Workspace
from threadlens.queries import training
from threadlens.sources.dumps import LABEL_HEADER
from threadlens.tags import SUBJECTS, TAGS, rating_column

# Three synthetic texts with no shared words, each labelled often enough to meet min_doc_freq.
N_WORDS = 2_000
TEXTS = [" ".join(f"{letter}{i}" for i in range(N_WORDS)) for letter in "abc"]
COMMENTS = [make_comment(f"c{i}", TEXTS[i % 3]) for i in range(30)]
RATINGS = [
    {"input_id": f"c{i}"} | dict.fromkeys(map(rating_column, SUBJECTS), str(i % 3 - 1))
    for i in range(30)
]
N_TERMS = len(TEXTS) * (3 * N_WORDS - 3)
MODEL_BYTES = 8 * N_TERMS
VOCABULARY_BYTES = 20 * N_TERMS
MANY_RATINGS = [RATINGS[i % 3] | {"input_id": f"c{i}"} for i in range(100_000)]
FILTER_BYTES = 5 * len(MANY_RATINGS)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    """Return a corpus directory with the training table already materialised."""
    folder = write_tables(
        tmp_path, {"forum_comments": COMMENTS, "hand_labels": RATINGS}
    )
    Corpus(spark, folder).training().training.location()
    return folder


def test_training_with_validation_collects_only_six_classifiers(spark, folder):
    with traffic(spark) as metrics:
        weights_df = training.train_classifiers(spark, folder)
    assert weights_df.count() == len(TAGS) * N_TERMS
    assert metrics["to_driver"] < (len(TAGS) + 1) * MODEL_BYTES


def test_cross_validation_does_not_collect_classifiers(spark, folder):
    with traffic(spark) as metrics:
        auc_rows = training.cross_validation_auc(spark, folder).collect()
    assert [row.mean_auc for row in auc_rows] == [1.0] * 30
    assert metrics["to_driver"] < 2 * MODEL_BYTES


def test_run_on_raw_files_collects_only_six_classifiers(spark, tmp_path):
    label_lines = [",".join(rating.values()) for rating in RATINGS]
    write_lines(tmp_path / "comments" / "a.json", [*map(json.dumps, COMMENTS)])
    write_lines(tmp_path / "submissions" / "a.json", ['{"id":"a"}'])
    write_lines(tmp_path / "labels" / "a.csv", [LABEL_HEADER, *label_lines])
    stages = SentimentRun.from_dumps(
        Workspace(spark, f"{tmp_path}/stages"), str(tmp_path)
    ).stages
    stages.training.location()
    with traffic(spark) as metrics:
        classifiers = stages.fit_and_validate()
    assert [len(classifier.weights) for classifier in classifiers] == [N_TERMS] * len(
        TAGS
    )
    assert metrics["to_driver"] < (len(TAGS) + 1) * MODEL_BYTES


def test_three_way_stance_collects_one_weight_per_class_and_term(spark, tmp_path):
    folder = write_tables(
        tmp_path, {"forum_comments": COMMENTS, "hand_labels": RATINGS}
    )
    with traffic(spark) as vocabulary_metrics:
        Corpus(spark, folder).training().vocabulary.location()
    with traffic(spark) as metrics:
        assert training.three_way_stance(spark, folder).count() == 27
    assert (
        metrics["to_driver"]
        < vocabulary_metrics["to_driver"] + (3 * len(SUBJECTS) + 1) * MODEL_BYTES
    )


def test_restarted_run_collects_each_missing_classifier_once(spark, tmp_path):
    folder = write_tables(
        tmp_path, {"forum_comments": COMMENTS, "hand_labels": RATINGS}
    )
    interrupted_run, restarted_run = (
        SentimentRun.from_tables(
            Workspace(spark, f"{folder}/run"), Corpus(spark, folder)
        )
        for _ in range(2)
    )
    interrupted_run.stages.training.location()
    with traffic(spark) as metrics:
        scored_df, _ = restarted_run.report_inputs()
    assert scored_df.count() == len(COMMENTS)
    assert metrics["to_driver"] < (len(TAGS) + 1) * MODEL_BYTES


def test_capped_vocabulary_does_not_collect_all_tied_terms(spark):
    documents_df = spark.range(40_000).selectExpr("array(string(id)) AS tokens")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf), traffic(spark) as metrics:
        vocabulary = fit_vocabulary(documents_df, min_doc_freq=1, max_terms=4_000)
    assert vocabulary.terms == sorted(map(str, range(40_000)))[:4_000]
    assert metrics["to_driver"] < 20 * len(vocabulary)


def test_run_on_raw_files_collects_vocabulary_without_counts(spark, tmp_path):
    label_lines = [",".join(rating.values()) for rating in RATINGS]
    write_lines(tmp_path / "comments" / "a.json", [*map(json.dumps, COMMENTS)])
    write_lines(tmp_path / "submissions" / "a.json", ['{"id":"a"}'])
    write_lines(tmp_path / "labels" / "a.csv", [LABEL_HEADER, *label_lines])
    stages = SentimentRun.from_dumps(
        Workspace(spark, f"{tmp_path}/stages"), str(tmp_path)
    ).stages
    with traffic(spark) as metrics:
        assert len(stages.vocabulary.get()) == N_TERMS
    assert metrics["to_driver"] < VOCABULARY_BYTES


def test_restarted_run_collects_missing_vocabulary_without_counts(spark, tmp_path):
    folder = write_tables(
        tmp_path, {"forum_comments": COMMENTS, "hand_labels": RATINGS}
    )
    interrupted_run, restarted_run = (
        SentimentRun.from_tables(
            Workspace(spark, f"{folder}/run"), Corpus(spark, folder)
        )
        for _ in range(2)
    )
    interrupted_run.stages.clean.location()
    with traffic(spark) as metrics:
        assert len(restarted_run.stages.vocabulary.get()) == N_TERMS
    assert metrics["to_driver"] < VOCABULARY_BYTES


def test_run_on_raw_files_does_not_collect_labels(spark, tmp_path):
    label_lines = [",".join(rating.values()) for rating in MANY_RATINGS]
    write_lines(tmp_path / "comments" / "a.json", [*map(json.dumps, COMMENTS)])
    write_lines(tmp_path / "submissions" / "a.json", ['{"id":"a"}'])
    write_lines(tmp_path / "labels" / "a.csv", [LABEL_HEADER, *label_lines])
    stages = SentimentRun.from_dumps(
        Workspace(spark, f"{tmp_path}/stages"), str(tmp_path)
    ).stages
    with traffic(spark) as metrics:
        assert stages.labelled.get().count() == len(COMMENTS)
    assert metrics["to_driver"] < FILTER_BYTES


def test_restarted_run_does_not_collect_saved_labels(spark, tmp_path):
    folder = write_tables(
        tmp_path, {"forum_comments": COMMENTS, "hand_labels": MANY_RATINGS}
    )
    interrupted_run, restarted_run = (
        SentimentRun.from_tables(
            Workspace(spark, f"{folder}/run"), Corpus(spark, folder)
        )
        for _ in range(2)
    )
    with traffic(spark) as metrics:
        interrupted_run.stages.labelled.location()
        assert restarted_run.stages.labelled.get().count() == len(COMMENTS)
    assert metrics["to_driver"] < FILTER_BYTES
