"""Tests for linear model scoring and evaluation."""

import math

import numpy as np
import pytest

from tests import brute_force
from tests.support import STUB_SENTIMENT_MODEL, assert_same_rows
from threadlens.cluster import create_local_df
from threadlens.operators.evaluation import auc_by_tag
from threadlens.operators.scoring import (
    JoinedModel,
    LinearModel,
    load_model,
    margins_to_probabilities,
    score,
)
from threadlens.tags import TAGS, tag_columns


def create_texts_df(spark, *bodies):
    return create_local_df(spark, enumerate(bodies), "id int, body string")


def test_join_fallback_for_large_model_matches_broadcast_scoring(awkward):
    model_tables = awkward.table("term_weights"), awkward.table("tag_intercepts")
    broadcast_model = load_model(*model_tables)
    joined_model = load_model(*model_tables, max_terms=3)
    assert isinstance(broadcast_model, LinearModel) and isinstance(
        joined_model, JoinedModel
    )
    comments_df = awkward.comments()
    assert_same_rows(
        joined_model.with_margins(comments_df),
        broadcast_model.with_margins(comments_df),
    )


def test_positive_and_negative_tags_use_separate_thresholds(spark):
    between_thresholds_model = LinearModel(
        [], np.zeros((6, 0)), [math.log(0.22 / 0.78)] * 6
    )
    assert (
        score(create_texts_df(spark, "x"), between_thresholds_model).first()[1:]
        == (1.0, 0.0) * 3
    )


def test_probability_equal_to_threshold_is_not_flagged(spark):
    at_threshold_model = LinearModel(
        [], np.zeros((6, 0)), [0.0] * 6, thresholds=[0.5] * 6
    )
    assert (
        score(create_texts_df(spark, "x"), at_threshold_model).first()[1:] == (0.0,) * 6
    )


def test_probabilities_saturate_at_0_or_1_for_very_long_text(spark):
    model = LinearModel(
        ["good"], np.array([[9.0], [-9.0]] * 3), STUB_SENTIMENT_MODEL.intercepts
    )
    row = margins_to_probabilities(
        model.with_margins(create_texts_df(spark, "good " * 100_000))
    ).first()
    assert [row[name] for name in tag_columns("prob")] == [1.0, 0.0] * 3


def test_roc_auc_matches_brute_force_pairwise_auc(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, (400, 6))
    labels[:, 5] = 0
    margins = rng.normal(labels, 1) * [1, 1e-4, 1e-9, 1e9, 1, 1]
    margins[:, 4] = np.rint(margins[:, 4])
    rows = [
        [*map(int, y), *map(float, m)] for y, m in zip(labels, margins, strict=True)
    ]
    fields = [f"{name} int" for name in tag_columns("label")]
    fields += [f"{name} double" for name in tag_columns("margin")]

    auc_df = auc_by_tag(create_local_df(spark, rows, ", ".join(fields))).select(
        "tag", "auc"
    )
    expected = map(brute_force.pairwise_auc, labels.T, margins.T)
    assert dict(auc_df.collect()) == pytest.approx(
        {tag.name: auc for tag, auc in zip(TAGS, expected, strict=True)}
    )
