"""Tests for executor-side regression fitting: weight accuracy and bytes sent to the driver."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.support import settings, traffic
from threadlens.cluster import materialize
from threadlens.operators import regression, validation
from threadlens.operators.regression import RegressionSpec, training_rows
from threadlens.operators.training import fit_classifiers
from threadlens.operators.vocabulary import Vocabulary
from threadlens.tags import tag_columns

N_ACTIVE_TERMS = 40
LARGE_VOCABULARY = Vocabulary([f"term{i:05}" for i in range(50_000)])
MODEL_BYTES = 8 * len(LARGE_VOCABULARY)


def generate_training_data(spark, n_terms: int):
    """Generate term counts and correlated labels. Term 0 is constant and term 1 never occurs."""
    rng = np.random.default_rng(0)
    counts = rng.poisson(0.3, (400, N_ACTIVE_TERMS))
    counts[:, :2] = 3, 0
    labels = (
        counts[:, 2:8] + counts[:, 8:14] + rng.normal(size=(400, 6)) > 1.5
    ).astype(int)
    rows = [
        (
            i,
            i % 3,
            Vectors.sparse(n_terms, row.nonzero()[0], row[row > 0]),
            *labels[i].tolist(),
        )
        for i, row in enumerate(counts)
    ]
    columns = ["id", "fold", "features", *tag_columns("label")]
    return materialize(spark.createDataFrame(rows, columns).coalesce(2), "random-rows")


@pytest.fixture(scope="module")
def narrow(spark):
    return generate_training_data(spark, N_ACTIVE_TERMS)


@pytest.fixture(scope="module")
def wide(spark):
    return generate_training_data(spark, len(LARGE_VOCABULARY))


def fit_mllib_weights(df, **options) -> np.ndarray:
    model = LogisticRegression(**options).fit(df.coalesce(1))
    return np.column_stack(
        [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
    )


def test_weights_match_spark_ml_regardless_of_partitioning(spark, narrow, monkeypatch):
    monkeypatch.setattr(regression, "_MAX_ROWS_PER_TASK", 200)
    monkeypatch.setattr(regression, "_WEIGHTS_PER_TASK", 100)
    monkeypatch.setattr(regression, "_PASSES_PER_SAVE", 7)
    specs = [
        (0, 0.01, 10, 1),
        (1, 1.0, 10),
        (2, 10.0, 10, 2),
        (3, 0.0, 10),
        (0, 0.1, 2),
    ]
    specs, label_cols = [RegressionSpec(*args) for args in specs], tag_columns("label")
    limited_concurrency = settings(spark, {regression.CONCURRENT_FITS_CONF: "4"})
    with limited_concurrency, training_rows(
        narrow, N_ACTIVE_TERMS, label_cols
    ) as training_set:
        fitted_weights = training_set.fit(specs).collectAsMap()
    for i, spec in enumerate(specs):
        train_df = narrow.filter(~F.col("fold").eqNullSafe(spec.held_out))
        expected = fit_mllib_weights(
            train_df,
            labelCol=label_cols[spec.label],
            regParam=spec.strength,
            maxIter=spec.max_iterations,
        )
        assert fitted_weights[i] == pytest.approx(expected, rel=1e-8, abs=1e-12)


def test_cross_validation_sends_no_weights_to_driver(spark, wide):
    with traffic(spark) as transferred_bytes:
        auc_rows = validation.cross_validate(
            wide, LARGE_VOCABULARY, (0.1, 1.0), 2, max_iterations=2
        ).collect()
    assert len(auc_rows) == 24 and all(row.mean_auc > 0.55 for row in auc_rows)
    assert transferred_bytes["to_driver"] < MODEL_BYTES


def test_fitting_sends_only_final_weights_to_driver(spark, wide):
    with traffic(spark) as transferred_bytes:
        classifiers = fit_classifiers(wide, LARGE_VOCABULARY)
    assert all(
        clf.weights[2 + i] > clf.weights[0] == 0 for i, clf in enumerate(classifiers)
    )
    assert 0 < transferred_bytes["to_driver"] < (len(classifiers) + 1) * MODEL_BYTES


def test_balanced_softmax_matches_class_weighted_spark_ml(narrow):
    stances_df = narrow.withColumn("label", F.col("demp") - F.col("demn") + 1)
    class_weights_df = stances_df.groupBy("label").agg(
        (400 / 3 / F.count("*")).alias("weight")
    )
    expected = fit_mllib_weights(
        stances_df.join(class_weights_df, "label"),
        weightCol="weight",
        regParam=0.1,
        maxIter=20,
    )
    with training_rows(
        stances_df, N_ACTIVE_TERMS, [F.col("label") - 1]
    ) as training_set:
        ((_, fitted_weights),) = training_set.fit(
            [RegressionSpec(0, 0.1, 20, balanced_softmax=True)]
        ).collect()
    assert fitted_weights == pytest.approx(expected, rel=1e-8, abs=1e-12)
