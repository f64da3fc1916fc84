"""Tests for classifier training and validation against an exact reference solver."""

import datetime
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, make_comment, write_tables
from threadlens.cluster import create_local_df
from threadlens.operators import validation
from threadlens.operators.timeline import rolling_sentiment
from threadlens.operators.training import to_linear_model, fit_classifiers
from threadlens.operators.vocabulary import fit_vocabulary
from threadlens.plans.corpus import Corpus
from threadlens.plans.saved_models import SavedModel
from threadlens.queries import scoring, training
from threadlens.tags import SUBJECTS, TAGS, rating_column

STANCE_PHRASES = {"1": "backs", "-1": "not backs", "0": "mentions"}
NOISE_WORDS = [f"word{i}" for i in range(12)]


def generate_labelled_comment(rng: random.Random, comment_id: str) -> tuple[dict, dict]:
    """Generate a synthetic comment and noisy labels. Stances are distinguishable only by phrase."""
    stances = {subject: rng.choice(["1", "-1", "0", "0"]) for subject in SUBJECTS}
    phrases = [
        f"{subject} {STANCE_PHRASES[stance]}" for subject, stance in stances.items()
    ]
    body = ". ".join([*phrases, *rng.choices(NOISE_WORDS, k=3), "always"])
    created_utc = validation.TEST_START_UTC + rng.randrange(-100, 61) * 86_400
    ratings = {
        rating_column(subject): (
            stance if rng.random() < 0.9 else rng.choice([*STANCE_PHRASES, "n/a", None])
        )
        for subject, stance in stances.items()
    }
    return (
        make_comment(comment_id, body, created_utc=created_utc),
        {"input_id": comment_id} | ratings,
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rng = random.Random(5)
    comments, labels = map(
        list,
        zip(
            *[generate_labelled_comment(rng, f"c{n}") for n in range(700)], strict=True
        ),
    )
    comments[0]["body"], comments[1]["body"], comments[2]["created_utc"] = (
        "",
        None,
        None,
    )
    tables = {
        "forum_comments": comments + comments[:9],
        "hand_labels": labels[:650] + labels[:5],
    }
    return write_tables(tmp_path_factory.mktemp("opinions"), tables)


@pytest.fixture(scope="module")
def labelled(spark, folder) -> pd.DataFrame:
    timestamps_df = (
        Corpus(spark, folder)
        .table("forum_comments")
        .select("id", "created_utc")
        .distinct()
    )
    return (
        training.labelled_comments(spark, folder).join(timestamps_df, "id").toPandas()
    )


def count_matrix(
    input_pdf: pd.DataFrame, train_pdf: pd.DataFrame, max_gram: int = 3
) -> np.ndarray:
    def tokenize(pdf: pd.DataFrame) -> list[list[str]]:
        return [brute_force.feature_tokens(body, max_gram) for body in pdf.body]

    return brute_force.build_count_matrix(
        tokenize(input_pdf), brute_force.vocabulary(tokenize(train_pdf))
    )


def reference_margins(
    x_train: np.ndarray, labels: pd.Series, x_test: np.ndarray, reg_param=1.0
):
    weights, intercept = brute_force.fit_newton(x_train, labels.to_numpy(), reg_param)
    return x_test @ weights + intercept


def split_by_time(labelled: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    cutoff_utc = validation.TEST_START_UTC
    return (
        labelled[labelled.created_utc < cutoff_utc],
        labelled[labelled.created_utc >= cutoff_utc],
    )


def test_vocabulary_matches_count_vectorizer(spark, folder):
    documents_df = Corpus(spark, folder).training().clean.get()
    vectorizer_model = CountVectorizer(inputCol="tokens", minDF=5).fit(documents_df)
    assert fit_vocabulary(documents_df).terms == sorted(vectorizer_model.vocabulary)


def test_capped_vocabulary_keeps_most_frequent_terms_and_breaks_ties_alphabetically(
    spark,
):
    documents_df = create_local_df(
        spark, [[[*"zzzcba"]], [[*"zcbarrrrr"]]], "tokens array<string>"
    )
    assert fit_vocabulary(documents_df, min_doc_freq=2, max_terms=3).terms == [
        "a",
        "b",
        "z",
    ]


def test_classifier_loss_is_within_one_percent_of_optimum(spark, folder, labelled):
    weights_pdf = (
        training.train_classifiers(spark, folder).toPandas().sort_values("term")
    )
    counts = count_matrix(labelled, labelled)
    for tag in TAGS:
        tag_pdf = weights_pdf[weights_pdf.tag == tag.name]
        labels = labelled[tag.label].to_numpy()
        actual_loss = brute_force.objective(
            counts, labels, tag_pdf.weight.to_numpy(), tag_pdf.intercept.max()
        )
        optimal_loss = brute_force.objective(
            counts, labels, *brute_force.fit_newton(counts, labels)
        )
        assert actual_loss == pytest.approx(optimal_loss, rel=0.01)
        assert set(tag_pdf.threshold) == {tag.threshold}


def test_retrained_predictions_match_reference_except_near_threshold(
    spark, folder, labelled
):
    bodies_df = Corpus(spark, folder).comments().select("id", "body").distinct()
    scored_pdf = (
        training.train_and_score_comments(spark, folder)
        .join(bodies_df, "id")
        .toPandas()
    )
    shift_pdf = scoring.retrained_model_shift(spark, folder).toPandas()
    x_train = count_matrix(labelled, labelled)
    x_corpus = count_matrix(scored_pdf, labelled)
    assert len(scored_pdf) == 707
    assert (
        shift_pdf.n_new == shift_pdf.n_old + shift_pdf.n_gained - shift_pdf.n_lost
    ).all()
    for tag in TAGS:
        expected_probs = brute_force.logistic(
            reference_margins(x_train, labelled[tag.label], x_corpus)
        )
        is_unambiguous = abs(expected_probs - tag.threshold) > 0.005
        assert (scored_pdf[tag.flag] == (expected_probs > tag.threshold))[
            is_unambiguous
        ].all()
        assert (
            shift_pdf[shift_pdf.tag == tag.name].n_new.sum()
            == scored_pdf[tag.flag].sum()
        )


def test_single_class_tag_always_predicts_that_class(spark, tmp_path):
    comments = [
        make_comment(f"c{n}", "always good" if n % 2 else "always bad")
        for n in range(12)
    ]
    labels = [
        {"input_id": f"c{n}", "labeldem": "1", "labelgop": str(n % 2)}
        for n in range(12)
    ]
    folder = write_tables(tmp_path, {"forum_comments": comments, "hand_labels": labels})

    weights_df = training.train_classifiers(spark, folder)
    single_class_df = weights_df.where("tag != 'gopP'").select("weight", "intercept")
    assert_same_rows(single_class_df.distinct(), [(0.0, None)])
    weights = dict(weights_df.where("tag = 'gopP'").select("term", "weight").collect())
    assert weights["good"] > weights["always"] == 0
    predictions_df = training.train_and_score_comments(spark, folder).select(
        "demp_pred", "demn_pred"
    )
    assert_same_rows(predictions_df.distinct(), [(1.0, 0.0)])


def test_classifier_learns_base_rate_with_empty_vocabulary(spark, tmp_path):
    comments = [make_comment(f"c{n}", f"only{n} here{n} once{n}") for n in range(4)]
    labels = [{"input_id": f"c{n}", "labeldem": str(int(n == 0))} for n in range(4)]
    folder = write_tables(tmp_path, {"forum_comments": comments, "hand_labels": labels})
    stages = Corpus(spark, folder).training()
    vocabulary = stages.vocabulary.get()
    model = to_linear_model(
        vocabulary, fit_classifiers(stages.training.get(), vocabulary)
    )
    assert model.terms == []
    assert brute_force.logistic(model.intercepts[0]) == pytest.approx(0.25)


def test_folds_are_independent_of_partitioning_and_balanced_with_duplicates(spark):
    input_df = spark.range(6_000).select(F.least("id", F.lit(3_000)).alias("id"))
    folds_df = validation.assign_folds(input_df)
    assert_same_rows(validation.assign_folds(input_df.repartition(5)), folds_df)
    assert_same_rows(folds_df.drop("fold"), input_df)
    fold_sizes = Counter(row.fold for row in folds_df.collect())
    assert sorted(fold_sizes) == [1, 2, 3, 4, 5] and all(
        1_080 < n < 1_320 for n in fold_sizes.values()
    )


def test_cross_validation_auc_matches_out_of_fold_reference(spark, folder):
    stages = Corpus(spark, folder).training()
    columns = ["id", "features", *[tag.label for tag in TAGS]]
    folds_pdf = pd.DataFrame(
        validation.assign_folds(stages.training.get().select(columns)).collect()
    )
    folds_pdf.columns = [*columns, "fold"]
    counts = np.array([vector.toArray() for vector in folds_pdf.features])

    result = training.cross_validation_auc(spark, folder).toPandas()
    assert len(result) == 30
    assert np.allclose(result.mean_auc, result.groupby("tag").auc.transform("mean"))
    for row in result.itertuples():
        labels = folds_pdf[row.tag.lower()]
        is_test = folds_pdf.fold == row.fold
        margins = reference_margins(counts[~is_test], labels[~is_test], counts[is_test])
        assert (row.n_rows, row.n_positive, row.n_test) == (
            len(folds_pdf),
            labels.sum(),
            is_test.sum(),
        )
        assert row.auc == pytest.approx(
            brute_force.pairwise_auc(labels[is_test], margins), abs=0.01
        )


def test_regularization_search_refits_and_saves_best_model_per_tag(
    spark, folder, labelled
):
    result = training.regularization_search(spark, folder).toPandas()
    assert sorted(result.strength) == sorted(["0.01", "0.1", "1.0", "10.0"] * 6)
    default_auc_df = (
        training.cross_validation_auc(spark, folder)
        .select("tag", "mean_auc")
        .distinct()
    )
    assert_same_rows(
        result[result.strength == "1.0"][["tag", "mean_auc"]].values.tolist(),
        default_auc_df,
    )

    ranked_pdf = result.astype({"strength": float}).sort_values(
        ["mean_auc", "strength"]
    )
    best_pdf = ranked_pdf.groupby("tag").last()
    assert best_pdf.chosen.all() and result.chosen.sum() == 6
    _, saved_models = SavedModel(
        spark, Corpus(spark, folder).output_path("tuned_model")
    ).load()
    counts = count_matrix(labelled, labelled)
    for tag, model in zip(TAGS, saved_models, strict=True):
        assert (model.strength, model.threshold) == (
            best_pdf.strength[tag.name],
            tag.threshold,
        )
        labels = labelled[tag.label].to_numpy()
        weights = np.array(model.weights)
        reference_fit = brute_force.fit_newton(counts, labels, model.strength)
        assert brute_force.objective(
            counts, labels, weights, model.intercept, model.strength
        ) == pytest.approx(
            brute_force.objective(counts, labels, *reference_fit, model.strength),
            rel=0.01,
        )


def test_reg_param_selection_uses_largest_on_tie_and_default_on_null_auc(spark):
    auc_by_tag = {"tied": 0.5, "unmeasured": None}
    rows = [
        (tag, reg_param, 1, 0, 0, auc)
        for tag, auc in auc_by_tag.items()
        for reg_param in (0.1, 1.0, 10.0)
    ]
    schema = "tag string, strength double, fold int, n_rows int, n_positive int, mean_auc double"
    selected_df = validation.select_best_reg_params(
        create_local_df(spark, rows, schema)
    ).where("chosen")
    assert_same_rows(
        selected_df.select("tag", "strength"), [("tied", 10.0), ("unmeasured", 1.0)]
    )


def test_holdout_model_is_fitted_on_training_split_only(spark, folder, labelled):
    result = training.holdout_predictions(spark, folder).toPandas()
    assert (
        len(result) == 6 * len(labelled)
        and (result.groupby("id").side.nunique() == 1).all()
    )
    is_train = labelled.id.map(result.groupby("id").side.first()) == "train"
    assert 0.4 < is_train.mean() < 0.6
    counts = count_matrix(labelled, labelled)
    for tag in TAGS:
        tag_pdf = result[result.tag == tag.name]
        margins = reference_margins(
            counts[is_train], labelled[tag.label][is_train], counts
        )
        predicted_probs = labelled.id.map(tag_pdf.groupby("id").probability.first())
        assert np.abs(predicted_probs - brute_force.logistic(margins)).max() < 0.01
        assert (tag_pdf.flag == (tag_pdf.probability > tag.threshold)).all()


def test_temporal_holdout_trains_on_first_year_and_evaluates_later_months(
    spark, folder, labelled
):
    train_pdf, test_pdf = split_by_time(labelled)
    x_train = count_matrix(train_pdf, train_pdf)
    x_test = count_matrix(test_pdf, train_pdf)
    months = pd.to_datetime(test_pdf.created_utc, unit="s").dt.month
    result = training.temporal_holdout(spark, folder).collect()
    assert Counter(row.month for row in result) == {
        datetime.date(2017, m, 1): 6 for m in (11, 12)
    }
    for row in result:
        in_month = months == row.month.month
        labels = test_pdf[row.tag.lower()][in_month]
        margins = reference_margins(
            x_train, train_pdf[row.tag.lower()], x_test[in_month]
        )
        assert (row.n_train, row.n_terms) == x_train.shape
        assert (row.n_test, row.n_positive) == (len(labels), labels.sum())
        assert row.auc == pytest.approx(
            brute_force.pairwise_auc(labels, margins), abs=0.01
        )


def test_each_ngram_order_has_its_own_vocabulary_and_model(spark, folder, labelled):
    train_pdf, test_pdf = split_by_time(labelled)
    result = training.ngram_order_comparison(spark, folder).collect()
    assert Counter(row.max_gram for row in result) == {1: 6, 2: 6, 3: 6}
    for row in result:
        x_train, x_test = (
            count_matrix(pdf, train_pdf, row.max_gram) for pdf in (train_pdf, test_pdf)
        )
        margins = reference_margins(x_train, train_pdf[row.tag.lower()], x_test)
        expected_auc = brute_force.pairwise_auc(test_pdf[row.tag.lower()], margins)
        assert (row.n_test, row.n_terms) == x_test.shape
        assert row.auc == pytest.approx(expected_auc, abs=0.01)


def test_three_way_stance_recall_on_temporal_holdout(spark, folder, labelled):
    _, test_pdf = split_by_time(labelled)
    confusion_matrix = training.three_way_stance(spark, folder).collect()
    assert len(confusion_matrix) == 27
    for cell in confusion_matrix:
        actual = test_pdf[f"{cell.subject}p"] - test_pdf[f"{cell.subject}n"]
        assert cell.n_actual == (actual == cell.actual).sum()
        assert cell.actual != cell.predicted or cell.n_rows > 0.75 * cell.n_actual


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (training.train_classifiers, 0),
        (training.train_and_score_comments, 0),
        (training.cross_validation_auc, 30),
        (training.regularization_search, 24),
        (training.holdout_predictions, 0),
        (training.temporal_holdout, 0),
        (training.ngram_order_comparison, 18),
        (training.three_way_stance, 27),
    ],
)
def test_training_handles_empty_tables(spark, empty_folder, query, n_rows):
    assert len(query(spark, empty_folder).collect()) == n_rows


def test_empty_training_split_yields_null_auc_and_neutral_stances(spark, tmp_path):
    comments = [
        make_comment(id, "good", created_utc=validation.TEST_START_UTC) for id in "ab"
    ]
    labels = [{"input_id": "a", "labeldem": "1"}, {"input_id": "b", "labeldem": "0"}]
    folder = write_tables(tmp_path, {"forum_comments": comments, "hand_labels": labels})
    for query in (training.temporal_holdout, training.ngram_order_comparison):
        assert_same_rows(
            query(spark, folder).select("n_test", "auc").distinct(), [(2, None)]
        )
    predictions_df = (
        training.three_way_stance(spark, folder).where("n_rows > 0").select("predicted")
    )
    assert_same_rows(predictions_df.distinct(), [(0,)])


def test_published_model_produces_same_report_as_trained_model(spark, folder):
    scored_df = training.train_and_score_comments(spark, folder)
    assert_same_rows(
        training.publish_trained_model(spark, folder), rolling_sentiment(scored_df)
    )
