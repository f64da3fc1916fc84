"""Cross-validation and holdout evaluation of classifiers on labelled data."""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.cluster import Scratch, run_concurrently, create_local_df
from threadlens.functions.dates import utc_month
from threadlens.functions.text import MAX_GRAM
from threadlens.functions.vectors import vector_dot_products
from threadlens.operators.evaluation import area_under_roc, auc_by_tag
from threadlens.operators.regression import RegressionSpec, training_rows
from threadlens.operators.scoring import probability, with_flags
from threadlens.operators.totals import unpivot_by_tag
from threadlens.operators.training import (
    MAX_ITERATIONS,
    REG_PARAM,
    fit_classifiers,
    features_to_margins,
)
from threadlens.operators.vocabulary import (
    Vocabulary,
    fit_vocabulary,
    tokenize,
    vectorize,
)
from threadlens.tags import STANCES, SUBJECTS, TAGS, polar_tags, tag_columns

N_FOLDS = 5
SEED = 2016

# 2017-11-01 UTC, a year after the corpus begins.
TEST_START_UTC = 1_509_494_400

_DUPLICATES_PER_TASK = 100_000


def assign_folds(
    training: DataFrame, folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based `fold` column by hashing row content, independently of partitioning.

    Duplicate rows are numbered so that each is assigned a fold independently. They are counted and
    then exploded in chunks, because a window would shuffle all duplicates of a row into one task.
    """
    start = F.col("first")
    n_copies = F.col("n_copies")
    chunks = (
        training.groupBy(*training.columns)
        .agg(F.count("*").alias("n_copies"))
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), n_copies, F.lit(_DUPLICATES_PER_TASK))),
        )
        .repartition("id", "first")
    )
    copy_index = F.explode(
        F.sequence(start, F.least(start + _DUPLICATES_PER_TASK - 1, n_copies))
    )
    row_hash = F.xxhash64(F.lit(seed), *training.columns, "copy")
    fold = (F.pmod(row_hash, F.lit(folds)) + 1).cast("int")
    return chunks.withColumn("copy", copy_index).select(
        *training.columns, fold.alias("fold")
    )


def cross_validate(
    training: DataFrame,
    vocabulary: Vocabulary,
    strengths: Sequence[float] = (REG_PARAM,),
    folds: int = N_FOLDS,
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the out-of-fold `auc` for each tag, regularisation strength and fold.

    All tags and strengths use the same folds. Each row is scored by the classifiers that held out
    its fold, so a single job evaluates them all. Model weights stay on the executors.
    """
    spark = training.sparkSession
    fold_ids = range(1, folds + 1)
    param_grid = list(product(map(float, strengths), fold_ids))
    groups = [
        [
            RegressionSpec(label, strength, max_iterations, fold)
            for label in range(len(TAGS))
        ]
        for strength, fold in param_grid
    ]
    columns = {
        name: F.lit([params[i] for params in param_grid])[F.col("group")]
        for i, name in enumerate(("strength", "fold"))
    }
    for kind in ("label", "margin"):
        columns |= {
            name: F.col(f"{kind}s")[i] for i, name in enumerate(tag_columns(kind))
        }
    with Scratch(spark) as scratch:
        labelled = training.select("id", "features", *tag_columns("label"))
        with_folds = scratch.save(assign_folds(labelled, folds, seed)).rows
        with training_rows(with_folds, len(vocabulary), tag_columns("label")) as rows:
            scored = (
                rows.held_out_margins(groups)
                .withColumns(columns)
                .drop("labels", "margins")
            )
            # Materialise the metrics (one row per model) before the scratch folds are deleted.
            metrics = spark.createDataFrame(
                area_under_roc(scored, "strength", "fold").toArrow()
            )
    grid = [(tag.name, *params) for tag in TAGS for params in param_grid]
    across_folds = Window.partitionBy("tag", "strength")
    return (
        create_local_df(spark, grid, "tag string, strength double, fold int")
        .join(metrics, ["tag", "strength", "fold"], "left")
        .fillna(0, ["n_positive", "n_negative"])
        .withColumn("n_test", F.col("n_positive") + F.col("n_negative"))
        .select(
            "tag",
            "strength",
            "fold",
            F.sum("n_test").over(across_folds).alias("n_rows"),
            F.sum("n_positive").over(across_folds).alias("n_positive"),
            "n_test",
            "auc",
            F.avg("auc").over(across_folds).alias("mean_auc"),
        )
    )


def select_best_reg_params(cv_results: DataFrame) -> DataFrame:
    """Summarise `cross_validate` by tag and strength, marking each tag's best row as `chosen`.

    Ties go to the stronger penalty. Falls back to `REG_PARAM` when no AUC could be computed.
    """
    is_fallback = F.col("mean_auc").isNull() & (F.col("strength") == REG_PARAM)
    rank_window = Window.partitionBy("tag").orderBy(
        F.desc_nulls_last("mean_auc"), is_fallback.desc(), F.desc("strength")
    )
    return (
        cv_results.filter(F.col("fold") == 1)
        .select("tag", "strength", "n_rows", "n_positive", "mean_auc")
        .withColumn("chosen", F.row_number().over(rank_window) == 1)
    )


def holdout_predictions(
    training: DataFrame, vocabulary: Vocabulary, seed: int = SEED
) -> DataFrame:
    """Fit on a random half of the comments and predict every row, for each tag.

    The split is based on a hash of `id`, so duplicates of a test comment can't leak into training.
    """
    split = F.when(F.xxhash64(F.lit(seed), "id") < 0, "train").otherwise("test")
    split_df = training.withColumn("side", split)
    train_df = split_df.filter(F.col("side") == "train")
    scored = with_flags(
        features_to_margins(split_df, [fit_classifiers(train_df, vocabulary)])
    )
    is_fitted = F.lit(not train_df.isEmpty())
    return unpivot_by_tag(scored, "label", "margin", "pred").select(
        "id",
        "tag",
        "label",
        "side",
        F.when(is_fitted, probability()).alias("probability"),
        F.when(is_fitted, F.col("pred").cast("int")).alias("flag"),
    )


def temporal_holdout(
    documents: DataFrame, test_start: int = TEST_START_UTC
) -> DataFrame:
    """Fit on the tokenised, labelled rows before `test_start` and evaluate the rest by month."""
    metrics = _evaluate_temporal_split(
        documents, test_start, lambda df: area_under_roc(df, "month")
    )
    return metrics.select(
        "tag", "month", "n_train", "n_terms", "n_test", "n_positive", "auc"
    )


def compare_ngram_orders(
    labelled: DataFrame, test_start: int = TEST_START_UTC
) -> DataFrame:
    """Compare vocabulary size and temporal holdout `auc` for each maximum n-gram order."""

    def evaluate(max_gram: int) -> DataFrame:
        metrics = _evaluate_temporal_split(
            tokenize(labelled, max_gram), test_start, auc_by_tag
        )
        order = F.lit(max_gram).alias("max_gram")
        return metrics.select("tag", order, "n_terms", "n_test", "n_positive", "auc")

    orders = range(1, MAX_GRAM + 1)
    return reduce(
        DataFrame.union, run_concurrently(labelled.sparkSession, evaluate, orders)
    )


def multiclass_confusion_matrix(
    documents: DataFrame,
    test_start: int = TEST_START_UTC,
    strength: float = 0.1,
    max_iterations: int = 20,
) -> DataFrame:
    """Return each subject's full 3x3 stance confusion matrix on the temporal holdout set.

    Unlike two binary classifiers, a three-class model can't label a comment both for and against.
    """
    spark = documents.sparkSession
    vocabulary, train_df, test_df = _temporal_split(documents, test_start)
    labels = range(len(SUBJECTS))
    # Most comments are neutral. Balance the class weights so the model doesn't always predict that.
    specs = [
        RegressionSpec(i, strength, max_iterations, balanced_softmax=True)
        for i in labels
    ]
    with training_rows(train_df, len(vocabulary), [*map(_stance, SUBJECTS)]) as rows:
        models = rows.fit(specs).collectAsMap()
        predictions = [
            _predict_stance(spark, models[i], rows.class_sizes(i)) for i in labels
        ]
    predicted = test_df.withColumns(dict(zip(SUBJECTS, predictions, strict=True)))
    stack_args = [
        arg for name in SUBJECTS for arg in (F.lit(name), _stance(name), F.col(name))
    ]
    keys = ["subject", "actual", "predicted"]
    counts = (
        predicted.select(F.stack(F.lit(len(SUBJECTS)), *stack_args).alias(*keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
    )
    grid = [
        (name, actual, pred)
        for name in SUBJECTS
        for actual in STANCES
        for pred in STANCES
    ]
    n_actual = F.sum("n_rows").over(Window.partitionBy("subject", "actual"))
    return (
        create_local_df(spark, grid, "subject string, actual int, predicted int")
        .join(counts, keys, "left")
        .fillna(0, "n_rows")
        .select(*keys, n_actual.alias("n_actual"), "n_rows")
    )


def _temporal_split(
    documents: DataFrame, test_start: int
) -> tuple[Vocabulary, DataFrame, DataFrame]:
    """Split at `test_start`; return the training vocabulary and vectorised train and test sets."""
    is_train = F.col("created_utc") < test_start
    train_df = documents.filter(is_train)
    test_df = documents.filter(~is_train)
    vocabulary = fit_vocabulary(train_df)
    return vocabulary, vectorize(train_df, vocabulary), vectorize(test_df, vocabulary)


def _evaluate_temporal_split(
    documents: DataFrame, test_start: int, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Fit on rows before `test_start` and evaluate the rest; `auc` is null if `n_train` is 0."""
    vocabulary, train_df, test_df = _temporal_split(documents, test_start)
    scored = features_to_margins(test_df, [fit_classifiers(train_df, vocabulary)])
    n_train = F.lit(train_df.count()).cast("bigint")
    return evaluate(scored.withColumn("month", utc_month())).withColumns(
        {
            "n_train": n_train,
            "n_terms": F.lit(len(vocabulary)).cast("bigint"),
            "n_test": F.col("n_positive") + F.col("n_negative"),
            "auc": F.when(n_train > 0, F.col("auc")),
        }
    )


def _stance(subject: str) -> Column:
    positive, negative = polar_tags(subject)
    return F.col(positive.label) - F.col(negative.label)


def _predict_stance(
    spark: SparkSession, coefficients: np.ndarray, class_sizes: Counter
) -> Column:
    """Build the expression that predicts a subject's stance from `features`."""
    stances = sorted(class_sizes)
    weights = coefficients[:, :-1]
    intercepts = coefficients[:, -1]
    if len(stances) < 2 or not weights.size:
        return F.lit(max(stances, key=class_sizes.get, default=0))

    products = vector_dot_products(spark, "features", F.lit(0), np.array([weights]))
    scores = [
        F.struct(
            (products[i] + intercept).alias("margin"), F.lit(stances[i]).alias("stance")
        )
        for i, intercept in enumerate(intercepts.tolist())
    ]
    return F.greatest(*scores)["stance"]
