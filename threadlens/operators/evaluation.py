"""Evaluate model predictions against hand-labelled data.

Most functions take `judged`, a DataFrame of labelled comments with six labels and six margins.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.cluster import create_local_df
from threadlens.functions.dates import utc_month
from threadlens.operators.scoring import (
    Model,
    with_flags_per_model,
    margins_to_probabilities,
    with_flags,
)
from threadlens.operators.totals import unpivot_by_tag, share, sum_columns, totals_by
from threadlens.tags import TAGS

# Margin bucket widths, from fine to coarse, for the hierarchical aggregation in `area_under_roc`.
_BUCKET_WIDTHS = (2.0**-28, 2.0**-10)


def area_under_roc(judged: DataFrame, *keys: str) -> DataFrame:
    """Compute the exact ROC `auc` and both class counts per tag and `keys`. Ties count as half.

    Aggregates hierarchically so that no task sorts all rows of a tag. Rows are grouped by margin,
    then sorted and merged within progressively wider buckets, and only the widest buckets are
    sorted across the tag. Each positive-negative pair is counted at the first level where both rows
    share a bucket.
    """
    group_keys = ["tag", *keys]
    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    buckets = (
        unpivot_by_tag(judged, "label", "margin")
        .groupBy(*group_keys, "margin")
        .agg(
            F.sum("label").alias("n_positive"),
            F.sum(1 - F.col("label")).alias("n_negative"),
        )
        .withColumn("wins", n_positive * (n_negative / 2))
    )
    bucket_exprs = [F.rint(F.col("margin") / width) * width for width in _BUCKET_WIDTHS]
    for bucket_expr in (*bucket_exprs, F.lit(0.0)):
        bucket_window = Window.partitionBy(*group_keys, "wider").orderBy("margin")
        negatives_below = (F.sum(n_negative).over(bucket_window) - n_negative).cast(
            "double"
        )
        buckets = (
            buckets.withColumn("wider", bucket_expr)
            .withColumn("wins", F.col("wins") + n_positive * negatives_below)
            .groupBy(*group_keys, F.col("wider").alias("margin"))
            .agg(*sum_columns("n_positive", "n_negative", "wins"))
        )
    auc = F.try_divide("wins", n_positive * n_negative.cast("double"))
    return buckets.select(*group_keys, n_positive, n_negative, auc.alias("auc"))


def auc_by_tag(judged: DataFrame) -> DataFrame:
    """Return `area_under_roc` for every tag, including tags with no labelled rows."""
    tags = create_local_df(
        judged.sparkSession, [[tag.name] for tag in TAGS], "tag string"
    )
    return tags.join(area_under_roc(judged), "tag", "left").fillna(
        0, ["n_positive", "n_negative"]
    )


def confusion_metrics(judged: DataFrame) -> DataFrame:
    """Compute confusion matrix counts, precision, recall and F1 per tag."""
    cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    counts = [
        F.count_if((F.col(tag.flag) == prediction) & (F.col(tag.label) == label)).alias(
            tag.column(cell)
        )
        for tag in TAGS
        for cell, (prediction, label) in cells.items()
    ]
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return unpivot_by_tag(with_flags(judged).agg(*counts), *cells).withColumns(
        {
            "precision_score": F.try_divide(tp, tp + fp),
            "recall_score": F.try_divide(tp, tp + fn),
            "f1_score": F.try_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def calibration_curve(judged: DataFrame, bins: int = 10) -> DataFrame:
    """Compare predicted probability with the observed positive rate in equal-width bins per tag."""
    probability = F.col("prob")
    bin_index = F.least(F.floor(probability * bins), F.lit(bins - 1)).cast("int")
    return (
        unpivot_by_tag(margins_to_probabilities(judged), "label", "prob")
        .groupBy("tag", bin_index.alias("bin"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(probability).alias("mean_probability"),
            F.avg("label").alias("positive_rate"),
            F.avg((probability - F.col("label")) ** 2).alias("brier"),
        )
    )


def threshold_sweep(probabilities: DataFrame, judged: DataFrame) -> DataFrame:
    """Compute the flagged corpus share, precision and recall at each threshold from 1% to 99%.

    Each row is counted once, at the highest threshold it exceeds. A descending cumulative sum then
    includes it in all lower thresholds.
    """
    nearest_pct = F.rint(F.col("prob") * 100).cast("int")
    threshold_pct = F.when(F.col("prob") > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    keys = ("tag", threshold_pct.alias("threshold_pct"))
    corpus = unpivot_by_tag(probabilities, "prob").select(
        *keys, F.lit(1).alias("corpus")
    )
    labelled = unpivot_by_tag(margins_to_probabilities(judged), "label", "prob").select(
        *keys, F.lit(1).alias("labelled"), "label"
    )
    grid = [(tag.name, pct) for tag in TAGS for pct in range(1, 100)]
    histogram = (
        create_local_df(judged.sparkSession, grid, "tag string, threshold_pct int")
        .unionByName(corpus, allowMissingColumns=True)
        .unionByName(labelled, allowMissingColumns=True)
        .groupBy("tag", "threshold_pct")
        .agg(*sum_columns("corpus", "labelled", "label"))
        .fillna(0)
    )
    tag_window = Window.partitionBy("tag")

    def count_flagged(column: str) -> Column:
        return F.sum(column).over(tag_window.orderBy(F.desc("threshold_pct")))

    return histogram.select(
        "tag",
        "threshold_pct",
        F.try_divide(count_flagged("corpus"), F.sum("corpus").over(tag_window)).alias(
            "corpus_share"
        ),
        F.try_divide(count_flagged("label"), count_flagged("labelled")).alias(
            "precision_score"
        ),
        F.try_divide(count_flagged("label"), F.sum("label").over(tag_window)).alias(
            "recall_score"
        ),
    ).filter(F.col("threshold_pct") >= 1)


def error_corrected_shares(scored: DataFrame, judged: DataFrame) -> DataFrame:
    """Return monthly flagged shares, both raw and corrected for true and false positive rates."""
    tag_rates = confusion_metrics(judged).select(
        "tag",
        F.col("recall_score").alias("hits"),
        F.try_divide("fp", F.col("fp") + F.col("tn")).alias("false_alarms"),
    )
    tpr, fpr = F.col("hits"), F.col("false_alarms")
    prevalence = F.try_divide(share() - fpr, tpr - fpr)
    corrected_share = F.when(
        tpr > fpr, F.least(F.greatest(prevalence, F.lit(0.0)), F.lit(1.0))
    )
    return (
        unpivot_by_tag(totals_by(scored, utc_month()), "count")
        .join(F.broadcast(tag_rates), "tag")
        .withColumns({"raw_share": share(), "corrected_share": corrected_share})
        .select("tag", "month", "n_comments", "raw_share", "corrected_share")
    )


def model_shift(comments: DataFrame, old_model: Model, new_model: Model) -> DataFrame:
    """Count the flags added and removed by switching to `new_model`, per tag and month."""
    predictions = with_flags_per_model(comments, {"old": old_model, "new": new_model})
    old_flag = F.col("old") == 1
    new_flag = F.col("new") == 1
    return (
        unpivot_by_tag(predictions.withColumn("month", utc_month()), "old", "new")
        .groupBy("tag", "month")
        .agg(
            F.count("*").alias("n_comments"),
            F.count_if(old_flag).alias("n_old"),
            F.count_if(new_flag).alias("n_new"),
            F.count_if(new_flag & ~old_flag).alias("n_gained"),
            F.count_if(old_flag & ~new_flag).alias("n_lost"),
        )
    )


def flag_cooccurrence(scored: DataFrame) -> DataFrame:
    """Compute flag co-occurrence counts and the phi coefficient for each of the 15 tag pairs."""
    pairs = [
        F.struct(
            F.lit(a.name).alias("tag_a"),
            F.lit(b.name).alias("tag_b"),
            F.count_if(F.col(a.flag) == 1).alias("n_a"),
            F.count_if(F.col(b.flag) == 1).alias("n_b"),
            F.count_if(F.col(a.flag) * F.col(b.flag) == 1).alias("n_both"),
        )
        for a, b in combinations(TAGS, 2)
    ]
    n, n_a, n_b, n_both = (
        F.col(name).cast("double") for name in ("n", "n_a", "n_b", "n_both")
    )
    phi = F.try_divide(
        n * n_both - n_a * n_b, F.sqrt(n_a * (n - n_a) * n_b * (n - n_b))
    )
    return (
        scored.agg(F.count("*").alias("n"), F.array(*pairs).alias("pairs"))
        .select("n", F.inline("pairs"))
        .withColumn("phi", phi)
        .drop("n")
    )
