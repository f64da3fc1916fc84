"""Term-level reports: feature contributions, label association, vocabulary coverage and trends."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from threadlens.functions.counting import tally_batches
from threadlens.functions.dates import utc_month
from threadlens.functions.text import PAD_TOKEN, MAX_GRAM, normalized
from threadlens.functions.vectors import nonzero_indices
from threadlens.operators.scoring import Model, flag
from threadlens.operators.totals import unpivot_by_tag, sum_columns, top_n_per_group
from threadlens.operators.vocabulary import Vocabulary
from threadlens.tags import TAGS, tag_columns


def partial_token_counts(
    comments: DataFrame,
    *keys: str,
    max_gram: int = MAX_GRAM,
    once_per_text: bool = False,
) -> DataFrame:
    """Count the feature tokens in `body` per batch, without a shuffle. Callers sum the results.

    Each row gives the count (`n_tokens`) for one combination of `keys`, `gram_size` and `term` in a
    batch, out of `n_in_batch` n-grams of that size. Padding tokens are emitted as terms, so every
    key has rows of every size, but they are excluded from `n_in_batch`.
    """
    texts = comments.select(*keys, normalized(F.col("body")).alias("body"))
    key_fields = "".join(
        f"`{name}` {data_type}, " for name, data_type in texts.dtypes[:-1]
    )
    return texts.mapInArrow(
        partial(tally_batches, max_gram=max_gram, once_per_text=once_per_text),
        f"{key_fields}gram_size int, term string, n_tokens bigint, n_in_batch bigint",
    )


def is_ngram() -> Column:
    """Return whether `term` is an n-gram from the text rather than a padding token."""
    return F.col("term") != PAD_TOKEN


def sum_tokens_where(condition: Column) -> Column:
    """Sum `n_tokens` over the rows that match `condition`."""
    return F.sum(F.when(condition, F.col("n_tokens")).otherwise(0))


def top_contributing_terms(
    comments: DataFrame, model: Model, term_weights: DataFrame, top_n: int = 25
) -> DataFrame:
    """Return the terms that contribute most to the margins of each tag's flagged comments."""
    flag_cols = tag_columns("pred")
    # Blank out unflagged text, which is then free to tokenize. A filter on the flags would be
    # pushed down and score every comment twice.
    flagged_body = F.when(F.greatest(*flag_cols) == 1, F.col("body")).otherwise("")
    flagged = flag(comments.select("body"), model).withColumn("body", flagged_body)
    counts = [
        sum_tokens_where(F.col(tag.flag) == 1).alias(tag.column("occurrences"))
        for tag in TAGS
    ]
    term_counts = (
        partial_token_counts(flagged, *flag_cols)
        .join(term_weights, "term")
        .groupBy("term", *tag_columns("weight"))
        .agg(*counts)
    )
    contributions = (
        unpivot_by_tag(term_counts, "occurrences", "weight")
        .withColumn("contribution", F.col("occurrences") * F.col("weight"))
        .filter(F.col("contribution") > 0)
    )
    return top_n_per_group(
        contributions, ["tag"], "contribution", "term", top_n
    ).select("tag", "place", "term", "occurrences", "contribution")


def label_association(training: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the chi-square statistic between term presence and label for each tag and term."""
    label_cols = tag_columns("label")
    # Only six rows, one per tag.
    class_sizes = unpivot_by_tag(
        training.agg(F.count("*").alias("n_rows"), *sum_columns(*label_cols)), "label"
    )
    doc_freqs = (
        training.select(
            *label_cols, F.explode(nonzero_indices("features")).alias("index")
        )
        .groupBy("index")
        .agg(F.count("*").alias("doc_freq"), *sum_columns(*label_cols))
        .join(vocabulary.table(training.sparkSession), "index")
    )
    counts = unpivot_by_tag(doc_freqs, "label").withColumnRenamed("label", "n_positive")
    # Use decimals: products of row counts can overflow 64 bits, and their difference must be exact
    # to get the correct sign.
    n, n_label, n_term, n_both = (
        F.col(name).cast("decimal(18,0)")
        for name in ("n_rows", "label", "doc_freq", "n_positive")
    )
    determinant = (n_both * n - n_term * n_label).cast("double")
    marginal_product = (n_term * (n - n_term)).cast("double") * (
        n_label * (n - n_label)
    ).cast("double")
    return counts.join(F.broadcast(class_sizes), "tag").select(
        "tag",
        "term",
        "n_positive",
        (F.col("doc_freq") - F.col("n_positive")).alias("n_negative"),
        F.try_divide(
            determinant * determinant * F.col("n_rows"), marginal_product
        ).alias("chi_square"),
        F.signum(determinant).cast("int").alias("direction"),
    )


def vocabulary_coverage(comments: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the share of in-vocabulary tokens per month and n-gram size."""
    in_vocabulary = F.col("index").isNotNull()
    return (
        partial_token_counts(comments.withColumn("month", utc_month()), "month")
        .groupBy("month", "gram_size", "term")
        .agg(sum_tokens_where(is_ngram()).alias("n_tokens"))
        .join(F.broadcast(vocabulary.table(comments.sparkSession)), "term", "left")
        .groupBy("month", "gram_size")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            sum_tokens_where(in_vocabulary).alias("n_known"),
            F.count_if(is_ngram() & ~in_vocabulary).alias("n_unknown_terms"),
        )
        .withColumn("coverage", F.try_divide("n_known", "n_tokens"))
    )


def trending_terms(
    comments: DataFrame, min_comments: int = 5, top_n: int = 20
) -> DataFrame:
    """Return each month's top terms by month-over-month growth in their share of comments."""
    dated = comments.select(utc_month(), "body").dropna(subset="month")

    def get_prev_month_count(count_col: str, window: WindowSpec) -> Column:
        is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
        return F.when(is_consecutive, F.lag(count_col).over(window)).otherwise(0)

    monthly_counts = (
        dated.groupBy("month")
        .agg(F.count("*").alias("rows_now"))
        .withColumn(
            "rows_before", get_prev_month_count("rows_now", Window.orderBy("month"))
        )
        .filter(F.col("rows_before") > 0)
    )
    term_counts = (
        partial_token_counts(dated, "month", once_per_text=True)
        .filter(is_ngram())
        .groupBy("month", "term")
        .agg(F.sum("n_tokens").alias("n_now"))
        .withColumn(
            "n_before",
            get_prev_month_count("n_now", Window.partitionBy("term").orderBy("month")),
        )
        .filter(F.col("n_now") >= min_comments)
        .withColumn("ratio", F.col("n_now") / (F.col("n_before") + 1))
    )
    growth = F.col("ratio") * F.col("rows_before") / F.col("rows_now")
    return (
        top_n_per_group(term_counts, ["month"], "ratio", "term", top_n)
        .join(monthly_counts, "month")
        .select("month", "place", "term", "n_now", "n_before", growth.alias("growth"))
    )
