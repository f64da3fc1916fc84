"""Vocabulary fitting and count vectorisation for the text classifiers."""

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.cluster import create_local_df
from threadlens.functions.counting import text_term_counts
from threadlens.functions.text import MAX_GRAM, feature_tokens
from threadlens.functions.vectors import nonzero_indices, nonzero_values, lookup_terms

MIN_DOC_FREQ = 5
# Maximum vocabulary size. This also bounds the per-term data sent to the executors.
MAX_TERMS = 262_144

# Spark ML needs at least one feature, so an empty vocabulary uses a term that matches no token.
_SENTINEL_TERM = "\n"


def tokenize(
    rows: DataFrame, max_gram: int = MAX_GRAM, text: str = "body"
) -> DataFrame:
    """Replace the `text` column with its feature `tokens`."""
    return rows.withColumn("tokens", feature_tokens(F.col(text), max_gram)).drop(text)


@dataclass(frozen=True)
class Vocabulary:
    """Terms in code point order, with the parameters used to select them."""

    terms: list[str]
    min_doc_freq: int = MIN_DOC_FREQ
    max_terms: int = MAX_TERMS

    def __len__(self) -> int:
        return len(self.terms)

    def vectorizer(self, spark: SparkSession) -> CountVectorizerModel:
        """Build a Spark ML transformer that adds the term counts of `tokens` as `features`."""
        # `from_vocabulary` makes one Py4J call per term, taking a minute for a full vocabulary.
        # Terms never contain spaces, so send them as a single string and split it in the JVM.
        jvm = spark._jvm
        joined = " ".join(self.terms or [_SENTINEL_TERM])
        terms = jvm.java.util.regex.Pattern.compile(" ").split(joined, -1)
        model = jvm.org.apache.spark.ml.feature.CountVectorizerModel(terms)
        return (
            CountVectorizerModel(model).setInputCol("tokens").setOutputCol("features")
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return an (`index`, `term`) table of at most `max_terms` rows, safe to broadcast."""
        return create_local_df(spark, enumerate(self.terms), "index int, term string")


def vectorize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `tokens` with `features`, a sparse vector of term counts. Requires no shuffle."""
    return (
        vocabulary.vectorizer(documents.sparkSession)
        .transform(documents)
        .drop("tokens")
    )


def describe_features(vectors: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `features` with its distinct term count, total token count and list of `terms`."""
    indices = nonzero_indices("features")
    n_tokens = F.aggregate(
        nonzero_values("features"), F.lit(0.0), lambda acc, x: acc + x
    )
    summary_columns = {
        "n_terms": F.size(indices),
        "n_tokens": n_tokens.cast("bigint"),
        "terms": lookup_terms(vectors.sparkSession, indices, vocabulary.terms),
    }
    return vectors.withColumns(summary_columns).drop("features")


def count_terms(
    rows: DataFrame, vocabulary: Vocabulary, text: str = "body"
) -> DataFrame:
    """Replace the `text` column with in-vocabulary `terms` (in code point order) and `counts`."""
    term_counts = text_term_counts(rows.sparkSession, F.col(text), vocabulary.terms)
    return rows.withColumn(text, term_counts).select("*", f"{text}.*").drop(text)


def term_frequencies(
    documents: DataFrame, min_doc_freq: int = MIN_DOC_FREQ, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Return `term`, `doc_freq` and `term_freq` for the top terms that meet `min_doc_freq`."""
    # Append the distinct tokens to the full token list so that one explode yields both counts.
    combined_tokens = F.concat("tokens", F.array_distinct("tokens"))
    with_length = documents.select("tokens", F.size("tokens").alias("n_tokens"))
    is_occurrence = F.col("position") < F.col("n_tokens")
    frequencies = (
        with_length.select(
            "n_tokens", F.posexplode(combined_tokens).alias("position", "term")
        )
        .groupBy("term")
        .agg(
            F.count_if(~is_occurrence).alias("doc_freq"),
            F.count_if(is_occurrence).alias("term_freq"),
        )
    )
    return top_terms_by_frequency(
        frequencies.filter(F.col("doc_freq") >= min_doc_freq), max_terms
    )


def top_terms_by_frequency(terms: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` rows by `term_freq`, breaking ties by ascending `term`.

    A plain sort and limit would send `limit` rows from each of thousands of partitions to one
    task. To avoid that, rows are prefiltered by a cutoff derived from the frequency histogram,
    which has fewer than sqrt(2 * token count) rows.
    """
    window = Window.orderBy(F.desc("term_freq"))
    histogram = terms.groupBy("term_freq").agg(F.count("*").alias("n_terms"))
    cutoff = (
        histogram.withColumn(
            "n_ahead", F.sum("n_terms").over(window) - F.col("n_terms")
        )
        .filter(F.col("n_ahead") < limit)
        .agg(F.min("term_freq"))
    )
    candidates = terms.filter(F.col("term_freq") >= cutoff.scalar())
    return candidates.orderBy(F.desc("term_freq"), "term").limit(limit)


def fit_vocabulary(
    documents: DataFrame, min_doc_freq: int = MIN_DOC_FREQ, max_terms: int = MAX_TERMS
) -> Vocabulary:
    """Fit a vocabulary on tokenised documents, with deterministic term indices.

    Only the selected terms are collected to the driver, however many others tie at the cutoff.
    """
    # With `collect`, every partition would send up to `max_terms` rows for the driver to merge.
    top_terms = (
        term_frequencies(documents, min_doc_freq, max_terms).select("term").toArrow()
    )
    return Vocabulary(sorted(top_terms["term"].to_pylist()), min_doc_freq, max_terms)
