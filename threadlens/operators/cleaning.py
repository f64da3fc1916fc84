"""Text cleaning jobs that produce human-readable output rather than model features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.cluster import materialize
from threadlens.functions.reuse import array_literal
from threadlens.functions.text import clean_tokens, ngrams

# Maximum lookup table size to inline in the query plan. Larger tables are joined.
MAX_INLINE_CONTRACTIONS = 1_000


def sanitize(comments: DataFrame) -> DataFrame:
    """Return each comment's cleaned text and its space-separated unigrams, bigrams and trigrams."""
    tokens = F.col("tokens")
    array_columns = {"clean": tokens}
    for size, name in enumerate(("unigrams", "bigrams", "trigrams"), start=1):
        array_columns[name] = ngrams(tokens, size)
    return comments.withColumn("tokens", clean_tokens(F.col("body"))).select(
        "id",
        *[
            F.array_join(values, " ").alias(name)
            for name, values in array_columns.items()
        ],
    )


def restore_contractions(
    comments: DataFrame,
    contractions: DataFrame,
    max_inline: int = MAX_INLINE_CONTRACTIONS,
) -> DataFrame:
    """Return each comment's cleaned text with every `bare` token replaced by its `restored` form.

    Classifiers skip this step because many bare forms, such as `well` and `were`, are valid words.
    """
    pairs = contractions.select("bare", "restored").take(max_inline + 1)
    if len(pairs) > max_inline:
        restored = _restore_with_join(comments, contractions)
    else:
        restored = _restore_with_map_literal(comments, dict(pairs))
    return restored.select("id", "restored_text", "n_restored")


def _restore_with_map_literal(
    comments: DataFrame, replacements: dict[str, str]
) -> DataFrame:
    bare_forms = [F.lit(form) for form in replacements]
    lookup = F.map_from_arrays(
        array_literal(list(replacements), "array<string>"),
        array_literal(list(replacements.values()), "array<string>"),
    )

    def restore_token(token: Column) -> Column:
        return F.when(token.isin(bare_forms), lookup[token]).otherwise(token)

    return comments.withColumn("tokens", clean_tokens(F.col("body"))).withColumns(
        {
            "restored_text": F.array_join(F.transform("tokens", restore_token), " "),
            "n_restored": F.size(
                F.filter("tokens", lambda token: token.isin(bare_forms))
            ),
        }
    )


def _restore_with_join(comments: DataFrame, contractions: DataFrame) -> DataFrame:
    keyed_comments = comments.withColumn("text_key", F.sha2("body", 256))
    tokens = keyed_comments.dropDuplicates(["text_key"]).select(
        "text_key",
        F.posexplode_outer(clean_tokens(F.col("body"))).alias("position", "bare"),
    )
    indexed_token = F.struct("position", F.coalesce("restored", "bare").alias("token"))
    restored_texts = (
        tokens.join(contractions, "bare", "left")
        .groupBy("text_key")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(indexed_token))["token"], " "
            ).alias("restored_text"),
            F.count("restored").cast("int").alias("n_restored"),
        )
    )
    return keyed_comments.join(
        materialize(restored_texts, "restored-texts"), "text_key", "left"
    )
