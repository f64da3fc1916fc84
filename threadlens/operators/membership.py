"""Bloom filters that identify non-matching rows before a join shuffles them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.cluster import MaterializedTable
from threadlens.functions.reuse import temp_column_name

BLOOM_FILTER_WORDS_CONF = "spark.threadlens.filterWords"
_DEFAULT_BLOOM_FILTER_WORDS = 1 << 22
_KEYS_PER_WORD = 4
# At this many keys per word, the false positive rate is about 50%.
_SATURATED_KEYS_PER_WORD = 32


def apply_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame, n_keys: int
) -> DataFrame:
    """Keep all rows whose `key` is in the first column of `keys`, with about 1% false positives."""
    return split_by_bloom_filter(df, key, keys, n_keys)[0]


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in the first column of `keys`, and definite misses.

    The keys are aggregated into a blocked Bloom filter, a broadcast table of 64-bit words with at
    most `spark.threadlens.filterWords` rows. Beyond that size, more keys only raise the false
    positive rate. If the filter would be saturated, it is skipped and all rows are returned as
    possible matches. Both key columns must have the same type.
    """
    n_words = min(n_keys // _KEYS_PER_WORD + 1, _get_max_filter_words(df.sparkSession))
    if n_keys > _SATURATED_KEYS_PER_WORD * n_words:
        return df, df.limit(0)
    hash_col = temp_column_name(df, "filter")
    index, mask = _word_index_and_mask(F.xxhash64(keys[0]), n_words)
    words = keys.groupBy(index.alias(f"{hash_col}_index")).agg(
        F.bit_or(mask).alias(f"{hash_col}_word")
    )
    index, mask = _word_index_and_mask(F.col(hash_col), n_words)
    might_contain = (index == words[0]) & (words[1].bitwiseAND(mask) == mask)
    # Semi and anti joins would be pushed below this projection, recomputing the hash on each use.
    probed = df.withColumn(hash_col, F.xxhash64(key)).join(
        F.broadcast(words), might_contain, "left"
    )
    temp_cols = (hash_col, *words.columns)
    is_absent = F.isnull(f"{hash_col}_word")
    return probed.filter(~is_absent).drop(*temp_cols), probed.filter(is_absent).drop(
        *temp_cols
    )


def bloom_filter_join(
    df: DataFrame, table: MaterializedTable, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or semi join to a narrow table that few rows match, prefiltering unless it is small."""
    if not table.is_small:
        df = apply_bloom_filter(df, F.col(key), table.rows.select(key), table.n_rows)
    return df.join(table.join_side, key, how)


def _get_max_filter_words(spark: SparkSession) -> int:
    return int(
        spark.conf.get(BLOOM_FILTER_WORDS_CONF, str(_DEFAULT_BLOOM_FILTER_WORDS))
    )


def _word_index_and_mask(key_hash: Column, n_words: int) -> tuple[Column, Column]:
    """Return a hash's word index and three-bit mask. Shift amounts use only their low six bits."""
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, offset).cast("int"),
        )
        for offset in (46, 52, 58)
    )
    index = F.shiftright(key_hash.bitwiseAND(2**32 - 1) * n_words, 32)
    return index, first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
