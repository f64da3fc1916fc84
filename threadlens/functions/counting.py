"""Vectorised counting of `feature_tokens` without building a string for every token.

A comment has about three tokens per word. Building them all as strings, only to look them up or
group them, dominates the cost of scoring and of every term statistic. Instead, texts are normalised
in SQL, and each task dictionary-encodes the words of an Arrow batch and operates on the integer
codes. A string is built only once per distinct n-gram in the batch.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import (
    PAD_TOKEN,
    PUNCTUATION,
    MAX_GRAM,
    SYMBOLS,
    normalized,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Counting uses many times the memory of the input text, so large batches are split up.
_SUB_BATCH_BYTES = 4 << 20


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens of a batch: token `i` is `terms[code[i]]`, from text `row[i]`."""

    terms: pa.Array
    code: np.ndarray
    row: np.ndarray


def text_dot_products(
    spark: SparkSession, text: Column, terms: list[str], weights: np.ndarray
) -> Column:
    """Sum `weights[model, term]` over the tokens of a text, for each model."""
    broadcast_models = spark.sparkContext.broadcast(
        (pa.array(terms, pa.string()), weights)
    )

    def compute_dot_products(texts: pa.Array) -> pa.Array:
        vocabulary, models = broadcast_models.value
        row_ids, term_ids = _find_terms(texts, vocabulary)
        sums = np.column_stack(
            [np.bincount(row_ids, model[term_ids], len(texts)) for model in models]
        )
        return matrix_to_list_array(sums)

    return _apply_text_udf(compute_dot_products, text, "array<double>")


def text_term_counts(spark: SparkSession, text: Column, terms: list[str]) -> Column:
    """Return a struct of the `terms` found in a text, in vocabulary order, and their counts."""
    broadcast_terms = spark.sparkContext.broadcast(pa.array(terms, pa.string()))

    def count_terms(texts: pa.Array) -> pa.Array:
        vocabulary = broadcast_terms.value
        row_ids, term_ids, counts = _count_pairs(*_find_terms(texts, vocabulary))
        offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
        flat_arrays = (vocabulary.take(term_ids), counts.astype(np.int32))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
        ]
        return pa.StructArray.from_arrays(list_arrays, ["terms", "counts"])

    return _apply_text_udf(count_terms, text, "terms array<string>, counts array<int>")


def tally_batches(
    batches: Iterable[pa.RecordBatch], max_gram: int, once_per_text: bool
) -> Iterator[pa.RecordBatch]:
    """Aggregate batches of (keys..., normalised text) into counts by keys, n-gram size and term."""
    for batch in batches:
        for chunk in _split_batch(batch.columns[-1]):
            yield _count_batch_terms(batch[chunk], max_gram, once_per_text)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an `array<double>` column."""
    rows = pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
    return rows.cast(pa.list_(pa.float64()))


def _apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    @F.arrow_udf(return_type)
    def apply_in_sub_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in _split_batch(texts)])

    return apply_in_sub_batches(normalized(text))


def _split_batch(texts: pa.Array) -> list[slice]:
    """Split a batch into contiguous slices by byte size, without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _SUB_BATCH_BYTES
    )
    bounds = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
    return [slice(start, end) for start, end in pairwise(bounds)]


def _count_batch_terms(
    batch: pa.RecordBatch, max_gram: int, once_per_text: bool
) -> pa.RecordBatch:
    *keys, texts = batch.columns
    group_ids = np.zeros(len(texts), np.int64)
    for key in keys:
        pairs = _pack_pairs(group_ids, _first_occurrence_indices(key))
        group_ids = _first_occurrence_indices(pa.array(pairs))

    tokens_by_size = list(_iter_ngram_tokens(texts, max_gram))
    terms, codes, row_ids = _concat_tokens(tokens_by_size)
    gram_sizes = np.repeat(
        range(1, max_gram + 1), [len(tokens.terms) for tokens in tokens_by_size]
    )
    # Words may contain underscores, so different word sequences can produce the same term.
    canonical_codes = _first_occurrence_indices(terms)
    if once_per_text:
        row_ids, codes, _ = _count_pairs(row_ids, canonical_codes[codes])
    else:
        codes = _first_occurrence_indices(
            pa.array(_pack_pairs(gram_sizes, canonical_codes))
        )[codes]
    row_ids, codes, counts = _count_pairs(group_ids[row_ids], codes)

    output_terms = terms.take(codes)
    output_sizes = gram_sizes[codes]
    ngrams_per_size = np.bincount(
        output_sizes, counts * np.asarray(pc.not_equal(output_terms, PAD_TOKEN))
    )
    term_stats = {
        "gram_size": output_sizes.astype(np.int32),
        "term": output_terms,
        "n_tokens": counts,
        "n_in_batch": ngrams_per_size.astype(np.int64)[output_sizes],
    }
    columns = [key.take(row_ids) for key in keys] + list(term_stats.values())
    return pa.record_batch(columns, [*batch.schema.names[:-1], *term_stats])


def _find_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of every token found in `vocabulary`."""
    terms, codes, row_ids = _concat_tokens(list(_iter_ngram_tokens(texts, MAX_GRAM)))
    term_ids = (
        pc.index_in(terms, vocabulary).fill_null(-1).to_numpy().astype(np.int64)[codes]
    )
    matched = np.flatnonzero(term_ids >= 0)
    return row_ids[matched], term_ids[matched]


def _iter_ngram_tokens(texts: pa.Array, max_gram: int) -> Iterator[_Tokens]:
    """Yield unigrams, then bigrams and so on, extending each n-gram with the next word."""
    words, has_next = _tokenize_words(texts)
    ngrams = words
    end_indices = np.arange(len(words.code))
    yield _pad_empty_texts(ngrams, len(texts))
    for _ in range(1, max_gram):
        extendable = np.flatnonzero(has_next[end_indices])
        end_indices = end_indices[extendable] + 1
        pairs, codes = _dictionary_encode(
            pa.array(_pack_pairs(ngrams.code[extendable], words.code[end_indices]))
        )
        prefix_codes, word_codes = _unpack_pairs(pairs.to_numpy())
        sep = pa.scalar("_", words.terms.type)
        terms = pc.binary_join_element_wise(
            ngrams.terms.take(prefix_codes), words.terms.take(word_codes), sep
        )
        ngrams = _Tokens(terms, codes, words.row[end_indices])
        yield _pad_empty_texts(ngrams, len(texts))


def _tokenize_words(texts: pa.Array) -> tuple[_Tokens, np.ndarray]:
    """Return all words in order, and a mask of those followed by a word in the same phrase."""
    token_lists = pc.utf8_split_whitespace(texts)
    raw_terms, raw_codes = _dictionary_encode(token_lists.flatten())
    row_ids = pc.list_parent_indices(token_lists).to_numpy()

    # A new phrase starts with each text, and at a token's leading or trailing punctuation.
    trimmed = pc.ascii_trim(raw_terms, SYMBOLS)
    starts_phrase = np.asarray(
        pc.not_equal(pc.ascii_ltrim(trimmed, PUNCTUATION), trimmed), np.int8
    )[raw_codes]
    ends_phrase = np.asarray(
        pc.not_equal(pc.ascii_rtrim(trimmed, PUNCTUATION), trimmed), np.int8
    )[raw_codes]
    phrase_ids = row_ids + np.cumsum(starts_phrase + ends_phrase) - ends_phrase

    words = pc.ascii_trim(raw_terms, PUNCTUATION + SYMBOLS)
    terms, codes = _dictionary_encode(words)
    nonempty = np.flatnonzero(np.asarray(pc.not_equal(words, ""))[raw_codes])
    return (
        _Tokens(terms, codes[raw_codes[nonempty]], row_ids[nonempty]),
        np.diff(phrase_ids[nonempty], append=-1) == 0,
    )


def _pad_empty_texts(tokens: _Tokens, n_texts: int) -> _Tokens:
    empty_row_ids = np.flatnonzero(np.bincount(tokens.row, minlength=n_texts) == 0)
    return _Tokens(
        pa.concat_arrays([tokens.terms, pa.array([PAD_TOKEN], tokens.terms.type)]),
        np.append(tokens.code, np.full(len(empty_row_ids), len(tokens.terms))),
        np.append(tokens.row, empty_row_ids),
    )


def _concat_tokens(token_groups: list[_Tokens]) -> _Tokens:
    terms, codes, row_ids = zip(*token_groups, strict=True)
    offsets = np.cumsum([0, *map(len, terms[:-1])])
    shifted_codes = [code + offset for code, offset in zip(codes, offsets, strict=True)]
    return _Tokens(
        pa.concat_arrays(terms), np.concatenate(shifted_codes), np.concatenate(row_ids)
    )


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and each value's index into it."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def _first_occurrence_indices(values: pa.Array) -> np.ndarray:
    """Return the index of each value's first occurrence, treating nulls as equal."""
    return pc.index_in(values, values).to_numpy().astype(np.int64)


def _count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct pairs in ascending order, as two arrays, and their counts."""
    pairs, counts = np.unique(_pack_pairs(first, second), return_counts=True)
    return *_unpack_pairs(pairs), counts


def _pack_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack index pairs into 64-bit integers, preserving their sort order."""
    return first << 32 | second


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF
