"""A text classifier on averaged subword embeddings (Joulin et al., "Bag of tricks", 2016).

Texts are split on whitespace, keeping case and punctuation because they help distinguish junk from
prose. Each word is represented by hashed embeddings of itself and its character n-grams. A word
that repeats the previous word adds a marker token, since a bag of words cannot capture adjacency.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.batches import (
    code_points,
    lengths_to_offsets,
    offsets_to_segment_ids,
    apply_text_udf,
    split_batch,
    gather_segment_indices,
    mix64,
    text_bytes,
)
from threadlens.llm.columns import text_or_empty
from threadlens.llm.words import hash_strings

_NGRAM_SIZES = range(2, 5)
_REPEAT_MARKER = "\t\t\t"
# Upper bound on distinct features per byte of text, including those of the repeat marker.
_FEATURES_PER_BYTE = 5
_TRAINING_SUB_BATCH_BYTES = 512 << 10


class SubwordModel(NamedTuple):
    """Class scores are `softmax(mean(embeddings[features]) @ output + bias)`, for labels 0, 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @property
    def is_trained(self) -> bool:
        return bool(self.bias.any())


class _Features(NamedTuple):
    """Sparse features: text `row[i]` has word `code[i]`; word `word[j]` has feature `bucket[j]`."""

    row: np.ndarray
    code: np.ndarray
    word: np.ndarray
    bucket: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 4_000,
    max_bytes: int = 32 << 20,
    n_buckets: int = 1 << 18,
    embedding_dim: int = 8,
    n_steps: int = 16_000,
    learning_rate: float = 0.3,
    seed: int = 0,
) -> SubwordModel:
    """Train a text-only classifier on the 0/1 `label_column` of `labels`, joined on `doc_id`.

    Training uses untruncated labelled texts, sampled by id hash. The sample is limited to
    `max_examples` texts, `max_bytes` in total and `max_bytes // 16` per text. Rows with a null id
    or any other label are dropped, rows are deduplicated, and conflicting labels are both kept.
    With no training examples, every score is 0.5.
    """
    examples = _sample_training_data(
        docs, labels, label_column, max_examples, max_bytes
    )
    texts = examples["text"].combine_chunks()
    targets = examples["label"].to_pylist()
    bags = _build_feature_bags(texts, n_buckets)
    rng = np.random.default_rng(seed)
    model = SubwordModel(
        np.zeros((n_buckets, embedding_dim), np.float32),
        rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(np.float32),
        np.zeros(2, np.float32),
    )
    order = rng.permutation(n_steps) % len(bags) if bags else []
    for step, idx in enumerate(order):
        _sgd_step(model, *bags[idx], targets[idx], learning_rate * (1 - step / n_steps))
    return model


def score_quality(
    docs: DataFrame, model: SubwordModel, output_column: str = "score"
) -> DataFrame:
    """Add `output_column` with the probability of label 1 for each text, without truncation.

    Null, empty and blank texts are scored from the bias only. Duplicate rows and null ids are
    preserved, and empty input produces empty output. Does not shuffle.
    """
    # Averaging commutes with the output layer, so broadcast only the two logits per bucket.
    broadcast_logits = docs.sparkSession.sparkContext.broadcast(
        (model.embeddings @ model.output).T.copy()
    )
    bias = model.bias

    def score_batch(texts: pa.Array) -> pa.Array:
        bucket_logits = broadcast_logits.value
        row, code, word, bucket = _extract_features(texts, bucket_logits.shape[1])
        word_totals = [
            np.bincount(word),
            *(np.bincount(word, logits[bucket]) for logits in bucket_logits),
        ]
        count, *sums = (
            np.bincount(row, values[code], len(texts)) for values in word_totals
        )
        return pa.array(_softmax((sums / np.maximum(count, 1)).T + bias)[:, 1])

    return docs.withColumn(
        output_column, apply_text_udf(score_batch, "double", text_or_empty())
    )


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int,
    max_bytes: int,
) -> pa.Table:
    sort_keys = [F.xxhash64("doc_id"), "doc_id", "label"]
    sampled_labels = (
        labels.filter(F.col(label_column).isin(0, 1))
        .select("doc_id", F.col(label_column).cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    n_bytes = F.octet_length("text")
    return (
        docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(n_bytes <= max_bytes // 16)
        .distinct()
        .orderBy(*sort_keys, "text")
        .limit(max_examples)
        .withColumn(
            "bytes_so_far", F.sum(n_bytes).over(Window.orderBy(*sort_keys, "text"))
        )
        .filter(F.col("bytes_so_far") <= max_bytes)
        .select("text", "label")
        .toArrow()
    )


def _extract_features(texts: pa.Array, n_buckets: int) -> _Features:
    """Extract word and character n-gram features, hashing once per distinct word in the batch."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    row = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    code = encoded.indices.to_numpy()
    repeat_rows = row[1:][(code[1:] == code[:-1]) & (row[1:] == row[:-1])]
    code = np.append(code, np.full(len(repeat_rows), len(encoded.dictionary)))

    vocab = pa.concat_arrays([encoded.dictionary, pa.array([_REPEAT_MARKER])])
    characters, offsets = code_points(pc.binary_join_element_wise(" ", vocab, " ", ""))
    char_to_word = offsets_to_segment_ids(offsets)
    word = [np.arange(len(vocab))]
    hashes = [hash_strings(vocab)]
    ngrams = mix64(characters)
    for size in _NGRAM_SIZES:
        ngrams = mix64(ngrams[:-1] + characters[size - 1 :])
        within_word = np.flatnonzero(
            char_to_word[size - 1 :] == char_to_word[: len(ngrams)]
        )
        word.append(char_to_word[within_word])
        hashes.append(ngrams[within_word])
    bucket = np.concatenate(hashes) % n_buckets
    return _Features(np.append(row, repeat_rows), code, np.concatenate(word), bucket)


def _build_feature_bags(
    texts: pa.Array, n_buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct features and their weights in the mean embedding.

    All bags are views into two large buffers. Unlike thousands of small arrays, these are released
    to the OS after training, and their unused pages never consume physical memory.
    """
    capacity = _FEATURES_PER_BYTE * len(text_bytes(texts)[0])
    features = np.empty(capacity, np.int32)
    weights = np.empty(capacity, np.float32)
    bags, bag_slice = [], slice(0, 0)
    for sub_batch in split_batch(texts, _TRAINING_SUB_BATCH_BYTES):
        for text_features in _iter_feature_lists(texts[sub_batch], n_buckets):
            distinct, counts = np.unique(text_features, return_counts=True)
            bag_slice = slice(bag_slice.stop, bag_slice.stop + len(distinct))
            features[bag_slice], weights[bag_slice] = distinct, counts / len(
                text_features
            )
            bags.append((features[bag_slice], weights[bag_slice]))
    return bags


def _iter_feature_lists(texts: pa.Array, n_buckets: int) -> Iterator[np.ndarray]:
    row, code, word, bucket = _extract_features(texts, n_buckets)
    bucket = bucket[np.argsort(word)].astype(np.int32)
    word_offsets = lengths_to_offsets(np.bincount(word))
    code = code[np.argsort(row)]
    for start, end in pairwise(
        lengths_to_offsets(np.bincount(row, minlength=len(texts)))
    ):
        yield bucket[gather_segment_indices(word_offsets, code[start:end])[0]]


def _sgd_step(
    model: SubwordModel,
    features: np.ndarray,
    weights: np.ndarray,
    label: int,
    lr: float,
) -> None:
    """Update the model in place with one SGD step on an example's cross-entropy loss.

    The embedding update is scaled so that the step size of the mean is independent of text length.
    """
    embeddings, output, bias = model
    vectors = embeddings.take(features, axis=0)
    average = weights @ vectors
    error = _softmax(average @ output + bias)
    error[label] -= 1
    if len(features):
        embeddings[features] = vectors - np.outer(
            lr * weights / (weights @ weights), output @ error
        )
    output -= lr * np.outer(average, error) / (1 + average @ average)
    bias -= lr * error


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
