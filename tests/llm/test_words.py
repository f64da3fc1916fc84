"""Test the helpers that convert text batches to arrays."""

import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tests.llm.support import create_documents_from_texts, tokenize_words
from threadlens.llm.batches import split_batch
from threadlens.llm.secret_scan import GENERIC_RULES, SecretScanner
from threadlens.llm.term_tables import TermLookup, document_frequencies
from threadlens.llm.weighted_shingles import WeightedMinHashSampler
from threadlens.llm.words import hash_strings, split_words, term_bags


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_split_words_matches_reference_tokenizer(tricky_texts, kind):
    words = split_words(pa.array(["skipped", *tricky_texts], kind)[1:])
    expected = [tokenize_words(text) for text in tricky_texts]
    assert np.diff(words.offsets).tolist() == [len(doc_words) for doc_words in expected]
    expected_words = [word for doc_words in expected for word in doc_words]
    assert words.keys.tolist() == hash_strings(pa.array(expected_words)).tolist()
    assert len(set(words.keys.tolist())) == len(set(expected_words))


def test_term_bags_hold_per_document_term_frequencies():
    texts = ["b a B", "", "a", "a"]
    bags = term_bags(pa.array(texts))
    counts = [
        sorted(doc_counts.tolist())
        for doc_counts in np.split(bags.counts, bags.offsets[1:-1])
    ]
    assert counts == [sorted(Counter(tokenize_words(text)).values()) for text in texts]


def test_splits_large_batch_at_document_boundaries():
    texts = pa.array(["x" * 1_500_000, "", "y" * 5_000_000, "z"])
    assert split_batch(texts) == [slice(0, 3), slice(3, 4)]


@pytest.mark.parametrize("table", [{}, {-5: 1.0, 7: 2.0, 2**62: 3.0}])
def test_lookup_returns_default_for_missing_keys(table):
    lookup = TermLookup(np.array(list(table), np.int64), np.array(list(table.values())))
    keys = [-(2**63), -5, 0, 7, 8, 2**62, 2**62 + 1]
    assert lookup.get(np.array(keys), -1.0).tolist() == [
        table.get(key, -1.0) for key in keys
    ]


def test_task_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['threadlens'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(
        (term_bags, WeightedMinHashSampler, SecretScanner(GENERIC_RULES))
    )
    subprocess.run(
        [sys.executable, "-c", script], input=payload, check=True, timeout=60
    )


@pytest.mark.parametrize("gathered_keys", [1, 1_000])
def test_aggregates_document_frequencies_across_batches_and_tasks(
    spark, monkeypatch, gathered_keys
):
    monkeypatch.setattr("threadlens.llm.term_tables._GATHERED_KEYS", gathered_keys)
    docs = create_documents_from_texts(
        spark, [f"all all word{i % 2}".ljust(1_500_000) for i in range(7)]
    )
    counts_df = document_frequencies(docs, lambda texts: term_bags(texts).keys)
    assert sorted(row.n_docs for row in counts_df.collect()) == [3, 4, 7]
