"""Test token counts against the reference tokenizer library."""

import os

import pyarrow as pa
import pytest

from tests.llm import support
from tests.support import assert_same_rows
from threadlens.llm import chunks, queries
from threadlens.llm.token_counts import count_merges, count_tokens


def test_bpe_merges_by_lowest_rank_then_leftmost_position():
    assert count_merges("abc", {("a", "b"): 1, ("b", "c"): 0, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == 0


def test_handles_whitespace_contractions_and_special_tokens(
    spark, tricky_texts, token_ids
):
    counts_df = count_tokens(support.create_documents_from_texts(spark, tricky_texts))
    assert support.collect_ordered_by_doc_id(counts_df, "n_tokens") == [
        len(token_ids(text)) for text in tricky_texts
    ]
    support.assert_no_shuffle(counts_df)


def test_handles_edge_case_rows(spark, token_ids):
    rows = count_tokens(support.create_edge_case_documents(spark)).collect()
    support.assert_other_columns_preserved(rows, "n_tokens")
    assert [row.n_tokens for row in rows] == [
        len(token_ids(text)) for _, text in support.EDGE_CASE_ROWS
    ]
    assert count_tokens(support.create_documents_df(spark, [])).collect() == []


def test_sample_token_counts_match_tokenizer(spark, sample_folder, token_ids):
    expected = [
        (
            row.doc_id,
            len(row.text.encode()),
            n_tokens := len(token_ids(row.text)),
            n_tokens > 1024,
        )
        for row in queries.read_documents(spark, sample_folder).collect()
    ]
    assert_same_rows(queries.token_counts(spark, sample_folder), expected)


def test_cache_eviction_retains_earliest_chunks(monkeypatch):
    monkeypatch.setattr(chunks, "_CACHED_CHUNKS", 4)
    cache_misses = []
    cache = chunks.ChunkCache(
        lambda word: cache_misses.append(word) or word.upper(), pa.string(), []
    )
    for batch in ("abcd", "ef", "cfba"):
        assert cache(pa.array(list(batch))).results.to_pylist() == list(batch.upper())
    assert cache_misses == list("abcdefc")


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        chunks.read_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
