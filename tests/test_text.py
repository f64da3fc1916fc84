"""Tests for text cleaning and tokenisation in SQL and in the batch counter, using synthetic text."""

import random
import sys
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.awkward_forum import EDGE_CASE_BODIES
from tests.support import assert_same_rows, settings
from threadlens.cluster import create_local_df
from threadlens.functions import text
from threadlens.functions.counting import text_dot_products
from threadlens.operators.cleaning import restore_contractions, sanitize
from threadlens.operators.terms import partial_token_counts
from threadlens.operators.vocabulary import Vocabulary, count_terms

EXPECTED_CLEAN_TEXT = {
    "Hello, world!": "hello , world !",
    "I've seen [this](http://a.b/c) -- go!!": "i've seen this -- go ! !",
    "see http://x.com/a?b=1 now": "see now",
    "***": "",
    "'.a": ". a",
    "a'.. b": "a . . b",
    "foo...bar": "foo...bar",
    "/r/news": "r/news",
    "x = (y)": "x y",
    "50% of $100k": "50 of 100k",
    "http://nodot here": "http://nodot here",
    "end http://x.com.": "end",
    "(see www.x.com)": "see www.x.com",
    "[a](b) [c]": "a c",
    "": "",
    "hi\xa0there you\x1cme": "hi there you me",
    "we said: 'no.'": "we said : no .",
    "a_b \"q\", 'r'.": "a_b q , r .",
    "wow?!?...ok": "wow?!?...ok",
    "...ok?!": ". . . ok ? !",
    "a.'.'b '.'.'": "a.'.'b . .",
    "http://a.b http://c.d x": "x",
    "foohttp://a.b/c z": "foo z",
    "\\ a\\ &amp;": "\\ a\\ amp ;",
    "HTTP://A.B c": "http://a.b c",
    "http. x": "http . x",
    "[x] (http://p.q) r.": "x r .",
    "A & B - C": "a b - c",
    "**Wait...no?!**": "wait...no ? !",
    "http://a.b　kept": "kept",
    "ΟΔΟΣ İ": "οδος i̇",
}

EXPECTED_FEATURES = {
    "Hello, world!": ["hello", "world", "", ""],
    "": ["", "", ""],
    "a_b q , r .": ["a_b", "q", "r", "a_b_q", ""],
    "a * b c. d": ["a", "b", "c", "d", "a_b", "b_c", "a_b_c"],
}

FRAGMENTS = [
    *"aaabbB_   \t\n\xa0 ​\0-\\É😂",
    *text.PUNCTUATION,
    *"*[]()'_&",
    *["](", "http", "http://x.y", "a_b", " a b ", " b a_b "],
]


@pytest.fixture(scope="module")
def bodies() -> list[str]:
    rng = random.Random(1)
    fuzz_cases = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(6_000)
    ]
    separator_cases = [
        f"a{chr(n)}b" for n in range(sys.maxunicode) if n < 256 or chr(n).isspace()
    ]
    return [
        *EXPECTED_CLEAN_TEXT,
        *fuzz_cases,
        *separator_cases,
        *filter(None, EDGE_CASE_BODIES),
    ]


def create_texts_df(spark, bodies):
    return create_local_df(spark, enumerate(bodies), "id int, body string").repartition(
        3
    )


def evaluate(spark, bodies, column_fn) -> list:
    rows = (
        create_texts_df(spark, bodies).select("id", column_fn(F.col("body"))).collect()
    )
    return [value for _, value in sorted(rows)]


def test_clean_text_matches_expected_output(spark):
    assert evaluate(spark, EXPECTED_CLEAN_TEXT, text.clean_text) == list(
        EXPECTED_CLEAN_TEXT.values()
    )


def test_feature_tokens_match_expected_output(spark):
    assert evaluate(spark, EXPECTED_FEATURES, text.feature_tokens) == list(
        EXPECTED_FEATURES.values()
    )


@pytest.mark.parametrize("name", ["clean_tokens", "feature_tokens"])
def test_expression_matches_brute_force(spark, bodies, name):
    expected = list(map(getattr(brute_force, name), bodies))
    assert evaluate(spark, [*bodies, None], getattr(text, name)) == [*expected, None]


@pytest.mark.parametrize("size", [1, 2, 3])
def test_ngrams_match_brute_force(spark, bodies, size):
    expected = [brute_force.extract_ngram_lists(body)[size - 1] for body in bodies]
    ngrams = evaluate(
        spark, [*bodies, None], lambda body: text.ngrams(text.clean_tokens(body), size)
    )
    assert ngrams == [*expected, None]


@pytest.mark.parametrize("batch_size", [1, 7, 10_000])
def test_term_counts_match_brute_force_for_any_batch_size(spark, bodies, batch_size):
    bodies = bodies[: 300 * batch_size]
    documents = list(map(brute_force.feature_tokens, bodies))
    terms = brute_force.vocabulary(documents, min_doc_freq=2)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
    ):
        count_rows = sorted(
            count_terms(create_texts_df(spark, bodies), Vocabulary(terms)).collect()
        )
    known_terms = set(terms)
    for row, tokens in zip(count_rows, documents, strict=True):
        expected = sorted(
            Counter(token for token in tokens if token in known_terms).items()
        )
        assert list(zip(row.terms, row.counts, strict=True)) == expected


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_text_dot_products_match_matrix_product(spark, bodies, large_types):
    documents = list(map(brute_force.feature_tokens, bodies))
    terms = brute_force.vocabulary(documents)
    weights = np.random.default_rng(0).integers(-9, 9, (2, len(terms))) / 8
    with settings(spark, {"spark.sql.execution.arrow.useLargeVarTypes": large_types}):
        products = evaluate(
            spark, bodies, lambda body: text_dot_products(spark, body, terms, weights)
        )
    assert (
        products
        == (brute_force.build_count_matrix(documents, terms) @ weights.T).tolist()
    )


def test_partial_counts_sum_to_totals_per_key_and_ngram_size(spark, bodies):
    keys = {"odd": F.col("id") % 2, "third": F.when(F.col("id") % 3 == 0, "yes")}
    partial_counts_df = partial_token_counts(
        create_texts_df(spark, bodies).withColumns(keys), *keys
    )
    expected = Counter(
        (id % 2, None if id % 3 else "yes", size, term)
        for id, body in enumerate(bodies)
        for size, ngrams in enumerate(brute_force.extract_ngram_lists(body), start=1)
        for term in ngrams or [text.PAD_TOKEN]
    )
    totals_df = partial_counts_df.groupBy(*keys, "gram_size", "term").sum("n_tokens")
    assert_same_rows(
        totals_df, [(*group_key, count) for group_key, count in expected.items()]
    )


def test_document_frequency_deduplicates_terms_across_ngram_sizes(spark, bodies):
    partial_counts_df = partial_token_counts(
        create_texts_df(spark, bodies), once_per_text=True
    )
    expected = Counter(
        term for body in bodies for term in set(brute_force.feature_tokens(body))
    )
    assert_same_rows(
        partial_counts_df.groupBy("term").sum("n_tokens"), expected.items()
    )


@pytest.mark.parametrize("unit", ["[", "[a](", "http", "=", "a=", "!", "a b "])
def test_repeated_patterns_are_processed_in_linear_time_without_truncation(spark, unit):
    body = "x](" + unit * 200_000 + "x end"
    start_time = time.monotonic()
    last_tokens = evaluate(
        spark, [body], lambda body: F.element_at(text.clean_tokens(body), -1)
    )
    count_row = count_terms(create_texts_df(spark, [body]), Vocabulary(["end"])).first()
    assert (last_tokens, count_row.counts) == (["end"], [1])
    assert time.monotonic() - start_time < 20


def test_batch_of_long_texts_is_counted_without_truncation(spark):
    repeats = [1_200_000, 0, 3, 700_000, 700_000, 1]
    texts_df = create_local_df(
        spark, enumerate("a b " * n for n in repeats), "id int, body string"
    )
    counts_df = count_terms(texts_df.coalesce(1), Vocabulary(["a_b"]))
    assert [row.counts for row in counts_df.collect()] == [
        [n] if n else [] for n in repeats
    ]
    partial_counts_df = (
        partial_token_counts(texts_df.coalesce(1), "id")
        .filter("term = 'a_b'")
        .select("id", "n_tokens")
    )
    assert_same_rows(partial_counts_df, [(id, n) for id, n in enumerate(repeats) if n])


def test_sanitize_returns_four_text_columns_and_propagates_nulls(spark):
    assert_same_rows(
        sanitize(create_texts_df(spark, ["Go on, now!", None])),
        [(0, "go on , now !", "go on now", "go_on", ""), (1, None, None, None, None)],
    )


@pytest.mark.parametrize("max_inline", [0, 10], ids=["joined", "inline"])
def test_contractions_are_restored_once_and_only_as_whole_tokens(spark, max_inline):
    pairs = [("dont", "don't"), ("well", "dont")]
    contractions_df = create_local_df(spark, pairs, "bare string, restored string")
    comments_df = create_texts_df(
        spark, ["DONT, dont!", "well donts", "", "", "DONT, dont!"]
    )
    assert_same_rows(
        restore_contractions(comments_df, contractions_df, max_inline),
        [
            (0, "don't , don't !", 2),
            (1, "dont donts", 1),
            (2, "", 0),
            (3, "", 0),
            (4, "don't , don't !", 2),
        ],
    )
