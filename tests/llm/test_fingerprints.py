"""Test I-Match fingerprints against a reference implementation based on word sets."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from tests.llm import support
from tests.support import settings
from threadlens.llm.fingerprints import (
    SUBSET_SHARES,
    add_fingerprints,
    fit_lexicon,
    in_subset,
    fingerprint_similarity,
)
from threadlens.llm.words import hash_strings

TEXTS = [f"the {support.generate_text(seed, 200)}" for seed in range(60)] + [
    "the one",
    "the other",
]
IDF_RANGE = (math.log(2), math.log(len(TEXTS) / 2))


def plain_fingerprint(text: str) -> str:
    doc_freq = Counter(
        word for doc in TEXTS for word in set(support.tokenize_words(doc))
    )
    words = set(support.tokenize_words(text))
    lexicon_words = [word for word in words if 2 <= doc_freq[word] <= len(TEXTS) / 2]
    hashes = np.sort(
        hash_strings(
            pa.array(lexicon_words if len(lexicon_words) >= 5 else list(words))
        )
    )
    subsets = [
        hashes[in_subset(hashes, *subset_args)]
        for subset_args in enumerate(SUBSET_SHARES)
    ]
    return "-".join(
        xxh3_64_hexdigest(subset.tobytes()) if len(subset) else "" for subset in subsets
    )


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(support.create_documents_from_texts(spark, TEXTS), *IDF_RANGE)


@pytest.mark.parametrize(
    "overrides", [{}, support.NO_BROADCAST_CONF], ids=["broadcast", "joined"]
)
def test_fingerprint_hashes_sorted_terms_per_subset(spark, lexicon, overrides):
    with settings(spark, overrides):
        result_df = add_fingerprints(
            support.create_documents_from_texts(spark, TEXTS), lexicon
        )
        assert support.collect_ordered_by_doc_id(result_df, "fingerprint") == list(
            map(plain_fingerprint, TEXTS)
        )


def test_subsets_are_independent_and_match_sampling_fractions():
    hashes = hash_strings(pa.array(map(str, range(100_000))))
    first_mask = in_subset(hashes, 1, 0.5)
    second_mask = in_subset(hashes, 2, 0.2)
    assert in_subset(hashes, 0, 1.0).all()
    assert [first_mask.mean(), (first_mask & second_mask).mean()] == pytest.approx(
        [0.5, 0.1], abs=0.01
    )


def test_similarity_decreases_as_more_words_are_replaced(spark, lexicon):
    def replace_words(doc_id: int, n_words: int) -> str:
        words = TEXTS[doc_id].split()
        replacements = TEXTS[doc_id + 1].split()
        return " ".join(
            ["THE", "unheardof", *reversed(words[n_words:]), *replacements[:n_words]]
        )

    rows = [
        (n, TEXTS[doc_id], replace_words(doc_id, n))
        for n in (0, 6, 100, 201)
        for doc_id in range(40)
    ]
    pairs_df = spark.createDataFrame(rows, "n_words int, text string, other string")
    pairs_df = add_fingerprints(
        add_fingerprints(pairs_df, lexicon), lexicon, "other", "other"
    )
    mean_similarity_df = pairs_df.groupBy("n_words").agg(
        F.avg(fingerprint_similarity(pairs_df.fingerprint, pairs_df.other))
    )
    same_words, near_duplicate, half_replaced, unrelated = (
        mean for _, mean in sorted(mean_similarity_df.collect())
    )
    assert same_words == 1 and near_duplicate > 0.5 > half_replaced > 0.04 > unrelated


def test_handles_edge_case_rows(spark):
    docs = support.create_edge_case_documents(spark)
    empty_df = support.create_documents_df(spark, [])
    result_df = add_fingerprints(docs, fit_lexicon(docs))
    rows = result_df.collect()
    support.assert_other_columns_preserved(rows, "fingerprint")
    assert [row.fingerprint == "-" * 31 for row in rows] == [
        not support.tokenize_words(text) for _, text in support.EDGE_CASE_ROWS
    ]
    assert rows[4].fingerprint == rows[5].fingerprint != rows[6].fingerprint
    assert result_df.filter(
        fingerprint_similarity(result_df.fingerprint, result_df.fingerprint) == 1
    ).count() == len(rows)
    assert add_fingerprints(empty_df, fit_lexicon(empty_df)).collect() == []
