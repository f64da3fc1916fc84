"""Test near-duplicate clustering against brute-force pairwise weighted Jaccard similarity."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import support
from tests.support import assert_same_rows, settings
from threadlens.llm import queries
from threadlens.llm.batches import mix64
from threadlens.llm.near_duplicates import (
    NearDuplicateConfig,
    classify_near_duplicates,
    drop_near_duplicates,
)
from threadlens.llm.weighted_shingles import (
    WeightedMinHashSampler,
    find_frequent_shingles,
    shingle_bags,
)


def shingles(text: str) -> Counter:
    words = support.tokenize_words(text) or [text]
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def reference_clusters(texts: list[str]) -> list[int]:
    bags = list(map(shingles, texts))
    doc_freq = Counter(shingle for bag in bags for shingle in bag)
    min_doc_fraction = NearDuplicateConfig().min_share
    idf = {
        shingle: 1 - math.log(max(n / len(texts), min_doc_fraction))
        for shingle, n in doc_freq.items()
    }
    tfidf_vectors = [
        {hash(shingle): n * idf[shingle] for shingle, n in bag.items()} for bag in bags
    ]

    def is_similar(left: tuple, right: tuple) -> bool:
        (left_weights, left_total), (right_weights, right_total) = left, right
        if min(left_total, right_total) < 0.79 * max(left_total, right_total):
            return False
        shared_keys = left_weights.keys() & right_weights.keys()
        overlap = sum(min(left_weights[key], right_weights[key]) for key in shared_keys)
        return overlap >= (0.8 - 1e-9) * (left_total + right_total - overlap)

    return support.find_connected_components(
        [(vector, sum(vector.values())) for vector in tfidf_vectors], is_similar
    )


def test_minhash_collision_rate_matches_weighted_jaccard():
    rng = np.random.default_rng(0)
    keys, (left_weights, right_weights) = mix64(np.arange(1, 3_001)), rng.lognormal(
        0, 1, (2, 3_000)
    )
    right_weights[:1_000] *= 4
    all_weights = np.concatenate([left_weights, right_weights])
    signatures = WeightedMinHashSampler(4_000)(
        np.tile(keys, 2), all_weights, np.array([0, 3_000, 6_000])
    )
    expected = (
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.025)


def test_shingles_do_not_cross_document_boundaries(tricky_texts):
    texts = [" ".join(tricky_texts[i : i + i % 7]) for i in range(500)]
    bags = shingle_bags(pa.array(texts), 5)
    counts = [
        sorted(bag_counts.tolist())
        for bag_counts in np.split(bags.counts, bags.offsets[1:-1])
    ]
    assert counts == [sorted(shingles(text).values()) for text in texts]
    assert len(set(bags.keys.tolist())) == len(
        {key for text in texts for key in shingles(text)}
    )


def test_frequent_shingles_are_counted_exactly(spark):
    texts = [
        f"{support.generate_text(n % 3, 9)} {support.generate_text(n, 400)}"
        for n in range(3, 103)
    ]
    counts = Counter(shingle_bags(pa.array(texts), 5).keys.tolist())
    expected = [(key, count / 100) for key, count in counts.items() if count > 1]
    assert_same_rows(
        find_frequent_shingles(
            support.create_documents_from_texts(spark, texts), 5, 0.01
        ),
        expected,
    )


@pytest.mark.parametrize(
    "overrides", [{}, support.NO_BROADCAST_CONF], ids=["broadcast", "joined"]
)
def test_detects_near_duplicates_without_boilerplate_false_positives(spark, overrides):
    boilerplate = support.generate_text(0, 90)
    base_text = support.generate_text(1, 300)
    bodies = [support.generate_text(seed, 10) for seed in range(2, 60)]
    bodies += [
        support.apply_random_edits(base_text, seed, seed % 9) for seed in range(27)
    ] + [base_text.upper() + "!"]
    edit_chain = [support.generate_text(99, 300)]
    for seed in range(8):
        edit_chain.append(support.apply_random_edits(edit_chain[-1], seed, 3))
    texts = [f"{boilerplate} {body}" for body in bodies + edit_chain] + [
        "two words",
        "Two, words",
    ]
    expected = reference_clusters(texts)
    assert expected[:58] == list(range(58)) and len(set(expected[-11:])) == 2

    with settings(spark, overrides):
        rows = (
            classify_near_duplicates(support.create_documents_from_texts(spark, texts))
            .drop("text")
            .collect()
        )
    assert sorted(rows) == [
        (doc_id, cluster_id, expected.count(cluster_id))
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_clusters_match_reference_on_sample_data(spark, sample_folder):
    doc_ids, texts = zip(
        *sorted(queries.read_documents(spark, sample_folder).collect()), strict=True
    )
    cluster_ids = support.collect_ordered_by_doc_id(
        queries.near_duplicate_classes(spark, sample_folder), "class_id"
    )
    assert cluster_ids == [
        doc_ids[root_index] for root_index in reference_clusters(texts)
    ]


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    rows = drop_near_duplicates(support.create_edge_case_documents(spark)).collect()
    support.assert_other_columns_preserved(rows)
    expected = set(support.EDGE_CASE_ROWS) - {(2, ""), (None, None)}
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert (
        classify_near_duplicates(support.create_documents_df(spark, [])).collect() == []
    )
