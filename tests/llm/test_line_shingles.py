"""Test SQL and Arrow LSH banding against the theoretical MinHash collision rates."""

import random

import pytest

from threadlens.cluster import create_local_df
from threadlens.llm.line_shingles import ArrowShingles, SqlShingles

SIZE = 10
N_BANDS = 10
BAND_SIZE = 4
N_PAIRS = 1_500
ALPHABET = "abcdefghijklmnopqrstuvwxyzäßé語😂"

pytestmark = pytest.mark.parametrize("form", [SqlShingles, ArrowShingles])


def count_shared_bands(spark, shingles_cls, pairs: list[tuple[str, str]]) -> list[int]:
    lines_df = create_local_df(spark, enumerate(sum(pairs, ())), "id long, line string")
    buckets = dict(
        shingles_cls(SIZE, N_BANDS, BAND_SIZE).band_buckets(lines_df).collect()
    )
    return [
        len(set(buckets[i]) & set(buckets[i + 1])) for i in range(0, len(buckets), 2)
    ]


def test_band_collision_rate_matches_theory_regardless_of_empty_bins(spark, form):
    rng, pairs = random.Random(0), []
    for n_shingles in (5, 20, 40, 100, 500):
        for _ in range(N_PAIRS):
            line = "".join(rng.choices(ALPHABET, k=n_shingles + SIZE - 1))
            pairs.append((line, line[n_shingles // 5 :]))
    collision_counts = count_shared_bands(spark, form, pairs)
    for start in range(0, len(pairs), N_PAIRS):
        counts_for_length = collision_counts[start : start + N_PAIRS]
        assert sum(counts_for_length) / N_PAIRS / N_BANDS == pytest.approx(
            0.8**BAND_SIZE, abs=0.03
        )
        assert counts_for_length.count(0) < 0.01 * N_PAIRS


def test_bands_depend_only_on_full_shingle_set(spark, form):
    rng = random.Random(1)
    patterns = ["".join(rng.choices(ALPHABET, k=length)) for length in range(SIZE, 100)]
    equivalent_pairs = [
        (pattern + pattern[: SIZE - 1], (pattern * 3)[5:]) for pattern in patterns
    ]
    disjoint_pairs = [(pattern, pattern[::-1]) for pattern in patterns] + [
        ("a", "b"),
        ("Home", "Home."),
    ]
    collision_counts = count_shared_bands(
        spark, form, equivalent_pairs + disjoint_pairs
    )
    assert collision_counts == [N_BANDS] * len(equivalent_pairs) + [0] * len(
        disjoint_pairs
    )


def test_jaccard_filter_keeps_exactly_the_pairs_meeting_threshold(spark, form):
    rng, pairs = random.Random(2), [("Home", "Home"), ("Home", "Home."), ("é", "e")]
    for alphabet in (ALPHABET, ALPHABET[:26]):
        line = "".join(rng.choices(alphabet, k=59))
        pairs += [(line, line[offset:]) for offset in range(15)]
        pairs += [(line + "語" * suffix_length, line) for suffix_length in range(15)]
        pairs += [(line * 5, line[offset:]) for offset in range(6)]

    def jaccard_similarity(pair: tuple[str, str]) -> float:
        left, right = (
            {line[i : i + SIZE] for i in range(max(len(line) - SIZE + 1, 1))}
            for line in pair
        )
        return len(left & right) / len(left | right)

    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    pairs_df = create_local_df(spark, rows, "id long, left string, right string")
    matched_rows = (
        form(SIZE, N_BANDS, BAND_SIZE)
        .jaccard()
        .reaching(pairs_df, 0.8)
        .select("id")
        .collect()
    )
    expected = [
        pair_id for pair_id, pair in enumerate(pairs) if jaccard_similarity(pair) >= 0.8
    ]
    assert (
        sorted(row.id for row in matched_rows) == expected
        and 10 < len(expected) < len(pairs) - 10
    )
