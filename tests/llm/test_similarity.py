"""Test union-find and bucketed similarity clustering against brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.support import settings
from threadlens.cluster import Scratch, create_local_df
from threadlens.llm import similarity
from threadlens.llm.union_find import UnionFind

SET_JACCARD = similarity.Jaccard(
    lambda items: items.selectExpr(
        "* EXCEPT (item)", "size(item) AS total", "explode(item) AS key", "1 AS weight"
    ),
    lambda left, right: F.size(F.array_intersect(left, right))
    / F.size(F.array_union(left, right)),
)


def cluster_single_bucket(spark, sets: list[set], jaccard=SET_JACCARD) -> list[int]:
    items = create_local_df(
        spark, enumerate(map(sorted, sets)), "id long, item array<long>"
    )
    signatures = items.select("id", F.lit([0]).alias("buckets"))
    with Scratch(spark) as scratch:
        clusters = similarity.cluster_similar_items(
            signatures, lambda _: items, jaccard, 0.8, scratch
        )
        return [
            root
            for _, root in sorted(clusters.find(items.select("id"), "id").collect())
        ]


@pytest.mark.parametrize(
    "overrides", [{}, support.NO_BROADCAST_CONF], ids=["broadcast", "joined"]
)
def test_union_find_root_is_min_node_id_for_chain_and_star_graphs(spark, overrides):
    random_path = random.Random(0).sample(range(100, 130), 30)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(99, n) for n in range(50, 99)]
        + [(7, 7), (1, 0)]
    )
    with settings(spark, overrides), Scratch(spark) as scratch:
        union_find = UnionFind(spark, scratch)
        union_find.union(
            create_local_df(
                spark, [*edges, *zip(random_path, random_path[1:])], "a long, b long"
            )
        )
        union_find.union(create_local_df(spark, [(60, 120)], "a long, b long"))
        roots = [
            root
            for _, root in sorted(union_find.find(spark.range(130), "id").collect())
        ]
    assert roots == [0] * 41 + list(range(41, 50)) + [50] * 80


def test_large_bucket_clustering_matches_brute_force(spark):
    rng, sets = random.Random(1), [set(range(40))]
    for _ in range(150):
        parent = sorted(rng.choice(sets))
        shared_keys = rng.sample(parent, len(parent) - rng.randrange(7))
        sets.append({*shared_keys, *rng.sample(range(90), rng.randrange(12))})
    sets += [{-1, -2, -3, -4}, {-1, -2, -3, -4, -5}]
    expected = support.find_connected_components(
        sets, lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    )
    assert 10 < len(set(expected)) < 100
    assert cluster_single_bucket(spark, sets) == expected


def test_comparison_count_is_linear_for_near_duplicates_and_below_threshold_variants(
    spark,
):
    def make_variant(seed: int, n_changed: int) -> set:
        shared_keys = random.Random(seed).sample(range(100), 100 - n_changed)
        return {
            *shared_keys,
            *range(1_000 * seed + 1_000, 1_000 * seed + 1_000 + n_changed),
        }

    comparisons = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counting_jaccard(left, right):
        comparisons.add(1)
        return len({*left} & {*right}) / len({*left, *right})

    sets = [make_variant(seed, 15 if seed < 300 else 2) for seed in range(600)]
    roots = cluster_single_bucket(
        spark, sets, SET_JACCARD._replace(of=counting_jaccard.asNondeterministic())
    )
    assert roots == [*range(300), *[300] * 300]
    assert comparisons.value < 4 * len(sets)


def test_unweighted_clustering_matches_brute_force_when_keys_differ_only_in_high_bits(
    spark,
):
    rng, sets = random.Random(2), [set(range(30))]
    for _ in range(120):
        parent = sorted(rng.choice(sets))
        shared_keys = rng.sample(parent, len(parent) - rng.randrange(7))
        sets.append({*shared_keys, *rng.sample(range(-30, 60), rng.randrange(12))})
    sets += [{70, 71, 72, 73}, {70, 71, 72, 73, 74}, {80}, {81}, {82}]
    sets = [{(key // 20 << 50) + key % 20 for key in keys} for keys in sets]
    unweighted_jaccard = SET_JACCARD._replace(
        elements=lambda items: SET_JACCARD.elements(items).drop("weight")
    )
    expected = support.find_connected_components(
        sets, lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    )
    assert 10 < len(set(expected)) < 100
    assert cluster_single_bucket(spark, sets, unweighted_jaccard) == expected
