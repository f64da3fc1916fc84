"""Compare author influence (PageRank) with the exact solution of its linear system."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.support import (
    STUB_SENTIMENT_MODEL,
    assert_same_rows,
    make_comment,
    create_comments_df,
    traffic,
)
from threadlens.cluster import materialize
from threadlens.operators.comments import get_latest_fetches
from threadlens.operators.influence import author_influence
from threadlens.operators.replies import scored_reply_nodes
from threadlens.queries.replies import author_reply_influence


def test_sample_influence_matches_exact_pagerank_within_tolerance(spark, sample):
    posts = (
        get_latest_fetches(sample.table("forum_comments"))
        .filter("author != '[deleted]'")
        .collect()
    )
    author_by_id = {f"t1_{post.id}": post.author for post in posts}
    edges = [
        (post.author, author_by_id.get(post.parent_id, post.author)) for post in posts
    ]
    edges = [(source, target) for source, target in edges if source != target]
    author_index = {
        name: i for i, name in enumerate(sorted(set(author_by_id.values())))
    }
    adjacency = np.zeros((len(author_index), len(author_index)))
    for source, target in edges:
        adjacency[author_index[target], author_index[source]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system_matrix = np.eye(len(author_index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    exact_ranks = np.linalg.solve(
        system_matrix, np.full(len(author_index), 0.15 / len(author_index))
    )

    rows = sorted(author_reply_influence(spark, sample.folder).collect())
    in_degrees = Counter(target for _, target in edges)
    assert [row[:2] for row in rows] == [
        (name, in_degrees[name]) for name in author_index
    ]
    assert [row.influence for row in rows] == pytest.approx(exact_ranks, rel=0.001)
    assert sum(row.influence for row in rows) == pytest.approx(1)


def test_edges_include_filtered_comments_but_not_self_replies_or_deleted_authors(spark):
    comments = [
        make_comment("a", "good"),
        make_comment("b", "bad", parent_id="t1_a"),
        make_comment("c", "good /s", author="bob", parent_id="t1_a"),
        make_comment("d", "good", author="[deleted]", parent_id="t1_c"),
    ]
    report_df = author_influence(
        scored_reply_nodes(create_comments_df(spark, comments), STUB_SENTIMENT_MODEL)
    )
    counts_df = report_df.select("author", "n_replies", "n_scored", "demp_count")
    assert_same_rows(counts_df, [("ann", 1, 2, 1), ("bob", 0, 0, 0)])
    # bob = 0.15 / 2 + 0.85 * ann / 2, and ann = 1 - bob.
    ranks = [row.influence for row in sorted(report_df.collect())]
    assert ranks == pytest.approx([37 / 57, 20 / 57], rel=0.001)


def test_empty_input_returns_no_authors(spark, empty_folder):
    assert author_reply_influence(spark, empty_folder).isEmpty()


def test_author_names_are_not_shuffled_on_every_iteration(spark):
    rng = random.Random(0)
    names = [rng.randbytes(2_000).hex() for _ in range(200)]
    comments = [
        make_comment(f"c{i}", author=name, parent_id=f"t1_c{rng.randrange(len(names))}")
        for i, name in enumerate(names)
    ]
    nodes_df = materialize(
        scored_reply_nodes(create_comments_df(spark, comments), STUB_SENTIMENT_MODEL),
        "nodes",
    )
    with traffic(spark) as transferred_bytes:
        report_df = author_influence(nodes_df, damping=0.4)
    assert sorted(row.author for row in report_df.collect()) == sorted(names)
    assert transferred_bytes["shuffled"] < 5 * sum(map(len, names))
