"""Compare reply tree operators with a brute-force ancestor traversal on extreme tree shapes."""

import random
from collections import Counter

import pytest

from tests.support import (
    STUB_SENTIMENT_MODEL,
    assert_same_rows,
    make_comment,
    create_comments_df,
)
from threadlens.cluster import materialize
from threadlens.operators import replies


@pytest.fixture(scope="module")
def parents() -> dict[str, str | None]:
    """Build a parent map with a deep chain, a star, cycles, an orphan and random subtrees."""
    rng = random.Random(4)
    parent_by_id = {f"chain{n}": f"chain{n - 1}" if n else None for n in range(1_100)}
    parent_by_id |= {f"ray{n}": "chain3" for n in range(1_000)}
    parent_by_id |= {
        f"ring{k}-{n}": f"ring{k}-{(n + 1) % k}"
        for k in (1, 2, 4, 37)
        for n in range(k)
    }
    parent_by_id["orphan"] = "missing"
    for i in range(600):
        parent_by_id[f"leaf{i}"] = rng.choice(
            list(parent_by_id)[-120:] + ["orphan", "chain700"]
        )
    return parent_by_id


@pytest.fixture(scope="module")
def nodes(spark, parents):
    rows = [
        make_comment(node_id, "good", parent_id=f"t1_{parent}" if parent else "t3_a")
        for node_id, parent in parents.items()
    ]
    return materialize(
        replies.scored_reply_nodes(
            create_comments_df(spark, rows), STUB_SENTIMENT_MODEL
        ),
        "nodes",
    )


def path_to_root(node_id: str, parents: dict) -> list[str] | None:
    path = {node_id: None}
    while parents[node_id] in parents:
        node_id = parents[node_id]
        if node_id in path:
            return None
        path[node_id] = None
    return list(path)


def test_depths_and_roots(parents, nodes):
    def get_expected_row(node_id: str) -> tuple:
        path = path_to_root(node_id, parents)
        if path is None:
            return node_id, None, None, False
        return node_id, path[-1], len(path) - 1, parents[path[-1]] is None

    assert_same_rows(replies.reply_depth(nodes), map(get_expected_row, parents))


def test_subtree_totals(parents, nodes):
    sizes, heights = Counter(), Counter()
    for path in filter(None, [path_to_root(node_id, parents) for node_id in parents]):
        for distance, ancestor in enumerate(path[1:], start=1):
            sizes[ancestor] += 1
            heights[ancestor] = max(heights[ancestor], distance)
    expected = [
        (node_id, n, heights[node_id], n, *(n, 0) * 3) for node_id, n in sizes.items()
    ]
    assert_same_rows(replies.subtree_totals(nodes), expected)
