"""Test line deduplication against a brute-force pairwise comparison."""

import random
from collections import Counter
from functools import partial

import pytest

from tests.llm import support
from tests.support import settings
from threadlens.llm import queries
from threadlens.llm.line_dedup import drop_repeated_lines


def jaccard_similarity(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def shingles(line: str) -> set[str]:
    return {line[i : i + 10] for i in range(max(len(line) - 9, 1))}


def reference_dedup(texts: list[str]) -> list[str]:
    lines = [
        (doc_id, line) for doc_id, text in enumerate(texts) for line in text.split("\n")
    ]
    shingle_sets = [shingles(line) for _, line in lines]
    cluster_ids = support.find_connected_components(
        shingle_sets, lambda left, right: jaccard_similarity(left, right) >= 0.8
    )
    retained_lines = [
        entry
        for i, entry in enumerate(lines)
        if cluster_ids[i] == i or not entry[1].strip()
    ]
    return [
        "\n".join(line for doc_id, line in retained_lines if doc_id == i)
        for i in range(len(texts))
    ]


@pytest.fixture(params=[True, False], ids=["sql", "numpy"])
def dedup(request):
    if request.param:
        request.getfixturevalue("without_python")
    return partial(drop_repeated_lines, native=request.param)


@pytest.mark.parametrize(
    "overrides", [{}, support.NO_BROADCAST_CONF], ids=["broadcast", "joined"]
)
def test_keeps_first_line_per_cluster(spark, dedup, overrides):
    rng = random.Random(0)
    lines = [
        support.apply_random_edits(support.generate_text(n % 12, 40), n, n % 5)
        for n in range(240)
    ]
    lines += [
        "",
        " ",
        "Home",
        "Home.",
        "😂" * 9 + "a",
        "😂" * 9 + "b",
        "Accept cookies",
    ] * 8
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 8]) for i in range(0, len(lines), 8)]
    with settings(spark, overrides):
        rows = sorted(
            dedup(support.create_documents_from_texts(spark, texts)).collect()
        )
    expected = reference_dedup(texts)
    assert [row.text for row in rows] == expected

    def count_nonblank_lines(text: str) -> int:
        return sum(bool(line.strip()) for line in text.split("\n"))

    assert [
        row.n_removed_lines + count_nonblank_lines(row.text) for row in rows
    ] == list(map(count_nonblank_lines, texts))
    assert 20 < sum(map(count_nonblank_lines, expected)) < 150


def test_detects_pairs_just_above_threshold_regardless_of_length(spark, dedup):
    pairs = []
    for seed in range(1_200):
        line = support.generate_text(seed, (8, 30, 200)[seed % 3])
        variant = line[: int(0.82 * (len(line) - 9)) + 9]
        if seed % 4 == 0:
            # Repeating a line increases its length but adds very few distinct shingles.
            variant = " ".join([line] * 40)
        if jaccard_similarity(shingles(line), shingles(variant)) >= 0.8:
            pairs.append(f"{line}\n{variant}")
    removed_counts = [
        row[-1]
        for row in dedup(support.create_documents_from_texts(spark, pairs)).collect()
    ]
    assert (
        len(pairs) > 1_000
        and set(removed_counts) <= {0, 1}
        and sum(removed_counts) > 0.99 * len(pairs)
    )


def test_handles_edge_case_rows(spark, dedup):
    docs = support.create_edge_case_documents(spark)
    duplicate_lines_df = support.create_documents_df(
        spark, [(None, f"?!\n\nnew\nnew\n{'a' * 20}\n")]
    )
    rows = dedup(
        docs.unionByName(duplicate_lines_df, allowMissingColumns=True)
    ).collect()
    unchanged_rows = [row for row in rows if not row.n_removed_lines]
    support.assert_other_columns_preserved(unchanged_rows, "n_removed_lines")
    assert Counter(row[:2] for row in unchanged_rows) == Counter(support.EDGE_CASE_ROWS)
    assert [(row.text, row[-1]) for row in rows if row.n_removed_lines] == [
        ("\nnew\n", 3)
    ]
    assert dedup(support.create_documents_df(spark, [])).collect() == []


def test_deduplicated_lines_query_uses_no_python_udfs(spark, tmp_path, monkeypatch):
    docs = support.create_documents_from_texts(spark, ["Home\nfirst", "Home\nsecond"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(
        "pyspark.sql.udf._wrap_function", lambda *_: pytest.fail("a Python UDF")
    )
    rows = sorted(queries.deduplicated_lines(spark, str(tmp_path)).collect())
    assert [row[1:] for row in rows] == [("Home\nfirst", 0), ("second", 1)]
