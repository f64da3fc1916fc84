"""Test benchmark overlap against a reference SQL query and hand-computed cases."""

import random
from collections import Counter

import duckdb
import pytest

from tests.llm import support
from tests.support import assert_same_rows, settings
from threadlens.cluster import create_local_df
from threadlens.llm import queries
from threadlens.llm.decontamination import (
    drop_contaminated,
    mark_contamination,
    remove_hit_spans,
)


def create_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def assert_matches_sql(spark, folder: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, queries.read_table(spark, folder, name).toArrow())
        expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL)
        result_df = queries.benchmark_overlap(spark, folder)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
        assert {row[-1] for row in expected.fetchall()} == {False, True}


def test_overlap_matches_sql_on_sample_data(spark, sample_folder):
    assert_matches_sql(spark, sample_folder)


@pytest.mark.parametrize(
    "overrides", [{}, support.NO_BROADCAST_CONF], ids=["broadcast", "joined"]
)
def test_overlapping_windows_match_sql_for_long_and_short_items(
    spark, tmp_path, overrides
):
    rng = random.Random(0)

    def generate_random_text(n_words: int) -> str:
        words = rng.choices(["a", "A", "é1", "É1"], [10, 10, 8, 1], k=n_words)
        return "".join(word + rng.choice([" ", ",\n", "_", "\0"]) for word in words)

    items = [
        (item_id, generate_random_text(rng.choice([9, 12, 13, 20])))
        for item_id in range(12)
    ]
    items += [
        items[0],
        (20, None),
        (21, "?"),
        (22, "É1 É1"),
        (23, "LONE"),
        (None, "no id"),
    ]
    texts = [generate_random_text(rng.randrange(300)) for _ in range(150)] + [
        "lone, no ID",
        "lonely é1 É1",
    ]
    create_benchmark_df(spark, items).write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [*enumerate(texts), *enumerate(texts[:9]), *support.EDGE_CASE_ROWS[:9]]
    support.create_documents_df(spark, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with settings(spark, overrides):
        assert_matches_sql(spark, str(tmp_path))


def test_drops_documents_at_five_percent_overlap(spark, without_python):
    texts = [
        f"{support.generate_text(0, n_clean_words)} Test, ITEM"
        for n_clean_words in (38, 39)
    ] + ["item test"]
    filtered_df = drop_contaminated(
        support.create_documents_from_texts(spark, texts),
        create_benchmark_df(spark, [(1, "test item")]),
    )
    assert_same_rows(filtered_df, [(1, texts[1]), (2, texts[2])])


def test_removes_matched_spans_and_preserves_remaining_text(spark, without_python):
    docs = support.create_documents_from_texts(
        spark, ["- É: One two,THREE four! Five one two.", "One two", None]
    )
    cleaned_df = remove_hit_spans(
        docs, create_benchmark_df(spark, [(1, "one two three four")]), window_size=3
    )
    assert support.collect_ordered_by_doc_id(cleaned_df, "text") == [
        "- É: Five one two.",
        "One two",
        None,
    ]


def test_handles_edge_case_rows(spark):
    docs = support.create_edge_case_documents(spark)
    benchmark_df = create_benchmark_df(spark, [(7, support.generate_text(9, 30_000))])
    rows = mark_contamination(docs, benchmark_df).collect()
    support.assert_other_columns_preserved(
        rows, "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert Counter(row[:2] for row in rows) == Counter(support.EDGE_CASE_ROWS)
    assert [row[-4:] for row in rows if row.n_hit] == [(30_000, 30_000, [7], True)]
    assert drop_contaminated(docs, create_benchmark_df(spark, [])).count() == len(
        support.EDGE_CASE_ROWS
    )
    assert (
        mark_contamination(
            support.create_documents_df(spark, []), benchmark_df
        ).collect()
        == []
    )
