"""Tests for updatable tables: upserts, recrawls, late-arriving data and report files."""

import datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    STUB_SENTIMENT_MODEL,
    NEW_YEAR_TIMESTAMP,
    assert_same_rows,
    make_comment,
    create_comments_df,
    get_file_mtimes,
    write_lines,
)
from threadlens.cluster import create_local_df
from threadlens.functions.dates import SECONDS_PER_DAY
from threadlens.operators.scoring import LinearModel
from threadlens.plans.deliveries import IncrementalDailyStore
from threadlens.plans.recrawl import CommentTable, ScoredTable
from threadlens.sources import versions
from threadlens.sources.report_files import ReportFolder
from threadlens.sources.stored_table import StoredTable


def create_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "key string, value int").coalesce(1)


@pytest.mark.parametrize("max_changes", [1, 16])
def test_merge_upserts_and_deletes_by_key(spark, tmp_path, max_changes):
    table = StoredTable(spark, str(tmp_path), ["key"], max_changes)
    table.merge(create_key_value_df(spark, ("a", 1), ("b", 1), (None, 1)))
    table.merge(
        create_key_value_df(spark, ("a", 2), (None, 2)),
        deleted=create_key_value_df(spark, ("b", 0)),
    )
    table.merge(create_key_value_df(spark, ("a", 3), ("c", 3)))
    table.merge(
        create_key_value_df(spark, ("b", 4)),
        deleted=create_key_value_df(spark, ("c", 0)),
    )
    assert_same_rows(
        table.read("is_last"), [("a", 3, False), ("b", 4, True), (None, 2, False)]
    )


def test_small_merges_do_not_read_or_rewrite_other_partitions(spark, tmp_path):
    table = CommentTable(spark, str(tmp_path), max_changes=2)
    table.merge(
        create_comments_df(
            spark, [make_comment(id, retrieved_on=0) for id in ("a0001", "z0001")]
        )
    )
    (other_file,) = [
        file for file in tmp_path.rglob("*.parquet") if b"z0001" in file.read_bytes()
    ]
    original_bytes = other_file.read_bytes()

    # Corrupt the other partition's file so that any attempt to read it fails.
    other_file.write_bytes(b"unreadable")
    for timestamp in range(1, 5):
        table.merge(
            create_comments_df(
                spark, [make_comment(f"a000{timestamp % 2}", retrieved_on=timestamp)]
            )
        )
    other_file.write_bytes(original_bytes)

    stored_df = table.read().select("id", "retrieved_on")
    assert_same_rows(stored_df, [("a0000", 4), ("a0001", 3), ("z0001", 0)])
    assert len(stored_df.inputFiles()) == 4 and any(
        other_file.name in name for name in stored_df.inputFiles()
    )


def test_writer_cleans_up_only_its_own_expired_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "KEPT_VERSIONS", 2)
    StoredTable(spark, str(tmp_path)).replace(
        create_key_value_df(spark, ("earlier run", 0))
    )
    write_lines(tmp_path / "data-of-someone-else" / "notes.txt", ["keep"])
    existing_dirs = set(tmp_path.glob("data-*"))

    table = StoredTable(spark, str(tmp_path))
    for value in range(4):
        previous_df = table.read()
        table.replace(create_key_value_df(spark, ("a", value)))
    assert_same_rows(previous_df.union(table.read()), [("a", 2), ("a", 3)])
    remaining_dirs = set(tmp_path.glob("data-*"))
    assert existing_dirs < remaining_dirs and len(remaining_dirs - existing_dirs) == 2


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = CommentTable(spark, str(tmp_path))
    table.merge(
        create_comments_df(
            spark, [make_comment(id, "old", retrieved_on=5) for id in "abc"]
        )
    )
    retrieval_times = {"a": 6, "b": 5, "c": 4, "d": 1}
    crawl_df = create_comments_df(
        spark,
        [make_comment(id, None, retrieved_on=t) for id, t in retrieval_times.items()],
    )

    with pytest.raises(PySparkException):
        table.merge(crawl_df.withColumn("body", F.raise_error("lost").cast("string")))
    assert_same_rows(table.read().select("id", "body"), [(id, "old") for id in "abc"])

    table.merge(crawl_df)
    assert_same_rows(
        table.read_with_changes().select("id", "body", "change"),
        [
            ("a", None, "updated"),
            ("b", "old", "unchanged"),
            ("c", "old", "unchanged"),
            ("d", None, "inserted"),
        ],
    )
    merged_rows = table.read().collect()
    table.merge(crawl_df)
    assert_same_rows(table.read(), merged_rows)


def test_recrawl_scores_only_new_and_edited_bodies(spark, tmp_path):
    before = {"same": "bad", "edited": "bad", "hidden": "bad", "restored": "bad /s"}
    after = {
        "same": "bad",
        "edited": "x",
        "hidden": "bad /s",
        "restored": "x",
        "new": "x",
    }
    first_df = create_comments_df(
        spark, [make_comment(*row, retrieved_on=1) for row in before.items()]
    )
    second_df = create_comments_df(
        spark, [make_comment(*row, retrieved_on=2, score=7) for row in after.items()]
    )
    ScoredTable(spark, str(tmp_path), STUB_SENTIMENT_MODEL).merge(first_df)

    # Use an always-positive model to detect which rows the later merges score.
    table = ScoredTable(
        spark, str(tmp_path), LinearModel([], np.zeros((6, 0)), [9.0] * 6)
    )
    for crawl_df in (second_df, second_df, first_df):
        table.merge(crawl_df)
        assert_same_rows(
            table.read().select("id", "score", "demp_pred"),
            [
                ("same", 7, 0.0),
                ("edited", 7, 1.0),
                ("restored", 7, 1.0),
                ("new", 7, 1.0),
            ],
        )


def test_incremental_load_refreshes_affected_dates_and_is_idempotent(spark, tmp_path):
    next_day = NEW_YEAR_TIMESTAMP + SECONDS_PER_DAY
    first_batch = [make_comment("a", "good"), make_comment("b", created_utc=next_day)]
    second_batch = [
        make_comment("late", "bad"),
        make_comment("undated", created_utc=None),
    ]
    store = IncrementalDailyStore(spark, str(tmp_path), STUB_SENTIMENT_MODEL)
    store.apply("first", create_comments_df(spark, first_batch))
    first_mtimes = get_file_mtimes(tmp_path)
    store.apply("second", create_comments_df(spark, second_batch))
    second_mtimes = get_file_mtimes(tmp_path)
    IncrementalDailyStore(spark, str(tmp_path), STUB_SENTIMENT_MODEL).apply(
        "second", create_comments_df(spark, second_batch)
    )

    assert (
        first_mtimes.items()
        < second_mtimes.items()
        == get_file_mtimes(tmp_path).items()
    )
    assert_same_rows(
        store.report().filter("subject = 'dem'").drop("subject"),
        [
            (datetime.date(2017, 1, 1), 2, 1, 0.5, 0.5),
            (datetime.date(2017, 1, 2), 1, 0, 0.0, 0.0),
            (None, 1, 1, 0.0, 0.0),
        ],
    )
    assert_same_rows(
        store.scored().filter("date = '2017-01-01'").select("id"), [("a",), ("late",)]
    )
    assert len(list(tmp_path.rglob("date=2017-01-02"))) == 1


def test_reports_round_trip_special_characters_and_are_replaced_atomically(
    spark, tmp_path
):
    titles = [
        "a, b",
        'say "no"',
        "two\nlines",
        "cr\r\nlf",
        " padded ",
        "back\\",
        "é😂",
        "",
        None,
    ]
    titles_df = create_local_df(spark, enumerate(titles), "place int, title string")
    folder = ReportFolder(spark, str(tmp_path))
    folder.write({"titles": titles_df.limit(1), "outdated": titles_df})
    folder.write({"titles": titles_df, "empty": titles_df.limit(0)})

    with pytest.raises(PySparkException):
        folder.write(
            {
                "titles": titles_df.withColumn(
                    "title", F.raise_error("lost").cast("string")
                )
            }
        )
    assert (
        folder.location()
        == str(max(tmp_path.glob("set-*")))
        == f"{tmp_path}/set-000002"
    )

    reports = folder.read()
    assert list(reports) == ["titles", "empty"]
    assert_same_rows(reports["titles"], titles_df)
    assert spark.read.text(f"{folder.location()}/empty").first().value == "place,title"
