"""Tests for raw file ingestion, using synthetic comments and deliberately malformed lines."""

import gzip
import json

import pytest

from tests.support import assert_same_rows, make_comment, get_file_mtimes, write_lines
from threadlens.plans.ingest import accepted, ingest, quarantined, sanitize_files
from threadlens.plans.stages import Workspace
from threadlens.sources.dumps import LABEL_HEADER


@pytest.fixture
def load(spark, tmp_path):
    def ingest_lines(kind: str, lines: list[str]):
        write_lines(tmp_path / "raw" / "dump.txt", lines)
        return ingest(
            Workspace(spark, f"{tmp_path}/stages"), kind, f"{tmp_path}/raw"
        ).get()

    return ingest_lines


def test_invalid_lines_are_quarantined_with_file_name_and_reason(load):
    invalid_lines = {
        '{"id":"cut","body":"never en': "unreadable",
        '{"id":"glued"}{"id":"together"}': "unreadable",
        '[{"id":"listed","body":"x"}]': "unreadable",
        "{'id':'single-quotes'}": "unreadable",
        "null": "unreadable",
        '{"id":null,"body":"x"}': "no_id",
        "{}": "no_id",
    }
    ingested_df = load(
        "comments", ['{"id":"good","body":"x"}\r', "", "  ", *invalid_lines]
    )
    assert_same_rows(accepted(ingested_df).select("id"), [("good",)])
    assert_same_rows(
        quarantined(ingested_df).select("raw_line", "reason"), invalid_lines.items()
    )
    assert all(
        row.file_name.endswith("/dump.txt")
        for row in quarantined(ingested_df).collect()
    )


def test_filter_uses_decoded_bodies_and_does_not_quarantine_dropped_rows(load):
    bodies = ["a \\/s", "\\u0026gt; a", "http://site", "/S >", ""]
    lines = [f'{{"id":"c","body":"{body}","link_id":"t3_5abcde"}}' for body in bodies]
    ingested_df = load("comments", [*lines, '{"id":"no-body"}'])
    accepted_df = accepted(ingested_df).select("body", "link_id")
    assert_same_rows(accepted_df, [("/S >", "5abcde"), ("", "5abcde")])
    assert quarantined(ingested_df).isEmpty()


def test_quoted_and_unquoted_integers_parse_and_other_values_are_null(load):
    scores = {
        "7": 7,
        '"-7"': -7,
        "7.0": None,
        '"seven"': None,
        "true": None,
        "9" * 20: None,
    }
    lines = [f'{{"id":{json.dumps(text)},"body":"","score":{text}}}' for text in scores]
    assert_same_rows(
        accepted(load("comments", lines)).select("id", "score"), scores.items()
    )


def test_submissions_preserve_fields_not_in_schema(load):
    line = '{"preview":{"images":[{"w":1}]},"id":"s","title":"a\\nb","locked":false}'
    row = accepted(load("submissions", [line])).first()
    assert (row.id, row.title, row.score) == ("s", "a\nb", None)
    assert row.other_fields == {"preview": '{"images":[{"w":1}]}', "locked": "false"}


def test_labels_are_preserved_as_raw_strings(load):
    lines = [
        LABEL_HEADER,
        'a, 1 ,"1,0","say ""no""",extra\r',
        "b",
        'c,"",,"open, end',
        ",1,1,1",
    ]
    ingested_df = load("labels", lines)
    assert_same_rows(
        accepted(ingested_df),
        [
            ("a", " 1 ", "1,0", 'say "no"'),
            ("b", None, None, None),
            ("c", None, None, "open, end"),
        ],
    )
    assert_same_rows(
        quarantined(ingested_df).select("reason", "raw_line"), [("no_id", ",1,1,1")]
    )


def test_rerun_is_idempotent_and_picks_up_new_files(spark, tmp_path):
    def ingest_and_get_ids() -> list[str]:
        stage = ingest(
            Workspace(spark, f"{tmp_path}/stages"), "comments", f"{tmp_path}/raw"
        )
        return sorted(row.id for row in accepted(stage.get()).collect())

    write_lines(
        tmp_path / "raw" / "2017" / "a.json", [json.dumps(make_comment("a"))] * 2
    )
    assert ingest_and_get_ids() == ["a", "a"]
    mtimes_before = get_file_mtimes(tmp_path)
    assert ingest_and_get_ids() == ["a", "a"]
    assert get_file_mtimes(tmp_path) == mtimes_before

    (tmp_path / "raw" / "b.json.gz").write_bytes(
        gzip.compress(json.dumps(make_comment("b")).encode())
    )
    assert ingest_and_get_ids() == ["a", "a", "b"]


def test_sanitize_files_drops_only_invalid_lines(spark, tmp_path):
    write_lines(
        tmp_path / "a.json", ['{"id":"a","body":"Sure thing /s"}', '{"id":"b"}', '{"id']
    )
    assert_same_rows(
        sanitize_files(
            Workspace(spark, f"{tmp_path}/stages"), f"{tmp_path}/a.json"
        ).get(),
        [
            ("a", "sure thing s", "sure thing s", "sure_thing thing_s", "sure_thing_s"),
            ("b", None, None, None, None),
        ],
    )
