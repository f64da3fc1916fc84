"""Test PII detection, disclosure scoring and redaction. All addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import pyarrow as pa
import pytest

from tests.llm import support
from tests.support import assert_same_rows, settings
from threadlens.llm import queries
from threadlens.llm.personal_data import (
    DETECTORS,
    Detector,
    sanitize,
    compute_term_disclosure,
)
from threadlens.llm.words import hash_strings

# Two of the 100 texts contain Ann's email address. "zorblat" appears only in those two;
# "Quux" also appears in one other text.
extract_digits = [
    "é zorblat wrote to Ann@mail.example from Quux",
    "ann@mail.example is zorblat, Quux wrote",
    "é Quux wrote",
    *[f"someone wrote {i}" for i in range(95)],
    *["copied note for bob@mail.example"] * 2,
]


def digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    card_digits = digits(match)
    doubled = [[0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in card_digits[-2::-2]]
    return (
        13 <= len(card_digits) <= 19
        and (sum(card_digits[::-2]) + sum(doubled)) % 10 == 0
    )


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
]


def test_detectors_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = "ann,_,@,@b.c,.,.,-,+,+1,(,), , ,0,25,256,007,1.2.3,4111111111111111,é,😂".split(
        ","
    )
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3_000)]
    support.create_documents_from_texts(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(queries.personal_data_spans(spark, str(tmp_path)).collect())
    for row, text in zip(rows, texts, strict=True):
        spans_by_kind = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text)
                if is_valid(m[0])
            ]
            for kind, pattern, is_valid in REFERENCE_RULES
        ]
        serialized_spans = ",".join(span for spans in spans_by_kind for span in spans)
        assert list(row[1:6]) == [
            *map(len, spans_by_kind),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ]
        assert row.spans.startswith(serialized_spans)
    assert all(sum(row[column] for row in rows) > 10 for column in (1, 2, 3, 4))


def test_disclosure_equals_pmi_divided_by_information_content(spark):
    disclosure_table = compute_term_disclosure(
        support.create_documents_from_texts(spark, extract_digits), min_disclosure=0
    )
    term_hashes = hash_strings(pa.array(["zorblat", "quux", "wrote"])).tolist()
    expected_scores = [
        math.log(2 / n_docs / 0.02) / -math.log(0.02) for n_docs in (2, 3, 98)
    ]
    assert_same_rows(
        disclosure_table.rows, zip(term_hashes, expected_scores, strict=True)
    )


@pytest.mark.parametrize(
    "overrides", [{}, support.NO_BROADCAST_CONF], ids=["broadcast", "joined"]
)
def test_generalizes_or_removes_high_disclosure_terms_in_all_documents(
    spark, overrides
):
    docs = support.create_documents_from_texts(spark, extract_digits)
    with settings(spark, overrides):
        result = sanitize(
            docs, compute_term_disclosure(docs, min_disclosure=0.8), generalize_from=0.8
        )
        rows = sorted(result.collect())
    assert rows[0].spans == [
        ("email", 19, 35),
        ("generalized", 41, 45),
        ("removed", 2, 9),
    ]
    assert [row.sanitized for row in rows] == [
        "é  wrote to [email] from [name]",
        "[email] is , [name] wrote",
        "é [name] wrote",
        *extract_digits[3:-2],
        *["copied note for [email]"] * 2,
    ]


def test_supports_custom_detector_and_context_window(spark):
    detectors = [*DETECTORS, Detector("illness", "(?i)gribble", r"(?i)\bgribble\b")]
    docs = support.create_documents_from_texts(
        spark, ["far a Gribble fnord", "far b gribble fnord", "a b"]
    )
    result = sanitize(
        docs, compute_term_disclosure(docs, detectors, context_words=1), detectors
    )
    assert support.collect_ordered_by_doc_id(result, "sanitized") == [
        "far a [illness] ",
        "far b [illness] ",
        "a b",
    ]


def test_long_runs_scan_in_linear_time_and_entity_in_all_documents_flags_no_terms(
    spark,
):
    texts = [f"{'a' * 300_000} {'1' * 300_000} {word} 1.2.3.4 @" for word in ("x", "y")]
    docs = support.create_documents_from_texts(spark, texts)
    spans = support.collect_ordered_by_doc_id(
        sanitize(docs, compute_term_disclosure(docs)), "spans"
    )
    assert spans == [[("ip", 600_004, 600_011)]] * 2


def test_handles_edge_case_rows(spark):
    docs = support.create_edge_case_documents(spark)
    empty_df = support.create_documents_df(spark, [])
    rows = sanitize(docs, compute_term_disclosure(docs)).collect()
    support.assert_other_columns_preserved(rows, "spans", "sanitized")
    assert [(row.spans, row.sanitized) for row in rows] == [
        ([], text) for _, text in support.EDGE_CASE_ROWS
    ]
    assert sanitize(empty_df, compute_term_disclosure(empty_df)).collect() == []
