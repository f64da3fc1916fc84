"""Test the secret scanner's DFAs against Python's `re` module. All credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import support
from threadlens.llm import queries
from threadlens.llm.automaton import compile_anchored_dfa, compile_reverse_search_dfa
from threadlens.llm.secret_scan import Rule, SecretScanner, scan_secrets

PATTERNS = [
    "ab|c",
    "(a|b)*abb",
    "a{2,3}c?",
    "(?i:A)[^a]+c",
    "(ab?|ba)+c{2,}",
    r"\w.a",
    "cb*a",
]
KEYWORDS = "password|passwd|secret|token|api_?key"
REFERENCE_RULES = [
    ("assign", rf"""(?ai)({KEYWORDS})["']? *[:=] *["']?([\w+/.=-]+)""", 8),
    ("access", r"()(AKIA[A-Z0-9]+)", 16),
    ("hex", r"()([0-9a-f]+)", 32),
]


def plain_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[2]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_reverse_scan_finds_match_starts_for_all_patterns():
    rng = random.Random(0)
    # The long run of "b" forces DFA state to propagate across many scan lanes.
    text = "".join(rng.choices("aabbcA\n", k=3_000)) + "c" + "b" * 2_000 + "a"
    accept_masks = compile_reverse_search_dfa(PATTERNS).scan(text.encode()[::-1])[::-1]
    for bit, pattern in enumerate(PATTERNS):
        starts = [match.start() for match in re.finditer(f"(?={pattern})", text)]
        assert np.flatnonzero(accept_masks >> bit & 1).tolist() == starts, pattern


@pytest.mark.parametrize("pattern", [*PATTERNS, "", "a*"])
def test_anchored_dfa_agrees_with_regex_fullmatch(pattern):
    rng = random.Random(1)
    dfa = compile_anchored_dfa(pattern)
    for text in ("".join(rng.choices("abc", k=7)) for _ in range(500)):
        ends = [end for end in range(1, 8) if re.fullmatch(pattern, text[1:end])]
        assert list(dfa.match_ends(text.encode(), 1)) == ends


def test_compiled_dfas_are_minimal():
    assert len(compile_anchored_dfa("(a|b)*abb").accepts) == 4 + 1
    assert (
        len(compile_anchored_dfa("(aa*|a+a)a*").accepts)
        == len(compile_anchored_dfa("a+").accepts)
        == 2 + 1
    )


@pytest.mark.parametrize("secret", [r"(a)\1", r"\ba", "a(?=b)", "a*"])
def test_rejects_unsupported_patterns(secret):
    with pytest.raises(ValueError):
        SecretScanner([Rule("bad", "", secret)])


def test_generic_rules_match_reference_regexes(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        *"token PassWord passwd api_key APIKEY secret AKIA AKIA é 😂 x".split(),
        *[
            "=",
            "=",
            ":",
            " ",
            '"',
            "'",
            "\n",
            "ABCD1234",
            "0123456789abcdef",
            "f" * 16,
            "abc",
        ],
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(10_000)
    ]
    texts.append('token=token="abcdefghij"')
    support.create_documents_from_texts(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    for row, spans in zip(rows, map(plain_spans, texts), strict=True):
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        serialized_spans = ",".join(spans)
        assert list(row[1:]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ]
    assert all(sum(row[column] for row in rows) > 100 for column in (1, 2, 3))


def test_matches_do_not_cross_document_boundaries():
    result = SecretScanner([Rule("run", "", "a{4,}")])(
        pa.array(["aa", "aa", "aaaa", "a"])
    )
    assert result.field("rewritten").to_pylist() == [None, None, "[run]", None]


def test_redacts_known_secret_formats(spark):
    expected_by_input = {
        f"é ghp_{'X' * 36} é": "é [github] é",
        "xoxb-0000000000-made-up": "[slack]",
        f"eyJh.eyJz.{'Z' * 16}": "[jwt]",
        f"Bearer {'q' * 20}, Bearer of news": "[bearer], Bearer of news",
        "db://ann:made-up@host.example": "db[url_login]host.example",
        "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END": "[private_key]-----END",
        f'token = "{"0" * 40}".': '[assign]".',
    }
    scanned_df = scan_secrets(
        support.create_documents_from_texts(spark, expected_by_input)
    )
    assert support.collect_ordered_by_doc_id(scanned_df, "redacted") == list(
        expected_by_input.values()
    )
    support.assert_no_shuffle(scanned_df)
    assert support.get_executed_plan(scanned_df).count("ArrowEvalPython") == 1


def test_handles_edge_case_rows(spark):
    *clean_rows, hex_row = rows = scan_secrets(
        support.create_edge_case_documents(spark)
    ).collect()
    support.assert_other_columns_preserved(rows, "spans", "redacted")
    assert [row[-2:] for row in clean_rows] == [
        ([], text) for _, text in support.EDGE_CASE_ROWS[:-1]
    ]
    assert hex_row.spans == [("hex", 0, 50_000)]
    assert scan_secrets(support.create_documents_df(spark, [])).collect() == []
