"""Credential detection using one deterministic finite automaton (DFA) for all rules.

A single reverse scan over the bytes finds the match start offsets for every rule. Per-rule DFAs
then run forward from only those few offsets to find where each match ends.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadlens.llm.automaton import compile_anchored_dfa, compile_reverse_search_dfa
from threadlens.llm.batches import apply_text_udf, text_bytes
from threadlens.llm.columns import text_or_empty
from threadlens.llm.spans import (
    FINDINGS_TYPE,
    Span,
    code_point_offsets,
    build_findings,
    unpack_findings,
)


class Rule(NamedTuple):
    """A rule that finds the longest match of `lead` followed by `secret`, both ASCII regexes.

    A match is reported if the secret has at least `min_length` bytes. In either case, the rule's
    search resumes after the match. Anchors, look-around and back-references aren't supported.
    """

    kind: str
    lead: str
    secret: str
    min_length: int = 1


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        8,
    ),
    Rule("access", "AKIA", "[A-Z0-9]+", 12),
    Rule("hex", "", "[0-9a-f]{32,}"),
)

# Credentials identifiable by their published formats.
FORMAT_RULES = (
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]+", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]+", 10),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.", r"[\w-]+", 16),
    Rule("bearer", "Bearer +", r"[\w.~+/=-]+", 20),
    Rule("url_login", r"://[\w.%-]+:", r"[^\s/@:]+@", 4),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", r"[A-Za-z0-9+/=\s]*", 0),
)


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = GENERIC_RULES + FORMAT_RULES
) -> DataFrame:
    """Add `spans` (kind, start, end) and `redacted`, the text with each span replaced by `[kind]`.

    Spans are end-exclusive code point offsets, sorted by start and then by rule. Spans from the
    same rule don't overlap. Texts are never truncated. Does not shuffle.

    Null and empty texts have no spans and are unchanged. Duplicate rows and null ids are preserved,
    and empty input produces empty output.
    """
    findings = apply_text_udf(SecretScanner(rules), FINDINGS_TYPE, text_or_empty())
    return unpack_findings(docs.withColumn("spans", findings), "redacted")


class SecretScanner:
    """A callable that applies the compiled rules to a batch of texts and returns the findings."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._starts = compile_reverse_search_dfa(
            [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
        )
        self._parts = [
            (compile_anchored_dfa(rule.lead), compile_anchored_dfa(rule.secret))
            for rule in rules
        ]
        if self._starts.accepts[0]:
            raise ValueError("a rule must not match the empty text")

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        start_masks = self._starts.scan(data.tobytes()[::-1])[::-1]
        spans = {}
        for row in np.unique(
            np.searchsorted(offsets, np.flatnonzero(start_masks), "right") - 1
        ):
            row_slice = slice(offsets[row], offsets[row + 1])
            spans[row] = self._spans(data[row_slice].tobytes(), start_masks[row_slice])
        return build_findings(texts, spans)

    def _spans(self, text: bytes, start_masks: np.ndarray) -> list[Span]:
        starts = np.flatnonzero(start_masks)
        rule_bits = start_masks[starts]
        matches = sorted(
            (start, rule_idx, end)
            for rule_idx in range(len(self._rules))
            for start, end in self._matches(
                text, rule_idx, starts[rule_bits >> rule_idx & 1 > 0]
            )
        )
        bounds = code_point_offsets(
            text, np.array([(start, end) for start, _, end in matches])
        )
        kinds = [self._rules[rule_idx].kind for _, rule_idx, _ in matches]
        return [
            Span(k, *offsets, f"[{k}]")
            for k, offsets in zip(kinds, bounds.tolist(), strict=True)
        ]

    def _matches(
        self, text: bytes, rule_idx: int, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield a rule's matching byte ranges, skipping matches that cross into the next text."""
        (lead_dfa, secret_dfa), match_end = self._parts[rule_idx], 0
        for start in starts.tolist():
            if start < match_end:
                continue
            lead_ends = lead_dfa.match_ends(text, start)
            ends = (
                (end, lead_end)
                for lead_end in lead_ends
                for end in secret_dfa.match_ends(text, lead_end)
            )
            match_end, lead_end = max(ends, default=(start, start))
            if (
                match_end > start
                and match_end - lead_end >= self._rules[rule_idx].min_length
            ):
                yield start, match_end
