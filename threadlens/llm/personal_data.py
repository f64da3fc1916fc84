"""Information-theoretic sanitisation: redact personal data (PII) and the terms that disclose it.

The protected entities are the addresses and numbers matched by the detectors. A term's disclosure
score for an entity is their pointwise mutual information divided by the entity's information
content (Sanchez and Batet, "C-sanitized", 2016):

    disclosure = ln(p(entity | term) / p(entity)) / -ln p(entity)

The score is 0 for a term independent of the entity, and 1 for a term that only occurs with it.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.cluster import Scratch, MaterializedTable, save_table
from threadlens.llm.batches import apply_text_udf, text_bytes
from threadlens.llm.columns import text_or_empty
from threadlens.llm.spans import (
    FINDINGS_TYPE,
    Span,
    code_point_offsets,
    build_findings,
    unpack_findings,
)
from threadlens.llm.term_tables import TermLookup, document_frequencies, with_lookup
from threadlens.llm.words import split_words, term_bags
from threadlens.operators.membership import bloom_filter_join

GENERALIZE_THRESHOLD = 0.9
REMOVE_THRESHOLD = 0.99


class Detector(NamedTuple):
    """A PII detector that finds and validates the leftmost non-overlapping matches of `pattern`.

    `identify` returns the normalized entity for a match, or None if the match is invalid. `hint` is
    a cheap RE2 prefilter that must match every text containing an entity.
    """

    kind: str
    hint: str
    pattern: str
    identify: Callable[[str], str | None] = str.lower


def _parse_email(match: str) -> str | None:
    return match.lower() if "@" in match else None


def _parse_ip(match: str) -> str | None:
    parts = [part.lstrip("0") or "0" for part in match.split(".")]
    return (
        ".".join(parts)
        if all(len(part) <= 3 and int(part) <= 255 for part in parts)
        else None
    )


def _parse_card_number(match: str) -> str | None:
    digits = re.sub("[^0-9]", "", match)
    if not 13 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
    )
    return None if luhn_sum % 10 else digits


def _parse_phone_number(match: str) -> str | None:
    digits = re.sub("[^0-9]", "", match)
    return digits if 9 <= len(digits) <= 15 else None


# Avoid retrying a long run of letters or digits from every character: the email pattern consumes
# the run even if it is not an address, and the IP pattern only matches at the start of a run.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        _parse_email,
    ),
    Detector("ip", r"\.[0-9]+\.[0-9]", r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _parse_ip),
    Detector(
        "card", r"(?:[0-9][ -]?){13}", r"[0-9](?:[ -]?[0-9])+", _parse_card_number
    ),
    Detector("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _parse_phone_number),
)


def compute_term_disclosure(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    context_words: int = 10,
    min_texts: int = 2,
    min_disclosure: float = GENERALIZE_THRESHOLD,
) -> MaterializedTable:
    """Return each term's maximum disclosure score as `key, value`, if at least `min_disclosure`.

    Probabilities are estimated over all rows. A term co-occurs with an entity if it is within
    `context_words` words of a mention, so the cost scales only with the number of mentions.
    A term-entity pair must occur in at least `min_texts` texts, not counting exact duplicates.
    """
    mentions_col = apply_text_udf(
        lambda texts: _extract_entity_contexts(texts, detectors, context_words),
        "array<struct<entity: string, keys: array<long>>>",
        text_or_empty(),
    )
    detected = docs.select(
        F.xxhash64(text_or_empty()).alias("text"), mentions_col.alias("mentions")
    )
    with Scratch(docs.sparkSession) as scratch:
        exploded = detected.select("text", F.inline("mentions"))
        mentions = scratch.save(
            exploded.withColumn("entity", F.xxhash64("entity"))
        ).rows
        entity_counts = mentions.groupBy("entity").agg(F.count("*").alias("n_entity"))
        frequent_entities = scratch.save(
            entity_counts.filter(F.col("n_entity") >= min_texts)
        )
        pairs = scratch.save(
            mentions.join(frequent_entities.join_side, "entity")
            .withColumn("key", F.explode("keys"))
            .groupBy("key", "entity", "n_entity")
            .agg(
                F.count("*").alias("n_both"), F.count_distinct("text").alias("n_texts")
            )
            .filter(F.col("n_texts") >= min_texts)
        )
        frequencies = document_frequencies(docs, lambda texts: term_bags(texts).keys)
        terms = scratch.save(bloom_filter_join(frequencies, pairs, "key", "left_semi"))
        information_content = F.log(docs.count() / F.col("n_entity"))
        disclosure = 1 - F.try_divide(
            F.log(F.col("n_docs") / F.col("n_both")), information_content
        )
        max_scores = (
            pairs.rows.join(terms.join_side, "key")
            .groupBy("key")
            .agg(F.max(disclosure))
        )
        sensitive_terms = max_scores.toDF("key", "value").filter(
            F.col("value") >= min_disclosure
        )
        return save_table(sensitive_terms, "term-disclosure")


def sanitize(
    docs: DataFrame,
    disclosure: MaterializedTable,
    detectors: Sequence[Detector] = DETECTORS,
    generalize_from: float = GENERALIZE_THRESHOLD,
    remove_from: float = REMOVE_THRESHOLD,
) -> DataFrame:
    """Add `spans` (kind, start, end) and `sanitized`, the text with the spans replaced.

    Entities are replaced with `[kind]`. Outside entities, terms from `compute_term_disclosure` are
    `generalized` to `[name]`, `[number]` or `[word]`, or `removed`, depending on which threshold
    their score meets. Spans are end-exclusive code point offsets, sorted by kind (detector order,
    then `generalized`, then `removed`) and then by start.

    Texts are never truncated. Null and empty texts have no spans and are unchanged. Duplicate rows
    and null ids are preserved, and empty input produces empty output.
    """

    def sanitize_batch(texts: pa.Array, disclosure_lookup: TermLookup) -> pa.Array:
        spans = _find_entity_spans(texts, detectors)
        words = _WordPositions(texts)
        scores = disclosure_lookup.get(words.keys, -np.inf)
        sensitive_indices = np.flatnonzero(scores >= min(generalize_from, remove_from))
        for row in np.unique(
            np.searchsorted(words.offsets, sensitive_indices, "right") - 1
        ).tolist():
            text = texts[row].as_py()
            row_spans = spans.setdefault(row, [])
            indices, bounds = words.outside(row, row_spans)
            remove_mask = scores[indices] >= remove_from
            for start, end in bounds[
                (scores[indices] >= generalize_from) & ~remove_mask
            ].tolist():
                row_spans.append(
                    Span("generalized", start, end, _word_placeholder(text[start:end]))
                )
            row_spans += [
                Span("removed", start, end, "")
                for start, end in bounds[remove_mask].tolist()
            ]
        return build_findings(texts, spans)

    with_findings = with_lookup(
        docs, "spans", sanitize_batch, FINDINGS_TYPE, disclosure, term_bags
    )
    return unpack_findings(with_findings, "sanitized")


class _WordPositions:
    """The words in a batch, with per-text offsets computed on demand."""

    def __init__(self, texts: pa.Array):
        self.keys, self.offsets, self._bounds = split_words(texts)
        self._data, self._text_offsets = text_bytes(texts)

    def outside(self, row: int, spans: list[Span]) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch indices and code point bounds of a text's words that overlap no span."""
        indices = np.arange(self.offsets[row], self.offsets[row + 1])
        text_start, text_end = self._text_offsets[row : row + 2]
        bounds = code_point_offsets(
            self._data[text_start:text_end], self._bounds[indices] - text_start
        )
        starts, ends = bounds.T.copy()
        mask = np.ones(len(indices), bool)
        for span in spans:
            mask[
                ends.searchsorted(span.start, "right") : starts.searchsorted(span.end)
            ] = False
        return indices[mask], bounds[mask]


def _find_entity_spans(
    texts: pa.Array, detectors: Sequence[Detector]
) -> dict[int, list[Span]]:
    spans = {}
    for kind, hint, pattern, identify in detectors:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, hint)
        ).to_pylist():
            matches = (
                m for m in re.finditer(pattern, texts[row].as_py()) if identify(m[0])
            )
            spans.setdefault(row, []).extend(
                Span(kind, *m.span(), f"[{kind}]") for m in matches
            )
    return spans


def _extract_entity_contexts(
    texts: pa.Array, detectors: Sequence[Detector], context_words: int
) -> pa.Array:
    """Return each text's distinct entities, with the distinct terms in their context windows."""
    spans = _find_entity_spans(texts, detectors)
    parsers = {detector.kind: detector.identify for detector in detectors}
    words = _WordPositions(texts.take(pa.array(list(spans), pa.int64())))
    mentions = [[]] * len(texts)
    for i, (row, row_spans) in enumerate(spans.items()):
        text, contexts = texts[row].as_py(), {}
        indices, bounds = words.outside(i, row_spans)
        keys = words.keys[indices].tolist()
        positions = np.searchsorted(
            bounds[:, 0], [span.start for span in row_spans]
        ).tolist()
        for (kind, start, end, _), pos in zip(row_spans, positions, strict=True):
            context = contexts.setdefault(
                f"{kind}:{parsers[kind](text[start:end])}", set()
            )
            context.update(keys[max(pos - context_words, 0) : pos + context_words])
        mentions[row] = [
            (entity, sorted(context)) for entity, context in contexts.items()
        ]
    fields = {"entity": pa.string(), "keys": pa.list_(pa.int64())}
    return pa.array(mentions, pa.list_(pa.struct(fields)))


def _word_placeholder(word: str) -> str:
    return "[number]" if word.isdigit() else "[name]" if word[0].isupper() else "[word]"
