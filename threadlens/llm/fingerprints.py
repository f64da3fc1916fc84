"""I-Match fingerprints: hashes of a text's distinct mid-frequency terms.

Common terms carry no signal and the rarest are mostly noise, so both are excluded. Changing one
lexicon term changes the hash, but not the hashes of random lexicon subsets that exclude that term
(Kolcz, Chowdhury and Alspector, 2004).
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from threadlens.cluster import MaterializedTable, save_table
from threadlens.functions.reuse import bind_once
from threadlens.llm.batches import lengths_to_offsets, offsets_to_segment_ids, mix64
from threadlens.llm.term_tables import TermLookup, document_frequencies, with_lookup
from threadlens.llm.words import term_bags

# Fraction of the lexicon sampled into each subset. Large subsets separate near duplicates from
# other texts, while small ones can still match when texts only partially overlap.
SUBSET_SHARES = tuple(0.8**i for i in range(32))
_SEPARATOR = "-"


def fit_lexicon(
    docs: DataFrame, min_idf: float = math.log(10), max_idf: float = math.log(10_000)
) -> MaterializedTable:
    """Build a `key, value` table of terms and their IDF, limited to `[min_idf, max_idf]`.

    IDF is ln(document count / document frequency), where every row counts as a document. The
    defaults keep terms found in 0.01% to 10% of documents, which bounds the lexicon size at 10,000
    times the mean number of terms per document.
    """
    frequencies = document_frequencies(docs, lambda texts: term_bags(texts).keys)
    idf = F.log(docs.count() / F.col("n_docs")).alias("value")
    in_range = F.col("value").between(min_idf - 1e-12, max_idf + 1e-12)
    return save_table(frequencies.select("key", idf).filter(in_range), "lexicon")


def add_fingerprints(
    docs: DataFrame,
    lexicon: MaterializedTable,
    text_column: str = "text",
    output_column: str = "fingerprint",
    subset_fractions: Sequence[float] = SUBSET_SHARES,
    min_terms: int = 5,
) -> DataFrame:
    """Add `output_column`, containing one hash of the text's sorted terms per lexicon subset.

    Hashes are joined with `-`, and are blank for subsets that contain none of the text's terms.
    Texts with fewer than `min_terms` lexicon terms fall back to all their terms, to avoid
    collisions between short texts.

    Identical texts of any length get identical fingerprints. Null, empty and wordless texts get
    only blank hashes. Duplicate rows and null ids are preserved, and empty input returns an empty
    DataFrame.
    """

    def compute_fingerprints(texts: pa.Array, idfs: TermLookup) -> pa.Array:
        keys, _, offsets = term_bags(texts)
        mask = idfs.get(keys, -1.0) >= 0
        mask |= (np.diff(lengths_to_offsets(mask)[offsets]) < min_terms)[
            offsets_to_segment_ids(offsets)
        ]
        keys = keys[mask]
        offsets = lengths_to_offsets(mask)[offsets]
        terms = pa.array(keys).dictionary_encode()
        unique_keys = terms.dictionary.to_numpy()
        codes = terms.indices.to_numpy().astype(np.intp)
        hashes = []
        for subset_id, fraction in enumerate(subset_fractions):
            indices = np.flatnonzero(in_subset(unique_keys, subset_id, fraction)[codes])
            hashes.append(
                _hash_segments(keys[indices], np.searchsorted(indices, offsets))
            )
        return pa.array(map(_SEPARATOR.join, zip(*hashes, strict=True)), pa.string())

    return with_lookup(
        docs,
        output_column,
        compute_fingerprints,
        "string",
        lexicon,
        term_bags,
        text_column,
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching hashes, ignoring subsets blank in both (1 if all are)."""
    matches = F.zip_with(
        F.split(left, _SEPARATOR),
        F.split(right, _SEPARATOR),
        lambda x, y: F.when((x != "") | (y != ""), x == y),
    )

    def compute_match_rate(flags: Column) -> Column:
        return F.try_divide(F.size(F.array_remove(flags, False)), F.size(flags))

    return F.coalesce(
        bind_once(F.array_compact(matches), compute_match_rate), F.lit(1.0)
    )


def in_subset(keys: np.ndarray, subset_id: int, fraction: float) -> np.ndarray:
    """Return a mask of the terms in a subset. Subsets are sampled independently by hashing."""
    return mix64(keys + subset_id).view(np.uint64) >> np.uint64(11) < fraction * 2**53


def _hash_segments(keys: np.ndarray, offsets: np.ndarray) -> list[str]:
    data = keys.astype("<i8").tobytes()
    bounds = pairwise((offsets * keys.itemsize).tolist())
    return [
        xxh3_64_hexdigest(data[start:end]) if start < end else ""
        for start, end in bounds
    ]
