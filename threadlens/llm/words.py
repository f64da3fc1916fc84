"""Tokenize batches of text into words, represented as 64-bit hash keys.

A word is a maximal sequence of letters, digits and combining marks in any script. Keys are
case-insensitive.
"""

import unicodedata
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadlens.llm.batches import (
    strings_from_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix64,
    text_bytes,
)

_ASCII_WORD_BYTE = bytes(byte < 128 and chr(byte).isalnum() for byte in range(256))


class TokenizedTexts(NamedTuple):
    """Word hashes (`keys`) and their byte ranges (`bounds`) for a batch of texts.

    The slice `[offsets[i]:offsets[i + 1]]` selects the words of text `i`.
    """

    keys: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray


class BagsOfWords(NamedTuple):
    """Term frequencies for a batch of texts, in compressed sparse row (CSR) layout.

    The slice `[offsets[i]:offsets[i + 1]]` selects the distinct `keys` of text `i`, in ascending
    order, and their `counts`.
    """

    keys: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words, lowercasing and hashing each distinct word only once per batch."""
    data, offsets = text_bytes(texts)
    word_mask = _word_byte_mask(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    bounds = np.column_stack(
        [starts, np.flatnonzero(word_mask & ~continues_word[1:]) + 1]
    )
    separators_and_words = strings_from_bytes(
        data, np.concatenate([[0], bounds.ravel()])
    )
    words = separators_and_words.take(
        np.arange(1, len(separators_and_words), 2)
    ).dictionary_encode()
    keys = hash_strings(pc.utf8_lower(words.dictionary))[words.indices.to_numpy()]
    return TokenizedTexts(keys, np.searchsorted(starts, offsets), bounds)


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(strings)
    positions = np.arange(1, len(data) + 1) - offsets[offsets_to_segment_ids(offsets)]
    return mix64(np.diff(lengths_to_offsets(mix64(positions << 8 | data))[offsets]))


def term_bags(texts: pa.Array) -> BagsOfWords:
    words = split_words(texts)
    return to_bags_of_words(words.keys, words.offsets)


def to_bags_of_words(keys: np.ndarray, offsets: np.ndarray) -> BagsOfWords:
    """Sort and count the keys of each text."""
    keys = keys.copy()
    for start, end in pairwise(offsets.tolist()):
        keys[start:end].sort()
    is_run_start = np.ones(len(keys) + 1, bool)
    is_run_start[1:-1] = keys[1:] != keys[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return BagsOfWords(
        keys[run_starts[:-1]], np.diff(run_starts), np.searchsorted(run_starts, offsets)
    )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes that belong to a word."""
    word_mask = np.frombuffer(bytearray(data).translate(_ASCII_WORD_BYTE), bool)
    non_ascii = np.flatnonzero(data >= 0x80)
    starts = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    characters = strings_from_bytes(data[non_ascii], starts).dictionary_encode()
    is_word_char = [
        unicodedata.category(c)[0] in "LMN" for c in characters.dictionary.to_pylist()
    ]
    word_mask[non_ascii] = np.repeat(
        np.array(is_word_char, bool)[characters.indices], np.diff(starts)
    )
    return word_mask
