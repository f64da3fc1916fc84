"""Test sequence packing against the sum-of-squares definition and by round-tripping token IDs."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm import support
from threadlens.llm import queries
from threadlens.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)


def decode_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def fill_levels(pieces: list, capacity: int) -> Counter:
    levels = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == levels[piece.sequence_id] and piece.length > 0
        levels[piece.sequence_id] += piece.length
    assert max(levels.values()) <= capacity
    return levels


def test_placement_minimizes_sum_of_squares():
    rng, capacity = random.Random(0), 20
    packer = SumOfSquaresPacker(capacity)
    levels = Counter()

    def sum_of_squares(window, length: int) -> int:
        level_counts = Counter((levels + Counter({window: length})).values())
        return sum(
            count**2 for level, count in level_counts.items() if level < capacity
        )

    for length in rng.choices(range(1, capacity + 1), k=300):
        candidates = [
            None,
            *(window for window in levels if levels[window] + length <= capacity),
        ]
        best = min(
            (sum_of_squares(window, length), -levels[window]) for window in candidates
        )
        window, offset = packer.place(length)
        assert (sum_of_squares(window, length), -offset) == best and offset == levels[
            window
        ]
        levels[window] += length


@pytest.mark.parametrize(
    ("max_padding", "n_windows"), [(1, 1_000), (0.02, 613), (0, 600)]
)
def test_splits_documents_only_to_meet_padding_limit(max_padding, n_windows):
    packer = SumOfSquaresPacker(100, max_padding)
    pieces = [piece for _ in range(1_000) for piece in packer.cut_and_place(60)]
    assert len({window for _, _, window, _ in pieces}) in (n_windows - 1, n_windows)
    assert (len(pieces) == 1_000) == (max_padding == 1)


def test_documents_round_trip_through_packed_sequences(spark, tricky_texts, token_ids):
    packed_df = pack_documents(
        support.create_documents_from_texts(spark, tricky_texts), capacity=16, end_id=7
    )
    support.assert_no_shuffle(packed_df)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 16, 9).collect()
    }
    pieces = packed_df.collect()
    restored = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(restored[piece.doc_id])
        ids = decode_token_ids(sequences[piece.sequence_id].ids)
        restored[piece.doc_id] += ids[piece.offset : piece.offset + piece.length]
    assert restored == {
        doc_id: [*token_ids(text), 7] for doc_id, text in enumerate(tricky_texts)
    }
    for sequence_id, level in fill_levels(pieces, 16).items():
        assert sequences[sequence_id].n_tokens == level
        assert decode_token_ids(sequences[sequence_id].ids)[level:] == [9] * (
            16 - level
        )


def test_packing_is_independent_of_row_order_within_partition(spark, tricky_texts):
    rows = list(enumerate(tricky_texts[:200]))
    forward_df, reversed_df = (
        support.create_documents_df(spark, ordering).coalesce(1)
        for ordering in (rows, rows[::-1])
    )
    assert (
        pack_documents(forward_df, 32).collect()
        == pack_documents(reversed_df, 32).collect()
    )


def test_handles_edge_case_rows(spark, token_ids):
    pieces = pack_documents(support.create_edge_case_documents(spark)).collect()
    fill_levels(pieces, 1024)
    packed_counts = Counter(
        (piece.doc_id, token_id)
        for piece in pieces
        for token_id in decode_token_ids(piece.ids)
    )
    expected = [
        (doc_id, token_id)
        for doc_id, text in support.EDGE_CASE_ROWS
        for token_id in [*token_ids(text), 0]
    ]
    assert packed_counts == Counter(expected)
    assert pack_documents(support.create_documents_df(spark, [])).collect() == []


def test_packs_sample_documents_with_low_padding(spark, sample_folder, token_ids):
    docs = queries.read_documents(spark, sample_folder).collect()
    ids_by_doc = {
        doc_id: np.array([*token_ids(text), 0], "<u4") for doc_id, text in docs
    }
    pieces = queries.packed_pieces(spark, sample_folder).collect()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        assert doc_tokens == len(ids_by_doc[doc_id])
    levels = fill_levels(pieces, 1024)
    assert (
        sum(map(len, ids_by_doc.values()))
        == levels.total()
        > 0.975 * 1024 * len(levels)
    )
