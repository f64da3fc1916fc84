"""Pack tokenized documents into training sequences using online sum-of-squares bin packing."""

from collections.abc import Iterable, Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadlens.llm.batches import (
    cache_per_worker,
    split_batch,
    gather_segment_indices,
    text_bytes,
    configure_arrow_batch_size,
)
from threadlens.llm.chunks import ChunkCache, read_tokenizer
from threadlens.llm.columns import text_or_empty

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_FIELDS = {
    "start": "long",
    "length": "long",
    "ids": "binary",
    "doc_tokens": "long",
    "sequence_id": "long",
    "offset": "long",
}


class SumOfSquaresPacker:
    """Online bin packer that minimizes the sum of squared open-sequence counts per fill level.

    This keeps a few sequences open at many fill levels, so most pieces find an exact fit
    (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006).
    """

    def __init__(self, capacity: int, max_padding: float = 1.0):
        self._capacity = capacity
        self._max_padding = max_padding
        self._n_windows = self._n_tokens = 0
        self._waiting: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a sequence enters (gain) or leaves (loss) a fill level.
        self._gain = np.append(np.ones(capacity), 0.0)
        self._loss = np.append(0.0, np.full(capacity, -np.inf))

    def cut_and_place(self, n_tokens: int) -> Iterator[tuple[int, int, int, int]]:
        """Split and pack a document, yielding `(start, length, sequence_id, offset)` per piece."""
        start = 0
        while start < n_tokens:
            length = self._next_length(n_tokens - start)
            yield start, length, *self.place(length)
            start += length

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence id and offset. Ties go to the fullest sequence."""
        self._n_tokens += length
        max_level = self._capacity - length
        cost_delta = self._gain[length:] - self._loss[: max_level + 1]
        level = max_level - int(cost_delta[::-1].argmin())
        if level:
            seq_id = self._waiting[level].pop()
            self._recount(level)
        else:
            seq_id = self._n_windows
            self._n_windows += 1
        if level < max_level:
            self._waiting[level + length].append(seq_id)
            self._recount(level + length)
        return seq_id, level

    def _next_length(self, remaining: int) -> int:
        """Return the next piece's length, up to the sequence capacity.

        A shorter remainder is split only if it fits no open sequence and padding is over the limit.
        """
        if remaining >= self._capacity:
            return self._capacity
        if self._n_tokens >= (1 - self._max_padding) * self._n_windows * self._capacity:
            return remaining
        max_free_space = self._capacity - 1 - int(np.argmax(self._loss[1:] > 0))
        return min(remaining, max_free_space)

    def _recount(self, level: int) -> None:
        count = len(self._waiting[level])
        self._gain[level] = 2 * count + 1
        self._loss[level] = 2 * count - 1 if count else -np.inf


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.02,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of up to `capacity` tokens.

    Returns one row per piece: `doc_id, start, length, ids, doc_tokens, sequence_id, offset`.

    Each document ends with `end_id`, and `ids` holds a piece's token ids as little-endian uint32.
    Long documents of any length fill whole sequences, and the remainder is packed like a short
    document. A short document is split only if it fits no open sequence and the unused fraction of
    total capacity exceeds `max_padding`. With `max_padding=1` it is never split.

    Each partition is tokenized and packed as one stream, with no shuffle. Rows are sorted by hash
    within the partition, so task retries produce the same sequences. Sequence ids are unique but
    not consecutive.

    Null and empty texts encode to just `end_id`. Duplicate rows and null ids are packed normally,
    other columns are ignored, and empty input returns an empty DataFrame.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError("capacity must be positive, and max_padding not negative")
    get_encoder = cache_per_worker(
        docs.sparkSession, _build_chunk_encoder, read_tokenizer(tokenizer_path)
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity, max_padding)
        base_seq_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row_slice in split_batch(batch["text"]):
                ids, offsets = _encode_documents(
                    batch["text"][row_slice], get_encoder(), end_id
                )
                yield _place_pieces(
                    batch["doc_id"][row_slice], ids, offsets, packer, base_seq_id
                )

    configure_arrow_batch_size(docs.sparkSession)
    fields = {"doc_id": docs.schema["doc_id"].dataType.simpleString()} | _PIECE_FIELDS
    return (
        docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
        .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
        .mapInArrow(
            pack_partition,
            ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items()),
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble `pack_documents` pieces into rows of `sequence_id, n_tokens` and padded `ids`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, capacity * _TOKEN_ID_DTYPE.itemsize, F.lit(pack("<I", pad_id))
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


def _build_chunk_encoder(tokenizer_json: str) -> ChunkCache:
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(chunk: str) -> bytes:
        ids = tokenizer.encode(chunk, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return ChunkCache(encode, pa.binary(), special_tokens)


def _encode_documents(
    texts: pa.Array, encoder: ChunkCache, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all documents, along with the document offsets."""
    chunks = encoder(texts)
    data, byte_offsets = text_bytes(chunks.results)
    indices, chunk_offsets = gather_segment_indices(
        byte_offsets // _TOKEN_ID_DTYPE.itemsize, chunks.codes
    )
    ids = data.view(_TOKEN_ID_DTYPE)[indices]
    offsets = chunk_offsets[chunks.offsets]
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _place_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    packer: SumOfSquaresPacker,
    base_seq_id: int,
) -> pa.RecordBatch:
    pieces = [
        (
            doc_index,
            start,
            length,
            tokens[start : start + length].tobytes(),
            len(tokens),
            base_seq_id + seq_id,
            offset,
        )
        for doc_index, tokens in enumerate(np.split(token_ids, offsets[1:-1]))
        for start, length, seq_id, offset in packer.cut_and_place(len(tokens))
    ]
    doc_indices, *columns = map(list, zip(*pieces, strict=True))
    return pa.record_batch(
        [doc_ids.take(doc_indices), *columns], ["doc_id", *_PIECE_FIELDS]
    )
