"""Count BPE tokens using a heap and a linked list, without generating token ids."""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from threadlens.llm.batches import lengths_to_offsets, apply_text_udf, cache_per_worker
from threadlens.llm.chunks import ChunkCache, read_tokenizer
from threadlens.llm.columns import text_or_empty


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `n_tokens`, the token count of each full text under a byte-level BPE tokenizer.

    No BOS or EOS token is added, and a special token in the text counts as one token. Null and
    empty texts have 0 tokens. Rows are processed independently with no shuffle, so duplicate rows
    and null ids are preserved and empty input gives empty output. A word of n bytes takes
    O(n log n) time in the worst case.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, _build_chunk_counter, read_tokenizer(tokenizer_path)
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        chunks = get_counter()(texts)
        cumulative_counts = lengths_to_offsets(chunks.results.to_numpy()[chunks.codes])
        return pa.array(np.diff(cumulative_counts[chunks.offsets]))

    return docs.withColumn(
        "n_tokens", apply_text_udf(count_batch_tokens, "long", text_or_empty())
    )


def count_merges(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges in a word, applied lowest rank first and leftmost first on ties.

    Uses lazy deletion: a heap entry is skipped if the pair at its position no longer has that rank.
    """
    get_rank = ranks.get
    heap = [
        (r, idx) for idx, r in enumerate(map(get_rank, pairwise(word))) if r is not None
    ]
    heapify(heap)
    # The trailing None is a sentinel for both ends of the linked list.
    symbols = [*word, None]
    prev_idx = list(range(-1, len(word)))
    next_idx = list(range(1, len(word) + 2))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        if (rank := get_rank((symbols[prev_idx[left]], merged))) is not None:
            heappush(heap, (rank, prev_idx[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


def _build_chunk_counter(tokenizer_json: str) -> ChunkCache:
    config = json.loads(tokenizer_json)
    merges = config["model"]["merges"]
    added_tokens = config["added_tokens"]
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    split_on_special_tokens = re.compile(
        "|".join(map(re.escape, special_tokens)) or "(?!)"
    ).split
    # Splits text into words encoded with one symbol per byte.
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count_chunk_tokens(chunk: str) -> int:
        parts = split_on_special_tokens(chunk)
        n_tokens = len(parts) - 1
        for part in parts:
            for word, _ in pre_tokenize(part):
                n_tokens += len(word) - count_merges(word, ranks)
        return n_tokens

    return ChunkCache(count_chunk_tokens, pa.int64(), special_tokens)
