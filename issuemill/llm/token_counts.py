"""Byte-pair encoding (BPE) token counts, computed with a heap and a linked list without looking up token IDs."""

import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from issuemill.llm.chunks import ChunkCache
from issuemill.llm.frames import with_computed_columns, sanitize_text
from issuemill.llm.ragged import row_sums
from issuemill.llm.vocabulary import Vocabulary

_FIRST_MERGED_SYMBOL = 512


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under ``vocabulary``, without a shuffle.

    Each special token in the text counts as one token, and no BOS or EOS token is added. Null or empty text has 0
    tokens. Duplicate rows are counted independently. A word of n bytes takes O(n log n) time, even for very long words.
    """
    merge_counter = BpeTokenCounter(vocabulary.merges())
    special_pattern = re.compile(
        "|".join(map(re.escape, sorted(vocabulary.special_ids, key=len, reverse=True)))
        or "(?!)"
    )
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def count_chunk_tokens(chunk: str) -> int:
        segments = special_pattern.split(chunk)
        counts = [
            len(word) - merge_counter.count(word)
            for segment in segments
            for word, _ in pre_tokenizer.pre_tokenize_str(segment)
        ]
        return len(segments) - 1 + sum(counts)

    cache = ChunkCache(
        lambda chunks: [
            count_chunk_tokens(chunk).to_bytes(4, "little") for chunk in chunks
        ],
        "<u4",
    )

    def count_batch_tokens(texts: pa.Array) -> list[np.ndarray]:
        counts, chunk_indices, offsets = cache.distinct(texts, 1)
        return [row_sums(counts[chunk_indices, 0], offsets)]

    return with_computed_columns(
        documents, sanitize_text(text_column), count_batch_tokens, "n_tokens long"
    )


class BpeTokenCounter:
    """A BPE merge table. Single bytes use their character's code point as symbol ID; merged symbols get higher IDs."""

    def __init__(self, merges: list[list[str]]):
        symbol_ids: dict[str, int] = {}

        def get_symbol_id(text: str) -> int:
            return (
                ord(text)
                if len(text) == 1
                else symbol_ids.setdefault(text, _FIRST_MERGED_SYMBOL + len(symbol_ids))
            )

        # Symbol pairs and heap entries are each packed into one integer. A heap entry stores the rank in the upper
        # 32 bits and the position in the lower 32 bits.
        self._ranks = {
            get_symbol_id(left) << 32 | get_symbol_id(right): rank << 32
            for rank, (left, right) in enumerate(merges, 1)
        }
        self._results = [0, *(get_symbol_id(left + right) for left, right in merges)]

    def count(self, word: str) -> int:
        """Return the number of merges applied to ``word``, merging the lowest rank first and the leftmost pair on ties.

        A merge leaves stale heap entries for adjacent pairs. These are skipped because they no longer match the current
        entry for their position. The trailing 0 is a sentinel for both ends of the word and never merges.
        """
        get_rank = self._ranks.get
        merged_symbols = self._results
        symbols = [*map(ord, word), 0]
        next_indices = list(range(1, len(symbols) + 1))
        prev_indices = list(range(-1, len(word)))
        current_entries = [
            get_rank(symbols[i] << 32 | symbols[i + 1], -1) | i
            for i in range(len(word))
        ] + [-1]
        heap = [entry for entry in current_entries if entry > 0]
        heapify(heap)
        merge_count = 0
        while heap:
            entry = heappop(heap)
            left = entry & 0xFFFFFFFF
            if current_entries[left] != entry:
                continue
            merge_count += 1
            merged = symbols[left] = merged_symbols[entry >> 32]
            predecessor = prev_indices[left]
            right = next_indices[left]
            successor = next_indices[left] = next_indices[right]
            prev_indices[successor], current_entries[right] = left, -1
            current_entries[predecessor] = entry = (
                get_rank(symbols[predecessor] << 32 | merged, -1) | predecessor
            )
            if entry > 0:
                heappush(heap, entry)
            current_entries[left] = entry = (
                get_rank(merged << 32 | symbols[successor], -1) | left
            )
            if entry > 0:
                heappush(heap, entry)
        return merge_count
