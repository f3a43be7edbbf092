"""Chunk-level caching, so that expensive functions run once per distinct word instead of once per occurrence.

Texts are split into chunks of about one word: before whitespace that follows non-whitespace, and before punctuation
that follows an ASCII letter or digit. No word, number or byte-level BPE token spans such a boundary, so the result
for a text is the concatenation of the results for its chunks.
"""

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from issuemill.llm.ragged import to_binary_array, flatten_bytes

MEMORY_BYTES = 96 << 20
_BYTES_PER_ENTRY = 130
_CHUNKS_PER_CALL = 20_000

# Brackets, pipes and similar characters are excluded because they appear in special tokens.
_SPLIT_PUNCTUATION = set(string.punctuation) - set("<>[]|/_")
_WHITESPACE_LAST_BYTES = {
    chr(code_point).encode()[-1]
    for code_point in range(0x3001)
    if chr(code_point).isspace()
}
_ALPHANUMERIC = string.ascii_letters + string.digits

# Split between two bytes whose flags share a bit: 1 marks a whitespace boundary, 2 a punctuation boundary.
_SPLIT_AFTER_FLAGS = bytes(
    (byte not in _WHITESPACE_LAST_BYTES) + 2 * (chr(byte) in _ALPHANUMERIC)
    for byte in range(256)
)
_SPLIT_BEFORE_FLAGS = bytes(
    (chr(byte) in string.whitespace) + 2 * (chr(byte) in _SPLIT_PUNCTUATION)
    for byte in range(256)
)


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts as a flat binary array, and each text's offsets into that array."""
    data, offsets = flatten_bytes(texts)
    after_flags, before_flags = (
        np.frombuffer(data.translate(table), np.uint8)
        for table in (_SPLIT_AFTER_FLAGS, _SPLIT_BEFORE_FLAGS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = after_flags[:-1] & before_flags[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class ChunkCache:
    """Memoizes ``compute``, which returns one array per chunk as raw bytes.

    The cache is cleared when it exceeds ``MEMORY_BYTES``. This affects performance but never the results.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence[bytes]],
        dtype: np.typing.DTypeLike,
    ):
        self._compute = compute
        self._dtype = np.dtype(dtype)
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def concatenated(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated arrays of all chunks, and each text's offsets into the result."""
        results, chunk_indices, offsets = self._look_up(texts)
        data, byte_offsets = flatten_bytes(
            pa.array(results, pa.large_binary()).take(chunk_indices)
        )
        return (
            np.frombuffer(data, self._dtype),
            byte_offsets[offsets] // self._dtype.itemsize,
        )

    def distinct(
        self, texts: pa.Array, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a row of fixed ``width`` per distinct chunk, each chunk's row index, and each text's offsets."""
        results, chunk_indices, offsets = self._look_up(texts)
        return (
            np.frombuffer(b"".join(results), self._dtype).reshape(-1, width),
            chunk_indices.to_numpy(),
            offsets,
        )

    def _look_up(self, texts: pa.Array) -> tuple[list[bytes], pa.Array, np.ndarray]:
        if self._size > MEMORY_BYTES:
            self._known, self._size = {}, 0
        chunks, offsets = split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        distinct_chunks = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, distinct_chunks))
        cache_misses = [i for i, result in enumerate(results) if result is None]
        for start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            batch = cache_misses[start : start + _CHUNKS_PER_CALL]
            for i, result in zip(
                batch,
                self._compute([distinct_chunks[i].decode() for i in batch]),
                strict=True,
            ):
                results[i] = self._known[distinct_chunks[i]] = result
                self._size += len(distinct_chunks[i]) + len(result) + _BYTES_PER_ENTRY
        return results, encoded.indices, offsets
