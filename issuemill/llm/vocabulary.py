"""A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from issuemill.llm.chunks import ChunkCache, split_into_chunks
from issuemill.llm.ragged import to_binary_array, lengths_to_offsets

DEFAULT_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
_CHUNKS_PER_CALL = 256


class Vocabulary:
    """A vocabulary loaded on the driver and serialized with tasks, so executors do not need a copy of the file.

    ``path`` defaults to ``DEFAULT_FILE`` in the directory set by the TOKENIZER_DIR environment variable. Tokenizers
    whose tokens could span word boundaries are rejected because text is encoded chunk by chunk.
    """

    def __init__(self, path: str | None = None):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text(encoding="utf-8")
        self._parsed = json.loads(self._definition)
        self.special_ids: dict[str, int] = {
            token["content"]: token["id"] for token in self._parsed["added_tokens"]
        }
        self.size: int = (
            max([*self._parsed["model"]["vocab"].values(), *self.special_ids.values()])
            + 1
        )
        if not self._is_plain_byte_level():
            raise ValueError(
                "Only byte-level BPE without normaliser, prefix space or dropout is supported."
            )

    def merges(self) -> list[list[str]]:
        """Return the merge pairs in rank order, as represented in the tokenizer file."""
        return [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in self._parsed["model"]["merges"]
        ]

    def spellings(self) -> list[bytes]:
        """Return the decoded bytes of each token, indexed by token ID."""
        # The format stores visible Latin-1 bytes as is and maps all other bytes to code points starting at U+0100.
        remapped_bytes = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or chr(byte) == " "
        ]
        code_point_to_byte = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
        token_bytes = [b""] * self.size
        for token, token_id in self._parsed["model"]["vocab"].items():
            token_bytes[token_id] = token.translate(code_point_to_byte).encode(
                "latin-1", "replace"
            )
        for token, token_id in self.special_ids.items():
            token_bytes[token_id] = token.encode()
        return token_bytes

    def encoder(self) -> ChunkCache:
        """Return a caching chunk encoder.

        Its ``concatenated`` method returns the same IDs as ``tokenizers`` on full texts, without adding special tokens.
        """
        token_byte_lengths = np.array(list(map(len, self.spellings())), np.int32)
        return ChunkCache(
            _LibraryEncoder(self._definition, token_byte_lengths), ID_TYPE
        )

    def _is_plain_byte_level(self) -> bool:
        model = self._parsed["model"]
        pre_tokenizer = self._parsed["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        added_tokens = self._parsed["added_tokens"]
        return (
            (model["type"], pre_tokenizer.get("type"), self._parsed["normalizer"])
            == ("BPE", "ByteLevel", None)
            and model["vocab"].keys() >= set(ByteLevel.alphabet())
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(model.get(option) for option in unsupported_options)
            and not any(
                token[option]
                for token in added_tokens
                for option in ("lstrip", "rstrip", "single_word")
            )
            and len(split_into_chunks(pa.array(list(self.special_ids), pa.string()))[0])
            == len(self.special_ids)
        )


class _LibraryEncoder:
    """Encodes chunks in batches with ``tokenizers``, then splits the IDs by chunk using token byte lengths."""

    def __init__(self, tokenizer_json: str, token_byte_lengths: np.ndarray):
        self._definition = tokenizer_json
        self._widths = token_byte_lengths
        self._tokenizer: Tokenizer | None = None

    def __call__(self, chunks: list[str]) -> np.ndarray:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        encoded_ids = []
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = [chunks[start : start + _CHUNKS_PER_CALL]]
            encoded_ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(encoded_ids, ID_TYPE)
        offsets = np.searchsorted(
            lengths_to_offsets(self._widths[ids]),
            lengths_to_offsets([len(chunk.encode()) for chunk in chunks]),
        )
        return to_binary_array(ids, offsets * ID_TYPE.itemsize).to_numpy(
            zero_copy_only=False
        )
