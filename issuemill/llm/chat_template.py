"""A token-level chat template for encoding and decoding conversation turns.

    <s>[SYSTEM]...[/SYSTEM][INST]...[/INST][ANSWER]...</s>[ROLE]tool[TEXT]...[/ROLE]

Each control token has a reserved id beyond the vocabulary, so encoding text can never produce it. Control and special
tokens that appear in text are also escaped with a backslash after their first character, even if backslashes are
already there. This keeps the rendered text unambiguous too. All other backslashes are left unchanged.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from issuemill.llm.ragged import (
    flatten_bytes,
    lengths_to_offsets,
    compute_flat_positions,
)
from issuemill.llm.vocabulary import Vocabulary

BEGIN = "<s>"
BOS_TOKEN = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# For custom roles, the role name is encoded as text between OTHER_OPEN and OTHER_TEXT.
OTHER_OPEN = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_CLOSE = "[/ROLE]"
ROLE_DELIMITERS = (
    BEGIN,
    *(token for pair in BOS_TOKEN.values() for token in pair),
    OTHER_OPEN,
    OTHER_TEXT,
    OTHER_CLOSE,
)


class Turn(NamedTuple):
    role: str
    text: str


class ChatTemplate:
    """Chat template whose loss mask covers ``trained_roles`` text and closing tokens, so the model learns to stop."""

    def __init__(
        self, vocabulary: Vocabulary, trained_roles: tuple[str, ...] = ("assistant",)
    ):
        self.reserved_ids = {
            token: vocabulary.size + index
            for index, token in enumerate(ROLE_DELIMITERS)
        }
        self._first_reserved = vocabulary.size
        self._trained_roles = trained_roles
        self._encoder = vocabulary.encoder()
        self._spellings = pa.array(
            [*vocabulary.spellings(), *map(str.encode, ROLE_DELIMITERS)],
            pa.large_binary(),
        )
        token_patterns = [
            (re.escape(token[0]), re.escape(token[1:]))
            for token in (*ROLE_DELIMITERS, *vocabulary.special_ids)
        ]
        self._unescaped = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in token_patterns)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in token_patterns)
        )

    def escape(self, text: str) -> str:
        return self._unescaped.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def assemble(
        self, roles: list[str], texts: list[str], offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Encode turns grouped into sequences by ``offsets``. Return the token ids, loss mask and sequence offsets."""
        text_ids, text_offsets = self._encode(texts)
        role_ids, role_offsets = self._encode(
            ["" if role in BOS_TOKEN else role for role in roles]
        )
        is_custom_role = np.array([role not in BOS_TOKEN for role in roles])
        is_first_turn = np.isin(np.arange(len(roles)), offsets)

        # Turn layout: BEGIN (first turn), opening token, role name and OTHER_TEXT (custom roles), text, closing token.
        turn_offsets = lengths_to_offsets(
            np.diff(text_offsets)
            + np.diff(role_offsets)
            + 2
            + is_first_turn
            + is_custom_role
        )
        open_positions = turn_offsets[:-1] + is_first_turn
        close_positions = turn_offsets[1:] - 1
        text_starts = close_positions - np.diff(text_offsets)
        delimiter_ids = [
            [
                self.reserved_ids[token]
                for token in BOS_TOKEN.get(role, (OTHER_OPEN, OTHER_CLOSE))
            ]
            for role in roles
        ]
        ids = np.empty(turn_offsets[-1], np.int32)
        ids[open_positions[is_first_turn] - 1] = self.reserved_ids[BEGIN]
        ids[open_positions], ids[close_positions] = np.transpose(delimiter_ids)
        ids[compute_flat_positions(open_positions + 1, role_offsets)] = role_ids
        ids[text_starts[is_custom_role] - 1] = self.reserved_ids[OTHER_TEXT]
        ids[compute_flat_positions(text_starts, text_offsets)] = text_ids

        is_trained = np.array([role in self._trained_roles for role in roles])
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        (
            mask_deltas[text_starts[is_trained]],
            mask_deltas[close_positions[is_trained] + 1],
        ) = (1, -1)
        return (
            ids,
            np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0,
            turn_offsets[offsets],
        )

    def render(self, ids: np.ndarray) -> str:
        return flatten_bytes(self._spellings.take(ids))[0].decode()

    def turns(self, ids: np.ndarray) -> list[Turn]:
        """Decode one sequence into unescaped turns."""
        role_by_id = {
            self.reserved_ids[open_token]: role
            for role, (open_token, _) in BOS_TOKEN.items()
        }
        control_positions = np.flatnonzero(ids >= self._first_reserved).tolist()
        turns = []
        for prev_pos, pos, next_pos in zip(
            control_positions, control_positions[1:], control_positions[2:]
        ):
            if ids[pos] == self.reserved_ids[OTHER_TEXT]:
                turns.append(
                    Turn(
                        self._content(ids[prev_pos + 1 : pos]),
                        self._content(ids[pos + 1 : next_pos]),
                    )
                )
            elif ids[pos] in role_by_id:
                turns.append(
                    Turn(role_by_id[ids[pos]], self._content(ids[pos + 1 : next_pos]))
                )
        return turns

    def text_under(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Decode the text selected by ``mask``, excluding control tokens. Each span is unescaped separately."""
        span_bounds = np.flatnonzero(
            np.diff(mask & (ids < self._first_reserved), prepend=False, append=False)
        )
        return "".join(
            self._content(ids[start:end]) for start, end in span_bounds.reshape(-1, 2)
        )

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self._encoder.concatenated(
            pa.array(map(self.escape, texts), pa.large_string())
        )

    def _content(self, ids: np.ndarray) -> str:
        return self.unescape(self.render(ids))
