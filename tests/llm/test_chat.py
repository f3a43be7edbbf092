"""Tests for chat formatting. All conversations are synthetic, including the special token injection attempts."""

from hashlib import sha256
from random import Random

import pytest

from issuemill.llm.chat import (
    compute_conversation_digests,
    format_conversations,
    decode_sequences,
)
from issuemill.llm.chat_template import ROLE_DELIMITERS, ChatTemplate
from tests.builders import make_dataframe
from tests.comparison import tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture(scope="module")
def template(vocabulary) -> ChatTemplate:
    return ChatTemplate(vocabulary)


def generate_adversarial_text(rng: Random) -> str:
    fragments = [
        *ROLE_DELIMITERS,
        "<|endoftext|>",
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        " ok",
        "\n",
        "é",
    ]
    return "".join(rng.choices(fragments, k=rng.randrange(8)))


def reference_digests(turns: list[tuple[str | None, str | None]]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_escaping_is_reversible_and_leaves_no_special_tokens(template):
    rng = Random(1)
    for text in (generate_adversarial_text(rng) for _ in range(5000)):
        escaped = template.escape(text)
        assert template.unescape(escaped) == text
        assert not [
            token for token in (*ROLE_DELIMITERS, "<|endoftext|>") if token in escaped
        ]
    assert (
        template.escape(r"C:\dir <b> [1] </s> <\/s>") == r"C:\dir <b> [1] <\/s> <\\/s>"
    )


def test_input_ids_and_loss_mask_for_short_conversation(spark, template, library_ids):
    rows = [
        (1, 2, "assistant", "Yes </s>"),
        (1, 1, "user", "Hi"),
        (1, 3, "tool", "7"),
        (1, 4, "assistant", None),
    ]
    (actual,) = decode_sequences(
        format_conversations(make_dataframe(spark, rows, TURNS_SCHEMA), template),
        template,
    ).collect()
    segments = [
        *[(part, False) for part in ("<s>", "[INST]", "Hi", "[/INST]", "[ANSWER]")],
        *[(part, True) for part in (r"Yes <\/s>", "</s>")],
        *[
            (part, False)
            for part in ("[ROLE]", "tool", "[TEXT]", "7", "[/ROLE]", "[ANSWER]")
        ],
        ("</s>", True),
    ]
    reserved = {token: [token_id] for token, token_id in template.reserved_ids.items()}
    expected = [
        (token_id, in_loss)
        for part, in_loss in segments
        for token_id in reserved.get(part) or library_ids(part)
    ]
    assert list(zip(actual.input_ids, actual.loss_mask)) == expected
    assert (actual.rendered, actual.loss_text, actual.whole) == (
        "".join(part for part, _ in segments),
        "Yes </s>",
        True,
    )


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_conversations_round_trip(spark, template, turns_per_part):
    rng = Random(2)
    roles = ["system", "user", "assistant", "assistant", "tool", "[TEXT]", "", None]
    conversations = [
        [(rng.choice(roles), generate_adversarial_text(rng)) for _ in range(1 + i % 9)]
        for i in range(80)
    ]
    conversations.append(
        [
            ("assistant", text)
            for text in (*EDGE_CASE_TEXTS, "long " * 100_000, "<", r"\s>")
        ]
    )
    rows = [
        (i, number, *turn)
        for i, turns in enumerate(conversations)
        for number, turn in enumerate(turns, i % 5 - 1)
    ]
    rng.shuffle(rows)
    turns_df = with_conflicting_columns(
        make_dataframe(spark, rows, TURNS_SCHEMA), "turns", "whole", "input_ids"
    )
    digests_df = compute_conversation_digests(
        format_conversations(turns_df, template, turns_per_part), template
    )
    assert tuples(
        digests_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ) == [(i, *reference_digests(turns)) for i, turns in enumerate(conversations)]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark, template):
    ordered = [
        (0, "assistant", "z"),
        (0, "user", "a"),
        (0, "user", "b"),
        (0, "user", "b"),
        (None, "assistant", "a"),
    ]
    turns_df = make_dataframe(
        spark, [(None, *turn) for turn in reversed(ordered)], TURNS_SCHEMA
    )
    (actual,) = decode_sequences(
        format_conversations(turns_df, template), template
    ).collect()
    assert (actual.conv_id, list(map(tuple, actual.turns))) == (
        None,
        [turn[1:] for turn in ordered],
    )


def test_splits_long_conversation_into_parts(spark, template):
    turns_df = make_dataframe(
        spark,
        [(1, number, "user", "") for number in range(5)] + [(2, 0, "user", "")],
        TURNS_SCHEMA,
    )
    parts = tuples(
        format_conversations(turns_df, template, turns_per_part=2),
        "conv_id",
        "part",
        "whole",
    )
    assert parts == [(1, 0, False), (1, 1, False), (1, 2, False), (2, 0, True)]


def test_splits_by_row_count_and_preserves_order_with_duplicate_or_null_turn_numbers(
    spark, template
):
    tied_turns = [
        (turn, role, text)
        for turn in (0, 1, None)
        for role in ("assistant", "user")
        for text in "aab"
    ]
    ordered = [
        *tied_turns[:12],
        (2, "user", "late"),
        (3, "assistant", "later"),
        *tied_turns[12:],
    ]
    short_conversation = [(0, "user", "a"), (0, "user", "b")]
    rows = [(None, *turn) for turn in ordered] + [
        (1, *turn) for turn in short_conversation
    ]
    Random(3).shuffle(rows)
    formatted_df = format_conversations(
        make_dataframe(spark, rows, TURNS_SCHEMA), template, turns_per_part=2
    )
    expected_parts = [(None, part, False) for part in range(10)] + [(1, 0, True)]
    assert tuples(formatted_df, "conv_id", "part", "whole") == expected_parts
    digests_df = compute_conversation_digests(formatted_df, template)
    assert tuples(
        digests_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ) == [
        (conv_id, *reference_digests([turn[1:] for turn in turns]))
        for conv_id, turns in ((None, ordered), (1, short_conversation))
    ]


def test_gaps_in_turn_numbers_do_not_split_conversation(spark, template):
    turns_df = make_dataframe(
        spark,
        [(1, 1000, "user", "Why?"), (1, 2000, "assistant", "Because.")],
        TURNS_SCHEMA,
    )
    (actual,) = decode_sequences(
        format_conversations(turns_df, template), template
    ).collect()
    assert (actual.whole, actual.first_turn, actual.rendered) == (
        True,
        1000,
        "<s>[INST]Why?[/INST][ANSWER]Because.</s>",
    )


def test_parts_contain_consecutive_turns_at_boundary_sizes(spark, template, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    conversations = {
        size: [(i % 3, "user", str(i % 700)) for i in range(size)]
        for size in (1024, 1025, 4096, 4097)
    }
    conversations[None] = [(None, "assistant", "same")] * 4097
    turns_df = make_dataframe(
        spark,
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in turns
        ],
        TURNS_SCHEMA,
    )
    actual = decode_sequences(
        format_conversations(turns_df, template), template
    ).collect()
    assert {
        (row.conv_id, row.part, row.whole): list(map(tuple, row.turns))
        for row in actual
    } == {
        (conv_id, start // 1024, len(turns) <= 1024): [
            turn[1:] for turn in sorted(turns)[start : start + 1024]
        ]
        for conv_id, turns in conversations.items()
        for start in range(0, len(turns), 1024)
    }


def test_empty_input_produces_no_conversations(spark, template):
    assert (
        compute_conversation_digests(
            format_conversations(make_dataframe(spark, [], TURNS_SCHEMA), template),
            template,
        ).collect()
        == []
    )
