"""Chat formatting by exact round trips. All turns are made up for the tests."""

import math
import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest

from chartveil.llm.chat import digest_chats, format_chats
from tests.llm.support import table

FRAGMENTS = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", "<|im_break|>", *"<|\\\n>a😀"]


def get_turn_parts(turns, turns_per_part):
    if len(turns) <= turns_per_part:
        return [0] * len(turns)
    turn_numbers = [number for is_missing, number, *_ in turns if not is_missing]
    span = max(turn_numbers) - min(turn_numbers) + 1
    width = min(math.ceil(turns_per_part * span / len(turns)), turns_per_part)
    return [None if is_missing else number // width for is_missing, number, *_ in turns]


def test_chat_matches_documented_format(spark):
    turns = [
        (1, 2, "assistant", "a<|b"),
        (1, 0, "user", "Hi"),
        (1, 3, "assistant", None),
    ]
    chat = format_chats(
        table(spark, "conversations", turns).selectExpr("*", "1 AS part")
    ).first()
    assert chat.text == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\na<\\|b<|im_sep|><|im_end|>\n"
    )
    assert chat.n_messages == 2
    loss_texts = [
        chat.text[start : start + length] for start, length in chat.loss_spans
    ]
    assert loss_texts == ["a<\\|b", ""]


def test_short_chat_is_not_split_regardless_of_turn_numbers(spark):
    turn_numbers = [-(2**63), -1, 0, 1024, 1_700_000_000, 2**63 - 1, None]
    turns = [(1, turn, "user", str(index)) for index, turn in enumerate(turn_numbers)]
    [chat] = format_chats(table(spark, "conversations", turns)).collect()
    assert (chat.part, chat.is_cut, chat.n_messages) == (0, False, 1)
    assert chat.text == f"<|im_start|>user\n{'<|im_sep|>'.join('0123456')}<|im_end|>\n"


@pytest.mark.parametrize("turns_per_part", [4, 14])
def test_adversarial_turns_round_trip_across_parts(spark, turns_per_part):
    rng = random.Random(0)

    def make_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    def make_role():
        return rng.choice(["user", "assistant", "assistant", None, make_text()])

    turns = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-2, 9)]),
            make_role(),
            make_text(),
        )
        for _ in range(400)
    ]
    turns += [
        *turns[:20],
        (0, 3, "assistant", None),
        (1, 3, "assistant", "<" * 200_000),
    ]
    chats_df = format_chats(
        table(spark, "conversations", turns), turns_per_part=turns_per_part
    )
    n_parts = Counter(row.conv_id for row in chats_df.select("conv_id").collect())
    digests = digest_chats(chats_df).collect()
    assert len(digests) == 31
    for row in digests:
        conv_turns = [
            (t is None, t or 0, r or "", x or "")
            for c, t, r, x in turns
            if c == row.conv_id
        ]
        conv_turns.sort()
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        assert (row.n_turns, row.turns_sha256) == (
            len(conv_turns),
            sha256(transcript.encode()).hexdigest(),
        )
        assert (row.loss_chars, row.loss_sha256) == (
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
        part_roles = list(
            zip(
                get_turn_parts(conv_turns, turns_per_part),
                (role for *_, role, _ in conv_turns),
            )
        )
        assert row.n_messages == len(list(groupby(role for _, role in part_roles)))
        assert n_parts[row.conv_id] == len(dict(part_roles))


@pytest.mark.parametrize("turns_per_part", [1, 3])
def test_concatenated_parts_match_unsplit_chat(spark, turns_per_part):
    turn_numbers = [*range(-2, 10), 9, 50, 51, 900, None, None]
    roles = [
        "user",
        *["assistant"] * 8,
        None,
        "",
        "user",
        "a\nb",
        "user",
        *["assistant"] * 4,
    ]
    rows = [
        (c, t, r, f"<|😀{t}")
        for c in (1, None)
        for t, r in zip(turn_numbers, roles, strict=True)
    ]
    turns_df = table(spark, "conversations", rows)

    def get_loss_texts(chat):
        return [chat.text[start : start + length] for start, length in chat.loss_spans]

    all_parts = format_chats(turns_df, turns_per_part=turns_per_part).collect()
    all_parts.sort(key=lambda row: (row.part is None, row.part))
    for full_chat in format_chats(turns_df).collect():
        parts = [row for row in all_parts if row.conv_id == full_chat.conv_id]
        assert len(parts) > 3
        assert "".join(part.text for part in parts) == full_chat.text
        assert sum(part.n_messages for part in parts) == full_chat.n_messages == 6
        assert [
            text for part in parts for text in get_loss_texts(part)
        ] == get_loss_texts(full_chat)


@pytest.mark.parametrize("turn", ["id AS turn", "id DIV 32 AS turn"])
def test_long_chat_is_split_into_bounded_rows_without_python_udfs(spark, capsys, turn):
    turns_df = spark.range(3008).selectExpr(
        "1 conv_id", turn, "'user' AS role", "'' AS text"
    )
    chats_df = format_chats(turns_df)
    n_turns = [
        row.text.count("<|im_sep|>") + row.n_messages for row in chats_df.collect()
    ]
    assert sorted(n_turns) == [960, 1024, 1024]
    chats_df.explain()
    assert "Python" not in capsys.readouterr().out
