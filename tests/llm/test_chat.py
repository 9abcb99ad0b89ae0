"""Chats round-trip exactly through formatting and parsing. All turns are synthetic test data."""

import random
import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from airtally.llm.chat import format_chats, loss_text, validate_turn_order
from airtally.llm.chat_template import INSTRUCT, START, RoleFormat
from tests.compare import get_query_plan
from tests.llm.corpus import PYTHON_OPERATOR_PATTERN, table, with_conflicting_columns


def test_segment_loss_mask_follows_template(spark):
    rows = [
        (1, 2, "assistant", "Hi </s>"),
        (1, 0, "system", "Be kind"),
        (1, 1, "user", r"a\b"),
    ]
    chats = format_chats(table(spark, "conversations", rows))
    assert not re.search(PYTHON_OPERATOR_PATTERN, get_query_plan(chats, "simple"))
    (chat,) = chats.collect()
    assert chat.text == r"<s>[SYS] Be kind [/SYS][INST] a\b [/INST][REPLY] Hi <\/s></s>"
    assert [segment.text for segment in chat.segments if segment.loss] == [r"Hi <\/s>"]

    reply_format = RoleFormat(
        "[REPLY]", "</s>\n", loss_on_text=True, loss_on_closing=True
    )
    template = replace(
        INSTRUCT, formats={**INSTRUCT.formats, "assistant": reply_format}
    )
    (chat,) = format_chats(table(spark, "conversations", rows), template).collect()
    assert [segment.text for segment in chat.segments if segment.loss] == [
        r"Hi <\/s>",
        "</s>\n",
    ]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(9)
    fragments = [
        *INSTRUCT.controls,
        *INSTRUCT.name_markers,
        *"\\<[ \né$",
        "/s>",
        "INST]",
        "$1",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "critic",
        "[/ROLE]",
        "",
    ]
    expected = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 8))))
            for _ in range(rng.randint(1, 6))
        ]
        for conv_id in range(300)
    }
    expected[300] = [("user", "long [INST] " * 100_000)] + [
        ("assistant", "x"),
        ("user", "y"),
    ] * 5000
    rows = [
        (n, turn, *msg)
        for n, turns in expected.items()
        for turn, msg in enumerate(turns)
    ]
    rng.shuffle(rows)
    chats = format_chats(table(spark, "conversations", rows))
    parsed = chats.select(
        "conv_id", INSTRUCT.parse(F.col("text")), loss_text(F.col("segments"))
    )
    assert {
        conv_id: (turns, target_text)
        for conv_id, turns, target_text in parsed.collect()
    } == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in expected.items()
    }


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_turn_order_validation_matches_reference_state_machine(spark, turns_per_part):
    def run_state_machine(roles):
        state = START
        for turn, role in enumerate(roles):
            if not (state := INSTRUCT.moves[state].get(role)):
                return False, False, turn
        return True, state in INSTRUCT.final_states, None

    orders = [
        order
        for size in range(1, 6)
        for order in product(INSTRUCT.formats, repeat=size)
    ]
    rows = [
        (n, *turn, "") for n, order in enumerate(orders) for turn in enumerate(order)
    ]
    results = validate_turn_order(
        table(spark, "conversations", rows), INSTRUCT, turns_per_part
    )
    assert sorted(results.collect()) == [
        (n, *run_state_machine(order)) for n, order in enumerate(orders)
    ]


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 5, "user", None),
        (2, 0, None, "who"),
    ]
    rows += [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a")]
    chats = format_chats(with_conflicting_columns(table(spark, "conversations", rows)))
    parsed = chats.orderBy("conv_id").select(
        "conv_id", INSTRUCT.parse(F.col("text")), "is_valid"
    )
    assert parsed.collect() == [
        (None, [("user", ""), ("assistant", "last")], True),
        (1, [("user", "a"), ("user", "a"), ("user", "b")], False),
        (2, [("", "who")], False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(table(spark, "conversations", [])).collect() == []


def test_rejects_invalid_templates():
    with pytest.raises(ValueError, match="opening"):
        replace(INSTRUCT, formats={"user": RoleFormat("User: ", "\n")})
    with pytest.raises(ValueError, match="without moves"):
        replace(INSTRUCT, moves={START: {"user": "nowhere"}})
