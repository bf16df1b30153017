"""Test chat formatting with exact round trips. All conversations are synthetic."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from platemark.llm.chat import (
    COMPLETE,
    OUT_OF_ORDER,
    UNFINISHED,
    ChatTemplate,
    format_chats,
)
from platemark.llm.tables import TEXT_TABLE_SCHEMAS
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, physical_plan

HASH_MARK_TEMPLATE = ChatTemplate(
    "### ", ":\n", "##$", "", ("####",), "%", ("bot",), train_on_turn_end=True
)


def make_conversations_df(spark, rows):
    return make_df(spark, TEXT_TABLE_SCHEMAS["conversations"], rows)


def test_formats_simple_conversation_without_udfs(spark):
    rows = [(1, 1, "assistant", "a </turn> b \\n"), (1, 0, "user", "Hi")]
    formatted_df = format_chats(make_conversations_df(spark, rows))
    (chat,) = formatted_df.collect()
    assert chat.text == (
        "<turn>user</role>Hi</turn>\n<turn>assistant</role>a <\\/turn> b \\n</turn>\n"
    )
    assert [segment.text for segment in chat.segments if segment.loss] == [
        "a <\\/turn> b \\n"
    ]
    assert (chat.status, chat.n_turns, chat.n_parts) == (COMPLETE, 2, 1)
    assert not re.search("Python|Arrow|Pandas", physical_plan(formatted_df))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), HASH_MARK_TEMPLATE], ids=["tags", "hashes"]
)
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(1)
    controls = [
        template.turn_start,
        template.role_end,
        template.turn_end,
        *template.reserved,
    ]
    fragments = [
        *controls,
        *(c[1:] for c in controls),
        *(c[:-1] for c in controls),
        *"\\%$#<\n\r\0é😀",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [[(random_text(), random_text()) for _ in range(3)] for _ in range(300)]
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    formatted_df = format_chats(make_conversations_df(spark, rows), template)
    parsed = formatted_df.select(
        "conv_id", template.parse(F.col("text")), "segments.text"
    ).collect()
    assert [[tuple(turn) for turn in row[1]] for row in sorted(parsed)] == chats
    assert not any(
        control in text
        for row in parsed
        for text in row[2][1::4]
        for control in controls
    )


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_role_order_automaton_matches_regex(spark, turns_per_part):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    orders = [
        "".join(order) for size in range(1, 6) for order in product(roles, repeat=size)
    ]
    rows = [
        (conv_id, i, roles[r], "x")
        for conv_id, order in enumerate(orders)
        for i, r in enumerate(order)
    ]

    def get_expected_status(order):
        if re.fullmatch("s?(ua(t+a)*)+", order):
            return COMPLETE
        completions = (
            re.fullmatch("s?(ua(t+a)*)+", order + suffix) for suffix in ("a", "ua")
        )
        return UNFINISHED if any(completions) else OUT_OF_ORDER

    parts = format_chats(
        make_conversations_df(spark, rows), turns_per_part=turns_per_part
    ).collect()
    assert {(p.conv_id, p.status) for p in parts} == set(
        enumerate(map(get_expected_status, orders))
    )
    assert sum(part.n_turns for part in parts) == len(rows)
    assert max(part.n_turns for part in parts) <= turns_per_part


def test_handles_null_duplicate_and_long_turns(spark):
    long_text = "</turn>" * 50_000
    rows = [
        (1, None, "assistant", None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (None, 0, None, long_text),
    ]
    template = ChatTemplate()
    formatted_df = format_chats(
        with_conflicting_columns(
            make_conversations_df(spark, rows), "part", "chat", "status"
        )
    )
    parsed_df = formatted_df.orderBy("conv_id", "part").select(
        "conv_id", "status", F.inline(template.parse(F.col("text")))
    )
    assert parsed_df.collect() == [
        (None, OUT_OF_ORDER, "", long_text),
        *((1, OUT_OF_ORDER, "user", text) for text in "aab"),
        (1, OUT_OF_ORDER, "assistant", ""),
    ]
    assert format_chats(make_conversations_df(spark, [])).collect() == []


def test_train_on_turn_end_includes_end_marker_in_loss(spark):
    rows = [(1, 0, "user", "q"), (1, 1, "bot", "r")]
    (chat,) = format_chats(
        make_conversations_df(spark, rows), HASH_MARK_TEMPLATE
    ).collect()
    assert [segment.text for segment in chat.segments if segment.loss] == ["r", "##$"]


@pytest.mark.parametrize(
    "field", [{"turn_end": "##"}, {"role_end": ":"}, {"escape_mark": "<"}]
)
def test_rejects_template_that_cannot_round_trip(field):
    with pytest.raises(ValueError):
        ChatTemplate(**field)
