"""Tests for quotation linking on synthetic chat turns."""

from collections import defaultdict
from random import Random

import pytest

from tallylake.llm.quotations import format_conversations, link_quotations
from tallylake.llm.tables import SCHEMAS
from tests.llm.corpus import create_df

THREADS = {
    "branching": [
        "Shall we meet on Monday? The hall is free.",
        "Who brings the cake?",
        "> Who brings the cake?\nI do.",
        "On 3 May, Kim wrote:\r\n> SHALL we meet\r\n> on monday ?\r\n\r\nMonday suits me.",
        "Lee wrote:\n> Kim wrote:\n>> Who brings the cake?\n> I do.\n\nThanks!\n\nSee you.",
    ],
    "lost": [
        "An opening.",
        "An aside.",
        "> > An opening.\n> A message that was deleted.\nA reply.",
        "> Hearsay.\nNo.",
    ],
    "inline": [
        "- red\n- green\n- blue",
        "Yes. Small or large?",
        "Hm.",
        "> - green\nThat.\n> Yes. Small or large?\nLarge.",
    ],
    "code": [
        "x = 1",
        " Try 2 > 1:\n```\n>>> x = 1\n```\n",
        "> Said only later.",
        "Said only later.",
    ],
}


def messages(spark, rows):
    return create_df(spark, rows, SCHEMAS["conversations"])


@pytest.fixture(scope="module")
def linked(spark):
    rows = [
        (n, turn, "user", text)
        for n, thread in enumerate(THREADS.values())
        for turn, text in enumerate(thread)
    ]
    linked_rows = link_quotations(messages(spark, rows)).orderBy("position").collect()
    return {
        name: [row for row in linked_rows if row.conv_id == n]
        for n, name in enumerate(THREADS)
    }


def test_links_replies_to_quoted_messages_and_strips_quotations(linked):
    assert [(row.turn, row.reply_to, row.text) for row in linked["branching"]] == [
        (0, None, THREADS["branching"][0]),
        (1, 0, "Who brings the cake?"),
        (2, 1, "I do."),
        (4, 2, "Thanks!\n\nSee you."),
        (3, 0, "Monday suits me."),
    ]
    assert linked["branching"][3].quotes == [(1, 2), (2, 1)]


def test_falls_back_to_nested_quotation_when_parent_is_missing(linked):
    assert [(row.reply_to, row.text) for row in linked["lost"][2:]] == [
        (0, "A reply."),
        (2, "No."),
    ]


def test_links_inline_reply_to_latest_quoted_message(linked):
    reply = linked["inline"][3]
    assert (reply.reply_to, reply.quotes, reply.text) == (
        1,
        [(1, 0), (1, 1)],
        "That.\nLarge.",
    )


def test_does_not_link_code_blocks_or_later_messages(linked):
    assert [row.text for row in linked["code"][1:3]] == [THREADS["code"][1], ""]
    assert not any(row.quotes for row in linked["code"])


def test_orders_long_conversation_depth_first(spark):
    rng = Random(0)
    turns = sorted(rng.sample(range(-20_000, 20_000), 1500))
    replies = defaultdict(list)
    rows = [(1, turns[0], "user", f"Remark {turns[0] + 20_000}.")]
    for i, turn in enumerate(turns[1:], 1):
        parent = rng.choice(
            [turns[0], turns[i - 1], turns[i - 1], rng.choice(turns[:i])]
        )
        quotation = "" if parent == turns[i - 1] else f"> Remark {parent + 20_000}.\n"
        replies[parent].append(turn)
        rows.append((1, turn, "user", f"{quotation}Remark {turn + 20_000}."))
    expected, stack = [], [turns[0]]
    while stack:
        expected.append(stack.pop())
        stack += reversed(replies[expected[-1]])
    actual_df = link_quotations(messages(spark, rows)).select("position", "turn")
    assert sorted(actual_df.collect()) == list(enumerate(expected))


def test_handles_edge_case_rows_and_splits_transcripts_into_parts(spark):
    long_text = "> gone\nword\n" * 20_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "Hi"),
        (1, 1, "user", "Hi"),
    ]
    rows += [
        (None, 4, "user", "tie"),
        (None, 4, "assistant", "tie"),
        (2, 0, "user", long_text),
    ]
    parts_df = format_conversations(
        link_quotations(messages(spark, rows)), "%s: %s\n", part_messages=2
    )
    actual = {row[:2]: row for row in parts_df.collect()}
    assert (actual[1, 0].text, actual[1, 1].text) == (
        "unknown: \nuser: Hi\n",
        "user: last\n",
    )
    assert [message.n_rows for message in actual[1, 0].messages] == [1, 2]
    assert sorted(actual[None, 0].text.splitlines()) == ["assistant: tie", "user: tie"]
    assert actual[2, 0].text == "user: " + "word\n" * 20_000 and len(actual) == 4
