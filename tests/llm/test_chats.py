"""Tests for chat prefix deduplication and formatting, using synthetic turns."""

import random
from collections import defaultdict

from roadbeat.llm.chats import ChatTemplate, format_chats, drop_prefix_conversations
from tests.llm.made_up import to_multiset, max_partition_share


def make_chat_turns(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns.selectExpr("*", "1 AS slot", "2 AS position", "3 AS part")


def test_format_chats_drops_prefix_and_duplicate_conversations(large_cluster):
    rng = random.Random(1)
    chats = [
        tuple(
            (("user", "assistant")[n % 2], rng.choice(["a", "😀é", ""]))
            for n in range(size)
        )
        for size in [rng.randint(1, 6) for _ in range(300)] + [400]
    ]
    chats += [chats[-1][:399], chats[-1][:250] + (("user", "a turn of its own"),)]
    rows = [
        (conv_id, 10 * position + conv_id % 7, *turn)
        for conv_id, chat in enumerate(chats)
        for position, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    parts_by_conv = defaultdict(list)
    for row in sorted(
        format_chats(make_chat_turns(large_cluster, rows), turns_per_part=100).collect()
    ):
        parts_by_conv[row.conv_id].append(row)

    prefixes = {chat[:size] for chat in chats for size in range(len(chat))}
    assert parts_by_conv.keys() == {chats.index(chat) for chat in set(chats) - prefixes}
    assert len(parts_by_conv[300]) == 4
    for conv_id, parts in parts_by_conv.items():
        chat = chats[conv_id]
        assert {(row.n_turns, row.n_copies) for row in parts} == {
            (len(chat), chats.count(chat))
        }
        assert "".join(row.text for row in parts) == "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat
        )
        assert [row.text[start:end] for row in parts for start, end in row.spans] == [
            f"{text}<|im_end|>\n" for role, text in chat if role == "assistant"
        ]


def test_handles_null_duplicate_and_tied_turns(spark):
    rows = [(1, 0, "user", "hi")] * 2 + [(1, None, "bot", "last"), (1, 5, None, None)]
    rows += [(None, 0, "user", "lost"), (2, 0, "user", "hi"), (3, 0, "bot", "hi")]
    rows += [(4, 0, "user", "tie"), (4, 0, "bot", "x" * 500_000)]
    result = format_chats(
        make_chat_turns(spark, rows), ChatTemplate("", ": ", ";", ("bot",))
    )
    assert to_multiset(result, "conv_id", "n_turns", "text") == to_multiset(
        [
            (1, 3, "user: hi;unknown: ;bot: last;"),
            (3, 1, "bot: hi;"),
            (4, 2, f"bot: {'x' * 500_000};user: tie;"),
        ]
    )


def test_long_conversation_does_not_skew_partitions(large_cluster):
    slots = large_cluster.range(3000).selectExpr(
        "sign(id) AS conv_id", "struct(id, 'user' AS role, id AS digest) AS slot"
    )
    result = drop_prefix_conversations(slots, turns_per_part=50)
    assert result.count() == 3000
    assert max_partition_share(result) < 0.6
