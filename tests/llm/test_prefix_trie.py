"""The conversation trie against one built prefix by prefix; all turns are made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from furrow.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, a string, depth string"


def nodes(conversations: dict[int, list]) -> list[tuple]:
    members, children = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for start in members:
        if start:
            children.setdefault(start[:-1], []).append(start)

    def below(start):
        inner = [below(c) for c in children.get(start, [])]
        own = (len(members[start]) - 1) * len(start[-1][1].split()) if start else 0
        return sum(n for n, _ in inner) or 1, own + sum(saved for _, saved in inner)

    return sorted((min(m), len(s), min(members[s[:-1]]) if s else -1, len(m), len(children.get(s, [])), *below(s),
                   sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(s)).encode()).hexdigest())
                  for s, m in members.items())


def rows_of(trie) -> list[tuple]:
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in trie.collect())


def frame(spark, conversations):
    rows = [(c, i or None, role, text or None, "x", "y") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", "y")], SCHEMA)


@pytest.mark.parametrize("container_turns", [100_000, 20, 0])
def test_nodes_of_shared_starts(spark, container_turns):
    draw = random.Random(container_turns)
    conversations = {c: [(draw.choice(["user", "bot"]), draw.choice(["so it is", "yes", "", "no  no"]))
                         for _ in range(draw.randrange(6))] for c in range(90)}
    conversations |= {c: conversations[4] for c in range(100, 130)} | {200: [("user", "again and again")] * 60}
    ids = spark.createDataFrame([(c,) for c in [*conversations, None, 4]], "conv_id long")
    got = conversation_trie(frame(spark, conversations), ids, container_turns)
    assert rows_of(got) == nodes(conversations)


def test_long_conversations_are_taken_in_pieces(spark):
    """Conversations beyond the length of one running total, as heads and in containers."""
    turns = [("user", f"turn {i % 7}") for i in range(2600)]
    conversations = {5: turns, 3: turns[:2300], 8: [*turns[:1500], ("bot", "other")], 9: []}
    table = frame(spark, {c: t for c, t in conversations.items() if t})
    heads, containers = (rows_of(conversation_trie(table, container_turns=n)) for n in (0, 100_000))
    assert heads == containers and len(heads) == 2602
    assert heads[0][:7] == (3, 0, -1, 3, 1, 2, 2 * (2300 + 1500))


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(empty).count() == 0
    only = spark.createDataFrame([(7,), (6,)], "conv_id long")
    assert rows_of(conversation_trie(empty, only)) == nodes({7: [], 6: []})
