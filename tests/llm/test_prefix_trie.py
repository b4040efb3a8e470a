"""The prefix trie against a plain-Python one."""

from __future__ import annotations

import hashlib
import random

from stratalake.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, parent string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(len(n) == len(node) + 1 for n in below), len(childless), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def test_trie_equals_the_plain_one(spark):
    rng = random.Random(4)  # the chat turns are made up for the test
    conversations = {}
    for conv_id in rng.sample(range(-50, 5_000), 300):
        shown = rng.choice([0, 1, 2, 3, 5, 9])
        conversations[conv_id] = [(rng.choice(["user", ""]), rng.choice(["hi", "hi  there you", "", "é\tb"])) for _ in range(shown)]
        if conv_id % 3 == 0:  # a third are copies of one, some go on after it
            conversations[conv_id] = [("user", "what is it"), ("bot", "a b c")] * 2 + conversations[conv_id][:conv_id % 2]
    rows = [(c, t or None, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    want = plain_trie(conversations)
    for options in ({}, {"paths_per_range": 4}, {"paths_per_range": 3, "splitter_turns": 2}):
        got = prefix_trie(turns, ids, **options).collect()
        assert sorted(map(tuple, got), key=repr) == want


def test_order_of_turns_ties_and_missing_ids(spark):
    rows = [(1, 2, "b", "last", ""), (1, None, "a", "first", ""), (1, 2, "a", "z", ""), (1, 2, "a", "z", ""), (None, 0, "a", "x", ""),
            (7, 1, "a", "first", "")]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).orderBy("depth").collect()
    expected = {1: [("a", "first"), ("a", "z"), ("a", "z"), ("b", "last")], 7: [("a", "first")]}
    assert sorted(map(tuple, got), key=repr) == plain_trie(expected)
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
