"""The prefix tree against a plain count over every prefix."""

from __future__ import annotations

import hashlib
import random

from quarry.llm.prefix_trie import WIDTH, Tree, prefix_trie, turn_sequences

ROWS = "conv_id long, turn long, role string, text string, node int, key string"


def counted(conversations):
    """The expected nodes of {conv_id: ((role, text), ...)}."""
    members, children = {}, {}
    for conv_id, turns in conversations.items():
        for k in range(len(turns) + 1):
            members.setdefault(turns[:k], []).append(conv_id)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] = children.get(prefix[:-1], 0) + 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for prefix, ids in members.items():
        for k in range(len(prefix) + 1):
            leaves[prefix[:k]] += prefix not in children
            saved[prefix[:k]] += (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
    for prefix, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(prefix))
        yield (min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), children.get(prefix, 0),
               leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest())


def test_nodes_equal_a_plain_count(spark):
    # Made-up chats: few different turns, so that prefixes are shared, nested and repeated.
    pick, chats = random.Random(5), {}
    for conv_id in range(300):
        chats[conv_id * 7919] = tuple((pick.choice(("user", "")), pick.choice(("hi", "", "é" * 9, "yes"))) for _ in range(pick.randrange(1, 7)))
    chats[10 ** 12] = tuple(("user", f"turn {k}") for k in range(900))
    rows = [(c, None if k == 0 else k, r or None, t or None, 0, "x") for c, turns in chats.items() for k, (r, t) in enumerate(turns)]
    pick.shuffle(rows)
    found = prefix_trie(turn_sequences(spark.createDataFrame([*rows, (None, 1, "user", "lost", 0, "x")], ROWS)))
    assert sorted((tuple(r[1:]) for r in found.collect()), key=repr) == sorted(counted(chats), key=repr)


def test_conversations_without_turns_end_at_the_root(spark):
    found = prefix_trie(spark.createDataFrame([(5, None), (4, [])], "conv_id long, turns array<binary>")).collect()
    assert [tuple(r[1:]) for r in found] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,5").hexdigest())]
    assert prefix_trie(turn_sequences(spark.createDataFrame([], ROWS))).count() == 0


def test_every_layout_finds_its_children():
    keys = [bytes([k * 37 % 256]) + bytes(WIDTH - 1) for k in range(256)]
    tree = Tree()
    nodes = [tree.add(key) for key in keys[:1]]
    for key in keys[1:]:
        nodes.append(tree.add(key))
        assert all(tree.add(known) is node for known, node in zip(keys, nodes))
    assert len(list(tree.rows())) == 257
