"""The prefix trie equals one that is built node by node."""

import hashlib
import random

from pyspark.sql import functions as F

from cardwise.llm.prefixes import TURN, conversation_trie, prefix_trie, turn_lists

SCHEMA = "conv_id long, turn long, role string, text string, key string"


def plain_trie(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    saved, leaves = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[n] for n in below)
        leaves[node] = sum(leaves[n] for n in below) or 1
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(convs), len(node), parent, len(convs), len(children.get(node, [])), leaves[node], saved[node], digest))
    return sorted(out, key=str)


def test_trie_equals_plain_one(spark):
    rng = random.Random(5)
    conversations = {}
    for c in rng.sample(range(-20, 20_000), 150):
        # Invented turns: few different ones, so that many openings are shared; some conversations are long.
        length = rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 40])
        conversations[c] = [(("user", "assistant")[k % 2], rng.choice(["a", "é€", "", "hi"]) if k < 2 or rng.random() < 0.1 else "go on") for k in range(length)]
    conversations[30_000] = conversations[30_001] = conversations[45_000] = [("user", "same")] * 8
    rows = [(c, k, role, text, None) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(conversations)


def test_odd_conversations(spark):
    rows = [(1, None, None, None, "x"), (1, 0, "user", "b", "x"), (1, 0, "user", "b", "x"), (2, 5, "", "", "x"), (None, 1, "user", "b", "x")]
    lists = turn_lists(spark.createDataFrame(rows, SCHEMA))
    # One more conversation has no turns.
    empty = spark.createDataFrame([(0, None)], f"conv_id long, turns array<{TURN}>")
    got = prefix_trie(lists.union(empty)).collect()
    want = {1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")], 0: []}
    assert sorted(map(tuple, got), key=str) == plain_trie(want)
    assert prefix_trie(lists.where(F.lit(False))).count() == 0
