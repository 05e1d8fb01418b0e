"""The prefix trie against a plain one of all prefixes."""

import hashlib
import random

import pytest

from wavelens.llm.prefix_trie import prefix_trie


def plain_trie(conversations):
    """Rows of all nodes of {conv_id: [(role, text), ...]}."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(c for c in ids if len(conversations[c]) == len(node)))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                    sum(n[:-1] == node for n in members if n), sum(n not in inner for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_every_node_of_random_conversations(spark, partitions):
    rng = random.Random(partitions)
    turns = [("user", "hi"), ("assistant", "hello é"), ("user", ""), ("", "hi"), ("user", "日本")]
    conversations = {c: rng.choices(turns, weights=[8, 3, 1, 1, 1], k=rng.randint(0, 6)) for c in range(1, 250)}
    # A third of all conversations are copies of one, and one is very long.
    conversations |= {c: conversations[7] + turns[:3] for c in range(300, 450)} | {500: turns * 60}
    rows = [(c, d, role or None, text or None, "clash") for c, steps in conversations.items() for d, (role, text) in enumerate(steps)]
    rng.shuffle(rows)
    rows += [(None, 1, "user", "belongs to nobody", "clash")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = prefix_trie(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, shard string"),
                            spark.createDataFrame([(c, "x") for c in conversations], "conv_id bigint, path string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found), key=str) == plain_trie(conversations)


def test_turns_without_a_number_and_no_conversations(spark):
    rows = [(2, 1, "b", "x"), (2, None, "a", "y"), (2, 1, "b", "x"), (3, 0, "a", "y")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    found = sorted(map(tuple, prefix_trie(turns).collect()), key=str)
    assert found == plain_trie({2: [("a", "y"), ("b", "x"), ("b", "x")], 3: [("a", "y")]})
    assert prefix_trie(turns.limit(0)).count() == 0
