"""The prefix trie against one built with dictionaries, over blocks of any size."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tastemap.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute(conversations: dict[int, tuple]) -> list[tuple]:
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for key in sorted(conversations):
        for depth in range(len(conversations[key]) + 1):
            members[conversations[key][:depth]].append(key)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[child] for child in children[node])
    rows = []
    for node, keys in members.items():
        ends = ",".join(str(key) for key in keys if conversations[key] == node)
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((keys[0], len(node), parent, len(keys), len(children[node]), leaves[node], saved[node], digest))
    return rows


def rows_of(frame) -> list[tuple]:
    return [tuple(row[c] for c in COLUMNS) for row in frame.collect()]


def in_order(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("rows_at_once", [1, 3, 10_000])
def test_nodes_match_a_trie_of_dictionaries(spark, rows_at_once):
    rng = random.Random(rows_at_once)
    # made-up turns, few enough that conversations begin alike, repeat and continue each other
    turns = [("user", "hi"), ("user", ""), ("bot", "hi"), ("bot", "long é text"), ("", "")]
    told = {3 * key - 40: tuple(rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 3, 9]))) for key in range(120)}
    told |= {1000 + key: (turns[0], turns[2]) for key in range(60)}
    rows = [(key, None if at == 0 else at, role or None, text or None, 1) for key, said in told.items() for at, (role, text) in enumerate(said)]
    rows += [(None, 1, "user", "of no conversation", 1)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(3)
    ids = spark.createDataFrame([(key,) for key in told], "conv_id long")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(rows_at_once))
    try:
        got = rows_of(prefix_trie.prefix_trie(frame, ids))
    finally:
        spark.conf.set(setting, usual)
    assert in_order(got) == in_order(brute(told))


def test_without_turns_or_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(none).count() == 0
    silent = spark.createDataFrame([(7,), (5,)], "conv_id long")
    assert rows_of(prefix_trie.prefix_trie(none, silent)) == brute({7: (), 5: ()})
