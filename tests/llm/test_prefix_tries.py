"""Prefix trees of conversations against trees built turn by turn."""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from usagelens.llm.prefix_tries import pack, prefix_nodes

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected(rows, conv_ids):
    """Nodes by their sequences of turns."""
    turns = {c: [] for c in conv_ids if c is not None}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv_id is not None:
            turns[conv_id].append((role or "", text or ""))
    members = collections.defaultdict(list)
    for conv_id, own in turns.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv_id)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, ids in members.items():
        cost = (len(ids) - 1) * len(node[-1][1]) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += cost
            leaves[node[:depth]] += not children[node]
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(turns[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        yield min(ids), len(node), parent, len(ids), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Made-up chat turns: few different ones, so that beginnings are shared; copies, nulls and one long conversation."""
    r = random.Random(3)
    out = []
    for conv_id in range(120):
        out += [(conv_id, turn, "user" if turn % 2 == 0 else "assistant", r.choice(["yes", "no", "ö", ""])) for turn in range(r.randint(1, 6))]
    out += [(conv_id, turn, "user", "same") for conv_id in range(200, 260) for turn in range(3)]
    out += [(300, turn, None, "long" if turn % 5 else None) for turn in range(400)]
    out += [(301, None, "user", "first"), (301, 5, "user", "then"), (-4, 0, "user", "x" * 100_000), (None, 0, "user", "nobody's")]
    return out


@pytest.mark.parametrize("shard_turns", [1, 7, 50, 50_000])
def test_nodes_equal_trees_built_turn_by_turn(spark, rows, shard_turns):
    conv_ids = {r[0] for r in rows} | {1000, 1001}  # two without turns
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("number", F.lit("clash")).withColumn("shard", F.lit(0))
    ids = spark.createDataFrame([(c,) for c in conv_ids], "conv_id bigint")
    got = prefix_nodes(turns, ids, shard_turns).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(expected(rows, conv_ids))


def test_repeated_rows_are_turns_of_their_own_and_no_rows_give_no_nodes(spark):
    table = spark.createDataFrame([(1, 0, "user", "hi")] * 3, SCHEMA)
    assert sorted(r.depth for r in prefix_nodes(table).collect()) == [0, 1, 2, 3]
    assert prefix_nodes(table.limit(0)).count() == 0


def test_double_array_finds_its_sequences_and_no_others():
    r = random.Random(4)
    stored = sorted({tuple(r.randint(1, 300) for _ in range(r.randint(1, 4))) for _ in range(3000)})
    trie = pack(np.array([t for s in stored for t in s]), np.array([len(s) for s in stored]))

    def found(sequence):
        node = np.zeros(1, np.int64)
        for turn in sequence:
            node = trie.step(node, np.array([turn]))
            if node[0] < 0:
                return False
        return True

    beginnings = {s[:k] for s in stored for k in range(len(s) + 1)}
    assert all(map(found, stored))
    assert all(found(s) == (s in beginnings) for s in (tuple(r.randint(1, 300) for _ in range(2)) for _ in range(2000)))
