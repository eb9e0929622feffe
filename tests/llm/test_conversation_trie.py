"""Trie nodes against a brute-force version.  All conversations are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from faretap.llm.conversation_trie import conversation_paths, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    out = set()
    for node, inside in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[: len(m)] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m)
        listed = ",".join(map(str, sorted(ends[node])))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(inside), len(node), parent, len(inside), len(children), len(leaves), saved, hashlib.sha256(listed.encode()).hexdigest()))
    return out


def table(spark, conversations):
    rows = [(c, i, role, text, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("shard_turns", [1, 7, 200_000])
def test_equals_brute_force_however_the_shards_are_cut(spark, shard_turns):
    rng = random.Random(3)
    conversations = {c: [(rng.choice("ua"), rng.choice(["a b", "c", "", "d e  f"])) for _ in range(rng.randrange(1, 6))] for c in range(-5, 150)}
    conversations |= {1000 + c: [("u", "hot start")] * 4 for c in range(2500)}
    conversations |= {9000 + c: [("u", "hot start")] * c for c in range(1, 40)}
    found = prefix_nodes(conversation_paths(table(spark, conversations)), shard_turns)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == brute_force(conversations)


def test_nulls_ties_and_conversations_without_turns(spark):
    rows = [
        (1, 2, "u", "last", ""), (1, None, None, "first", ""), (1, 0, "u", None, ""), (1, 0, "a", "z", ""), (1, 0, "a", "z", ""),
        (2, 5, "", "first", ""), (None, 0, "u", "nobody", ""),
    ]
    paths = conversation_paths(spark.createDataFrame(rows, SCHEMA))
    empty = spark.createDataFrame([(7, [])], paths.schema)
    found = {tuple(r) for r in prefix_nodes(paths.union(empty)).collect()}
    expected = {1: [("", "first"), ("a", "z"), ("a", "z"), ("u", ""), ("u", "last")], 2: [("", "first")], 7: []}
    assert found == brute_force(expected)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_nodes(conversation_paths(spark.createDataFrame([], SCHEMA))).count() == 0


def test_one_long_conversation(spark):
    turns = {1: [("u", f"word {i % 7}") for i in range(3000)], 2: [("u", f"word {i % 7}") for i in range(2990)]}
    found = prefix_nodes(conversation_paths(table(spark, turns)), 1)
    root = found.where("depth = 0").first()
    assert (root.n_convs, root.n_children, root.n_leaves, root.saved_tokens) == (2, 1, 1, 2 * 2990)
    assert found.count() == 3001
