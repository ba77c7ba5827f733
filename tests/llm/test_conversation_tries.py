"""The trie of conversations against a plain version, cut into shards of any size."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from clickwise.llm import conversation_tries

TURNS = "conv_id long, turn long, role string, text string, copies string, node string"


def plain_nodes(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, who in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(who) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (
            min(who), len(node), min(members[node[:-1]]) if node else None, len(who), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(who) if len(convs[c]) == len(node)).encode()).hexdigest(),
        )
        for node, who in members.items()
    }


def found_nodes(turns, ids=None) -> list[tuple]:
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")
    return [tuple(r) for r in conversation_tries.conversation_trie(turns, ids).select(*columns).collect()]


@pytest.fixture(scope="module")
def made_up():
    """Made-up conversations: one common beginning, many equal ones, a very long one, one without turns, NULLs."""
    chance, convs = random.Random(2), {}
    for conv in range(-3, 220):
        start = [("user", "Hello, ä")] if conv % 3 else []
        convs[conv] = start + [(chance.choice(["user", "bot"]), chance.choice("abc")) for _ in range(chance.randrange(6))]
    convs |= {1000 + i: [("user", "the same"), ("bot", "")] for i in range(300)}
    convs[7] = [("user", str(i % 4)) for i in range(200)]
    convs[8] = convs[7][:150]
    convs[9] = []
    return convs


@pytest.mark.parametrize("turns_per_shard", [60, 400, 100_000])
def test_nodes_do_not_depend_on_shards(spark, monkeypatch, made_up, turns_per_shard):
    monkeypatch.setattr(conversation_tries, "TURNS_PER_SHARD", turns_per_shard)
    rows = [
        (conv, i or None, role, text or None, "own", "own") for conv, turns in made_up.items() for i, (role, text) in enumerate(turns)
    ]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in made_up] * 2, "conv_id long")
    found = found_nodes(spark.createDataFrame([*rows, (None, 0, "user", "no id", None, None)], TURNS).repartition(4), ids)
    assert len(found) == len(set(found))
    assert set(found) == plain_nodes(made_up)


def test_no_conversations(spark):
    assert found_nodes(spark.createDataFrame([], TURNS)) == []


def test_double_array_finds_what_was_added():
    trie = conversation_tries.DoubleArray()
    nodes, chance = {0: {}}, random.Random(6)
    while len(nodes) < 3_000:
        parent = chance.choice([n for n, children in nodes.items() if not children])
        turns = sorted(chance.sample(range(500), chance.choice([1, 1, 1, 2, 40])))
        trie.add_children(parent, turns)
        nodes[parent] = {t: trie.base[parent] + t for t in turns}
        assert not set(nodes[parent].values()) & set(nodes)
        nodes |= {child: {} for child in nodes[parent].values()}
    assert all(trie.check[child] == parent for parent, children in nodes.items() for child in children.values())
