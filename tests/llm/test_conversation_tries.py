"""The conversation trie against a plain dictionary of openings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import conversation_tries
from blotter.llm.conversation_tries import DoubleArray, code_turns, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, n int, shard int, key string, turns int"


def _expected(conversations: dict[int, tuple]) -> set[tuple]:
    """All nodes, for conversations given as tuples of (role, text)."""
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    parent = lambda node: members[node[:-1]][0] if node else None
    return {(ids[0], len(node), parent(node), len(ids), len(children[node]), leaves[node], saved[node], digest(ends[node])) for node, ids in members.items()}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    # Made-up chat turns: few different ones, so that openings recur, and one conversation that a third of all repeat.
    rng = random.Random(2)
    turns = [(role, f"{word} " * n) for role in ("user", "assistant", None) for word, n in (("hello", 1), ("go on", 2), ("", 1), (None, 0), ("x", 9000))]
    rows = []
    for conv_id in range(300):
        picked = [turns[0], turns[6], turns[1]] if conv_id % 3 == 0 else rng.choices(turns, k=rng.randint(1, 6))
        rows += [(conv_id * 40_000, None if i == 0 else i, role, text) for i, (role, text) in enumerate(picked)]
    rows += [(7, i % 60, "user", f"turn {i}") for i in range(120)]  # long, with two rows for each turn
    return [(*row, 1, 2, "k", 3) for row in [*rows, rows[5], (None, 1, "user", "nobody's")]]


def _conversations(rows: list[tuple]) -> dict[int, tuple]:
    ordered = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            ordered[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    return {conv_id: tuple(turn[1:] for turn in sorted(turns)) for conv_id, turns in ordered.items()}


@pytest.mark.parametrize("trie_turns", [1 << 20, 40])
def test_nodes_match_brute_force(spark, rows, monkeypatch, trie_turns):
    monkeypatch.setattr(conversation_tries, "TRIE_TURNS", trie_turns)
    monkeypatch.setattr(conversation_tries, "ID_RANGE", 1 << 20)
    nodes = [tuple(r) for r in prefix_nodes(code_turns(spark.createDataFrame(rows, SCHEMA).repartition(5))).collect()]
    assert len(nodes) == len(set(nodes)) and set(nodes) == _expected(_conversations(rows))


def test_conversations_without_turns_end_at_the_root(spark):
    coded = code_turns(spark.createDataFrame([(4, 0, "user", "hi", 1, 2, "k", 3)], SCHEMA))
    none = F.array().cast(coded.schema["turns"].dataType)
    nodes = prefix_nodes(coded.union(coded.select(F.lit(3).cast("long"), none)))
    assert {tuple(r) for r in nodes.collect()} == _expected({3: (), 4: (("user", "hi"),)})
    assert prefix_nodes(coded.limit(0)).isEmpty()


def test_double_array_holds_exactly_its_edges():
    rng, trie = np.random.default_rng(0), DoubleArray(5000)
    nodes = np.zeros(1, np.int64)
    for _ in range(4):
        edges = np.unique(rng.choice(nodes, 3000) * trie.n_ids + rng.integers(0, trie.n_ids, 3000))
        parents, ids = edges // trie.n_ids, edges % trie.n_ids
        trie.add_level(parents, ids)
        nodes = trie.step(parents, ids)
        assert len(np.unique(nodes)) == len(edges)
    with pytest.raises(KeyError):
        trie.step(nodes[:1], np.array([1]))
