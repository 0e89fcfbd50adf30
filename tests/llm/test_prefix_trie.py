"""The trie of conversations against one that lists every opening. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from eventflow.llm import prefix_trie

SCHEMA = "conv_id bigint, turns array<struct<role:string,text:string,name:string>>, name string, words int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def listed(conversations):
    """Every node, by listing the members of every opening."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, turns in sorted(conversations.items()):
        for k in range(len(turns) + 1):
            members[turns[:k]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for k in range(len(node) + 1):
            leaves[node[:k]] += not children[node]
            saved[node[:k]] += (len(own) - 1) * len(node[-1][1].split()) if node else 0
    ends = lambda node: ",".join(str(i) for i in members[node] if len(conversations[i]) == len(node))
    return {
        (own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node], hashlib.sha256(ends(node).encode()).hexdigest())
        for node, own in members.items()
    }


@pytest.mark.parametrize("held, joined", [(200_000, 10_000), (40, 3)])
def test_openings(spark, held, joined, monkeypatch):
    monkeypatch.setattr(prefix_trie, "HELD", held)
    monkeypatch.setattr(prefix_trie, "JOINED", joined)
    pick = random.Random(4)
    conversations = {i: tuple((pick.choice(["user", ""]), pick.choice(["hi", "a b  c", ""])) for _ in range(pick.choice([0, 1, 2, 5, 9]))) for i in range(150)}
    long = tuple(("user", f"turn {k // 2}") for k in range(900))
    conversations |= {200: long, 201: long[:700], 202: (*long[:513], ("user", "no")), 203: long}
    conversations |= {300 + i: (("system", "the same for all"),) for i in range(60)}
    rows = [(i, [(r or None, t or None, "x") for r, t in turns] or None, "n", 1) for i, turns in conversations.items()]
    got = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {tuple(r[k] for k in COLUMNS) for r in got} == listed(conversations) and len(got) == len(listed(conversations))


def test_exit_nodes():
    pick = random.Random(5)
    trie, known = prefix_trie.ZFastTrie(), []
    for _ in range(400):
        letters = "".join(pick.choices("ab", weights=[5, 1], k=pick.randint(0, 40)))
        names = [prefix_trie.ROOT, *(hashlib.md5(letters[:k].encode()).digest() for k in range(1, len(letters) + 1))]
        shared = max((k for other in known for k in range(min(len(other), len(names))) if other[k] == names[k]), default=0)
        node = trie.exit_node(names)
        assert (node.parent.depth if node.parent else -1) < max(shared, 1) and shared <= node.depth and node.names[shared] == names[shared]
        trie.insert(names, [0] * len(names), 1, 1)
        known.append(names)


def test_repeated_null_and_no_rows(spark):
    hi, bye = [("user", "hi", None)], [("user", "bye", None)]
    odd = spark.createDataFrame([(None, hi, None, None), (5, hi, None, None), (5, hi, None, None), (6, hi, None, None), (6, bye, None, None)], SCHEMA)
    rows = prefix_trie.conversation_trie(odd).collect()
    root = next(r for r in rows if r["depth"] == 0)
    assert (root["conv_id"], root["n_convs"]) == (None, 3) and sum(r["n_convs"] for r in rows if r["depth"] == 1) == 3
    assert prefix_trie.conversation_trie(odd.limit(0)).count() == 0
