"""The trie over conversations against sets of all beginnings. The chat turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from staffline.llm.conversation_trie import TernaryTree, conversation_trie, median_first


def all_beginnings(conversations):
    members = defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    below = lambda node: [m for m in members if m[:len(node)] == node]
    children = {node: [m for m in members if len(m) == len(node) + 1 and m[:-1] == node] for node in members}
    return sorted((
        min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
        sum(not children[m] for m in below(node)),
        sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below(node) if m),
        hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node)).encode()).hexdigest())
        for node, ids in members.items())


@pytest.mark.parametrize("turns_per_shard", [1_000_000, 60, 7])
def test_trie_equals_all_beginnings(spark, turns_per_shard):
    rng = random.Random(turns_per_shard)
    turns = [("user", "Hi"), ("user", "Hé"), ("assistant", "Hi"), ("", "Long " * 9), ("user", "")]
    logs = {i: [rng.choice(turns[:2]) if n < 2 else rng.choice(turns) for n in range(rng.choice([1, 2, 3, 6]))] for i in range(60)}
    logs |= {i: [turns[0], turns[2]] for i in range(100, 140)} | {200: [turns[1]] * 40, 201: [], -5: []}
    rows = [(i, n, r or None, t or None, 1, "x") for i, log in logs.items() for n, (r, t) in enumerate(log)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows + [(None, 1, "user", "nobody's", 1, "x")],
                                  "conv_id bigint, turn bigint, role string, text string, code int, key string")
    ids = spark.createDataFrame([(i,) for i in [*logs, None]], "conv_id bigint")
    nodes, dictionary = conversation_trie(frame, ids, turns_per_shard)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, nodes.select(columns).collect())) == all_beginnings(logs)
    assert {(r.role, r.text) for r in nodes.join(dictionary, "code").select("role", "text").collect()} == set(turns)
    assert conversation_trie(frame.limit(0))[0].count() == 0


def test_sorted_keys_give_a_balanced_tree():
    tree = TernaryTree()
    for i in median_first(1000):
        tree.insert([i])
    depth, level = 0, [tree.equal[0]]
    while level:
        depth, level = depth + 1, [n for m in level for n in (tree.low[m], tree.high[m]) if n >= 0]
    assert depth == 10 and [tree.code[n] for n, _, _ in tree.in_order()][1:] == list(range(1000))
