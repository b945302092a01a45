"""The tree of conversations against one built of plain dictionaries; all turns are made up for the test."""

import hashlib
import random
import re

import numpy as np

from dimloom.llm.trie import DoubleArray, prefix_nodes


def plain_tree(conversations):
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        yield node
        for child in children.get(node, []):
            yield from below(child)

    def saved(node):
        return (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0

    rows = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children.get(node, [])),
                     sum(x not in children for x in below(node)), sum(map(saved, below(node))), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def test_nodes_equal_a_plain_tree(spark):
    rng = random.Random(4)
    turns = [("user", "hi  there"), ("user", "hi"), ("", "hi"), ("us", "erhi"), ("assistant", ""), ("user", "a b\tc d e")]
    made = {i: [rng.choice(turns[: rng.choice([2, 6])]) for _ in range(rng.randint(0, 6))] for i in range(-40, 400)}
    made |= {i: [turns[0]] * 3 for i in range(1_000, 1_300)}  # a large group of copies
    made[5_000], made[5_001] = [turns[1]] * 90, [turns[1]] * 88 + [turns[0]]
    rows = [(c, d if d else None, role or None, text or None, "x") for c, x in made.items() for d, (role, text) in enumerate(x)]
    rows.append((None, 1, "user", "of no conversation", "x"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*made, None]], "conv_id long")
    got = sorted((tuple(r) for r in prefix_nodes(table, ids).collect()), key=repr)
    assert got == plain_tree(made)


def test_no_conversation_no_node(spark):
    assert prefix_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_double_array_finds_each_child_and_no_other():
    rng = np.random.default_rng(5)
    parent, edge, seen = [0], [0], set()
    while len(parent) < 3_000:
        at, e = int(rng.integers(0, len(parent)) if rng.random() < 0.5 else rng.integers(0, 3)), int(rng.integers(0, 900))
        if at < len(parent) and (at, e) not in seen:
            seen.add((at, e))
            parent.append(at)
            edge.append(e)
    parent, edge = np.array(parent), np.array(edge)
    tree = DoubleArray(parent, edge)
    assert len(set(tree.place.tolist())) == len(parent)
    assert (tree.step(tree.place[parent[1:]], edge[1:]) == tree.place[1:]).all()
    for at, e in zip(rng.integers(0, 3_000, 2_000).tolist(), rng.integers(0, 900, 2_000).tolist()):
        assert (tree.step(tree.place[[at]], np.array([e]))[0] >= 0) == ((at, e) in seen)
