"""The conversation trie against brute force, on short chats made up for the test."""

import hashlib
import random

import pytest

from placeweave.llm import blocks, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, owner string, depth string, a string"


def made_up_chats(seed=3, count=80):
    rand = random.Random(seed)
    rows = []
    for ident in range(count):
        size = rand.choice([1, 2, 3, 3, 4, 9])
        for turn in range(size):
            text = rand.choice(["hello", "hello", "yes", "", None, "é" * rand.randint(1, 3)])
            rows.append((ident, turn, ["user", "assistant"][turn % 2], text))
    rows += [(ident, turn, "user", "all the same") for ident in range(200, 260) for turn in range(3)]
    rows += [(300, None, None, None), (300, 1, "user", "late"), (301, None, "", ""), (302, 5, "user", "x" * 20_000), (None, 1, "user", "lost")]
    return rows + [(303, 1, "user", "again"), (303, 1, "user", "again")]


def brute_force(rows, turnless):
    chats = {ident: [] for ident in turnless}
    for ident, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        chats.setdefault(ident, []).append((role or "", text or ""))
    members = {}
    for ident, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(ident)
    out = set()
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        inner = {m[:-1] for m in members if m}
        ends = ",".join(str(i) for i in sorted(ids) if len(chats[i]) == len(node))
        out.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(m[:-1] == node for m in members if m),
            sum(m not in inner for m in below), sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


def trie(spark, rows, turnless):
    table = spark.createDataFrame([(*r, "x", "y", None) for r in rows], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in turnless], "conv_id long") if turnless else None
    nodes, ends = prefix_trie.prefix_trie(table, ids)
    digests = {(r["owner"], r["depth"]): r["sha256"] for r in prefix_trie.member_digests(ends, run=7).collect()}
    empty = hashlib.sha256().hexdigest()
    return [(*r, digests.get((r["owner"], r["depth"]), empty)) for r in nodes.collect()]


@pytest.mark.parametrize("hot", [blocks.HOT_KEYS, 3])
def test_nodes_equal_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(blocks.spread_lookup, "__defaults__", (hot,))
    rows, turnless = made_up_chats(), [-5, 7, 900, 901]
    found = trie(spark, rows, turnless)
    assert len(found) == len(set(found)) and set(found) == brute_force(rows, turnless)


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "may_repeat", lambda bitmap, hashes: hashes % 3 > 0)
    rows = [(i, t, "user", f"{i} {t}") for i in range(30) for t in range(6)]
    assert set(trie(spark, rows, [])) == brute_force(rows, [])


def test_no_conversations_give_no_nodes(spark):
    assert trie(spark, [(None, 1, "user", "lost")], []) == []
