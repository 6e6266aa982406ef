"""The conversation trie against one built turn by turn in Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from postflow.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"
DIGEST = hashlib.sha256


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """(conv_id, depth, parent's conv_id, members, children, leaves, saved bytes, digest of ends) by walking every beginning."""
    members: dict[tuple, list[int]] = {(): []}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(o[: len(m)] == m and len(o) > len(m) for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = sorted(c for c in convs if len(talks[c]) == len(node))
        parent = min(members[node[:-1]], default=None) if node else None
        rows.add((min(convs, default=None), len(node), parent, len(convs), len(children), len(leaves), saved, DIGEST(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def built(trie: prefix_trie.Trie) -> list[tuple]:
    found = trie.nodes.join(prefix_trie.end_digests(trie.ends), "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(DIGEST(b"").hexdigest())))
    return [tuple(r) for r in found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256").collect()]


def rows_of(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(conv, n, *turn) for conv, turns in talks.items() for n, turn in enumerate(turns)]


@pytest.mark.parametrize("hot", [1000, 2])
def test_trie_equals_turn_by_turn(spark, monkeypatch, hot):
    monkeypatch.setattr(prefix_trie, "HOT", hot)
    monkeypatch.setattr(prefix_trie, "IDS_AT_A_TIME", 3)
    # made-up turns: siblings that part inside a block, at its end and after it; copies; a beginning of others; one long talk
    say = [("user" if n % 2 == 0 else "assistant", f"turn é {n}") for n in range(40)]
    talks = {i: say[: 3 + i] for i in range(7)}
    talks |= {10 + i: say[:i] + [("user", f"other {i % 3}")] + say[i + 1 : 9] for i in range(9)}
    talks |= {30 + i: say[:4] for i in range(8)} | {50: say, 51: say[:39] + [("", "")], 60: [("user", "turn é"), ("", "")], 61: []}
    turns = spark.createDataFrame(rows_of(talks), TURNS)
    ids = spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id long")
    found = built(prefix_trie.build(turns, ids))
    assert len(found) == len(set(found)) and set(found) == plain_trie(talks)


def test_trie_of_odd_rows(spark):
    # made-up turns: repeated rows, no number, null role or text, a role that ends as the text begins, no conversation
    rows = [(1, None, "a", "x"), (1, 0, None, None), (1, 0, None, None), (2, 5, "a", "x"), (2, 7, "", ""), (3, 1, "ax", ""), (None, 1, "a", "x")]
    turns = spark.createDataFrame(rows, TURNS).withColumns({"block": F.lit(1), "key": F.lit("k"), "digest": F.lit(None)})
    talks = {1: [("a", "x"), ("", ""), ("", "")], 2: [("a", "x"), ("", "")], 3: [("ax", "")]}
    assert set(built(prefix_trie.build(turns))) == plain_trie(talks)
    assert set(built(prefix_trie.build(turns.limit(0)))) == plain_trie({})
