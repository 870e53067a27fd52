"""The tree of conversation beginnings against one built turn by turn.  All turns are made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from motorlake.llm import prefix_trie as P

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(turns, extra=()):
    """Nodes by their whole path, with totals added up along every path."""
    talks = {c: [] for c in extra}
    for conv, turn, role, text in turns:
        if conv is not None:
            talks.setdefault(conv, []).append(((turn is not None, turn or 0, role or ""), (role or "", text or "")))
    talks = {c: tuple(t for _, t in sorted(rows)) for c, rows in talks.items()}
    members = {}
    for conv, path in talks.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    children = {node: 0 for node in members}
    for node in members:
        if node:
            children[node[:-1]] += 1
    totals = {node: [0, 0] for node in members}
    for node, convs in members.items():
        words = len(node[-1][1].encode().split()) if node else 0
        for depth in range(len(node) + 1):
            totals[node[:depth]][0] += not children[node]
            totals[node[:depth]][1] += (len(convs) - 1) * words
    return sorted(
        (
            min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], *totals[node],
            sha256(",".join(str(c) for c in sorted(convs) if talks[c] == node).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def sample():
    rng = random.Random(3)
    turns = []
    for conv in range(120):
        turns += [(conv, t, rng.choice("ab"), " ".join("xy"[: rng.randrange(3)])) for t in range(rng.randrange(1, 7))]
    turns += [(500 + c, t, "a", f"same {t}") for c in range(60) for t in range(5)]  # copies
    turns += [(700, t, None, str(t)) for t in range(150)]  # one very long conversation
    turns += [(701, t, "", str(t)) for t in range(130)]
    turns += [(800, None, "b", "x"), (800, 0, "a", None), (801, 0, "b", "y"), (801, 0, "a", "z"), (None, 1, "a", "x")]
    return turns + [(802, 0, "a", "x"), (802, 0, "a", "x"), (803, 1, "u", "wide " * 200_000)]


@pytest.mark.parametrize("small", [1, 40, 1 << 17])
def test_equals_plain_trie(spark, monkeypatch, small):
    monkeypatch.setattr(P, "SMALL", small)
    monkeypatch.setattr(P, "SPAN", 16)
    turns = sample() if small > 1 else [r for r in sample() if r[0] != 701]
    df = spark.createDataFrame(turns, SCHEMA).withColumn("depth", F.lit("clash")).withColumn("span", F.lit(0)).repartition(6)
    extra = spark.createDataFrame([(-3,), (5,), (9000,), (9000,)], "conv_id long")
    found = P.prefix_trie(df, extra).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == plain_trie(turns, [-3, 5, 9000])


def test_empty_table_and_turnless(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert P.prefix_trie(none).count() == 0
    found = P.prefix_trie(none, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r) for r in found] == [(4, 0, None, 1, 0, 1, 0, sha256(b"4").hexdigest())]
