"""The manifest equals one built level by level, and its proofs show changed rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from motorlake.llm import manifest as M


def H(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root and each leaf's siblings, worked out level by level."""
    proofs, level, owners = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(i, min(i + 2, len(level))) for i in range(0, len(level), 2)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    proofs[leaf] += [level[j] for j in run if j != i]
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        level = [H(*(level[i] for i in run)) for run in runs]
    return level[0], proofs


@pytest.mark.parametrize("leaves", [1, 2, 3, 5, 6, 7, 8, 13, 16, 21])
def test_log_positions(leaves):
    digests = [H(str(i)) for i in range(leaves)]
    height = (leaves - 1).bit_length()
    log = M.write_log(digests, height)
    root, proofs = plain_tree(digests)
    assert log[-1] == root and len(log) == sum(-(-leaves >> j) for j in range(height + 1))
    found = M.read_proofs(log, leaves, height)
    assert [[s[1:] for s in p if s] for p in found] == proofs


def _text(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


ROWS = [(i, f"text {i}", ["en", None, "de", "en", "en"][i % 5], "web", i) for i in range(61)] + [
    (7, "text 7", "de", "web", 7),
    (7, "text 7", "de", "web", 7),
    (None, "", "fr", None, 0),
    (100, None, "", "ü", None),
    (101, "long " * 300_000, "en", "web", 1),
]


@pytest.mark.parametrize("levels", [2, 12])
def test_equals_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(M, "LEVELS", levels)
    monkeypatch.setattr(M, "SEGMENT", 1 << levels)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumn("tree", F.lit("clash")).withColumn("digest", F.lit(1))
    received = M.record_digest(*(F.col(c) for c in ("doc_id", "source", "lang")), F.col("n_chars") + 1, F.col("text"))
    changed = F.col("doc_id") % 9 == 0
    found = M.manifest_report(M.build_manifest(docs, received=F.when(changed, received))).collect()

    groups: dict = {}
    for doc_id, text, lang, source, n_chars in ROWS:
        leaf = H(*map(_text, (doc_id, source, lang, n_chars, text)))
        groups.setdefault(lang, []).append(((doc_id is not None, doc_id or 0), leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for _, leaf in sorted(groups[g])]) for g in order}
    root, above = plain_tree([trees[g][0] for g in order])
    expected = []
    for i, g in enumerate(order):
        for ((known, doc_id), leaf), proof in zip(sorted(groups[g]), trees[g][1], strict=True):
            expected.append((str(doc_id if known else None), leaf, trees[g][0], root, H(*proof, *above[i])))
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == sorted(expected)
    assert all(r.verified == (r.doc_id is None or r.doc_id % 9 != 0) for r in found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert M.manifest_report(M.build_manifest(docs)).count() == 0
