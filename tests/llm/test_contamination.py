from __future__ import annotations

import hashlib
import random
import re

import pytest

from motorlake.llm import contamination

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(WORD, lowered)


def by_definition(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        passage = words(passage)
        size = min(window, len(passage))
        for start in range(len(passage) - size + 1) if passage else ():
            for at in range(len(own) - size + 1):
                if own[at : at + size] == passage[start : start + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)


@pytest.mark.parametrize("limit", [0, 100_000])
def test_matches_definition(spark, monkeypatch, limit):
    monkeypatch.setattr(contamination, "BROADCAST_ROWS", limit)
    monkeypatch.setattr(contamination, "SLOTS", 16)
    rng = random.Random(8)
    letters = [*"abcdefgh", "É", "x1"]
    items = [(i, " ".join(rng.choice(letters) for _ in range(rng.choice([1, 2, 5, 9, 14])))) for i in range(25)]
    items += [(3, "a b c d e f"), (90, ""), (91, None), (None, "x1 É"), (10, items[10][1]), (10, items[10][1])]
    texts = ["--".join(rng.choice(letters) for _ in range(rng.randint(0, 60))).upper().replace("É", "É") for _ in range(60)]
    texts += [f"{' '.join(letters)} {p} {' '.join(letters)}" for _, p in items[:20]] + ["", None, "!!", texts[0]]
    docs = [(i, t, i) for i, t in enumerate(texts)] + [(None, texts[1], 0), (5, texts[2], 0), (5, texts[2], 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_words long")
    bench = spark.createDataFrame(items, "item_id long, text string")
    known = [(i, p) for i, p in items if i is not None]
    found = contamination.measure_contamination(frame, bench, window=5).collect()
    got = sorted(str((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated)) for r in found)
    assert got == sorted(str((i, *by_definition(t, known, 5))) for i, t, _ in docs)
    assert contamination.measure_contamination(frame.limit(0), bench).count() == 0
    assert not any(r.contaminated for r in contamination.measure_contamination(frame, bench.limit(0)).collect())


def test_near_passages(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"x {passage.replace('w9', 'other')} y"), (2, passage), (3, "w9 w9")], "doc_id long, text string")
    bench = spark.createDataFrame([("a", passage)], "item_id string, text string")
    found = {r.doc_id: (r.n_hit, r.n_near_items) for r in contamination.measure_contamination(docs, bench).collect()}
    assert found == {1: (0, 1), 2: (12, 0), 3: (0, 0)}
