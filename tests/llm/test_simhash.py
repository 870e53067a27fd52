from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from motorlake.llm import simhash
from motorlake.llm.components import connected_components


def smallest_reachable(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprint_is_a_majority_vote():
    words = "The quick  Brown\tfox jumps over the lazy dog É".split()
    text = " \n".join(words).encode()
    lower = [w.encode().lower() for w in words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(lower[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(b"A b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(b" \n") == 0


def test_hashes_equal_spark_xxhash64(spark):
    value = spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0]
    assert simhash.fingerprint(b"A B C") == value % (1 << 64)


def test_near_fingerprints_share_a_key():
    rng, errors = random.Random(1), simhash.near_errors()
    for _ in range(400):
        a = rng.getrandbits(64)
        others = [a ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (0, 1, 2)]
        keys = simhash.golay_keys(np.array([a, *others], np.uint64), errors)
        assert all(set(keys[0]) & set(k) for k in keys[1:])


def test_links_connect_what_pairs_do(spark, monkeypatch):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(60)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    for bits in (0, 1, 2):
        pairs = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= bits]
        want = smallest_reachable(signed, pairs)
        for crowded in (2, 1000):
            monkeypatch.setattr(simhash, "PAIRED_KEY", crowded)
            frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
            found = connected_components(simhash.fingerprint_links(frame, bits)).collect()
            assert {**{v: v for v in signed}, **{r.node: r.root for r in found}} == want


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (201, 200), (200, 201)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = smallest_reachable({x for e in edges for x in e}, edges)
    assert {r.node: r.root for r in found} == want and len(found) == len(want)


def test_groups_and_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text, 1), (3, text.upper(), 1), (9, text + " end", 1), (1, "other words here", 1), (7, None, 1), (8, " ", 1)]
    rows += [(None, text, 1), (1, "other words here", 1), (None, "alone is this", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    groups = {(r.doc_id, r.component_id) for r in found}
    assert {(5, 3), (3, 3), (None, 3), (1, 1), (7, 7), (8, 7), (None, None)} <= groups
    assert {r.fingerprint for r in found if r.doc_id in (7, 8)} == {"0" * 16}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
