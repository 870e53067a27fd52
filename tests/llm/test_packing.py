from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from motorlake.llm import mixture_packing
from motorlake.llm.mixture_packing import Schedule, pack_mixture
from motorlake.llm.token_matrix import best_fit_decreasing, pack_token_matrix
from motorlake.llm.tokens import token_encoder


def test_long_white_space_keeps_its_ids(spark):
    encode = token_encoder(spark)
    short, long = (encode("é" + " " * n + "x").tolist() for n in (1000, 1_200_000))
    assert long[:2] == short[:2] and long[-1] == short[-1]
    # Every run but its last space is made of space tokens.
    assert set(long[2:-1]) == set(short[2:-1])


def test_schedule_is_deficit_round_robin():
    tokens, weights = np.array([900, 410, 77, 30]), np.array([64, 30, 6, 2])
    schedule = Schedule(tokens, weights, 64, 8)
    due = sorted(((2 * k + 1) / w, q, k) for q, w in enumerate(weights) for k in range(tokens[q] // 8))
    want = {(q, k): place for place, (_, q, k) in enumerate(due)}
    for q in range(4):
        slots = np.arange(tokens[q] // 8)
        assert schedule.slot_places(q, slots).tolist() == [want[q, k] for k in slots]


def test_any_cut_fills_all_sequences_but_the_last():
    rng = random.Random(4)
    for _ in range(60):
        queues = [[rng.choice([1, 3, 17, 64, 200]) for _ in range(rng.randint(0, 12))] for _ in range(rng.randint(1, 6))]
        tokens = np.array([sum(q) for q in queues])
        schedule = Schedule(tokens, np.maximum(1, tokens), 32, rng.choice([1, 8, 32]))
        used = defaultdict(list)
        for number, lengths in enumerate(queues):
            if not lengths:
                continue
            lengths = np.array(lengths)
            doc, start, length, sequence, offset = schedule.pieces(number, np.cumsum(lengths) - lengths, lengths)
            for d, n in enumerate(lengths):
                own = sorted(zip(start[doc == d], length[doc == d]))
                assert own[0][0] == 0 and sum(x for _, x in own) == n
                assert all(a + x == b for (a, x), (b, _) in zip(own, own[1:]))
            for s, o, n in zip(sequence, offset, length):
                used[s].append((o, n))
        total = tokens.sum()
        assert sorted(used) == list(range(len(used)))
        for sequence, pieces in used.items():
            end = 0
            for offset, n in sorted(pieces):
                assert offset == end
                end += n
            assert end == 32 if sequence < total // 32 else end.bit_count() == 1


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice(["alpha", "Beta,", "é", "\n"]) for _ in range(rng.randint(0, 900))), rng.choice("aaab"), 0) for i in range(120)]
    rows += [(200, None, None, 0), (201, "", "c", 0), (201, "", "c", 0), (None, "x <|endoftext|> y", "a", 0), (202, "long " * 9000, "b", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, length int").repartition(5)


def ids_of(spark, row, end):
    return np.append(token_encoder(spark)(row.text or ""), np.uint16(end))


def test_same_ids_as_the_tokenizers_library(spark):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("It's  odd \n\n text\t<|endoftext|> ünï ½ 12,000", "", " ", "\u0000a​ 日本"):
        assert token_encoder(spark)(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("limit", [0, 100_000])
def test_mixture_round_trip(spark, docs, monkeypatch, limit):
    monkeypatch.setattr(mixture_packing, "BROADCAST_ROWS", limit)
    packed = pack_mixture(docs, length=256, quantum=16).collect()
    left = Counter()
    for row in docs.collect():
        ids = ids_of(spark, row, 1).astype("<u4")
        left[row.doc_id] += len(ids)
        if row.doc_id == 202:
            long = ids
    for p in packed:
        left[p.doc_id] -= p.length
        if p.doc_id == 202:
            assert p.ids_crc32 == zlib.crc32(long[p.start : p.start + p.length]) and p.doc_tokens == len(long)
    assert not any(left.values())
    fill = Counter()
    for p in packed:
        fill[p.sequence_id] += p.length
    assert all(n == 256 or n.bit_count() == 1 for n in fill.values())
    assert pack_mixture(docs.limit(0)).count() == 0


def test_windows_keep_target_shares(spark, docs):
    source = {r.doc_id: r.source for r in docs.collect()}
    share = defaultdict(Counter)
    for p in pack_mixture(docs, targets={"a": 1.0, "b": 1.0}, length=256, quantum=16).collect():
        share[p.sequence_id][source[p.doc_id]] += p.length
    for sequence in range(20):
        assert abs(share[sequence]["a"] - share[sequence]["b"]) <= 32


@pytest.mark.parametrize("ordered", [1 << 24, 3000])
def test_many_sources_mix(spark, monkeypatch, ordered):
    """Made-up texts: 70 sources of 1,200 words, 60 of 600, and a tiny one that has a target."""
    monkeypatch.setattr(mixture_packing, "ORDERED_TOKENS", ordered)
    rows = [(1000 * s + d, "long " * 300, f"s{s:03}") for s in range(130) for d in range(4 if s < 70 else 2)]
    rows.append((999_999, "long " * 250, "tiny"))
    many = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    packed = pack_mixture(many, targets={"tiny": 0.1}, length=2048, quantum=16).collect()
    source, text = ({r[0]: r[i] for r in rows} for i in (2, 1))
    ids = {t: np.append(token_encoder(spark)(t), np.uint16(1)).astype("<u4") for t in set(text.values())}
    pieces, fill, share = defaultdict(list), defaultdict(list), defaultdict(Counter)
    for p in packed:
        own = ids[text[p.doc_id]]
        assert p.doc_tokens == len(own) and p.ids_crc32 == zlib.crc32(own[p.start : p.start + p.length])
        pieces[p.doc_id].append((p.start, p.length))
        fill[p.sequence_id].append((p.offset, p.length))
        share[p.sequence_id][source[p.doc_id]] += p.length
    for found, size in [(x, len(ids[text[i]])) for i, x in pieces.items()] + [(x, None) for x in fill.values()]:
        end = 0
        for start, n in sorted(found):
            assert start == end
            end += n
        assert end == size or size is None and (end == 2048 or end.bit_count() == 1)
    assert set(pieces) == set(text)
    assert share[0]["tiny"] > 150
    total = sum(len(ids[t]) for t in text.values())
    tokens = Counter()
    for i, t in text.items():
        tokens[source[i]] += len(ids[t])
    for sequence in range(total // 2048 - 1):
        for name in set(source.values()) - {"tiny"}:
            assert abs(share[sequence][name] - 2048 * tokens[name] / total) <= 3 * 16


def test_best_fit_decreasing_by_definition():
    rng = random.Random(6)
    for _ in range(50):
        lengths = np.array([rng.randint(1, 40) for _ in range(rng.randint(1, 60))])
        free = []
        for n in sorted(lengths, reverse=True):
            fits = [i for i, x in enumerate(free) if x >= n]
            best = min(fits, key=lambda i: free[i], default=None)
            if best is None:
                free.append(40 - n)
            else:
                free[best] -= n
        rows = best_fit_decreasing(lengths, 40)
        assert sorted(x for row in rows for x in row) == list(range(len(lengths)))
        assert sorted(40 - lengths[row].sum() for row in rows) == sorted(free)


def test_matrix_round_trip(spark, docs):
    found = defaultdict(dict)
    rows = pack_token_matrix(docs, length=256).collect()
    for row in rows:
        ids, positions = np.frombuffer(row.input_ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(positions) == 256 and len(row.cu_seqlens) == len(row.doc_ids) + 1
        for doc, start, a, b in zip(row.doc_ids, row.doc_starts, row.cu_seqlens, row.cu_seqlens[1:]):
            found[doc][start] = ids[a:b]
            assert positions[a:b].tolist() == list(range(b - a))
    for row in docs.collect():
        parts = found[row.doc_id]
        assert np.concatenate([parts[k] for k in sorted(parts)]).tolist() == ids_of(spark, row, 50256).tolist()
    assert pack_token_matrix(docs.limit(0)).count() == 0
