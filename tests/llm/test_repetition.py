from __future__ import annotations

import random
import tracemalloc
from collections import defaultdict

from motorlake.llm.repetition import RepetitionLimits, keep_unrepetitive, measure_repetition, score_repetition


def by_definition(text: bytes, window: int = 8) -> tuple[int, int, int]:
    words, covered, longest, seen = text.split(), set(), 0, defaultdict(list)
    for i in range(len(words) - window + 1):
        seen[tuple(words[i : i + window])].append(i)
    for starts in seen.values():
        if len(starts) > 1:
            covered.update(x for i in starts for x in range(i, i + window))
    for i in range(len(words)):
        for j in range(i + 1, len(words)):
            k = 0
            while j + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            longest = max(longest, k)
    return len(words), len(covered), longest


def test_matches_definition_on_random_texts():
    rng = random.Random(5)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randint(0, 50))).encode() for _ in range(150)]
    texts += [b"", b"a", b"x " * 90, b"\n \t", " ".join(map(str, range(40))).encode()]
    n_words, _, _, _, n_repeat, longest, _, _ = measure_repetition(texts)
    assert [by_definition(t) for t in texts] == list(zip(n_words, n_repeat, longest))


def test_counts_and_verdicts(spark):
    unique = " ".join(f"w{i}" for i in range(600))
    long_repeat = " ".join(f"r{i}" for i in range(60))
    rows = [
        (1, unique, 0),
        (2, None, 0),
        (3, "", 0),
        (4, "one é two\none é two\n\n\n# $x", 0),
        (5, f"{long_repeat} {unique} {long_repeat}", 0),
        (6, "a b c d e f g h i " * 9, 0),
        (None, unique, 0),
        (1, unique, 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    found = score_repetition(docs, RepetitionLimits(longest_percent=5)).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert by_id[1].kept and by_id[None].kept and by_id[1].n_words == 600
    assert by_id[2].n_words == by_id[3].n_words == 0 and by_id[2].base_failed and not by_id[3].kept
    assert (by_id[4].n_words, by_id[4].word_chars, by_id[4].n_symbols, by_id[4].n_dup_lines) == (8, 17, 2, 1)
    assert not by_id[5].base_failed and not by_id[5].kept and by_id[5].longest_repeat == 60
    assert by_id[6].base_failed and by_id[6].n_repeat_words == 81
    kept = keep_unrepetitive(docs, RepetitionLimits(longest_percent=5))
    assert kept.schema == docs.schema and sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "None"]
    assert score_repetition(docs.limit(0)).count() == 0


def test_very_long_texts_take_little_memory():
    n = 500_000
    tracemalloc.start()
    n_words, word_chars, _, dup_lines, n_repeat, longest, _, _ = measure_repetition([b"word\n" * n, b"a b"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (n_words[0], word_chars[0], dup_lines[0], n_repeat[0], longest[0]) == (n, 4 * n, n - 1, n, n - 1)
    assert peak < 100 * n


def test_long_repeats_end_at_the_first_difference():
    passage = [f"w{i}" for i in range(5000)]
    text = " ".join([*passage, "x", *passage[:4321], "y", *passage[100:3000]])
    n_words, _, _, _, n_repeat, longest, _, _ = measure_repetition([text.encode()])
    assert (n_words[0], n_repeat[0], longest[0]) == (12223, 2 * 4321 + 2900, 4321)
