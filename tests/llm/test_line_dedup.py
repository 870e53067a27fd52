from __future__ import annotations

from motorlake.llm.line_dedup import remove_repeated_lines


def by_definition(rows: list[tuple[int, str]]) -> dict[int, str]:
    """One pass in id order; ids are unique and no line is blank."""
    seen, out = set(), {}
    windows = [(i, at, tuple(t.split("\n")[at : at + 3])) for i, t in rows for at in range(len(t.split("\n")) - 2)]
    covered = {i: set() for i, _ in rows}
    for i, at, window in sorted(windows):
        if window in seen:
            covered[i].update((at, at + 1, at + 2))
        seen.add(window)
    for i, text in rows:
        out[i] = "\n".join(x for at, x in enumerate(text.split("\n")) if at not in covered[i])
    return out


def test_matches_definition(spark):
    import random

    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choice("abcd") for _ in range(rng.randint(1, 9)))) for i in range(60)]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == by_definition(rows)


def test_odd_rows(spark):
    shared = "one\ntwo\nthree\nfour"
    rows = [
        (1, f"{shared}\nfive", "x"),
        (2, f"own\n{shared}\n\nlast", "x"),
        (3, "one\ntwo", "x"),
        (4, None, "x"),
        (5, "", None),
        (6, f"  one\n\ntwo \nthree\nfour", "x"),
        (None, "n1\nn2\nn3", "x"),
        (7, "n1\nn2\nn3", "x"),
        (8, "s\ns\ns\ns", "x"),
        (8, "s\ns\ns\ns", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _hash string")
    out = remove_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_removed_lines"]
    found = sorted(((r.doc_id or 0, r.text, r.n_removed_lines) for r in out.collect()), key=str)
    assert found == sorted(
        [
            (1, f"{shared}\nfive", 0),
            (2, "own\nlast", 4),
            (3, "one\ntwo", 0),
            (4, None, 0),
            (5, "", 0),
            (6, "", 4),
            (0, "n1\nn2\nn3", 0),
            (7, "", 3),
            (8, "s", 3),
            (8, "s", 3),
        ],
        key=str,
    )
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_passages_inside_lines(spark):
    """Texts of numbered words, made up for the test."""
    shared = [f"s{i}" for i in range(60)]
    rows = [
        (1, "a b " + " ".join(shared) + " c d"),
        (2, "e f  " + " ".join(shared[:50]) + " g\nh"),
        (3, "e " + " ".join(shared[11:]) + " g"),
        (4, "i\n" + " ".join(shared[:30]) + "\n\n" + " ".join(shared[30:]) + "\nj"),
        (5, " ".join(shared)),
        (6, "k " + " ".join(shared[:20]) + "\n" + " ".join(shared[20:])),
    ]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in found} == {
        1: (rows[0][1], 0),
        2: ("e f  g\nh", 0),
        3: (rows[2][1], 0),
        4: ("i\nj", 2),
        5: ("", 1),
        6: ("k", 1),
    }


def test_passages_match_definition(spark):
    import random

    rng = random.Random(5)
    pool = [[str(rng.randint(0, 9)) for _ in range(400)] for _ in range(3)]
    rows = []
    for i in range(80):
        words = []
        for _ in range(rng.randint(1, 4)):
            part, start = rng.choice(pool), rng.randint(0, 330)
            words += [*part[start : start + rng.randint(30, 70)], f"own{rng.random()}"]
        rows.append((i, " ".join(words)))
    seen, want = set(), {}
    for i, text in rows:
        words, gone = text.split(), set()
        for at in range(len(words) - 49):
            passage = tuple(words[at : at + 50])
            if passage in seen:
                gone.update(range(at, at + 50))
            seen.add(passage)
        want[i] = [w for at, w in enumerate(words) if at not in gone]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text.split() for r in found} == want
    assert any(len(want[i]) < len(text.split()) for i, text in rows)


def test_columns_of_any_name_stay(spark):
    rows = [(1, "a\nb\nc", 7, "x"), (2, "a\nb\nc\nd", 8, "y")]
    docs = spark.createDataFrame(rows, "_id long, _text string, _starts long, _key0 string")
    docs = docs.withColumn("_places", docs._id).withColumn("_text_hash", docs._id).withColumn("c1", docs._id)
    found = remove_repeated_lines(docs, "_id", "_text").orderBy("_id").collect()
    assert [tuple(r) for r in found] == [(1, "a\nb\nc", 7, "x", 1, 1, 1, 0), (2, "d", 8, "y", 2, 2, 2, 3)]
