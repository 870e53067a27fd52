from __future__ import annotations

import os

import pytest

import corpus_pipeline


def words(prefix: str, n: int = 60) -> str:
    """Three lines of different words, made up for the test."""
    return "\n".join(" ".join(f"{prefix}{line}x{i}" for i in range(n // 3)) for line in range(3))


def test_every_stage_takes_effect(spark, scratch):
    rows = [
        (1, words("a"), "en", "s", 0),
        (2, f"{words('b')}\n{words('a')}", "en", "s", 0),
        (3, words("c") + "\n" + " ".join(f"t{i}" for i in range(900)), "en", None, 0),
        (4, words("d") + "\n" + " ".join(f"t{i}" for i in range(900)), None, "s", 0),
        (5, words("e") + " " + words("f"), "en", "s", 0),
        (6, "too short", "en", "s", 0),
        (7, None, "en", "s", None),
        (8, words("g", 9) * 9, "en", "s", 0),
        (None, words("h"), "en", "s", 0),
        (9, words("a"), "en", "s", 0),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, words("f"))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        assert stage(spark, docs.limit(0), scratch).count() == 0
        docs = spark.createDataFrame(out.collect(), schema)
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(left["quality_rules"]) == {1, 2, 3, 4, 5, 9, None}
    assert set(left["line_dedup"]) == {1, 2, 3, 5, None} and left["line_dedup"][2] == words("b")
    assert set(left["near_dedup"]) == {1, 2, 3, 5, None}
    assert set(left["near_dedup"]) - set(left["decontamination"]) == {5}
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left["decontamination"])


def test_rows_with_shared_or_missing_ids(spark, scratch):
    copy, item = words("a"), words("f")
    rows = [(1, copy), (1, copy), (2, copy), (2, words("b")), (None, copy), (None, words("c")), (3, item), (3, words("d")), (None, item + " x")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.near_dedup(spark, docs, scratch).collect()
    assert [(r.doc_id, r.text) for r in found if r.text == copy] == [(1, copy)]
    assert {(2, words("b")), (None, words("c")), (3, words("d"))} <= {(r.doc_id, r.text) for r in found}
    found = corpus_pipeline.decontamination(spark, docs, scratch).collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted((x for x in rows if item not in x[1]), key=str)


def test_near_copies_leave_no_scraps(spark, scratch):
    text = [f"w{i}" for i in range(600)]
    edited = [f"edit{i}" if i % 70 == 60 else w for i, w in enumerate(text)]
    rest = [f"{words('m')}\n{words('n', 12)}", f"{words('m')}\n{words('o')}"]
    rows = [(1, " ".join(text)), (2, " ".join(edited)), (3, rest[0]), (4, words("m")), (5, rest[1])]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumn("_row", docs.doc_id).withColumn("_id", docs.doc_id).withColumn("_starts", docs.doc_id)
    found = corpus_pipeline.line_dedup(spark, docs, scratch)
    assert found.columns == docs.columns
    kept = {r.doc_id: r.text for r in found.collect()}
    assert kept == {1: rows[0][1], 3: rest[0], 5: words("o")}
    assert corpus_pipeline.near_dedup(spark, docs, scratch).columns == docs.columns


def test_a_broken_run_continues_where_it_stopped(spark, scratch, monkeypatch):
    spark.range(5).write.parquet(f"{scratch}/documents.parquet")
    calls, broken = [], [True]

    def even(spark, docs, folder):
        calls.append("even")
        return docs.where("id % 2 = 0")

    def large(spark, docs, folder):
        calls.append("large")
        if broken.pop():
            spark.range(1).write.parquet(f"{scratch}/out/large-unfinished")
            os.remove(f"{scratch}/out/large-unfinished/_SUCCESS")
            raise RuntimeError("stopped")
        return docs.where("id > 1")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("even", even), ("large", large)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, scratch, f"{scratch}/out")
    broken.append(False)
    for _ in range(2):
        assert {r.id for r in corpus_pipeline.run(spark, scratch, f"{scratch}/out").collect()} == {2, 4}
    assert calls == ["even", "large", "large"]
