"""What is kept about loads: their files, their columns' types, and taking one back.  All rows are made up."""

from __future__ import annotations

from motorlake.operators.loads import reconcile_files
from motorlake.plans import price_history


def test_files_are_compared_with_what_loads_took(spark):
    records = [("whole.csv", 3), ("short.csv", 3), ("new.csv", 2), ("twice.csv", 1), ("broken.csv", 4), ("empty.csv", 0)]
    files = spark.createDataFrame(records, "file_name string, records int")
    taken = [
        ("a", "whole.csv", 3), ("a", "short.csv", 2), ("a", "twice.csv", 1), ("b", "twice.csv", 1), ("b", "empty.csv", None),
        ("b", "gone.csv", 5), ("b", "notes.txt", 1), ("broken", "broken.csv", 4),
    ]
    ledger = spark.createDataFrame(taken, "load_id string, file_name string, rows_loaded long")
    raw = spark.createDataFrame([("a",), ("a",), ("b",)], "_load_id string")
    found = {r.file_name: tuple(r)[1:] for r in reconcile_files(files, ledger, raw).collect()}
    assert found == {
        "whole.csv": (True, 3, 1, 3, "loaded"),
        "short.csv": (True, 3, 1, 2, "incomplete"),
        "new.csv": (True, 2, 0, 0, "not loaded"),
        "twice.csv": (True, 1, 2, 2, "repeated"),
        "broken.csv": (True, 4, 0, 0, "not loaded"),
        "empty.csv": (True, 0, 1, 0, "loaded"),
        "gone.csv": (False, None, 1, 5, "gone"),
    }


def test_a_withdrawn_load_leaves_every_table(spark, tmp_path):
    rows = [("u1", 10, "load-a"), ("u2", 20, "load-a"), ("u1", 12, "load-b"), ("u3", 30, "load-b")]
    stored = spark.createDataFrame(rows, "url string, price int, _load_id string")
    tables = [str(tmp_path / name) for name in ("raw", "staging", "clean")]
    for table in tables:
        stored.write.partitionBy("_load_id").parquet(table)

    def contents(table):
        return sorted(tuple(r) for r in spark.read.parquet(table).select("url", "price", "_load_id").collect())

    price_history.start_price_history(spark.createDataFrame([], stored.schema), str(tmp_path / "history"))
    price_history.withdraw_load(spark, "load-b", tables, str(tmp_path / "history"), 1)
    assert [contents(t) for t in tables] == [rows[:2]] * 3
    price_history.withdraw_load(spark, "load-unknown", tables, str(tmp_path / "history"), 2)
    assert [contents(t) for t in tables] == [rows[:2]] * 3
