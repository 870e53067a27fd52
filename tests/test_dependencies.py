"""Column dependencies against trying every set of columns."""

from __future__ import annotations

from itertools import combinations

import pytest

from motorlake import jobs
from motorlake.operators import dependencies
from motorlake.operators.dependencies import VEHICLE_COLUMNS, column_dependencies
from tests.compare import rows_of_spark


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_equals_trying_every_set(spark, request, folder):
    folder = request.getfixturevalue(folder)
    clean = jobs.clean_listings(spark, folder).toPandas().drop_duplicates("_row_id")[list(VEHICLE_COLUMNS)]
    codes = clean.apply(lambda c: c.astype("object").where(c.notna(), "\0").astype(str))
    violations = {}
    for size in range(1, len(VEHICLE_COLUMNS)):
        for chosen in combinations(VEHICLE_COLUMNS, size):
            for other in set(VEHICLE_COLUMNS) - set(chosen):
                if any(o == other and set(part) < set(chosen) for part, o in violations):
                    continue
                counts = codes.groupby([*chosen, other]).size().groupby(level=list(range(size))).max().sum()
                if (len(codes) - counts) * 10 <= len(codes):
                    violations[chosen, other] = len(codes) - int(counts)
    found = rows_of_spark(jobs.column_dependencies(spark, folder))
    assert found == {(",".join(chosen), other, n): 1 for (chosen, other), n in violations.items()} and found


def test_small_tables(spark):
    rows = spark.createDataFrame([(1, None, 5), (1, None, 6), (2, 3, 7)], "b int, a int, c int")
    found = rows_of_spark(column_dependencies(rows, ["b", "a", "c"]))
    assert set(found) == {("b", "a", 0), ("a", "b", 0), ("c", "a", 0), ("c", "b", 0)}
    assert column_dependencies(rows.limit(0), ["a", "b"]).count() == 0


def test_parts_of_a_set_that_fails_are_not_counted(spark, monkeypatch):
    count, tried = dependencies._kept_rows, []
    monkeypatch.setattr(dependencies, "_kept_rows", lambda rows, columns, wanted: tried.extend(wanted) or count(rows, columns, wanted))
    # d is c once more; every combination of a, b and c occurs.
    rows = spark.range(27).selectExpr("id % 3 a", "id div 3 % 3 b", "id div 9 c", "id div 9 d")
    assert set(rows_of_spark(column_dependencies(rows, ["a", "b", "c", "d"]))) == {("c", "d", 0), ("d", "c", 0)}
    assert {s for s, other in tried if other in (0, 1)} == {(1, 2, 3), (0, 2, 3)}
