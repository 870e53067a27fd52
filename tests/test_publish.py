"""Versioned publishing, gated publishing and layer builds."""

from __future__ import annotations

import os
import uuid

import pytest

from motorlake import jobs
from motorlake.operators import listings as L
from motorlake.plans import layers
from motorlake.sources import catalog
from motorlake.sources.tables import read_raw_listings, read_table


def _ns():
    return f"ns_{uuid.uuid4().hex[:8]}"


def test_failed_rebuild_keeps_previous_version(spark, sf0001, scratch):
    ns = _ns()
    raw = read_raw_listings(spark, sf0001)
    first = catalog.materialize_table(L.stage_listings(raw), scratch, ns, "t")
    with pytest.raises(Exception, match="unparseable"):
        catalog.materialize_table(L.clean_listings(raw, "raise"), scratch, ns, "t")
    after = spark.table(f"{ns}.t")
    assert after.columns == list(L.RAW_COLUMNS)
    assert after.count() == raw.count()
    assert sorted(r._row_id for r in after.collect()) == sorted(r._row_id for r in raw.collect())
    second = catalog.materialize_table(L.clean_listings(raw, "null"), scratch, ns, "t")
    assert spark.table(f"{ns}.t").columns == list(L.CLEAN_COLUMNS)
    assert spark.read.parquet(first.path).count() == raw.count()
    assert second.path != first.path


def test_pruning_keeps_current_and_last_versions(spark, scratch):
    ns = _ns()
    other = catalog.materialize_table(spark.range(9), scratch, ns, "t")
    table = catalog.PublishedTable(spark, scratch, ns, "t")
    built = [table.build(spark.range(n)) for n in range(1, 6)]
    for version in built[:4]:
        table.publish(version)
    for _ in range(2):
        table.prune(keep=2)
        assert {tuple(r) for r in table.versions().collect()} == {(2, False, 2), (3, False, 3), (4, True, 4)}
        assert spark.table(f"{ns}.t").count() == 4
    assert [os.path.exists(v.path) for v in built] == [False, True, True, True, False]
    assert os.path.exists(other.path)
    # Readers were sent back to an older version: it stays.
    catalog.expose(spark, built[1])
    table.prune(keep=0)
    assert {tuple(r) for r in table.versions().collect()} == {(2, True, 2), (4, False, 4)}
    assert spark.table(f"{ns}.t").count() == 2


def test_gated_publish_blocks_failing_and_publishes_passing(spark, sf0001, scratch):
    clean = jobs.clean_listings(spark, sf0001)
    rules = read_table(spark, sf0001, "check_rules")
    report = layers.gated_publish(clean, rules, scratch, jobs.AS_OF, jobs.RUN_AT, table="gated")
    rows = report.collect()
    dup_ids = clean.groupBy("_row_id").count().where("count > 1").count()
    assert {r.rule_id for r in rows} == {7, 8, 9}
    assert all(r.published is (dup_ids == 0) for r in rows)
    if dup_ids:
        assert not spark.catalog.tableExists(f"{layers.CLEAN}.gated")
    deduped = clean.dropDuplicates(["_row_id"])
    ok = layers.gated_publish(deduped, rules, scratch, jobs.AS_OF, jobs.RUN_AT, table="gated").collect()
    assert all(r.published for r in ok) and all(r.status == "pass" for r in ok)
    assert spark.table(f"{layers.CLEAN}.gated").count() == deduped.count()


def test_layers_preserve_rows_and_ids(spark, sf0001, scratch):
    raw = read_raw_listings(spark, sf0001)
    staging = layers.build_staging_layer(raw, scratch, table="parity")
    clean = layers.build_clean_layer(staging.table, scratch, on_error="null", table="parity")
    ids = sorted(r._row_id for r in raw.collect())
    assert sorted(r._row_id for r in staging.table.collect()) == ids
    assert sorted(r._row_id for r in clean.table.collect()) == ids
    report = {(r.column_name, r.check_name): r.failures for r in clean.report.collect()}
    assert report[("_load_id", "not_null")] == 0 and report[("_row_id", "not_null")] == 0


def test_check_report_on_empty_layer_passes_with_zero(spark):
    from motorlake.operators.checks import check_report

    empty = spark.createDataFrame([], L.RAW_SCHEMA)
    rows = check_report([("raw", empty)]).collect()
    assert len(rows) == 3 and all(r.failures == 0 and r.status == "pass" for r in rows)


def test_checks_count_null_and_repeated_values(spark):
    from motorlake.operators.checks import ACCEPTED_RANGE, NOT_NULL, UNIQUE, Check, evaluate

    rows = [("a", "1", 5), ("a", "1", 5), (None, "2", 50), ("b", None, None), (None, "3", 7), ("b", "", 1), ("b", "", 2)]
    table = spark.createDataFrame(rows, "load string, id string, n int")
    checks = [Check("load", NOT_NULL), Check("id", NOT_NULL), Check("id", UNIQUE), Check("n", NOT_NULL), Check("load", UNIQUE)]
    assert dict(evaluate(table, checks).collect()) == {0: 2, 1: 1, 2: 2, 3: 1, 4: 2}
    assert dict(evaluate(table, [*checks[2:4], Check("n", ACCEPTED_RANGE, 2, 9)]).collect()) == {0: 2, 1: 1, 2: 2}
    assert dict(evaluate(table, checks[:1]).collect()) == {0: 2}


def test_lineage_checks_read_the_rows_of_a_layer_once(spark, scratch):
    from motorlake.operators.checks import check_report

    spark.range(9).selectExpr("'load-a' _load_id", "string(id) _row_id").write.parquet(f"{scratch}/layer")
    plan = check_report([("clean", spark.read.parquet(f"{scratch}/layer"))])._jdf.queryExecution().executedPlan().toString()
    # The other scan asks for rows without a load id; files and row groups that have none are skipped.
    assert plan.count("PushedFilters: []") == 1 and plan.count("PushedFilters: [IsNull(_load_id)]") == 1
