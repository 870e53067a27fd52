"""Queries without reference SQL, checked against brute-force computations
in pandas over the stored tables (clean rows come from the reference SQL,
itself checked against the Spark clean model)."""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from motorlake import jobs
from motorlake.operators.listings import BUSINESS_COLUMNS, RAW_COLUMNS
from motorlake.operators.reference_sql import reference_sql
from tests.compare import duck, rows_of_spark


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _clean_pd(folder) -> pd.DataFrame:
    return duck(folder).sql(reference_sql("clean_listings")).df()


def _raw_pd(folder) -> pd.DataFrame:
    return duck(folder).sql("SELECT * FROM vehicle_ads_raw").df()


def _key(v):
    return "\0NULL" if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_approx_distinct_ads_per_area(spark, folder):
    got = {r.area: (r.approx_ads, r.listings) for r in jobs.approx_distinct_ads_per_area(spark, folder).collect()}
    clean = _clean_pd(folder)
    clean["k"] = clean["area"].map(_key)
    exact = clean.groupby("k", dropna=False).agg(ads=("url", "nunique"), listings=("url", "size"))
    assert len(got) == len(exact)
    for area, (approx, listings) in got.items():
        row = exact.loc[_key(area)]
        assert listings == row.listings
        if row.ads < 100:
            assert approx == row.ads
        else:
            assert abs(approx - row.ads) <= 0.05 * row.ads


def test_approx_median_price_by_brand(spark, folder):
    clean = _clean_pd(folder)
    clean = clean[clean["price"].notna()]
    for r in jobs.approx_median_price_by_brand(spark, folder).collect():
        prices = sorted(clean[clean["brand"].map(_key) == _key(r.brand)]["price"].astype(int))
        n = len(prices)
        assert r.priced == n
        ranks = [i + 1 for i, p in enumerate(prices) if p == r.approx_median_price]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1


def _checked_clean(folder) -> pd.DataFrame:
    clean = _clean_pd(folder)
    clean["vehicle_age_years"] = 2024 - clean["man_year"]
    clean["created_at"] = pd.Timestamp("2025-01-01")
    return clean


def _rule_failures(table: pd.DataFrame, rule) -> int:
    col = table[rule.column_name]
    if rule.check_name == "not_null":
        return int(col.isna().sum())
    if rule.check_name == "unique":
        counts = col.dropna().value_counts()
        return int((counts > 1).sum())
    vals = col.dropna()
    bad = pd.Series(False, index=vals.index)
    if not pd.isna(rule.min_value):
        bad |= vals < rule.min_value
    if not pd.isna(rule.max_value):
        bad |= vals > rule.max_value
    return int(bad.sum())


def test_rule_driven_check_report(spark, folder):
    rules = duck(folder).sql("SELECT * FROM check_rules").df()
    raw, clean = _raw_pd(folder), _checked_clean(folder)
    got = {r.rule_id: r for r in jobs.rule_driven_check_report(spark, folder).collect()}
    assert set(got) == set(rules["rule_id"])
    for rule in rules.itertuples():
        table = raw if rule.table_layer == "raw" else clean
        failures = _rule_failures(table, rule)
        status = "pass" if failures == 0 else ("fail" if rule.enabled else "warn")
        assert (got[rule.rule_id].failures, got[rule.rule_id].status) == (failures, status), rule


def test_check_failing_rows(spark, folder):
    rules = duck(folder).sql("SELECT * FROM check_rules WHERE table_layer = 'clean'").df()
    clean = _checked_clean(folder)
    expected = Counter()
    for rule in rules.itertuples():
        col = clean[rule.column_name]
        if rule.check_name == "not_null":
            for rid in clean.loc[col.isna(), "_row_id"]:
                expected[(rule.rule_id, rid, None)] += 1
        elif rule.check_name == "unique":
            counts = col.dropna().value_counts()
            dup = set(counts[counts > 1].index)
            for rid, v in zip(clean["_row_id"], col):
                if not pd.isna(v) and v in dup:
                    expected[(rule.rule_id, rid, str(v))] += 1
        else:
            for rid, v in zip(clean["_row_id"], col):
                if pd.isna(v):
                    continue
                if (not pd.isna(rule.min_value) and v < rule.min_value) or (
                    not pd.isna(rule.max_value) and v > rule.max_value
                ):
                    expected[(rule.rule_id, rid, str(int(v)))] += 1
    got = rows_of_spark(jobs.check_failing_rows(spark, folder))
    assert got == expected


def _py_double_text(v: float) -> str:
    return repr(float(v))


def test_quarantine_unparseable_values(spark, folder):
    raw = duck(folder).sql("SELECT * FROM vehicle_ads_raw").fetchall()
    clean = duck(folder).sql(reference_sql("clean_listings")).fetchall()
    names = list(RAW_COLUMNS)
    pairs = {"engine_capacityx": 4, "kilometers_runx": 6, "posted_on": 9, "price": 10, "registration_yearx": 11,
             "views": 16, "year_of_manufacturex": 17}
    expected = Counter()
    for r, c in zip(raw, clean):
        for col, ci in pairs.items():
            v = r[names.index(col)]
            blank = v is None or (isinstance(v, str) and re.fullmatch(" *", v))
            if not blank and c[ci] is None:
                text = _py_double_text(v) if isinstance(v, float) else str(v)
                expected[(r[names.index("_load_id")], r[names.index("_row_id")], col, text)] += 1
    got = rows_of_spark(jobs.quarantine_unparseable_values(spark, folder))
    assert got == expected


_WS = re.compile(r"\s+")


def _std(v):
    if v is None:
        return None
    out = _WS.sub(" ", v).strip(" ")
    return out or None


def test_standardize_text(spark, folder):
    clean = duck(folder).sql(reference_sql("clean_listings")).df()
    cols = ["area", "body_type", "brand", "condition", "fuel_type", "listing_title", "model", "sold_by", "subarea",
            "transmission", "trim_edition"]
    expected = Counter(
        tuple([rid] + [_std(None if pd.isna(v) else v) for v in vals])
        for rid, *vals in clean[["_row_id"] + cols].itertuples(index=False)
    )
    assert rows_of_spark(jobs.standardize_text(spark, folder)) == expected


def test_ad_price_history(spark, folder):
    clean = _clean_pd(folder)
    clean = clean[clean["url"].notna() & clean["price"].notna()]
    prices = clean.groupby(["url", "_load_id"])["price"].max().reset_index()
    prices["n"] = prices["_load_id"].astype(float)
    expected = Counter()
    for url, g in prices.sort_values(["url", "n"]).groupby("url"):
        runs = []
        for load, price in zip(g["_load_id"], g["price"]):
            if runs and runs[-1][2] == price:
                runs[-1][1] = load
            else:
                runs.append([load, load, price])
        for i, (a, b, p) in enumerate(runs):
            expected[(url, a, b, int(p), i == len(runs) - 1)] += 1
    assert rows_of_spark(jobs.ad_price_history(spark, folder)) == expected


def test_column_null_profile(spark, folder):
    raw = _raw_pd(folder)
    got = {r.column_name: (r.nulls, r.blanks, r.distinct_values) for r in jobs.column_null_profile(spark, folder).collect()}
    assert sorted(got) == sorted(RAW_COLUMNS)
    for c in RAW_COLUMNS:
        s = raw[c]
        blanks = int(s.dropna().map(lambda v: bool(re.fullmatch(" *", v))).sum()) if s.dtype == object else None
        assert got[c] == (int(s.isna().sum()), blanks, int(s.dropna().nunique())), c


def test_stamp_lineage(spark, folder):
    df = jobs.stamp_lineage(spark, folder)
    rows = df.collect()
    assert list(df.columns) == list(RAW_COLUMNS)
    assert all(r["_load_id"] == "load-restamp" and r["_row_id"] for r in rows)
    assert len({r["_row_id"] for r in rows}) == len(rows)
    cols = ", ".join(BUSINESS_COLUMNS)
    expected = Counter(tuple(_key(v) for v in t) for t in duck(folder).sql(f"SELECT {cols} FROM vehicle_ads_raw").fetchall())
    got = Counter(tuple(_key(r[c]) for c in BUSINESS_COLUMNS) for r in rows)
    assert got == expected
    again = {r["_row_id"] for r in jobs.stamp_lineage(spark, folder).collect()}
    assert not again & {r["_row_id"] for r in rows}


def test_time_on_market(spark, folder):
    clean = _clean_pd(folder)
    clean = clean[clean["url"].notna()]
    got = {r.url: r for r in jobs.time_on_market(spark, folder).collect()}
    assert len(got) == clean["url"].nunique()
    clean["n"] = clean["_load_id"].astype(float)
    for url, g in clean.groupby("url"):
        r = got[url]
        last = g.loc[g["n"].idxmax(), "_load_id"]
        assert r.last_load == last and r.loads == g["_load_id"].nunique()
        first = g["posted_on"].min()
        if pd.isna(first):
            assert r.first_posted_on is None and r.days_on_market is None
        else:
            load_time = pd.Timestamp(int(float(last)), unit="s")
            assert r.days_on_market == (load_time - first) // pd.Timedelta(days=1)
        priced = g[g["price"].notna()].groupby("_load_id").agg(p=("price", "max"), n=("n", "first")).sort_values("n")
        prices = priced["p"].astype("float64")
        versions = int((prices != prices.shift()).sum()) if len(priced) else 0
        assert r.price_versions == versions
        assert r.current_price == (int(priced["p"].iloc[-1]) if len(priced) else None)


def test_price_drop_rate_by_brand(spark, folder):
    clean = _clean_pd(folder)
    clean = clean[clean["url"].notna()].copy()
    clean["n"] = clean["_load_id"].astype(float)
    latest = clean.sort_values(["url", "n", "_row_id"], ascending=[True, False, True]).groupby("url").head(1)
    brand_of = dict(zip(latest["url"], latest["brand"].map(_key)))
    priced = clean[clean["price"].notna()].groupby(["url", "_load_id"]).agg(p=("price", "max"), n=("n", "first"))
    drops = {}
    for url, g in priced.reset_index().sort_values(["url", "n"]).groupby("url"):
        prev = g["p"].shift()
        fr = ((prev - g["p"]) / prev)[g["p"] < prev]
        if len(fr):
            drops[url] = list(fr)
    expected = {}
    for url, brand in brand_of.items():
        e = expected.setdefault(brand, [0, 0, []])
        e[0] += 1
        if url in drops:
            e[1] += 1
            e[2].extend(drops[url])
    got = {_key(r.brand): r for r in jobs.price_drop_rate_by_brand(spark, folder).collect()}
    assert set(got) == set(expected)
    for brand, (ads, with_drop, fracs) in expected.items():
        r = got[brand]
        assert (r.ads, r.ads_with_drop) == (ads, with_drop)
        assert abs(r.drop_share - with_drop / ads) < 1e-12
        if fracs:
            assert abs(r.avg_drop_fraction - sum(fracs) / len(fracs)) < 1e-9
        else:
            assert r.avg_drop_fraction is None


@pytest.mark.parametrize("seconds", [1, 86_400, 10**12])
def test_price_sequences_do_not_depend_on_spans(spark, folder, monkeypatch, seconds):
    from motorlake.operators import history as H

    clean = jobs.clean_listings(spark, folder).cache()
    drops, history = rows_of_spark(H.price_drops(clean)), rows_of_spark(H.ad_price_history(clean))
    monkeypatch.setattr(H, "SPAN_SECONDS", seconds)
    assert rows_of_spark(H.price_drops(clean)) == drops
    assert rows_of_spark(H.ad_price_history(clean)) == history
    clean.unpersist()


@pytest.mark.parametrize("whole_every", [1, 2, 16])
def test_late_and_corrected_loads_equal_a_rebuild(spark, scratch, monkeypatch, whole_every):
    from motorlake.operators import history as H
    from motorlake.plans import price_history as P

    monkeypatch.setattr(P, "WHOLE_EVERY", whole_every)
    rows = [(u, f"{load}.0", p) for load, prices in enumerate([(5, 7), (5, 7), (4, 7), (5, None), (5, 6)]) for u, p in zip("ab", prices)]
    clean = spark.createDataFrame(rows, "url string, _load_id string, price int")
    P.start_price_history(clean.where("_load_id not in ('2.0', '4.0')"), scratch)
    P.merge_loads(clean.where("_load_id = '4.0'"), ["4.0"], scratch, 1)
    merged = P.merge_loads(clean.where("_load_id = '2.0'"), ["2.0"], scratch, 2)
    assert rows_of_spark(merged) == rows_of_spark(H.ad_price_history(clean))
    corrected = clean.withColumn("price", F.when(F.col("_load_id") == "1.0", 9).otherwise(F.col("price")))
    merged = P.merge_loads(corrected.where("_load_id = '1.0'"), ["1.0"], scratch, 3)
    assert rows_of_spark(merged) == rows_of_spark(H.ad_price_history(corrected))
    merged = P.merge_loads(clean.limit(0), ["1.0", "2.0"], scratch, 4)
    assert rows_of_spark(merged) == rows_of_spark(H.ad_price_history(clean.where("_load_id not in ('1.0', '2.0')")))
    earlier = P.read_price_history(spark, scratch, 2)
    assert rows_of_spark(earlier) == rows_of_spark(H.ad_price_history(clean))


def test_a_merge_writes_only_the_ads_of_its_loads(spark, scratch):
    from motorlake.operators import history as H
    from motorlake.plans import price_history as P

    rows = [(f"ad{i}", "0.0", i) for i in range(50)] + [("ad7", "1.0", 5), ("new", "1.0", 6)]
    clean = spark.createDataFrame(rows, "url string, _load_id string, price int")
    P.start_price_history(clean.where("_load_id = '0.0'"), scratch)
    for _ in range(2):  # a repeated merge changes nothing
        merged = P.merge_loads(clean.where("_load_id = '1.0'"), ["1.0"], scratch, 1)
        assert rows_of_spark(merged) == rows_of_spark(H.ad_price_history(clean))
    written = spark.read.parquet(f"{scratch}/versions/version=1")
    assert {r.url for r in written.collect()} == {"ad7", "new"}
    withdrawn = P.merge_loads(clean.limit(0), ["1.0"], scratch, 2)
    assert rows_of_spark(withdrawn) == rows_of_spark(H.ad_price_history(clean.where("_load_id = '0.0'")))


def test_stored_prices_have_few_files_for_many_loads(spark, scratch):
    from motorlake.operators import history as H
    from motorlake.plans import price_history as P

    clean = spark.range(600).selectExpr("concat('ad', id % 7) url", "concat(id % 300, '.0') _load_id", "int(id % 5) price")
    later = [f"{i}.0" for i in range(100, 300)]
    P.start_price_history(clean.where(~F.col("_load_id").isin(later)), scratch)
    merged = P.merge_loads(clean, later, scratch, 1)
    assert rows_of_spark(merged) == rows_of_spark(H.ad_price_history(clean))
    assert len(spark.read.parquet(f"{scratch}/prices").inputFiles()) < 100


def test_price_versions_read_the_prices_once(spark, scratch):
    from motorlake.operators import history as H

    spark.range(9).selectExpr("'ad' url", "concat(id, '.0') _load_id", "int(id / 3) price", "cast(id as decimal(38,6)) _order").write.parquet(f"{scratch}/prices")
    versions = H.price_versions(spark.read.parquet(f"{scratch}/prices"))
    assert versions._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    assert rows_of_spark(versions.select("valid_from_load", "valid_to_load")) == {("0.0", "2.0"): 1, ("3.0", "5.0"): 1, ("6.0", "8.0"): 1}
