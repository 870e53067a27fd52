"""Questions answered from stored summaries of loads, against the rows themselves."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlake import jobs
from motorlake.operators import load_summaries as S
from motorlake.operators.listings import LOAD_ID


@pytest.fixture(scope="module", params=["sf001", "odd"])
def stored(spark, request, tmp_path_factory):
    clean = jobs.clean_listings(spark, request.getfixturevalue(request.param))
    rows = [(r[0], r.url, r.price) for r in clean.select(LOAD_ID, "url", "price").collect()]
    path = str(tmp_path_factory.mktemp("summaries") / "loads")
    first = min(r[0] for r in rows)
    S.store_load_summaries(clean.where(F.col(LOAD_ID) != first), path)
    S.store_load_summaries(clean.where(F.col(LOAD_ID) == first).limit(3), path)
    S.store_load_summaries(clean.where(F.col(LOAD_ID) == first), path)  # replaces the partial load
    return rows, S.read_load_summaries(spark, path)


def test_price_drift(stored):
    rows, summaries = stored
    found = {r[0]: r for r in S.load_price_drift(summaries).collect()}
    prices: dict = {}
    for load, _, price in rows:
        if price is not None:
            prices.setdefault(load, []).append(price)
    assert found.keys() == prices.keys()
    earlier = np.zeros(0)
    for load in sorted(prices, key=float):
        own, r = np.sort(prices[load]), found[load]
        assert (r.prices, r.earlier_prices) == (len(own), len(earlier))
        if len(earlier):
            at = np.r_[own, earlier]
            shares = [np.searchsorted(x, at, side="right") / len(x) for x in (own, earlier)]
            assert abs(r.drift - np.abs(shares[0] - shares[1]).max()) <= 0.02
            assert r.drifted == (r.drift > 1.63 * np.sqrt(1 / len(own) + 1 / len(earlier)))
        else:
            assert r.drift is None and r.drifted is None
        earlier = np.sort(np.r_[earlier, own])


def test_ads_shared_by_months(stored):
    rows, summaries = stored
    months: dict = {}
    for load, url, _ in rows:
        if url is not None:
            months.setdefault(dt.datetime.fromtimestamp(float(load), dt.UTC).date().replace(day=1), set()).add(url)
    found = {(r.month, r.later_month): (r.shared_ads, r.left_ads) for r in S.ads_shared_by_months(summaries).collect()}
    assert found == {(a, b): (len(months[a] & months[b]), len(months[a] - months[b])) for a, b in combinations(sorted(months), 2)}


def test_large_months_within_error(spark):
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 2 == 0, "1704067200.5").otherwise("1709251200").alias(LOAD_ID),
        F.concat(F.lit("ad"), F.col("id") % 150_000).alias("url"),
        F.lit(None).cast("int").alias("price"),
    )
    one = S.ads_shared_by_months(S.load_summaries(rows.unionByName(rows.withColumn("url", F.lit("")).limit(1)))).first()
    assert one.month == dt.date(2024, 1, 1) and one.later_month == dt.date(2024, 3, 1)
    assert one.shared_ads <= 0.03 * 150_000 and abs(one.left_ads - 75_000) <= 0.03 * 150_000
    assert S.load_price_drift(S.load_summaries(rows)).count() == 0


def test_summaries_of_many_loads_have_few_files(spark, tmp_path):
    clean = spark.range(600).selectExpr("concat(id % 300, '.0') _load_id", "concat('ad', id) url", "int(id) price")
    for _ in range(2):
        S.store_load_summaries(clean, str(tmp_path / "loads"))
    stored = S.read_load_summaries(spark, str(tmp_path / "loads"))
    assert stored.count() == 300 and stored.agg(F.sum("prices")).first()[0] == 600
    assert len(stored.inputFiles()) < 100
