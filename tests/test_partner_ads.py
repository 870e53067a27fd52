"""Reposted vehicles and usual spellings against comparisons of everything with everything."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import pytest

from motorlake import jobs
from motorlake.operators.reposts import reposted_vehicles
from tests.compare import rows_of_spark


def words(text):
    """Distinct lower-cased runs of letters, marks and decimal digits."""
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text or "")
    return frozenset(w.lower() for w in kept.split())


def plain_reposts(ads):
    sets = {i: words(text) for i, _, text in ads}
    sets = {i: s for i, s in sets.items() if len(s) >= 10}
    distinct, root = {}, {}
    for i in sorted(sets):
        root[i] = distinct.setdefault(sets[i], i)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    items = list(distinct.items())
    for n, (a, i) in enumerate(items):
        for b, j in items[:n]:
            if min(len(a), len(b)) * 10 >= 7 * max(len(a), len(b)) and 10 * len(a & b) >= 7 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    vehicles = {}
    for i, posted, _ in ads:
        if i in sets:
            vehicles.setdefault(find(i), []).append((i, posted))
    return Counter(
        (i, v, len(m), min(p for _, p in m).isoformat()) for v, m in vehicles.items() if len(m) > 1 for i, _ in m
    )


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reposts_equal_all_pairs(spark, request, folder):
    folder = request.getfixturevalue(folder)
    ads = spark.read.parquet(f"{folder}/partner_ads.parquet").select("ad_id", "posted_at", "description").collect()
    found = rows_of_spark(jobs.reposted_vehicles(spark, folder))
    assert found == plain_reposts([tuple(r) for r in ads]) and found


def test_exact_share_and_chains(spark):
    w = [f"w{i}" for i in range(30)]
    texts = [w[:17], w[3:20], w[6:23], ["z", *w[:9]], w[:9], w[:10], w[:10][::-1] * 2, None, []]
    rows = [(i, f"2024-01-{i + 1:02}", t if t is None else ", ".join(t).upper()) for i, t in enumerate(texts)]
    ads = spark.createDataFrame(rows, "ad_id long, posted_at string, description string").selectExpr("ad_id", "cast(posted_at as timestamp) posted_at", "description")
    found = {(r.ad_id, r.vehicle_id, r.ads) for r in reposted_vehicles(ads).collect()}
    assert found == {(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 3), (5, 3, 3), (6, 3, 3)}  # 14 of 20 words are shared
    assert reposted_vehicles(ads.limit(0)).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_match(name, names):
    """The nearest of ``names {form: Counter of exact spellings}`` and its usual spelling."""
    near = [(d, -sum(s.values()), form) for form, s in names.items() if name and (d := distance(name, form)) <= 2]
    if not near:
        return None, None
    form = min(near, key=lambda x: (x[0], x[1], x[2].encode()))[2]
    return form, min(names[form].items(), key=lambda x: (-x[1], x[0].encode()))[0]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_spellings_equal_edit_distance(spark, request, folder):
    folder = request.getfixturevalue(folder)

    def form(name):
        return (name or "").strip(" ").lower()

    brands, models = {}, {}
    for r in spark.read.parquet(f"{folder}/vehicle_ads_raw.parquet").select("brandx", "modelx").collect():
        if form(r.brandx):
            brands.setdefault(form(r.brandx), Counter())[r.brandx] += 1
            if form(r.modelx):
                models.setdefault(form(r.brandx), {}).setdefault(form(r.modelx), Counter())[r.modelx] += 1
    typed = Counter(tuple(r) for r in spark.read.parquet(f"{folder}/partner_ads.parquet").select("brand", "model").collect())
    expected = Counter()
    for (brand, model), ads in typed.items():
        key, usual = plain_match(form(brand), brands)
        expected[brand, model, ads, usual, plain_match(form(model), models.get(key, {}))[1]] += 1
    assert rows_of_spark(jobs.canonical_models(spark, folder)) == expected


def test_long_names_meet_at_their_beginning(spark):
    from motorlake.operators.spelling import nearest_names

    name = "a very long name of a car that somebody typed"
    typed = [name[1:], "xy" + name, name[:5] + name[7:], name + "zz", name[2:] + "zz", "b", "é", None, ""]
    typed = spark.createDataFrame([("", t) for t in typed], "scope string, name string")
    usual = spark.createDataFrame([("", name, 3), ("", "abc", 1), ("", "abd", 1), ("other", "b", 9)], "scope string, name string, rows long")
    found = {r.name: r.usual for r in nearest_names(typed, usual).collect()}
    assert found == {name[1:]: name, "xy" + name: name, name[:5] + name[7:]: name, name + "zz": name, "b": "abc"}
