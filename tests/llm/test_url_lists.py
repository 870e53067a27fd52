from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from motorlake.llm import url_lists


def test_keys_cover_parents_only(spark):
    urls = ["HTTPS://me@A.b.Example.com:8080/x/y/?q=/z#f", "b.example.com./", None, "", "//c.example", "not a url"]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    keys = [set(r[0] or []) for r in frame.select(url_lists.match_keys(F.col("url"))).collect()]
    assert keys[0] == {"a.b.example.com", "b.example.com", "example.com", "com", "a.b.example.com/x", "a.b.example.com/x/y"}
    assert keys[1] == {"b.example.com", "example.com", "com"} and keys[2] == keys[3] == set()
    assert keys[4] == {"c.example", "example"}


@pytest.mark.parametrize("limit", [0, 1000])
def test_matches_replayed_lists(spark, monkeypatch, limit):
    monkeypatch.setattr(url_lists, "BROADCAST_ROWS", limit)
    rng, start = random.Random(3), datetime(2024, 1, 1)
    patterns = ["a.example", "b.a.example", "http://b.a.example/p/", "c.example/p/q", "c.example"]
    entries = [(rng.choice("xy"), rng.choice(patterns), start + timedelta(days=rng.randint(0, 20)), rng.random() < 0.6) for _ in range(60)]
    urls = ["http://b.a.example/p/1?x=1", "https://c.example/p/q", "http://c.example/pp", "http://A.example", "d.example"]
    captures = [(i, rng.choice(urls), start + timedelta(days=rng.randint(-1, 22)), "x") for i in range(80)]
    captures += [(1, None, start, "x"), (None, urls[0], None, "x"), captures[0]]
    frame = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, pattern string")
    odd = [("x", None, start, True), (None, "d.example", start, True), ("x", "d.example", None, True), ("x", "", start, True)]
    listed = spark.createDataFrame(entries + odd, "list_name string, url_pattern string, changed_at timestamp, listed boolean")

    def lists_at(url, when):
        if url is None or when is None:
            return []
        found = set()
        for name in "xy":
            for pattern in patterns:
                past = [(t, on) for n, p, t, on in entries if (n, p) == (name, pattern) and t <= when]
                last = max((t for t, _ in past), default=None)
                bare = pattern.removeprefix("http://").rstrip("/")
                address = url.split("://")[-1].split("?")[0].lower()
                host = address.split("/")[0]
                covers = address == bare or address.startswith(bare + "/") or host == bare or host.endswith("." + bare)
                if covers and any(on for t, on in past if t == last):
                    found.add(name)
        return sorted(found)

    rows = url_lists.check_captures(frame, listed).collect()
    got = sorted(str((r.page_id, r.url, r.fetched_at, r.matched_lists, r.blocked)) for r in rows)
    assert got == sorted(str((i, u, t, lists_at(u, t), bool(lists_at(u, t)))) for i, u, t, _ in captures)
    assert url_lists.check_captures(frame.limit(0), listed).count() == 0
    assert not any(r.blocked for r in url_lists.check_captures(frame, listed.limit(0)).collect())
