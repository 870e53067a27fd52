"""Property tests: formatting a value the way exports do and cleaning it
gives the value back; layers keep row counts and ids."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motorlake.functions import cleansing as C
from motorlake.operators import listings as L

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def western(n: int) -> str:
    return f"{n:,}"


def indian(n: int) -> str:
    s = str(abs(n))
    head, tail = s[:-3], s[-3:]
    groups = []
    while len(head) > 2:
        groups.insert(0, head[-2:])
        head = head[:-2]
    if head:
        groups.insert(0, head)
    out = ",".join(groups + [tail]) if groups else tail
    return ("-" if n < 0 else "") + out


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=2_147_483_647), min_size=1, max_size=30), st.booleans())
def test_price_text_round_trips(spark, values, use_indian):
    fmt = indian if use_indian else western
    rows = [(f"Tk {fmt(v)}", v) for v in values]
    df = spark.createDataFrame(rows, "t string, v int")
    p = C.parse_quantity(F.col("t"), L.PRICE_TOKENS)
    got = df.select(p.value.alias("got"), "v", p.bad.alias("bad")).collect()
    assert all(r.got == r.v and not r.bad for r in got)


@SETTINGS
@given(st.lists(st.integers(min_value=-1_000_000, max_value=2_000_000), min_size=1, max_size=30))
def test_distance_text_round_trips(spark, values):
    rows = [(f"{indian(v)} km", v) for v in values]
    df = spark.createDataFrame(rows, "t string, v int")
    p = C.parse_quantity(F.col("t"), L.KM_TOKENS)
    assert all(r.got == r.v for r in df.select(p.value.alias("got"), "v").collect())


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 12, 31)),
            st.sampled_from(["/", "-", ".", " "]),
            st.booleans(),
            st.booleans(),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_day_first_text_round_trips(spark, items):
    rows = []
    for ts, sep, padded, with_time in items:
        ts = ts.replace(second=0, microsecond=0)
        d = f"{ts.day:02d}" if padded else str(ts.day)
        m = f"{ts.month:02d}" if padded else str(ts.month)
        text = f"{d}{sep}{m}{sep}{ts.year}"
        if with_time:
            text += f" {ts.hour}:{ts.minute:02d}"
        else:
            ts = ts.replace(hour=0, minute=0)
        rows.append((f"  {text} ", ts))
    df = spark.createDataFrame(rows, "t string, v timestamp_ntz")
    p = C.parse_day_first_timestamp(F.col("t"))
    got = df.select(p.value.cast("timestamp_ntz").alias("got"), "v").collect()
    assert all(r.got == r.v for r in got)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1)), min_size=1, max_size=30))
def test_whole_doubles_round_trip(spark, values):
    df = spark.createDataFrame([(None if v is None else float(v), v) for v in values], "d double, v int")
    p = C.double_to_whole(F.col("d"))
    assert all(r.got == r.v for r in df.select(p.value.alias("got"), "v").collect())


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab ¶\tTOY")), max_size=8), min_size=1, max_size=20))
def test_clean_keeps_rows_and_ids(spark, titles):
    rows = []
    for i, t in enumerate(titles):
        base = {n: None for n in L.RAW_COLUMNS}
        base.update({"listing_title": t, "area": t, "brandx": t, "_load_id": "load-1", "_row_id": f"r{i % 3}"})
        rows.append(tuple(base[n] for n in L.RAW_COLUMNS))
    raw = spark.createDataFrame(rows, L.RAW_SCHEMA)
    clean = L.clean_listings(raw, "raise").collect()
    assert sorted(r._row_id for r in clean) == sorted(r[L.RAW_COLUMNS.index("_row_id")] for r in rows)
    assert [r.listing_title for r in clean] == titles
    assert all(r.area == t.split("¶")[0] for r, t in zip(clean, titles))
