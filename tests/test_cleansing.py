"""Cleansing rules on hand-made edge cases, in both error modes.  All
listing values here are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from motorlake.functions import cleansing as C
from motorlake.operators import listings as L


def _one(spark, value, kind):
    df = spark.createDataFrame([(value,)], f"v {kind}")
    return df


@pytest.mark.parametrize(
    "value, expected",
    [("Dhaka¶Cars¶Used", "Dhaka"), ("Dhaka ¶ Cars", "Dhaka "), ("Sylhet", "Sylhet"), ("¶Cars", ""), (None, None)],
)
def test_keep_first_segment(spark, value, expected):
    row = _one(spark, value, "string").select(C.keep_first_segment(F.col("v")).alias("r")).first()
    assert row.r == expected


QUANTITY_CASES = [
    (L.ENGINE_TOKENS, "1,500 cc", 1500),
    (L.ENGINE_TOKENS, "1500", 1500),
    (L.ENGINE_TOKENS, "  ", None),
    (L.ENGINE_TOKENS, "1500cc", "bad"),
    (L.ENGINE_TOKENS, "1500 CC", "bad"),
    (L.ENGINE_TOKENS, "1.5 cc", "bad"),
    (L.ENGINE_TOKENS, "1.5 L", "bad"),
    (L.KM_TOKENS, "85,000 km", 85000),
    (L.KM_TOKENS, "1,20,000 km", 120000),
    (L.KM_TOKENS, " -5 km ", -5),
    (L.KM_TOKENS, "\t", "bad"),
    (L.KM_TOKENS, "approx 50k", "bad"),
    (L.PRICE_TOKENS, "Tk 1,250,000", 1250000),
    (L.PRICE_TOKENS, "Tk 12,50,000", 1250000),
    (L.PRICE_TOKENS, "", None),
    (L.PRICE_TOKENS, None, None),
    (L.PRICE_TOKENS, "Negotiable", "bad"),
    (L.PRICE_TOKENS, "Tk 2,147,483,647", 2147483647),
    (L.PRICE_TOKENS, "Tk 2,147,483,648", "bad"),
    (L.PRICE_TOKENS, "Tk 99999999999999999999999999999999999999999", "bad"),
    (L.PRICE_TOKENS, "tk 100", "bad"),
    (L.ENGINE_TOKENS, "1500\n", "bad"),
]


@pytest.mark.parametrize("tokens, value, expected", QUANTITY_CASES)
def test_parse_quantity(spark, tokens, value, expected):
    p = C.parse_quantity(F.col("v"), tokens)
    row = _one(spark, value, "string").select(p.value.alias("value"), p.bad.alias("bad")).first()
    if expected == "bad":
        assert row.value is None and row.bad is True
    else:
        assert row.value == expected and row.bad is False


TS_CASES = [
    ("05/03/2021 14:07", dt.datetime(2021, 3, 5, 14, 7)),
    ("5/3/2021 4:7", dt.datetime(2021, 3, 5, 4, 7)),
    (" 05-03-2021  14:07 ", dt.datetime(2021, 3, 5, 14, 7)),
    ("05.03.2021 14:07", dt.datetime(2021, 3, 5, 14, 7)),
    ("05/03/2021", dt.datetime(2021, 3, 5, 0, 0)),
    ("05/03/2021 14:07:59", dt.datetime(2021, 3, 5, 14, 7)),
    ("29/02/2024 23:59", dt.datetime(2024, 2, 29, 23, 59)),
    (" ", None),
    (None, None),
    ("31/02/2021 10:00", "bad"),
    ("03/25/2021 10:00", "bad"),
    ("05/03/21 14:07", "bad"),
    ("Today 10:15", "bad"),
    ("05/03/2021 24:00", "bad"),
    ("05/03/2021 10:60", "bad"),
    ("\t05/03/2021", "bad"),
]


@pytest.mark.parametrize("value, expected", TS_CASES)
def test_parse_day_first_timestamp(spark, value, expected):
    p = C.parse_day_first_timestamp(F.col("v"))
    row = (
        _one(spark, value, "string")
        .select(p.value.cast("timestamp_ntz").alias("value"), p.bad.alias("bad"))
        .first()
    )
    if expected == "bad":
        assert row.value is None and row.bad is True
    else:
        assert row.value == expected and row.bad is False


@pytest.mark.parametrize(
    "value, expected",
    [(2015.0, 2015), (0.0, 0), (-1.0, -1), (12345678.0, 12345678), (None, None), (2015.5, "bad"),
     (float("nan"), "bad"), (float("inf"), "bad"), (3e9, "bad")],
)
def test_double_to_whole(spark, value, expected):
    p = C.double_to_whole(F.col("v"))
    row = _one(spark, value, "double").select(p.value.alias("value"), p.bad.alias("bad")).first()
    if expected == "bad":
        assert row.value is None and row.bad is True
    else:
        assert row.value == expected and row.bad is False


@pytest.mark.parametrize("value, expected", [(2012, 2012), (0, 0), (20150, 20150), (None, None), (3000000000, "bad")])
def test_narrow_to_int(spark, value, expected):
    p = C.narrow_to_int(F.col("v"))
    row = _one(spark, value, "bigint").select(p.value.alias("value"), p.bad.alias("bad")).first()
    if expected == "bad":
        assert row.value is None and row.bad is True
    else:
        assert row.value == expected and row.bad is False


def _raw_row(**overrides):
    base = {n: None for n in L.RAW_COLUMNS}
    base.update({"_load_id": "load-1", "_row_id": "r1"})
    base.update(overrides)
    return tuple(base[n] for n in L.RAW_COLUMNS)


@pytest.mark.parametrize(
    "column, value",
    [("price", "Negotiable"), ("posted_on", "31/02/2024 10:00"), ("registration_yearx", 2015.5),
     ("views", float("nan")), ("year_of_manufacturex", 3000000000), ("engine_capacityx", "1500cc"),
     ("kilometers_runx", "approx 50k")],
)
def test_clean_listings_raises_by_default_and_nulls_on_request(spark, column, value):
    df = spark.createDataFrame([_raw_row(**{column: value})], L.RAW_SCHEMA)
    with pytest.raises(Exception, match="unparseable"):
        L.clean_listings(df).collect()
    row = L.clean_listings(df, on_error="null").first()
    clean_name = {"registration_yearx": "reg_year", "year_of_manufacturex": "man_year", "engine_capacityx": "engine_capacity",
                  "kilometers_runx": "km_run"}.get(column, column)
    assert row[clean_name] is None


def test_clean_listings_keeps_text_exactly(spark):
    df = spark.createDataFrame(
        [_raw_row(brandx=" TOYOTA ", area="Dhaka ¶ Cars", listing_title='Car 1, 17" rims\n', url="u")], L.RAW_SCHEMA
    )
    row = L.clean_listings(df, on_error="raise").first()
    assert (row.brand, row.area, row.listing_title, row.url) == (" TOYOTA ", "Dhaka ", 'Car 1, 17" rims\n', "u")
    assert list(L.clean_listings(df).columns) == list(L.CLEAN_COLUMNS)


def test_clean_plan_has_no_shuffle_or_python(spark):
    df = spark.createDataFrame([_raw_row()], L.RAW_SCHEMA)
    plan = L.clean_listings(df, "null")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize(
    "value, expected",
    [(" Toyota", "Toyota"), ("TOYOTA", "TOYOTA"), ("a \t\r\n b", "a b"), ("x  y ", "x y"), ("   ", None),
     (" Dhaka ¶", "Dhaka ¶"), (None, None)],
)
def test_standardize_whitespace(spark, value, expected):
    row = _one(spark, value, "string").select(C.standardize_whitespace(F.col("v")).alias("r")).first()
    assert row.r == expected
    again = spark.createDataFrame([(row.r,)], "v string").select(C.standardize_whitespace(F.col("v")).alias("r")).first()
    assert again.r == row.r


@pytest.mark.parametrize(
    "value, text",
    [(2015.5, "2015.5"), (12345678.5, "12345678.5"), (3e9, "3000000000.0"), (-0.5, "-0.5"), (1.5e20, "1.5E20")],
)
def test_double_text(spark, value, text):
    row = _one(spark, value, "double").select(C.double_text(F.col("v")).alias("r")).first()
    assert row.r == text


def test_summarize_grain_and_top(spark):
    from motorlake.operators.summary import summarize

    rows = [("Toyota", dt.datetime(2024, 3, 5, 10), 100), ("Toyota", dt.datetime(2024, 3, 20), 300),
            ("Honda", dt.datetime(2024, 4, 1), None), ("Kia", dt.datetime(2024, 3, 9), 50),
            (None, dt.datetime(2024, 3, 9), 70)]
    df = spark.createDataFrame(rows, "brand string, posted_on timestamp, price int")
    out = summarize(df, ["brand"], ("listings", "priced", "avg_price"), grain="month", top=2).collect()
    assert [(r.brand, r.listings, r.priced, r.avg_price) for r in out] == [("Toyota", 2, 2, 200.0), (None, 1, 1, 70.0)]
    with pytest.raises(ValueError):
        summarize(df, ["brand"], ("nope",))


def test_day_first_time_with_a_final_line_break_is_bad(spark):
    row = _one(spark, "05/03/2021 14:07\n", "string").select(C.parse_day_first_timestamp(F.col("v")).bad).first()
    assert row[0]


@pytest.mark.parametrize("value, text", [(0.0005, "0.0005"), (-1.25e-7, "-0.000000125"), (0.25, "0.25")])
def test_double_text_of_small_numbers(spark, value, text):
    assert _one(spark, value, "double").select(C.double_text(F.col("v"))).first()[0] == text


def test_age_beyond_32_bits_is_null(spark):
    from motorlake.operators.enrich import vehicle_age

    years = spark.createDataFrame([(-(2**31),), (2014,), (None,)], "y int")
    assert [r[0] for r in years.select(vehicle_age(F.col("y"), "2024-06-01")).collect()] == [None, 10, None]


def test_only_spaces_are_blank_in_the_profile(spark):
    from motorlake.operators.profile import column_null_profile

    values = spark.createDataFrame([("\n",), ("  ",), ("",), (None,)], "v string")
    row = column_null_profile(values).first()
    assert (row.nulls, row.blanks, row.distinct_values) == (1, 2, 3)
