"""The vehicle-listing schema and its layer models.

``raw`` is what the loader wrote: 18 business columns, the lineage columns
``_load_id`` and ``_row_id``, and ``trim_editionx`` last (the column appeared
after the first loads).  ``staging`` keeps those 21 columns in that order and
changes no value.  ``clean`` renames, blanks-to-NULL and types them in one
projection; it is row-local, so it never shuffles.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlake.functions import cleansing as C

LOAD_ID = "_load_id"
ROW_ID = "_row_id"
LINEAGE_COLUMNS = (LOAD_ID, ROW_ID)

# Raw and staging columns, in staging order, with their Spark types.
RAW_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("area", T.StringType()),
    ("body_typex", T.StringType()),
    ("brandx", T.StringType()),
    ("conditionx", T.StringType()),
    ("engine_capacityx", T.StringType()),
    ("fuel_typex", T.StringType()),
    ("kilometers_runx", T.StringType()),
    ("listing_title", T.StringType()),
    ("modelx", T.StringType()),
    ("posted_on", T.StringType()),
    ("price", T.StringType()),
    ("registration_yearx", T.DoubleType()),
    ("sold_by", T.StringType()),
    ("subarea", T.StringType()),
    ("transmissionx", T.StringType()),
    ("url", T.StringType()),
    ("views", T.DoubleType()),
    ("year_of_manufacturex", T.LongType()),
    (LOAD_ID, T.StringType()),
    (ROW_ID, T.StringType()),
    ("trim_editionx", T.StringType()),
)
RAW_COLUMNS = tuple(name for name, _ in RAW_FIELDS)
RAW_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RAW_FIELDS])
BUSINESS_COLUMNS = tuple(n for n in RAW_COLUMNS if n not in LINEAGE_COLUMNS)
BUSINESS_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name in BUSINESS_COLUMNS])

# Text attributes: raw name -> clean name (no value change).
TEXT_RENAMES = (
    ("body_typex", "body_type"),
    ("brandx", "brand"),
    ("conditionx", "condition"),
    ("fuel_typex", "fuel_type"),
    ("modelx", "model"),
    ("transmissionx", "transmission"),
    ("trim_editionx", "trim_edition"),
    ("listing_title", "listing_title"),
    ("sold_by", "sold_by"),
    ("subarea", "subarea"),
    ("url", "url"),
)

CLEAN_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("area", T.StringType()),
    ("body_type", T.StringType()),
    ("brand", T.StringType()),
    ("condition", T.StringType()),
    ("engine_capacity", T.IntegerType()),
    ("fuel_type", T.StringType()),
    ("km_run", T.IntegerType()),
    ("listing_title", T.StringType()),
    ("model", T.StringType()),
    ("posted_on", T.TimestampType()),
    ("price", T.IntegerType()),
    ("reg_year", T.IntegerType()),
    ("sold_by", T.StringType()),
    ("subarea", T.StringType()),
    ("transmission", T.StringType()),
    ("url", T.StringType()),
    ("views", T.IntegerType()),
    ("man_year", T.IntegerType()),
    ("trim_edition", T.StringType()),
    (LOAD_ID, T.StringType()),
    (ROW_ID, T.StringType()),
)
CLEAN_COLUMNS = tuple(n for n, _ in CLEAN_FIELDS)
CLEAN_SCHEMA = T.StructType([T.StructField(n, t) for n, t in CLEAN_FIELDS])

# Tokens removed from the numeric text columns, in order.
ENGINE_TOKENS = (" cc", ",")
KM_TOKENS = (",", " km")
PRICE_TOKENS = (",", "Tk ")


# Typed clean column -> raw column.
TYPED_SOURCES = {
    "engine_capacity": "engine_capacityx",
    "km_run": "kilometers_runx",
    "posted_on": "posted_on",
    "price": "price",
    "reg_year": "registration_yearx",
    "views": "views",
    "man_year": "year_of_manufacturex",
}


@cache
def _typed_rules() -> tuple[tuple[Column, ...], Column, dict[str, C.Parsed]]:
    """The columns of :func:`with_parsed`.

    They refer to their inputs by name only, so they are made once and serve
    every table; a stream that cleans many small batches would otherwise take
    longer to put them together than to evaluate them.
    """
    col = F.col
    candidates = (
        C.quantity_candidate(col("engine_capacityx"), ENGINE_TOKENS).alias("_engine_candidate"),
        C.quantity_candidate(col("kilometers_runx"), KM_TOKENS).alias("_km_candidate"),
        C.quantity_candidate(col("price"), PRICE_TOKENS).alias("_price_candidate"),
        C.timestamp_text(col("posted_on")).alias("_posted_text"),
    )
    parsed = {
        "engine_capacity": C.from_candidate(col("engine_capacityx"), col("_engine_candidate")),
        "km_run": C.from_candidate(col("kilometers_runx"), col("_km_candidate")),
        "posted_on": C.timestamp_from_fields(col("posted_on"), col("_posted_fields")),
        "price": C.from_candidate(col("price"), col("_price_candidate")),
        "reg_year": C.double_to_whole(col("registration_yearx")),
        "views": C.double_to_whole(col("views")),
        "man_year": C.narrow_to_int(col("year_of_manufacturex")),
    }
    return candidates, C.timestamp_fields(col("_posted_text")).alias("_posted_fields"), parsed


def with_parsed(df: DataFrame) -> tuple[DataFrame, dict[str, C.Parsed]]:
    """Add the intermediate columns of the seven typed rules to ``df`` and
    return the parsed values and flags, which refer to them.

    Each costly intermediate (token removal, trimming, the date pattern) is
    its own projected column used several times later, which Catalyst keeps
    as a separate projection instead of re-inlining, so every regular
    expression runs once per row.  The projections still fuse into one
    generated code stage.
    """
    candidates, fields, parsed = _typed_rules()
    return df.select("*", *candidates).select("*", fields), parsed


def conform_raw(df: DataFrame) -> DataFrame:
    """Select the 21 raw columns in staging order with their declared types.

    Extra columns are dropped; a missing column fails, and so does a column
    whose stored type differs from the declared one.
    """
    missing = [n for n in RAW_COLUMNS if n not in df.columns]
    if missing:
        raise ValueError(f"raw listings lack columns: {missing}")
    types = dict(df.dtypes)
    wrong = [(n, types[n], t.simpleString()) for n, t in RAW_FIELDS if types[n] != t.simpleString()]
    if wrong:
        raise TypeError(f"raw listings columns have unexpected types: {wrong}")
    return df.select(*RAW_COLUMNS)


def stage_listings(raw: DataFrame) -> DataFrame:
    """Staging model: the 21 raw columns in a fixed order, values unchanged."""
    return conform_raw(raw)


def rename_columns(df: DataFrame) -> DataFrame:
    """``_row_id`` and the eleven text attributes under their clean names."""
    return df.select(ROW_ID, *[F.col(src).cast("string").alias(dst) for src, dst in TEXT_RENAMES])


def blank_to_null(df: DataFrame) -> DataFrame:
    """Blank handling of the four free-text numeric and date columns."""
    cols = ("engine_capacityx", "kilometers_runx", "posted_on", "price")
    return df.select(ROW_ID, *[C.blank_to_null(F.col(c)).alias(c) for c in cols])


def clean_columns(parsed: dict[str, C.Parsed], on_error: str = "raise") -> list[Column]:
    """The clean model as column expressions over :func:`with_parsed` rows."""
    C.check_on_error(on_error)
    renamed = dict((dst, F.col(src).cast("string")) for src, dst in TEXT_RENAMES)
    out: list[Column] = []
    for name in CLEAN_COLUMNS:
        if name == "area":
            expr = C.keep_first_segment(F.col("area"))
        elif name in parsed:
            expr = C.resolve(parsed[name], on_error, name, F.col(TYPED_SOURCES[name]))
        elif name in LINEAGE_COLUMNS:
            expr = F.col(name)
        else:
            expr = renamed[name]
        out.append(expr.alias(name))
    return out


def clean_listings(staging: DataFrame, on_error: str = "raise") -> DataFrame:
    """Clean model: rename, blank handling and the eight cleansing rules in
    one pass, lineage passed through.  No row is dropped or added."""
    C.check_on_error(on_error)
    staged, parsed = with_parsed(conform_raw(staging))
    return staged.select(*clean_columns(parsed, on_error))


def parse_report(raw: DataFrame, clean_name: str, value_name: str | None = None, keep_input: bool = True) -> DataFrame:
    """One typed rule applied to every row: the raw value (``keep_input``),
    the typed value (named ``value_name``, default the clean name) and the
    ``unparseable`` flag (true only for a non-blank value that fails)."""
    raw_name = TYPED_SOURCES[clean_name]
    staged, parsed = with_parsed(raw)
    p = parsed[clean_name]
    cols = [F.col(ROW_ID)]
    if keep_input:
        cols.append(F.col(raw_name))
    cols += [p.value.alias(value_name or clean_name), p.bad.alias("unparseable")]
    return staged.select(*cols)


@cache
def _unparseable_values() -> Column:
    """An array of the column names and raw values that fail, over :func:`with_parsed` rows."""
    entries = []
    for clean_name, p in _typed_rules()[-1].items():
        raw_name = TYPED_SOURCES[clean_name]
        c = F.col(raw_name)
        text = C.double_text(c) if raw_name in ("registration_yearx", "views") else c.cast("string")
        entries.append(F.when(p.bad, F.struct(F.lit(raw_name).alias("column_name"), text.alias("raw_value"))))
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def quarantine_values(raw: DataFrame) -> DataFrame:
    """Every raw value that a typed clean rule cannot parse, one row per row
    and column: ``_load_id``, ``_row_id``, ``column_name``, ``raw_value``.

    Built as one projection to an array of candidate entries and an
    ``inline``, so the table is scanned once whatever the number of rules.
    """
    staged, _ = with_parsed(raw)
    return staged.select(LOAD_ID, ROW_ID, F.inline(_unparseable_values()))


def with_unparseable_flag(raw: DataFrame, name: str = "_unparseable") -> DataFrame:
    """``raw`` plus a flag that is true when any typed rule fails on the row."""
    staged, parsed = with_parsed(raw)
    flags = [p.bad for p in parsed.values()]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return staged.select(*raw.columns, out.alias(name))
