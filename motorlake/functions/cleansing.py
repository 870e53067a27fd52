"""Column-level cleansing rules for free-text listing attributes.

Every rule is a plain Spark SQL expression, so it stays inside whole-stage
code generation and runs on the executors with no Python in the hot path.

Rules that parse text return a :class:`Parsed` pair: the typed value and a
boolean ``bad`` flag that is true only for a non-blank input that fails to
parse.  :func:`resolve` turns the pair into the output column according to the
``on_error`` policy:

* ``"raise"`` (the default everywhere): the job fails on the first bad value,
  through ``raise_error``, whatever the session's ANSI setting is.
* ``"null"``: the bad value becomes NULL and the row is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ON_ERROR_CHOICES = ("raise", "null")

INT_MIN = -2147483648
INT_MAX = 2147483647

# Separators allowed between the fields of a day-first posting time.
_TS_SEP = r"[-/.: ]+"
# Day, month, four-digit year, then optionally hour and minute, then
# optionally seconds (which are ignored).
DAY_FIRST_PATTERN = (
    r"^([0-9]{1,2})" + _TS_SEP + r"([0-9]{1,2})" + _TS_SEP + r"([0-9]{4})"
    r"(?:" + _TS_SEP + r"([0-9]{1,2})" + _TS_SEP + r"([0-9]{1,2})"
    r"(?:" + _TS_SEP + r"([0-9]{1,2}))?)?\z"
)
# Optional spaces, optional sign, ASCII digits, optional spaces.
WHOLE_NUMBER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


@dataclass(frozen=True)
class Parsed:
    """A parsed value and the flag for a non-blank input that failed."""

    value: Column
    bad: Column


def check_on_error(on_error: str) -> str:
    if on_error not in ON_ERROR_CHOICES:
        raise ValueError(f"on_error must be one of {ON_ERROR_CHOICES}, got {on_error!r}")
    return on_error


def is_blank(c: Column) -> Column:
    """NULL, empty or only U+0020 spaces.  A tab is not blank.  (Spark's
    ``trim`` removes U+0020 only.)"""
    return c.isNull() | (F.trim(c) == "")


def blank_to_null(c: Column) -> Column:
    """NULL for blank text, the value unchanged otherwise."""
    return F.when(~is_blank(c), c)


def keep_first_segment(c: Column, sep: str = "¶") -> Column:
    """Text before the first ``sep``, untrimmed; the whole value without one."""
    return F.substring_index(c, sep, 1)


def remove_tokens(c: Column, tokens: list[str] | tuple[str, ...]) -> Column:
    """Remove every occurrence of each literal token, in the order given."""
    return reduce(lambda acc, tok: F.replace(acc, F.lit(tok), F.lit("")), tokens, c)


def quantity_candidate(c: Column, strip: list[str] | tuple[str, ...]) -> Column:
    """The whole number left after removing ``strip``, or NULL when the rest
    is not optional spaces, an optional sign, ASCII digits and optional
    spaces within the 32-bit range.  Blank input is not treated specially."""
    stripped = remove_tokens(c, strip)
    return F.when(stripped.rlike(WHOLE_NUMBER_PATTERN), F.trim(stripped).try_cast("int"))


def from_candidate(c: Column, candidate: Column) -> Parsed:
    """Blank input gives NULL; otherwise the candidate, bad when NULL."""
    blank = is_blank(c)
    return Parsed(F.when(~blank, candidate), ~blank & candidate.isNull())


def parse_quantity(c: Column, strip: list[str] | tuple[str, ...]) -> Parsed:
    """Whole number from text such as ``'1,500 cc'`` after removing ``strip``.

    Blank input gives NULL.  What remains after the removals must be optional
    spaces, an optional sign, ASCII digits and optional spaces, within the
    32-bit signed range.
    """
    return from_candidate(c, quantity_candidate(c, strip))


def timestamp_text(c: Column) -> Column:
    """Posting time text with surrounding U+0020 spaces removed."""
    return F.trim(c)


def timestamp_fields(text: Column) -> Column:
    """The numeric fields of a well-formed day-first time, else NULL."""
    return F.when(text.rlike(DAY_FIRST_PATTERN), F.split(text, _TS_SEP))


def timestamp_from_fields(c: Column, fields: Column) -> Parsed:
    """Day, month, year, hour and minute fields to a UTC timestamp; a date
    that does not exist or an hour or minute out of range is bad."""

    def part(i: int, default: int | None = None) -> Column:
        v = F.try_element_at(fields, F.lit(i)).try_cast("int")
        return v if default is None else F.coalesce(v, F.lit(default))

    ts = F.try_make_timestamp(
        part(3), part(2), part(1), part(4, 0), part(5, 0), F.lit(0).cast("decimal(16,6)"), F.lit("UTC")
    )
    return from_candidate(c, F.when(fields.isNotNull(), ts))


def parse_day_first_timestamp(c: Column) -> Parsed:
    """Day-first wall time such as ``'05/03/2021 14:07'``, read as UTC.

    Accepts one- or two-digit day, month, hour and minute, a four-digit year,
    runs of ``/ - . :`` or space between fields, surrounding spaces, a missing
    time (midnight) and trailing seconds (ignored).  The date must exist and
    the hour and minute must be in range.
    """
    return timestamp_from_fields(c, timestamp_fields(timestamp_text(c)))


def double_to_whole(c: Column) -> Parsed:
    """Integer from a double holding a whole number; no silent truncation.

    NaN, infinities, fractions and values outside the 32-bit range are bad.
    """
    ok = ~F.isnan(c) & (c == F.floor(c)) & c.between(INT_MIN, INT_MAX)
    return Parsed(F.when(ok, c.cast("int")), c.isNotNull() & ~ok)


def narrow_to_int(c: Column) -> Parsed:
    """A 64-bit integer narrowed to 32 bits; values out of range are bad."""
    ok = c.between(INT_MIN, INT_MAX)
    return Parsed(F.when(ok, c.cast("int")), c.isNotNull() & ~ok)


def resolve(parsed: Parsed, on_error: str, label: str, raw: Column) -> Column:
    """Apply the ``on_error`` policy to a parsed value."""
    check_on_error(on_error)
    if on_error == "null":
        return parsed.value
    message = F.concat(F.lit(f"unparseable {label}: "), F.coalesce(raw.cast("string"), F.lit("NULL")))
    return F.when(parsed.bad, F.raise_error(message)).otherwise(parsed.value)


def double_text(c: Column) -> Column:
    """A double as its shortest round-trip decimal text, without exponent
    below 1e16 (``2015.5``, ``0.0005``, ``12345678.5``, ``3000000000.0``)."""
    s = c.cast("string")
    form = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z"
    sign, lead, frac = (F.regexp_extract(s, form, i) for i in (1, 2, 3))
    exp = F.regexp_extract(s, form, 4).try_cast("int")
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), lead, frac)
    padded = F.rpad(frac, F.greatest(exp, F.length(frac)), "0")
    rest = F.substring(padded, exp + 1, F.length(padded))
    large = F.concat(sign, lead, F.substring(padded, 1, exp), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(exp < 0, small).when(exp < 16, large).otherwise(s)


def standardize_whitespace(c: Column) -> Column:
    """Collapse every run of white space to one space and trim it; a result
    that is empty becomes NULL.  Case and all other characters are kept."""
    collapsed = F.regexp_replace(c, r"[\s\p{Z}\x{85}\x{1c}-\x{1f}]+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.when(trimmed != "", trimmed)
