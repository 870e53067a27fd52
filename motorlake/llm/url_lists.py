"""Filtering captured pages by dated URL lists, as the lists stood when each page was fetched.

List entries are dated: a pattern is added to a list on one day and may be
removed on another.  They become validity intervals, and every capture is
matched only with the entries that were active at its fetch time, so a later
change of a list doesn't rewrite what was allowed before.

A pattern is a host, which covers its subdomains, or a host and the start of a
path, which covers what lies below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Intervals are broadcast up to this many rows, and joined by a shuffle beyond.
BROADCAST_ROWS = 200_000


def normal_pattern(url: Column) -> Column:
    """Host in lower case and path of an address, without scheme, login, port, query, fragment or final slash."""
    rest = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|^//", "")
    rest = F.regexp_replace(rest, r"[?#][\s\S]*\z", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(rest, r"^([^/]*)", 1), r"^.*@|\.?(:[0-9]*)?\z", ""))
    return F.concat(host, F.regexp_replace(F.regexp_extract(rest, r"^[^/]*([\s\S]*)", 1), r"/+\z", ""))


def match_keys(url: Column) -> Column:
    """All patterns that cover an address: every parent domain, and every start of the path on the full host."""
    parts = F.split(normal_pattern(url), "/")
    labels = F.split(F.get(parts, F.lit(0)), r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    return F.filter(F.array_distinct(F.concat(domains, paths)), lambda key: key != "")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(list_name, pattern, valid_from, valid_to)`` from dated ``entries``.

    ``entries`` has ``list_name``, ``url_pattern``, ``changed_at`` and the
    boolean ``listed``.  A state holds until the next change of the same
    pattern; repeated states are one interval, and ``valid_to`` is NULL while
    it holds.  Of several changes at one time, being listed wins.  Entries
    without a name, pattern, time or state are passed over.
    """
    pattern = normal_pattern(F.col("url_pattern"))
    changes = entries.select("list_name", pattern.alias("pattern"), "changed_at", "listed").dropna()
    changes = changes.where("pattern <> ''").groupBy("list_name", "pattern", "changed_at").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    new = F.coalesce(F.lag("listed").over(order) != F.col("listed"), F.lit(True))
    changes = changes.withColumn("new", new).where("new").withColumn("valid_to", F.lead("changed_at").over(order))
    return changes.where("listed").select("list_name", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")


def check_captures(
    captures: DataFrame,
    entries: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Each capture's id, address and fetch time, the lists that covered it then, and ``blocked``.

    ``matched_lists`` are the sorted names of lists with an entry active at
    the fetch time, ``matched_patterns`` those entries.  A start is included
    and an end excluded.  Captures without an address or a fetch time match
    nothing.  Repeated captures get one row each.
    """
    intervals = validity_intervals(entries).persist()
    if intervals.count() <= BROADCAST_ROWS:
        intervals = F.broadcast(intervals)
    captures = captures.select(*(F.col(f"`{c}`") for c in (id_column, url_column, time_column)))
    asked = captures.distinct().select(
        F.col(f"`{url_column}`").alias("_url"),
        F.col(f"`{time_column}`").alias("_at"),
        F.explode(match_keys(F.col(f"`{url_column}`"))).alias("pattern"),
    )
    active = (F.col("_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
    matched = asked.join(intervals, "pattern").where(active).groupBy("_url", "_at").agg(
        F.array_sort(F.collect_set("list_name")).alias("matched_lists"),
        F.array_sort(F.collect_set("pattern")).alias("matched_patterns"),
    )
    same = (F.col(f"`{url_column}`") == F.col("_url")) & (F.col(f"`{time_column}`") == F.col("_at"))
    nothing = F.array().cast("array<string>")
    return captures.join(matched, same, "left").select(
        *(F.col(f"`{c}`") for c in (id_column, url_column, time_column)),
        F.coalesce("matched_lists", nothing).alias("matched_lists"),
        F.coalesce("matched_patterns", nothing).alias("matched_patterns"),
        F.col("matched_lists").isNotNull().alias("blocked"),
    )
