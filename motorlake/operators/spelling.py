"""Usual spellings of names that people typed by hand.

Names at most two edits apart are found with an index of deletions: if two
names differ by so many inserted, deleted or replaced characters, deleting as
many characters from the beginning of each gives the same text.  Only names
that meet at such a text are compared by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2
#: Characters at the beginning of a name that deletions are made in; longer names get no more entries.
INDEXED = 12


def compared_form(name: Column) -> Column:
    """The name without outer spaces and in lower case; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def _without_one(text: Column) -> Column:
    """The text without each one of its characters."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))


def deletions(name: Column, distance: int = MAX_DISTANCE) -> Column:
    """All texts left after deleting up to ``distance`` characters from the name's beginning."""
    found = latest = F.array(F.substr(name, F.lit(1), F.lit(INDEXED)))
    for _ in range(distance):
        latest = F.array_distinct(F.flatten(F.transform(latest, _without_one)))
        found = F.array_union(found, latest)
    return found


def nearest_names(typed: DataFrame, usual: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """For each distinct ``(scope, name)`` of ``typed``, the nearest name of ``usual (scope, name, rows)`` in its scope.

    Of equally near names the one with more rows wins, then the first in
    binary order.  Names without one within ``distance`` have no row.
    """
    wanted = typed.select("scope", "name").where("name IS NOT NULL").distinct()
    keys = wanted.select("scope", "name", F.explode(deletions(F.col("name"), distance)).alias("rest"))
    index = usual.select("scope", F.col("name").alias("usual"), "rows", F.explode(deletions(F.col("name"), distance)).alias("rest"))
    near = F.abs(F.length("name") - F.length("usual")) <= distance
    met = keys.join(index, ["scope", "rest"]).where(near).select("scope", "name", "usual", "rows").distinct()
    met = met.withColumn("apart", F.levenshtein("name", "usual", distance)).where("apart >= 0")
    best = met.groupBy("scope", "name").agg(F.min(F.struct("apart", (-F.col("rows")).alias("fewest"), "usual")).alias("best"))
    return best.select("scope", "name", F.col("best.usual").alias("usual"))


def _usual_spellings(names: DataFrame, *by: str) -> DataFrame:
    """Per compared form, its rows and its most frequent exact spelling, the first in binary order on ties."""
    exact = names.groupBy(*by, "exact").agg(F.sum("rows").alias("rows"))
    spelling = F.min(F.struct((-F.col("rows")).alias("fewest"), "exact")).getField("exact")
    return exact.groupBy(*by).agg(F.sum("rows").alias("rows"), spelling.alias("spelling"))


def canonical_models(typed: DataFrame, listings: DataFrame) -> DataFrame:
    """Each distinct ``(brand, model)`` of ``typed`` with its number of ``ads``, ``usual_brand`` and ``usual_model``.

    Usual names are the brands and models of ``listings (brandx, modelx)``.  A
    model is looked for among the models of the usual brand only.
    """
    pairs = typed.groupBy("brand", "model").agg(F.count("*").alias("ads"))
    pairs = pairs.select("*", compared_form(F.col("brand")).alias("_brand"), compared_form(F.col("model")).alias("_model"))
    seen = listings.groupBy("brandx", "modelx").agg(F.count("*").alias("rows"))
    seen = seen.withColumn("scope", compared_form(F.col("brandx"))).where("scope IS NOT NULL")
    everywhere = F.lit("").alias("scope")
    brands = _usual_spellings(seen.select(F.col("scope").alias("name"), F.col("brandx").alias("exact"), "rows"), "name")
    models = seen.select("scope", compared_form(F.col("modelx")).alias("name"), F.col("modelx").alias("exact"), "rows")
    models = _usual_spellings(models.where("name IS NOT NULL"), "scope", "name")

    found = nearest_names(pairs.select(everywhere, F.col("_brand").alias("name")), brands.select(everywhere, "name", "rows"))
    found = found.join(brands.select(F.col("name").alias("usual"), F.col("spelling").alias("usual_brand")), "usual")
    pairs = pairs.join(found.select(F.col("name").alias("_brand"), F.col("usual").alias("scope"), "usual_brand"), "_brand", "left")
    wanted = pairs.where("scope IS NOT NULL").select("scope", F.col("_model").alias("name"))
    found = nearest_names(wanted, models)
    found = found.join(models.select("scope", F.col("name").alias("usual"), F.col("spelling").alias("usual_model")), ["scope", "usual"])
    named = pairs.join(found.select("scope", F.col("name").alias("_model"), "usual_model"), ["scope", "_model"], "left")
    return named.select("brand", "model", "ads", "usual_brand", "usual_model")
