"""Prices that ads should have, from what like vehicles cost.

Per brand and model a plane is laid through the prices by age and distance
driven.  One aggregate of sums and products holds all that its least squares
need, so rows are read once and a model with most of all ads costs one row per task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The sums that a fit needs: x is the age, y the distance driven, p the price.
SUMS = {"x": ["x"], "y": ["y"], "p": ["p"], "xx": ["x", "x"], "xy": ["x", "y"], "yy": ["y", "y"], "xp": ["x", "p"], "yp": ["y", "p"]}


def fit_plane(n: int, *sums: int) -> list[float] | None:
    """``a, b, c`` of the best ``a + b x + c y``, or None if more than one is best.

    Sums are whole numbers of any size, so no digits are lost and points on a line are told apart from others.
    """
    x, y, p, xx, xy, yy, xp, yp = map(int, sums)
    xx, xy, yy, xp, yp = n * xx - x * x, n * xy - x * y, n * yy - y * y, n * xp - x * p, n * yp - y * p
    size = xx * yy - xy * xy
    if not size:
        return None
    b, c = Fraction(xp * yy - yp * xy, size), Fraction(yp * xx - xp * xy, size)
    return [float((p - b * x - c * y) / n), float(b), float(c)]


def expected_price(ads: DataFrame, year: int = 2024, min_ads: int = 30) -> DataFrame:
    """Each usable ad with ``expected_price``, also if it states no price itself.

    ``ads`` has one row per ad.  Usable ones have a brand, a model and a
    plausible year and distance; those that also have a plausible price are
    what the model's plane is fitted to.  Models with fewer than ``min_ads`` of
    them, or without a single best plane, are left out.
    """
    usable = ads.where("brand IS NOT NULL AND model IS NOT NULL AND man_year BETWEEN 1900 AND 2025 AND km_run BETWEEN 0 AND 1000000")
    usable = usable.select("url", "brand", "model", "price", (F.lit(year) - F.col("man_year")).alias("x"), F.col("km_run").alias("y"))

    def total(names: list[str]) -> F.Column:
        first, *rest = (F.col(c).cast("long") for c in names)
        return F.sum((first * rest[0] if rest else first).cast("decimal(38,0)"))

    priced = usable.where("price BETWEEN 0 AND 10000000").withColumn("p", F.col("price"))
    sums = priced.groupBy("brand", "model").agg(F.count("*").alias("model_ads"), *(total(c).alias(f"s_{name}") for name, c in SUMS.items()))
    fit = F.udf(fit_plane, "array<double>")
    planes = sums.where(F.col("model_ads") >= min_ads).select("brand", "model", "model_ads", fit("model_ads", *(f"s_{name}" for name in SUMS)).alias("plane"))
    found = usable.join(planes.where("plane IS NOT NULL"), ["brand", "model"])
    price = F.col("plane")[0] + F.col("plane")[1] * F.col("x") + F.col("plane")[2] * F.col("y")
    return found.select("url", "brand", "model", "price", price.alias("expected_price"), "model_ads")
