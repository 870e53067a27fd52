"""Vehicles that were posted again under new ads with a reworded description.

Two descriptions are alike if they share enough of their distinct words.  Alike
ones are found by prefix filtering: with all words in one order, rare ones
first, two word sets that are alike have a word in common among the first few
of each.  So only ads that meet at such a word are compared, and none is missed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.operators.components import connected_components, ensure_checkpoint_folder

#: At most so many words are common; only their counts are looked up, and all others count as rare.
COMMON_WORDS = 50_000


def distinct_words(text: Column) -> Column:
    """The distinct lower-cased runs of letters, combining marks and decimal digits, in binary order."""
    runs = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(runs, F.lower)))


def _rare_first(sets: DataFrame) -> DataFrame:
    """``sets (id, words)`` with hashes in place of words, in one order for all sets: common words last.

    A word is common if it has more than a fixed share of all occurrences, so
    the table of common words is small whatever the corpus.
    """
    each = sets.select("id", F.explode("words").alias("word"))
    total = sets.agg(F.sum(F.size("words"))).first()[0] or 0
    common = each.groupBy("word").agg(F.count("*").alias("times")).where(F.col("times") > total // COMMON_WORDS)
    ranked = each.join(F.broadcast(common), "word", "left").select(
        "id", F.struct(F.coalesce("times", F.lit(0)).alias("times"), F.xxhash64("word").alias("word")).alias("one")
    )
    ordered = ranked.groupBy("id").agg(F.sort_array(F.collect_list("one")).alias("words"))
    return ordered.select("id", F.col("words.word").alias("words"), F.size("words").cast("long").alias("n"))


def alike_sets(sets: DataFrame, similarity: str = "0.7") -> DataFrame:
    """Pairs ``(a, b)`` of rows of ``sets (id, words)`` that share at least ``similarity`` of the words in either.

    The share is compared in whole numbers, so exactly ``similarity`` counts.
    Sets should be distinct: many equal ones would all be paired.
    """
    share = Fraction(similarity)
    num, den = share.numerator, share.denominator
    sets = _rare_first(sets).checkpoint()
    needed = F.floor((F.col("n") * num + den - 1) / den)
    first = F.slice("words", F.lit(1), (F.col("n") - needed + 1).cast("int"))
    keys = sets.select("id", "n", F.posexplode(first).alias("at", "word"))
    # ``left`` is how many words can still be shared from this one on.
    keys = keys.select("word", "id", "n", (F.col("n") - F.col("at")).alias("left"))
    a, b = (keys.select("word", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "left"))) for side in "ab")
    smaller_first = F.struct("n_a", "id_a") < F.struct("n_b", "id_b")
    sizes = F.col("n_a") * den >= F.col("n_b") * num
    enough = F.least("left_a", "left_b") * (num + den) >= (F.col("n_a") + F.col("n_b")) * num
    met = a.join(b, "word").where(smaller_first & sizes & enough).select("id_a", "id_b").distinct()
    both = met.join(sets.select(F.col("id").alias("id_a"), F.col("words").alias("words_a")), "id_a")
    both = both.join(sets.select(F.col("id").alias("id_b"), F.col("words").alias("words_b")), "id_b")
    shared = F.size(F.array_intersect("words_a", "words_b"))
    alike = shared * (num + den) >= (F.size("words_a") + F.size("words_b")) * num
    return both.where(alike).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def reposted_vehicles(ads: DataFrame, similarity: str = "0.7", min_words: int = 10) -> DataFrame:
    """One row per ad of each vehicle with two or more ads: ``ad_id, vehicle_id, ads, first_posted_at``.

    Ads are one vehicle if a chain of alike descriptions connects them.  Ads
    whose descriptions have the same words are compared as one, so a stock
    phrase that very many ads share costs no more than one ad.
    """
    ensure_checkpoint_folder(ads.sparkSession)
    words = distinct_words(F.col("description"))
    rows = ads.select("ad_id", "posted_at", words.alias("words")).where(F.size("words") >= min_words)
    rows = rows.withColumn("same", F.sha2(F.array_join("words", " "), 256))
    sets = rows.groupBy("same").agg(
        F.min("ad_id").alias("id"), F.any_value("words").alias("words"), F.count("*").alias("ads"), F.min("posted_at").alias("first")
    )
    sets = sets.checkpoint()
    found = connected_components(alike_sets(sets.select("id", "words"), similarity))
    sets = sets.drop("words").join(found.withColumnRenamed("node", "id"), "id", "left")
    sets = sets.withColumn("root", F.coalesce("root", "id"))
    vehicles = sets.groupBy("root").agg(F.sum("ads").alias("ads"), F.min("first").alias("first_posted_at")).where("ads > 1")
    named = sets.select("same", "root").join(vehicles, "root")
    return rows.select("ad_id", "same").join(named, "same").select("ad_id", F.col("root").alias("vehicle_id"), "ads", "first_posted_at")
