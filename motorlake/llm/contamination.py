"""Finding benchmark passages in a corpus with a stored positional index.

The index holds one posting for each place where the corpus has a word of the
benchmark: term, document and position.  A passage is searched from its rarest
terms on.  Their postings, less the term's own place in the item, tell where
the item would have to begin; only beginnings on which two rare terms of one
window agree are looked at further.  There the lists of the other terms are
intersected too, and each unbroken run of a window's length is a match.
Everything is built-in column functions, and no text is exchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.llm.components import ensure_checkpoint_folder

#: Tables of benchmark terms are broadcast up to this many rows.
BROADCAST_ROWS = 200_000
#: Documents are sifted by this many hash values at most before their postings are exchanged.
SLOTS = 1 << 21


def words_column(text: Column) -> Column:
    """The words of a text: A-Z in lower case, cut at every ASCII character that is no letter or digit."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), upper, lower)
    # Word edges give empty strings only at the ends.
    return F.filter(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def store_postings(docs: DataFrame, terms: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where the corpus has the words in ``terms (term)``: ``(doc, term, place)``, written to the shared folder.

    ``doc`` is the id with the text's hash, as ids may be missing or used
    twice.  If there are too many terms to broadcast, every word is indexed.
    """
    spark = docs.sparkSession
    ensure_checkpoint_folder(spark)
    key = F.struct(F.col(f"`{id_column}`").alias("id"), F.xxhash64(F.col(f"`{text_column}`")).alias("text_hash"))
    texts = docs.select(key.alias("doc"), words_column(F.col(f"`{text_column}`")).alias("words"))
    postings = texts.select("doc", F.posexplode("words").alias("place", "term"))
    if terms.count() <= BROADCAST_ROWS:
        postings = postings.join(F.broadcast(terms), "term", "left_semi")
    path = f"{spark.sparkContext.getCheckpointDir()}/postings-{uuid.uuid4().hex}"
    postings.select("doc", "term", "place").write.parquet(path)
    return spark.read.parquet(path)


def _rare_terms(terms: DataFrame, postings: DataFrame, window: int) -> DataFrame:
    """The two rarest terms of every window, by their frequency in the corpus: ``(passage, need, at, term)``."""
    frequency = postings.groupBy("term").agg(F.count("*").alias("count"))
    counted = terms.join(frequency, "term", "left").select(
        "passage", "size", "at", F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term", "at").alias("rarity")
    )
    ahead = Window.partitionBy("passage").orderBy("at").rowsBetween(0, window - 1)
    windows = counted.withColumn("window", F.collect_list("rarity").over(ahead))
    windows = windows.where(F.col("at") <= F.greatest(F.col("size") - window, F.lit(0)))
    rarest = F.explode(F.slice(F.array_sort("window"), 1, 2)).alias("rare")
    return windows.select("passage", F.least("size", F.lit(window)).alias("need"), rarest).select(
        "passage", "need", "rare.at", "rare.term"
    ).distinct()


def _beginnings(postings: DataFrame, rare: DataFrame, window: int) -> DataFrame:
    """Rare terms that stand in a document as they do in a passage, with another one of the same window.

    ``begin`` is where the passage's first word would be.
    """
    placed = postings.join(rare, "term").select("doc", "passage", "need", (F.col("place") - F.col("at")).alias("begin"), "at")
    same = Window.partitionBy("doc", "passage", "begin").orderBy("at")
    gap = F.least(F.col("at") - F.lag("at").over(same), F.lead("at").over(same) - F.col("at"))
    return placed.distinct().withColumn("gap", gap).where((F.col("gap") < window) | (F.col("need") == 1)).drop("gap")


def _intersect(postings: DataFrame, begun: DataFrame, terms: DataFrame, window: int) -> DataFrame:
    """All terms within a window of those in ``begun`` that stand at their places too."""
    steps = F.explode(F.sequence(F.col("at") - (window - 1), F.col("at") + (window - 1)))
    wanted = begun.select("doc", "passage", "need", "begin", steps.alias("at")).distinct()
    wanted = wanted.join(terms.select("passage", "at", "term"), ["passage", "at"])
    wanted = wanted.withColumn("place", F.col("begin") + F.col("at"))
    slot = F.pmod(F.xxhash64("doc"), F.lit(SLOTS)).alias("slot")
    slots = F.broadcast(begun.select(slot).distinct())
    sifted = postings.withColumn("slot", slot).join(slots, "slot", "left_semi").drop("slot")
    return sifted.join(wanted, ["place", "doc", "term"]).select("doc", "passage", "need", "begin", "at").distinct()


def find_phrases(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """Places where documents hold a window of an item, or come near to it.

    One row per match: the document, its text's hash, the item, the first and
    last word, and ``exact``.  An exact match is a run of words as long as a
    window or longer.  A proximity match is a window with three in four of
    its words, two of its rarest ones among them, at their places.  Items
    without an id or without words are left out.
    """
    ensure_checkpoint_folder(docs.sparkSession)
    items = benchmark.select(F.col(f"`{item_column}`").cast("string").alias("item"), words_column(F.col(f"`{text_column}`")).alias("words"))
    items = items.where(F.col("item").isNotNull() & (F.size("words") > 0)).distinct()
    items = items.withColumn("passage", F.monotonically_increasing_id()).checkpoint()
    terms = items.select("passage", F.size("words").alias("size"), F.posexplode("words").alias("at", "term"))
    postings = store_postings(docs, terms.select("term").distinct(), id_column, text_column)

    rare = _rare_terms(terms, postings, window).checkpoint()
    if rare.count() <= BROADCAST_ROWS:
        rare = F.broadcast(rare)
    begun = _beginnings(postings, rare, window).checkpoint()
    hits = _intersect(postings, begun, terms, window)

    aligned = Window.partitionBy("doc", "passage", "begin").orderBy("at")
    hits = hits.withColumn("run", F.col("at") - F.row_number().over(aligned))
    ahead = aligned.rangeBetween(0, window - 1)
    hits = hits.withColumn("near", 4 * F.count("*").over(ahead) >= 3 * F.col("need"))
    runs = hits.groupBy("doc", "passage", "begin", "run", "need").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max("near").alias("near")
    )
    exact = F.col("last") - F.col("first") + 1 >= F.col("need")
    return runs.where(exact | F.col("near")).join(items.select("passage", "item"), "passage").select(
        F.col("doc.id").alias("_doc"),
        F.col("doc.text_hash").alias("_text_hash"),
        F.col("item").alias("_item"),
        (F.col("begin") + F.col("first")).alias("first_word"),
        (F.col("begin") + F.col("last")).alias("last_word"),
        exact.alias("exact"),
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    least_percent: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """How much of every document consists of benchmark windows.

    ``n_hit`` counts the words inside any occurrence of a window, ``n_items``
    the items they are from, ``items_sha256`` is over their sorted ids joined
    by commas, and ``n_near_items`` counts items that only come near.  A
    document is contaminated from ``least_percent`` of its words on.  NULL and
    empty texts have no words and are clean; equal rows get equal results.
    Benchmark items without an id are ignored.
    """
    docs = docs.select(F.col(f"`{id_column}`"), F.col(f"`{text_column}`"))
    # Both the words and the items are counted from the matches: keep them rather than search twice.
    found = find_phrases(docs, benchmark, window, id_column, text_column, item_column).checkpoint()
    spans = found.where("exact").groupBy("_doc", "_text_hash", "first_word").agg(F.max("last_word").alias("last_word"))
    so_far = Window.partitionBy("_doc", "_text_hash").orderBy("first_word").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("last_word") - F.greatest(F.col("first_word") - 1, F.coalesce(F.max("last_word").over(so_far), F.lit(-1)))
    hits = spans.select("_doc", "_text_hash", F.greatest(new, F.lit(0)).alias("_new"))
    hits = hits.groupBy("_doc", "_text_hash").agg(F.sum("_new").alias("_hit"))
    items = found.groupBy("_doc", "_text_hash", "_item").agg(F.max("exact").alias("exact"))
    items = items.groupBy("_doc", "_text_hash").agg(
        F.collect_set(F.when(F.col("exact"), F.col("_item"))).alias("_items"),
        F.count(F.when(~F.col("exact"), 1)).alias("_near"),
    )
    both = items.join(hits, (items._doc.eqNullSafe(hits._doc)) & (items._text_hash == hits._text_hash), "left").select(
        items._doc, items._text_hash, "_items", "_near", "_hit"
    )
    counted = docs.select(
        F.col(f"`{id_column}`"),
        F.xxhash64(F.col(f"`{text_column}`")).alias("_own_hash"),
        F.size(words_column(F.col(f"`{text_column}`"))).cast("long").alias("n_words"),
    )
    same = F.col(f"`{id_column}`").eqNullSafe(F.col("_doc")) & (F.col("_own_hash") == F.col("_text_hash"))
    n_hit = F.coalesce(F.col("_hit"), F.lit(0)).cast("long")
    no_items = F.array().cast("array<string>")
    return counted.join(both, same, "left").select(
        F.col(f"`{id_column}`"),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(F.size("_items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.coalesce("_items", no_items)), ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (100 * n_hit >= least_percent * F.col("n_words"))).alias("contaminated"),
        F.coalesce("_near", F.lit(0)).alias("n_near_items"),
    )
