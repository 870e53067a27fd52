"""Near-duplicate texts by SimHash fingerprints, found through Golay-code keys.

A 64-bit fingerprint is cut into three segments of 22, 21 and 21 bits.  Two
fingerprints that differ in at most two bits agree in at least one whole
segment, and differ in at most two bits in each other one.  The binary Golay
code has 4,096 codewords of 23 bits such that every 23-bit word is within
three bits of exactly one; two words at most two bits apart share a codeword
within four bits of both, as the word half way between them is within three
bits of it.  A word has one or six such codewords.  So a key is one whole
segment together with the number of a codeword near the next segment: at most
18 keys a fingerprint, and any two linked fingerprints share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.components import connected_components, ensure_checkpoint_folder
from motorlake.llm.texts import measure_texts

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, the code's generator polynomial.
GENERATOR = 0b101011100011
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The most differing bits that the keys are made for.
MAX_BITS = 2
#: Keys shared by more fingerprints than this are resolved without comparing pairs.
PAIRED_KEY = 32


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a UTF-8 text: each bit is set if most of its shingles' hashes have it set.

    Shingles are runs of ``shingle`` words, A-Z in lower case, repeats
    included; a shorter text is one shingle and a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :].tolist())),
        np.uint64,
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id and its ``fingerprint`` as a signed 64-bit number."""

    def measure(texts: list[bytes]) -> tuple:
        return (np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64),)

    return measure_texts(docs, "fingerprint long", measure, id_column, text_column)


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator: 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def near_errors() -> np.ndarray:
    """For each remainder, the error patterns of at most four bits that lead to it, repeated to six."""
    patterns = np.array([sum(1 << b for b in bits) for k in range(5) for bits in combinations(range(23), k)])
    found: list[list[int]] = [[] for _ in range(2048)]
    for remainder, pattern in zip(_remainder(patterns), patterns):
        found[remainder].append(int(pattern))
    return np.array([x + x[:1] * (6 - len(x)) for x in found])


def golay_keys(values: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """A row of 18 keys for each fingerprint; some may be equal."""
    keys = []
    for i, (start, width) in enumerate(SEGMENTS):
        whole = (values >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64)
        start, width = SEGMENTS[(i + 1) % 3]
        part = (values >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64)
        codewords = part[:, None] ^ errors[_remainder(part)]
        keys.append((np.int64(i) << 34) | (whole[:, None] << 12) | (codewords >> 11))
    return np.concatenate(keys, axis=1)


def _keyed(prints: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = near_errors()
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            keys = np.sort(golay_keys(values.view(np.uint64), errors), axis=1)
            new = np.c_[np.full(len(keys), True), np.diff(keys, axis=1) != 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[new]), pa.array(np.repeat(values, new.sum(axis=1)))], names=["key", "fingerprint"]
            )

    return prints.mapInArrow(run, "key long, fingerprint long")


def _neighbours(value: str) -> F.Column:
    """The fingerprint itself and the 64 that differ from it in one bit."""
    flips = [F.lit(0).cast("long"), *(F.lit((1 << b) - (1 << 64 if b == 63 else 0)).cast("long") for b in range(64))]
    return F.transform(F.array(*flips), lambda flip: F.col(value).bitwiseXOR(flip))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``max_bits`` apart.

    Fingerprints that share a key are joined and their bits compared.  Where
    a key is shared by more than :data:`PAIRED_KEY` fingerprints, pairs would
    grow with their square; there each fingerprint is listed under the 65
    values within one bit of it, and all that meet at a value are at most two
    bits apart and linked to the smallest.  Both ways are exact and connect
    the same fingerprints.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find fingerprints up to {MAX_BITS} bits apart")
    keyed = _keyed(prints).checkpoint()
    counts = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    few = keyed.join(counts.where(F.col("n") <= PAIRED_KEY), "key").select("key", "fingerprint")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = (
        few.withColumnRenamed("fingerprint", "a")
        .join(few.withColumnRenamed("fingerprint", "b"), "key")
        .where((F.col("a") < F.col("b")) & (apart <= max_bits))
        .select("a", "b")
    )
    crowded = keyed.join(counts.where(F.col("n") > PAIRED_KEY), "key").select("fingerprint").distinct()
    near = crowded.select("fingerprint", F.explode(_neighbours("fingerprint")).alias("near"))
    if max_bits < MAX_BITS:
        near = near.join(crowded.select(F.col("fingerprint").alias("b")), F.col("near") == F.col("b"))
        return pairs.union(near.where((F.col("fingerprint") < F.col("b")) & F.lit(max_bits == 1)).select("fingerprint", "b"))
    least = near.groupBy("near").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a < b")
    stars = near.join(least.select("near", "a"), "near").where("fingerprint > a").select("a", F.col("fingerprint").alias("b"))
    return pairs.union(stars)


def near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_bits: int = MAX_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each row's id, its ``fingerprint`` in hex, and its ``component_id``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked; the
    component is named by the smallest id that links lead to.  Rows with the
    same fingerprint are one node, so copies cost nothing beyond the first.
    NULL and empty texts have fingerprint zero.  A repeated row gives one
    result row each; a NULL id is never the smallest unless all are NULL.
    """
    ensure_checkpoint_folder(docs.sparkSession)
    docs = docs.select(F.col(f"`{id_column}`"), F.col(f"`{text_column}`"))
    prints = fingerprints(docs, shingle, id_column, text_column).checkpoint()
    smallest = prints.groupBy("fingerprint").agg(F.min(f"`{id_column}`").alias("_least")).checkpoint()
    found = connected_components(fingerprint_links(smallest.select("fingerprint"), max_bits))
    roots = smallest.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    roots = roots.select("fingerprint", "_least", F.coalesce("root", "fingerprint").alias("root"))
    named = roots.groupBy("root").agg(F.min("_least").alias("component_id"))
    named = roots.join(named, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col(f"`{id_column}`"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
