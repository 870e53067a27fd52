"""Nearest vectors by inner product, with a vantage-point tree per shard.

The largest inner product is the smallest distance once every stored vector
has one more component, which brings all of them to the length of the longest,
and queries have zero there.  A tree halves its vectors by their distance from
a vantage point.  By the triangle inequality a half can be left out if the
query is further from its shell than from the worst neighbour found so far;
``relax`` times that gap is compared, so 1 gives an exact search and larger
values a faster one that can miss neighbours.

Shards hold about equally many vectors, chosen by a hash of the id.  Their
number grows with the root of the table, as do their sizes: both the copies of
the queries and the memory of a task stay small against the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Vectors that a tree doesn't split further.
LEAF = 512
#: Queries that go through a tree together.
BLOCK = 1024
#: Distinct vectors kept beyond the wanted number, as sums in another order may differ in the last digits.
SPARE = 12
#: Bits of a vector's row number, and of its distance before it, in the order of neighbours.
ROW_BITS, DISTANCE_BITS = 26, 36


@dataclass
class Split:
    vantage: np.ndarray
    shells: list[tuple[float, float]]
    halves: list[Split | np.ndarray]


def plant(vectors: np.ndarray, rows: np.ndarray) -> Split | np.ndarray:
    """A tree over some rows of ``vectors``; rows all equally far from the vantage point stay together."""
    if len(rows) <= LEAF:
        return rows
    vantage = vectors[rows[0]]
    away = np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors[rows] - vantage, vectors[rows] - vantage), 0))
    near = away <= np.median(away)
    if near.all():
        near = away < away.max()
    if not near.any():
        return rows
    parts = [near, ~near]
    return Split(vantage, [(away[p].min(), away[p].max()) for p in parts], [plant(vectors, rows[p]) for p in parts])


class Shard:
    """Searchable vectors with their ids; equal vectors are one, with the smallest ids that could be wanted."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, k: int, relax: float):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)]
        first = np.flatnonzero(new)
        by_id = np.argsort(ids[first])  # equally near vectors are then in the order of their rows
        owner = np.argsort(by_id)[np.cumsum(new) - 1]
        kept = np.flatnonzero(new | np.r_[True, ids[1:] != ids[:-1]])
        kept = kept[np.lexsort((ids[kept], owner[kept]))]
        ids, owner, first = ids[kept], owner[kept], first[by_id]
        start = np.searchsorted(owner, np.arange(len(first)))
        place = np.arange(len(ids)) - start[owner]
        wanted = place <= k  # one of them may be the query itself
        self.ids, self.owner = ids[wanted], owner[wanted]
        self.start = np.searchsorted(self.owner, np.arange(len(first) + 1))
        self.vectors, self.longest, self.k, self.relax = vectors[first], longest, k, relax
        rest = np.sqrt(np.maximum(longest - np.einsum("ij,ij->i", self.vectors, self.vectors), 0))
        self.tree = plant(np.c_[self.vectors, rest], np.arange(len(first)))

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Row numbers of each query's nearest distinct vectors; where there are fewer, the rest are -1."""
        size = min(self.k + 1 + SPARE, len(self.vectors))
        none = np.iinfo(np.int64).max
        best = np.full((len(queries), size), none)  # distance and row number in one
        lengths = np.einsum("ij,ij->i", queries, queries) + self.longest
        unit = 2 * lengths / (1 << DISTANCE_BITS)

        def visit(node: Split | np.ndarray, who: np.ndarray) -> None:
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                away = lengths[who, None] - 2 * (queries[who] @ self.vectors[node].T)
                new = np.rint(np.maximum(away, 0) / unit[who, None]).astype(np.int64) << ROW_BITS | node
                best[who] = np.partition(np.c_[best[who], new], size - 1, axis=1)[:, :size]
                return
            d = np.sqrt(np.maximum(lengths[who] - 2 * (queries[who] @ node.vantage[:-1]), 0))
            gaps = [np.maximum(np.maximum(low - d, d - high), 0) for low, high in node.shells]
            inside = gaps[0] <= gaps[1]
            for half, chosen in ((0, inside), (1, ~inside), (1, inside), (0, ~inside)):
                last = best[who].max(axis=1)
                worst = np.where(last == none, np.inf, np.sqrt((last >> ROW_BITS) * unit[who]))
                visit(node.halves[half], who[chosen & (self.relax * gaps[half] <= worst + 1e-5 * np.sqrt(lengths[who]))])

        visit(self.tree, np.arange(len(queries)))
        return np.where(best == none, -1, best & (1 << ROW_BITS) - 1)

    def answer(self, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, ids and scores of up to ``k`` nearest vectors a query, not in order."""
        found = self.search(queries)
        scores = np.zeros(found.shape)
        for j in range(queries.shape[1]):  # one order of adding up gives equal vectors equal scores everywhere
            scores += self.vectors[found, j] * queries[:, j, None]
        query, column = np.nonzero(found >= 0)
        rows = found[query, column]
        copies = self.start[rows + 1] - self.start[rows]
        query, scores = np.repeat(query, copies), np.repeat(scores[query, column], copies)
        at = np.repeat(self.start[rows] - np.cumsum(copies) + copies, copies) + np.arange(len(query))
        ids = self.ids[at]
        other = ids != query_ids[query]
        query, ids, scores = query[other], ids[other], scores[other]
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < self.k
        return query_ids[query[kept]], ids[kept], scores[kept]


def _usable(vector: Column) -> Column:
    """True for vectors of finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    relax: float = 3.0,
    shards: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` holds: ``query_id, rank, vec_id, score``.

    Nearness is the inner product in double precision, largest first; equally
    near rows are ordered by id.  Ids are whole numbers.  Rows without an id,
    and vectors that are NULL, zero or have a NULL, infinite or undefined
    component take no part, and vectors are compared only with those of the
    same number of components.  Repeated rows count once, and a row with the
    query's own id is never its neighbour.  A query without others gives no rows.
    """
    if relax < 1:
        raise ValueError("relax is 1 for an exact search, or more")
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector"))).withColumn("width", F.size("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, longest = rows.agg(F.count("*"), F.max(square)).first()
    shards = shards or max(1, int(np.ceil(np.sqrt(n) / 32)))
    stored = rows.select("width", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    asking = rows.where("asks").select("width", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "asks", "id", "vector")
    dealt = stored.union(asking).repartition("width", "shard").sortWithinPartitions("width", "shard", "asks")
    schema = StructType.fromDDL("query_id long, vec_id long, score double")
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, shard = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                part, key, asks = batch.slice(start, stop - start), tuple(keys[:2, start]), keys[2, start]
                if key != current:
                    current, waiting, shard = key, [], None
                ids, block = part.column(3).to_numpy(), _matrix(part.column(4))
                if not asks:
                    waiting.append((ids, block))
                    continue
                if shard is None and waiting:
                    shard, waiting = Shard(*map(np.concatenate, zip(*waiting)), longest, k, relax), []
                for at in range(0, len(ids) if shard else 0, BLOCK):
                    found = shard.answer(ids[at : at + BLOCK], block[at : at + BLOCK])
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], schema=types)

    found = dealt.mapInArrow(run, schema)
    nearest = F.slice(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("s"), "vec_id", "score"))), 1, k)
    return found.groupBy("query_id").agg(nearest.alias("found")).select(
        "query_id", F.posexplode("found").alias("at", "one")
    ).select("query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", "one.score")
