"""Packing documents into token sequences whose sources keep target proportions.

Every source is a queue of tokens, documents one after another.  Deficit
round-robin hands out slots of ``quantum`` tokens: each round credits every
queue with its target share, the queue with the largest credit fills the next
slot, and what a slot takes too much or too little stays as its deficit for
later slots and sequences.  Slot k of a queue with weight w is due at time
(k + 1/2) / w, so its place among all slots follows from the queues' weights
and lengths alone.  Every task can work out its own documents' places, with
the deficits of all slots before them already in.

Working that out takes a step per queue, so beyond a number of sources the
smallest ones share a queue.  In it their slots lie evenly spread as well, in
an order that is kept as a table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motorlake.llm.components import ensure_checkpoint_folder
from motorlake.llm.texts import slices
from motorlake.llm.tokens import token_encoder

#: Sources with a target get a queue each, then those with the most tokens, up to this many queues; the rest share one.
MAX_QUEUES = 64
#: Tokens of the shared queue whose slots are put in order by one task.
ORDERED_TOKENS = 1 << 24
#: Offsets of queue parts are broadcast up to this many rows, and joined by a shuffle beyond.
BROADCAST_ROWS = 200_000


@dataclass(frozen=True)
class Schedule:
    """Where each queue's tokens go."""

    tokens: np.ndarray
    weights: np.ndarray
    length: int
    quantum: int

    def slot_places(self, queue: int, slots: np.ndarray) -> np.ndarray:
        """Place of the queue's full slots among all queues' slots, in the order in which they are due."""
        places, own = slots.copy(), int(self.weights[queue])
        for other, (weight, full) in enumerate(zip(self.weights.tolist(), (self.tokens // self.quantum).tolist())):
            if other != queue:
                due = (2 * slots + 1) * weight - own
                # Slots of the other queue that are due before, and of queues before this one also those due just then.
                before = due // (2 * own) + 1 if other < queue else -(-due // (2 * own))
                places += np.clip(before, 0, full)
        return places

    def positions(self, queue: int, starts: np.ndarray) -> np.ndarray:
        """Position of tokens of a queue in the stream of all sequences.

        What is left of each queue after its last full slot goes to the end.
        """
        slots = starts // self.quantum
        full, rest = self.tokens // self.quantum, self.tokens % self.quantum
        last = full.sum() * self.quantum + rest[:queue].sum() + starts - full[queue] * self.quantum
        return np.where(slots < full[queue], self.slot_places(queue, slots) * self.quantum + starts % self.quantum, last)

    def sequence_starts(self) -> np.ndarray:
        """Starts of the sequences after the last full one, whose lengths are powers of two, and the end."""
        total = int(self.tokens.sum())
        starts, left = [total - total % self.length], total % self.length
        while left:
            part = 1 << left.bit_length() - 1
            starts.append(starts[-1] + part)
            left -= part
        return np.array(starts)

    def pieces(self, queue: int, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces of documents of one queue: document, start in it, length, sequence and offset there."""
        slots = starts // self.quantum
        counts = (starts + lengths - 1) // self.quantum - slots + 1
        doc = np.repeat(np.arange(len(starts)), counts)
        slot = slots[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = np.maximum(starts[doc], slot * self.quantum)
        end = np.minimum((starts + lengths)[doc], (slot + 1) * self.quantum)
        at, tail = self.positions(queue, begin), self.sequence_starts()
        rest = slot >= self.tokens[queue] // self.quantum
        if rest.any():
            # What is left of a queue may cross the ends of sequences; full slots never do.
            before = tail[0] - self.length * np.arange(1, len(self.tokens) * self.quantum // self.length + 2)
            cuts = np.r_[before, tail]
            more = [
                (doc[i], begin[i] + cut - at[i], end[i])
                for i in np.flatnonzero(rest)
                for cut in cuts[(cuts > at[i]) & (cuts < at[i] + end[i] - begin[i])]
            ]
            if more:
                doc, begin, end = (np.r_[x, y] for x, y in zip((doc, begin, end), np.array(more).T))
                order = np.lexsort((begin, doc))
                doc, begin, end = doc[order], begin[order], end[order]
                same = np.r_[doc[1:] == doc[:-1], False]
                end = np.where(same, np.r_[begin[1:], 0], end)
                at = self.positions(queue, begin)
        short = np.searchsorted(tail, at, side="right") - 1
        sequence = np.where(short < 0, at // self.length, tail[0] // self.length + short)
        offset = np.where(short < 0, at % self.length, at - tail[np.maximum(short, 0)])
        follows = (doc[1:] == doc[:-1]) & (sequence[1:] == sequence[:-1]) & (offset[1:] == (offset + end - begin)[:-1])
        first = np.flatnonzero(np.r_[True, ~follows])
        return doc[first], (begin - starts[doc])[first], np.add.reduceat(end - begin, first), sequence[first], offset[first]


def _tokenized(docs: DataFrame, encode, end_id: int, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """Per row its token ids and, for its source, the tokens before it in the same task."""
    source = docs.select(
        F.col(f"`{id_column}`"),
        F.coalesce(F.col(f"`{source_column}`").cast("string"), F.lit("")).alias("_source"),
        F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("_text"),
    )
    schema = StructType(
        [*source.schema.fields[:2], *StructType.fromDDL("_part int, _before long, _n long, _ids binary").fields]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_id, before = TaskContext.get().partitionId(), {}
        for batch in batches:
            for part in slices(batch, 2):
                sources = part.column(1).to_pylist()
                ids = [np.append(encode(text), np.uint16(end_id)) for text in part.column(2).to_pylist()]
                starts = []
                for name, x in zip(sources, ids):
                    starts.append(before.get(name, 0))
                    before[name] = starts[-1] + len(x)
                columns = [
                    pa.array([part_id] * len(ids), pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([x.tobytes() for x in ids], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], names=schema.names)

    return source.mapInArrow(run, schema)


def _shared_order(sizes: DataFrame, total: int, quantum: int) -> DataFrame:
    """Where each slot of the sources in ``sizes (_source, n)`` begins in their shared queue.

    Every source's slots are spread evenly over the queue.  Each source begins
    at its own point of the first interval, so that those of one slot don't meet.
    """
    count = F.ceil(F.col("n") / quantum)
    phase = (F.pmod(F.xxhash64("_source"), F.lit(1 << 20)) + 0.5) / (1 << 20)
    slots = sizes.select("_source", "n", count.alias("_count"), F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias("_slot"))
    stretches = total // ORDERED_TOKENS + 1
    slots = slots.select(
        "_source",
        "_slot",
        F.least(F.lit(quantum), F.col("n") - F.col("_slot") * quantum).alias("_size"),
        ((F.col("_slot") + phase) / F.col("_count")).alias("_due"),
    ).withColumn("_stretch", F.floor(F.col("_due") * stretches))
    before = Window.unboundedPreceding, -1
    # One row per stretch: few enough for one task.
    bases = slots.groupBy("_stretch").agg(F.sum("_size").alias("_sum"))
    base = F.sum("_sum").over(Window.partitionBy(F.lit(0)).orderBy("_stretch").rowsBetween(*before))
    bases = bases.select("_stretch", F.coalesce(base, F.lit(0)).alias("_base"))
    own = F.sum("_size").over(Window.partitionBy("_stretch").orderBy("_due", "_source", "_slot").rowsBetween(*before))
    slots = slots.withColumn("_own", F.coalesce(own, F.lit(0))).join(F.broadcast(bases), "_stretch")
    return slots.select(F.col("_source").alias("_s"), F.col("_slot").alias("_k"), (F.col("_base") + F.col("_own")).alias("_at"))


def _cut_at_slots(placed: DataFrame, slots: DataFrame, quantum: int) -> DataFrame:
    """Documents placed in their sources, cut at the ends of slots and placed in the shared queue."""

    def part(slot):
        begin = F.greatest(F.col("_start"), slot * quantum)
        end = F.least(F.col("_start") + F.col("_doc_tokens"), (slot + 1) * quantum)
        skip = begin - F.col("_start")
        ids = F.substring("_ids", (2 * skip + 1).cast("int"), (2 * (end - begin)).cast("int"))
        return F.struct(slot.alias("slot"), (begin - slot * quantum).alias("offset"), skip.alias("skip"), ids.alias("ids"))

    first, last = (F.floor(x / quantum) for x in (F.col("_start"), F.col("_start") + F.col("_doc_tokens") - 1))
    parts = placed.withColumn("_cut", F.explode(F.transform(F.sequence(first, last), part)))
    joined = parts.join(slots, (F.col("_source") == F.col("_s")) & (F.col("_cut.slot") == F.col("_k")))
    return joined.select(
        placed[0],
        "_source",
        "_queue",
        (F.col("_at") + F.col("_cut.offset")).alias("_start"),
        F.col("_cut.ids").alias("_ids"),
        F.col("_cut.skip").alias("_skip"),
        "_doc_tokens",
    )


def pack_mixture(
    docs: DataFrame,
    targets: dict[str, float] | None = None,
    length: int = 2048,
    quantum: int = 128,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens, one row per piece.

    ``targets`` are relative token shares of sources.  Without them, each
    source's share of all tokens is its target, so all queues end together; a
    source without a target gets its natural weight among the rest.  When a
    queue runs out, the others share its slots.

    A piece has the document's id, its ``start`` and ``length`` in the
    document's tokens, ``ids_crc32`` over its ids as little-endian 32-bit
    numbers, ``doc_tokens``, and its ``sequence_id`` and ``offset``.  All
    sequences are full but the last few, whose lengths are powers of two.
    Each document ends in ``end_id``, so a NULL or empty text is one token.
    A NULL source is a queue too; repeated rows are packed once each.
    """
    if length % quantum:
        raise ValueError("the quantum must divide the sequence length")
    ensure_checkpoint_folder(docs.sparkSession)
    encode = token_encoder(docs.sparkSession, tokenizer_folder)
    tokens = _tokenized(docs, encode, end_id, id_column, text_column, source_column).checkpoint()

    parts = tokens.groupBy("_source", "_part").agg(F.sum("_n").alias("_n")).checkpoint()
    by_source = parts.groupBy("_source").agg(F.sum("_n").alias("n"))
    named = F.col("_source").isin([*(targets or {})])
    largest = by_source.orderBy(F.desc(named), F.desc("n"), "_source").limit(max(MAX_QUEUES - 1, len(targets or {}))).collect()
    queue_of = F.when(F.lit(False), 0)
    for number, row in enumerate(largest):
        queue_of = queue_of.when(F.col("_source") == row._source, number)
    queue_of = queue_of.otherwise(len(largest))
    total = by_source.agg(F.sum("n")).first()[0] or 0
    sizes = [r.n for r in largest] + [total - sum(r.n for r in largest)]
    shares = [n / max(total, 1) for n in sizes]
    if targets:
        scale = sum(targets.values())
        shares = [targets[r._source] / scale if r._source in targets else x for r, x in zip([*largest], shares)] + shares[-1:]
    schedule = Schedule(
        np.array(sizes, np.int64), np.array([max(1, round(x * (1 << 20))) for x in shares], np.int64), length, quantum
    )

    parts = parts.withColumn("_queue", queue_of)
    order = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("_source").alias("_s"),
        F.col("_part").alias("_p"),
        "_queue",
        F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_base"),
    ).checkpoint()
    if parts.count() <= BROADCAST_ROWS:
        parts = F.broadcast(parts)
    placed = tokens.join(parts, (F.col("_source") == F.col("_s")) & (F.col("_part") == F.col("_p"))).select(
        F.col(f"`{id_column}`"),
        "_source",
        "_queue",
        (F.col("_base") + F.col("_before")).alias("_start"),
        "_ids",
        F.lit(0).cast("long").alias("_skip"),
        F.col("_n").alias("_doc_tokens"),
    )
    if sizes[-1]:
        shared = F.col("_queue") == len(largest)
        slots = _shared_order(by_source.where(queue_of == len(largest)), sizes[-1], quantum)
        placed = placed.where(~shared).union(_cut_at_slots(placed.where(shared), slots, quantum))
    placed = placed.drop("_source")
    schema = StructType(
        [
            placed.schema[0],
            *StructType.fromDDL(
                "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
            ).fields,
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 3):
                ids = [np.frombuffer(x, "<u2").astype("<u4") for x in part.column(3).to_pylist()]
                queues, starts = (part.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (1, 2))
                skips, doc_tokens = (part.column(i).to_numpy(zero_copy_only=False) for i in (4, 5))
                lengths = np.array([len(x) for x in ids], np.int64)
                found = []
                for queue in np.unique(queues).tolist():
                    own = np.flatnonzero(queues == queue)
                    doc, *pieces = schedule.pieces(queue, starts[own], lengths[own])
                    found.append(np.stack([own[doc], *pieces]))
                row, start, length, sequence, offset = np.concatenate(found, axis=1)
                crcs = [zlib.crc32(ids[r][a : a + n]) for r, a, n in zip(row.tolist(), start.tolist(), length.tolist())]
                columns = [pa.array(x, pa.int64()) for x in (start + skips[row], length, crcs, doc_tokens[row], sequence, offset)]
                keys = part.column(0).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([keys, *columns], names=schema.names)

    return placed.mapInArrow(run, schema)
