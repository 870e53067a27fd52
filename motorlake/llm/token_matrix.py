"""Packing token ids into fixed-length rows by best-fit decreasing, written as binary matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from motorlake.llm.texts import slices
from motorlake.llm.tokens import END_OF_TEXT, token_encoder

#: Tokens that a task gathers before it packs them.
GROUP_TOKENS = 1 << 22


class CapacityTree:
    """Open rows by free capacity: a segment tree over capacities finds the smallest that is large enough."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.rows_in = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.rows_in[node] += change
            node //= 2

    def add(self, row: int, capacity: int) -> None:
        self.rows[capacity].append(row)
        self._count(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return a row with the least free capacity of ``need`` or more, and that capacity."""
        node, counts = self.leaves + need, self.rows_in
        while not counts[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if counts[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.rows[capacity].pop(), capacity


def best_fit_decreasing(lengths: np.ndarray, length: int) -> list[list[int]]:
    """Rows of piece numbers; the pieces of a row have at most ``length`` tokens together."""
    tree, rows = CapacityTree(length), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        found = tree.take(need)
        if found is None:
            rows.append([])
            found = len(rows) - 1, length
        rows[found[0]].append(piece)
        tree.add(found[0], found[1] - need)
    return rows


def pack_token_matrix(
    docs: DataFrame,
    length: int = 2048,
    end_id: int = END_OF_TEXT[1],
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """All documents as rows of a token matrix, each row with what attention needs to keep documents apart.

    A document is its text's token ids and ``end_id``.  One longer than
    ``length`` is cut into full rows and a rest, so no token is lost.  Each
    task packs groups of about :data:`GROUP_TOKENS` tokens, without a shuffle.

    ``input_ids`` holds ``length`` little-endian 16-bit ids, filled up with
    ``end_id``; ``cu_seqlens`` the boundaries of the pieces from 0 to the
    number of real tokens; ``position_ids`` 16-bit positions that start again
    at 0 with every piece and in the filling; ``doc_ids`` and ``doc_starts``
    say which document each piece is from and where in it.  A NULL or empty
    text is one token; repeated rows are packed once each.
    """
    if not 0 < length <= 1 << 16:
        raise ValueError("positions have 16 bits")
    encode = token_encoder(docs.sparkSession, tokenizer_folder)
    source = docs.select(
        F.col(f"`{id_column}`"), F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("_text")
    )
    schema = StructType(
        [
            *StructType.fromDDL("input_ids binary, cu_seqlens array<int>, position_ids binary").fields,
            StructField("doc_ids", ArrayType(source.schema[0].dataType)),
            *StructType.fromDDL("doc_starts array<long>").fields,
        ]
    )

    def pack(ids: list[np.ndarray], keys: pa.Array) -> Iterator[pa.RecordBatch]:
        pieces = [(doc, start) for doc, x in enumerate(ids) for start in range(0, len(x), length)]
        lengths = np.array([min(length, len(ids[doc]) - start) for doc, start in pieces])
        rows = best_fit_decreasing(lengths, length)
        for first in range(0, len(rows), 512):
            part = rows[first : first + 512]
            matrix = np.full((len(part), length), end_id, "<u2")
            positions = np.zeros((len(part), length), "<u2")
            bounds = []
            for i, row in enumerate(part):
                ends = np.r_[0, np.cumsum(lengths[row])]
                bounds.append(ends)
                for piece, at, end in zip(row, ends[:-1].tolist(), ends[1:].tolist()):
                    doc, start = pieces[piece]
                    matrix[i, at:end] = ids[doc][start : start + end - at]
                    positions[i, at:end] = np.arange(end - at)
                positions[i, ends[-1] :] = np.arange(length - ends[-1])
            flat = [pieces[piece] for row in part for piece in row]
            offsets = pa.array(np.r_[0, np.cumsum([len(row) for row in part])], pa.int32())
            documents = keys.take(pa.array([doc for doc, _ in flat], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([x.tobytes() for x in matrix], pa.binary()),
                    pa.array(bounds, pa.list_(pa.int32())),
                    pa.array([x.tobytes() for x in positions], pa.binary()),
                    pa.ListArray.from_arrays(offsets, documents),
                    pa.ListArray.from_arrays(offsets, pa.array([start for _, start in flat], pa.int64())),
                ],
                names=schema.names,
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys, size = [], [], 0
        for batch in batches:
            for part in slices(batch, 1):
                ids += [np.append(encode(text), np.uint16(end_id)) for text in part.column(1).to_pylist()]
                keys.append(part.column(0))
                size += sum(map(len, ids[-part.num_rows :]))
                if size >= GROUP_TOKENS:
                    yield from pack(ids, pa.chunked_array(keys).combine_chunks())
                    ids, keys, size = [], [], 0
        if ids:
            yield from pack(ids, pa.chunked_array(keys).combine_chunks())

    return source.mapInArrow(run, schema)


def write_token_matrix(packed: DataFrame, path: str) -> None:
    """Write a packed matrix as Parquet files, one binary row per sequence; ``path`` must not exist yet."""
    packed.write.parquet(path)
