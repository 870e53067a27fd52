"""Removing what repeats across a corpus, by overlapping windows of three lines or 50 words.

A window of lines is three consecutive lines of one text; blank lines are passed
over and white space around a line doesn't count.  Of all occurrences of a window
the first one stays: the one with the smallest id, then the smallest position.
The lines that later occurrences cover are removed together, so a long shared
passage goes as a whole while a single common line between unique ones stays.
In what the lines leave, windows of words do the same for passages that stand on
one or two lines, or begin and end inside lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motorlake.llm.components import ensure_checkpoint_folder
from motorlake.llm.passages import WORD, anchors, cut_words, hashed_words, passages_around, places_by_hash
from motorlake.llm.texts import slices

WINDOW = 3
#: Words of the shortest passage that is removed wherever it begins and ends.
PASSAGE = 50


def written_lines(text: str) -> list[str]:
    """The lines of a text that hold more than white space, stripped."""
    return [line for raw in text.split("\n") if (line := raw.strip())]


def remove_lines(text: str, starts: list[int], window: int = WINDOW) -> tuple[str, int]:
    """The text without the lines that windows at ``starts`` cover, and how many they were.

    Positions count written lines.  Blank lines go with the written line before them.
    """
    covered = {line for start in starts for line in range(start, start + window)}
    kept, at, drop = [], -1, False
    for line in text.split("\n"):
        if line.strip():
            at += 1
            drop = at in covered
        if not drop:
            kept.append(line)
    return "\n".join(kept), len(covered)


def remove_passages(text: str, starts: list[int], passage: int = PASSAGE) -> tuple[str, int]:
    """The text without the words that passages at ``starts`` cover, and how many lines went whole.

    Blank lines go with the written line before them.
    """
    covered = bytearray(max(starts) + passage)
    for start in starts:
        covered[start : start + passage] = b"\1" * passage
    kept, at, drop, removed = [], 0, False, 0
    for line in text.split("\n"):
        n = len(WORD.findall(line))
        gone = covered[at : at + n].ljust(n, b"\0")
        at += n
        if n:
            drop = all(gone)
            removed += drop
        if not drop:
            kept.append(cut_words(line, gone) if any(gone) else line)
    return "\n".join(kept), removed


def _row_key(id_column: str, text_column: str) -> list[Column]:
    """Rows are told apart by id and text, so that ids used twice don't mix their lines."""
    return [F.col(f"`{id_column}`").alias("_id"), F.xxhash64(F.col(f"`{text_column}`")).alias("_text_hash")]


def line_windows(source: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per window of ``source (_id, _text_hash, _text)``: the row's key, the position, and a 128-bit hash."""
    schema = StructType([*source.schema.fields[:2], *StructType.fromDDL("_at int, _hash binary").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                rows, places, hashes = [], [], []
                for row, text in enumerate(part.column(2).to_pylist()):
                    lines = written_lines(text or "")
                    for at in range(len(lines) - window + 1):
                        rows.append(row)
                        places.append(at)
                        hashes.append(xxhash.xxh3_128_digest("\n".join(lines[at : at + window])))
                keys = part.select([0, 1]).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, pa.array(places, pa.int32()), pa.array(hashes, pa.binary())], names=schema.names
                )

    return source.mapInArrow(run, schema)


def later_windows(windows: DataFrame) -> DataFrame:
    """Per row with windows that occurred before: their positions.

    Only windows with a second occurrence are joined back.  The aggregate and
    the join read the same exchange, so the texts are cut into windows once.
    """
    windows = windows.repartition("_hash")
    place = F.struct("_id", "_text_hash", "_at")
    first = windows.groupBy("_hash").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
    repeated = first.where("_first < _last").select("_hash", "_first")
    later = windows.join(repeated, "_hash").where(place > F.col("_first"))
    return later.groupBy("_id", "_text_hash").agg(F.collect_list("_at").alias("_starts"))


def _word_runs(marked: DataFrame, text_column: str, window: int, passage: int) -> DataFrame:
    """Per row and hash, the places of its anchors, or of the passages around its ``_places`` if it has that column.

    ``marked`` has the rows' keys as ``_key0`` and ``_key1``, and in ``_starts``
    the lines that are removed first.
    """
    names = marked.columns
    text_at, starts_at, *keys_at = (names.index(c) for c in (text_column, "_starts", "_key0", "_key1"))
    places_at = names.index("_places") if "_places" in names else None
    key = marked.select(F.col("_key0").alias("_id"), F.col("_key1").alias("_text_hash")).schema.fields
    schema = StructType([*key, *StructType.fromDDL("_places array<int>, _hash binary").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if places_at is not None:
                batch = batch.filter(pc.greater(pc.fill_null(pc.list_value_length(batch.column(places_at)), 0), 0))
            for part in slices(batch, text_at, 1 << 20):
                rows = zip(part.column(text_at).to_pylist(), part.column(starts_at).to_pylist())
                texts = [remove_lines(t, starts, window)[0] if starts else t or "" for t, starts in rows]
                words, owner = hashed_words([t.encode() for t in texts])
                if places_at is None:
                    found = anchors(words, owner, passage)
                else:
                    lists = part.column(places_at)
                    first = np.searchsorted(owner, np.arange(len(texts)))
                    places = lists.flatten().to_numpy() + np.repeat(first, pc.list_value_length(lists).to_numpy())
                    found = passages_around(words, owner, passage, places)
                row, *columns = places_by_hash(owner, *found)
                keys = [part.column(i).take(pa.array(row)) for i in keys_at]
                yield pa.RecordBatch.from_arrays([*keys, *columns], names=schema.names)

    return marked.mapInArrow(run, schema)


def _repeated_anchors(found: DataFrame) -> DataFrame:
    """The places of anchors that occur twice or more.

    The aggregate uses every column, so that it shares the join's exchange.
    """
    found, row = found.repartition("_hash"), F.struct("_id", "_text_hash", "_places")
    ends = found.groupBy("_hash").agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    twice = ends.where((F.col("_first") < F.col("_last")) | (F.size("_first._places") > 1)).select("_hash")
    return found.join(twice, "_hash").select("_id", "_text_hash", "_places")


def _later_passages(found: DataFrame) -> DataFrame:
    """The places of passages that occurred before, in an earlier row or in the same one."""
    found, row = found.repartition("_hash"), F.struct("_id", "_text_hash", "_places")
    first = found.groupBy("_hash").agg(F.min(row).alias("_first"))
    again = F.when(row > F.col("_first"), F.col("_places")).otherwise(F.slice("_places", 2, F.size("_places")))
    return found.join(first, "_hash").select("_id", "_text_hash", again.alias("_places")).where(F.size("_places") > 0)


def _with_lines(places: DataFrame, lines: DataFrame) -> DataFrame:
    """Per row the ``_places`` of its words, and the ``_starts`` of its lines."""
    none = F.lit(None).cast("array<int>")
    both = places.select("*", none.alias("_starts")).union(lines.select("_id", "_text_hash", none, "_starts"))
    lists = (F.flatten(F.collect_list(c)).alias(c) for c in ("_starts", "_places"))
    return both.groupBy("_id", "_text_hash").agg(*lists)


def remove_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW,
    passage: int = PASSAGE,
) -> DataFrame:
    """``docs`` with repeated lines and passages removed from the text, and ``n_removed_lines`` as a last column.

    All other columns pass through (one already named ``n_removed_lines`` is
    replaced).  A line that loses only some of its words isn't counted.  Words
    are what stands between ASCII white space.  A text with fewer than
    ``window`` written lines and ``passage`` words has no window and stays as
    it is, as do NULL and empty texts.  Equal rows with the same id are one
    occurrence: both keep the same text.  A row without an id comes before all others.
    """
    docs = docs.drop("n_removed_lines")
    schema = StructType([*docs.schema.fields, *StructType.fromDDL("n_removed_lines long").fields])
    at = docs.columns.index(text_column)
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}  # any names may occur in the table
    docs, id_column, text_column = docs.toDF(*names.values()), names[id_column], names[text_column]
    source = docs.select(*_row_key(id_column, text_column), F.col(f"`{text_column}`").alias("_text"))
    keyed = docs.select("*", *(c.alias(f"_key{i}") for i, c in enumerate(_row_key(id_column, text_column))))
    same = F.col("_key0").eqNullSafe(F.col("_id")) & (F.col("_key1") == F.col("_text_hash"))
    ensure_checkpoint_folder(docs.sparkSession)
    lines = later_windows(line_windows(source, window)).checkpoint()

    # All three joins shuffle the same columns of the texts, which Spark then does only once.
    def marked(marks: DataFrame) -> DataFrame:
        return keyed.join(marks, same, "left").drop("_id", "_text_hash")

    repeated = _repeated_anchors(_word_runs(marked(lines), text_column, window, passage))
    later = _later_passages(_word_runs(marked(_with_lines(repeated, lines)), text_column, window, passage))
    joined = marked(_with_lines(later, lines)).select(*(F.col(f"`{c}`") for c in docs.columns), "_starts", "_places")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                texts, removed = [], []
                marks = (part.column(part.num_columns - i).to_pylist() for i in (2, 1))
                for text, starts, places in zip(part.column(at).to_pylist(), *marks):
                    text, n = remove_lines(text, starts, window) if starts else (text, 0)
                    text, more = remove_passages(text, places, passage) if places else (text, 0)
                    n += more
                    texts.append(text)
                    removed.append(n)
                columns = part.columns[:-2]
                columns[at] = pa.array(texts, columns[at].type)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], names=schema.names)

    return joined.mapInArrow(run, schema)
