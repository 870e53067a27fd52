"""Running a Python function over whole texts in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text handed to a function at once; a longer text comes alone.
BATCH_BYTES = 4 << 20

#: For ``bytes.translate``: lower-cases A-Z and blanks every ASCII character that is no letter or digit.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def slices(batch: pa.RecordBatch, column: int, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts in ``column`` have about ``limit`` bytes together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def measure_texts(
    docs: DataFrame,
    columns: str,
    measure: Callable[[list], Sequence],
    id_column: str = "doc_id",
    text_column: str = "text",
    as_bytes: bool = True,
) -> DataFrame:
    """One row per input row: its id and the ``columns`` that ``measure`` returns for its text.

    ``measure`` gets a list of texts, as UTF-8 bytes or strings, and returns
    one sequence per column.  A NULL text counts as empty, a NULL id stays
    NULL, and other columns of ``docs`` are ignored.  Nothing is shuffled.
    """
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    source = docs.select(F.col(f"`{id_column}`"), (text.cast("binary") if as_bytes else text).alias("_text"))
    schema = StructType([source.schema[0], *StructType.fromDDL(columns).fields])
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                found = measure(part.column(1).to_pylist())
                arrays = [pa.array(x, field.type) for x, field in zip(found, list(types)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(types[0].type), *arrays], schema=types)

    return source.mapInArrow(run, schema)
