"""Arrow plumbing shared by the text operators: whole texts as byte buffers.

Operators see a column of texts as one flat byte array with offsets, so they
work on many documents at a time without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Documents are handled in groups of about this many bytes; a longer one is a group alone.
GROUP_BYTES = 1 << 20
# Results go back to Spark for about this many bytes of text at a time.
BATCH_BYTES = 4 << 20


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and the n + 1 offsets of its values; null is empty."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    if column.null_count:
        column = column.fill_null(b"" if "binary" in str(column.type) else "")
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[ends[0]:ends[-1]], ends - ends[0]


def groups(offsets: np.ndarray, limit: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes together, in order."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def binary_array(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.binary())


def map_texts(docs: DataFrame, texts: list[str], carry: list[str], added: StructType,
              start: Callable[[], Callable[..., list[pa.Array]]]) -> DataFrame:
    """The ``carry`` columns of ``docs`` with the ``added`` ones computed from whole texts.

    ``start`` runs once in each task and returns the function that turns the
    columns named in ``texts`` into the added ones.  It gets a few megabytes of
    rows at a time.  A carried column whose name is added as well (in any case)
    is replaced, as ``withColumn`` does.
    """
    new = {f.name.lower() for f in added.fields}
    carry = [c for c in carry if c.lower() not in new]
    fields = [docs.schema[c] for c in carry]
    source = docs.select(*[F.col(f"`{c}`") for c in carry],
                         *[F.col(f"`{c}`").alias(f"mapped {i}") for i, c in enumerate(texts)])
    names = carry + [f.name for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for first, last in groups(text_buffers(batch.column(len(carry)))[1], BATCH_BYTES):
                part = batch.slice(first, last - first)
                columns = part.columns[:len(carry)] + compute(*part.columns[len(carry):])
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return source.mapInArrow(run, StructType(fields + added.fields))
