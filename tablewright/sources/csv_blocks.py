"""Read large CSV files with many tasks although cells may hold line breaks.

A file is read as lines, which Spark splits into blocks.  Whether a block begins
inside a quoted cell depends on all lines before it, so each line is first seen as a
function from "a quote is open" before it to the same after it.  Functions of lines
chain into one for each block, those of the blocks tell how each block begins, and
then every block puts its own records together.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What an open quoted cell may go on with, and any number of whole cells, each with its comma.
_QUOTED = r'(?:[^"]++|"")*+'
_CELLS = rf'(?:(?:"{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+'
# Lines that leave a quote open if none, or one, was open before.
OPENS = rf'^{_CELLS}"{_QUOTED}\z'
STAYS_OPEN = rf'^{_QUOTED}(?:\z|"[^,]*+,{_CELLS}"{_QUOTED}\z)'
BLOCK = ["file", "start", "size"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines at ``path`` with their block and whether a quote is open after them, if none or one was before."""
    quotes = F.col("value").contains('"')
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_block_length").alias("size"), (quotes & F.col("value").rlike(OPENS)).alias("if_shut"),
        (~quotes | F.col("value").rlike(STAYS_OPEN)).alias("if_open"), "value")


def open_after(if_shut: np.ndarray, if_open: np.ndarray, before: bool) -> np.ndarray:
    """Whether a quote is open after each line, given whether one was before the first."""
    fixed = if_shut == if_open  # the line decides alone; others keep or turn what was before
    last = np.maximum.accumulate(np.where(fixed, np.arange(len(fixed)), -1))
    turns = np.cumsum(~fixed & if_shut)
    known = np.where(last < 0, before, if_shut[last])
    return known ^ ((turns - np.where(last < 0, 0, turns[last])) % 2 == 1)


def runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The parts of a batch that belong to one block each."""
    starts, files = batch.column(1).to_numpy(), batch.column(0).dictionary_encode().indices.to_numpy()
    cuts = np.flatnonzero((np.diff(starts) != 0) | (np.diff(files) != 0)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        if b > a:
            part = batch.slice(a, b - a)
            yield tuple(part.column(i)[0].as_py() for i in range(3)), part


def flags(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(part.column(i).to_numpy(zero_copy_only=False) for i in (3, 4))


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block: its function, and whether any record ends in it, for both ways to begin."""
    blocks: dict[tuple, list[bool]] = {}
    for batch in batches:
        for block, part in runs(batch):
            after, ends = blocks.get(block, ([False, True], [False, False]))
            for way in (0, 1):
                state = open_after(*flags(part), after[way])
                after[way], ends[way] = bool(state[-1]), ends[way] or not state.all()
            blocks[block] = after, ends
    columns = list(zip(*[(*block, *after, *ends) for block, (after, ends) in blocks.items()])) or [[]] * 7
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64(), pa.int64()] + [pa.bool_()] * 4)],
        names=[*BLOCK, "if_shut", "if_open", "ends_if_shut", "ends_if_open"])


def first_blocks(rows: list) -> tuple[dict[tuple, int], bool]:
    """For each block that begins inside a record, the start of the block in which that record begins.

    Also whether any block ends inside a record, which its file may never finish.
    """
    begun, file, opened, since, crossing = {}, None, False, 0, False
    for r in sorted(rows, key=lambda r: (r.file, r.start)):
        if r.file != file:
            file, opened, since = r.file, False, 0
        if opened:
            begun[r.file, r.start, r.size] = since
        ends = r.ends_if_open if opened else r.ends_if_shut
        since = r.start if ends or not opened else since
        opened = r.if_open if opened else r.if_shut
        crossing |= opened
    return begun, crossing


def assemble(batches: Iterator[pa.RecordBatch], begun: dict[tuple, int], known: set[tuple]) -> Iterator[pa.RecordBatch]:
    """Records as (file, start, place, piece, text): whole ones have piece -1, others the start of the piece's block."""
    current, opened, waiting, place, head = None, False, [], 0, False
    out: list[tuple] = []

    def rest() -> list[tuple]:
        if not waiting:
            return []
        file, start, _ = current
        first = begun[current] if head else start
        return [(file, first, -1 if head else place, start, "\n".join(waiting))]

    for batch in batches:
        for block, part in runs(batch):
            if block != current:
                out += rest()
                if block not in known:
                    raise RuntimeError("the files were split anew while they were read; read them again")
                current, opened, waiting, place, head = block, block in begun, [], 0, block in begun
            state = open_after(*flags(part), opened)
            lines = part.column(5).to_pylist()
            for line, more in zip(lines, state.tolist()):
                if more:
                    waiting.append(line)
                    continue
                text = "\n".join([*waiting, line]) if waiting else line
                if head:  # the end of a record from an earlier block
                    out.append((block[0], begun[block], -1, block[1], text))
                    head = False
                elif waiting or text.strip("\r"):
                    out.append((block[0], block[1], place, -1, text))
                    place += 1
                waiting = []
            opened = bool(state[-1])
        yield to_batch(out)
        out = []
    yield to_batch(rest() if current else [])


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
                                      names=["file", "start", "place", "piece", "text"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record of the CSV files at ``path``, by ``file``, ``start`` of its block and ``place`` in it.

    Blank lines are left out.  Only records that cross the edge of a block are exchanged.
    """
    lines = read_lines(spark, path)
    blocks = lines.drop("value").mapInArrow(
        summarise, "file string, start long, size long, if_shut boolean, if_open boolean, ends_if_shut boolean, ends_if_open boolean"
    ).collect()
    begun, crossing = first_blocks(blocks)
    shared = spark.sparkContext.broadcast((begun, {(r.file, r.start, r.size) for r in blocks}))
    records = lines.mapInArrow(lambda batches: assemble(batches, *shared.value),
                               "file string, start long, place long, piece long, text string")
    whole = records.where("piece < 0").drop("piece")
    if not crossing:
        return whole
    pieces = F.sort_array(F.collect_list(F.struct("piece", "text")))
    joined = records.where("piece >= 0").groupBy("file", "start").agg(
        F.max("place").alias("place"), F.array_join(F.transform(pieces, lambda p: p["text"]), "\n").alias("text"))
    return whole.unionByName(joined)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
