"""Find benchmark passages in training text, and remove the passages or the documents.

A benchmark item is cut into windows of consecutive normalised words.  Their
hashes go to every task as a set; documents are scanned window by window, and
each hash that is found is checked against the window's own words.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType)

from tablewright.llm.arrow_text import groups, map_texts, text_buffers
from tablewright.llm.words import (LOWER, WordHasher, byte_table, find_words, run_hashes,
                                   runs_inside)
from tablewright.session import checkpoint_root

WINDOW_WORDS = 10
# Windows are sent to the tasks in parts of at most about this many bytes; a
# larger benchmark takes more than one scan.
PART_BYTES = 16 << 20
# Digits, letters and every character beyond ASCII; texts are lower-cased first.
WORD = byte_table(lambda b: b >= 0x80 or chr(b).isdigit() or "a" <= chr(b) <= "z")
FILTER_BITS = 20

WINDOWS = StructType([StructField("windows", ArrayType(StructType([
    StructField("length", IntegerType()), StructField("hash", LongType()), StructField("words", BinaryType())])))])
HITS = StructType([StructField("n_words", LongType()), StructField("found_words", ArrayType(IntegerType())),
                   StructField("found_items", ArrayType(StringType()))])
CLEANED = StructType([StructField("clean_text", StringType())])


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(data[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist()))


def cut_windows(column: pa.Array) -> list[pa.Array]:
    """Each item's windows; an item with fewer words than a window is one window."""
    data, offsets = text_buffers(column)
    data = LOWER[data]
    starts, ends, first = find_words(data, offsets, WORD)
    hashes = WordHasher()(data, starts, ends)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        length = int(min(WINDOW_WORDS, b - a))
        runs = run_hashes(hashes[a:b], length).view(np.int64).tolist() if length else []
        out.append([{"length": length, "hash": h, "words": joined(data, starts[a + i:a + i + length], ends[a + i:a + i + length])}
                    for i, h in enumerate(runs)])
    return [pa.array(out, pa.list_(pa.struct([("length", pa.int32()), ("hash", pa.int64()), ("words", pa.binary())])))]


def scanner(windows: list[Row]):
    """A function that finds ``windows`` in texts: word counts, hit word positions, items."""
    known: dict[tuple[int, int], dict[bytes, set[str]]] = defaultdict(dict)
    for w in windows:
        known[w.length, w.hash].setdefault(bytes(w.words), set()).update(w.items)
    lengths = sorted({length for length, _ in known})
    filters = {}
    for length in lengths:
        filters[length] = np.zeros(1 << FILTER_BITS, bool)
        own = np.array([h for n, h in known if n == length], np.int64).view(np.uint64)
        filters[length][own >> np.uint64(64 - FILTER_BITS)] = True
    hasher = WordHasher()

    def scan(column: pa.Array) -> list[pa.Array]:
        every, offsets = text_buffers(column)
        counts, found, items = [], [], []
        for top, bottom in groups(offsets):
            data = LOWER[every[offsets[top]:offsets[bottom]]]
            starts, ends, first = find_words(data, offsets[top:bottom + 1] - offsets[top], WORD)
            hashes = hasher(data, starts, ends)
            hit, names = np.zeros(len(starts), bool), defaultdict(set)
            for length in lengths:
                runs = run_hashes(hashes, length)
                maybe = filters[length][runs >> np.uint64(64 - FILTER_BITS)] & runs_inside(first, length)
                for i in np.flatnonzero(maybe).tolist():
                    texts = known.get((length, int(runs[i].view(np.int64))))
                    if texts and (of := texts.get(joined(data, starts[i:i + length], ends[i:i + length]))) is not None:
                        hit[i:i + length] = True
                        names[int(np.searchsorted(first, i, "right")) - 1] |= of
            counts += np.diff(first).tolist()
            at = np.flatnonzero(hit)
            cuts = np.searchsorted(at, first).tolist()
            for row, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                found.append((at[a:b] - first[row]).tolist() if b > a else [])
                items.append(sorted(names[row]) if row in names else [])
        return [pa.array(counts, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]

    return scan


def cut_out(texts: pa.Array, found: pa.Array) -> list[pa.Array]:
    """The texts without the words at the given positions, nor what stands between two of them in a row."""
    data, offsets = text_buffers(texts)
    starts, ends, first = find_words(LOWER[data], offsets, WORD)
    keep = np.ones(len(data), bool)
    for row, positions in enumerate(found.to_pylist()):
        at = np.array(positions or [], np.int64) + first[row]
        for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1):
            if len(run):
                keep[starts[run[0]]:ends[run[-1]]] = False
    out = [data[a:b][keep[a:b]].tobytes().decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
    return [pa.array(out, pa.string())]


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``found_words`` and ``found_items``.

    ``found_words`` lists the positions of words inside any occurrence of a
    benchmark window, ``found_items`` the items (as text, sorted) whose windows
    occur.  A null or empty text has no words and an empty benchmark finds
    nothing.  An item without an id still marks words but is not listed, and
    repeated items count once.  Every row of ``docs`` is kept; a column that is
    already named as an output is replaced.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("item text"))
    windows = (map_texts(items, ["item text"], ["item"], WINDOWS, lambda: cut_windows)
               .select("item", F.inline("windows")).groupBy("length", "hash", "words")
               .agg(F.collect_set("item").alias("items")))
    windows = windows.checkpoint()
    size = windows.agg(F.sum(F.octet_length("words") + 64 + 32 * F.size("items"))).first()[0] or 0
    parts = max(1, math.ceil(size / PART_BYTES))
    carry = [c for c in (docs.columns if carry is None else carry)
             if c.lower() not in {f.name for f in HITS.fields}]
    found = docs.select(*carry, *([] if text in carry else [text]))
    for part in range(parts):
        share = docs.sparkSession.sparkContext.broadcast(
            windows.where(F.pmod("hash", F.lit(parts)) == part).collect())
        earlier = [F.col(f.name).alias(f"earlier {f.name}") for f in HITS.fields[1:]] if part else []
        before = found.select(*carry, *([] if text in carry else [text]), *earlier)
        more = part + 1 < parts
        kept = [c for c in before.columns if more or c != text or text in carry]
        found = map_texts(before, [text], kept, HITS, lambda share=share: scanner(share.value))
        if part:
            both = {f.name: F.array_sort(F.array_union(f.name, f"earlier {f.name}")) for f in HITS.fields[1:]}
            found = found.withColumns(both).drop(*[f"earlier {name}" for name in both])
        if more:
            found = found.checkpoint()
    return found


def remove_passages(found: DataFrame, text: str = "text") -> DataFrame:
    """The result of ``find_passages`` with ``clean_text``, the text without the words found."""
    return map_texts(found, [text, "found_words"], found.columns, CLEANED, lambda: cut_out)


def remove_documents(found: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, without the columns that ``find_passages`` added."""
    return found.where(F.size("found_words") == 0).drop(*[f.name for f in HITS.fields])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its words, the words in benchmark passages and the items they come from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), carry=["doc_id"])
    return found.select(
        "doc_id", "n_words", F.size("found_words").cast("long").alias("n_hit"),
        F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found_items").cast("binary"), 256).alias("items_sha256"),
        (F.size("found_words") > 0).alias("contaminated"))
