"""Find places in documents whose key, such as the hash of a window, occurs at other places too.

Places travel packed, one row for each bucket of keys and batch of texts.  Of
equal keys in a batch only the first place is exchanged; the others are known to
repeat it and skip the comparison, so a key that very many documents share costs
its bucket one entry for each batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrow_text import BATCH_BYTES, groups, text_buffers

BUCKET_TEXT = 128 << 20
PACKED = "bucket long, keys binary, checks binary, rows binary, places binary, again binary, doc_rank binary, doc_print binary"
FOUND = "doc_rank long, doc_print long, places binary"
# Rows without an id come after all others.
LAST = (1 << 63) - 1


def identified(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Documents as ``key``, ``text`` and what tells their rows apart: ``doc_rank``, then ``doc_print``.

    Rows equal in key and text count as one place; rows that repeat only the key
    are ordered by a hash of their texts.
    """
    return docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).cast("binary").alias("text"),
                       F.coalesce(key, F.lit(LAST)).cast("long").alias("doc_rank"),
                       F.xxhash64(F.coalesce(text, F.lit(""))).alias("doc_print"))


def bucket_count(docs: DataFrame) -> int:
    amount = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(8, math.ceil(amount / BUCKET_TEXT))


def squeeze(numbers: np.ndarray) -> bytes:
    """Slowly growing 32-bit numbers as their steps, byte by byte, which the exchange compresses well."""
    steps = np.diff(numbers.astype(np.uint32), prepend=np.uint32(0))
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def expand(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
    return np.cumsum(steps, dtype=np.uint32)


def heads(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before it."""
    first = np.ones(len(columns[0]), bool)
    first[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return first


def pack(ranks: np.ndarray, prints: np.ndarray, buckets: int, keys: np.ndarray, rows: np.ndarray, places: np.ndarray,
         checks: np.ndarray | None = None) -> Iterator[tuple]:
    """Rows of ``PACKED`` for the places of one batch; ``rows`` are indexes of ``ranks`` and ``prints``.

    Where ``checks`` are given, keys are equal only if their checks are equal too.
    """
    order = np.lexsort((prints, ranks))
    fresh = np.concatenate([[False], (np.diff(ranks[order]) != 0) | (np.diff(prints[order]) != 0)])[:len(ranks)]
    turn = np.empty(len(ranks), np.int64)
    turn[order] = np.cumsum(fresh)  # repeated rows share their turn
    full = [keys] if checks is None else [keys, checks]
    order = np.lexsort((places, turn[rows], *full))
    order = order[heads(*(x[order] for x in full), turn[rows[order]], places[order])]
    full = [x[order] for x in full]
    keys, rows, places = full[0], rows[order].astype(np.uint32), places[order].astype(np.uint32)
    head = heads(*full)
    again = np.zeros(len(keys), bool)
    again[:-1] = head[:-1] & ~head[1:]
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    bucket[~head] = -1 - bucket[~head]
    order = np.lexsort((places, rows, bucket))
    rows, places, again, bucket, *full = (x[order] for x in (rows, places, again, bucket, *full))
    edges = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]]) if len(bucket) else [0]
    for a, b in zip(edges[:-1], edges[1:]):
        own, index = np.unique(rows[a:b], return_inverse=True)
        hashes = [x[a:b].tobytes() if bucket[a] >= 0 else b"" for x in full]
        yield (int(bucket[a]), hashes[0], hashes[1] if len(hashes) > 1 else b"", squeeze(index), squeeze(places[a:b]),
               again[a:b].tobytes(), ranks[own].tobytes(), prints[own].tobytes())


def by_document(ranks: np.ndarray, prints: np.ndarray, places: np.ndarray) -> pa.Table:
    """One row of ``FOUND`` for each document, with its places (or pairs of them) packed."""
    order = np.lexsort((prints, ranks))
    ranks, prints, places = ranks[order], prints[order], places[order]
    heads = np.flatnonzero(np.concatenate([[True], (np.diff(ranks) != 0) | (np.diff(prints) != 0)])[:len(ranks)])
    packed = [places[a:b].tobytes() for a, b in zip(heads, np.append(heads[1:], len(ranks)))]
    return pa.table({"doc_rank": ranks[heads], "doc_print": prints[heads], "places": pa.array(packed, pa.binary())})


def compare_bucket(only_later: bool) -> Callable[[pa.Table], pa.Table]:
    """Places whose key occurs elsewhere, or only those where it occurred earlier, packed by document."""
    def compare(table: pa.Table) -> pa.Table:
        def column(name: str, kind) -> list[np.ndarray]:
            return [np.frombuffer(x.as_py(), kind) for x in table[name]]

        ranks, prints = column("doc_rank", np.int64), column("doc_print", np.int64)
        shift = np.cumsum([0] + [len(r) for r in ranks[:-1]])
        rows = np.concatenate([r.astype(np.int64) + s for r, s in zip((expand(x.as_py()) for x in table["rows"]), shift)])
        ranks, prints = np.concatenate(ranks), np.concatenate(prints)
        places = np.concatenate([expand(x.as_py()) for x in table["places"]])
        if table["bucket"][0].as_py() >= 0:
            keys, again = np.concatenate(column("keys", np.uint64)), np.concatenate(column("again", bool))
            order = np.argsort(keys, kind="stable")
            same = np.diff(keys[order]) == 0
            shared = np.zeros(len(keys), bool)
            shared[1:] |= same
            shared[:-1] |= same
            if only_later:
                chosen = order[shared]
                checks = np.concatenate(column("checks", np.uint32))
                full = [keys[chosen], checks[chosen]] if len(checks) else [keys[chosen]]
                facts = ranks[rows[chosen]], prints[rows[chosen]], places[chosen]
                order = np.lexsort((*facts[::-1], *full))
                facts, head = [f[order] for f in facts], heads(*(x[order] for x in full))
                first = np.flatnonzero(head)[np.cumsum(head) - 1] if len(chosen) else order
                keep = chosen[order[np.logical_or.reduce([f != f[first] for f in facts])]]
            else:
                keep = np.union1d(order[shared], np.flatnonzero(again))
            rows, places = rows[keep], places[keep]
        return by_document(ranks[rows], prints[rows], places)
    return compare


def repeated_places(docs: DataFrame, find_keys: Callable[[], Callable], buckets: int, only_later: bool) -> DataFrame:
    """For documents with repeated keys: ``doc_rank``, ``doc_print`` and the list ``found`` of packed places.

    ``docs`` is as ``identified`` gives it, with a column ``found`` where an
    earlier search has been.  ``find_keys`` runs once in each task and returns a
    function from (bytes, offsets, earlier places by text) to keys, text indexes
    and places.  It may add a second, 32-bit hash for each key, which then has to be equal
    as well: for results that no later step compares with the texts.
    """
    has_found = "found" in docs.columns
    # With ``key`` kept, the join behind ``found`` reads the same columns as a later one, and Spark exchanges the texts once.
    source = docs.select("doc_rank", "doc_print", "text", *(["found", "key"] if has_found else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = find_keys()
        for batch in batches:
            data, offsets = text_buffers(batch.column(2))
            ranks, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for top, bottom in groups(offsets, BATCH_BYTES):
                parts = []
                for a, b in groups(offsets[top:bottom + 1]):
                    a, b = a + top, b + top
                    earlier = [unpack(x) for x in batch.column(3)[a:b]] if has_found else None
                    keys, rows, *rest = find(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], earlier)
                    parts.append((keys, rows + a, *rest))
                packed = list(pack(ranks, prints, buckets, *(np.concatenate(x) for x in zip(*parts))))
                if packed:
                    columns = [pa.array(c, pa.int64() if i == 0 else pa.binary()) for i, c in enumerate(zip(*packed))]
                    yield pa.RecordBatch.from_arrays(columns, names=["bucket", "keys", "checks", "rows", "places", "again", "doc_rank", "doc_print"])

    return (source.mapInArrow(run, PACKED).groupBy("bucket").applyInArrow(compare_bucket(only_later), FOUND)
            .groupBy("doc_rank", "doc_print").agg(F.collect_list("places").alias("found")))


def unpack(found: pa.Scalar) -> np.ndarray:
    """Places from a list of packed ones; a null list has none."""
    parts = found.as_py() or []
    return np.unique(np.frombuffer(b"".join(parts), np.uint32)).astype(np.int64)


def with_found(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the list ``found`` of its own rows, null where there is none."""
    found = found.select(F.col("doc_rank").alias("found rank"), F.col("doc_print").alias("found print"), "found")
    return (docs.join(found, (F.col("doc_rank") == F.col("found rank")) & (F.col("doc_print") == F.col("found print")), "left")
            .drop("found rank", "found print"))
