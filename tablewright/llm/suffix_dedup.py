"""Remove long byte strings that occurred earlier, by merging sorted suffixes.

Every string of 100 bytes holds an anchor: the 32 bytes in it with the smallest
hash, which equal strings choose alike.  Pieces that very many texts share come
last in that choice, so a common line does not gather all that surrounds it at
one anchor.  Only anchors that repeat are sorted.
Each batch of texts sorts the suffixes that start at them, followed by what
stands before them, into runs, and sends each suffix without the bytes that it
shares with the one before.  A loser tree merges the runs of a bucket; every
player carries the length of its common prefix with the last winner, so bytes
known to be equal are never compared again.  Suffixes that share an anchor come
out side by side, where the strings around them are compared by position.  Of
equal suffixes in a batch only the first is merged; the others surely repeat it.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tablewright.llm.arrow_text import BATCH_BYTES, binary_array, groups, map_texts, text_buffers
from tablewright.llm.repeats import (BUCKET_TEXT, FOUND, bucket_count, by_document, identified, repeated_places, unpack,
                                     with_found)
from tablewright.llm.substring_dedup import smallest_inside
from tablewright.llm.words import WordHasher
from tablewright.session import checkpoint_root

STRING_BYTES = 100
ANCHOR_BYTES = 32
# Suffixes take more room than hashes, so each bucket of the search for anchors is merged as so many.
MERGES = 4
# A piece is common if it stands COMMON times in a sample of at most about SAMPLE_BYTES, from the first
# SAMPLE_TEXT bytes of texts.  The sample only guides the choice of anchors: any choice finds the same strings.
SAMPLE_BYTES = 8 << 20
SAMPLE_TEXT = 64 << 10
COMMON = 16
# Common pieces are known by so many upper bits of their hashes; a chance match does no harm.
COMMON_BITS = 22
RUNS = "bucket long, suffixes binary, lengths binary, facts binary"
KEPT = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
                   StructField("n_spans", LongType()), StructField("kept", BinaryType())])


def piece_hashes(data: np.ndarray, hasher: WordHasher) -> np.ndarray:
    starts = np.arange(max(len(data) - ANCHOR_BYTES + 1, 0))
    return hasher(data, starts, starts + ANCHOR_BYTES)


def common_pieces(data: np.ndarray) -> np.ndarray:
    """The upper bits of the hashes of pieces that stand often in ``data``."""
    upper = piece_hashes(data, WordHasher()) >> np.uint64(64 - COMMON_BITS)
    return np.flatnonzero(np.bincount(upper.astype(np.int64)) >= COMMON)


def sampled_common_pieces(docs: DataFrame, buckets: int) -> np.ndarray:
    sample = docs.sample(SAMPLE_BYTES / (buckets * BUCKET_TEXT), 1).select(F.substring("text", 1, SAMPLE_TEXT).alias("text"))
    return common_pieces(text_buffers(sample.toArrow()["text"].combine_chunks())[0])


def common_table(common: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << COMMON_BITS, bool)
    table[common] = True
    return table


def anchors(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hashes and places with the first and last string start that each serves, and its text's index.

    ``common`` tells for the upper bits of a hash whether its piece is taken only where there is no other.
    """
    none = np.zeros(0, np.int64)
    count = len(data) - STRING_BYTES + 1
    if count <= 0:
        return none.astype(np.uint64), none, none, none, none
    hashes = piece_hashes(data, hasher)
    last_choice = common[(hashes >> np.uint64(64 - COMMON_BITS)).astype(np.int64)]
    hashes = hashes >> np.uint64(1) | last_choice.astype(np.uint64) << np.uint64(63)
    at = smallest_inside(hashes, STRING_BYTES - ANCHOR_BYTES + 1)[:count]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = np.flatnonzero(row[:count] == row[STRING_BYTES - 1:])
    at, row = at[inside], row[inside]
    head = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 0) | (np.diff(inside) != 1)])[:len(at)])
    last = np.append(head[1:], len(at))[:len(head)] - 1
    return hashes[at[head]], at[head], inside[head], inside[last], row[head]


def anchor_keys(common: np.ndarray):
    def start():
        hasher, table = WordHasher(), common_table(common)

        def find(data: np.ndarray, offsets: np.ndarray, earlier):
            hashes, at, _, _, row = anchors(data, offsets, hasher, table)
            return hashes, row, at - offsets[row]
        return find
    return start


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """How many leading bytes are equal, given that ``known`` are."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[list[tuple[bytes, int, int]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """Merge runs of (suffix, prefix shared with the one before, number) into (shared, number, suffix, run)."""
    width = 1 << (len(runs) - 1).bit_length()
    heads = [iter(run) for run in runs]
    players: list = []
    for number in range(width):  # [suffix or None, prefix shared with the last winner, its number, run]
        first = next(heads[number], None) if number < len(runs) else None
        players.append([first[0], 0, first[2], number] if first else [None, -1, 0, number])

    def play(a: list, b: list) -> tuple[list, list]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        if a[0] is None:
            return a, b
        shared = common_prefix(a[0], b[0], a[1])
        if a[0][shared:shared + 1] <= b[0][shared:shared + 1]:
            b[1] = shared
            return a, b
        a[1] = shared
        return b, a

    losers, level = [None] * width, players
    at = width
    while len(level) > 1:
        at //= 2
        pairs = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        level = [winner for winner, _ in pairs]
        losers[at:at + len(pairs)] = [loser for _, loser in pairs]
    winner = level[0]
    while winner[0] is not None:
        yield winner[1], winner[2], winner[0], winner[3]
        following = next(heads[winner[3]], None)
        node = (width + winner[3]) // 2
        winner = [following[0], following[1], following[2], winner[3]] if following else [None, -1, 0, winner[3]]
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def sorted_runs(buckets: int, common: np.ndarray):
    """For each batch of texts and bucket, the sorted, front-coded suffixes at repeated anchors.

    Equal suffixes of a batch are one entry.  The spans of all but the first are
    repeats whatever other batches hold; they travel in buckets below zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, table = WordHasher(), common_table(common)
        for batch in batches:
            data, offsets = text_buffers(batch.column(2))
            ranks, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for top, bottom in groups(offsets, BATCH_BYTES):
                found: dict[int, list] = {}
                for a, b in groups(offsets[top:bottom + 1]):
                    a, b = a + top, b + top
                    own, cuts = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                    hashes, at, first, last, row = anchors(own, cuts, hasher, table)
                    known = np.zeros(len(own) + 1, bool)
                    known[np.concatenate([unpack(x) + s for x, s in zip(batch.column(3)[a:b], cuts)])] = True
                    keep = known[at]
                    hashes, at, first, last, row = (x[keep] for x in (hashes, at, first, last, row))
                    text, place = own.tobytes(), at - cuts[row]
                    facts = zip((hashes % np.uint64(buckets)).tolist(), at.tolist(), first.tolist(), last.tolist(),
                                ranks[row + a].tolist(), prints[row + a].tolist(), place.tolist())
                    for bucket, p, i, j, rank, mark, where in facts:
                        suffix = text[p:j + STRING_BYTES] + text[i:p][::-1]
                        found.setdefault(bucket, []).append((suffix, p - i, p - j, rank, mark, where))
                rows, again = [], []
                for bucket, entries in found.items():
                    entries.sort()
                    before, parts, lengths, facts = b"", [], [], []
                    for suffix, *own in entries:
                        if facts and suffix == before and own[:2] == facts[-1][:2]:
                            if own != facts[-1]:
                                back, ahead, rank, mark, where = own
                                again.append((rank, mark, where - back, where - ahead + STRING_BYTES))
                            continue
                        facts.append(own)
                        shared = common_prefix(before, suffix, 0)
                        parts.append(suffix[shared:])
                        lengths.append((shared, len(suffix) - shared))
                        before = suffix
                    rows.append((bucket, pa.compress(b"".join(parts), "zstd", asbytes=True), np.array(lengths, np.uint16).T.tobytes(),
                                 np.array(facts, np.int64).T.tobytes()))
                if again:
                    bucket = hash((int(ranks[top]), int(prints[top]))) % buckets
                    rows.append((-1 - bucket, b"", b"", np.array(again, np.int64).T.tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))],
                                                     names=["bucket", "suffixes", "lengths", "facts"])
    return run


def unpack_run(suffixes: bytes, lengths: bytes, start: int) -> Iterator[tuple[bytes, int, int]]:
    before, at = b"", 0
    shared, own = np.frombuffer(lengths, np.uint16).reshape(2, -1).tolist()
    suffixes = pa.decompress(suffixes, sum(own), "zstd", asbytes=True)
    for number, (known, size) in enumerate(zip(shared, own), start):
        before = before[:known] + suffixes[at:at + size]
        at += size
        yield before, known, number


def repeated_strings(members: list[tuple]) -> Iterator[tuple[int, int, int, int]]:
    """Spans (rank, print, start, end) of strings that a group of suffixes with one anchor repeats."""
    whole, seen = {}, {}
    for rank, mark, place, before, after, suffix in sorted(members):
        own = rank, mark, place
        if whole.setdefault((suffix, before, after), own) != own:
            yield rank, mark, place - before, place - after + STRING_BYTES
            continue
        right = len(suffix) - before
        for back in range(after, before + 1):  # bytes of the string that stand before the anchor
            string = suffix[:STRING_BYTES - back] + suffix[right:right + back]
            if seen.setdefault((back, string), own) != own:
                yield rank, mark, place - back, place - back + STRING_BYTES


def merge_bucket(table: pa.Table) -> pa.Table:
    if table["bucket"][0].as_py() < 0:
        rank, mark, *span = np.concatenate([np.frombuffer(x.as_py(), np.int64).reshape(4, -1) for x in table["facts"]], axis=1)
        return by_document(rank, mark, np.column_stack(span).astype(np.uint32))
    facts = [np.frombuffer(x.as_py(), np.int64).reshape(5, -1) for x in table["facts"]]
    starts = np.cumsum([0] + [f.shape[1] for f in facts]).tolist()
    before, after, rank, mark, place = (array("q", row.tobytes()) for row in np.concatenate(facts, axis=1))
    del facts
    runs = [unpack_run(a.as_py(), b.as_py(), start) for a, b, start in zip(table["suffixes"], table["lengths"], starts)]
    spans, members = array("q"), []

    def close() -> None:
        if len(members) > 1:
            for span in repeated_strings(members):
                spans.extend(span)
        members.clear()

    for shared, number, suffix, _ in merge_runs(runs):
        if shared < ANCHOR_BYTES:
            close()
        members.append((rank[number], mark[number], place[number], before[number], after[number], suffix))
    close()
    found = np.array(spans, np.int64).reshape(-1, 4)
    return by_document(found[:, 0], found[:, 1], found[:, 2:].astype(np.uint32))


def keep_rest(texts: pa.Array, found: pa.Array) -> list[pa.Array]:
    data, offsets = text_buffers(texts)
    out = []
    for row, parts in enumerate(found):
        own = data[offsets[row]:offsets[row + 1]]
        spans = np.frombuffer(b"".join(parts.as_py() or []), np.uint32).reshape(-1, 2).astype(np.int64)
        change = np.bincount(spans[:, 0], minlength=len(own) + 1) - np.bincount(spans[:, 1], minlength=len(own) + 1)
        gone = np.cumsum(change)[:-1] > 0
        out.append((len(own), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), own[~gone].tobytes()))
    *counts, kept = zip(*out)
    return [*(pa.array(c, pa.int64()) for c in counts), binary_array(list(kept))]


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the UTF-8 bytes that stay.

    A byte goes if it lies in a string of ``STRING_BYTES`` bytes that also starts
    earlier: in a document with a smaller key, or earlier in its own.  Strings are
    judged on the input.  A null text is empty.  Rows equal in key and text are one
    place; rows that repeat only the key are ordered by a hash of their texts, and
    rows without a key come last.
    """
    checkpoint_root(docs.sparkSession)
    docs = identified(docs, key, text)
    buckets = bucket_count(docs)
    common = sampled_common_pieces(docs, buckets)
    found = repeated_places(docs, anchor_keys(common), buckets, only_later=False).checkpoint()
    # Both joins ask for the same columns of ``docs``, so Spark exchanges the texts once.
    runs = (with_found(docs, found).where("found is not null").select("doc_rank", "doc_print", "text", "found", "key")
            .mapInArrow(sorted_runs(MERGES * buckets, common), RUNS))
    spans = (runs.groupBy("bucket").applyInArrow(merge_bucket, FOUND)
             .groupBy("doc_rank", "doc_print").agg(F.collect_list("places").alias("found")))
    rest = map_texts(with_found(docs, spans), ["text", "found"], ["key"], KEPT, lambda: keep_rest)
    return rest.select(F.col("key").alias(key), "n_bytes", "n_removed", "n_spans", "kept")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every string of a hundred bytes that the corpus held before."""
    rest = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
