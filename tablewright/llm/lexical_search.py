"""Rank a corpus for a set of query texts by weighted term frequency.

The search runs the other way round: the inverted index is that of the queries'
terms, small enough to send to every task, and the documents stream through it
once.  Each task keeps the best documents seen so far for every query, and only
these short lists are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tablewright.llm.arrow_text import groups, map_texts, text_buffers
from tablewright.llm.words import LOWER, WordHasher, byte_table, find_words
from tablewright.session import checkpoint_root

BEST = 10
# Digits, letters and every character beyond ASCII; texts are lower-cased first.
TERM = byte_table(lambda b: b >= 0x80 or chr(b).isdigit() or "a" <= chr(b) <= "z")
# The index goes to the tasks in parts of about this many bytes and queries; more of either take more scans.
PART_BYTES = 16 << 20
PART_QUERIES = 2048
# Lists are cut back to the best once this many candidates wait.
WAITING = 1 << 17
# Length normalisation in percent, and the saturation of repeated terms, of the term weight.
LENGTH_PERCENT = 75
SATURATION = 8

TERMS = StructType([StructField("terms", ArrayType(StructType([
    StructField("term", BinaryType()), StructField("uses", LongType())])))])


def split_terms(column: pa.Array) -> list[pa.Array]:
    """Each text's different terms with their numbers of uses."""
    data, offsets = text_buffers(column)
    data = LOWER[data]
    starts, ends, first = find_words(data, offsets, TERM)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        uses: dict[bytes, int] = {}
        for i, j in zip(starts[a:b].tolist(), ends[a:b].tolist()):
            term = data[i:j].tobytes()
            uses[term] = uses.get(term, 0) + 1
        out.append([{"term": term, "uses": n} for term, n in uses.items()])
    return [pa.array(out, pa.list_(pa.struct([("term", pa.binary()), ("uses", pa.int64())])))]


class TermFinder:
    """Counts a fixed set of terms in texts; a term is found by its hash and then compared byte by byte."""

    def __init__(self, terms: list[bytes]):
        self.hasher = WordHasher()
        sizes = np.array([len(t) for t in terms], np.int64)
        ends = np.cumsum(sizes)
        self.data = np.frombuffer(b"".join(terms), np.uint8)
        hashes = self.hasher(self.data, ends - sizes, ends)
        self.order = np.argsort(hashes, kind="stable")
        self.hashes, self.starts, self.sizes = hashes[self.order], (ends - sizes)[self.order], sizes[self.order]

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All terms of each text, then rows, terms and counts of the known ones."""
        data = LOWER[data]
        starts, ends, first = find_words(data, offsets, TERM)
        totals = np.diff(first)
        hashes = self.hasher(data, starts, ends)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        hit = np.flatnonzero((self.hashes[at] == hashes) & (self.sizes[at] == ends - starts))
        at = at[hit]
        sizes, begin = self.sizes[at], np.cumsum(self.sizes[at]) - self.sizes[at]
        step = np.arange(int(sizes.sum())) - np.repeat(begin, sizes)
        differs = data[np.repeat(starts[hit], sizes) + step] != self.data[np.repeat(self.starts[at], sizes) + step]
        if differs.any():
            same = np.add.reduceat(differs, begin) == 0
            hit, at = hit[same], at[same]
        rows = np.searchsorted(first, hit, "right") - 1
        pairs, counts = np.unique(rows * len(self.hashes) + at, return_counts=True)
        rows, at = np.divmod(pairs, len(self.hashes))
        return totals, rows, self.order[at], counts


def count_documents(docs: DataFrame, text: str, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with any term, terms in all documents, and for each of ``terms`` the documents that hold it."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = TermFinder(shared.value)
        holding, filled, total = np.zeros(len(shared.value), np.int64), 0, 0
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            for a, b in groups(offsets):
                totals, _, at, _ = find(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                holding += np.bincount(at, minlength=len(holding))
                filled, total = filled + int((totals > 0).sum()), total + int(totals.sum())
        own = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-2, -1], own])), pa.array(
            np.concatenate([[filled, total], holding[own]]))], names=["term", "documents"])

    sums = docs.select(text).mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents"))
    found = {term: n for term, n in sums.collect()}
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(i, 0) for i in range(len(terms))], np.int64)


class BestDocuments:
    """The best documents of every query so far: the highest scores, ties to smaller ids."""

    def __init__(self, queries: int):
        self.least = np.ones(queries, np.int64)  # scores below this cannot enter a list
        self.waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least[queries]
        self.waiting.append((queries[good], ids[good], scores[good]))
        self.size += int(good.sum())
        if self.size > WAITING:
            self.lists()

    def lists(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.waiting:
            return (np.zeros(0, np.int64),) * 3
        queries, ids, scores = (np.concatenate(part) for part in zip(*self.waiting))
        order = np.lexsort((ids, -scores, queries))
        queries, ids, scores = queries[order], ids[order], scores[order]
        place = np.arange(len(queries)) - np.searchsorted(queries, queries)
        last = place == BEST - 1
        self.least[queries[last]] = scores[last]
        kept = place < BEST
        self.waiting = [(queries[kept], ids[kept], scores[kept])]
        self.size = int(kept.sum())
        return self.waiting[0]


def search_part(docs: DataFrame, key: str, text: str, index: list[Row], weights: np.ndarray, filled: int,
                total: int) -> DataFrame:
    """Each task's best documents for the queries of one part of the index: query, doc_id, score."""
    names = sorted({query for row in index for query, _ in row.queries})
    number = {query: i for i, query in enumerate(names)}
    posted = [[(number[query], uses) for query, uses in row.queries] for row in index]
    shared = docs.sparkSession.sparkContext.broadcast((
        [bytes(row.term) for row in index], weights, np.array(names, np.int64),
        np.cumsum([0] + [len(p) for p in posted]), np.array([p for own in posted for p in own], np.int64).reshape(-1, 2)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weight, queries, cuts, postings = shared.value
        find, best = TermFinder(terms), BestDocuments(len(queries))
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = text_buffers(batch.column(1))
            for a, b in groups(offsets):
                totals, rows, at, uses = find(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                length = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * totals * filled) // max(total, 1)
                gain = weight[at] * ((1_000_000_000 * uses) // (1000 * uses + SATURATION * length[rows]))
                many = cuts[at + 1] - cuts[at]
                place = np.arange(int(many.sum())) + np.repeat(cuts[at] - (np.cumsum(many) - many), many)
                cell = np.repeat(rows, many) * len(queries) + postings[place, 0]
                scores = np.zeros((b - a) * len(queries), np.int64)
                np.add.at(scores, cell, np.repeat(gain, many) * postings[place, 1])
                found = np.flatnonzero(scores)
                best.add(found % len(queries), ids[a:b][found // len(queries)], scores[found])
        own, ids, scores = best.lists()
        yield pa.RecordBatch.from_arrays([pa.array(queries[own]), pa.array(ids), pa.array(scores)],
                                         names=["query", "doc_id", "score"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(search, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                   item_text: str = "text") -> DataFrame:
    """The ``BEST`` documents with the highest scores above 0 for every item: item_id, rank, doc_id, score.

    A term is a run of digits, letters and characters beyond ASCII, with A to Z
    lower-cased.  A term that fewer documents hold weighs more, repeats count less
    and less, and long documents are discounted.  Equal scores go to the smaller id.

    Null and empty texts have no terms and are never found, nor do they count as
    documents.  Every row is a document, so repeated rows are listed each; rows
    without an id count in the statistics only.  Repeated items are one item,
    different texts under one item id are one longer text, and items without an
    id are left out.  Empty tables give no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = items.where(F.col(item).isNotNull()).select(F.col(item).alias("item_id"), F.col(item_text).alias("item text")).distinct()
    terms = (map_texts(texts, ["item text"], ["item_id"], TERMS, lambda: split_terms).select("item_id", F.inline("terms"))
             .groupBy("item_id", "term").agg(F.sum("uses").alias("uses")).withColumn("query", F.xxhash64("item_id")).checkpoint())
    size, queries = terms.agg(F.sum(F.octet_length("term") + 64), F.count_distinct("query")).first()
    parts = max(1, math.ceil((size or 0) / PART_BYTES), math.ceil(queries / PART_QUERIES))
    found = spark.createDataFrame([], "query long, doc_id long, score long")
    for part in range(parts):
        index = (terms.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part).groupBy("term")
                 .agg(F.sort_array(F.collect_list(F.struct("query", "uses"))).alias("queries")).collect())
        if index:
            filled, total, holding = count_documents(docs, text, [bytes(row.term) for row in index])
            weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
            named = docs.where(F.col(key).isNotNull())
            found = found.union(search_part(named, key, text, index, weights, filled, total))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= BEST)
    return ranked.join(terms.select("query", "item_id").distinct(), "query").select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Search the whole corpus for the documents closest to each benchmark item."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
