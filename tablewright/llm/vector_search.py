"""Nearest neighbours by permutations of pivots.

A vector is represented by the pivots in order of their distance.  Similar
vectors see the pivots in a similar order, which the footrule distance between
two orders measures.  Each block of rows posts its vectors in one inverted file
per pivot; a query reads the files of its own pivots, ranks the block by
footrule, and compares the best-ranked share with the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIVOTS = 128
# How many of a vector's nearest pivots are posted.
POSTED = 128
# The share of a block that is compared exactly unless the caller asks for another, and the least number of rows.
RERANKED = 0.25
LEAST_RERANKED = 1000
# Queries are sent to the tasks in blocks of about this many.
QUERY_BLOCK = 8192
NEIGHBOURS = 10


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.array(column.flatten(), np.float64).reshape(-1, width)


def pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each vector's nearest pivots, nearest first."""
    nearness = (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
    return np.argsort(nearness, axis=1, kind="stable")[:, :POSTED]


def search_block(ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, queries: list[tuple],
                 reranked: float) -> list[tuple]:
    """Each query's nearest rows of one block: query id, row id, distance."""
    order = pivot_order(vectors, pivots)
    posted = order.shape[1]
    by_pivot = np.argsort(order.ravel(), kind="stable")
    cuts = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))
    rows, ranks = np.divmod(by_pivot, posted)
    files = [(rows[a:b], ranks[a:b].astype(np.int32)) for a, b in zip(cuts[:-1], cuts[1:])]
    most = min(len(ids), max(LEAST_RERANKED, math.ceil(reranked * len(ids))))
    found = []
    for query, vector, pivots_seen in queries:
        footrule = np.zeros(len(ids), np.int32)
        for rank, pivot in enumerate(pivots_seen):
            own, at = files[pivot]
            footrule[own] += np.abs(at - rank) - posted  # a pivot that is not posted counts as last
        if most < len(ids):  # ties at the limit are all compared
            near = np.flatnonzero(footrule <= np.partition(footrule, most - 1)[most - 1])
        else:
            near = np.arange(len(ids))
        near = near[ids[near] != query]
        distance = np.sqrt(((vectors[near] - vector) ** 2).sum(1))
        best = np.lexsort((ids[near], distance))[:NEIGHBOURS]
        found += zip([query] * len(best), ids[near[best]].tolist(), distance[best].tolist())
    return found


def nearest(vectors: DataFrame, is_query: Column, row_id: str = "vec_id", vector: str = "embedding",
            reranked: float = RERANKED) -> DataFrame:
    """The ``NEIGHBOURS`` nearest rows of every row that ``is_query`` selects: query_id, rank, vec_id, score.

    ``score`` is the Euclidean distance in double precision, ties go to the
    smaller id, and no row is its own neighbour.  Rows without an id, and vectors
    that are null, empty, all zero, of another length than most pivots or with a
    null or non-finite component take no part.  A repeated row is one candidate
    or query.  ``reranked`` is the share of the rows, best by footrule, that each query
    is compared with: recall grows with it, and 1 gives the exact result.  Tables of
    up to ``LEAST_RERANKED`` rows are compared whole.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(row_id).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(
        F.col("id").isNotNull() & usable("v"))
    share = min(1.0, 8 * PIVOTS / max(rows.count(), 1))
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000)).limit(16 * PIVOTS)
    drawn = sorted({tuple(r.v) for r in drawn.collect()}, key=hash)
    schema = "query_id long, vec_id long, score double"
    if not drawn:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = [len(v) for v in drawn]
    width = max(set(lengths), key=lengths.count)
    pivots = np.array([v for v in drawn if len(v) == width][:PIVOTS])
    rows = rows.where(F.size("v") == width)
    asked = rows.where(is_query)
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)) == block).dropDuplicates(["id"]).toArrow()
        points = matrix(part["v"].combine_chunks(), width)
        queries = list(zip(part["id"].to_pylist(), points, pivot_order(points, pivots).tolist()))
        shared = spark.sparkContext.broadcast((pivots, queries))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own_pivots, own_queries = shared.value
            for batch in batches:
                ids = batch.column(0).to_numpy()
                hits = search_block(ids, matrix(batch.column(1), width), own_pivots, own_queries, reranked)
                columns = zip(*hits) if hits else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                                 names=["query_id", "vec_id", "score"])

        hits = rows.mapInArrow(search, schema)
        found = hits if found is None else found.union(hits)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= NEIGHBOURS).select("query_id", "rank", "vec_id", "score"))


def neighbours_of_every_hundredth(spark: SparkSession, folder: str) -> DataFrame:
    """Search the embeddings whose id is divisible by 100 against all others."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("id") % 100 == 0)
