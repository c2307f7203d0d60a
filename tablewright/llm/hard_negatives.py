"""Mine hard negatives: rows of another label that score almost as high as a true match.

Vectors are indexed in two halves.  Each half has its own small codebook, and a
pair of codes is a cell of the index.  An anchor's score with a cell's rows cannot
exceed the sum of two bounds, one for each half: the score with the code plus the
anchor's length times the code's radius.  Cells are visited by falling bounds,
until no unvisited cell can change the lists.  The results are exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import checkpoint_root

POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this percentage of the positive, and no more than it.
LEAST_PERCENT = 80
# Components are compared in steps of 1 / STEPS; larger ones than LARGEST could overflow a score.
STEPS = 256
LARGEST = 1 << 18
# Codebooks are fitted to so many rows and hold up to MOST_CODES codes, for cells of about CELL_ROWS rows.
SAMPLE = 16_384
CELL_ROWS = 256
MOST_CODES = 256
FIT_ROUNDS = 8
# Rows of the sample that give each anchor a first limit, and anchors sent to the tasks at a time.
FLOOR_ROWS = 2048
ANCHOR_BLOCK = 8192
# Window bounds of lists that take any score.
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def whole_vectors(vectors: DataFrame, row_id: str, label: str, vector: str) -> DataFrame:
    """(id, label, v) with whole-numbered components, for the rows that take part."""
    fits = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return (vectors.select(F.col(row_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                           F.col(vector).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & fits)
            .withColumn("v", F.transform("v", lambda x: F.floor(x * STEPS).cast("int"))))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def nearest_code(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.argmin((codes ** 2).sum(1) - 2 * points @ codes.T, axis=1)


def fit_codes(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` centres of the different points, by repeated averaging."""
    if not points.shape[1]:
        return np.zeros((1, 0))
    points = np.unique(points, axis=0)
    codes = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)]
    for _ in range(FIT_ROUNDS):
        own = nearest_code(points, codes)
        sizes = np.bincount(own, minlength=len(codes))
        sums = np.zeros_like(codes)
        np.add.at(sums, own, points)
        codes = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], codes)
    return codes


def scores(points: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products; doubles serve as long as no sum can leave their whole range."""
    if len(points) and np.abs(points).max() * np.abs(anchor).max() * len(anchor) >= 2 ** 53:
        return points.astype(np.int64) @ anchor.astype(np.int64)
    return (points @ anchor).astype(np.int64)


class Cells:
    """One batch of rows by cell, with the codes' radii among these rows."""

    def __init__(self, a: np.ndarray, b: np.ndarray, points: np.ndarray, codes: tuple[np.ndarray, np.ndarray]):
        self.order = np.lexsort((b, a))
        self.points, self.cut = points[self.order], codes[0].shape[1]
        self.halves = []
        for own, code, half in ((a, codes[0], points[:, :self.cut]), (b, codes[1], points[:, self.cut:])):
            used, place = np.unique(own, return_inverse=True)
            radius = np.zeros(len(used))
            np.maximum.at(radius, place, np.sqrt(((half - code[own]) ** 2).sum(1)))
            self.halves.append((code[used], radius, place[self.order]))
        cell = self.halves[0][2] * len(self.halves[1][0]) + self.halves[1][2]
        names, starts = np.unique(cell, return_index=True)
        self.slices = dict(zip(names.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(cell)])))

    def bounds(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half, every anchor's codes by falling bound, and the bounds."""
        out = []
        for (codes, radius, _), part in zip(self.halves, (anchors[:, :self.cut], anchors[:, self.cut:])):
            bound = part @ codes.T + np.sqrt((part ** 2).sum(1))[:, None] * radius
            bound += 1 + 1e-9 * np.abs(bound)  # more than rounding can take away
            order = np.argsort(-bound, axis=1)
            out.append((order, np.take_along_axis(bound, order, 1)))
        return out

    def visit(self, first: tuple[list, list], second: tuple[list, list]) -> Iterator[tuple[float, int, int]]:
        """The cells by falling sum of their half bounds, as bound and rows from and to."""
        (codes_a, bound_a), (codes_b, bound_b) = first, second
        heap = [(-bound_a[0] - bound_b[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            rows = self.slices.get(codes_a[i] * len(codes_b) + codes_b[j])
            if rows:
                yield -bound, *rows
            if j + 1 < len(codes_b):
                heapq.heappush(heap, (-bound_a[i] - bound_b[j + 1], i, j + 1))
            if not j and i + 1 < len(codes_a):
                heapq.heappush(heap, (-bound_a[i + 1] - bound_b[0], i + 1, 0))


class Lists:
    """One anchor's best rows in each of its windows of scores."""

    def __init__(self, windows: list[tuple[int, int]], size: int):
        self.windows, self.size = windows, size
        self.least = [low for low, _ in windows]
        self.most = max(high for _, high in windows)
        self.rows = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(windows)
        self.limit = min(self.least)

    def add(self, ids: np.ndarray, found: np.ndarray) -> None:
        for w, (_, high) in enumerate(self.windows):
            good = (found >= self.least[w]) & (found <= high)
            if good.any():
                own_ids, own = (np.concatenate(p) for p in zip(self.rows[w], (ids[good], found[good])))
                order = np.lexsort((own_ids, -own))[:self.size]
                self.rows[w] = own_ids[order], own[order]
                if len(order) == self.size:
                    self.least[w] = int(own[order[-1]])
        self.limit = min(self.least)


def search(index: DataFrame, codes: tuple[np.ndarray, np.ndarray], anchors: list[tuple], points: np.ndarray, same: bool,
           size: int) -> DataFrame:
    """Each task's best ``size`` rows for every anchor (id, label, windows) and window: anchor, high, id, score."""
    shared = index.sparkSession.sparkContext.broadcast((codes, anchors, points))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_codes, own_anchors, own_points = shared.value
        lists = [Lists(windows, size) for _, _, windows in own_anchors]
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = Cells(batch.column(3).to_numpy(), batch.column(4).to_numpy(),
                          matrix(batch.column(2), own_points.shape[1]), own_codes)
            ids = batch.column(0).to_numpy()[cells.order]
            labels = np.array(batch.column(1).to_pylist(), object)[cells.order]
            matching = {label: (labels == label) == same for label in {a[1] for a in own_anchors}}
            (order_a, bound_a), (order_b, bound_b) = cells.bounds(own_points)
            for t, (anchor, label, _) in enumerate(own_anchors):
                best, allowed = lists[t], matching[label]
                for bound, a, b in cells.visit((order_a[t].tolist(), bound_a[t].tolist()), (order_b[t].tolist(), bound_b[t].tolist())):
                    if bound < best.limit:
                        break
                    found = scores(cells.points[a:b], own_points[t])
                    good = (found >= best.limit) & (found <= best.most) & allowed[a:b] & (ids[a:b] != anchor)
                    if good.any():
                        best.add(ids[a:b][good], found[good])
        out = [(anchor[0], high, i, s) for anchor, best in zip(own_anchors, lists)
               for (_, high), rows in zip(best.windows, best.rows) for i, s in zip(*rows)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 4)],
                                         names=["anchor_id", "high", "id", "score"])

    return index.mapInArrow(run, "anchor_id long, high long, id long, score long")


def ranked(found: DataFrame, size: int) -> DataFrame:
    """The tasks' lists merged: the best ``size`` of each anchor and window, ranked."""
    best = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)


def floors(points: np.ndarray, anchors: list[tuple], ids: np.ndarray, labels: np.ndarray, sample: np.ndarray) -> list[int]:
    """For each anchor a score that its last positive reaches at least, as some sampled rows show."""
    found = points @ sample.T
    out = []
    for row, (anchor, label) in zip(found, anchors):
        own = row[(labels == label) & (ids != anchor)]
        out.append(int(np.partition(own, -POSITIVES)[-POSITIVES]) - 1 if len(own) >= POSITIVES else LOWEST)
    return out


def mine(vectors: DataFrame, is_anchor: Column, row_id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """Hard negatives of every anchor: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Scores are inner products of the vectors in whole steps of 1 / ``STEPS``,
    rounded down.  An anchor's positives are its best ``POSITIVES`` other rows of
    the same label; for each, the best ``NEGATIVES`` rows of another label follow
    that reach ``LEAST_PERCENT`` of the positive's score and do not exceed it.
    Equal scores go to the smaller id.  ``is_anchor`` is a condition on ``id``.

    Rows without an id or label, and vectors that are null, empty, of another
    length than most, or with a null, non-finite or very large component
    (``LARGEST`` or more) take no part.  Equal rows are one row; different rows of
    one id are partners of their own, and the smallest of them is the anchor.

    The index is exchanged and stored once.  Anchors go to the tasks in blocks,
    each of which reads it twice.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = whole_vectors(vectors, row_id, label, vector)
    usual = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return empty
    width, total = usual
    rows = rows.where(F.size("v") == width)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    points, cut = matrix(sample["v"], width), (width + 1) // 2
    count = min(MOST_CODES, max(1, round(math.sqrt(total / CELL_ROWS))))
    codes = fit_codes(points[:, :cut], count), fit_codes(points[:, cut:], count)
    ids, once = np.unique(sample["id"].to_numpy(), return_index=True)
    once = once[:FLOOR_ROWS]
    known = ids[:FLOOR_ROWS], np.array(sample["label"].to_pylist(), object)[once], points[once]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch.column(2), width)
            cells = [pa.array(nearest_code(half, code), pa.int64()) for half, code in zip((own[:, :cut], own[:, cut:]), codes)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *cells], names=["id", "label", "v", "a", "b"])

    # Ranges end at ids, so a cell of any size is spread over many tasks.
    index = (rows.mapInArrow(encode, "id long, label string, v array<int>, a long, b long")
             .repartitionByRange("a", "b", "id").distinct().sortWithinPartitions("a", "b", "id").checkpoint())
    anchors = index.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "v")).alias("row"))
    blocks = max(1, math.ceil(anchors.count() / ANCHOR_BLOCK))
    out = empty
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)) == block).select("id", "row.*").toArrow()
        if not part.num_rows:
            continue
        own, names = matrix(part["v"], width), list(zip(part["id"].to_pylist(), part["label"].to_pylist()))
        lows = floors(own, names, *known)
        positives = ranked(search(index, codes, [(*name, [(low, HIGHEST)]) for name, low in zip(names, lows)], own, True, POSITIVES),
                           POSITIVES).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
        levels = {r.anchor_id: r.levels for r in positives.where("positive_score >= 0").groupBy("anchor_id").agg(
            F.collect_set("positive_score").alias("levels")).collect()}
        asked = [t for t, (anchor, _) in enumerate(names) if anchor in levels]
        windows = [(*names[t], [(-(-LEAST_PERCENT * p // 100), p) for p in levels[names[t][0]]]) for t in asked]
        if windows:
            negatives = ranked(search(index, codes, windows, own[asked], False, NEGATIVES), NEGATIVES).select(
                "anchor_id", F.col("high").alias("positive_score"), "rank", F.col("id").alias("negative_id"),
                F.col("score").alias("negative_score"))
            out = out.union(positives.join(negatives, ["anchor_id", "positive_score"]).select(*empty.columns))
    return out
