import math

import numpy as np
from pyspark.sql import functions as F

from tablewright.llm import hard_negatives


def by_hand(rows, asked):
    """The lists from all scores, for rows of (id, vector, label) whose ids differ."""
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    out = []
    for anchor, point, label in whole:
        if not asked(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(point, v)), i, own) for i, v, own in whole if i != anchor)
        for positive, i, own in [r for r in scored if r[2] == label][:5]:
            hard = [(s, j) for s, j, other in scored if other != label and 80 * -positive <= 100 * -s <= 100 * -positive][:5]
            out += [(anchor, i, rank + 1, j, -positive, -s) for rank, (s, j) in enumerate(hard)]
    return sorted(out)


def mined(table):
    return sorted(map(tuple, hard_negatives.mine(table, F.col("id") % 10 == 0).collect()))


def test_lists_equal_a_search_of_all_rows(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 9))
    rows = [(i, (centres[i % 8] + rng.normal(size=9) * 0.3).tolist(), int(rng.integers(3))) for i in range(700)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(400)]  # one vector that very many rows share
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    expected = by_hand(rows, lambda i: i % 10 == 0)
    assert len(expected) > 1000
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 8)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 50)
    assert mined(table) == expected


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 0.0, 0.5], 1), (1, [1.0, 0.1, 0.5], 1), (2, [0.9, 0.0, 0.5], 2), (3, [0.9, 0.0, 0.5], 2), (4, [0.0, 0.0, 0.0], 1),
            (10, [-1.0, 0.0, 0.0], 3), (11, [1.0, 0.0, 0.0], 3), (20, [2.0 ** 17, 2.0 ** 17, 1.0], 5), (21, [2.0 ** 17, 2.0 ** 17, 0.0], 5),
            (22, [2.0 ** 17, 2.0 ** 17, -1.0], 6)]
    bad = [(30, None, 1), (40, [1.0, None, 0.5], 1), (50, [nan, 1.0, 1.0], 1), (60, [inf, 1.0, 1.0], 2), (70, [], 1), (80, [1.0, 1.0], 1),
           (90, [1.0, 0.0, 0.5], None), (None, [1.0, 0.0, 0.5], 2), (2, [0.9, 0.0, 0.5], 2), (100, [1e30, 0.0, 0.0], 1)]
    table = spark.createDataFrame([(*r, 1) for r in good + bad], "vec_id long, embedding array<float>, label int, score int")
    assert mined(table) == by_hand(good, lambda i: i % 10 == 0)
    assert mined(table.limit(0)) == []
    assert mined(table.where("vec_id = 0")) == []
    thin = [(i, [float(i % 5)], i % 2) for i in range(40)]
    assert mined(spark.createDataFrame(thin, "vec_id long, embedding array<double>, label int")) == by_hand(thin, lambda i: i % 10 == 0)
