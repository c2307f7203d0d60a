import numpy as np
from pyspark.sql import functions as F

from tablewright.llm import vector_search


def by_hand(rows, asked):
    good = {i: np.array(v, float) for i, v in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    return {q: sorted((float(np.sqrt(((v - good[q]) ** 2).sum())), i) for i, v in good.items() if i != q)[:10]
            for q in good if asked(q)}


def check(got, expected):
    lists = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(lists.setdefault(r.query_id, [])) + 1
        lists[r.query_id].append((r.score, r.vec_id))
    assert set(lists) == {q for q, near in expected.items() if near}
    return np.mean([len({i for _, i in lists[q]} & {i for _, i in near}) / len(near) for q, near in expected.items() if near])


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]),
            (6, [inf, 1.0]), (7, [None, 1.0]), (8, []), (None, [1.0, 1.0]), (9, [0.0, 2.0]), (100, [3.0, 4.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int")
    got = vector_search.nearest(table, F.col("id") % 100 == 0).collect()
    expected = by_hand(rows, lambda i: i % 100 == 0)
    assert check(got, expected) == 1
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 0] == [1, 2, 9, 100]
    assert vector_search.nearest(table.limit(0), F.lit(True)).count() == 0


def test_recall_against_all_rows(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(6000, 24)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(2)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 25)
    got = vector_search.nearest(table, F.col("id") % 100 == 0).collect()
    assert len(got) == 600
    assert check(got, by_hand(rows, lambda i: i % 100 == 0)) >= 0.9


def test_comparing_all_rows_is_exact(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(5000, 24)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    got = vector_search.nearest(table, F.col("id") % 500 == 0, reranked=1).collect()
    assert check(got, by_hand(rows, lambda i: i % 500 == 0)) == 1
