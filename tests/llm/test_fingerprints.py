import random

import pytest
from pyspark.sql import functions as F

from tablewright.llm import fingerprints


@pytest.mark.parametrize("sizes", [(30, 30), (2000, 2000), (300, 20000), (8, 8)])
def test_estimates_are_close_to_the_shares_of_shingles(spark, sizes):
    rng = random.Random(5)
    errors = []
    rows = []
    for _ in range(30):
        shared = [f"s{rng.random()}" for _ in range(int(min(sizes) * rng.random()))]
        a, b = (shared + [f"o{rng.random()}" for _ in range(n - len(shared))] for n in sizes)
        rows.append((" ".join(a), " ".join(b)))
    marks = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", fingerprints.fingerprint(F.col("a")).alias("x"), fingerprints.fingerprint(F.col("b")).alias("y"),
        fingerprints.fingerprint(F.concat_ws(" ", "a", "b")).alias("joined"))
    for r in marks.select("*", fingerprints.similarity(F.col("x"), F.col("y")).alias("near"),
                          fingerprints.containment(F.col("x"), F.col("y")).alias("within"),
                          fingerprints.merge(F.col("x"), F.col("y")).alias("merged")).collect():
        one, two = (set(zip(*[t.split()[i:] for i in range(5)])) for t in (r.a, r.b))
        errors.append((abs(r.near - len(one & two) / len(one | two)), abs((r.within or 0) - len(one & two) / len(one))))
        # Joining the texts adds only the shingles across the seam.
        assert len(set(r.merged) - set(r.joined)) <= 4
    assert sum(e for e, _ in errors) / 30 < 0.12 and sum(e for _, e in errors) / 30 < 0.16


def test_odd_texts_and_clashing_names(spark):
    texts = [None, "", " \n ", "one", "one ", "ONE", "a b c d e", "a\tb  c d e", "long " * 40000, "a b c d e f"]
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, Fingerprint int")
    marked = fingerprints.add_fingerprint(frame)
    assert [c.lower() for c in marked.columns] == ["text", "fingerprint"]
    kept = [r.fingerprint for r in marked.select("text", "fingerprint").collect()]
    assert kept[:3] == [[], [], []]
    assert kept[3] == kept[4] != kept[5] and kept[6] == kept[7]
    assert [len(k) for k in kept[3:]] == [1, 1, 1, 1, 1, 1, 2]
    assert fingerprints.add_fingerprint(frame.limit(0)).count() == 0
    pair = marked.where("text = 'one'").select("fingerprint", F.array().cast("array<bigint>").alias("none"))
    near = pair.select(fingerprints.similarity(F.col("fingerprint"), F.col("none")), fingerprints.similarity(F.col("none"), F.col("none")),
                       fingerprints.containment(F.col("none"), F.col("fingerprint")), fingerprints.render(F.col("none"))).first()
    assert tuple(near) == (0, 1, 1, "")
