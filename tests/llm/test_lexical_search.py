import math
import re
from collections import Counter

import numpy as np

from tablewright.llm import lexical_search

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def terms(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def by_hand(docs, items):
    """Each item's list by scoring every document in plain integers."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    filled = sum(1 for _, c in counted if c)
    total = sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for i, own in counted:
            score, length = 0, 25 + 75 * sum(own.values()) * filled // max(total, 1)
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
                score += weight * (10 ** 9 * own[t] // (1000 * own[t] + 8 * length))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10])]
    return sorted(out)


def test_ranks_equal_scoring_every_document(spark, monkeypatch):
    docs = [(i, " ".join(f"Word{(i * k) % 17}" for k in range(1, 2 + i % 13)) + " the, the") for i in range(60)]
    docs += [(100, None), (101, ""), (102, "?!"), (103, "Änderung WORD3"), (104, "änderung word3"), (None, "rare word3"),
             (105, "the " * 5000), (106, "word3 " * 9 + "x" * 3000), (7, docs[7][1]), (8, "word3")]
    items = [(1, "word3 The word5, word3"), (1, "word3 The word5, word3"), (2, "änderung"), (3, None), (4, ""), (5, "absent"),
             (6, "x" * 3000), (None, "word3"), (9, "rare the")]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, item_id int").repartition(3)
    bench = spark.createDataFrame(items, "item_id int, text string")
    expected = by_hand(docs, {i: t for i, t in items if i is not None})
    assert len({r[0] for r in expected}) == 4
    for size in (1 << 24, 150):  # the index in one part and in several
        monkeypatch.setattr(lexical_search, "PART_BYTES", size)
        assert sorted(map(tuple, lexical_search.rank_documents(frame, bench).collect())) == expected
    assert lexical_search.rank_documents(frame.limit(0), bench).count() == 0
    assert lexical_search.rank_documents(frame, bench.limit(0)).count() == 0


def test_terms_of_one_hash_are_told_apart(spark, monkeypatch):
    def collide(self, data, starts, ends):
        return (ends - starts).astype("uint64")
    monkeypatch.setattr(lexical_search.WordHasher, "__call__", collide)
    found = lexical_search.TermFinder([b"abc", b"word"])
    data = np.frombuffer(b"abd abc word wort", np.uint8)
    totals, rows, at, counts = found(data, np.array([0, 8, 17]))
    assert (totals.tolist(), rows.tolist(), at.tolist(), counts.tolist()) == ([2, 2], [0, 1], [0, 1], [1, 1])


def test_corpus_search(spark, sf001):
    got = sorted(map(tuple, lexical_search.documents_for_benchmark(spark, sf001).collect()))
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    items = {r.item_id: r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").where("item_id < 5").collect()}
    assert [r for r in got if r[0] < 5] == by_hand(docs, items)
