import random
import re

import numpy as np
import pyarrow as pa

from tablewright.llm import repeats, substring_dedup


def by_hand(docs, window):
    seen, out = set(), []
    for key, text in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                gone |= set(range(i, i + window))
            seen.add(run)
        out.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone).encode()))
    return sorted(out, key=str)


def made_up_corpus(seed, count):
    """Random texts that borrow passages from one another, and periodic ones."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.randint(1, 5)):
            old = rng.choice(texts).split() if texts else []
            if old and rng.random() < 0.6:
                at = rng.randrange(len(old))
                words += old[at:at + rng.randint(5, 60)]
            else:
                words += [f"w{rng.randrange(60)}é" for _ in range(rng.randint(1, 40))]
        if rng.random() < 0.1:
            words += words[-rng.randint(1, 7):] * 12
        texts.append("  ".join(words) + "\n")
    return texts


def test_removed_words_equal_a_search_by_hand(spark):
    texts = made_up_corpus(4, 300) + [None, "", " \n ", "a", "b " * 100]
    docs = [(1000 - i, t) for i, t in enumerate(texts)] + [(None, texts[7])]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, Found int").repartition(5)
    for window in (20, 40, 7):
        got = substring_dedup.remove_repeated_windows(frame, window=window).collect()
        assert sorted((tuple(r[:3]) + (bytes(r.kept),) for r in got), key=str) == by_hand(docs, window)
    assert substring_dedup.remove_repeated_windows(frame.limit(0)).count() == 0


def test_repeated_rows_are_one_place(spark):
    text = " ".join(map(str, range(50)))
    frame = spark.createDataFrame([(1, text)] * 3 + [(2, text)], "doc_id long, text string")
    got = substring_dedup.remove_repeated_windows(frame).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (1, 0), (1, 0), (2, 50)]


def test_windows_with_colliding_hashes_stay():
    """All windows have one first hash; only those whose second hash is equal too repeat each other."""
    checks = np.array([5, 6, 5, 7, 8], np.uint32)
    ranks, prints = np.array([1, 2]), np.zeros(2, np.int64)
    rows, places = np.array([0, 0, 1, 1, 1]), np.array([0, 1, 3, 4, 9])
    batches = [list(repeats.pack(ranks + shift, prints, 1, np.zeros(5, np.uint64), rows, places, checks + np.uint32(shift)))
               for shift in (0, 10)]
    batches.append(list(repeats.pack(ranks + 20, prints, 1, np.zeros(5, np.uint64), rows, places, checks)))
    names = [field.split()[0] for field in repeats.PACKED.split(", ")]
    removed = set()
    for own in (True, False):  # places compared with other batches, and those known to repeat their own
        table = pa.Table.from_pylist([dict(zip(names, row)) for batch in batches for row in batch if (row[0] >= 0) == own])
        for row in repeats.compare_bucket(True)(table).to_pylist():
            removed |= {(row["doc_rank"], place) for place in np.frombuffer(row["places"], np.uint32).tolist()}
    assert removed == {(2, 3), (12, 3), (21, 0), (21, 1), (22, 3), (22, 4), (22, 9)}
