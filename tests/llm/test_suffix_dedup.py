import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tablewright.llm import suffix_dedup
from tests.llm.test_substring_dedup import made_up_corpus


def by_hand(docs):
    seen, out = set(), []
    for key, text in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            string = data[i:i + 100]
            if string in seen:
                gone[i:i + 100] = [True] * 100
            seen.add(string)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((key, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


def test_merged_runs_are_sorted():
    rng = random.Random(2)
    runs = []
    for _ in range(5):
        words, before, run = sorted(bytes(rng.choices(b"ab", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 40))), b"", []
        for word in words:
            run.append((word, suffix_dedup.common_prefix(before, word, 0), 0))
            before = word
        runs.append(run)
    merged = list(suffix_dedup.merge_runs(runs))
    assert [m[2] for m in merged] == sorted(w for run in runs for w, *_ in run)
    for (_, _, a, _), (shared, _, b, _) in zip(merged, merged[1:]):
        assert shared == suffix_dedup.common_prefix(a, b, 0)


def test_removed_bytes_equal_a_search_by_hand(spark):
    texts = made_up_corpus(6, 250) + [None, "", "é" * 300, "ab" * 200, "x" * 99, "x" * 100, "x" * 100]
    docs = [(1000 - i, t) for i, t in enumerate(texts)] + [(None, texts[7])]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, Found int").repartition(5)
    got = suffix_dedup.remove_repeated_strings(frame).collect()
    assert sorted((tuple(r[:4]) + (bytes(r.kept),) for r in got), key=str) == by_hand(docs)
    assert suffix_dedup.remove_repeated_strings(frame.limit(0)).count() == 0


def runs_of(texts, common):
    """The merge's input for one batch in which every place counts as repeated."""
    everywhere = [[np.arange(len(t), dtype=np.uint32).tobytes()] for t in texts]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array([0] * len(texts)), pa.array([t.encode() for t in texts]),
                                        pa.array(everywhere, pa.list_(pa.binary()))], names=["doc_rank", "doc_print", "text", "found"])
    return pa.Table.from_batches(suffix_dedup.sorted_runs(1, common)(iter([batch])))


def test_copies_in_a_batch_are_merged_once():
    text = "".join(random.Random(3).choices("abcdefgh", k=400))
    none = np.zeros(0, np.int64)

    def merged(copies):
        table = runs_of([text] * copies, none)
        return sum(len(f.as_py()) for b, f in zip(table["bucket"], table["facts"]) if b.as_py() >= 0)
    assert merged(50) == merged(1) > 0


def test_a_common_line_does_not_gather_its_surroundings():
    rng = random.Random(4)
    line = "".join(rng.choices("abcdefgh", k=90))
    texts = ["".join(rng.choices("ijklmnop", k=200)) + line + "".join(rng.choices("ijklmnop", k=200)) for _ in range(300)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.arange(len(texts) + 1) * len(texts[0])

    def largest(common):
        hashes, *_ = suffix_dedup.anchors(data, offsets, suffix_dedup.WordHasher(), suffix_dedup.common_table(common))
        return max(Counter(hashes.tolist()).values())
    assert largest(np.zeros(0, np.int64)) > 100
    assert largest(suffix_dedup.common_pieces(data)) < suffix_dedup.COMMON


def test_common_pieces_do_not_change_the_result(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SAMPLE_BYTES", 8 * suffix_dedup.BUCKET_TEXT)
    docs = list(enumerate(made_up_corpus(8, 250)))
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert len(suffix_dedup.sampled_common_pieces(suffix_dedup.identified(frame, "doc_id", "text"), 8)) > 0
    got = suffix_dedup.remove_repeated_strings(frame).collect()
    assert sorted((tuple(r[:4]) + (bytes(r.kept),) for r in got), key=str) == by_hand(docs)
