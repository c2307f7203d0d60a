"""Remove long word sequences that occurred earlier in the corpus.

Windows of a short length are compared first.  Only where one is repeated can a
window of twice the length be, so just those places are extended and compared
again, until the wanted length is reached or nothing is left.  Below the full
length it is enough to compare one short window of each long one: that with the
smallest hash, which equal windows choose alike.

Words are removed only where two independent hashes of the full window, of 64 and 32
bits, are equal, since chance matches of one alone are to be expected in a large corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tablewright.llm.arrow_text import binary_array, map_texts, text_buffers
from tablewright.llm.repeats import bucket_count, identified, repeated_places, unpack, with_found
from tablewright.llm.words import NOT_SPACE, WordHasher, find_words, mix, run_hashes, runs_inside
from tablewright.session import checkpoint_root

WINDOW_WORDS = 20
# The shortest windows that are compared; shorter ones repeat by chance.
SEED_WORDS = 10
# Turns the words' hashes into others, for the second hash of a window.
CHECK = np.uint64(0xA0761D6478BD642F)
KEPT = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", BinaryType())])


def smallest_inside(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values, the index of its first smallest one."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = at[:len(at) - step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        reach += step
    return at


def window_keys(length: int, window: int):
    """A function that finds the windows of ``length`` words to compare, where those of half the length repeated."""
    def start():
        hasher = WordHasher()

        def find(data: np.ndarray, offsets: np.ndarray, earlier: list[np.ndarray] | None):
            starts, ends, first = find_words(data, offsets, NOT_SPACE)
            hashes = hasher(data, starts, ends)
            inside = runs_inside(first, window)

            def chosen(size: int) -> np.ndarray:
                return smallest_inside(run_hashes(hashes, size), window - size + 1)[:len(inside)]

            if earlier is not None and len(inside):
                known = np.zeros(len(starts), bool)
                known[np.concatenate([places + first[i] for i, places in enumerate(earlier)])] = True
                inside &= known[chosen(length // 2)]
            if not inside.any():
                none = np.zeros(0, np.uint64)
                return (none, none.astype(np.int64), none.astype(np.int64), *([none.astype(np.uint32)] if length == window else []))
            at = np.unique(chosen(length)[inside])
            rows = np.searchsorted(first, at, "right") - 1
            checks = [(run_hashes(mix(hashes ^ CHECK), length)[at] >> np.uint64(32)).astype(np.uint32)] if length == window else []
            return (run_hashes(hashes, length)[at], rows, at - first[rows], *checks)
        return find
    return start


def keep_rest(window: int):
    """A function from texts and removed windows to word counts and the words that stay."""
    def cut(texts: pa.Array, found: pa.Array) -> list[pa.Array]:
        data, offsets = text_buffers(texts)
        starts, ends, first = find_words(data, offsets, NOT_SPACE)
        out = []
        for row, places in enumerate(found):
            own = slice(first[row], first[row + 1])
            change = np.zeros(first[row + 1] - first[row] + 1, np.int64)
            places = unpack(places)
            change[places] += 1
            change[places + window] -= 1
            stay = np.cumsum(change)[:-1] == 0
            kept = b" ".join([data[a:b].tobytes() for a, b in zip(starts[own][stay].tolist(), ends[own][stay].tolist())])
            out.append((len(stay), int((~stay).sum()), kept))
        counts, removed, kept = zip(*out)
        return [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), binary_array(list(kept))]
    return cut


def remove_repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text",
                            window: int = WINDOW_WORDS) -> DataFrame:
    """For every row: ``key``, ``n_words``, ``n_removed`` and ``kept``, the words that stay, joined by blanks.

    A word goes if it lies in a window of ``window`` words whose sequence also
    starts earlier: in a document with a smaller key, or earlier in its own.
    Windows are judged on the input.  A null text has no words.  Rows equal in key
    and text are one place, so neither repeats the other; rows that repeat only
    the key are ordered by a hash of their texts, and rows without a key come last.
    """
    checkpoint_root(docs.sparkSession)
    docs = identified(docs, key, text)
    buckets, lengths = bucket_count(docs), [window]
    while lengths[0] % 2 == 0 and lengths[0] // 2 >= SEED_WORDS:
        lengths.insert(0, lengths[0] // 2)
    found = None
    for length in lengths:
        places = docs if found is None else with_found(docs, found).where("found is not null")
        # Full windows are compared at every place and with longer hashes, so their buckets are smaller.
        found = repeated_places(places, window_keys(length, window), buckets if length < window else 3 * buckets, length == window)
        if length < window:
            found = found.checkpoint()
    rest = map_texts(with_found(docs, found), ["text", "found"], ["key"], KEPT, lambda: keep_rest(window))
    return rest.select(F.col("key").alias(key), "n_words", "n_removed", "kept")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every passage of twenty words that the corpus held before."""
    rest = remove_repeated_windows(spark.read.parquet(f"{folder}/documents.parquet"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
