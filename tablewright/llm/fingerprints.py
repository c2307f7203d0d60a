"""Fingerprints of documents that can be merged and compared across very unequal lengths.

A text is the set of its runs of ``SHINGLE_WORDS`` words, each hashed to 63 bits.
The fingerprint keeps every hash below a fixed fraction of the range, so its size
follows the text's, the fingerprint of a union can be made from those of the parts,
and a short text can be looked for inside a long one.  A text with few hashes below
the limit keeps its ``LEAST`` smallest ones instead, which merge in the same way.
Everything here is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# One hash in so many is kept.
SCALE = 16
LEAST = 16
HASH_LIMIT = 1 << 63
KEPT_BELOW = HASH_LIMIT // SCALE


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def keep(hashes: Column) -> Column:
    """The part of a set of hashes that a fingerprint keeps, in ascending order."""
    return let(F.sort_array(hashes), lambda every: let(
        F.filter(every, lambda h: h < KEPT_BELOW),
        lambda below: F.when(F.size(below) >= LEAST, below).otherwise(F.slice(every, 1, LEAST))))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of numbers; null and blank texts have an empty one.

    Words end at ASCII white space and count as they are written.  A text of
    fewer words than a shingle is one shingle.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def shingles(own: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(own) - SHINGLE_WORDS, F.lit(0)))
        runs = F.transform(starts, lambda i: F.call_function(
            "shiftrightunsigned", F.xxhash64(*[F.get(own, i + k) for k in range(SHINGLE_WORDS)]), F.lit(1)))
        return F.when(F.size(own) > 0, keep(F.array_distinct(runs))).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(words, lambda w: F.xxhash64(w)), shingles)


def merge(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' shingles together."""
    return keep(F.array_union(a, b))


def complete_to(kept: Column) -> Column:
    """The hash up to which a fingerprint holds all of its text's hashes."""
    return F.when(F.size(kept) < LEAST, HASH_LIMIT - 1).otherwise(F.greatest(F.array_max(kept), F.lit(KEPT_BELOW - 1)))


def counts(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """How many hashes are in both, in a and in b, as far as both fingerprints are complete."""
    limit = F.least(complete_to(a), complete_to(b))
    return tuple(F.size(F.filter(c, lambda h: h <= limit)) for c in (F.array_intersect(a, b), a, b))


def similarity(a: Column, b: Column) -> Column:
    """The estimated share of two texts' shingles that both hold, 0 to 1; 1 for two empty fingerprints."""
    both, own, other = counts(a, b)
    return F.when(own + other == 0, 1.0).otherwise(both / (own + other - both))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the first text's shingles that the second holds; 1 if it has none.

    It is null where the first is so much shorter that none of its hashes lies in
    the range that the second keeps.
    """
    both, own, _ = counts(a, b)
    return F.when(F.size(a) == 0, 1.0).when(own > 0, both / own)


def render(kept: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal digits, ascending, with commas."""
    return F.array_join(F.transform(kept, lambda h: F.lower(F.hex(h))), ",")


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as an array; a column of that name is replaced. All rows stay."""
    return docs.withColumn(name, fingerprint(F.col(text)))
