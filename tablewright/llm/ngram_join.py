"""Join documents whose sets of word shingles have a high Jaccard similarity.

Two sets of at most r shingles that are similar enough differ in at most k of
them.  The shingle domain is cut into k // 2 + 1 partitions, one of which then
holds at most one difference, and each partition into three parts, two of which
are then equal.  So every set gets a signature for each two of the three parts,
and similar sets share one.  Sets are compared in bands of nearly equal size,
because k grows with r.

Documents with equal sets are one class.  Classes that share signatures form
clusters, and each cluster's members are compared exactly, in blocks.  A class
stands in the clusters of its own band and in those of the next, where it meets
larger partners.  Clusters never run on from band to band, so chance matches do
not chain sets of very different sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tablewright.llm.arrow_text import BATCH_BYTES, groups, map_texts, text_buffers
from tablewright.llm.components import components
from tablewright.llm.words import LOWER, NOT_SPACE, STEP, WordHasher, find_words, mix, run_hashes
from tablewright.session import checkpoint_root, short_lived_shuffles

# Links need PERCENT * union <= 100 * intersection.
PERCENT = 85
SHINGLE_WORDS = 4
# Signatures are exchanged in buckets that each stand for about this much text.
BUCKET_TEXT = 8 << 20
# A cluster is compared in blocks of about so many classes and shingles.
BLOCK_CLASSES = 4096
BLOCK_SHINGLES = 3_000_000
# Clusters are compared in so many portions, one after the other, so that only one portion's sets are on disk.
PORTIONS = 3
# Within a block, shingles of up to so many classes are counted pair by pair, others by matrix products.
RARE = 12
COLUMNS = 512
STRIP = 512

SHINGLES = StructType([StructField("own_class", LongType()), StructField("shingles", BinaryType())])
CLASS = StructType([StructField("n_shingles", LongType()), StructField("class_id", LongType())])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int,
                 hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, in order of text and hash; cuts between texts; an even number for each whole set."""
    data = LOWER[data]
    starts, ends, first = find_words(data, offsets, NOT_SPACE)
    hashes, counts = hasher(data, starts, ends), np.diff(first)
    of = np.repeat(np.arange(len(counts)), counts)
    runs = run_hashes(hashes, size)
    whole = of[:len(runs)] == of[size - 1:size - 1 + len(runs)]
    own, values = of[:len(runs)][whole], runs[whole]
    short = np.flatnonzero((counts > 0) & (counts < size))  # their whole sequence is the only shingle
    sequences = [run_hashes(hashes[first[i]:first[i + 1]], int(counts[i]))[0] for i in short]
    own, values = np.concatenate([own, short]), np.concatenate([values, np.array(sequences, np.uint64)])
    order = np.lexsort((values, own))
    own, values = own[order], values[order]
    fresh = np.ones(len(own), bool)
    fresh[1:] = (own[1:] != own[:-1]) | (values[1:] != values[:-1])
    own, values = own[fresh], values[fresh]
    cuts = np.searchsorted(own, np.arange(len(counts) + 1))
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ STEP), dtype=np.uint64)])
    ids = mix((total[cuts[1:]] - total[cuts[:-1]]) * STEP + np.diff(cuts).astype(np.uint64)).view(np.int64)
    return values, cuts, ids & ~1


def band_limits(most: int, percent: int) -> np.ndarray:
    """The smallest size of each band; similar sets are in one band or in two neighbouring ones."""
    limits = [1]
    while limits[-1] <= most:
        limits.append(limits[-1] * 100 // percent + 1)
    return np.array(limits + [limits[-1] * 100 // percent + 1, 1 << 62])


def signatures(values: np.ndarray, cuts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of all sets, the index of each one's set, and 0 for its own band or 1 for the next."""
    sizes = np.diff(cuts)
    limits = band_limits(int(sizes.max(initial=0)), percent)
    bands = np.searchsorted(limits, sizes, "right") - 1
    out = []
    for up in (0, 1):  # the own band, and the next for partners that are larger
        band = bands + up
        most = limits[np.minimum(band + 1, len(limits) - 2)] - 1
        differences = 2 * most * (100 - percent) // (100 + percent)
        spare = np.where(differences >= 8, 2 + differences // 40, 0)
        parts = 3 * (differences // 2 + 1 + spare) * ((sizes > 0) & (differences > 0))  # without differences sets are equal
        base = np.concatenate([[0], np.cumsum(parts)])
        own = np.repeat(np.arange(len(sizes)), sizes)
        used = parts[own] > 0
        own, shingles = own[used], values[used]
        slot = base[own] + (((shingles >> np.uint64(32)) * parts[own].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(base[-1], np.uint64)
        heads = np.flatnonzero(np.diff(slot, prepend=-1))
        if len(heads):
            sums[slot[heads]] = np.add.reduceat(mix(shingles + STEP), heads)
        three = sums.reshape(-1, 3)
        holder = np.repeat(np.arange(len(sizes)), parts // 3)
        place = np.arange(len(holder)) - base[holder] // 3
        salt = mix((band[holder].astype(np.uint64) << np.uint64(40)) + place.astype(np.uint64))
        empty = np.column_stack([(three[:, i] | three[:, j]) == 0 for i, j in ((0, 1), (0, 2), (1, 2))])
        # Signatures of nothing are needed only where as many partitions have one as must agree.
        bare = np.bincount(holder[empty.any(1)], minlength=len(sizes)) > spare
        for k, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
            keep = ~empty[:, k] | bare[holder]
            value = mix(three[:, i] * STEP + mix(three[:, j] + np.uint64(k)) + salt)
            out.append((value[keep], holder[keep], np.full(keep.sum(), up)))
    return tuple(np.concatenate(x) for x in zip(*out))


def shorten(marks: np.ndarray) -> bytes:
    """The upper six bytes of each signature; a chance match only adds candidates."""
    return marks.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def lengthen(packed: bytes) -> np.ndarray:
    marks = np.zeros((len(packed) // 6, 8), np.uint8)
    marks[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return marks.view(np.uint64).ravel()


def signature_blocks(buckets: int, size: int, percent: int):
    """Signatures of batches of texts, packed by bucket: one row for each bucket and batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            for top, bottom in groups(offsets, BATCH_BYTES):
                marks, owners, seen = [], [], set()
                for a, b in groups(offsets[top:bottom + 1]):
                    a, b = a + top, b + top
                    values, cuts, ids = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], size, hasher)
                    found, holder, up = signatures(values, cuts, percent)
                    new = np.array([i not in seen and not seen.add(i) for i in ids.tolist()])  # equal sets once
                    marks.append(found[new[holder]])
                    owners.append((ids[holder] | up)[new[holder]])
                marks, owners = np.concatenate(marks), np.concatenate(owners)
                place = (marks % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((owners, place))  # a set's signatures side by side take less room
                marks, owners, place = marks[order], owners[order], place[order]
                heads = np.flatnonzero(np.diff(place, prepend=-1))
                rows = [(int(place[i]), shorten(marks[i:j]), owners[i:j].tobytes()) for i, j in zip(heads, np.append(heads[1:], len(place)))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))],
                                                     names=["bucket", "marks", "owners"])
    return run


def shared_signatures(table: pa.Table) -> pa.Table:
    """Links from the smallest class with a signature to all others that have it; odd numbers are classes in the next band."""
    marks = lengthen(b"".join(table["marks"].to_pylist()))
    owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
    order = np.argsort(marks, kind="stable")
    marks = marks[order]
    head = np.concatenate([[True], marks[1:] != marks[:-1]])
    shared = ~head
    shared[:-1] |= ~head[1:]
    marks, owners = marks[shared], owners[order][shared]
    order = np.lexsort((owners, marks))
    marks, owners = marks[order], owners[order]
    heads = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]])) if len(marks) else np.zeros(0, np.int64)
    least = np.repeat(owners[heads], np.diff(np.append(heads, len(marks))))
    pairs = np.unique(np.column_stack([least, owners])[least != owners], axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def pack_sets(size: int):
    """A function from texts to their classes and packed shingle sets."""
    hasher = WordHasher()

    def run(column: pa.Array) -> list[pa.Array]:
        values, cuts, ids = shingle_sets(*text_buffers(column), size, hasher)
        return [pa.array(ids), pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())]
    return run


def shared_counts(column: np.ndarray, of: np.ndarray, left: np.ndarray, right: np.ndarray, rows: int) -> np.ndarray:
    """How many columns each ``left`` row shares with each ``right`` one; entries are ordered by column."""
    across, down = np.full(rows, -1), np.full(rows, -1)
    down[left], across[right] = np.arange(len(left)), np.arange(len(right))
    common = np.zeros((len(left), len(right)), np.float32)
    often = np.bincount(column)
    rare = often[column] <= RARE
    few, own = column[rare], of[rare]
    for step in range(1, RARE):
        same = np.flatnonzero(few[step:] == few[:-step])
        for i, j in ((own[same], own[same + step]), (own[same + step], own[same])):
            use = (down[i] >= 0) & (across[j] >= 0)
            np.add.at(common, (down[i][use], across[j][use]), 1)
    column, of = (np.cumsum(often > RARE) - 1)[column[~rare]], of[~rare]
    for start in range(0, int((often > RARE).sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((rows, COLUMNS), np.float32)
        part[of[a:b], column[a:b] - start] = 1
        turned = np.ascontiguousarray(part[right].T)
        for top in range(0, len(left), STRIP):
            common[top:top + STRIP] += part[left[top:top + STRIP]] @ turned
    return common


def compare_block(percent: int):
    """Exact links within one block of a cluster, or between two."""
    def compare(table: pa.Table) -> pa.Table:
        order = np.argsort(table["up"].to_numpy(), kind="stable")  # where chance joined two bands, a class stands for its own
        table = table.take(order[np.unique(table["class_id"].to_numpy()[order], return_index=True)[1]])
        ids, side, copies, up = (table[c].to_numpy() for c in ("class_id", "own_block", "copies", "up"))
        data, offsets = text_buffers(table["shingles"].combine_chunks())
        values, sizes = data.view(np.uint64), np.diff(offsets) // 8
        rows = ids
        first, second = table["first"][0].as_py(), table["second"][0].as_py()
        del data, table
        order = np.argsort(values, kind="stable")
        values, of = values[order], np.repeat(np.arange(len(rows), dtype=np.int32), sizes)[order]
        column = np.cumsum(np.concatenate([[False], values[1:] != values[:-1]])[:len(values)], dtype=np.int32)
        del values, order
        left, right = np.flatnonzero(side == first), np.flatnonzero(side == second)
        common = shared_counts(column, of, left, right, len(rows))
        linked, links = np.zeros(common.shape, bool), np.zeros(len(rows), np.int64)
        for top in range(0, len(left), STRIP):
            part, own = common[top:top + STRIP].astype(np.int64), left[top:top + STRIP]
            near = 100 * part >= percent * (sizes[own][:, None] + sizes[right] - part)
            near &= (own[:, None] != right) & (up[own][:, None] + up[right] < 2)  # two of a lower band meet in that band
            linked[top:top + STRIP] = near
            links[own] += near @ copies[right]
            if first != second:
                links[right] += copies[own] @ near
        root, before = np.arange(len(rows)), None
        while len(left) and len(right) and (before is None or (root != before).any()):
            before = root.copy()
            for top in range(0, len(left), STRIP):
                near, own = linked[top:top + STRIP], left[top:top + STRIP]
                root[own] = np.minimum(root[own], np.where(near, root[right], len(rows)).min(1))
                root[right] = np.minimum(root[right], np.where(near, root[own][:, None], len(rows)).min(0))
        return pa.table({"class_id": ids, "root": ids[root], "links": links})
    return compare


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """For every row of ``docs``: ``key``, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest key among the documents that are connected
    by links, ``n_links`` how many other rows a document is linked with.  Words end
    at white space and A to Z are lower-cased.  A text with fewer words than a
    shingle is one shingle; a null or blank text has none and is its own
    component.  Rows that repeat a key are documents of their own; rows without a
    key are linked too, but name no component.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def start():
        hasher = WordHasher()

        def classify(column: pa.Array) -> list[pa.Array]:
            data, offsets = text_buffers(column)
            parts = [shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], shingle_words, hasher)
                     for a, b in groups(offsets)]
            return [pa.array(np.concatenate([np.diff(cuts) for _, cuts, _ in parts])), pa.array(np.concatenate([ids for *_, ids in parts]))]
        return classify

    with short_lived_shuffles(spark):
        members = map_texts(docs, ["text"], ["key"], CLASS, start).checkpoint()
        classes = members.where("n_shingles > 0").groupBy("class_id").agg(
            F.min("key").alias("first_key"), F.count("*").alias("copies"), F.max("n_shingles").alias("size"))

        amount = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        buckets = max(8, math.ceil(amount / BUCKET_TEXT))
        links = (docs.select("text").mapInArrow(signature_blocks(buckets, shingle_words, percent), "bucket long, marks binary, owners binary")
                 .groupBy("bucket").applyInArrow(shared_signatures, "a long, b long"))
        clusters = components(links)

        inside = (clusters.join(classes, F.col("node").bitwiseAND(F.lit(-2)) == F.col("class_id"))
                  .select("root", F.col("node").bitwiseAND(F.lit(1)).alias("up"), "class_id", "first_key", "copies", "size"))
        blocks = inside.groupBy(F.col("root").alias("cluster")).agg(
            F.ceil(F.greatest(F.count("*") / BLOCK_CLASSES, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"),
            F.min("up").alias("least_up")).where("least_up = 0")
        own = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
        places = inside.join(blocks, F.col("root") == F.col("cluster")).select(
            "class_id", "first_key", "copies", F.struct("cluster", "up", "blocks", own.alias("own_block")).alias("place")).checkpoint()

        compared = None
        for portion in range(PORTIONS):
            placed = (places.where(F.pmod(F.xxhash64("place.cluster"), F.lit(PORTIONS)) == portion)
                      .groupBy("class_id", "first_key", "copies").agg(F.collect_list("place").alias("places")))  # two at most
            texts = docs.join(placed, F.col("key").eqNullSafe(F.col("first_key")))
            sets = map_texts(texts, ["text"], placed.columns, SHINGLES, lambda: pack_sets(shingle_words))
            sets = (sets.where("class_id = own_class")  # others are texts of a repeated document id
                    .select("class_id", "copies", "shingles", F.inline("places"))
                    .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                    .select("cluster", F.least("own_block", "other").alias("first"), F.greatest("own_block", "other").alias("second"),
                            "own_block", "class_id", "copies", "up", "shingles"))
            links = (sets.groupBy("cluster", "first", "second")
                     .applyInArrow(compare_block(percent), "class_id long, root long, links long").checkpoint())
            compared = links if compared is None else compared.union(links)

        joined = components(compared.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    roots = joined.join(classes, F.col("node") == F.col("class_id")).groupBy(F.col("root").alias("top")).agg(F.min("first_key").alias("least_key"))
    labels = joined.join(roots, F.col("root") == F.col("top")).select(F.col("node").alias("labelled"), "least_key")
    degrees = compared.groupBy(F.col("class_id").alias("counted")).agg(F.sum("links").alias("links"))
    facts = (classes.join(labels, F.col("class_id") == F.col("labelled"), "left").join(degrees, F.col("class_id") == F.col("counted"), "left")
             .select(F.col("class_id").alias("known"), F.coalesce("least_key", "first_key").alias("component_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    full = F.col("n_shingles") > 0
    return (members.join(facts, full & (F.col("class_id") == F.col("known")), "left")
            .select(F.col("key").alias(key), "n_shingles", F.when(full, F.col("component_id")).otherwise(F.col("key")).alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group the corpus by similar shingle sets."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
