"""Split a corpus into shards of bounded size by extendible hashing.

A directory lists shards by the leading bits of a row's hash.  It starts with few
bits; only a shard over the byte limit is split, on the next bit, until every one
fits.  Sizes are summed per hash cell first, so splitting reads no text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import checkpoint_root, run_folder

SHARD_BYTES = 64 << 20
# Each round looks this many bits ahead; a window then holds at most 2 ** LOOK_AHEAD cells.
LOOK_AHEAD = 8
HASH_BITS = 63
# A directory of up to this many shards (some 10 MB) is sent to every task.
BROADCAST_SHARDS = 100_000


def prefix(value: Column, bits: Column | int) -> Column:
    """The leading ``bits`` bits of a hash of ``HASH_BITS`` bits."""
    return F.call_function("shiftright", value, (F.lit(HASH_BITS) - bits).cast("int"))


def split_buckets(sizes: DataFrame, limit: int) -> DataFrame:
    """The directory for rows (hash, bytes): ``bits``, ``prefix``, ``shard_bytes``, ``shard_rows``.

    Buckets that hold one hash value cannot be split and may exceed ``limit``.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    start = max(0, math.ceil(math.log2(max(total / limit, 1))) - 2)
    open_rows, directory = sizes, None
    while True:
        stop = min(start + LOOK_AHEAD, HASH_BITS)
        cells = open_rows.groupBy(prefix(F.col("hash"), stop).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"),
            (F.min("hash") == F.max("hash")).alias("whole")).checkpoint()
        depths = cells.select("*", F.explode(F.sequence(F.lit(start), F.lit(stop))).alias("bits")).withColumn(
            "prefix", F.call_function("shiftright", "cell", (F.lit(stop) - F.col("bits")).cast("int")))
        bucket = Window.partitionBy("bits", "prefix")
        fits = (F.sum("bytes").over(bucket) <= limit) | (F.col("whole") & (F.count("*").over(bucket) == 1))
        # The fewest bits at which a cell's bucket fits: all shorter prefixes were split.
        leaves = (depths.withColumn("fits", fits).where("fits").groupBy("cell", "bytes", "rows").agg(F.min("bits").alias("bits"))
                  .withColumn("prefix", F.call_function("shiftright", "cell", (F.lit(stop) - F.col("bits")).cast("int"))))
        found = leaves.groupBy("bits", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"))
        directory = found if directory is None else directory.union(found)
        over = cells.join(leaves.select("cell"), "cell", "left_anti")
        if stop == HASH_BITS or over.isEmpty():
            return directory.checkpoint()
        open_rows = open_rows.join(over.select("cell"), prefix(F.col("hash"), stop) == F.col("cell"), "left_semi").checkpoint()
        start = stop + 1


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text",
                  ) -> tuple[DataFrame, int]:
    """``docs`` with ``shard`` (its hash prefix in binary), ``n_bytes`` and ``shard_bytes``.

    A row's hash covers its key and text, so rows that repeat a key, or have
    none, still spread.  Rows equal in both, like a single text over the limit,
    cannot be separated; their shard is then larger than ``limit`` and holds
    nothing else.  Null texts have no bytes.  A column already named as an output
    is replaced.  Also returns the number of shards.
    """
    checkpoint_root(docs.sparkSession)
    value = F.call_function("shiftrightunsigned", F.xxhash64(key, text), F.lit(1))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    carry = [c for c in docs.columns if c.lower() not in ("shard", "n_bytes", "shard_bytes")]
    sizes = docs.select(value.alias("hash"), size.alias("bytes"), F.lit(1).alias("rows")).checkpoint()
    directory = split_buckets(sizes, limit)
    shards, least = directory.agg(F.count("*"), F.coalesce(F.min("bits"), F.lit(0))).first()
    leaf = directory.select(
        F.call_function("shiftright", "prefix", (F.col("bits") - least).cast("int")).alias("stem"), "bits", "prefix",
        F.concat(F.lit("h"), F.when(F.col("bits") > 0, F.lpad(F.bin("prefix"), F.col("bits"), F.lit("0"))).otherwise(""))
        .alias("shard"), "shard_bytes")
    if shards <= BROADCAST_SHARDS:
        leaf = F.broadcast(leaf)
    own = F.col("own hash")
    assigned = (docs.select(*carry, value.alias("own hash"), size.alias("n_bytes"))
                .join(leaf, (prefix(own, least) == F.col("stem")) & (prefix(own, F.col("bits")) == F.col("prefix")))
                .select(*carry, "shard", "n_bytes", "shard_bytes"))
    return assigned, shards


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` as Parquet below ``path``, one folder and one file per shard."""
    assigned, shards = assign_shards(docs, limit, key, text)
    assigned.repartition(max(1, shards), "shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus in shards of bounded size; return each document's shard as read back."""
    path = run_folder(spark, "shards")
    write_shards(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return spark.read.parquet(path).select("doc_id", "shard", "n_bytes", "shard_bytes")
