"""Consecutive surrogate keys without a single-partition window.

Rows are range-partitioned on the ordering columns and sorted inside each
partition, which fixes their global order as (partition, position).  That
assignment is checkpointed so counting and numbering see the same buckets;
each partition's offset is the running count of the partitions before it,
computed over one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_ids(df: DataFrame, order: list[str | Column], start: int | Column = 0,
                    id_col: str = "id", partitions: int | None = None,
                    checkpoint=None) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... in ``order``, without gaps.

    ``checkpoint`` cuts lineage after the buckets are fixed (for example
    ``lambda d: d.checkpoint()``); it must be reliable so a lost executor
    cannot move rows between buckets.
    """
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumns({"_bucket": F.spark_partition_id(),
                                 "_mid": F.monotonically_increasing_id()})
    if checkpoint is not None:
        tagged = checkpoint(tagged)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = F.col("_mid") - F.shiftleft(F.col("_bucket").cast("long"), 33)
    first = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "_bucket")
            .withColumn(id_col, (first + F.col("_offset") + within + 1).cast("long"))
            .drop("_bucket", "_mid", "_offset"))
