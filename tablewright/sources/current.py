"""Tables that keep one current row for each key.

A merge writes the whole table anew into a folder of its own and then records
that this folder takes the place of those it was made from.  Readers see the
folders that nothing has replaced: usually one.  Two merges at the same time
leave two, which are read together and become one again in the next merge, so
no merge loses another's rows and one that fails changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGES = "part string, replaces array<string>"


def newest_rows(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """For each key the row that is greatest in ``order``, compared column by column; ``order`` names all other columns."""
    last = F.max(F.struct(*order)).alias("last")
    return rows.groupBy(key).agg(last).select(key, "last.*").select(*rows.columns)


def record_merge(spark: SparkSession, root: str, merges: list[tuple[str, list[str]]]) -> None:
    # Each record has its own folder, since writers that share one can remove each other's unfinished files.
    spark.createDataFrame(merges, MERGES).coalesce(1).write.parquet(f"{root}/merges/record={uuid.uuid4().hex}")


def current_parts(spark: SparkSession, root: str) -> list[str]:
    """The folders that hold the table now.  The driver reads one small row for each merge so far."""
    merges = spark.read.schema(MERGES).parquet(f"{root}/merges").collect()
    return sorted({m.part for m in merges} - {old for m in merges for old in m.replaces})


def read_current(spark: SparkSession, root: str, like: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The table at ``root``, which has the columns of ``like``."""
    parts = current_parts(spark, root)
    if not parts:
        return like.limit(0)
    rows = spark.read.schema(like.schema).parquet(*[f"{root}/{part}" for part in parts])
    return rows if len(parts) == 1 else newest_rows(rows, key, order)


def merge_rows(rows: DataFrame, root: str, key: str, order: list[str]) -> None:
    """Merge ``rows`` into the table at ``root``, created when absent: the row greatest in ``order`` stays for each key.

    The result does not depend on the order of merges or on how often a row is merged.
    """
    spark = rows.sparkSession
    record_merge(spark, root, [])
    before = current_parts(spark, root)
    if before:
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(*[f"{root}/{part}" for part in before]))
    part = f"part-{uuid.uuid4().hex}"
    newest_rows(rows, key, order).write.parquet(f"{root}/{part}")
    record_merge(spark, root, [(part, before)])
