"""Versioned snapshots: one ``version=N`` folder per published version (Parquet
by default, or headed CSV).

Publishing writes only the versions being published (dynamic partition
overwrite), so older versions stay untouched, and then appends one event per
version to a ``dataset_events`` table that readers trust instead of a folder
listing.  Reading a version prunes every other folder at planning time.
"""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.schema import schema_of
from tablewright.sources.csv import CSV_OPTIONS
from tablewright.sources.tables import SCHEMAS

# Published versions are announced in the table that waiting consumers read.
EVENT_SCHEMA = SCHEMAS["dataset_events"]


def write_versions(df: DataFrame, root: str, version_col: str = "version",
                   fmt: str = "parquet") -> None:
    """Write each version present in ``df`` to ``root/version=N``.

    Only the folders of versions present in ``df`` are replaced.  ``fmt`` is
    ``parquet`` (typed and columnar, the default) or ``csv`` (headed text).
    """
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(version_col))
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).option("emptyValue", '""').csv(root)
    else:
        writer.parquet(root)


def write_version(df: DataFrame, root: str, version: int, version_col: str = "version") -> None:
    """Replace the folder of one version by ``df``, which lacks the version column; rows are not sorted or moved."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(f"{root}/{version_col}={version}")


def read_versions(spark: SparkSession, root: str, schema: StructType,
                  version_col: str = "version", fmt: str = "parquet") -> DataFrame:
    """All published versions of a snapshot root, with the version column."""
    full = StructType(schema.fields + schema_of(f"{version_col} BIGINT").fields)
    if fmt == "csv":
        return spark.read.schema(full).options(**CSV_OPTIONS).csv(root)
    return spark.read.schema(full).parquet(root)


def read_version(spark: SparkSession, root: str, schema: StructType, version: int,
                 version_col: str = "version", fmt: str = "parquet") -> DataFrame:
    """One version of a snapshot root; other version folders are never read."""
    return (read_versions(spark, root, schema, version_col, fmt)
            .where(F.col(version_col) == F.lit(version)).drop(version_col))


def version_events(spark: SparkSession, versions: list[int], dataset: str, roots: list[str],
                   producer: str, version_col: str = "version") -> DataFrame:
    """One event per version and location in ``roots``, also for a version without rows."""
    places = F.array(*[F.struct(F.lit(v).cast("long").alias("version"),
                                F.lit(f"{root.rstrip('/')}/{version_col}={v}").alias("path"))
                       for v in versions for root in roots])
    return (spark.range(1).select(F.posexplode(places).alias("place", "event"))
            .select((F.unix_micros(F.current_timestamp()) * 1000 + F.col("place")).alias("event_id"),
                    F.lit(dataset).alias("dataset"), "event.version", "event.path",
                    F.lit(producer).alias("producer_dag"), F.current_timestamp().alias("ts")))


def append_events(events: DataFrame, events_root: str) -> None:
    """Append dataset events to the event table at ``events_root``; several jobs may do so at once."""
    events.select(*EVENT_SCHEMA.fieldNames()).write.parquet(f"{events_root}/publish={uuid.uuid4().hex}")


def read_events(spark: SparkSession, events_root: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(events_root).select(*EVENT_SCHEMA.fieldNames())


def create_once(spark: SparkSession, path: str) -> bool:
    """Create an empty file, or return false if it exists; of several callers exactly one gets true.

    Local and Hadoop file systems decide this in one step.  On an object store it
    takes a connector with conditional writes.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(target.getParent())
    if target.toUri().getScheme() in (None, "file") and files.getScheme() == "file":
        try:
            os.close(os.open(target.toUri().getPath(), os.O_CREAT | os.O_EXCL))
        except FileExistsError:
            return False
        return True
    try:
        files.create(target, False).close()
    except Py4JJavaError as error:
        if files.exists(target):
            return False
        raise error
    return True


def claim_version(spark: SparkSession, root: str, least: int = 1) -> int:
    """The smallest version from ``least`` on that no publisher to ``root`` has claimed, claimed for the caller."""
    version = least
    while not create_once(spark, f"{root}/_claims/{version}"):
        version += 1
    return version


def next_version(events: DataFrame, dataset: str) -> DataFrame:
    """One row: the version the next publish of ``dataset`` gets (largest + 1, else 1)."""
    return (events.where(F.col("dataset") == dataset)
            .agg(F.coalesce(F.max("version") + 1, F.lit(1)).alias("next_version")))
