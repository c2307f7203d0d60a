"""Erase people from published feed versions, as a deletion request demands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.plans.versions import at_once, feed_versions, write_snapshots
from tablewright.session import run_folder
from tablewright.sources import versioned
from tablewright.sources.tables import SCHEMAS, read_table

# The column of each feed that names a person.
PERSON_COLUMNS = {"customer_feed": "id", "purchase_feed": "customer_id"}


def rows_by_version(rows: DataFrame, which: Column | None = None) -> dict[int, int]:
    counted = rows if which is None else rows.where(which)
    return {r["version"]: r["count"] for r in counted.groupBy("version").count().collect()}


def erase_rows(spark: SparkSession, root: str, schema: StructType, which: Column, work: str) -> dict[int, int]:
    """Remove the rows that ``which`` selects from every version at ``root``; return how many each version lost.

    Only versions that hold such rows are rewritten.  What stays of them is first
    saved in the new folder ``work``, so a version that was being replaced when
    the job stopped can be restored from there; it holds none of the erased rows.
    """
    published = versioned.read_versions(spark, root, schema)
    removed = rows_by_version(published, which)
    if removed:
        stays = ~F.coalesce(which, F.lit(False))
        at_once(lambda version: versioned.write_version(
            versioned.read_version(spark, root, schema, version).where(stays), work, version), list(removed))
        # A version can lose all its rows, so each folder is replaced by itself rather than by partitions that have rows.
        at_once(lambda version: versioned.write_version(
            versioned.read_version(spark, work, schema, version), root, version), list(removed))
    return removed


def erase_customers(spark: SparkSession, source: str, people: tuple[int, ...] = (100000,), out: str | None = None) -> DataFrame:
    """Publish every version of both feeds, remove ``people`` from all of them, and report rows removed and left."""
    out = out or run_folder(spark, "erase_customers")
    report = []
    for name, person in PERSON_COLUMNS.items():
        feed, root = read_table(spark, source, name), f"{out}/{name}"
        versions = feed_versions(feed)
        if not versions:
            continue
        write_snapshots(feed, versions, root)
        removed = erase_rows(spark, root, SCHEMAS[name], F.col(person).isin(*people), f"{out}/staying/{name}")
        left = rows_by_version(versioned.read_versions(spark, root, SCHEMAS[name]))
        report += [(name, version, removed.get(version, 0), left.get(version, 0)) for version in versions]
    return spark.createDataFrame(report, "feed string, version long, rows_removed long, rows_left long")


# DuckDB cross-check for the default people.
ERASE_CUSTOMERS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS feed, v.version, count(*) FILTER (WHERE {person} = 100000) AS rows_removed, "
    f"count(*) FILTER (WHERE {person} IS DISTINCT FROM 100000) AS rows_left "
    f"FROM (SELECT DISTINCT batch AS version FROM {name}) v JOIN {name} f ON f.batch <= v.version GROUP BY v.version"
    for name, person in PERSON_COLUMNS.items())
