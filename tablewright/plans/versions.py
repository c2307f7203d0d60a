"""Versioned publishing of the feeds.

A feed's version v is every row of batches up to v.  Each published version
lives in its own ``version=v`` folder, written with dynamic partition
overwrite so other versions stay untouched, and each publish appends an event
(dataset, version, real path) to a ``dataset_events`` table.  Readers pick a
version by partition pruning.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.plans.feeds import (JOINED_COLUMNS, clean_customer_rows, clean_purchase_rows,
                                     join_customer_purchases)
from tablewright.plans.sqltext import CUSTOMERS_COMPLETE, PURCHASES_COMPLETE
from tablewright.session import run_folder
from tablewright.sources import versioned
from tablewright.sources.tables import SCHEMAS, read_table

PURCHASES_DATASET = "purchases"
JOINED_DATASET = "customer_purchases"
# Versions published at the same time by one job.
PUBLISHERS = 6


def feed_versions(feed: DataFrame) -> list[int]:
    """The versions of a feed: its distinct batch values (one small row each)."""
    return sorted(r["batch"] for r in feed.select("batch").distinct().collect())


def write_snapshots(feed: DataFrame, versions: list[int], root: str) -> None:
    """Write each of ``versions`` of a feed, its rows of all batches up to then, to a folder of its own.

    Every version takes its rows from the feed, so no copies of them are sorted by version.
    """
    at_once(lambda version: versioned.write_version(feed.where(F.col("batch") <= version), root, version), versions)


def publish(df: DataFrame, versions: list[int], root: str, mirror: str | None, dataset: str,
            events_root: str, producer: str) -> None:
    """Write ``versions`` of ``df``, mirror just those, and record one event for each and location."""
    versioned.write_versions(df, root)
    mirror_and_announce(df.drop("version"), versions, root, mirror, dataset, events_root, producer)


def mirror_and_announce(like: DataFrame, versions: list[int], root: str, mirror: str | None, dataset: str,
                        events_root: str, producer: str) -> None:
    """Copy written ``versions``, which have the columns of ``like``, to ``mirror``, and record one event for each and location."""
    spark = like.sparkSession
    if mirror:
        at_once(lambda version: versioned.write_version(versioned.read_version(spark, root, like.schema, version), mirror, version),
                versions)
    roots = [root, mirror] if mirror else [root]
    versioned.append_events(versioned.version_events(spark, versions, dataset, roots, producer), events_root)


def versioned_purchase_publish(spark: SparkSession, source: str, out: str | None = None,
                               mirror: str | None = None) -> DataFrame:
    """Publish one clean purchase snapshot per feed version, in two locations.

    ``mirror`` is the second location, typically an object-store URI such as
    ``s3a://bucket/purchases``; it defaults to a folder beside the first.
    Returns all published versions as read back, with their version.
    """
    out = out or run_folder(spark, "versioned_purchases")
    mirror = mirror or f"{out}/mirror"
    feed = read_table(spark, source, "purchase_feed")
    versions = feed_versions(feed)
    rows = clean_purchase_rows(spark, source)
    write_snapshots(rows, versions, f"{out}/snapshots")
    mirror_and_announce(rows, versions, f"{out}/snapshots", mirror, PURCHASES_DATASET, f"{out}/dataset_events",
                        "versioned_purchase_publish")
    back = versioned.read_versions(spark, f"{out}/snapshots", SCHEMAS["purchase_feed"])
    return back.select("version", *SCHEMAS["purchase_feed"].fieldNames())


def publish_claimed(rows: DataFrame, root: str, dataset: str, events_root: str, producer: str, least: int = 1) -> int:
    """Publish ``rows`` as a version of their own, from ``least`` on, and return it.

    The number is claimed before anything is written, so publishers that run at
    the same time get different ones.  A publisher that fails leaves a gap.
    """
    spark = rows.sparkSession
    version = versioned.claim_version(spark, root, least)
    rows.write.parquet(f"{root}/version={version}")
    versioned.append_events(versioned.version_events(spark, [version], dataset, [root], producer), events_root)
    return version


def at_once(job: Callable[[int], object], versions: list[int]) -> None:
    """Run ``job`` for every version, several at a time; the first failure is raised."""
    with ThreadPoolExecutor(PUBLISHERS) as pool:
        list(pool.map(job, versions))


def concurrent_publish(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Publish each batch's clean purchases as a version of its own, all at the same time; return all versions."""
    out = out or run_folder(spark, "concurrent_publish")
    rows = clean_purchase_rows(spark, source)
    at_once(lambda batch: publish_claimed(rows.where(F.col("batch") == batch), f"{out}/snapshots", PURCHASES_DATASET,
                                          f"{out}/dataset_events", "concurrent_publish"),
            feed_versions(read_table(spark, source, "purchase_feed")))
    return versioned.read_versions(spark, f"{out}/snapshots", SCHEMAS["purchase_feed"]).select(
        "version", *SCHEMAS["purchase_feed"].fieldNames())


def publish_next_version(spark: SparkSession, source: str, out: str | None = None, log: str | None = None,
                         dataset: str = "file:///lake/shared/purchases.csv") -> DataFrame:
    """Publish the clean purchases as the next version of ``dataset`` and read that version back.

    The version follows the highest one that ``dataset_events`` or ``log``, the
    event table of earlier runs, announces, or one that another publisher to
    ``out`` has claimed meanwhile.  Only its own folder is written, and
    its event goes to ``log``, by default a new table in ``out``.
    """
    out = out or run_folder(spark, "publish_next_version")
    events = read_table(spark, source, "dataset_events")
    if log:
        events = events.unionByName(versioned.read_events(spark, log))
    version = publish_claimed(clean_purchase_rows(spark, source), f"{out}/snapshots", dataset, log or f"{out}/dataset_events",
                              "publish_next_version", versioned.next_version(events, dataset).first()[0])
    back = versioned.read_version(spark, f"{out}/snapshots", SCHEMAS["purchase_feed"], version)
    return back.select(F.lit(version).cast("long").alias("version"), *SCHEMAS["purchase_feed"].fieldNames())


def write_batches(feed: DataFrame, root: str) -> None:
    """Save a feed in one folder for each batch, so that every version can be read without a copy of its own."""
    feed.write.partitionBy("batch").parquet(root)


def read_snapshot(spark: SparkSession, root: str, schema: StructType, version: int) -> DataFrame:
    """Version ``version`` of a feed saved by ``write_batches``; folders of later batches are never read."""
    return spark.read.schema(schema).parquet(root).where(F.col("batch") <= version).select(*schema.fieldNames())


def join_one_version(spark: SparkSession, customers_root: str, purchases_root: str,
                     version: int) -> DataFrame:
    """Join version ``version`` of the saved customer and purchase feeds, reading nothing newer."""
    customers = read_snapshot(spark, customers_root, SCHEMAS["customer_feed"], version)
    purchases = read_snapshot(spark, purchases_root, SCHEMAS["purchase_feed"], version)
    return join_customer_purchases(customers, purchases)


def versioned_join_publish(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Publish the customer-purchase join for every purchase-feed version.

    The clean feeds are saved by batch.  Each version joins the batches up to it
    and goes to its own folder with an event; several are published at a time.
    """
    out = out or run_folder(spark, "versioned_join")
    write_batches(clean_customer_rows(spark, source), f"{out}/customers")
    write_batches(clean_purchase_rows(spark, source), f"{out}/purchases")
    versions = feed_versions(read_table(spark, source, "purchase_feed"))

    def publish_join(version: int) -> None:
        joined = join_one_version(spark, f"{out}/customers", f"{out}/purchases", version)
        joined.write.mode("overwrite").parquet(f"{out}/joined/version={version}")
        versioned.append_events(versioned.version_events(spark, [version], JOINED_DATASET, [f"{out}/joined"],
                                                         "versioned_join_publish"), f"{out}/dataset_events")

    at_once(publish_join, versions)
    schema = join_customer_purchases(*[spark.createDataFrame([], SCHEMAS[t]) for t in ("customer_feed", "purchase_feed")]).schema
    return versioned.read_versions(spark, f"{out}/joined", schema).select("version", *JOINED_COLUMNS)


# DuckDB cross-checks.
VERSIONED_PURCHASE_PUBLISH_SQL = (
    "SELECT v.version, p.* FROM (SELECT DISTINCT batch AS version FROM purchase_feed) v "
    f"JOIN purchase_feed p ON p.batch <= v.version WHERE {PURCHASES_COMPLETE}")
VERSIONED_JOIN_PUBLISH_SQL = (
    "SELECT v.version, c.name, c.email, c.country, p.product_name, p.price, p.quantity, "
    "CAST(CAST(p.price AS DECIMAL(18,2)) * p.quantity AS DOUBLE) AS total_price "
    "FROM (SELECT DISTINCT batch AS version FROM purchase_feed) v "
    f"JOIN (SELECT * FROM customer_feed WHERE {CUSTOMERS_COMPLETE}) c ON c.batch <= v.version "
    f"JOIN (SELECT * FROM purchase_feed WHERE {PURCHASES_COMPLETE}) p "
    "ON p.batch <= v.version AND c.id = p.customer_id")
PUBLISH_NEXT_VERSION_SQL = (
    "SELECT (SELECT coalesce(max(version) + 1, 1) FROM dataset_events WHERE dataset = "
    f"'file:///lake/shared/purchases.csv') AS version, * FROM purchase_feed WHERE {PURCHASES_COMPLETE}")
