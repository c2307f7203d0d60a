"""The all-inputs barrier over arriving events, and the join that it triggers.

Each micro-batch is replayed in blocks from the state that the batch before left,
so a backlog of any size is never held whole.  States have two places that batches
use in turn, and what a batch finds has a folder of its own: a batch that is
repeated after a failure reads and writes the same again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.schema import schema_of
from tablewright.operators import barrier
from tablewright.plans.feeds import (JOINED_COLUMNS, clean_customer_rows, clean_purchase_rows,
                                     join_customer_purchases)
from tablewright.session import run_folder
from tablewright.sources.tables import read_table, stream_glob, stream_table
from tablewright.streaming.runner import run_to_end, start

CUSTOMERS_DATASET = "file:///lake/shared/customers.csv"
PURCHASES_DATASET = "file:///lake/shared/purchases.csv"
JOIN_CONSUMER = "join_customer_purchases"
FIRING_SCHEMA = schema_of("consumer STRING, round BIGINT, opened_event_id BIGINT, fired_event_id BIGINT, fired_ts TIMESTAMP")
NEWEST_SCHEMA = schema_of("dataset STRING, version BIGINT")
ROUND_SCHEMA = schema_of("round BIGINT, customers_version BIGINT, purchases_version BIGINT, batch BIGINT")
ROW_SCHEMA = schema_of("name STRING, email STRING, country STRING, product_name STRING, price DOUBLE, quantity BIGINT, "
                       "total_price DOUBLE, round BIGINT")


def advance(events: DataFrame, subscriptions: DataFrame, state: str, sink: str, number: int) -> None:
    """Feed micro-batch ``number`` through every consumer's barrier; write its firings and the new states."""
    spark = events.sparkSession
    before = (spark.read.schema(barrier.START).parquet(f"{state}/{(number - 1) % 2}") if number
              else spark.createDataFrame([], barrier.START))
    relevant = barrier.relevant_events(events, barrier.required_datasets(subscriptions))
    starts = barrier.block_starts(relevant, before).persist()
    stamps = events.select(F.col("event_id").alias("fired_event_id"), F.col("ts").alias("fired_ts"))
    (barrier.rounds_of_blocks(relevant, starts).join(stamps, "fired_event_id").select(*FIRING_SCHEMA.fieldNames())
     .write.mode("overwrite").parquet(f"{sink}/batch={number}"))
    starts.where("finished").write.mode("overwrite").parquet(f"{state}/{number % 2}")
    starts.unpersist()


def start_all_inputs_ready(spark: SparkSession, events_path: str, tables: str, sink: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None,
                           then: Callable[[DataFrame, int], None] | None = None):
    """Write every firing to ``sink``; the consumers' states survive restarts below ``checkpoint``.

    ``then`` is called with each micro-batch's events and number once its firings are written.
    """
    def each(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        advance(batch, read_table(spark, tables, "subscriptions"), f"{checkpoint}/consumers", sink, number)
        if then:
            then(batch, number)
        batch.unpersist()

    events = stream_table(spark, events_path, "dataset_events", max_files_per_trigger)
    return start(events, None, checkpoint, available_now=available_now, foreach_batch=each)


def all_inputs_ready_stream(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Stream the event log through the barrier; return every firing."""
    out = out or run_folder(spark, "all_inputs_ready")
    run_to_end(start_all_inputs_ready(spark, stream_glob(source, "dataset_events"), source,
                                      f"{out}/firings", f"{out}/checkpoint"))
    return spark.read.schema(FIRING_SCHEMA).parquet(f"{out}/firings").select(
        "consumer", "round", "fired_event_id", "fired_ts")


def newest_at(event: Column, told: list[Row], dataset: str) -> Column:
    """The highest version of ``dataset`` that was announced up to ``event``."""
    none = F.lit(None).cast("long")
    return F.greatest(none, none, *[F.when(event >= r.since, F.lit(r.version)) for r in told if r.dataset == dataset])


def first_round(batch: str, steps: list[Row], version: str) -> Column:
    """The first of the rounds in ``steps`` whose feed version holds a row of ``batch``."""
    return F.array_min(F.array(*[F.when(F.col(batch) <= s[version], F.lit(s["round"])) for s in steps]))


def refresh(spark: SparkSession, tables: str, events: DataFrame, firings: str, out: str, state: str, number: int) -> None:
    """Add what the join gains in the rounds that micro-batch ``number`` completes.

    A joined row is stored once, in the folder of the first round whose versions
    hold both of its sides; later rounds contain it too, since versions only grow.
    """
    before = (spark.read.schema(NEWEST_SCHEMA).parquet(f"{state}/{(number - 1) % 2}") if number
              else spark.createDataFrame([], NEWEST_SCHEMA))
    news = events.where(F.col("dataset").isin(CUSTOMERS_DATASET, PURCHASES_DATASET)).groupBy("dataset", "version").agg(
        F.min("event_id").alias("since"))
    # One row for each version of the two feeds at most.
    told = news.unionByName(before.withColumn("since", F.lit(-(1 << 62)))).collect()
    fired = F.col("fired_event_id")
    done = spark.read.schema(FIRING_SCHEMA).parquet(f"{firings}/batch={number}").where(F.col("consumer") == JOIN_CONSUMER)
    (done.select("round", newest_at(fired, told, CUSTOMERS_DATASET).alias("customers_version"),
                 newest_at(fired, told, PURCHASES_DATASET).alias("purchases_version"))
     .write.mode("overwrite").parquet(f"{out}/rounds/batch={number}"))
    rounds = read_round_versions(spark, out)
    steps = (rounds.where(F.col("batch") == number).groupBy("customers_version", "purchases_version")
             .agg(F.min("round").alias("round")).orderBy("round").collect())
    if steps:
        known = rounds.where(F.col("batch") < number).agg(F.max("customers_version"), F.max("purchases_version")).first()
        had_customers, had_purchases = (F.coalesce(F.col("batch") <= F.lit(v), F.lit(False)) for v in known)
        customers = clean_customer_rows(spark, tables).where(F.col("batch") <= steps[-1]["customers_version"])
        purchases = clean_purchase_rows(spark, tables).where(F.col("batch") <= steps[-1]["purchases_version"])
        sides = [(customers.where(~had_customers), purchases)]
        if known[0] is not None:
            sides.append((customers.where(had_customers), purchases.where(~had_purchases)))
        for place, (left, right) in enumerate(sides):
            joined = join_customer_purchases(left, right, keep=["batch_x", "batch_y"])
            gained = joined.select(*JOINED_COLUMNS, F.greatest(
                first_round("batch_x", steps, "customers_version"), first_round("batch_y", steps, "purchases_version")).alias("round"))
            every = gained if not place else every.unionByName(gained)
        (every.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("round").parquet(f"{out}/rows"))
    newest = {d: max(r.version for r in told if r.dataset == d) for d in {r.dataset for r in told}}
    spark.createDataFrame(list(newest.items()), NEWEST_SCHEMA).write.mode("overwrite").parquet(f"{state}/{number % 2}")


def read_round_versions(spark: SparkSession, out: str) -> DataFrame:
    """The feed versions of every round, and the micro-batch that completed it."""
    return spark.read.schema(ROUND_SCHEMA).parquet(f"{out}/rounds")


def read_rounds(spark: SparkSession, out: str) -> DataFrame:
    """The whole join of every round, put together from the rows that each round added."""
    rounds = read_round_versions(spark, out).drop("batch")
    last = rounds.agg(F.max("round")).first()[0] or 0
    rows = spark.read.schema(ROW_SCHEMA).parquet(f"{out}/rows").where(F.col("round") <= last)
    return (rows.withColumn("round", F.explode(F.sequence("round", F.lit(last)))).join(rounds, "round")
            .select("round", "customers_version", "purchases_version", *JOINED_COLUMNS))


def start_join_refresh(spark: SparkSession, events_path: str, tables: str, out: str,
                       checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None):
    """Refresh the join each time ``join_customer_purchases`` has both inputs updated; ``read_rounds`` reads it."""
    spark.createDataFrame([], ROW_SCHEMA).write.mode("ignore").partitionBy("round").parquet(f"{out}/rows")
    return start_all_inputs_ready(
        spark, events_path, tables, f"{out}/firings", checkpoint, available_now, max_files_per_trigger,
        then=lambda events, number: refresh(spark, tables, events, f"{out}/firings", out, f"{checkpoint}/newest", number))


def join_refresh_on_ready(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Stream the event log and refresh the join on every firing; return all rounds."""
    out = out or run_folder(spark, "join_refresh")
    run_to_end(start_join_refresh(spark, stream_glob(source, "dataset_events"), source, out, f"{out}/checkpoint"))
    return read_rounds(spark, out)
