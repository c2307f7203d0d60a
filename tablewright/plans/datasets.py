"""Dataset reports from the update-event log and the consumers' subscriptions:
barrier rounds, waiting times, readiness, update summaries and the dependency
graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.time import seconds_between
from tablewright.operators.barrier import barrier_rounds, required_datasets
from tablewright.plans.sqltext import CUSTOMERS_COMPLETE, PURCHASES_COMPLETE
from tablewright.sources.tables import read_table


def barrier(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return barrier_rounds(read_table(spark, source, "dataset_events"),
                          read_table(spark, source, "subscriptions"))


def _with_ts(rounds: DataFrame, events: DataFrame, id_col: str, ts_col: str) -> DataFrame:
    stamps = events.select(F.col("event_id").alias(id_col), F.col("ts").alias(ts_col))
    return rounds.join(stamps, id_col)


def consumer_trigger_rounds(spark: SparkSession, source: str) -> DataFrame:
    """Every round in which a consumer had all its inputs updated, replayed from the log."""
    rounds = barrier(spark, source)["rounds"]
    events = read_table(spark, source, "dataset_events")
    return _with_ts(rounds, events, "fired_event_id", "fired_ts").select(
        "consumer", "round", "fired_event_id", "fired_ts")


def consumer_wait_times(spark: SparkSession, source: str) -> DataFrame:
    """For every firing, the time between the round's opening and completing updates."""
    rounds = barrier(spark, source)["rounds"]
    events = read_table(spark, source, "dataset_events")
    timed = _with_ts(_with_ts(rounds, events, "opened_event_id", "opened_ts"), events,
                     "fired_event_id", "fired_ts")
    return timed.select("consumer", "round", "opened_event_id", "opened_ts", "fired_event_id",
                        "fired_ts", seconds_between("opened_ts", "fired_ts").alias("waited_s"))


def dataset_readiness(spark: SparkSession, source: str) -> DataFrame:
    """Per consumer, how many needed datasets updated since it last fired ('n out of m')."""
    pending = barrier(spark, source)["pending"]
    return pending.select("consumer", "updated", "required",
                          F.format_string("%d out of %d", "updated", "required").alias("label"))


def dataset_update_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per dataset: events, versions, newest and next version, first and last update."""
    events = read_table(spark, source, "dataset_events")
    return events.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("version").alias("versions"),
        F.max("version").alias("latest_version"), (F.max("version") + 1).alias("next_version"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_distinct("producer_dag").alias("producers"))


def dataset_dependency_edges(spark: SparkSession, source: str) -> DataFrame:
    """Producer -> dataset -> consumer links, with null ends where a side is empty.

    A dataset's rows are the pairs of its producers and its consumers, which
    is what a dependency graph draws.
    """
    events = read_table(spark, source, "dataset_events")
    subs = read_table(spark, source, "subscriptions")
    datasets = events.select("dataset").unionByName(subs.select("dataset")).distinct()
    producers = events.where(F.col("producer_dag").isNotNull()).select(
        "dataset", "producer_dag").distinct()
    consumers = subs.select("dataset", "consumer").distinct()
    return (datasets.join(producers, "dataset", "left").join(consumers, "dataset", "left")
            .select("producer_dag", "dataset", "consumer"))


def unpublished_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """Subscriptions to datasets that no event has ever announced."""
    events = read_table(spark, source, "dataset_events").select("dataset").distinct()
    return read_table(spark, source, "subscriptions").join(events, "dataset", "left_anti").select(
        "consumer", "dataset")


def dataset_version_lag(spark: SparkSession, source: str) -> DataFrame:
    """Per consumer and needed dataset: the version used at its last firing, and how far the dataset is ahead."""
    last = (barrier(spark, source)["rounds"].groupBy("consumer")
            .agg(F.max("fired_event_id").alias("last_event")))
    events = read_table(spark, source, "dataset_events").select("dataset", "event_id", "version")
    needed = required_datasets(read_table(spark, source, "subscriptions")).join(last, "consumer", "left")
    used = F.max(F.when(F.col("event_id") <= F.col("last_event"), F.col("version")))
    return (needed.join(events, "dataset", "left").groupBy("consumer", "dataset")
            .agg(F.coalesce(used, F.lit(0)).alias("used_version"),
                 F.coalesce(F.max("version"), F.lit(0)).alias("latest_version"))
            .withColumn("versions_behind", F.col("latest_version") - F.col("used_version")))


# DuckDB cross-checks.  ``_WALK`` replays each consumer's relevant events in
# order with a recursive query, keeping the pending set as a list.
_WALK = """
WITH RECURSIVE req AS (SELECT DISTINCT consumer, dataset FROM subscriptions),
need AS (SELECT consumer, count(*) AS n FROM req GROUP BY consumer),
ev AS (SELECT r.consumer, e.event_id, e.dataset, e.ts,
              row_number() OVER (PARTITION BY r.consumer ORDER BY e.event_id) AS pos
       FROM dataset_events e JOIN req r ON r.dataset = e.dataset),
walk(consumer, pos, pending, opened, fired, rnd, event_id) AS (
  SELECT consumer, 0, CAST([] AS VARCHAR[]), CAST(NULL AS BIGINT), false, 0, CAST(NULL AS BIGINT)
  FROM need
  UNION ALL
  SELECT w.consumer, ev.pos,
         CASE WHEN len(list_distinct(list_append(w.pending, ev.dataset))) = n.n THEN CAST([] AS VARCHAR[])
              ELSE list_distinct(list_append(w.pending, ev.dataset)) END,
         CASE WHEN len(w.pending) = 0 THEN ev.event_id ELSE w.opened END,
         len(list_distinct(list_append(w.pending, ev.dataset))) = n.n,
         w.rnd + CASE WHEN len(list_distinct(list_append(w.pending, ev.dataset))) = n.n THEN 1 ELSE 0 END,
         ev.event_id
  FROM walk w JOIN ev ON ev.consumer = w.consumer AND ev.pos = w.pos + 1
  JOIN need n ON n.consumer = w.consumer)
"""
CONSUMER_TRIGGER_ROUNDS_SQL = _WALK + (
    "SELECT w.consumer, CAST(w.rnd AS BIGINT) AS round, w.event_id AS fired_event_id, e.ts AS fired_ts "
    "FROM walk w JOIN dataset_events e ON e.event_id = w.event_id WHERE w.fired")
CONSUMER_WAIT_TIMES_SQL = _WALK + (
    "SELECT w.consumer, CAST(w.rnd AS BIGINT) AS round, w.opened AS opened_event_id, o.ts AS opened_ts, "
    "w.event_id AS fired_event_id, e.ts AS fired_ts, "
    "(epoch_us(e.ts) - epoch_us(o.ts)) / 1e6 AS waited_s "
    "FROM walk w JOIN dataset_events e ON e.event_id = w.event_id "
    "JOIN dataset_events o ON o.event_id = w.opened WHERE w.fired")
DATASET_READINESS_SQL = _WALK + (
    ", last AS (SELECT consumer, max(pos) AS pos FROM walk GROUP BY consumer) "
    "SELECT w.consumer, CAST(len(w.pending) AS BIGINT) AS updated, n.n AS required, "
    "CAST(len(w.pending) AS VARCHAR) || ' out of ' || CAST(n.n AS VARCHAR) AS label "
    "FROM walk w JOIN last l ON l.consumer = w.consumer AND l.pos = w.pos "
    "JOIN need n ON n.consumer = w.consumer")
DATASET_UPDATE_SUMMARY_SQL = (
    "SELECT dataset, count(*) AS events, count(DISTINCT version) AS versions, "
    "max(version) AS latest_version, max(version) + 1 AS next_version, min(ts) AS first_ts, "
    "max(ts) AS last_ts, count(DISTINCT producer_dag) AS producers FROM dataset_events "
    "GROUP BY dataset")
DATASET_DEPENDENCY_EDGES_SQL = (
    "SELECT DISTINCT p.producer_dag, d.dataset, c.consumer FROM (SELECT dataset FROM dataset_events "
    "UNION SELECT dataset FROM subscriptions) d LEFT JOIN (SELECT DISTINCT dataset, producer_dag "
    "FROM dataset_events WHERE producer_dag IS NOT NULL) p ON p.dataset = d.dataset "
    "LEFT JOIN (SELECT DISTINCT dataset, consumer FROM subscriptions) c ON c.dataset = d.dataset")
UNPUBLISHED_SUBSCRIPTIONS_SQL = (
    "SELECT consumer, dataset FROM subscriptions s WHERE NOT EXISTS "
    "(SELECT 1 FROM dataset_events e WHERE e.dataset = s.dataset)")
ALL_INPUTS_READY_STREAM_SQL = CONSUMER_TRIGGER_ROUNDS_SQL
JOIN_REFRESH_ON_READY_SQL = _WALK + (
    ", fired AS (SELECT w.rnd AS round, w.event_id FROM walk w WHERE w.fired "
    "AND w.consumer = 'join_customer_purchases'), "
    "vers AS (SELECT f.round, max(e.version) FILTER (WHERE e.dataset = "
    "'file:///lake/shared/customers.csv') AS cv, max(e.version) FILTER (WHERE e.dataset = "
    "'file:///lake/shared/purchases.csv') AS pv FROM fired f JOIN dataset_events e "
    "ON e.event_id <= f.event_id GROUP BY f.round) "
    "SELECT CAST(v.round AS BIGINT) AS round, v.cv AS customers_version, v.pv AS purchases_version, "
    "c.name, c.email, c.country, p.product_name, p.price, p.quantity, "
    "CAST(CAST(p.price AS DECIMAL(18,2)) * p.quantity AS DOUBLE) AS total_price FROM vers v "
    f"JOIN (SELECT * FROM customer_feed WHERE {CUSTOMERS_COMPLETE}) c ON c.batch <= v.cv "
    f"JOIN (SELECT * FROM purchase_feed WHERE {PURCHASES_COMPLETE}) p ON p.batch <= v.pv "
    "AND p.customer_id = c.id")
DATASET_VERSION_LAG_SQL = _WALK + (
    ", fin AS (SELECT consumer, max(event_id) AS last FROM walk WHERE fired GROUP BY consumer), "
    "v AS (SELECT r.consumer, r.dataset, coalesce(max(e.version) FILTER (WHERE e.event_id <= fin.last), 0) AS used, "
    "coalesce(max(e.version), 0) AS latest FROM req r LEFT JOIN fin ON fin.consumer = r.consumer "
    "LEFT JOIN dataset_events e ON e.dataset = r.dataset GROUP BY r.consumer, r.dataset) "
    "SELECT consumer, dataset, used AS used_version, latest AS latest_version, latest - used AS versions_behind FROM v")
