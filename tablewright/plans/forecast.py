"""Forecast SLA misses from the run log as it stood before the runs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.time import plus_seconds, utc_literal
from tablewright.operators import tasklog
from tablewright.sources.tables import read_table

FORECAST_FROM = datetime(2026, 4, 5, tzinfo=timezone.utc)
# A task's own record counts against that of all tasks with its SLA as if the latter were this many runs.
PRIOR_RUNS = 3


def with_outcome(instances: DataFrame, policy: DataFrame, now: Column) -> DataFrame:
    """Task instances of scheduled runs with an SLA, and whether each had ``missed`` it at ``now``; skipped ones never do."""
    late = F.coalesce("end_ts", now) > plus_seconds("scheduled_ts", "sla_seconds")
    skipped = F.coalesce(F.col("state") == "skipped", F.lit(False))
    return (tasklog.resolve_sla(instances.where("run_type = 'scheduled'"), policy).where("sla_seconds IS NOT NULL")
            .withColumns({"skipped": skipped, "missed": ~skipped & late}))


def miss_rates(past: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From past outcomes, the share of misses by SLA, and each task's misses and runs."""
    by_task = past.groupBy("dag_id", "task_id", "sla_seconds").agg(F.count_if("missed").alias("misses"), F.count("*").alias("runs"))
    by_sla = by_task.groupBy("sla_seconds").agg(((F.sum("misses") + 1) / (F.sum("runs") + 2)).alias("sla_rate"))
    return by_sla, by_task.drop("sla_seconds")


def sla_miss_forecast(spark: SparkSession, source: str, cut: datetime = FORECAST_FROM,
                      as_of: datetime = tasklog.DEFAULT_AS_OF) -> DataFrame:
    """How likely each task of the scheduled runs from ``cut`` on was to miss its SLA, and whether it did.

    The probability is the task's share of misses in what was logged before
    ``cut``, drawn towards that of all tasks with the same SLA where the task has
    few runs.  Without any such run it is one half.
    """
    log, policy = read_table(spark, source, "task_runs"), read_table(spark, source, "sla_policy")
    before = utc_literal(cut)
    past = with_outcome(tasklog.last_attempts(log.where(F.col("logged_at") < before)), policy, before)
    # A task still unfinished within its time has no outcome yet.
    by_sla, by_task = miss_rates(past.where(F.col("end_ts").isNotNull() | F.col("missed") | F.col("skipped")))
    runs = with_outcome(tasklog.last_attempts(log.where(F.col("scheduled_ts") >= before)), policy, utc_literal(as_of))
    prior = F.coalesce("sla_rate", F.lit(0.5))
    own_misses, own_runs = (F.coalesce(c, F.lit(0)) for c in ("misses", "runs"))
    return (runs.join(by_task, ["dag_id", "task_id"], "left").join(by_sla, "sla_seconds", "left")
            .select("dag_id", "task_id", "run_id", "scheduled_ts", "missed",
                    ((own_misses + PRIOR_RUNS * prior) / (own_runs + PRIOR_RUNS)).alias("miss_probability")))


# DuckDB cross-check of everything but the probability.
FORECAST_OUTCOMES_SQL = (
    "WITH l AS (SELECT * FROM task_runs QUALIFY row_number() OVER (PARTITION BY dag_id, task_id, run_id "
    "ORDER BY try_number DESC, attempt_id DESC) = 1), s AS (SELECT l.*, coalesce("
    "(SELECT min(sla_seconds) FROM sla_policy p WHERE p.dag_id = l.dag_id AND p.task_id = l.task_id), "
    "(SELECT min(sla_seconds) FROM sla_policy p WHERE p.dag_id = l.dag_id AND p.task_id IS NULL)) AS sla FROM l) "
    "SELECT dag_id, task_id, run_id, scheduled_ts, state IS DISTINCT FROM 'skipped' AND "
    "coalesce(end_ts, TIMESTAMPTZ '2026-05-05 00:00:00+00') > scheduled_ts + to_seconds(sla) AS missed FROM s "
    "WHERE sla IS NOT NULL AND run_type = 'scheduled' AND scheduled_ts >= TIMESTAMPTZ '2026-04-05 00:00:00+00'")
