"""Operators over the task-attempt log.

The log has one row per task attempt, but the shipper may deliver an attempt
more than once (exact copies with the same ``attempt_id``).  A task instance is
``(dag_id, task_id, run_id)``; its last attempt has the highest try number,
ties broken by the larger attempt id.  All reductions below combine on
the map side, so a pipeline that owns a large share of
the log does not pile up in one task.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.time import plus_seconds, seconds_between, utc_literal

INSTANCE = ["dag_id", "task_id", "run_id"]
DEFAULT_AS_OF = datetime(2026, 5, 5, tzinfo=timezone.utc)
LAST_FIELDS = ["try_number", "attempt_id", "state", "worker", "start_ts", "end_ts",
               "run_type", "scheduled_ts"]


def distinct_attempts(runs: DataFrame) -> DataFrame:
    """Each attempt once; repeated ``attempt_id`` rows are exact copies."""
    return runs.dropDuplicates(["attempt_id"])


def last_attempts(attempts: DataFrame) -> DataFrame:
    """One row per task instance: its attempt count and its last attempt's fields."""
    last = F.max(F.struct(*[F.col(c) for c in LAST_FIELDS])).alias("last")
    return (attempts.groupBy(*INSTANCE)
            .agg(F.count(F.lit(1)).alias("attempts"), last)
            .select(*INSTANCE, "attempts", *[F.col(f"last.{c}").alias(c) for c in LAST_FIELDS]))


def resolve_sla(tasks: DataFrame, policy: DataFrame) -> DataFrame:
    """Each (dag_id, task_id) of ``tasks`` with its effective SLA and its source.

    A task-level policy wins over the pipeline default; several rows at one
    level take the smallest.  The policy side is reduced to one row per key
    before joining.
    """
    task_level = (policy.where(F.col("task_id").isNotNull()).groupBy("dag_id", "task_id")
                  .agg(F.min("sla_seconds").alias("task_sla")))
    dag_level = (policy.where(F.col("task_id").isNull()).groupBy("dag_id")
                 .agg(F.min("sla_seconds").alias("dag_sla")))
    joined = (tasks.join(task_level, ["dag_id", "task_id"], "left")
              .join(dag_level, ["dag_id"], "left"))
    return joined.withColumns({
        "sla_seconds": F.coalesce("task_sla", "dag_sla"),
        "source": F.when(F.col("task_sla").isNotNull(), F.lit("task"))
                   .when(F.col("dag_sla").isNotNull(), F.lit("dag")),
    }).drop("task_sla", "dag_sla")


def sla_status(instances: DataFrame, policy: DataFrame,
               as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Task instances of scheduled runs with an SLA, flagged ``missed``.

    Skipped instances (by their last attempt) are left out.  An unfinished
    instance is judged at ``as_of``; ending exactly at the deadline is on time.
    """
    eligible = instances.where((F.col("run_type") == "scheduled")
                               & ~F.coalesce(F.col("state") == "skipped", F.lit(False)))
    with_sla = resolve_sla(eligible, policy).where(F.col("sla_seconds").isNotNull())
    deadline = plus_seconds("scheduled_ts", "sla_seconds")
    return with_sla.withColumns({
        "deadline_ts": deadline,
        "missed": F.coalesce(F.col("end_ts"), utc_literal(as_of)) > deadline,
    })


def failure_alert_text(dag_id: Column, task_id: Column, execution_date: Column):
    """Subject and body of a failure alert."""
    subject = F.concat(F.lit("Failed for Task: "), task_id)
    body = F.format_string("DAG: %s\nTask: %s\nExecution Date: %s", dag_id, task_id,
                           F.date_format(execution_date, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    return subject, body


def finished() -> Column:
    """True for an attempt with both times and an end not before its start."""
    return (F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
            & (F.col("end_ts") >= F.col("start_ts")))


def duration_s() -> Column:
    return seconds_between("start_ts", "end_ts")
