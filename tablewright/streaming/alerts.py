"""Failure alerts from the arriving run log, once per failed attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.tasklog import failure_alert_text
from tablewright.session import run_folder
from tablewright.sources.tables import stream_glob, stream_table
from tablewright.streaming.runner import run_to_end, start

ALERT_COLUMNS = ["attempt_id", "dag_id", "task_id", "run_id", "execution_date", "try_number",
                 "subject", "body"]


def alert_rows(runs: DataFrame) -> DataFrame:
    """One alert per distinct failed attempt.

    Only failed attempts reach the de-duplication state, so the state store
    holds one key per failure, not per attempt.
    """
    failed = runs.where(F.col("state") == "failed").dropDuplicates(["attempt_id"])
    subject, body = failure_alert_text(F.col("dag_id"), F.col("task_id"), F.col("scheduled_ts"))
    return failed.select("attempt_id", "dag_id", "task_id", "run_id",
                         F.col("scheduled_ts").alias("execution_date"), "try_number",
                         subject.alias("subject"), body.alias("body"))


def start_failure_alerts(spark: SparkSession, input_path: str, outbox: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append an alert to ``outbox`` for every failed attempt as it arrives."""
    stream = stream_table(spark, input_path, "task_runs", max_files_per_trigger)
    return start(alert_rows(stream), outbox, checkpoint, available_now=available_now)


def failure_alerts_stream(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Stream the run log into the alert outbox; return the outbox rows."""
    out = out or run_folder(spark, "failure_alerts_stream")
    run_to_end(start_failure_alerts(spark, stream_glob(source, "task_runs"), f"{out}/outbox",
                                    f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/outbox").select(*ALERT_COLUMNS)
