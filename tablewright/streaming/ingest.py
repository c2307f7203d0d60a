"""Checkpointed ingest streams: cleaned purchase files and the validated run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.missing import complete_rows
from tablewright.session import run_folder
from tablewright.sources.tables import SCHEMAS, stream_glob, stream_table
from tablewright.streaming.runner import run_to_end, start

TASK_STATES = ("success", "failed", "up_for_retry", "skipped", "upstream_failed", "running")


def start_purchase_ingest(spark: SparkSession, input_path: str, sink: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    """Clean each arriving purchase file and append its complete rows to ``sink``."""
    stream = stream_table(spark, input_path, "purchase_feed", max_files_per_trigger)
    return start(complete_rows(stream), sink, checkpoint, available_now=available_now)


def purchase_file_ingest_stream(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Ingest the purchase feed's files as a stream; return the sink's rows."""
    out = out or run_folder(spark, "purchase_ingest")
    run_to_end(start_purchase_ingest(spark, stream_glob(source, "purchase_feed"), f"{out}/sink",
                                     f"{out}/checkpoint"))
    return spark.read.schema(SCHEMAS["purchase_feed"]).parquet(f"{out}/sink")


def valid_attempt() -> Column:
    """A run-log row is valid with a known state, a positive try number and an
    end not before its start."""
    ordered = (F.col("start_ts").isNull() | F.col("end_ts").isNull()
               | (F.col("end_ts") >= F.col("start_ts")))
    return (F.coalesce(F.col("state").isin(*TASK_STATES), F.lit(False))
            & F.coalesce(F.col("try_number") >= 1, F.lit(False)) & ordered)


def start_run_log_ingest(spark: SparkSession, input_path: str, attempts: str, quarantine: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Two checkpointed streams over the shipped run log.

    Valid rows, with re-shipped copies dropped by ``attempt_id`` (the ids
    seen are kept in the state store), append to ``attempts``; invalid rows
    append to ``quarantine``.  Returns both queries.
    """
    stream = stream_table(spark, input_path, "task_runs", max_files_per_trigger)
    good = stream.where(valid_attempt()).dropDuplicates(["attempt_id"])
    bad = stream.where(~valid_attempt())
    return (start(good, attempts, f"{checkpoint}/attempts", available_now=available_now),
            start(bad, quarantine, f"{checkpoint}/quarantine", available_now=available_now))


def run_log_ingest(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Load the run log into a clean attempts table; return the table's rows."""
    out = out or run_folder(spark, "run_log_ingest")
    for q in start_run_log_ingest(spark, stream_glob(source, "task_runs"), f"{out}/attempts",
                                  f"{out}/quarantine", f"{out}/checkpoint"):
        run_to_end(q)
    return spark.read.schema(SCHEMAS["task_runs"]).parquet(f"{out}/attempts")
