"""SLA misses reported while the run log arrives, also those of tasks that have not finished.

Each micro-batch joins its attempts with a saved table of open tasks and judges
them at the batch's own time, the latest arrival it holds.  A task that is over
its deadline is reported once; one that may still miss it is saved for the next
batch.  Ticks, rows that carry nothing but a time, let that time pass while no
attempt arrives.

The table of open tasks has two places that batches use in turn, and a batch's
misses have a folder of their own.  A batch that is repeated after a failure
so reads what it read before and replaces what it wrote.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.schema import schema_of
from tablewright.functions.time import plus_seconds, utc_literal
from tablewright.operators.tasklog import DEFAULT_AS_OF, INSTANCE, resolve_sla
from tablewright.session import run_folder
from tablewright.sources.tables import read_table, stream_glob, stream_table
from tablewright.streaming.runner import run_to_end, start

MISS_SCHEMA = schema_of(
    "dag_id STRING, task_id STRING, run_id STRING, scheduled_ts TIMESTAMP, sla_seconds BIGINT, "
    "deadline_ts TIMESTAMP, end_ts TIMESTAMP, state STRING, reason STRING")
OPEN_SCHEMA = schema_of(
    "dag_id STRING, task_id STRING, run_id STRING, try_number INT, attempt_id BIGINT, state STRING, "
    "end_ts TIMESTAMP, scheduled_ts TIMESTAMP, sla_seconds BIGINT, deadline_ts TIMESTAMP")
TICK_SCHEMA = schema_of("logged_at TIMESTAMP")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
LAST = [f.name for f in OPEN_SCHEMA.fields if f.name not in INSTANCE]
# A finished retry is remembered for so long after its deadline, in case a copy of an earlier attempt comes late.
RETRY_MEMORY = timedelta(days=7)


def attempts_with_deadline(runs: DataFrame, policy: DataFrame) -> DataFrame:
    """The attempts of scheduled runs that have an SLA, with their deadline."""
    bound = resolve_sla(runs.where(F.col("run_type") == "scheduled"), policy).where(F.col("sla_seconds").isNotNull())
    return bound.withColumn("deadline_ts", plus_seconds("scheduled_ts", "sla_seconds")).select(*OPEN_SCHEMA.fieldNames())


def judge(tasks: DataFrame, now: datetime) -> DataFrame:
    """The last known attempt of each task with ``reason``, null unless it misses its SLA at ``now``."""
    last = tasks.groupBy(*INSTANCE).agg(F.max(F.struct(*LAST)).alias("last")).select(*INSTANCE, "last.*")
    skipped = F.coalesce(F.col("state") == "skipped", F.lit(False))
    late = F.when(F.col("end_ts") > F.col("deadline_ts"), "finished after deadline").when(
        F.col("end_ts").isNull() & (utc_literal(now) > F.col("deadline_ts")), "unfinished at deadline")
    return last.withColumn("reason", F.when(~skipped, late))


def still_open(judged: DataFrame, now: datetime) -> DataFrame:
    """The tasks to save: those that may still miss their deadline, and finished retries for a while."""
    waiting = F.col("end_ts").isNull() & ~F.coalesce(F.col("state") == "skipped", F.lit(False))
    retried = (F.col("try_number") > 1) & (F.col("deadline_ts") > utc_literal(now - RETRY_MEMORY))
    return judged.where(F.col("reason").isNull() & (waiting | retried)).select(*OPEN_SCHEMA.fieldNames())


def read_misses(spark: SparkSession, out: str) -> DataFrame:
    """All misses reported below ``out``, each with the number of the ``batch`` that found it."""
    return spark.read.schema(StructType([*MISS_SCHEMA.fields, *schema_of("batch BIGINT").fields])).parquet(f"{out}/misses")


def report(spark: SparkSession, tables: str, out: str, arrived: DataFrame, number: int, until: datetime | None = None) -> None:
    """Judge the open tasks and those of micro-batch ``number``; write its new misses and the tasks still open."""
    arrived = arrived.persist()
    latest = arrived.agg(F.max(F.unix_micros("logged_at"))).first()[0]
    if latest is not None:
        now = EPOCH + timedelta(microseconds=latest)
        now = min(now, until) if until else now
        tasks = attempts_with_deadline(arrived, read_table(spark, tables, "sla_policy"))
        if number:
            tasks = tasks.unionByName(spark.read.schema(OPEN_SCHEMA).parquet(f"{out}/open/{(number - 1) % 2}"))
        judged = judge(tasks, now).persist()
        missed = judged.where(F.col("reason").isNotNull()).select(*MISS_SCHEMA.fieldNames())
        oldest = missed.agg(F.min("scheduled_ts")).first()[0]
        if oldest is not None:
            known = read_misses(spark, out).where((F.col("batch") < number) & (F.col("scheduled_ts") >= F.lit(oldest)))
            missed.join(known, INSTANCE, "left_anti").write.mode("overwrite").parquet(f"{out}/misses/batch={number}")
        still_open(judged, now).write.mode("overwrite").parquet(f"{out}/open/{number % 2}")
        judged.unpersist()
    elif number:
        spark.read.schema(OPEN_SCHEMA).parquet(f"{out}/open/{(number - 1) % 2}").write.mode("overwrite").parquet(
            f"{out}/open/{number % 2}")
    arrived.unpersist()


def add_tick(spark: SparkSession, out: str, moment: datetime) -> None:
    """Let the time of the report below ``out`` pass to ``moment``."""
    spark.range(1).select(utc_literal(moment).alias("logged_at")).write.mode("append").parquet(f"{out}/ticks")


def start_sla_misses(spark: SparkSession, input_path: str, tables: str, out: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None, until: datetime | None = None):
    """Write each miss once below ``out``, as soon as it is known; ``read_misses`` reads them.

    A query that keeps running gets a tick every second, so an unfinished task is
    reported by the first batch after its deadline.  One that stops with the
    input takes the ticks that ``add_tick`` leaves; the two kinds cannot share a
    checkpoint.  No task is judged at a time later than ``until``.  The SLA policy
    is read anew for each batch.  Late copies of attempts are never reported twice.
    """
    spark.createDataFrame([], MISS_SCHEMA).write.mode("ignore").parquet(f"{out}/misses/batch=-1")
    if available_now:
        spark.createDataFrame([], TICK_SCHEMA).write.mode("append").parquet(f"{out}/ticks")
        ticks = spark.readStream.schema(TICK_SCHEMA).parquet(f"{out}/ticks")
    else:
        ticks = spark.readStream.format("rate").load().select(F.col("timestamp").alias("logged_at"))
    runs = stream_table(spark, input_path, "task_runs", max_files_per_trigger).unionByName(ticks, allowMissingColumns=True)
    return start(runs, None, checkpoint, available_now=available_now,
                 foreach_batch=lambda batch, number: report(spark, tables, out, batch, number, until))


def sla_misses_stream(spark: SparkSession, source: str, out: str | None = None, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stream the run log into the SLA report, let its time pass to ``as_of``, and return all misses."""
    out = out or run_folder(spark, "sla_misses_stream")
    arguments = (spark, stream_glob(source, "task_runs"), source, out, f"{out}/checkpoint")
    run_to_end(start_sla_misses(*arguments, until=as_of))
    add_tick(spark, out, as_of)
    run_to_end(start_sla_misses(*arguments, until=as_of))
    return read_misses(spark, out).drop("batch")
