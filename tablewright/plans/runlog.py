"""Reports over the task-run log and SLA policy: final states, SLA misses,
failure alerts, retries, run spans, durations, arrival lag and worker load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.time import seconds_between, utc_literal
from tablewright.operators import tasklog, workers
from tablewright.session import run_folder
from tablewright.sources.tables import read_table


def attempts(spark: SparkSession, source: str) -> DataFrame:
    return tasklog.distinct_attempts(read_table(spark, source, "task_runs"))


def instances(spark: SparkSession, source: str) -> DataFrame:
    return tasklog.last_attempts(attempts(spark, source))


def final_attempts(spark: SparkSession, source: str) -> DataFrame:
    """Each task instance's last attempt.  Copies cannot change it, so the log is grouped as it is."""
    return tasklog.last_attempts(read_table(spark, source, "task_runs")).drop("attempts")


def task_final_state(spark: SparkSession, source: str) -> DataFrame:
    """One row per task instance with its attempt count and last attempt."""
    return instances(spark, source).select(
        "dag_id", "task_id", "run_id", "run_type", "scheduled_ts", "attempts", "try_number",
        "state", "worker", "start_ts", "end_ts")


def sla_policy_resolve(spark: SparkSession, source: str) -> DataFrame:
    """Every task seen in the log with its effective SLA and where it came from."""
    tasks = read_table(spark, source, "task_runs").select("dag_id", "task_id").distinct()
    return tasklog.resolve_sla(tasks, read_table(spark, source, "sla_policy")).select(
        "dag_id", "task_id", "sla_seconds", "source")


def sla_misses(spark: SparkSession, source: str,
               as_of: datetime = tasklog.DEFAULT_AS_OF) -> DataFrame:
    """Task instances of scheduled runs not finished by run start plus SLA."""
    status = tasklog.sla_status(final_attempts(spark, source), read_table(spark, source, "sla_policy"),
                                as_of)
    return status.where("missed").select("dag_id", "task_id", "run_id", "scheduled_ts",
                                         "sla_seconds", "deadline_ts", "end_ts", "state")


def sla_miss_report(spark: SparkSession, source: str,
                    as_of: datetime = tasklog.DEFAULT_AS_OF) -> DataFrame:
    """One readable line per SLA miss, with expected and actual duration."""
    status = tasklog.sla_status(final_attempts(spark, source), read_table(spark, source, "sla_policy"),
                                as_of)
    actual = seconds_between("start_ts", "end_ts")
    return status.where("missed").select(
        "dag_id", "task_id", "run_id", F.col("scheduled_ts").alias("execution_date"),
        F.col("sla_seconds").alias("expected_duration_s"),
        actual.alias("actual_duration_s"),
        F.format_string(
            "SLA missed: DAG %s, Task %s, Run %s, Execution Date %s, expected %s s, actual %s",
            "dag_id", "task_id", "run_id",
            F.date_format("scheduled_ts", "yyyy-MM-dd HH:mm:ss"), F.col("sla_seconds"),
            F.coalesce(F.format_string("%.3f s", actual), F.lit("unknown"))).alias("message"))


def sla_miss_causes(spark: SparkSession, source: str,
                    as_of: datetime = tasklog.DEFAULT_AS_OF) -> DataFrame:
    """For every SLA miss, the task of its run that ran longest before the late task finished."""
    log = attempts(spark, source)
    now = utc_literal(as_of)
    status = tasklog.sla_status(tasklog.last_attempts(log), read_table(spark, source, "sla_policy"), as_of)
    misses = status.where("missed").select("dag_id", "task_id", "run_id", "scheduled_ts",
                                           F.coalesce("end_ts", now).alias("finish_ts"))
    ran = log.select("dag_id", "run_id", F.col("task_id").alias("other"), "start_ts",
                     F.coalesce("end_ts", now).alias("stop_ts"))
    inside = (F.unix_micros(F.least("stop_ts", "finish_ts"))
              - F.unix_micros(F.greatest("start_ts", "scheduled_ts")))
    spent = F.when(F.col("start_ts").isNotNull(), F.greatest(inside, F.lit(0))).otherwise(F.lit(0))
    times = (misses.join(ran, ["dag_id", "run_id"]).groupBy(*tasklog.INSTANCE, "other")
             .agg((-F.sum(spent)).alias("minus_us")))
    cause = times.groupBy(*tasklog.INSTANCE).agg(F.min(F.struct("minus_us", "other")).alias("top"))
    found = F.col("top.minus_us") < 0
    return cause.select(*tasklog.INSTANCE, F.when(found, F.col("top.other")).alias("cause_task_id"),
                        F.when(found, -F.col("top.minus_us") / F.lit(1e6)).alias("cause_s"))


def worker_queue_backlog(spark: SparkSession, source: str,
                         as_of: datetime = tasklog.DEFAULT_AS_OF) -> DataFrame:
    """Attempts that were queued but not started, per queue and minute."""
    entries = tasklog.distinct_attempts(read_table(spark, source, "queue_entries"))
    starts = attempts(spark, source).select("attempt_id", "start_ts")
    until = F.least("start_ts", "withdrawn_ts", utc_literal(as_of))  # ignores nulls
    waits = entries.join(starts, "attempt_id", "left").select("queue", "queued_ts", until.alias("until_ts"))
    return workers.waiting_by_minute(waits.where("until_ts > queued_ts"))


def failure_alert_rows(instances_df: DataFrame) -> DataFrame:
    failed = instances_df.where(F.col("state") == "failed")
    subject, body = tasklog.failure_alert_text(F.col("dag_id"), F.col("task_id"),
                                               F.col("scheduled_ts"))
    return failed.select("dag_id", "task_id", "run_id",
                         F.col("scheduled_ts").alias("execution_date"), "try_number",
                         subject.alias("subject"), body.alias("body"))


def failure_alerts(spark: SparkSession, source: str, outbox: str | None = None) -> DataFrame:
    """Compose an alert for every task instance that failed after its retries.

    Alerts are written to an outbox table (nothing is sent) and returned as
    read back from it.
    """
    outbox = outbox or run_folder(spark, "failure_alerts")
    alerts = failure_alert_rows(final_attempts(spark, source))
    alerts.write.mode("append").parquet(outbox)
    return spark.read.schema(alerts.schema).parquet(outbox)


def task_state_counts(spark: SparkSession, source: str) -> DataFrame:
    """Task instances per pipeline and final state (null state is its own group)."""
    return final_attempts(spark, source).groupBy("dag_id", "state").agg(
        F.count(F.lit(1)).alias("instances"))


def retry_recoveries(spark: SparkSession, source: str) -> DataFrame:
    """Per pipeline: instances retried, then recovered or failed for good."""
    retried = instances(spark, source).where(F.col("attempts") >= 2)
    return retried.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("retried"),
        F.count_if(F.col("state") == "success").alias("recovered"),
        F.count_if(F.col("state") == "failed").alias("failed_final"))


def sla_miss_rate_by_dag(spark: SparkSession, source: str,
                         as_of: datetime = tasklog.DEFAULT_AS_OF) -> DataFrame:
    """Share of SLA-bound scheduled task instances that missed, per pipeline."""
    status = tasklog.sla_status(final_attempts(spark, source), read_table(spark, source, "sla_policy"),
                                as_of)
    return status.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("eligible"), F.count_if("missed").alias("misses")
    ).withColumn("miss_rate", F.col("misses") / F.col("eligible"))


def dag_run_spans(spark: SparkSession, source: str) -> DataFrame:
    """First start, last end and delays of every pipeline run."""
    spans = read_table(spark, source, "task_runs").groupBy("dag_id", "run_id").agg(
        F.max("run_type").alias("run_type"), F.max("scheduled_ts").alias("scheduled_ts"),
        F.count_distinct("task_id").alias("tasks"),
        F.min("start_ts").alias("first_start_ts"), F.max("end_ts").alias("last_end_ts"))
    return spans.withColumns({
        "start_delay_s": seconds_between("scheduled_ts", "first_start_ts"),
        "span_s": seconds_between("first_start_ts", "last_end_ts")})


def task_duration_quantiles(spark: SparkSession, source: str,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of successful attempt durations.

    ``percentile_approx`` keeps a bounded sketch per task, merged map-side.
    """
    ok = attempts(spark, source).where(
        (F.col("state") == "success") & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    d = seconds_between("start_ts", "end_ts")
    q = F.percentile_approx(d, [0.5, 0.95], accuracy)
    return ok.groupBy("dag_id", "task_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "dag_id", "task_id", "n", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"))


def log_arrival_lag(spark: SparkSession, source: str, late_after_s: float = 3600.0) -> DataFrame:
    """How late log rows arrive after the event they record, per pipeline."""
    lag = seconds_between(F.coalesce("end_ts", "start_ts", "scheduled_ts"), F.col("logged_at"))
    return attempts(spark, source).withColumn("lag", lag).groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("lag") > late_after_s).alias("late"),
        F.max("lag").alias("max_lag_s"))


def worker_load(spark: SparkSession, source: str) -> DataFrame:
    """Attempts and busy time per worker and queue."""
    return workers.worker_load(attempts(spark, source))


def worker_peak_concurrency(spark: SparkSession, source: str) -> DataFrame:
    """Per worker, the most attempts running at once and when that first happened."""
    return workers.peak_concurrency(attempts(spark, source))


def worker_busy_by_hour(spark: SparkSession, source: str) -> DataFrame:
    """Busy seconds per worker for every clock hour it worked in."""
    return workers.busy_by_hour(attempts(spark, source))


# DuckDB cross-checks.  ``_LAST`` is each task instance's last attempt.
_ATT = "(SELECT DISTINCT * FROM task_runs)"
_LAST = (
    "(SELECT *, count(*) OVER (PARTITION BY dag_id, task_id, run_id) AS attempts FROM "
    f"{_ATT} QUALIFY row_number() OVER (PARTITION BY dag_id, task_id, run_id "
    "ORDER BY try_number DESC, attempt_id DESC) = 1)")
_SLA = (
    "(SELECT t.dag_id, t.task_id, coalesce(pt.s, pd.s) AS sla_seconds, "
    "CASE WHEN pt.s IS NOT NULL THEN 'task' WHEN pd.s IS NOT NULL THEN 'dag' END AS source "
    "FROM (SELECT DISTINCT dag_id, task_id FROM task_runs) t "
    "LEFT JOIN (SELECT dag_id, task_id, min(sla_seconds) AS s FROM sla_policy "
    "WHERE task_id IS NOT NULL GROUP BY 1, 2) pt ON pt.dag_id = t.dag_id AND pt.task_id = t.task_id "
    "LEFT JOIN (SELECT dag_id, min(sla_seconds) AS s FROM sla_policy WHERE task_id IS NULL "
    "GROUP BY 1) pd ON pd.dag_id = t.dag_id)")
_STATUS = (
    "(SELECT l.*, s.sla_seconds, l.scheduled_ts + to_seconds(s.sla_seconds) AS deadline_ts, "
    "coalesce(l.end_ts, TIMESTAMPTZ '2026-05-05 00:00:00+00') > "
    "l.scheduled_ts + to_seconds(s.sla_seconds) AS missed "
    f"FROM {_LAST} l JOIN {_SLA} s ON s.dag_id = l.dag_id AND s.task_id = l.task_id "
    "WHERE l.run_type = 'scheduled' AND coalesce(l.state, '') <> 'skipped' "
    "AND s.sla_seconds IS NOT NULL)")

TASK_FINAL_STATE_SQL = (
    "SELECT dag_id, task_id, run_id, run_type, scheduled_ts, attempts, try_number, state, worker, "
    f"start_ts, end_ts FROM {_LAST}")
SLA_POLICY_RESOLVE_SQL = f"SELECT * FROM {_SLA}"
SLA_MISSES_SQL = (
    "SELECT dag_id, task_id, run_id, scheduled_ts, sla_seconds, deadline_ts, end_ts, state "
    f"FROM {_STATUS} WHERE missed")
FAILURE_ALERTS_KEYS_SQL = (
    "SELECT dag_id, task_id, run_id, scheduled_ts AS execution_date, try_number, "
    f"'Failed for Task: ' || task_id AS subject FROM {_LAST} WHERE state = 'failed'")
TASK_STATE_COUNTS_SQL = f"SELECT dag_id, state, count(*) AS instances FROM {_LAST} GROUP BY 1, 2"
RETRY_RECOVERIES_SQL = (
    "SELECT dag_id, count(*) AS retried, count(*) FILTER (WHERE state = 'success') AS recovered, "
    f"count(*) FILTER (WHERE state = 'failed') AS failed_final FROM {_LAST} WHERE attempts >= 2 "
    "GROUP BY dag_id")
SLA_MISS_RATE_BY_DAG_SQL = (
    "SELECT dag_id, count(*) AS eligible, count(*) FILTER (WHERE missed) AS misses, "
    f"count(*) FILTER (WHERE missed) / count(*) AS miss_rate FROM {_STATUS} GROUP BY dag_id")
DAG_RUN_SPANS_SQL = (
    "SELECT dag_id, run_id, max(run_type) AS run_type, max(scheduled_ts) AS scheduled_ts, "
    "count(DISTINCT task_id) AS tasks, min(start_ts) AS first_start_ts, max(end_ts) AS last_end_ts, "
    "(epoch_us(min(start_ts)) - epoch_us(max(scheduled_ts))) / 1e6 AS start_delay_s, "
    "(epoch_us(max(end_ts)) - epoch_us(min(start_ts))) / 1e6 AS span_s "
    f"FROM {_ATT} GROUP BY dag_id, run_id")
LOG_ARRIVAL_LAG_SQL = (
    "SELECT dag_id, count(*) AS attempts, count(*) FILTER (WHERE lag > 3600) AS late, "
    "max(lag) AS max_lag_s FROM (SELECT dag_id, (epoch_us(logged_at) - "
    f"epoch_us(coalesce(end_ts, start_ts, scheduled_ts))) / 1e6 AS lag FROM {_ATT}) GROUP BY dag_id")
_FIN = "(start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts >= start_ts)"
WORKER_LOAD_SQL = (
    f"SELECT worker, queue, count(*) AS attempts, count(*) FILTER (WHERE {_FIN}) AS finished, "
    f"coalesce(sum(CASE WHEN {_FIN} THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 END), 0) "
    "AS busy_s, min(start_ts) AS first_start_ts, max(end_ts) AS last_end_ts "
    f"FROM {_ATT} WHERE worker IS NOT NULL GROUP BY worker, queue")
WORKER_PEAK_CONCURRENCY_SQL = (
    "WITH fin AS (SELECT * FROM " + _ATT + f" WHERE worker IS NOT NULL AND {_FIN}), "
    "ch AS (SELECT worker, start_ts AS ts, 1 AS d FROM fin UNION ALL "
    "SELECT worker, end_ts AS ts, -1 AS d FROM fin), "
    "net AS (SELECT worker, ts, sum(d) AS d FROM ch GROUP BY 1, 2), "
    "occ AS (SELECT worker, ts, sum(d) OVER (PARTITION BY worker ORDER BY ts "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS o FROM net), "
    "pk AS (SELECT worker, greatest(max(o), 0) AS peak FROM occ GROUP BY worker) "
    "SELECT pk.worker, CAST(pk.peak AS BIGINT) AS peak, "
    "(SELECT min(ts) FROM occ WHERE occ.worker = pk.worker AND occ.o = pk.peak AND pk.peak > 0) "
    "AS peak_at FROM pk")
WORKER_BUSY_BY_HOUR_SQL = (
    "WITH fin AS (SELECT worker, epoch_us(start_ts) AS s, epoch_us(end_ts) AS e FROM " + _ATT +
    f" WHERE worker IS NOT NULL AND {_FIN} AND end_ts > start_ts), "
    "hrs AS (SELECT worker, s, e, unnest(range(CAST(floor(s / 3600000000) AS BIGINT), "
    "CAST(floor((e - 1) / 3600000000) AS BIGINT) + 1)) AS h FROM fin) "
    "SELECT worker, make_timestamp(h * 3600000000) AS hour_start, "
    "sum(least(e, (h + 1) * 3600000000) - greatest(s, h * 3600000000)) / 1e6 AS busy_s "
    "FROM hrs GROUP BY worker, h HAVING busy_s > 0")
RUN_LOG_INGEST_SQL = (
    "SELECT DISTINCT * FROM task_runs WHERE state IN ('success', 'failed', 'up_for_retry', "
    "'skipped', 'upstream_failed', 'running') AND try_number >= 1 "
    "AND (start_ts IS NULL OR end_ts IS NULL OR end_ts >= start_ts)")
_OWN_END = "coalesce(end_ts, TIMESTAMPTZ '2026-05-05 00:00:00+00')"
SLA_MISS_CAUSES_SQL = (
    f"WITH m AS (SELECT *, {_OWN_END} AS fin FROM {_STATUS} WHERE missed), a AS (SELECT *, {_OWN_END} AS fin FROM {_ATT}), "
    "t AS (SELECT m.dag_id, m.task_id, m.run_id, a.task_id AS other, sum(CASE WHEN a.start_ts IS NULL THEN 0 ELSE "
    "greatest(0, epoch_us(least(a.fin, m.fin)) - epoch_us(greatest(a.start_ts, m.scheduled_ts))) END) AS us "
    "FROM m JOIN a ON a.dag_id = m.dag_id AND a.run_id = m.run_id GROUP BY 1, 2, 3, 4) "
    "SELECT dag_id, task_id, run_id, CASE WHEN us > 0 THEN other END AS cause_task_id, "
    "CASE WHEN us > 0 THEN us / 1e6 END AS cause_s FROM t QUALIFY row_number() OVER "
    "(PARTITION BY dag_id, task_id, run_id ORDER BY us DESC, other) = 1")
WORKER_QUEUE_BACKLOG_SQL = (
    "WITH w AS (SELECT q.queue, q.queued_ts AS s, least(a.start_ts, q.withdrawn_ts, TIMESTAMPTZ '2026-05-05 00:00:00+00') AS e "
    f"FROM (SELECT DISTINCT * FROM queue_entries) q LEFT JOIN {_ATT} a ON a.attempt_id = q.attempt_id), "
    "v AS (SELECT queue, epoch_us(s) AS s, epoch_us(e) AS e FROM w WHERE e > s), "
    "k AS (SELECT DISTINCT queue, unnest(range(s // 60000000, (e - 1) // 60000000 + 1)) AS k FROM v), "
    "x AS (SELECT queue, k, k * 60000000 AS t FROM k UNION SELECT queue, s // 60000000, s FROM v), "
    "n AS (SELECT x.queue, x.k, x.t, count(v.s) AS n FROM x LEFT JOIN v ON v.queue = x.queue AND v.s <= x.t "
    "AND v.e > x.t GROUP BY 1, 2, 3) SELECT queue, make_timestamp(k * 60000000) AS minute_start, "
    "max(n) FILTER (WHERE t = k * 60000000) AS waiting, max(n) AS peak FROM n GROUP BY queue, k")
