"""The running SLA report: open tasks across batches, restarts and repeated batches."""

import tempfile
import time
from datetime import datetime, timedelta, timezone

from tablewright.sources.tables import SCHEMAS
from tablewright.streaming import sla
from tablewright.streaming.runner import run_to_end
from tests.builders import attempt, ts, write_tables

DAY = "2026-01-05"


def stream(spark, arrivals, **options):
    """Run the report anew after each arrival, a list of attempts or a tick; return the misses by arrival."""
    work = tempfile.mkdtemp(prefix="tw-sla-")
    policy = write_tables(spark, {"sla_policy": [("d", None, 10)]})
    found, seen = [], set()
    for i, rows in enumerate(arrivals):
        if isinstance(rows, str):
            sla.add_tick(spark, work, ts(rows))
        else:
            spark.createDataFrame(rows, SCHEMAS["task_runs"]).write.parquet(f"{work}/in/f{i}")
        run_to_end(sla.start_sla_misses(spark, f"{work}/in/*", policy, work, f"{work}/checkpoint", **options))
        now = sorted((r.task_id, r.reason) for r in sla.read_misses(spark, work).collect())
        assert len(now) == len({task for task, _ in now})
        found.append([r for r in now if r not in seen])
        seen |= set(now)
    return found


def test_open_tasks_are_reported_once_after_their_deadline(spark):
    running = {"state": "running", "end": None, "logged": f"{DAY} 00:00:02"}
    late = attempt(1, task="late", end=f"{DAY} 00:00:30", logged=f"{DAY} 00:00:31")
    got = stream(spark, [
        [attempt(2, task="open", **running), attempt(3, task="ok"), attempt(4, task="retried", **running),
         attempt(5, task="skipped", **{**running, "state": "skipped"}), attempt(6, task="manual", run_type="manual", **running)],
        [attempt(7, task="retried", try_number=2, end=f"{DAY} 00:00:09", logged=f"{DAY} 00:00:10")],
        f"{DAY} 00:00:10",  # the deadline itself is on time
        f"{DAY} 00:00:11",
        [late, attempt(4, task="retried", **running)],
        "2026-02-05 00:00:00",
        [late, attempt(2, task="open", **running)],
    ])
    assert got == [[], [], [], [("open", "unfinished at deadline")], [("late", "finished after deadline")], [], []]


def test_a_repeated_batch_changes_nothing(spark):
    work = tempfile.mkdtemp(prefix="tw-sla-")
    policy = write_tables(spark, {"sla_policy": [("d", None, 10)]})
    spark.createDataFrame([], sla.MISS_SCHEMA).write.parquet(f"{work}/misses/batch=-1")
    batches = [[attempt(1, task="a", end=None, logged=f"{DAY} 00:00:02"), attempt(2, task="b", end=f"{DAY} 01:00:00")],
               [attempt(3, task="c", logged=f"{DAY} 00:01:00")]]
    for number, rows in enumerate(batches):
        for _ in range(2):
            sla.report(spark, policy, work, spark.createDataFrame(rows, SCHEMAS["task_runs"]), number)
            got = sorted((r.task_id, r.batch) for r in sla.read_misses(spark, work).collect())
            assert got == [("b", 0)] if not number else [("a", 1), ("b", 0)]


def test_a_running_query_reports_a_task_without_new_arrivals(spark):
    work = tempfile.mkdtemp(prefix="tw-sla-")
    policy = write_tables(spark, {"sla_policy": [("d", None, 10)]})
    now = datetime.now(timezone.utc)
    row = list(attempt(1, task="open", state="running", end=None))
    row[SCHEMAS["task_runs"].fieldNames().index("scheduled_ts")] = now
    row[SCHEMAS["task_runs"].fieldNames().index("logged_at")] = now
    spark.createDataFrame([tuple(row)], SCHEMAS["task_runs"]).write.parquet(f"{work}/in/f")
    query = sla.start_sla_misses(spark, f"{work}/in/*", policy, work, f"{work}/checkpoint", available_now=False)
    try:
        end = time.monotonic() + 90
        while sla.read_misses(spark, work).isEmpty() and time.monotonic() < end:
            time.sleep(1)
    finally:
        query.stop()
    assert [r.reason for r in sla.read_misses(spark, work).collect()] == ["unfinished at deadline"]
    assert datetime.now(timezone.utc) - now > timedelta(seconds=10)
