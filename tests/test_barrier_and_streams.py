"""The all-inputs barrier in batch and streaming form, and stream restarts."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tablewright.operators import barrier as replay
from tablewright.operators.barrier import barrier_rounds
from tablewright.plans import feeds, runlog
from tablewright.sources.tables import SCHEMAS, table_path
from tablewright.streaming import barrier, counts, ingest, sla
from tablewright.streaming.runner import run_to_end
from tests.builders import customer, event, purchase, write_tables


def _rounds(spark, sequence, needs=("A", "B")):
    events = [event(i + 1, d, at=f"2026-01-05 00:{i // 60:02d}:{i % 60:02d}") for i, d in enumerate(sequence)]
    subs = [("c", d) for d in needs] + [("solo", "A")]
    folder = write_tables(spark, {"dataset_events": events, "subscriptions": subs})
    out = barrier_rounds(spark.read.parquet(table_path(folder, "dataset_events")),
                         spark.read.parquet(table_path(folder, "subscriptions")))
    rounds = sorted((r["consumer"], r["round"], r["opened_event_id"], r["fired_event_id"])
                    for r in out["rounds"].collect())
    pending = {r["consumer"]: r["updated"] for r in out["pending"].collect()}
    return [x for x in rounds if x[0] == "c"], pending, folder


def test_barrier_cases(spark):
    assert _rounds(spark, "A")[0] == []
    assert _rounds(spark, "AAB")[0] == [("c", 1, 1, 3)]
    assert _rounds(spark, "ABA")[0] == [("c", 1, 1, 2)]
    got, pending, _ = _rounds(spark, "ABBAB")
    assert got == [("c", 1, 1, 2), ("c", 2, 3, 4)]
    assert pending == {"c": 1, "solo": 0}


@pytest.mark.parametrize("events_in_block", [1, 3, 7])
def test_blocks_are_chained_like_one_replay(spark, monkeypatch, events_in_block):
    monkeypatch.setattr(replay, "BLOCK_EVENTS", events_in_block)
    rng = random.Random(events_in_block)
    for needs in ("AB", "ABCDE"):
        sequence = "".join(rng.choice("ABCDEX" if rng.random() < 0.5 else "AB") for _ in range(240))
        events = [(i + 1, d) for i, d in enumerate(sequence) if d in needs]
        fired, left, _ = replay.replay(events, len(needs), set(), None)
        got, pending, _ = _rounds(spark, sequence, needs)
        assert got == [("c", i + 1, *ids) for i, ids in enumerate(fired)] and len(got) > 3
        assert pending == {"c": len(left), "solo": 0}


def test_stream_barrier_survives_a_restart(spark):
    work = tempfile.mkdtemp(prefix="tw-barrier-")
    subs = write_tables(spark, {"subscriptions": [("c", "A"), ("c", "B")]})
    arrivals = f"{work}/arrivals"
    for i, (eid, ds) in enumerate([(1, "A"), (2, "A"), (3, "B"), (4, "B"), (5, "A")]):
        spark.createDataFrame([event(eid, ds)], SCHEMAS["dataset_events"]).write.parquet(
            f"{arrivals}/part{i}")
        if i in (1, 4):
            run_to_end(barrier.start_all_inputs_ready(spark, f"{arrivals}/*", subs,
                                                      f"{work}/sink", f"{work}/ck"))
    got = sorted((r["round"], r["fired_event_id"], r["opened_event_id"])
                 for r in spark.read.parquet(f"{work}/sink").collect())
    assert got == [(1, 3, 1), (2, 5, 4)]


def test_join_refresh_adds_only_new_rows_and_resumes(spark):
    work = tempfile.mkdtemp(prefix="tw-refresh-")
    names = {"c": barrier.CUSTOMERS_DATASET, "p": barrier.PURCHASES_DATASET}
    tables = write_tables(spark, {
        "subscriptions": [(barrier.JOIN_CONSUMER, d) for d in names.values()],
        "customer_feed": [customer(1, batch=1), customer(1, batch=2), customer(1, batch=3)],
        "purchase_feed": [purchase(b, 1, batch=b) for b in (1, 2, 3)]})
    told = [[("c", 1)], [("p", 1), ("p", 2), ("c", 1)], [("c", 3), ("p", 2)], [("p", 3), ("c", 3)]]
    number = 0
    for i, arrivals in enumerate(told):
        rows = [event(number + k + 1, names[d], v) for k, (d, v) in enumerate(arrivals)]
        number += len(rows)
        spark.createDataFrame(rows, SCHEMAS["dataset_events"]).write.parquet(f"{work}/in/f{i}")
        run_to_end(barrier.start_join_refresh(spark, f"{work}/in/*", tables, f"{work}/out", f"{work}/checkpoint"))
    got = barrier.read_rounds(spark, f"{work}/out").groupBy("round", "customers_version", "purchases_version").count()
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1, 1), (2, 1, 2, 2), (3, 3, 2, 6), (4, 3, 3, 9)]
    assert spark.read.parquet(f"{work}/out/rows").count() == 9  # each joined row is stored once


def test_ingest_resumes_without_loss_or_repeats(spark):
    work = tempfile.mkdtemp(prefix="tw-ingest-")
    files = [[purchase(1, 1), purchase(2, 1, price=None)], [purchase(3, 2), purchase(3, 2)],
             [purchase(4, 3, product="NA")]]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMAS["purchase_feed"]).write.parquet(f"{work}/in/f{i}")
        run_to_end(ingest.start_purchase_ingest(spark, f"{work}/in/*", f"{work}/sink",
                                                f"{work}/ck"))
    ids = sorted(r["id"] for r in spark.read.parquet(f"{work}/sink").collect())
    assert ids == [1, 3, 3]


def test_country_counts_stream_equals_batch(spark):
    work = tempfile.mkdtemp(prefix="tw-counts-")
    batches = [[customer(1, country="Peru"), customer(2, country="Chad")],
               [customer(3, country="Peru"), customer(4, country="Peru", email="")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["customer_feed"]).write.parquet(f"{work}/in/f{i}")
        run_to_end(counts.start_country_counts(spark, f"{work}/in/*", f"{work}/table", f"{work}/ck"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/table").collect())
    folder = write_tables(spark, {"customer_feed": batches[0] + batches[1]})
    want = sorted(tuple(r) for r in feeds.country_counts(feeds.clean_customer_rows(spark, folder)).collect())
    assert got == want == [("Chad", 1), ("Peru", 2)]


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_stream_sla_misses_equal_the_batch_report(spark, request, name):
    source = request.getfixturevalue(name)
    keys = ["dag_id", "task_id", "run_id"]
    got = sorted(tuple(r) for r in sla.sla_misses_stream(spark, source).select(*keys).collect())
    assert got == sorted(tuple(r) for r in runlog.sla_misses(spark, source).select(*keys).collect())


def test_many_small_consumers_are_replayed_by_several_tasks(spark):
    folder = write_tables(spark, {"dataset_events": [event(1, "A")], "subscriptions": [(f"c{i}", "A") for i in range(40)]})
    events, subscriptions = (spark.read.parquet(table_path(folder, t)) for t in ("dataset_events", "subscriptions"))
    rounds = barrier_rounds(events, subscriptions)["rounds"]
    assert rounds.select("consumer", F.spark_partition_id().alias("task")).select("task").distinct().count() > 1


def test_states_of_a_stream_are_worked_out_by_several_tasks(spark, tmp_path):
    folder = write_tables(spark, {"dataset_events": [event(1, "A")], "subscriptions": [(f"c{i}", "A") for i in range(40)]})
    events, subscriptions = (spark.read.parquet(table_path(folder, t)) for t in ("dataset_events", "subscriptions"))
    barrier.advance(events, subscriptions, f"{tmp_path}/state", f"{tmp_path}/sink", 0)
    assert len(list((tmp_path / "state" / "0").glob("*.parquet"))) > 1


def test_many_small_blocks_are_replayed_without_a_call_for_each(spark, monkeypatch):
    monkeypatch.setattr(replay, "BLOCK_EVENTS", 2)
    events = [event(i + 1, "AB"[i % 2]) for i in range(12)]
    folder = write_tables(spark, {"dataset_events": events, "subscriptions": [(f"c{i}", d) for i in range(200) for d in "AB"]})
    rounds = barrier_rounds(*[spark.read.parquet(table_path(folder, t)) for t in ("dataset_events", "subscriptions")])["rounds"]
    assert sorted(map(tuple, rounds.collect())) == sorted((f"c{i}", r, 2 * r - 1, 2 * r) for i in range(200) for r in range(1, 7))
    assert "FlatMap" not in rounds._jdf.queryExecution().toString()  # a function called for each group
