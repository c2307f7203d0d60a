"""The current-row table, erasure from versions, products bought together, and the SLA forecast."""

import itertools
import os
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tablewright.plans import baskets, cars, erasure, forecast
from tablewright.sources import current, versioned
from tablewright.sources.tables import SCHEMAS
from tests.builders import attempt, customer, purchase, write_tables
from tests.helpers import assert_same_rows


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_merging_in_portions_at_the_same_time_or_again_changes_nothing(spark, odd, tmp_path):
    whole = rows_of(cars.car_listing_upsert(spark, odd, str(tmp_path / "whole")))
    assert rows_of(cars.car_listing_upsert(spark, odd, str(tmp_path / "whole"))) == whole
    listings, order = cars.clean_listings(spark, odd), ["listed_at", *cars.CAR_FIELDS[1:]]
    portions = [listings.where(F.pmod(F.xxhash64("listed_at"), F.lit(3)) == i) for i in range(3)]
    table = str(tmp_path / "portions")
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda p: current.merge_rows(p, table, "registration", order), portions[:2]))
    current.merge_rows(portions[2], table, "registration", order)
    assert len(current.current_parts(spark, table)) == 1
    assert rows_of(current.read_current(spark, table, listings, "registration", order)) == whole


def test_tables_left_by_two_merges_are_read_together(spark, tmp_path):
    order, root = ["at", "v"], str(tmp_path)
    for part, rows in {"a": [("k", 1, "old"), ("l", 1, "x")], "b": [("k", 2, "new")]}.items():
        spark.createDataFrame(rows, "k string, at int, v string").write.parquet(f"{root}/{part}")
        current.record_merge(spark, root, [(part, [])])
    like = spark.createDataFrame([], "k string, at int, v string")
    assert rows_of(current.read_current(spark, root, like, "k", order)) == rows_of(
        spark.createDataFrame([("k", 2, "new"), ("l", 1, "x")], like.schema))


def test_no_file_keeps_an_erased_person(spark, tmp_path):
    folder = write_tables(spark, {
        "customer_feed": [customer(7, batch=1), customer(8, batch=2), customer(8, batch=2)],
        "purchase_feed": [purchase(1, 7, batch=1), purchase(2, None, batch=2), purchase(3, 8, batch=3)]})
    out = str(tmp_path / "out")
    report = erasure.erase_customers(spark, folder, (7,), out)
    assert sorted(map(tuple, report.collect())) == [
        ("customer_feed", 1, 1, 0), ("customer_feed", 2, 1, 2),
        ("purchase_feed", 1, 1, 0), ("purchase_feed", 2, 1, 1), ("purchase_feed", 3, 1, 2)]
    files = [os.path.join(d, f) for d, _, names in os.walk(out) for f in names if f.endswith(".parquet")]
    for file in files:
        person = erasure.PERSON_COLUMNS["customer_feed" if "customer_feed" in file else "purchase_feed"]
        assert 7 not in pq.ParquetFile(file).read([person])[person].to_pylist()
    root = f"{out}/customer_feed"
    assert erasure.erase_rows(spark, root, SCHEMAS["customer_feed"], F.col("id").isin(7), str(tmp_path / "again")) == {}
    assert versioned.read_version(spark, root, SCHEMAS["customer_feed"], 2).count() == 2


def test_partners_do_not_depend_on_who_counts_as_a_large_buyer(spark):
    baskets_of = {b: [f"p{i:02}" for i in range(30) if (i * i + 3 * b) % 7 < 1 + b % 5] for b in range(25)}
    bought = [(b, p) for b, products in baskets_of.items() for p in products]
    common = Counter(pair for products in baskets_of.values() for pair in itertools.permutations(products, 2))
    want = []
    for product in sorted({p for _, p in bought}):
        best = sorted((-n, other) for (own, other), n in common.items() if own == product)[:5]
        want += [(product, rank, other, -n) for rank, (n, other) in enumerate(best, 1)]
    rows = spark.createDataFrame(bought, "buyer long, product string")
    for large in (1, 10, 15, 100):
        assert sorted(map(tuple, baskets.most_bought_together(rows, large=large).collect())) == want


def test_forecast_is_better_than_the_share_of_misses(spark, sf001):
    found = forecast.sla_miss_forecast(spark, sf001)
    assert_same_rows(found.drop("miss_probability"), forecast.FORECAST_OUTCOMES_SQL, sf001)
    rows = found.collect()
    share = sum(r.missed for r in rows) / len(rows)
    error = sum((r.miss_probability - r.missed) ** 2 for r in rows) / len(rows)
    assert len(rows) > 1000 and error <= 0.6 * share * (1 - share)


def test_forecast_ignores_what_was_logged_later(spark):
    early = dict(scheduled="2026-04-01 00:00:00", start="2026-04-01 00:00:01", end="2026-04-01 01:00:00")
    late = dict(scheduled="2026-04-06 00:00:00", start="2026-04-06 00:00:01", end="2026-04-06 00:00:02", logged="2026-04-06 00:01:00")
    runs = [attempt(1, run="a", logged="2026-04-01 01:00:01", **early), attempt(2, run="b", **late),
            attempt(3, task="never seen", run="b", **late), attempt(4, run="c", state="skipped", **late)]
    unseen = attempt(5, run="d", logged="2026-04-07 00:00:00", **early)
    policy = [("d", None, 60)]
    results = [forecast.sla_miss_forecast(spark, write_tables(spark, {"task_runs": log, "sla_policy": policy})).collect()
               for log in (runs, runs + [unseen])]
    assert rows_of(spark.createDataFrame(results[0])) == rows_of(spark.createDataFrame(results[1]))
    by_task = {(r.task_id, r.run_id): r for r in results[0]}
    assert len(by_task) == 3 and not any(r.missed for r in results[0])
    assert by_task["t", "b"].miss_probability > by_task["never seen", "b"].miss_probability > 0.5


def test_pairs_of_products_are_counted_where_they_are_listed(spark):
    rows = spark.createDataFrame([(b, f"p{p}") for b in range(9) for p in range(b)], "buyer long, product string")
    plan = baskets.most_bought_together(rows)._jdf.queryExecution().toString()
    assert "shufflepartitionidpassthrough" in plan and not re.search(r"hashpartitioning\(id#\d+, team#", plan)
