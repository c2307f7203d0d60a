"""Publishing at the same time, and reading single versions."""

import re
from concurrent.futures import ThreadPoolExecutor

from tablewright.plans import feeds, versions
from tablewright.sources import versioned
from tablewright.sources.tables import SCHEMAS
from tests.builders import customer, purchase, write_tables


def test_claims_are_never_shared(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        got = list(pool.map(lambda _: versioned.claim_version(spark, str(tmp_path), 3), range(24)))
    assert sorted(got) == list(range(3, 27))


def test_every_batch_gets_a_version_of_its_own(spark, tmp_path, odd):
    out = str(tmp_path)
    rows = versions.concurrent_publish(spark, odd, out)
    of_version = {r.version: r.batches for r in rows.groupBy("version").agg({"batch": "collect_set"}).toDF("version", "batches").collect()}
    assert all(len(b) == 1 for b in of_version.values())
    clean = feeds.clean_purchase_rows(spark, odd)
    assert sorted(map(str, rows.drop("version").collect())) == sorted(map(str, clean.collect()))
    events = versioned.read_events(spark, f"{out}/dataset_events").collect()
    batches = versions.feed_versions(spark.read.parquet(f"{odd}/purchase_feed.parquet"))
    assert sorted(e.version for e in events) == list(range(1, len(batches) + 1))
    assert all(e.path.endswith(f"/version={e.version}") for e in events)


def test_a_version_reads_only_its_own_folders(spark, tmp_path):
    folder = write_tables(spark, {"customer_feed": [customer(1, batch=b) for b in (1, 2, 3)],
                                  "purchase_feed": [purchase(b, 1, batch=b) for b in (1, 2, 3)]})
    versions.write_batches(feeds.clean_purchase_rows(spark, folder), str(tmp_path / "p"))
    second = versions.read_snapshot(spark, str(tmp_path / "p"), SCHEMAS["purchase_feed"], 2)
    assert {re.search(r"batch=(\d)", f).group(1) for f in second.select("_metadata.file_path").distinct().toPandas().file_path} == {"1", "2"}
    assert "PartitionFilters: [isnotnull(batch" in second._jdf.queryExecution().toString()
    assert versions.versioned_join_publish(spark, folder).groupBy("version").count().orderBy("version").collect() == [(1, 1), (2, 4), (3, 9)]


def test_snapshots_are_written_without_copies_to_sort(spark, tmp_path):
    folder = write_tables(spark, {"purchase_feed": [purchase(i, 1, batch=b) for i, b in enumerate((3, 1, 2, 1))]})
    versions.write_snapshots(spark.read.parquet(f"{folder}/purchase_feed.parquet"), [1, 2, 3], str(tmp_path))
    kept = [[r.id for r in versioned.read_version(spark, str(tmp_path), SCHEMAS["purchase_feed"], v).collect()] for v in (1, 2, 3)]
    assert kept == [[1, 3], [1, 2, 3], [0, 1, 2, 3]]
