"""Cleaning, joining, counting and staging on rows built here, including odd ones."""

from pyspark.sql import functions as F

from tablewright.functions.missing import NA_TOKENS
from tablewright.plans import feeds
from tablewright.sources.csv import read_csv_typed, write_csv
from tablewright.sources.tables import SCHEMAS
from tests.builders import customer, purchase, write_tables


def test_missing_rule_is_exact(spark):
    names = list(NA_TOKENS) + [" NA", "na", "-", "N A", "Zoë"]
    rows = [customer(i, name=n) for i, n in enumerate(names)] + [customer(99, name=None)]
    folder = write_tables(spark, {"customer_feed": rows})
    kept = sorted(r["name"] for r in feeds.clean_customer_rows(spark, folder).collect())
    assert kept == sorted([" NA", "na", "-", "N A", "Zoë"])


def test_nan_price_is_missing_and_rows_repeat(spark):
    rows = [purchase(1, 10, price=float("nan")), purchase(2, 10), purchase(2, 10),
            purchase(3, -5, quantity=None), purchase(4, None)]
    folder = write_tables(spark, {"purchase_feed": rows})
    kept = sorted(r["id"] for r in feeds.clean_purchase_rows(spark, folder).collect())
    assert kept == [2, 2]


def test_drop_before_projection_and_exact_total(spark):
    # Customer 2 lacks only city, which the join discards; its purchase must still vanish.
    folder = write_tables(spark, {
        "customer_feed": [customer(1, name="Ann"), customer(2, name="Bo", city=None),
                          customer(3, name="Cy")],
        "purchase_feed": [purchase(10, 1, price=16.17, quantity=7), purchase(11, 2),
                          purchase(12, 1, price=2.0, quantity=3), purchase(13, 990),
                          purchase(14, 3, product='Rug 5" x 8"')],
    })
    rows = feeds.customer_purchases(spark, folder).collect()
    assert sorted((r["name"], r["total_price"]) for r in rows) == [
        ("Ann", 6.0), ("Ann", 113.19), ("Cy", 1.5)]
    assert [r["product_name"] for r in rows if r["name"] == "Cy"] == ['Rug 5" x 8"']
    orphans = sorted(r["id"] for r in feeds.orphan_purchases(spark, folder).collect())
    assert orphans == [11, 13]


def test_counts_sorted_with_tie_break(spark):
    rows = [customer(1, country="Peru"), customer(2, country="Chad"), customer(3, country="Peru"),
            customer(4, country=" Chad"), customer(5, country="Benin"), customer(6, country="Chad")]
    folder = write_tables(spark, {"customer_feed": rows})
    got = [(r["country"], r["count"]) for r in feeds.customers_by_country(spark, folder).collect()]
    assert got == [("Chad", 2), ("Peru", 2), (" Chad", 1), ("Benin", 1)]


def test_csv_round_trip_keeps_text(spark, tmp_path):
    tricky = ['a "quoted", comma', "  padded\t", "Zoë Ørsted", "x" * 400]
    rows = [customer(i, name=t, loaded="2026-01-05 01:02:03") for i, t in enumerate(tricky)]
    df = spark.createDataFrame(rows, SCHEMAS["customer_feed"]).withColumn(
        "loaded_at", F.col("loaded_at") + F.expr("INTERVAL 0.000123 SECOND"))
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv_typed(spark, path, SCHEMAS["customer_feed"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_csv_reads_an_empty_text_back_as_null(spark, tmp_path):
    # Spark's CSV reader does not tell a quoted empty field from an empty one.
    df = spark.createDataFrame([customer(1, name="")], SCHEMAS["customer_feed"])
    write_csv(df, str(tmp_path / "csv"))
    assert read_csv_typed(spark, str(tmp_path / "csv"), SCHEMAS["customer_feed"]).first()["name"] is None


def test_versions_count_every_snapshot(spark):
    rows = [customer(1, country="Peru", batch=1), customer(2, country="Peru", batch=3),
            customer(3, country="Chad", batch=3, city=None)]
    folder = write_tables(spark, {"customer_feed": rows})
    got = sorted(tuple(r) for r in feeds.country_counts_by_version(spark, folder).collect())
    assert got == [(1, "Peru", 1), (3, "Peru", 2)]


def test_batch_audit_counts(spark):
    folder = write_tables(spark, {
        "customer_feed": [customer(1), customer(2, email="NULL"), customer(3, batch=2)],
        "purchase_feed": [purchase(1, 1), purchase(1, 1), purchase(2, 1, price=None, batch=2)]})
    got = sorted(tuple(r) for r in feeds.batch_load_audit(spark, folder).collect())
    assert got == [("customers", 1, 2, 1, 1), ("customers", 2, 1, 1, 0),
                   ("purchases", 1, 2, 2, 0), ("purchases", 2, 1, 0, 1)]


def test_one_version_reads_only_its_folder(spark):
    from tablewright.plans import versions
    from tablewright.sources import versioned
    import tempfile
    folder = write_tables(spark, {
        "customer_feed": [customer(1, batch=1), customer(2, batch=2)],
        "purchase_feed": [purchase(10, 1, batch=1), purchase(11, 2, batch=2), purchase(12, 1, batch=2)]})
    out = tempfile.mkdtemp(prefix="tw-versions-")
    versions.write_batches(feeds.clean_customer_rows(spark, folder), f"{out}/c")
    versions.write_batches(feeds.clean_purchase_rows(spark, folder), f"{out}/p")
    v1 = versions.join_one_version(spark, f"{out}/c", f"{out}/p", 1)
    v1.createOrReplaceTempView("one_version")
    plan = spark.sql("EXPLAIN SELECT * FROM one_version").first()[0]
    assert plan.count("PartitionFilters: [isnotnull(batch") == 2 and plan.count("(batch#") >= 2
    assert v1.count() == 1
    assert versions.join_one_version(spark, f"{out}/c", f"{out}/p", 2).count() == 3
    all_versions = versions.versioned_join_publish(spark, folder)
    assert sorted((r["version"], r["total_price"]) for r in all_versions.collect()) == [
        (1, 1.5), (2, 1.5), (2, 1.5), (2, 1.5)]
