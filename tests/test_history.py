"""Fixed results for re-sent customer records and repeated publishes."""

from tablewright.plans import history, versions
from tests.builders import customer, event, purchase, write_tables


def test_purchases_get_the_record_of_their_time(spark):
    folder = write_tables(spark, {
        "customer_feed": [customer(1, city="Oslo", batch=2), customer(1, city="Oslo", batch=3),
                          customer(1, name="Anna", city=None, batch=4), customer(1, name="Anne", batch=5)],
        "purchase_feed": [purchase(10, 1, batch=1), purchase(11, 1, batch=4), purchase(12, 1, batch=6),
                          purchase(12, 1, batch=6), purchase(13, 2)]})
    got = history.purchases_with_customer_as_of(spark, folder).collect()
    assert sorted((r.purchase_id, r.name) for r in got) == [(10, "Ann"), (11, "Ann"), (12, "Anne"), (12, "Anne")]
    changes = history.customer_change_history(spark, folder).collect()
    assert sorted((r.valid_from, r.valid_to, r.name, r.city) for r in changes) == [
        (2, 4, "Ann", "Oslo"), (4, 5, "Anna", None), (5, None, "Anne", "Oslo")]


def test_a_second_run_publishes_the_following_version(spark, tmp_path):
    folder = write_tables(spark, {"purchase_feed": [purchase(1, 1)], "dataset_events": [event(1, "shop", version=4)]})
    out, log = str(tmp_path / "out"), str(tmp_path / "out" / "dataset_events")
    first = versions.publish_next_version(spark, folder, out, dataset="shop")
    second = versions.publish_next_version(spark, folder, out, log, dataset="shop")
    assert [(r.version, r.id) for r in first.collect() + second.collect()] == [(5, 1), (6, 1)]
    assert sorted(r.version for r in spark.read.parquet(log).collect()) == [5, 6]
