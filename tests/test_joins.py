"""Joins that spread the rows of frequent keys."""

from pyspark.sql import functions as F

from tablewright.operators.joins import hot_keys, join_spread


def test_no_task_gets_all_rows_of_a_dominant_key(spark):
    rows = spark.range(8000).select(F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 16 != 1, F.col("id")).alias("k"), F.col("id").alias("n"))
    names = spark.createDataFrame([(7, "a"), (7, "b"), (3, "c"), (None, "d")], "k long, name string")
    hot = hot_keys(rows, "k")
    assert set(hot) == {7} and hot[7] >= 4
    keep = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for how in ("inner", "left"):
            joined = join_spread(rows, names, "k", hot, how)
            assert joined.columns == ["k", "n", "name"]
            same = rows.join(names, "k", how)
            assert sorted(map(str, joined.collect())) == sorted(map(str, same.collect()))
            tasks = [r["count"] for r in joined.where("k = 7").groupBy(F.spark_partition_id()).count().collect()]
            assert len(tasks) >= 3 and max(tasks) < 0.5 * sum(tasks)
        lost = joined.where("k is null").groupBy(F.spark_partition_id()).count().collect()
        assert len(lost) >= 3
    finally:
        for key, value in keep.items():
            spark.conf.set(key, value)


def test_even_keys_and_empty_tables(spark):
    rows = spark.range(1000).withColumnRenamed("id", "k")
    assert hot_keys(rows, "k") == {} and hot_keys(rows.limit(0), "k") == {}
    assert join_spread(rows, rows, "k", {}).count() == 1000


def test_a_users_function_changes_the_whole_table(spark):
    from tablewright.plans.feeds import table_transform
    from tests.builders import customer, write_tables
    folder = write_tables(spark, {"customer_feed": [customer(1, email="a@x.org"), customer(2, email="b@y.org"), customer(2, email="b@y.org")]})
    got = table_transform(spark, folder, lambda df: df.groupBy("id").count())
    assert sorted(map(tuple, got.collect())) == [(1, 1), (2, 2)]
