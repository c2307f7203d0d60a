"""Fixed results for publishing, line breaks in cells, absent columns and oversized numbers."""

import pytest
from pyspark.sql import functions as F

from tablewright.operators.cleaning import cast_integers
from tablewright.plans import versions
from tablewright.sources import versioned
from tablewright.sources.csv import read_csv_inferred, read_csv_text, read_csv_typed, write_csv
from tablewright.sources.tables import read_table


def test_a_second_publish_announces_only_its_own_version(spark, tmp_path):
    root, mirror, events = (str(tmp_path / name) for name in ("root", "mirror", "events"))
    rows = spark.createDataFrame([(1, "a"), (1, "b")], "version long, value string")
    versions.publish(rows, [1], root, mirror, "d", events, "job")
    versions.publish(rows.withColumn("version", F.lit(2).cast("long")), [2, 3], root, mirror, "d", events, "job")
    told = versioned.read_events(spark, events)
    assert sorted((r.version, r.path) for r in told.collect()) == sorted(
        (v, f"{place}/version={v}") for v in (1, 2, 3) for place in (root, mirror))
    assert told.select("event_id").distinct().count() == 6
    assert versioned.next_version(told, "d").first()[0] == 4
    assert versioned.read_version(spark, mirror, rows.drop("version").schema, 2).count() == 2


def test_cells_keep_their_line_breaks(spark, tmp_path):
    rows = [(1, "two\nlines"), (2, 'a "quoted", cell'), (3, "plain")]
    table = spark.createDataFrame(rows, "id long, name string")
    write_csv(table, str(tmp_path / "csv"))
    for back in (read_csv_typed(spark, str(tmp_path / "csv"), table.schema), read_csv_inferred(spark, str(tmp_path / "csv"))):
        assert sorted(tuple(r) for r in back.collect()) == rows
    assert sorted(r.name for r in read_csv_text(spark, str(tmp_path / "csv")).collect()) == sorted(n for _, n in rows)


def test_an_absent_column_is_named(spark, sf001, tmp_path):
    read_table(spark, sf001, "customer_feed").drop("city").write.parquet(str(tmp_path / "customer_feed.parquet"))
    with pytest.raises(ValueError, match="city"):
        read_table(spark, str(tmp_path), "customer_feed")


def test_oversized_numbers_stay_out_of_range(spark):
    got = cast_integers(spark.createDataFrame([(1e30,), (-1e30,), (7.9,)], "x double"), ["x"]).collect()
    assert got[0].x > 2 ** 62 and got[1].x < -2 ** 62 and got[2].x == 7
