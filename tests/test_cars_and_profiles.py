"""Routing, limits and profiles on rows built here."""

from tablewright.operators.identity import consecutive_ids
from tablewright.operators.profiling import column_profile
from tablewright.plans import cars
from tests.builders import write_tables, ts


def car(reg, condition="New", year=1987.9, mileage=-1.9, price=1000.0, make="Audi"):
    return (reg, make, "717", year, "red", mileage, price, "Manual", "Diesel", condition,
            "Oslo", ts("2026-01-05 00:00:00"))


def test_routes_are_exact_and_casts_truncate(spark):
    folder = write_tables(spark, {"car_listings": [
        car("1111-AAA"), car("2222-BBB", "new"), car("3333-CCC", " Used "),
        car("4444-DDD", "Used"), car("5555-EEE", None), car("6666-FFF", "Salvage")]})
    labels = {r["registration"]: r["route"] for r in cars.conditional_route(spark, folder).collect()}
    assert labels == {"1111-AAA": "new", "2222-BBB": None, "3333-CCC": None, "4444-DDD": "used",
                      "5555-EEE": None, "6666-FFF": None}
    files = cars.cars_to_files(spark, folder).collect()
    assert sorted((r["route"], r["car_model_year"], r["mileage"]) for r in files) == [
        ("new_cars", 1987, -1), ("used_cars", 1987, -1)]
    counts = {r["route"]: r["listings"] for r in cars.car_route_counts(spark, folder).collect()}
    assert counts == {"new_cars": 1, "used_cars": 1, "certified_pre_owned_cars": 0, "unrouted": 3}


def test_a_broken_limit_rejects_the_whole_table(spark):
    folder = write_tables(spark, {"car_listings": [
        car("1111-AAA"), car("TEMP-PLATE-123"), car("2222-BBB", "Used", make="M" * 51),
        car("3333-CCC", "Certified Pre-Owned", price=99999999.994),
        car("4444-DDD", "Certified Pre-Owned")]})
    v = {(r["table_name"], r["rule"]): r["violations"]
         for r in cars.car_constraint_violations(spark, folder).collect()}
    assert v[("new_car", "registration_length")] == 1
    assert v[("used_car", "text_50")] == 1
    assert v[("certified_car", "price_decimal")] == 0
    loaded = cars.cars_to_tables(spark, folder).collect()
    assert sorted(r["table_name"] for r in loaded) == ["certified_car", "certified_car"]


def test_profile_first_value_and_text_rules(spark):
    rows = [(0, "1", "", "1.0", "", "1_0"), (1, "x", "1", "1", "", "1d"), (2, "x", "2", "1.0", "", " ")]
    df = spark.createDataFrame(rows, "pos long, a string, b string, c string, d string, e string")
    got = {r["column_name"]: r for r in column_profile(df, ["a", "b", "c", "d", "e"], "pos", 1).collect()}
    assert got["a"]["data_type"] == "int" and got["a"]["distinct_count"] == 2
    assert got["a"]["distinct_values"] == "1" and got["a"]["truncated"]
    assert got["b"]["data_type"] == "str" and got["b"]["empty_count"] == 1
    assert got["c"]["data_type"] == "float" and got["c"]["distinct_count"] == 2
    assert got["d"]["distinct_values"] == "" and got["d"]["empty_count"] == 3
    assert got["e"]["data_type"] == "int" and got["e"]["distinct_count"] == 3


def test_consecutive_ids_have_no_gaps(spark):
    df = spark.range(0, 5000).selectExpr("id % 7 AS batch", "id * 13 % 5000 AS user_id")
    out = consecutive_ids(df.repartition(9), ["batch", "user_id"], start=100, partitions=6,
                          checkpoint=lambda d: d.checkpoint())
    rows = sorted(out.collect(), key=lambda r: r["id"])
    assert [r["id"] for r in rows] == list(range(101, 5101))
    keys = [(r["batch"], r["user_id"]) for r in rows]
    assert keys == sorted(keys)
