"""Car-listing jobs: clean and cast the raw listings, route them by condition,
and save each route as CSV file sets or as a constraint-checked typed table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.cleaning import cast_integers, drop_incomplete
from tablewright.operators.constraints import (Rule, decimal_overflow, int32_overflow,
                                               length_over, violation_counts)
from tablewright.operators.routing import counts_per_route, route_label
from tablewright.plans.sqltext import CARS_COMPLETE
from tablewright.session import run_folder
from tablewright.sources.current import merge_rows, read_current
from tablewright.sources.csv import CSV_OPTIONS, read_csv_typed, write_csv
from tablewright.sources.tables import read_table

CAR_FIELDS = ["registration", "car_make", "car_model", "car_model_year", "color", "mileage",
              "price", "transmission", "fuel_type", "condition", "location"]

# Exact condition texts and the CSV file set each one goes to.
FILE_ROUTES = {"New": "new_cars", "Used": "used_cars",
               "Certified Pre-Owned": "certified_pre_owned_cars"}
# Exact condition texts and the typed table each one loads into.
TABLE_ROUTES = {"New": "new_car", "Used": "used_car", "Certified Pre-Owned": "certified_car"}
# Branch labels of the row-level router.
BRANCH_LABELS = {"New": "new", "Used": "used", "Certified Pre-Owned": "certified"}

CAR_TABLE_DDL = (
    "registration VARCHAR(10), car_make VARCHAR(50), car_model VARCHAR(50), "
    "car_model_year INT, color VARCHAR(50), mileage INT, price DECIMAL(10,2), "
    "transmission VARCHAR(20), fuel_type VARCHAR(20), condition VARCHAR(50), "
    "location VARCHAR(50)")


def clean_cars(spark: SparkSession, source: str) -> DataFrame:
    """Listings with all eleven fields present; year and mileage truncated to integers."""
    return clean_listings(spark, source).select(*CAR_FIELDS)


def clean_listings(spark: SparkSession, source: str) -> DataFrame:
    """The clean cars with the time of their listing."""
    cars = read_table(spark, source, "car_listings")
    return cast_integers(drop_incomplete(cars, CAR_FIELDS).select(*CAR_FIELDS, "listed_at"),
                         ["car_model_year", "mileage"])


def car_rules() -> list[Rule]:
    """The declared limits of the car tables, as named rules."""
    return [
        Rule("registration_length", length_over(["registration"], 10)),
        Rule("text_50", length_over(["car_make", "car_model", "color", "condition",
                                     "location"], 50)),
        Rule("text_20", length_over(["transmission", "fuel_type"], 20)),
        Rule("price_decimal", decimal_overflow("price", 10, 2)),
        Rule("int_range", int32_overflow(["car_model_year", "mileage"])),
    ]


def conditional_route(spark: SparkSession, source: str) -> DataFrame:
    """Every raw listing with the branch its condition selects (null when none)."""
    cars = read_table(spark, source, "car_listings")
    return cars.select("registration", "condition",
                       route_label("condition", BRANCH_LABELS).alias("route"))


def car_route_counts(spark: SparkSession, source: str) -> DataFrame:
    """Clean listings per file route, plus those no route takes."""
    routed = clean_cars(spark, source).withColumn("route", route_label("condition", FILE_ROUTES))
    return counts_per_route(routed, "route", list(FILE_ROUTES.values()), "unrouted") \
        .withColumnRenamed("n", "listings")


def car_constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    """Clean listings breaking each declared limit, per target table (all 15 pairs)."""
    routed = clean_cars(spark, source).withColumn("table_name",
                                                  route_label("condition", TABLE_ROUTES))
    return violation_counts(routed, car_rules(), "table_name", list(TABLE_ROUTES.values()))


def cars_to_files(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Save the clean, cast listings as CSV, then one CSV file set per route.

    The routed write is a single partitioned write; a route with no rows still
    gets a header-only file set.  Reruns overwrite.  Returns the route file
    sets as read back, with their route.
    """
    out = out or run_folder(spark, "cars_to_files")
    cleaned = clean_cars(spark, source)
    write_csv(cleaned, f"{out}/clean_cars")
    saved = read_csv_typed(spark, f"{out}/clean_cars", cleaned.schema)
    routed = saved.withColumn("route", route_label("condition", FILE_ROUTES))
    counts = {r["route"]: r["n"] for r in
              counts_per_route(routed, "route", list(FILE_ROUTES.values())).collect()}
    write_csv(routed.where(F.col("route").isNotNull()), f"{out}/routes", partition_by=["route"])
    for name, n in counts.items():
        if n == 0:
            write_csv(saved.limit(0), f"{out}/routes/route={name}")
    back = (spark.read.schema(cleaned.schema.add("route", "string"))
            .options(**CSV_OPTIONS).csv(f"{out}/routes"))
    return back.select("route", *CAR_FIELDS)


def create_car_table(spark: SparkSession, table: str) -> None:
    """Create a car table with declared types and lengths if it is absent."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({CAR_TABLE_DDL}) USING parquet")


def load_checked(spark: SparkSession, candidates: DataFrame, targets: dict[str, str],
                 route_col: str = "table_name") -> DataFrame:
    """Append each route's rows to its table unless any of them breaks a limit.

    ``targets`` maps a route name to a table name.  One aggregation checks
    every rule for every route; a route with a violation loads nothing.
    Returns the check: one row per route with its violations and whether it
    was loaded.
    """
    check = violation_counts(candidates, car_rules(), route_col, list(targets))
    per_table = check.groupBy("table_name").agg(F.sum("violations").alias("violations"))
    verdict = {r["table_name"]: r["violations"] for r in per_table.collect()}
    for route, table in targets.items():
        if verdict.get(route, 0) == 0:
            rows = candidates.where(F.col(route_col) == F.lit(route)).select(*CAR_FIELDS)
            rows.write.insertInto(table)
    return per_table.withColumn("loaded", F.col("violations") == 0)


def cars_to_tables(spark: SparkSession, source: str, out: str | None = None,
                   database: str | None = None) -> DataFrame:
    """Load each condition's clean listings into its own typed table.

    Tables are created if absent; a load is checked in full before writing and
    rejected whole on any violation; reruns append.  The candidate rows are
    staged once, partitioned by table, so the check and each load read only
    what they need.  The folder ``load_report`` says which loads were rejected.  Returns the tables' rows with their table name.
    """
    out = out or run_folder(spark, "cars_to_tables")
    database = database or f"cars_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{out}/warehouse'")
    targets = {name: f"{database}.{name}" for name in TABLE_ROUTES.values()}
    for table in targets.values():
        create_car_table(spark, table)
    staged_path = f"{out}/candidates"
    (clean_cars(spark, source).withColumn("table_name", route_label("condition", TABLE_ROUTES))
     .where(F.col("table_name").isNotNull())
     .write.mode("overwrite").partitionBy("table_name").parquet(staged_path))
    staged = spark.read.parquet(staged_path)
    load_checked(spark, staged, targets).write.parquet(f"{out}/load_report")
    parts = [spark.table(t).select(F.lit(name).alias("table_name"), "*")
             for name, t in targets.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def car_listing_upsert(spark: SparkSession, source: str, table: str | None = None) -> DataFrame:
    """Merge the clean listings into ``table``, which keeps each car's latest one, and read it back.

    Of listings with the same time, the one with the greatest values stays.
    """
    table = table or run_folder(spark, "current_cars")
    listings = clean_listings(spark, source)
    order = ["listed_at", *CAR_FIELDS[1:]]
    merge_rows(listings, table, "registration", order)
    return read_current(spark, table, listings, "registration", order)


_ROUTE_CASE = ("CASE condition WHEN 'New' THEN 'new_cars' WHEN 'Used' THEN 'used_cars' "
               "WHEN 'Certified Pre-Owned' THEN 'certified_pre_owned_cars' END")
_CLEAN_CAST = (
    "SELECT registration, car_make, car_model, CAST(trunc(car_model_year) AS BIGINT) AS car_model_year, "
    "color, CAST(trunc(mileage) AS BIGINT) AS mileage, price, transmission, fuel_type, condition, "
    f"location FROM car_listings WHERE {CARS_COMPLETE}")
CAR_LISTING_UPSERT_SQL = (
    f"{_CLEAN_CAST.replace('location FROM', 'location, listed_at FROM')} QUALIFY row_number() OVER (PARTITION BY registration "
    f"ORDER BY {', '.join(f'{c} DESC' for c in ['listed_at', *CAR_FIELDS[1:]])}) = 1")

# DuckDB cross-checks over the raw tables.
CONDITIONAL_ROUTE_SQL = (
    "SELECT registration, condition, CASE condition WHEN 'New' THEN 'new' WHEN 'Used' THEN 'used' "
    "WHEN 'Certified Pre-Owned' THEN 'certified' END AS route FROM car_listings")
CAR_ROUTE_COUNTS_SQL = (
    "SELECT r.route, count(c.route) AS listings FROM (VALUES ('new_cars'), ('used_cars'), "
    "('certified_pre_owned_cars'), ('unrouted')) r(route) LEFT JOIN "
    f"(SELECT coalesce({_ROUTE_CASE}, 'unrouted') AS route FROM ({_CLEAN_CAST})) c "
    "ON c.route = r.route GROUP BY r.route")
CARS_TO_FILES_SQL = (
    f"SELECT {_ROUTE_CASE} AS route, * FROM ({_CLEAN_CAST}) WHERE {_ROUTE_CASE} IS NOT NULL")
_TABLE_CASE = ("CASE condition WHEN 'New' THEN 'new_car' WHEN 'Used' THEN 'used_car' "
               "WHEN 'Certified Pre-Owned' THEN 'certified_car' END")
_CANDIDATES = f"SELECT {_TABLE_CASE} AS table_name, * FROM ({_CLEAN_CAST})"
_RULE_BROKEN = (
    "CASE r.rule WHEN 'registration_length' THEN length(c.registration) > 10 "
    "WHEN 'text_50' THEN greatest(length(c.car_make), length(c.car_model), length(c.color), "
    "length(c.condition), length(c.location)) > 50 "
    "WHEN 'text_20' THEN greatest(length(c.transmission), length(c.fuel_type)) > 20 "
    "WHEN 'price_decimal' THEN abs(round(c.price, 2)) >= 100000000 "
    "WHEN 'int_range' THEN c.car_model_year NOT BETWEEN -2147483648 AND 2147483647 "
    "OR c.mileage NOT BETWEEN -2147483648 AND 2147483647 END")
CAR_CONSTRAINT_VIOLATIONS_SQL = (
    "SELECT t.table_name, r.rule, count(c.table_name) AS violations "
    "FROM (VALUES ('new_car'), ('used_car'), ('certified_car')) t(table_name) "
    "CROSS JOIN (VALUES ('registration_length'), ('text_50'), ('text_20'), ('price_decimal'), "
    "('int_range')) r(rule) "
    f"LEFT JOIN ({_CANDIDATES}) c ON c.table_name = t.table_name AND ({_RULE_BROKEN}) "
    "GROUP BY t.table_name, r.rule")
CARS_TO_TABLES_SQL = (
    "SELECT table_name, registration, car_make, car_model, CAST(car_model_year AS INT) AS car_model_year, "
    "color, CAST(mileage AS INT) AS mileage, CAST(price AS DECIMAL(10,2)) AS price, transmission, "
    f"fuel_type, condition, location FROM ({_CANDIDATES}) WHERE table_name IS NOT NULL "
    "AND table_name NOT IN (SELECT t.table_name FROM (VALUES ('new_car'), ('used_car'), "
    "('certified_car')) t(table_name) CROSS JOIN (VALUES ('registration_length'), ('text_50'), "
    f"('text_20'), ('price_decimal'), ('int_range')) r(rule) JOIN ({_CANDIDATES}) c "
    f"ON c.table_name = t.table_name AND ({_RULE_BROKEN}))")
