"""The users table: constraint checks per insert batch, and its whole
lifecycle (create, insert with defaults and generated ids, read, drop)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.identity import consecutive_ids
from tablewright.session import checkpoint_root, run_folder
from tablewright.sources.tables import read_table

USERS_DDL = ("id BIGINT, name VARCHAR(50) NOT NULL, age BIGINT NOT NULL, city VARCHAR(50), "
             "is_active BOOLEAN DEFAULT true, created_at TIMESTAMP DEFAULT current_timestamp()")
NAME_LIMIT = 50
CITY_LIMIT = 50


def batch_violations(accounts: DataFrame) -> DataFrame:
    """Per insert batch: rows and the rows breaking each users-table limit."""
    def long(c, n):
        return F.coalesce(F.length(F.col(c)) > n, F.lit(False))

    out = accounts.groupBy("batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("name").isNull()).alias("null_name"),
        F.count_if(F.col("age").isNull()).alias("null_age"),
        F.count_if(long("name", NAME_LIMIT)).alias("long_name"),
        F.count_if(long("city", CITY_LIMIT)).alias("long_city"))
    return out.withColumn("rejected", (F.col("null_name") + F.col("null_age") + F.col("long_name")
                                       + F.col("long_city")) > 0)


def user_batch_violations(spark: SparkSession, source: str) -> DataFrame:
    """Which account batches the users table would reject, and why.  Nothing is written."""
    return batch_violations(read_table(spark, source, "accounts"))


def create_users_table(spark: SparkSession, table: str) -> None:
    """Create the users table with its defaults and limits if it is absent."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({USERS_DDL}) USING parquet")


def insert_batches(spark: SparkSession, table: str, accounts: DataFrame) -> DataFrame:
    """Insert account batches, rejecting any batch that breaks a limit.

    Accepted rows get ids after the table's current maximum, without gaps, in
    (batch, user_id) order.  A null ``is_active`` or ``created_at`` means not
    supplied, so the column default applies: rows are inserted in groups by
    which columns they supply, naming only those columns.  Returns the
    per-batch check.
    """
    check = batch_violations(accounts)
    accepted = accounts.join(check.where(~F.col("rejected")).select("batch"), "batch", "left_semi")
    current = spark.table(table).agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    ids = consecutive_ids(accepted, ["batch", "user_id"], start=current,
                          checkpoint=lambda d: d.checkpoint(eager=True))
    view = f"_users_load_{uuid.uuid4().hex[:8]}"
    ids.createOrReplaceTempView(view)
    for active in (True, False):
        for created in (True, False):
            cols = ["id", "name", "age", "city"] + (["is_active"] if active else []) + \
                   (["created_at"] if created else [])
            cond = (f"is_active IS {'NOT ' if active else ''}NULL AND "
                    f"created_at IS {'NOT ' if created else ''}NULL")
            spark.sql(f"INSERT INTO {table} ({', '.join(cols)}) "
                      f"SELECT {', '.join(cols)} FROM {view} WHERE {cond}")
    spark.catalog.dropTempView(view)
    return check


def users_lifecycle(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Create a users table, insert every account batch, read it back, drop it.

    Returns the rows as read just before the drop (saved first, since the
    drop removes the table's files).
    """
    out = out or run_folder(spark, "users_lifecycle")
    checkpoint_root(spark)
    database = f"users_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{out}/warehouse'")
    table = f"{database}.users"
    create_users_table(spark, table)
    accounts = read_table(spark, source, "accounts")
    insert_batches(spark, table, accounts)
    spark.table(table).write.mode("overwrite").parquet(f"{out}/rows")
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"DROP DATABASE {database}")
    return spark.read.parquet(f"{out}/rows").select(
        "id", "name", "age", "city", "is_active", "created_at")


# DuckDB cross-checks.
USER_BATCH_VIOLATIONS_SQL = (
    "SELECT batch, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS null_name, "
    "count(*) FILTER (WHERE age IS NULL) AS null_age, "
    "count(*) FILTER (WHERE length(name) > 50) AS long_name, "
    "count(*) FILTER (WHERE length(city) > 50) AS long_city, "
    "count(*) FILTER (WHERE name IS NULL OR age IS NULL OR length(name) > 50 OR length(city) > 50) > 0 "
    "AS rejected FROM accounts GROUP BY batch")
USERS_LIFECYCLE_SUPPLIED_SQL = (
    "SELECT row_number() OVER (ORDER BY batch, user_id) AS id, name, age, city, "
    "coalesce(is_active, true) AS is_active FROM accounts WHERE batch NOT IN (SELECT batch FROM "
    "accounts WHERE name IS NULL OR age IS NULL OR length(name) > 50 OR length(city) > 50)")
