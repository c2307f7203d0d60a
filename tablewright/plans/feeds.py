"""Jobs over the customer and purchase feeds.

The feeds are append-only: each batch adds rows, some rows are repeated, and
cells may be null, NaN or a missing-value token.  Cleaning drops every row with
a missing cell (before any projection), and the jobs below count, join and
publish the clean rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.missing import is_missing
from tablewright.operators.cleaning import drop_columns, drop_incomplete, exact_line_total
from tablewright.operators.grouping import group_count, sort_desc
from tablewright.operators.joins import join_with_suffixes
from tablewright.plans.sqltext import (CUSTOMERS_COMPLETE, PURCHASES_COMPLETE, number_missing,
                                     text_missing)
from tablewright.session import run_folder
from tablewright.sources.csv import read_csv_typed, write_csv
from tablewright.sources.json_stage import read_json_stage, write_json_stage
from tablewright.sources.jdbc import embedded_derby_url, read_jdbc, write_jdbc
from tablewright.sources.tables import SCHEMAS, read_table

JOINED_COLUMNS = ["name", "email", "country", "product_name", "price", "quantity",
                  "total_price"]


def clean_customer_rows(spark: SparkSession, source: str) -> DataFrame:
    """Every customer_feed row with no missing cell, all batches."""
    return drop_incomplete(read_table(spark, source, "customer_feed"))


def clean_purchase_rows(spark: SparkSession, source: str) -> DataFrame:
    """Every purchase_feed row with no missing cell (a NaN price is missing)."""
    return drop_incomplete(read_table(spark, source, "purchase_feed"))


def _save_and_reload(spark: SparkSession, df: DataFrame, path: str, schema) -> DataFrame:
    write_csv(df, path)
    return read_csv_typed(spark, path, schema)


def clean_customers(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Clean the whole customer feed and overwrite it as a headed CSV table.

    Returns the saved table as read back from the CSV files.
    """
    out = out or run_folder(spark, "clean_customers")
    return _save_and_reload(spark, clean_customer_rows(spark, source), out,
                            SCHEMAS["customer_feed"])


def clean_purchases(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Clean the whole purchase feed and overwrite it as a headed CSV table."""
    out = out or run_folder(spark, "clean_purchases")
    return _save_and_reload(spark, clean_purchase_rows(spark, source), out,
                            SCHEMAS["purchase_feed"])


def country_counts(clean_customers_df: DataFrame) -> DataFrame:
    """Clean customer rows per exact country text, largest first, ties by name."""
    return sort_desc(group_count(clean_customers_df, "country"), "count", "country")


def customers_by_country(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Count clean customers per country and save the counts as headed CSV."""
    out = out or run_folder(spark, "customers_by_country")
    counts = country_counts(clean_customer_rows(spark, source))
    write_csv(counts, out)
    saved = read_csv_typed(spark, out, counts.schema)
    return sort_desc(saved, "count", "country")


def join_customer_purchases(customers: DataFrame, purchases: DataFrame,
                            keep: list[str] | None = None) -> DataFrame:
    """Pair clean customers with their clean purchases and add the line total.

    Colliding columns get ``_x`` / ``_y`` suffixes; ids, contact columns and
    the feeds' bookkeeping columns are dropped.  ``keep`` names suffixed
    columns to carry along (for example ``batch_x``).
    """
    joined = join_with_suffixes(customers, purchases, "id", "customer_id")
    drop = [c for c in ("id_x", "id_y", "customer_id", "ip_address", "city",
                        "batch_x", "batch_y", "loaded_at_x", "loaded_at_y")
            if c not in (keep or [])]
    joined = drop_columns(joined, drop)
    joined = joined.withColumn("total_price", exact_line_total("price", "quantity"))
    return joined.select(*JOINED_COLUMNS, *(keep or []))


def customer_purchases(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Join clean customers to clean purchases and save the result as headed CSV."""
    out = out or run_folder(spark, "customer_purchases")
    joined = join_customer_purchases(clean_customer_rows(spark, source),
                                     clean_purchase_rows(spark, source))
    write_csv(joined, out)
    return read_csv_typed(spark, out, joined.schema)


def country_purchase_totals(spark: SparkSession, source: str) -> DataFrame:
    """Joined purchase rows, units and money per customer country."""
    joined = join_customer_purchases(clean_customer_rows(spark, source),
                                     clean_purchase_rows(spark, source))
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"))


def orphan_purchases(spark: SparkSession, source: str) -> DataFrame:
    """Clean purchases whose customer id matches no clean customer row."""
    customers = clean_customer_rows(spark, source).select(F.col("id").alias("_cid"))
    purchases = clean_purchase_rows(spark, source)
    return purchases.join(customers, purchases.customer_id == customers._cid, "left_anti")


def batch_load_audit(spark: SparkSession, source: str) -> DataFrame:
    """Rows received and rows surviving cleaning, per feed and append batch."""
    def audit(name: str, label: str) -> DataFrame:
        df = read_table(spark, source, name)
        fields = {f.name: f.dataType for f in df.schema.fields}
        bad = F.lit(False)
        for n, t in fields.items():
            bad = bad | is_missing(n, t)
        return df.groupBy("batch").agg(
            F.count(F.lit(1)).alias("received"),
            F.sum(F.when(bad, 0).otherwise(1)).alias("complete")
        ).select(F.lit(label).alias("feed"), "batch", "received", "complete",
                 (F.col("received") - F.col("complete")).alias("dropped"))
    return audit("customer_feed", "customers").unionByName(audit("purchase_feed", "purchases"))


def missing_cell_counts(spark: SparkSession, source: str) -> DataFrame:
    """Null and missing cells per column of the three raw feeds.

    One aggregation per table computes every column's counts in a single
    scan; the wide row is then unpivoted into one row per column.
    """
    parts = []
    for name in ("customer_feed", "purchase_feed", "car_listings"):
        df = read_table(spark, source, name)
        fields = [(f.name, f.dataType) for f in df.schema.fields]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, (n, t) in enumerate(fields):
            aggs.append(F.count_if(F.col(n).isNull()).alias(f"n{i}"))
            aggs.append(F.count_if(is_missing(n, t)).alias(f"m{i}"))
        wide = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(n).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                     F.col(f"m{i}").alias("missing"))
            for i, (n, _) in enumerate(fields)])).alias("c")
        parts.append(wide.select(F.lit(name).alias("table_name"), "rows", stacked)
                     .select("table_name", "c.column_name", "rows", "c.nulls", "c.missing"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_purchase_rows(spark: SparkSession, source: str) -> DataFrame:
    """Purchase rows delivered two or more times as exact copies.

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    df = read_table(spark, source, "purchase_feed")
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def country_counts_by_version(spark: SparkSession, source: str) -> DataFrame:
    """Clean-customer country counts in every published snapshot of the feed.

    Snapshot v holds the rows of batches up to v.  Counts are first reduced to
    (batch, country), which is small, and only then spread over the versions
    that include each batch.
    """
    feed = read_table(spark, source, "customer_feed")
    versions = feed.select(F.col("batch").alias("version")).distinct()
    per_batch = (drop_incomplete(feed).groupBy("batch", "country")
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_batch.join(versions, per_batch.batch <= versions.version)
            .groupBy("version", "country").agg(F.sum("n").alias("count")))


def approx_distinct_buyers_by_country(spark: SparkSession, source: str,
                                      lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per country.

    Uses mergeable HLL sketches (2^``lg_k`` slots, about 0.8% error at the
    default), which count small groups exactly and combine map-side.
    """
    customers = clean_customer_rows(spark, source)
    buyer_ids = clean_purchase_rows(spark, source).select(F.col("customer_id").alias("_cid")).distinct()
    buyers = customers.join(buyer_ids, customers.id == buyer_ids._cid, "left_semi")
    return buyers.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double").alias("buyers"))


def json_stage_roundtrip(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Stage clean customers as JSON files and read them back with the declared schema."""
    out = out or run_folder(spark, "json_stage")
    write_json_stage(clean_customer_rows(spark, source), out)
    return read_json_stage(spark, out, SCHEMAS["customer_feed"])


PURCHASE_COLUMN_TYPES = ("id BIGINT, customer_id BIGINT, product_name STRING, price DOUBLE, "
                         "quantity BIGINT, batch BIGINT, loaded_at TIMESTAMP")


def jdbc_roundtrip(spark: SparkSession, source: str, url: str | None = None,
                   table: str = "CLEAN_PURCHASES") -> DataFrame:
    """Write clean purchases to a new database table and read them back.

    ``url`` defaults to a new in-memory Derby database in this JVM, which only
    a local session can share.  Text columns map to unbounded CLOB.
    """
    url = url or embedded_derby_url()
    write_jdbc(clean_purchase_rows(spark, source), url, table, PURCHASE_COLUMN_TYPES)
    back = read_jdbc(spark, url, table, partition_column="id")
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in
                         (p.split(" ") for p in PURCHASE_COLUMN_TYPES.split(", "))])


def add_email_domain(df: DataFrame) -> DataFrame:
    """A sample user step: the lower-cased domain of each customer's email."""
    return df.withColumn("email_domain",
                         F.lower(F.trim(F.substring_index(F.col("email"), "@", -1))))


def table_transform(spark: SparkSession, source: str, fn=add_email_domain) -> DataFrame:
    """Apply a user's DataFrame function to the whole customer feed."""
    return read_table(spark, source, "customer_feed").transform(fn)


LOAD_COUNTRY = "INSERT INTO IDENTIFIER(:target) SELECT * FROM IDENTIFIER(:source) WHERE country = :country"


def sql_with_parameters(spark: SparkSession, source: str, target: str = "country_customers",
                        country: str = "C\u00f4te d'Ivoire", database: str | None = None) -> DataFrame:
    """Append one country's customer rows to a table by a saved SQL text with bound parameters.

    The target is created if absent, in ``database`` or else in a new one below
    the shared folder.  Values are bound, so no text can alter the statement.
    """
    if database is None:
        database = f"customers_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{run_folder(spark, 'sql_with_parameters')}'")
    feed = read_table(spark, source, "customer_feed")
    view = f"customer_feed_{uuid.uuid4().hex[:10]}"
    feed.createTempView(view)
    names = {"target": f"{database}.{target}"}
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in feed.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:target) ({columns}) USING parquet", args=names)
    spark.sql(LOAD_COUNTRY, args={**names, "source": view, "country": country})
    spark.catalog.dropTempView(view)
    return spark.table(names["target"])


# DuckDB cross-checks over the raw tables, registered as views by their names.
CLEAN_CUSTOMERS_SQL = f"SELECT * FROM customer_feed WHERE {CUSTOMERS_COMPLETE}"
CLEAN_PURCHASES_SQL = f"SELECT * FROM purchase_feed WHERE {PURCHASES_COMPLETE}"
CUSTOMERS_BY_COUNTRY_SQL = (
    f"SELECT country, count(*) AS count FROM customer_feed WHERE {CUSTOMERS_COMPLETE} "
    "GROUP BY country ORDER BY count DESC, country")
_JOIN = (f"(SELECT * FROM customer_feed WHERE {CUSTOMERS_COMPLETE}) c JOIN "
         f"(SELECT * FROM purchase_feed WHERE {PURCHASES_COMPLETE}) p ON c.id = p.customer_id")
CUSTOMER_PURCHASES_SQL = (
    "SELECT c.name, c.email, c.country, p.product_name, p.price, p.quantity, "
    "CAST(CAST(p.price AS DECIMAL(18,2)) * p.quantity AS DOUBLE) AS total_price "
    f"FROM {_JOIN}")
COUNTRY_PURCHASE_TOTALS_SQL = (
    "SELECT c.country, count(*) AS purchases, CAST(sum(p.quantity) AS BIGINT) AS units, "
    "sum(CAST(CAST(p.price AS DECIMAL(18,2)) * p.quantity AS DOUBLE)) AS revenue "
    f"FROM {_JOIN} GROUP BY c.country")
ORPHAN_PURCHASES_SQL = (
    f"SELECT * FROM purchase_feed p WHERE {PURCHASES_COMPLETE} AND NOT EXISTS ("
    f"SELECT 1 FROM customer_feed c WHERE {CUSTOMERS_COMPLETE} AND c.id = p.customer_id)")
BATCH_LOAD_AUDIT_SQL = (
    "SELECT 'customers' AS feed, batch, count(*) AS received, "
    f"count(*) FILTER (WHERE {CUSTOMERS_COMPLETE}) AS complete, "
    f"count(*) - count(*) FILTER (WHERE {CUSTOMERS_COMPLETE}) AS dropped "
    "FROM customer_feed GROUP BY batch UNION ALL "
    "SELECT 'purchases' AS feed, batch, count(*) AS received, "
    f"count(*) FILTER (WHERE {PURCHASES_COMPLETE}) AS complete, "
    f"count(*) - count(*) FILTER (WHERE {PURCHASES_COMPLETE}) AS dropped "
    "FROM purchase_feed GROUP BY batch")
REPEATED_PURCHASE_ROWS_SQL = (
    "SELECT id, customer_id, product_name, price, quantity, batch, loaded_at, "
    "count(*) AS copies FROM purchase_feed "
    "GROUP BY id, customer_id, product_name, price, quantity, batch, loaded_at "
    "HAVING count(*) >= 2")
COUNTRY_COUNTS_BY_VERSION_SQL = (
    "SELECT v.version, c.country, count(*) AS count "
    "FROM (SELECT DISTINCT batch AS version FROM customer_feed) v "
    f"JOIN customer_feed c ON c.batch <= v.version WHERE {CUSTOMERS_COMPLETE} "
    "GROUP BY v.version, c.country")
COUNTRY_COUNTS_SQL = (
    f"SELECT country, count(*) AS count FROM customer_feed WHERE {CUSTOMERS_COMPLETE} "
    "GROUP BY country")


def _missing_counts_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in columns:
        if kind == "text":
            cond = text_missing(name)
        elif kind == "number":
            cond = number_missing(name)
        else:
            cond = f"{name} IS NULL"
        parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
                     f"count(*) FILTER (WHERE {cond}) AS missing FROM {table}")
    return " UNION ALL ".join(parts)


MISSING_CELL_COUNTS_SQL = " UNION ALL ".join([
    _missing_counts_sql("customer_feed", [("id", "other"), ("name", "text"), ("email", "text"),
                                          ("ip_address", "text"), ("city", "text"),
                                          ("country", "text"), ("batch", "other"),
                                          ("loaded_at", "other")]),
    _missing_counts_sql("purchase_feed", [("id", "other"), ("customer_id", "other"),
                                          ("product_name", "text"), ("price", "number"),
                                          ("quantity", "other"), ("batch", "other"),
                                          ("loaded_at", "other")]),
    _missing_counts_sql("car_listings", [("registration", "text"), ("car_make", "text"),
                                         ("car_model", "text"), ("car_model_year", "number"),
                                         ("color", "text"), ("mileage", "number"),
                                         ("price", "number"), ("transmission", "text"),
                                         ("fuel_type", "text"), ("condition", "text"),
                                         ("location", "text"), ("listed_at", "other")]),
])
SQL_WITH_PARAMETERS_SQL = "SELECT * FROM customer_feed WHERE country = 'C\u00f4te d''Ivoire'"
