"""Column profiles of the raw customer and purchase files, read as text in
stored row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import integer_text, price_text
from tablewright.operators.profiling import approx_distinct_text, column_profile
from tablewright.sources.tables import read_table

CUSTOMER_TEXT_COLUMNS = ["id", "name", "email", "ip_address", "city", "country"]
PURCHASE_TEXT_COLUMNS = ["id", "customer_id", "product_name", "price", "quantity"]


def stored_position():
    """A row's stored position: its file, then its row index within the file."""
    return F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))


def customer_text(spark: SparkSession, source: str) -> DataFrame:
    """The customer file's cells as text (id in decimal digits, null as '')."""
    feed = read_table(spark, source, "customer_feed")
    return feed.select(
        integer_text("id").alias("id"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CUSTOMER_TEXT_COLUMNS[1:]],
        stored_position().alias("_pos"))


def purchase_text(spark: SparkSession, source: str) -> DataFrame:
    """The purchase file's cells as text; price in shortest form, NaN as ''."""
    feed = read_table(spark, source, "purchase_feed")
    return feed.select(
        integer_text("id").alias("id"), integer_text("customer_id").alias("customer_id"),
        F.coalesce(F.col("product_name"), F.lit("")).alias("product_name"),
        price_text("price").alias("price"), integer_text("quantity").alias("quantity"),
        stored_position().alias("_pos"))


def csv_column_profile(spark: SparkSession, source: str, max_values: int = 50) -> DataFrame:
    """Profile each column of the raw customer file as text."""
    return column_profile(customer_text(spark, source), CUSTOMER_TEXT_COLUMNS, "_pos", max_values)


def purchase_column_profile(spark: SparkSession, source: str, max_values: int = 50) -> DataFrame:
    """Profile each column of the raw purchase file as text."""
    return column_profile(purchase_text(spark, source), PURCHASE_TEXT_COLUMNS, "_pos", max_values)


def approx_column_profile(spark: SparkSession, source: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-empty texts for each raw customer column."""
    feed = read_table(spark, source, "customer_feed")
    text = feed.select(integer_text("id").alias("id"), *CUSTOMER_TEXT_COLUMNS[1:])
    return approx_distinct_text(text, CUSTOMER_TEXT_COLUMNS, lg_k)


def _profile_sql(table: str, text_exprs: list[tuple[str, str]]) -> str:
    cells = " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{name}' AS column_name, {expr} AS value, rn FROM t"
        for i, (name, expr) in enumerate(text_exprs))
    return (
        f"WITH t AS (SELECT *, row_number() OVER () AS rn FROM {table}), cells AS ({cells}), "
        "firsts AS (SELECT position, value FROM cells WHERE rn = 1), "
        "d AS (SELECT DISTINCT position, column_name, value FROM cells WHERE value <> ''), "
        "ranked AS (SELECT *, row_number() OVER (PARTITION BY position ORDER BY value) AS k FROM d) "
        "SELECT c.position::INT AS position, c.column_name, "
        "CASE WHEN regexp_matches(f.value, '^\\s*[+-]?\\d+(_\\d+)*\\s*$') THEN 'int' "
        "WHEN regexp_matches(f.value, '^\\s*[+-]?((\\d+(_\\d+)*(\\.(\\d+(_\\d+)*)?)?|\\.\\d+(_\\d+)*)"
        "(e[+-]?\\d+(_\\d+)*)?|inf(inity)?|nan)\\s*$', 'i') THEN 'float' ELSE 'str' END AS data_type, "
        "(SELECT count(*) FROM d WHERE d.position = c.position) AS distinct_count, "
        "coalesce((SELECT string_agg(value, ', ' ORDER BY value) FROM ranked r "
        "WHERE r.position = c.position AND k <= 50), '') AS distinct_values, "
        "(SELECT count(*) FROM d WHERE d.position = c.position) > 50 AS truncated, "
        "count(*) FILTER (WHERE c.value = '') AS empty_count "
        "FROM cells c JOIN firsts f ON f.position = c.position GROUP BY c.position, c.column_name, f.value")


# DuckDB cross-checks; rows are numbered in file order.
CSV_COLUMN_PROFILE_SQL = _profile_sql("customer_feed", [
    ("id", "coalesce(CAST(id AS VARCHAR), '')")] + [
    (c, f"coalesce({c}, '')") for c in CUSTOMER_TEXT_COLUMNS[1:]])
PURCHASE_COLUMN_PROFILE_SQL = _profile_sql("purchase_feed", [
    ("id", "coalesce(CAST(id AS VARCHAR), '')"),
    ("customer_id", "coalesce(CAST(customer_id AS VARCHAR), '')"),
    ("product_name", "coalesce(product_name, '')"),
    ("price", "CASE WHEN price IS NULL OR isnan(price) THEN '' ELSE CAST(price AS VARCHAR) END"),
    ("quantity", "coalesce(CAST(quantity AS VARCHAR), '')")])
APPROX_COLUMN_PROFILE_EXACT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT v) AS DOUBLE) AS approx_distinct FROM "
    f"(SELECT NULLIF(coalesce(CAST({c} AS VARCHAR), ''), '') AS v FROM customer_feed)"
    for c in CUSTOMER_TEXT_COLUMNS)
