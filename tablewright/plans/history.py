"""Customer records over time, from a feed that re-sends them in later batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.cleaning import exact_line_total
from tablewright.operators.joins import hot_keys, join_spread
from tablewright.plans.feeds import clean_customer_rows, clean_purchase_rows
from tablewright.plans.sqltext import CUSTOMERS_COMPLETE, PURCHASES_COMPLETE
from tablewright.sources.tables import read_table

STATE = ["name", "email", "ip_address", "city", "country"]


def record_per_batch(customers: DataFrame, columns: list[str]) -> DataFrame:
    """(id, batch, record): each customer's latest row in a batch, ties to the greatest values."""
    latest = F.max(F.struct("loaded_at", *columns))
    return (customers.groupBy("id", "batch").agg(latest.alias("latest"))
            .select("id", "batch", F.struct(*[F.col(f"latest.{c}").alias(c) for c in columns]).alias("record")))


def customer_change_history(spark: SparkSession, source: str) -> DataFrame:
    """Each state a customer's record has had, with the first version that holds it and the next change."""
    by_batch = Window.partitionBy("id").orderBy("batch")
    states = record_per_batch(read_table(spark, source, "customer_feed"), STATE)
    changes = (states.withColumn("before", F.lag("record").over(by_batch))
               .where(~F.col("record").eqNullSafe(F.col("before"))))
    return changes.select("id", "record.*", F.col("batch").alias("valid_from"),
                          F.lead("batch").over(by_batch).alias("valid_to"))


def purchases_with_customer_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Each clean purchase with the customer record that was current when it arrived.

    That is the record of the latest batch up to the purchase's own, else the
    customer's first.  A customer's records (one for each batch at most) travel
    as one array, so the join is by id alone and never multiplies a purchase.  The
    purchases of very frequent customers are spread over several tasks.
    """
    records = (record_per_batch(clean_customer_rows(spark, source), ["name", "email", "country"])
               .groupBy(F.col("id").alias("customer_id"))
               .agg(F.array_sort(F.collect_list(F.struct("batch", "record"))).alias("records")))
    purchases = clean_purchase_rows(spark, source)
    joined = join_spread(purchases, records, "customer_id", hot_keys(purchases, "customer_id"))
    earlier = F.filter("records", lambda r: r["batch"] <= F.col("batch"))
    current = F.coalesce(F.try_element_at(earlier, F.lit(-1)), F.col("records")[0])
    return joined.withColumn("current", current).select(
        F.col("id").alias("purchase_id"), "current.record.name", "current.record.email", "current.record.country",
        "product_name", "price", "quantity", exact_line_total("price", "quantity").alias("total_price"))


# DuckDB cross-checks.
CUSTOMER_CHANGE_HISTORY_SQL = """
WITH s AS (SELECT *, {'a': name, 'b': email, 'c': ip_address, 'd': city, 'e': country} AS r FROM customer_feed
  QUALIFY row_number() OVER (PARTITION BY id, batch ORDER BY loaded_at DESC, name DESC NULLS LAST,
    email DESC NULLS LAST, ip_address DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST) = 1),
c AS (SELECT * FROM s QUALIFY r IS DISTINCT FROM lag(r) OVER (PARTITION BY id ORDER BY batch))
SELECT id, name, email, ip_address, city, country, batch AS valid_from,
  lead(batch) OVER (PARTITION BY id ORDER BY batch) AS valid_to FROM c
"""
PURCHASES_WITH_CUSTOMER_AS_OF_SQL = f"""
WITH c AS (SELECT * FROM customer_feed WHERE {CUSTOMERS_COMPLETE} QUALIFY row_number() OVER (
    PARTITION BY id, batch ORDER BY loaded_at DESC, name DESC, email DESC, country DESC) = 1),
p AS (SELECT *, row_number() OVER () AS n FROM purchase_feed WHERE {PURCHASES_COMPLETE})
SELECT p.id AS purchase_id, c.name, c.email, c.country, p.product_name, p.price, p.quantity,
  CAST(CAST(p.price AS DECIMAL(18,2)) * p.quantity AS DOUBLE) AS total_price
FROM p JOIN c ON c.id = p.customer_id QUALIFY row_number() OVER (PARTITION BY p.n ORDER BY
  c.batch > p.batch, CASE WHEN c.batch <= p.batch THEN -c.batch ELSE c.batch END) = 1
"""
