"""Which products the same people buy.

Most buyers have few products, so their pairs are simply counted.  A reseller
may have bought nearly everything, and listing its pairs would cost the square of
the catalogue.  Such buyers are compared through groups of products instead: all
products that the same large buyers bought share their counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.identity import consecutive_ids
from tablewright.plans.feeds import clean_purchase_rows
from tablewright.plans.sqltext import PURCHASES_COMPLETE

# From this many different products on, a buyer counts as a large one.
LARGE_BUYER = 500
PARTNERS = 5
# Counts of large buyers that two teams share are sent to every task up to so many.
MOST_SENT = 200_000


def first_by(rows: DataFrame, keys: list[str], order: list, most: int) -> DataFrame:
    """The first ``most`` rows of each group, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= most)


def number_products(bought: DataFrame, large_buyers: DataFrame) -> DataFrame:
    """Every product with its number ``id`` in order of names, and the ``buyers`` among the large ones, numbered by ``team``.

    Products with the same large buyers have the same team; those without any have team 0.
    """
    products = (bought.join(large_buyers.withColumn("large", F.col("buyer")), "buyer", "left").groupBy("product")
                .agg(F.array_sort(F.collect_list("large")).alias("buyers"))).checkpoint()
    teams = consecutive_ids(products.where(F.size("buyers") > 0).select("buyers").distinct(), ["buyers"], id_col="team", checkpoint=lambda d: d.checkpoint())
    return (consecutive_ids(products, ["product"], checkpoint=lambda d: d.checkpoint()).join(teams, "buyers", "left")
            .select("product", F.col("id").cast("int"), "buyers", F.coalesce("team", F.lit(0)).cast("int").alias("team")).checkpoint())


def most_bought_together(bought: DataFrame, partners: int = PARTNERS, large: int = LARGE_BUYER) -> DataFrame:
    """The ``partners`` products that most buyers of each ``product`` also bought: product, rank, other, common.

    ``bought`` holds each pair of ``buyer`` and ``product`` once, without nulls.
    Ties go to the smaller product.  ``large`` changes the way, not the result.
    """
    large_buyers = bought.groupBy("buyer").count().where(F.col("count") >= large).select("buyer").checkpoint()
    products = number_products(bought, large_buyers)
    best_first = [F.desc("common"), "other"]

    # How many large buyers two teams share, in both directions and with themselves.
    members = products.where("team > 0").select("team", "buyers").distinct().select("team", F.explode("buyers").alias("buyer"))
    overlaps = (members.join(members.withColumnRenamed("team", "other_team"), "buyer")
                .groupBy("team", "other_team").agg(F.count("*").alias("both")).checkpoint())

    # Pairs are far more than purchases, so they are never exchanged.  Products are dealt to shelves instead, and each
    # shelf, which is one task, gets the whole baskets that hold any of its products.
    tasks = int(bought.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    item, shelf = F.struct("id", "team"), F.pmod(F.xxhash64("id"), F.lit(tasks)).cast("int").alias("shelf")
    held = bought.join(large_buyers, "buyer", "left_anti").join(products, "product").select("buyer", "id", "team", shelf)
    baskets = (held.repartition(tasks, "buyer").groupBy("buyer", "shelf").agg(F.collect_list(item).alias("own"))
               .groupBy("buyer").agg(F.collect_list(F.struct("shelf", "own")).alias("parts"))
               .select(F.flatten("parts.own").alias("basket"), F.inline("parts")))
    pairs = (baskets.repartitionById(tasks, F.col("shelf")).select("shelf", F.explode("own").alias("own"), "basket")
             .select("shelf", "own", F.explode("basket").alias("partner"))
             .select("shelf", "own.id", "own.team", F.col("partner.id").alias("other"), F.col("partner.team").alias("other_team"))
             .where("id != other").groupBy("shelf", "id", "team", "other", "other_team").agg(F.count("*").alias("shared")))
    both = F.broadcast(overlaps) if overlaps.count() <= MOST_SENT else overlaps
    by_small = (pairs.join(both, ["team", "other_team"], "left")
                .select("shelf", "id", "other", (F.col("shared") + F.coalesce("both", F.lit(0))).alias("common")))

    # The best of a team by large buyers alone: one more than needed, as a product is not its own partner.
    # A product left out here can only be among the best through small buyers, and then it is in the other list.
    leading = first_by(products.where("team > 0"), ["team"], ["id"], partners + 1).select(F.col("team").alias("other_team"), F.col("id").alias("other"))
    leading = first_by(overlaps.withColumnRenamed("both", "common").join(leading, "other_team"), ["team"], best_first, partners + 1)
    by_large = products.select("id", "team").join(leading, "team").where("id != other").select("id", "other", "common")

    best = first_by(by_small, ["shelf", "id"], best_first, partners).drop("rank", "shelf").unionByName(by_large)
    best = first_by(best.groupBy("id", "other").agg(F.max("common").alias("common")), ["id"], best_first, partners)
    names = products.select("id", "product")
    return (best.join(names, "id").join(names.toDF("other", "other_product"), "other")
            .select("product", "rank", F.col("other_product").alias("other"), "common"))


def products_also_bought(spark: SparkSession, source: str) -> DataFrame:
    """For every product, the five others that most of its buyers also bought."""
    bought = clean_purchase_rows(spark, source).select(F.col("customer_id").alias("buyer"), F.col("product_name").alias("product")).distinct()
    return most_bought_together(bought).toDF("product_name", "rank", "other_product_name", "common_buyers")


# DuckDB cross-check.
PRODUCTS_ALSO_BOUGHT_SQL = (
    f"WITH b AS (SELECT DISTINCT customer_id, product_name FROM purchase_feed WHERE {PURCHASES_COMPLETE}), "
    "p AS (SELECT x.product_name, y.product_name AS other_product_name, count(*) AS common_buyers FROM b x JOIN b y "
    "ON x.customer_id = y.customer_id AND x.product_name <> y.product_name GROUP BY ALL) "
    "SELECT product_name, CAST(row_number() OVER (PARTITION BY product_name ORDER BY common_buyers DESC, other_product_name) AS INT) "
    "AS rank, other_product_name, common_buyers FROM p QUALIFY rank <= 5")
