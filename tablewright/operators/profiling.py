"""Column profiles of a table read as text.

For each column: a type guessed from the first row's value, the exact number
of distinct non-empty texts, the first ``max_values`` of them in code-point
order, and the number of empty cells.  Values compare as raw text, so '1' and
'1.0', or 'NA' and ' ', are different values.

The table is unpivoted once into (column, value) pairs and reduced to distinct
pairs, each with its first row position, which are checkpointed.  Every
statistic comes from that reduced table; the sorted sample keeps only
``max_values`` per column and hash bucket before the final shuffle, so a column with as many values as rows
never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.text import guess_type
from tablewright.session import checkpoint_root


def unpivot_text(df: DataFrame, columns: list[str], position: str) -> DataFrame:
    """(position, column_index, column_name, value) for every cell of ``columns``."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("column_index"), F.lit(c).alias("column_name"),
                 F.col(c).alias("value")) for i, c in enumerate(columns)])).alias("cell")
    return df.select(F.col(position).alias("position"), cells).select(
        "position", "cell.column_index", "cell.column_name", "cell.value")


def column_profile(df: DataFrame, columns: list[str], position: str,
                   max_values: int = 50) -> DataFrame:
    """Profile text ``columns`` of ``df``; ``position`` orders rows as stored.

    Empty means null or ''.  Returns position, column_name, data_type,
    distinct_count, distinct_values, truncated and empty_count.
    """
    checkpoint_root(df.sparkSession)
    cells = unpivot_text(df, columns, position)
    pairs = (cells.groupBy("column_index", "column_name", "value")
             .agg(F.min("position").alias("first_pos"), F.count(F.lit(1)).alias("n")).checkpoint())
    empty = F.col("value").isNull() | (F.col("value") == "")
    stats = pairs.groupBy("column_index", "column_name").agg(
        F.min_by("value", "first_pos").alias("first_value"),
        F.count_if(~empty).alias("distinct_count"),
        F.coalesce(F.sum(F.when(empty, F.col("n"))), F.lit(0)).alias("empty_count"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = Window.partitionBy("column_index", F.pmod(F.xxhash64("value"), F.lit(parts))).orderBy("value")
    order = Window.partitionBy("column_index").orderBy("value")
    sample = (pairs.where(~empty).select("column_index", "value", F.row_number().over(near).alias("_near"))
              .where(F.col("_near") <= max_values).withColumn("_rank", F.row_number().over(order))
              .where(F.col("_rank") <= max_values)
              .groupBy("column_index")
              .agg(F.array_join(F.array_sort(F.collect_list("value")), ", ").alias("distinct_values")))
    return (stats.join(sample, "column_index", "left")
            .select(F.col("column_index").cast("int").alias("position"), "column_name",
                    F.coalesce(guess_type(F.coalesce("first_value", F.lit(""))), F.lit("str"))
                    .alias("data_type"),
                    "distinct_count",
                    F.coalesce("distinct_values", F.lit("")).alias("distinct_values"),
                    (F.col("distinct_count") > max_values).alias("truncated"),
                    "empty_count"))


def approx_distinct_text(df: DataFrame, columns: list[str], lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-empty texts per column, in one scan.

    Each column feeds a mergeable HLL sketch of 2^``lg_k`` slots (about 0.8%
    error at the default); small columns are counted exactly.
    """
    aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(c) != "", F.col(c)), lg_k))
            .alias(f"a{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                        F.col(f"a{i}").cast("double").alias("approx_distinct"))
                               for i, c in enumerate(columns)])).alias("r")
    return wide.select(rows).select("r.column_name", "r.approx_distinct")
