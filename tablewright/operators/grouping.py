"""Counting by key and ordering the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_count(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per non-null ``key`` value, in a column called ``name``.

    The count is combined map-side before the shuffle, so a hot key costs one
    partial row per input partition.
    """
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def sort_desc(df: DataFrame, column: str, tie_break: str | None = None) -> DataFrame:
    """Sort by ``column`` descending, ties by ``tie_break`` ascending."""
    order = [F.col(column).desc()]
    if tie_break:
        order.append(F.col(tie_break).asc())
    return df.orderBy(*order)
