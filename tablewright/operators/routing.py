"""Route rows to named branches by an exact value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_label(column: str | Column, routes: dict[str, str]) -> Column:
    """The branch whose value equals ``column`` exactly, else null.

    ``routes`` maps a value to a branch name.  Matching is case- and
    space-sensitive, and a null value picks no branch.
    """
    c = F.col(column) if isinstance(column, str) else column
    expr = None
    for value, name in routes.items():
        expr = (F.when(c == F.lit(value), F.lit(name)) if expr is None
                else expr.when(c == F.lit(value), F.lit(name)))
    return expr if expr is not None else F.lit(None).cast("string")


def counts_per_route(df: DataFrame, route_col: str, names: list[str],
                     other: str | None = None) -> DataFrame:
    """Rows per branch for every name in ``names`` (zeros included), in one pass.

    Rows without a branch count under ``other`` when it is given.
    """
    r = F.col(route_col)
    aggs = [F.count_if(r == F.lit(n)).alias(f"c{i}") for i, n in enumerate(names)]
    labels = list(names)
    if other is not None:
        aggs.append(F.count_if(r.isNull()).alias(f"c{len(names)}"))
        labels.append(other)
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("route"), F.col(f"c{i}").alias("n"))
                                for i, n in enumerate(labels)])).alias("r")
    return wide.select(rows).select("r.route", "r.n")
