"""Column limits of a typed table, checked before a load.

Parquet catalog tables accept ``NOT NULL`` without enforcing it and do not
check every limit the same way a database does, so a load is checked first:
each rule becomes a boolean column, and one aggregation counts the rows that
break each rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1


@dataclass
class Rule:
    """A named limit; ``broken`` is true for a row that violates it."""
    name: str
    broken: Column


def length_over(columns: list[str], limit: int) -> Column:
    """True when any of ``columns`` has more than ``limit`` characters."""
    out = F.lit(False)
    for c in columns:
        out = out | F.coalesce(F.length(F.col(c)) > limit, F.lit(False))
    return out


def decimal_overflow(column: str, precision: int, scale: int) -> Column:
    """True when the value rounded half-up to ``scale`` decimals does not fit."""
    bound = 10.0 ** (precision - scale)
    return F.coalesce(F.abs(F.round(F.col(column), scale)) >= F.lit(bound), F.lit(False))


def int32_overflow(columns: list[str]) -> Column:
    """True when any of ``columns`` lies outside the 32-bit integer range."""
    out = F.lit(False)
    for c in columns:
        v = F.col(c)
        out = out | F.coalesce((v < INT32_MIN) | (v > INT32_MAX), F.lit(False))
    return out


def violation_counts(df: DataFrame, rules: list[Rule], group_col: str,
                     groups: list[str]) -> DataFrame:
    """Rows breaking each rule per group, every (group, rule) pair present.

    All counts come from one aggregation, so the check costs one scan.
    """
    g = F.col(group_col)
    aggs, labels = [], []
    for gi, group in enumerate(groups):
        for ri, rule in enumerate(rules):
            aggs.append(F.count_if((g == F.lit(group)) & rule.broken).alias(f"v{gi}_{ri}"))
            labels.append((group, rule.name, f"v{gi}_{ri}"))
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(grp).alias("table_name"), F.lit(rn).alias("rule"),
                 F.col(alias).alias("violations")) for grp, rn, alias in labels])).alias("r")
    return wide.select(rows).select("r.table_name", "r.rule", "r.violations")
