"""Row cleaning, casting and derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.missing import complete_rows


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop every row with a missing cell in any of ``columns`` (all by default).

    Run it before any projection: a row lacking only a column that a later step
    discards must still be dropped.
    """
    return complete_rows(df, columns)


def cast_integers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast number columns to 64-bit integers, truncating toward zero.

    Values go through double first, so text such as '1987.0' casts too.  A number
    beyond 64 bits becomes the nearest limit, so that range checks can count it.
    """
    limit = F.lit(float(2 ** 63 - 1024))
    return df.withColumns({c: F.greatest(-limit, F.least(limit, F.col(c).cast("double"))).cast("long") for c in columns})


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove named columns; naming a column that does not exist is an error."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    return df.drop(*columns)


def exact_line_total(price: str | Column, quantity: str | Column,
                     precision: int = 18, scale: int = 2) -> Column:
    """``price`` rounded half-up to ``scale`` decimals times ``quantity``.

    The product is exact decimal arithmetic and only then becomes a double, so
    16.17 x 7 gives 113.19 rather than 113.19000000000001.
    """
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return (p.cast(f"decimal({precision},{scale})") * q).cast("double")
