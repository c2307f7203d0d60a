"""The missing-cell rule used when cleaning raw feeds.

A cell is missing when it is null, a floating-point NaN, or a text that equals
one of the tokens pandas' CSV reader treats as missing by default.  The match is
exact: case and surrounding white space count, so ' NA', 'na' and '-' are values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# Texts read as missing by pandas.read_csv by default, in its documented order.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)


def is_missing(column: str | Column, data_type) -> Column:
    """True when the cell is missing under the rule above; never null."""
    c = F.col(column) if isinstance(column, str) else column
    if isinstance(data_type, StringType):
        return c.isNull() | c.isin(*NA_TOKENS)
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def any_missing(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when any of ``columns`` (all by default) holds a missing cell."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = columns if columns is not None else list(fields)
    return reduce(lambda a, b: a | b, [is_missing(n, fields[n]) for n in names])


def complete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows with no missing cell in ``columns`` (all by default).

    This is a narrow filter: it fuses with the scan and its null checks reach
    the Parquet reader as pushed filters.
    """
    return df.where(~any_missing(df, columns))
