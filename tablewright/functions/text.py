"""Rendering typed values as text, and guessing a type from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that Python's int() and float() accept (ASCII forms), used to guess
# a column's type from its first value.
INT_PATTERN = r"^\s*[+-]?\d+(_\d+)*\s*$"
FLOAT_PATTERN = (r"(?i)^\s*[+-]?((\d+(_\d+)*(\.(\d+(_\d+)*)?)?|\.\d+(_\d+)*)"
                 r"(e[+-]?\d+(_\d+)*)?|inf(inity)?|nan)\s*$")


def guess_type(text: str | Column) -> Column:
    """'int', 'float' or 'str' for a text value; null when the value is null."""
    t = F.col(text) if isinstance(text, str) else text
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(t.rlike(INT_PATTERN), F.lit("int"))
            .when(t.rlike(FLOAT_PATTERN), F.lit("float"))
            .otherwise(F.lit("str")))


def integer_text(value: str | Column) -> Column:
    """Plain decimal digits ('-' for negatives); '' for null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(v.cast("string"), F.lit(""))


def price_text(value: str | Column) -> Column:
    """The shortest decimal that reads back to the same double, with a digit
    after the point (16.1, 5.0); '' for null or NaN.

    A value that is exactly a two-decimal number prints as that number with
    one trailing zero removed; any other value falls back to Spark's text.
    """
    v = F.col(value) if isinstance(value, str) else value
    two = v.cast("decimal(38,2)")
    exact = two.cast("double") == v
    short = F.regexp_replace(two.cast("string"), r"(\.\d)0$", "$1")
    return (F.when(v.isNull() | F.isnan(v), F.lit(""))
            .when(exact, short)
            .otherwise(v.cast("string")))
