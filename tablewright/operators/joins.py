"""Equi-joins that keep both sides' colliding columns apart, and joins that spread frequent keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent keys that a join treats apart, at most.
MOST_HOT = 1000


def join_with_suffixes(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                       how: str = "inner",
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Join on ``left_on == right_on`` and rename columns present on both sides.

    A column name found on both sides gets ``suffixes[0]`` on the left and
    ``suffixes[1]`` on the right; left columns come first.  The join itself is
    a plain equality, so Catalyst chooses broadcast or sort-merge by size and
    adaptive execution splits a skewed key at run time.
    """
    common = set(left.columns) & set(right.columns)
    same_key = left_on == right_on

    def rename(df, suffix, key):
        return df.select(*[
            F.col(c).alias(c + suffix) if c in common and not (same_key and c == key)
            else F.col(c) for c in df.columns])

    lk = left_on + suffixes[0] if left_on in common and not same_key else left_on
    rk = right_on + suffixes[1] if right_on in common and not same_key else right_on
    l2 = rename(left, suffixes[0], left_on)
    r2 = rename(right, suffixes[1], right_on)
    if same_key:
        return l2.join(r2, on=left_on, how=how)
    return l2.join(r2, l2[lk] == r2[rk], how)


def hot_keys(df: DataFrame, key: str) -> dict:
    """The keys that hold more than one task's even share of the rows, with their number of such shares.

    One sketch finds them, so no key is exchanged.  There are fewer of them than
    shuffles have partitions.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top = F.call_function("approx_top_k", F.col(key), F.lit(min(tasks, MOST_HOT)), F.lit(10 * MOST_HOT))
    rows, found = df.where(F.col(key).isNotNull()).agg(F.count("*"), top).first()
    return {r["item"]: math.ceil(r["count"] * tasks / rows) for r in found or [] if r["count"] * tasks > rows}


def join_spread(left: DataFrame, right: DataFrame, key: str, hot: dict, how: str = "inner") -> DataFrame:
    """Join on ``key`` with the rows of each ``hot`` key spread over as many tasks as ``hot`` gives it shares.

    The right side's rows of such a key are repeated once for each share, so it
    should hold few rows of one key.  Rows of ``left`` without a key match nothing
    and are spread as well.  ``how`` is ``inner`` or ``left``.
    """
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.lit(1)
    if hot:
        listed = F.create_map(*[F.lit(x) for item in hot.items() for x in item])
        shares = F.coalesce(F.try_element_at(listed, F.col(key)), F.lit(1))
    place = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.when(F.col(key).isNull(), tasks).otherwise(shares)).cast("int")
    pieces = right.where(F.col(key).isNotNull()).withColumn("_share", F.explode(F.sequence(F.lit(0), shares - 1)))
    return left.withColumn("_share", place).join(pieces, [key, "_share"], how).drop("_share")
