"""Worker occupancy from task attempts: load, peak concurrency and hourly busy time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.tasklog import duration_s, finished

HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def worker_load(attempts: DataFrame) -> DataFrame:
    """Attempts, finished attempts and busy seconds per (worker, queue)."""
    done = finished()
    return (attempts.where(F.col("worker").isNotNull()).groupBy("worker", "queue").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(done).alias("finished"),
        F.coalesce(F.sum(F.when(done, duration_s())), F.lit(0.0)).alias("busy_s"),
        F.min("start_ts").alias("first_start_ts"),
        F.max("end_ts").alias("last_end_ts")))


def peak_concurrency(attempts: DataFrame, bucket_us: int = 24 * HOUR_US) -> DataFrame:
    """Largest number of a worker's attempts running at one instant, and when first.

    Attempts occupy ``[start_ts, end_ts)``.  Starts add one and ends remove
    one; the net change per (worker, instant) is summed first.  The running
    occupancy is a prefix sum, computed in two levels so that no single task
    has to order all of a busy worker's history: each time bucket sums its
    changes, bucket offsets are a prefix sum over the (few) buckets, and the
    running sum inside each (worker, bucket) adds its offset.
    """
    done = attempts.where(F.col("worker").isNotNull() & finished())
    changes = done.select("worker", F.col("start_ts").alias("ts"), F.lit(1).alias("d")).unionByName(
        done.select("worker", F.col("end_ts").alias("ts"), F.lit(-1).alias("d")))
    net = (changes.groupBy("worker", "ts").agg(F.sum("d").alias("d"))
           .withColumn("bucket", F.floor(F.unix_micros("ts") / F.lit(bucket_us))))
    bucket_sums = net.groupBy("worker", "bucket").agg(F.sum("d").alias("bucket_d"))
    before = Window.partitionBy("worker").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = bucket_sums.withColumn(
        "offset", F.coalesce(F.sum("bucket_d").over(before), F.lit(0))).drop("bucket_d")
    inside = Window.partitionBy("worker", "bucket").orderBy("ts").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = (net.join(offsets, ["worker", "bucket"])
               .withColumn("occupied", F.col("offset") + F.sum("d").over(inside)))
    best = running.groupBy("worker").agg(
        F.max(F.struct(F.col("occupied"), (-F.unix_micros("ts")).alias("neg_us"))).alias("b"))
    peak = F.greatest(F.col("b.occupied"), F.lit(0)).cast("long")
    return best.select(
        "worker", peak.alias("peak"),
        F.when(peak > 0, F.timestamp_micros(-F.col("b.neg_us"))).alias("peak_at"))


def busy_by_hour(attempts: DataFrame) -> DataFrame:
    """Busy seconds per worker and UTC clock hour from the attempts that ran on it.

    Each finished attempt is spread over the hours it touches (a bounded
    fan-out: its duration in hours), then overlaps are summed per hour.
    """
    done = attempts.where(F.col("worker").isNotNull() & finished()
                          & (F.col("end_ts") > F.col("start_ts")))
    s_us, e_us = F.unix_micros("start_ts"), F.unix_micros("end_ts")
    first_h = F.floor(s_us / F.lit(HOUR_US))
    last_h = F.floor((e_us - F.lit(1)) / F.lit(HOUR_US))
    hours = done.select("worker", s_us.alias("s"), e_us.alias("e"),
                        F.explode(F.sequence(first_h, last_h)).alias("h"))
    h_start = F.col("h") * F.lit(HOUR_US)
    overlap = (F.least(F.col("e"), h_start + F.lit(HOUR_US)) - F.greatest(F.col("s"), h_start))
    return (hours.groupBy("worker", "h").agg((F.sum(overlap) / F.lit(1_000_000.0)).alias("busy_s"))
            .where(F.col("busy_s") > 0)
            .select("worker", F.timestamp_micros(F.col("h") * F.lit(HOUR_US)).alias("hour_start"),
                    "busy_s"))


def waiting_by_minute(waits: DataFrame) -> DataFrame:
    """Per queue and UTC minute: how many wait at its start, and the most at any moment of it.

    Each row of ``waits`` waits in ``queue`` from ``queued_ts`` until just before
    ``until_ts``.  Changes are summed by moment, then by minute, so only a queue's
    minutes, not its attempts, are put in order together.
    """
    minute = F.floor(F.col("us") / F.lit(MINUTE_US))
    changes = waits.select("queue", F.unix_micros("queued_ts").alias("us"), F.lit(1).alias("d")).unionByName(
        waits.select("queue", F.unix_micros("until_ts").alias("us"), F.lit(-1).alias("d")))
    moments = changes.groupBy("queue", "us").agg(F.sum("d").alias("d")).withColumn("minute", minute)
    inside = Window.partitionBy("queue", "minute").orderBy("us")
    at_start = F.sum(F.when(F.col("us") == F.col("minute") * MINUTE_US, F.col("d")).otherwise(0))
    minutes = (moments.withColumn("sofar", F.sum("d").over(inside)).groupBy("queue", "minute")
               .agg(F.sum("d").alias("d"), at_start.alias("at_start"), F.max("sofar").alias("most")))
    order = Window.partitionBy("queue").orderBy("minute")
    known = minutes.withColumns({"after": F.sum("d").over(order), "following": F.lead("minute").over(order)})
    before = F.col("after") - F.col("d")
    changed = known.select("queue", "minute", (before + F.col("at_start")).alias("waiting"),
                           (before + F.greatest("at_start", "most")).alias("peak"))
    quiet = (known.where((F.col("after") > 0) & (F.col("following") > F.col("minute") + 1))
             .select("queue", F.explode(F.sequence(F.col("minute") + 1, F.col("following") - 1)).alias("minute"),
                     F.col("after").alias("waiting"), F.col("after").alias("peak")))
    return changed.unionByName(quiet).where("peak > 0").select(
        "queue", F.timestamp_micros(F.col("minute") * MINUTE_US).alias("minute_start"), "waiting", "peak")
