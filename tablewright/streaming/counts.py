"""Clean-customer country counts kept current as customer rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.missing import complete_rows
from tablewright.session import run_folder
from tablewright.sources.tables import stream_glob, stream_table
from tablewright.streaming.runner import run_to_end, start


def start_country_counts(spark: SparkSession, input_path: str, table: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Running counts per country; after every micro-batch the complete,
    updated counts replace ``table`` (a replayed batch rewrites the same rows)."""
    stream = complete_rows(stream_table(spark, input_path, "customer_feed", max_files_per_trigger))
    counts = stream.groupBy("country").agg(F.count(F.lit(1)).alias("count"))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return start(counts, None, checkpoint, output_mode="complete", foreach_batch=replace,
                 available_now=available_now)


def country_counts_stream(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Stream the customer feed into running country counts; return the counts."""
    out = out or run_folder(spark, "country_counts_stream")
    run_to_end(start_country_counts(spark, stream_glob(source, "customer_feed"), f"{out}/counts",
                                    f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/counts").select("country", "count")
