"""Carry a table between two steps as distributed JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def write_json_stage(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON-lines part files, one record per row."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_json_stage(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON stage with an explicit schema; nothing is inferred."""
    return (spark.read.schema(schema).options(**JSON_OPTIONS)
            .option("mode", "FAILFAST").json(path))
