"""Declared schemas of the raw tables and a reader that applies them.

Jobs read every table with its declared schema instead of inferring one, so a
changed or damaged file fails loudly at the scan rather than deep in a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.functions.schema import schema_of

SCHEMAS: dict[str, StructType] = {
    "customer_feed": schema_of(
        "id BIGINT, name STRING, email STRING, ip_address STRING, city STRING, "
        "country STRING, batch BIGINT, loaded_at TIMESTAMP"),
    "purchase_feed": schema_of(
        "id BIGINT, customer_id BIGINT, product_name STRING, price DOUBLE, "
        "quantity BIGINT, batch BIGINT, loaded_at TIMESTAMP"),
    "car_listings": schema_of(
        "registration STRING, car_make STRING, car_model STRING, "
        "car_model_year DOUBLE, color STRING, mileage DOUBLE, price DOUBLE, "
        "transmission STRING, fuel_type STRING, condition STRING, "
        "location STRING, listed_at TIMESTAMP"),
    "task_runs": schema_of(
        "attempt_id BIGINT, dag_id STRING, task_id STRING, run_id STRING, "
        "run_type STRING, try_number INT, state STRING, queue STRING, "
        "worker STRING, scheduled_ts TIMESTAMP, start_ts TIMESTAMP, "
        "end_ts TIMESTAMP, logged_at TIMESTAMP"),
    "queue_entries": schema_of(
        "attempt_id BIGINT, queue STRING, queued_ts TIMESTAMP, withdrawn_ts TIMESTAMP"),
    "sla_policy": schema_of(
        "dag_id STRING, task_id STRING, sla_seconds BIGINT"),
    "dataset_events": schema_of(
        "event_id BIGINT, dataset STRING, version BIGINT, path STRING, "
        "producer_dag STRING, ts TIMESTAMP"),
    "subscriptions": schema_of("consumer STRING, dataset STRING"),
    "accounts": schema_of(
        "user_id BIGINT, username STRING, name STRING, email STRING, age BIGINT, "
        "city STRING, is_active BOOLEAN, created_at TIMESTAMP, batch BIGINT"),
    "user_roles": schema_of("user_id BIGINT, role STRING"),
    "role_grants": schema_of(
        "role STRING, action STRING, resource STRING"),
    "access_requests": schema_of(
        "request_id BIGINT, user_id BIGINT, action STRING, resource STRING, "
        "ts TIMESTAMP"),
    "logins": schema_of(
        "user_id BIGINT, ts TIMESTAMP, succeeded BOOLEAN"),
}

# (application, table, path) of tables found to have all their columns.
_COMPLETE: set[tuple[str, str, str]] = set()

# Columns of each feed in stored order, for jobs that name them.
CUSTOMER_COLUMNS = [f.name for f in SCHEMAS["customer_feed"].fields]
PURCHASE_COLUMNS = [f.name for f in SCHEMAS["purchase_feed"].fields]
CAR_COLUMNS = [f.name for f in SCHEMAS["car_listings"].fields]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    A declared column that the files lack is an error; Parquet would otherwise
    fill it with nulls, and cleaning would then drop every row.  Each path is
    checked once in a session.
    """
    path = table_path(root, name)
    checked = (spark.sparkContext.applicationId, name, path)
    if checked not in _COMPLETE:
        stored = {c.lower() for c in spark.read.parquet(path).columns}
        absent = [c for c in SCHEMAS[name].fieldNames() if c.lower() not in stored]
        if absent:
            raise ValueError(f"table {name} lacks the columns {', '.join(absent)}")
        _COMPLETE.add(checked)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files arriving at ``path`` (a folder or glob) as a stream.

    ``name`` selects the declared schema; streams never infer one.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_glob(root: str, name: str) -> str:
    """A glob that matches table ``name``'s file or folder under ``root``.

    File streams list a folder or a pattern; the glob lets a single stored
    file be consumed as a stream as well.
    """
    return f"{root.rstrip('/')}/{name}.parquet*"
