"""Label access requests allowed or denied as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import access as acl
from tablewright.session import run_folder
from tablewright.sources.tables import read_table, stream_glob, stream_table
from tablewright.streaming.runner import run_to_end, start

AUDIT_COLUMNS = ["request_id", "user_id", "action", "resource", "allowed"]


def start_access_audit(spark: SparkSession, input_path: str, tables: str, audit: str,
                       checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None):
    """Append each arriving request, labelled, to the ``audit`` table.

    Accounts, role assignments and grants are those that ``tables`` holds when
    the stream starts; restart it from its checkpoint to apply changed grants.
    """
    rights = [read_table(spark, tables, name) for name in ("accounts", "user_roles", "role_grants")]
    requests = stream_table(spark, input_path, "access_requests", max_files_per_trigger)
    labelled = acl.label_requests(requests, *rights).select(*AUDIT_COLUMNS)
    return start(labelled, audit, checkpoint, available_now=available_now)


def access_audit_stream(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Stream the request log through the audit; return the audit table."""
    out = out or run_folder(spark, "access_audit_stream")
    run_to_end(start_access_audit(spark, stream_glob(source, "access_requests"), source,
                                  f"{out}/audit", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/audit").select(*AUDIT_COLUMNS)
