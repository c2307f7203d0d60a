"""Build small input tables for tests: each call writes Parquet tables under a
fresh folder, with the declared schemas, and returns the folder."""

from __future__ import annotations

import datetime as dt
import tempfile

from tablewright.sources.tables import SCHEMAS, table_path

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC timestamp from 'YYYY-MM-DD HH:MM:SS'."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


def write_tables(spark, tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    folder = folder or tempfile.mkdtemp(prefix="tw-tables-")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(table_path(folder, name))
    return folder


def customer(id_, name="Ann", email="a@x.org", ip="10.0.0.1", city="Oslo", country="Norway",
             batch=1, loaded="2026-01-05 00:00:00"):
    return (id_, name, email, ip, city, country, batch, ts(loaded))


def purchase(id_, customer_id, product="Tea, green", price=1.5, quantity=1, batch=1,
             loaded="2026-01-05 00:00:00"):
    return (id_, customer_id, product, price, quantity, batch, ts(loaded))


def attempt(attempt_id, dag="d", task="t", run="r1", run_type="scheduled", try_number=1,
            state="success", queue="default", worker="w1", scheduled="2026-01-05 00:00:00",
            start="2026-01-05 00:00:01", end="2026-01-05 00:00:05", logged="2026-01-05 00:00:06"):
    return (attempt_id, dag, task, run, run_type, try_number, state, queue, worker,
            ts(scheduled), ts(start) if start else None, ts(end) if end else None, ts(logged))


def event(event_id, dataset, version=1, producer="p", at="2026-01-05 00:00:00"):
    return (event_id, dataset, version, f"/lake/{dataset}/v{version}", producer, ts(at))


def at(text: str) -> dt.datetime:
    """A collected timestamp: naive, in the session's UTC zone."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
