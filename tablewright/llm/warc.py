"""Web archives: write a transaction per page, read records back, assemble captures.

Each capture is a request, a response and a metadata record; the first and last
name the response in ``WARC-Concurrent-To``.  A payload that another page had
before is stored once: later captures are revisit records that name its digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import checkpoint_root, run_folder

VERSION_LINE = "WARC/1.1\r\n"
RESPONSE = "application/http;msgtype=response"
# The profile of a revisit record whose payload is that of an earlier response.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Shorter payloads are stored again each time.
REVISIT_BYTES = 100
RECORD = "record_id STRING, type STRING, concurrent_to STRING, payload_digest STRING, payload BINARY"


def record(kind: str, record_id: Column, content: str, headers: list[tuple[str, Column]], block: Column) -> Column:
    """The text of one record, dated now; headers whose value is null are left out."""
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    headers = [("WARC-Date", now), ("Content-Type", F.lit(content)), *headers]
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers]
    return F.concat(
        F.lit(f"{VERSION_LINE}WARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:"), record_id, F.lit(">\r\n"),
        *[F.coalesce(line, F.lit("")) for line in lines],
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n"))


def header_value(text: str) -> Column:
    """A text made fit for a header line."""
    return F.replace(F.replace(F.replace(F.col(text), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
                     F.lit(" "), F.lit("%20"))


def write_archive(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as gzip archives at ``path``, a transaction per row.

    A null ``html`` is an empty payload, a null ``url`` leaves out the target.
    Of pages with equal payloads of at least ``REVISIT_BYTES``, the smallest id
    is a response and the others revisit it.  Rows that repeat an id are
    archived each; a null id comes after all others.
    """
    body = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", body.alias("body"), F.sha2(body.cast("binary"), 256).alias("digest"))
    first = (rows.where(F.octet_length("body") >= REVISIT_BYTES)
             .groupBy(F.col("digest").alias("seen digest"))
             .agg(F.min("page_id").alias("first page"), F.count("*").alias("copies")).where("copies > 1"))
    rows = (rows.join(first, F.col("digest") == F.col("seen digest"), "left")
            .withColumn("revisit", F.col("copies").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first page")))
            .withColumns({name: F.uuid() for name in ("request id", "response id", "metadata id")}))
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    response = F.concat(F.lit("<urn:uuid:"), F.col("response id"), F.lit(">"))
    target = ("WARC-Target-URI", header_value("url"))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")))
    captured = F.when(F.col("revisit"), record("revisit", F.col("response id"), RESPONSE, [
        ("WARC-Profile", F.lit(SAME_PAYLOAD)), target, digest], http)).otherwise(
        record("response", F.col("response id"), RESPONSE, [target, digest], F.concat(http, F.col("body"))))
    request = record("request", F.col("request id"), "application/http;msgtype=request", [target, ("WARC-Concurrent-To", response)],
                     F.lit("GET / HTTP/1.1\r\n\r\n"))
    fields = F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit(""))
    metadata = record("metadata", F.col("metadata id"), "application/warc-fields", [("WARC-Concurrent-To", response)], fields)
    records = rows.select(F.explode(F.array(request, captured, metadata)).alias("record"))
    # The text writer ends every value with a line feed, which is each record's last byte.
    (records.select(F.left("record", F.length("record") - 1).alias("value"))
     .write.option("compression", "gzip").text(path))


def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from what stands between version lines; a payload may itself hold such lines."""
    separator, kept = VERSION_LINE.encode(), None
    names = ("WARC-Record-ID", "WARC-Type", "WARC-Concurrent-To", "WARC-Payload-Digest")
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])
    for batch in batches:
        rows, size = [], 0
        for part in batch.column(0):
            part = part.as_py()
            if kept is None and not part:
                continue  # what stands before an archive's first record
            kept = part if kept is None else kept + separator + part
            head, found, rest = kept.partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")) if found else {}
            length = int(headers.get("Content-Length", -1))
            if 0 <= length <= len(rest) - 4:
                block = rest[:length]
                if headers["WARC-Type"] in ("response", "revisit"):  # an HTTP header comes first
                    block = block.partition(b"\r\n\r\n")[2]
                rows.append([headers.get(name) for name in names] + [block])
                size, kept = size + length, None
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    if kept is not None:
        raise ValueError(f"an archive ends inside a record: {kept[:80]!r}")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its payload: the HTTP body of a response, the content of other records.

    The files at ``path`` are archives, each of which is read by one task, in order.
    """
    lines = spark.read.option("lineSep", VERSION_LINE).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parse_records, RECORD)


def assemble_captures(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per capture: ``response``, ``request`` and ``metadata``, each a struct of ``columns``.

    Records belong to the response (or revisit) that they name in
    ``concurrent_to``.  A part that is missing is null; of repeated parts the
    smallest is taken.
    """
    part = F.struct(*columns)
    main = F.col("type").isin("response", "revisit")
    return (records.groupBy(F.when(main, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("capture_id"))
            .agg(F.min(F.when(main, part)).alias("response"),
                 F.min(F.when(F.col("type") == "request", part)).alias("request"),
                 F.min(F.when(F.col("type") == "metadata", part)).alias("metadata")))


def archive_and_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives, and tell how each capture was stored.

    Size and digest are those of the full payload; a revisit takes them from
    the response that holds its payload.
    """
    checkpoint_root(spark)
    path = run_folder(spark, "web-archive")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    records = read_records(spark, path).select(
        "record_id", "type", "concurrent_to",
        F.octet_length("payload").cast("long").alias("bytes"),
        F.when(F.col("type") == "revisit", F.replace("payload_digest", F.lit("sha256:"), F.lit("")))
        .otherwise(F.sha2("payload", 256)).alias("digest"),
        F.when(F.col("type") == "metadata", F.regexp_extract(F.col("payload").cast("string"), "page-id: (-?\\d+)", 1))
        .alias("page"))
    captures = assemble_captures(records, ["type", "bytes", "digest", "page"]).select(
        F.when(F.col("metadata.page") != "", F.col("metadata.page").cast("long")).alias("page_id"), "response.*").drop("page")
    captures = captures.checkpoint()
    stored = (captures.where((F.col("type") == "response") & (F.col("bytes") >= REVISIT_BYTES))
              .groupBy(F.col("digest").alias("stored digest"))
              .agg(F.min("page_id").alias("first page"), F.min("bytes").alias("full bytes")))
    revisit = F.col("type") == "revisit"
    return (captures.join(stored, revisit & (F.col("digest") == F.col("stored digest")), "left")
            .select("page_id", F.when(revisit, F.col("full bytes")).otherwise(F.col("bytes")).alias("payload_bytes"),
                    F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
                    F.when(revisit, F.col("first page")).alias("refers_to")))
