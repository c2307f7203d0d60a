"""Scan every distinct text once for secrets, and remember what was scanned.

A text's content address is its SHA-256.  The ledger, a Parquet table, holds one
row for each text and rule version that was ever scanned, with what was found,
so later runs scan only texts that are new or were scanned by older rules.
Findings are then joined back to every document that holds the text.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tablewright.llm.arrow_text import map_texts
from tablewright.operators.joins import hot_keys, join_spread
from tablewright.session import run_folder

RULE_VERSION = 1
# Kind, pattern, the group whose length counts, and its least length.
RULES = [
    ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs of hexadecimal digits are found whole, so short ones can be left out at once.
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
KINDS = [kind for kind, *_ in RULES]
FINDINGS = StructType([StructField("findings", ArrayType(StructType(
    [StructField(name, IntegerType()) for name in ("start", "rule", "stop")])))])
LEDGER = StructType([StructField("blob", StringType()), StructField("rule_version", IntegerType()), *FINDINGS])


def find_secrets():
    """A function that lists each text's findings by start, then rule."""
    rules = [(i, re.compile(pattern), group, least) for i, (_, pattern, group, least) in enumerate(RULES)]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("rule", pa.int32()), ("stop", pa.int32())]))

    def scan(column: pa.Array) -> list[pa.Array]:
        out = []
        for text in column.to_pylist():
            spans = [(m.start(), rule, m.end()) for rule, pattern, group, least in rules
                     for m in pattern.finditer(text or "") if m.end(group) - m.start(group) >= least]
            out.append([{"start": a, "rule": rule, "stop": b} for a, rule, b in sorted(spans)])
        return [pa.array(out, kind)]

    return scan


def content_address(text: str) -> Column:
    """The SHA-256 of a text; a null text counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def scan_new_texts(docs: DataFrame, ledger: str, text: str = "text",
                   rule_version: int = RULE_VERSION) -> DataFrame:
    """Scan the texts of ``docs`` that ``ledger`` lacks for ``rule_version``; return its rows for that version.

    ``ledger`` is a folder, created when absent.  New rows are appended in one
    commit, so a failed run adds nothing and can be repeated.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    blobs = docs.select(content_address(text).alias("blob"), F.coalesce(text, F.lit("")).alias("content"))
    scanned = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rule_version") == rule_version)
    unseen = blobs.join(scanned.select("blob"), "blob", "left_anti").dropDuplicates(["blob"])
    found = map_texts(unseen, ["content"], ["blob"], FINDINGS, find_secrets)
    (found.select("blob", F.lit(rule_version).alias("rule_version"), "findings")
     .write.mode("append").parquet(ledger))
    return (spark.read.schema(LEDGER).parquet(ledger)
            .where(F.col("rule_version") == rule_version).dropDuplicates(["blob"]))


def find_in_documents(docs: DataFrame, ledger: str, text: str = "text",
                      carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``findings``: start, rule (an index of ``KINDS``) and stop of each secret, in code points.

    A null or empty text has none.  Repeated rows and texts get the same
    findings and are all kept; a column already named ``findings`` is replaced.
    The documents of a text that very many share are joined in several tasks.
    """
    found = scan_new_texts(docs, ledger, text).select("blob", "findings")
    carry = [c for c in (docs.columns if carry is None else carry) if c.lower() != "findings"]
    rows = docs.select(F.struct(*carry).alias("document"), content_address(text).alias("blob"))
    return join_spread(rows, found, "blob", hot_keys(rows, "blob"), "left").select("document.*", "findings")


def spans_text(findings: Column) -> Column:
    """``kind:start:end`` of each finding, comma-joined."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", kinds[f.rule], f.start, f.stop)), ",")


def count_of_kind(findings: Column, rule: int) -> Column:
    """How many findings are of the kind ``KINDS[rule]``."""
    return F.size(F.filter(findings, lambda finding: finding.rule == rule)).cast("long")


def redact(findings: Column, text: Column) -> Column:
    """``text`` with each found secret replaced by ``[kind]``; overlapping ones by the first."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    state = F.aggregate(
        findings, begin,
        lambda s, f: F.when(f.start < s.at, F.struct(s.done.alias("done"), F.greatest(s.at, f.stop).alias("at")))
        .otherwise(F.struct(F.concat(s.done, F.substring(text, s.at + 1, f.start - s.at), F.lit("["), kinds[f.rule],
                                     F.lit("]")).alias("done"), f.stop.alias("at"))))
    return F.when(F.size(findings) > 0, F.concat(state.done, F.substring(text, state.at + 1, F.length(text)))).otherwise(text)


def secrets_by_document(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """For every document, how many secrets of each kind its text holds, and where.

    With the ``ledger`` of an earlier run only texts that it lacks are scanned;
    without one, all are.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_in_documents(docs, ledger or f"{run_folder(spark, 'secret-ledger')}/ledger", carry=["doc_id"])
    counts = [count_of_kind(F.col("findings"), i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    spans = spans_text(F.col("findings"))
    return found.select("doc_id", *counts, F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))
