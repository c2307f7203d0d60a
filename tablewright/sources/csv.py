"""CSV sources and sinks.

Writers keep text exactly: quotes are escaped by doubling, leading and trailing
white space is kept, and timestamps keep their microseconds and zone.  Readers
use the same options so a written table reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType, StringType, StructType

from tablewright.functions.missing import NA_TOKENS
from tablewright.sources.csv_blocks import read_records

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    # Cells may hold line breaks.
    "multiLine": "true",
}
ROWS_PER_FILE = 1_000_000
LARGE_FILE_BYTES = 256 << 20
# Kinds of cells, as bits that add up over a column.
WHOLE, NUMBER, TRUTH, TEXT = 1, 2, 4, 8


def write_csv(df: DataFrame, path: str, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> None:
    """Write ``df`` as headed CSV part files, with no index column."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS).option("emptyValue", '""')
    writer = writer.option("maxRecordsPerFile", ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_cells(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """The rows of headed CSV files by position against ``schema``, with ``_row``, their place in the files.

    A file over ``LARGE_FILE_BYTES`` is read in blocks by many tasks.  Smaller ones,
    which Spark parses whole because cells may hold line breaks, are a task each.
    """
    options = {**CSV_OPTIONS, **options}
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("length")
    if (files.agg(F.max("length")).first()[0] or 0) <= LARGE_FILE_BYTES:
        return spark.read.schema(schema).options(**options).csv(path).select(
            *[F.col(f"`{n}`") for n in schema.fieldNames()],
            F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
                     F.monotonically_increasing_id()).alias("_row"))
    types = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(schema.fields))
    records = read_records(spark, path).where("start > 0 OR place > 0")  # a file's first record is its header
    # Where records end in CR LF, Spark's own reader shortens that pair inside cells too.
    text = F.when(F.col("text").endswith("\r"), F.regexp_replace(F.regexp_replace("text", r"\r\z", ""), "\r\n", "\n"))
    cells = F.from_csv(F.coalesce(text, F.col("text")), types, options)
    return records.select(cells.alias("cells"), F.struct("file", "start", "place").alias("_row")).select(
        *[F.col(f"cells.c{i}").alias(n) for i, n in enumerate(schema.fieldNames())], "_row")


def text_columns(spark: SparkSession, path: str) -> StructType:
    """The header's names, all as text."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path).schema


def read_csv_typed(spark: SparkSession, path: str, schema: StructType,
                   strict: bool = True) -> DataFrame:
    """Parse a headed CSV by position against a declared schema.

    ``strict`` fails the read on a malformed row instead of nulling it.
    """
    return read_cells(spark, path, schema, mode="FAILFAST" if strict else "PERMISSIVE").drop("_row")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read every cell of a headed CSV as text; empty cells become ''.

    Adds ``_row`` with the row's stored position (file, then row within it),
    so profiles can find the first value of each column.
    """
    schema = text_columns(spark, path)
    cells = read_cells(spark, path, schema)
    return cells.select(*[F.coalesce(F.col(f"`{n}`"), F.lit("")).alias(n) for n in schema.fieldNames()], "_row")


def cell_kind(text: Column) -> Column:
    """What a cell can be, as one bit: a whole number, another number, a truth value or text; null if missing."""
    whole = text.rlike(r"^[+-]?\d+\z") & text.try_cast("long").isNotNull()
    return (F.when(text.isNull(), F.lit(None).cast("int")).when(whole, WHOLE)
            .when(text.rlike(r"(?i)^[+-]?(\d+\.?\d*(e[+-]?\d+)?|\.\d+(e[+-]?\d+)?|inf(inity)?)\z"), NUMBER)
            .when(F.lower(text).isin("true", "false"), TRUTH).otherwise(TEXT))


def type_of_kinds(kinds: int) -> DataType:
    """The narrowest type for a column whose cells have these kinds."""
    if kinds & ~(WHOLE | NUMBER) == 0:
        return DoubleType() if kinds & NUMBER else LongType()
    return BooleanType() if kinds == TRUTH else StringType()


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV and infer each column's type from all its cells.

    Missing-value tokens become null first; then each column becomes long,
    double, boolean or string.  The kinds of cells that a column holds are
    gathered for all columns in one aggregation.  Numbers with blanks around
    them and dates stay text.
    """
    schema = text_columns(spark, path)
    names, raw = schema.fieldNames(), read_cells(spark, path, schema).drop("_row")
    nulled = raw.select(*[F.when(~F.col(f"`{n}`").isin(*NA_TOKENS), F.col(f"`{n}`")).alias(n) for n in names])
    kinds = nulled.agg(*[F.bit_or(cell_kind(F.col(f"`{n}`"))) for n in names]).first() if names else []
    return nulled.select(*[F.col(f"`{n}`").cast(type_of_kinds(k or 0)).alias(n) for n, k in zip(names, kinds)])
