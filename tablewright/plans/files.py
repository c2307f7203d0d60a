"""Jobs over headed CSV files whose column types nobody declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.identity import consecutive_ids
from tablewright.session import checkpoint_root, run_folder
from tablewright.sources.csv import read_csv_inferred, read_csv_text


def import_csv(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Save the CSV files at ``path`` as a table with inferred types; return the saved table.

    Missing-value texts become null.  Types follow from all values of a column.
    """
    out = out or run_folder(spark, "csv_import")
    typed = read_csv_inferred(spark, path)
    typed.write.parquet(out)
    return spark.read.schema(typed.schema).parquet(out)


def cell_view(spark: SparkSession, path: str) -> DataFrame:
    """Every cell of the CSV files at ``path`` as text, by ``line``, with the names of its empty cells."""
    checkpoint_root(spark)
    cells = read_csv_text(spark, path)
    names = [c for c in cells.columns if c != "_row"]
    numbered = consecutive_ids(cells, ["_row"], id_col="line", checkpoint=lambda df: df.checkpoint())
    empty = F.array_compact(F.array(*[F.when(F.col(n) == "", F.lit(n)) for n in names]))
    return numbered.select("line", *names, empty.alias("empty_cells"))
