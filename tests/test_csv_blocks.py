"""Large CSV files read in blocks give the rows that reading them whole gives."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.functions.schema import schema_of
from tablewright.plans import files
from tablewright.sources import csv, csv_blocks

SCHEMA = schema_of("id BIGINT, name STRING, note STRING")


@pytest.fixture
def small_blocks(spark, monkeypatch):
    """Make every file a large one, and blocks a few hundred bytes."""
    monkeypatch.setattr(csv, "LARGE_FILE_BYTES", 0)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def odd_rows():
    notes = ["plain", "a, comma", 'a "quoted" word', "two\nlines", "\n\n", '"', '""\n"', "x\r\ny", " padded ", "", None, "é, ü\n",
             '",\n"', "many\n" * 200]
    return [(i, f"n{i}" if i % 5 else None, notes[i % len(notes)]) for i in range(400)]


def test_blocks_give_the_rows_written(spark, tmp_path, small_blocks):
    table = spark.createDataFrame(odd_rows(), SCHEMA)
    csv.write_csv(table.coalesce(2), str(tmp_path / "t"))
    back = csv.read_csv_typed(spark, str(tmp_path / "t"), SCHEMA)
    lines = csv_blocks.read_lines(spark, str(tmp_path / "t"))
    assert lines.select("file", "start").distinct().count() > 20 and lines.rdd.getNumPartitions() > 20
    written = table.withColumn("note", F.nullif("note", F.lit("")))  # empty cells read back as null
    assert sorted(map(str, back.collect())) == sorted(map(str, written.collect()))
    cells = csv.read_csv_text(spark, str(tmp_path / "t")).orderBy("_row").collect()
    ids = [int(r.id) for r in cells]
    assert sorted(ids) == list(range(400)) and sum(b != a + 1 for a, b in zip(ids, ids[1:])) <= 1
    typed = csv.read_csv_inferred(spark, str(tmp_path / "t"))
    assert [t for _, t in typed.dtypes] == ["bigint", "string", "string"] and typed.count() == 400


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_foreign_files_read_alike_in_blocks_and_whole(spark, tmp_path, monkeypatch, small_blocks, end):
    lines = ["id,name,note"] + [f'{i},5" pipe,"a{end}b ""{i}"""' if i % 3 else f'{i},"x, y",' for i in range(200)]
    (tmp_path / "f.csv").write_bytes((end.join(lines) + end + end).encode())
    blocks = sorted(map(str, csv.read_csv_typed(spark, str(tmp_path / "f.csv"), SCHEMA).collect()))
    monkeypatch.setattr(csv, "LARGE_FILE_BYTES", 1 << 30)
    assert len(blocks) == 200
    assert blocks == sorted(map(str, csv.read_csv_typed(spark, str(tmp_path / "f.csv"), SCHEMA).collect()))


def test_line_functions_chain():
    rng = np.random.default_rng(0)
    for _ in range(50):
        shut, opened = rng.random((2, 30)) < 0.5
        for before in (False, True):
            state, expected = before, []
            for a, b in zip(shut, opened):
                state = bool(b if state else a)
                expected.append(state)
            assert csv_blocks.open_after(shut, opened, before).tolist() == expected


def test_types_follow_from_all_cells(spark, tmp_path):
    head = "whole,number,truth,suffix,padded,large,none,mixed"
    rows = ["1,1.5,true,10D, 12,99999999999999999999,NA,1", "-2,3,FALSE,5f,7,1,,true", "NaN,1e3,null,1,1,2,,x"]
    (tmp_path / "t.csv").write_text("\n".join([head, *rows]) + "\n")
    typed = files.import_csv(spark, str(tmp_path / "t.csv"), str(tmp_path / "out"))
    assert [t for _, t in typed.dtypes] == ["bigint", "double", "boolean", "string", "string", "double", "bigint", "string"]
    assert sorted(r.padded for r in typed.collect()) == [" 12", "1", "7"]
    view = files.cell_view(spark, str(tmp_path / "t.csv")).orderBy("line").collect()
    assert [(r.line, r.none, r.empty_cells) for r in view] == [(1, "NA", []), (2, "", ["none"]), (3, "", ["none"])]
    assert typed.where(F.col("truth").isNull()).count() == 1
