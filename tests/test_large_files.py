"""Single large files read in byte ranges, against their rows and the readers that use one task."""

from __future__ import annotations

import json
import random

import pytest

from lakeshape.session import local_path, work_dir
from lakeshape.sources import files, large_files

SCHEMA = "a string, b string, c string"
# Made-up texts that look like ends of records.
ODD = ["", None, '"', '""', "\n", "x\r\ny", "\r", "}", "{", '"}, {"a": "', "\\", '\\"', "\\\\}", "],[", "a,b", " pad ", "😀é", '\n"\n', "plain", "n" * 300]


def rows_of(count):
    drawn = random.Random(count)
    return [(str(i), drawn.choice(ODD), "".join(drawn.choice(ODD) or "" for _ in range(3))) for i in range(count)]


def write(spark, name, text):
    folder = work_dir(spark, "large-files")
    spark.range(1).write.parquet(folder)  # makes the folder
    path = f"{local_path(folder)}/{name}"
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def field(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def found(table):
    return sorted(map(tuple, table.collect()), key=str)


@pytest.mark.parametrize("range_bytes", [61, 1_000, 10**6])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_gives_its_rows_wherever_it_is_divided(spark, range_bytes, line_end):
    rows = rows_of(40 if range_bytes < 100 else 1_000)
    path = write(spark, "t.csv", line_end.join(["a,b,c", *(",".join(map(field, row)) for row in [*rows, *rows[:3]])]) + line_end)
    assert found(large_files.read_large_csv(spark, path, range_bytes=range_bytes)) == sorted([*rows, *rows[:3]], key=str)


@pytest.mark.parametrize("range_bytes", [61, 1_000, 10**6])
@pytest.mark.parametrize("indent", [None, 1])
def test_json_array_gives_its_rows_wherever_it_is_divided(spark, range_bytes, indent):
    rows = rows_of(40 if range_bytes < 100 else 1_000)
    nested = [{"a": a, "b": b, "c": c, "d": {"e": [{"f": "}{"}]}} for a, b, c in rows]
    path = write(spark, "t.json", json.dumps(nested, indent=indent, ensure_ascii=False))
    schema = f"{SCHEMA}, d struct<e: array<struct<f: string>>>"
    read = large_files.read_large_json_array(spark, path, schema, range_bytes)
    assert found(read) == found(files.read_json_array(spark, path, schema)) and found(read.select("a", "b", "c")) == sorted(rows, key=str)


def test_several_tasks_read_one_file_and_settings_return(spark):
    path = write(spark, "t.csv", "a,b\n" + '"x","y\n"\n' * 5_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    records = large_files.read_records(spark, path, large_files.CSV, 10_000)
    assert records.where("start > 0").select("start").distinct().count() >= 4 and records.count() == 5_001
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_files_without_records(spark):
    assert large_files.read_large_csv(spark, write(spark, "t.csv", "a,b\n")).count() == 0
    assert large_files.read_large_json_array(spark, write(spark, "t.json", "[ ]\n"), SCHEMA).count() == 0
    with pytest.raises(ValueError, match="no header"):
        large_files.read_large_csv(spark, write(spark, "t.csv", ""))
