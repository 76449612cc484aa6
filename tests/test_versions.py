"""Tables replaced together, keyed merges, split reads by text and the stored sales report."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from lakeshape.session import work_dir
from lakeshape.sources.versions import Merged, VersionedTables

ROWS = "id string, a int, b string"


@pytest.fixture
def tables(spark):
    return VersionedTables(spark, work_dir(spark, "versions"))


def rows(table):
    return sorted(map(tuple, table.collect()), key=str)


def test_readers_find_one_whole_version_wherever_a_run_stops(spark, tables):
    assert tables.current() is None and tables.names() == []
    tables.publish({"x": spark.range(1), "y": spark.range(2)})
    first, held = tables.current(), tables.read("y")
    broken = spark.range(3).select(F.raise_error(F.lit("broken for the test")).alias("id"))
    for failing in ({"x": broken, "y": spark.range(9)}, {"x": spark.range(9), "y": broken}):
        with pytest.raises(Exception, match="broken for the test"):
            tables.publish(failing)
        assert tables.current() == first and (tables.read("x").count(), tables.read("y").count()) == (1, 2)
    # What a killed run leaves: a version without a marker.
    spark.range(9).write.parquet(f"{tables.root}/versions/leftover/x")
    assert tables.current() == first
    tables.publish({"x": spark.range(3), "y": spark.range(4)})
    assert (held.count(), tables.read("y").count()) == (2, 4)


def test_only_replaced_versions_of_the_same_run_are_removed(spark, tables):
    tables.publish({"x": spark.range(1)})
    earlier_run = tables.current()
    later = VersionedTables(spark, tables.root)
    later.publish({"x": spark.range(2)})
    replaced = later.current()
    later.publish({"x": spark.range(3)})
    assert later.remove_replaced() == [replaced] and later.remove_replaced() == []
    assert spark.read.parquet(f"{earlier_run}/x").count() == 1 and later.read("x").count() == 3
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{replaced}/x")


def test_a_merge_inserts_replaces_and_can_be_repeated(spark, tables):
    tables.publish({"other": spark.range(5)})
    first = spark.createDataFrame([("p", 1, None), ("q", 2, "x"), (None, 3, "n")], ROWS)
    assert tables.merge("t", first, "id") == Merged(3, 0, 3)
    second = spark.createDataFrame([("q", 5, None), ("q", 4, "z"), ("r", 6, "y"), ("r", 6, "y"), (None, 7, None)], ROWS)
    expected = sorted([("p", 1, None), ("q", 5, None), ("r", 6, "y"), (None, 7, None)], key=str)
    assert tables.merge("t", second, "id") == Merged(1, 2, 4) and rows(tables.read("t")) == expected
    assert tables.merge("t", second, "id") == Merged(0, 3, 4) and rows(tables.read("t")) == expected
    with pytest.raises(Exception, match="broken for the test"):
        tables.merge("t", second.withColumn("b", F.raise_error(F.lit("broken for the test")).cast("string")), "id")
    assert rows(tables.read("t")) == expected and tables.read("other").count() == 5
    assert tables.merge("t", second.limit(0), "id") == Merged(0, 0, 4)
