"""Readers and writers: exact round trips, zone reruns, catalog, documents and JDBC."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from lakeshape.plans import names
from lakeshape.session import local_path, work_dir
from lakeshape.sources import catalog, files, lake

ODD_TEXT = [
    ("1", "", None, "  padded  ", "line\nbreak", 'quote " and | pipe', "ação ß 😀"),
    ("2", "\\N", "n/a", "12.0", "", "a,b", None),
]
ODD_SCHEMA = "id string, a string, b string, c string, d string, e string, f string"


def local_files(folder: str, pattern: str) -> list[str]:
    return sorted(glob.glob(os.path.join(local_path(folder), pattern)))


def test_csv_round_trip_keeps_every_text_value(spark):
    df = spark.createDataFrame(ODD_TEXT, ODD_SCHEMA)
    for header, sep in ((True, ","), (False, "|")):
        folder = work_dir(spark, "csv-test")
        files.write_csv(df, folder, header=header, sep=sep)
        back = files.read_csv_schema(spark, folder, ODD_SCHEMA, header=header, sep=sep)
        assert sorted(back.collect()) == sorted(df.collect())


def test_inferred_csv_types(spark):
    df = spark.createDataFrame([("o1", 1, "boleto", 0, 10.5), ("o2", 2, "voucher", 3, 0.0)],
                               "order_id string, seq int, kind string, n int, value double")
    folder = work_dir(spark, "csv-infer")
    files.write_csv(df, folder)
    back = files.read_csv_inferred(spark, folder)
    assert dict(back.dtypes) == {"order_id": "string", "seq": "int", "kind": "string", "n": "int", "value": "double"}
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_array_files_are_bounded_arrays_with_nulls_and_unicode(spark):
    rows = [(f"tt{i:03d}", ["Drama", None] if i % 3 else [], None if i % 5 == 0 else "Estúdio ção", i) for i in range(40)]
    df = spark.createDataFrame(rows, "imdb_id string, generos array<string>, studio string, n int")
    folder = work_dir(spark, "json-array")
    files.write_json_array(df, folder, shards=3, key="imdb_id")
    written = local_files(folder, "part-*")
    assert 1 <= len(written) <= 3
    total = 0
    for path in written:
        text = open(path, encoding="utf-8").read()
        records = json.loads(text)
        assert isinstance(records, list)
        total += len(records)
        assert "Estúdio ção" in text or all(r["studio"] is None for r in records)
        assert all("studio" in r for r in records)
    assert total == 40
    back = files.read_json_array(spark, folder, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_array_files_follow_the_number_of_records(spark):
    df = spark.range(25, numPartitions=2).withColumn("s", F.lit("a],[b"))
    folder = work_dir(spark, "json-array-bounded")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        files.write_json_array(df, folder, records_per_file=5)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    lengths = [len(json.loads(open(path, encoding="utf-8").read())) for path in local_files(folder, "part-*")]
    assert max(lengths) == 5 and sum(lengths) == 25
    assert sorted(files.read_json_array(spark, folder, df.schema).collect()) == sorted(df.collect())


def test_csv_files_without_line_breaks_in_values_are_split(spark):
    df = spark.range(30_000).select(F.format_string("value, %d", "id").alias("v"))
    folder = work_dir(spark, "csv-split")
    files.write_csv(df.coalesce(1), folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        split = files.read_csv_text(spark, folder, multi_line=False)
        assert split.rdd.getNumPartitions() > 1
        assert split.exceptAll(df).isEmpty() and split.count() == 30_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_json_lines_keep_zone_less_microseconds(spark):
    stamp = dt.datetime(2022, 5, 1, 10, 11, 12, 345678)
    df = spark.createDataFrame([(1, stamp, None), (2, None, 1.5)], "id bigint, t timestamp_ntz, v double")
    folder = work_dir(spark, "json-lines")
    files.write_json_lines(df, folder)
    assert sorted(files.read_json_lines(spark, folder, df.schema).collect()) == sorted(df.collect())


def test_key_list_keeps_duplicates_without_header(spark):
    df = spark.createDataFrame([("tt1",), ("tt1",), ("tt2",)], "imdb_id string")
    folder = work_dir(spark, "keys")
    files.write_key_list(df, "imdb_id", folder)
    lines = [line for path in local_files(folder, "part-*") for line in open(path).read().splitlines()]
    assert sorted(lines) == ["tt1", "tt1", "tt2"]


def test_compaction_writes_exactly_n_files(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 3)
    for n in (1, 4):
        folder = work_dir(spark, "compact")
        files.write_compacted(df, folder, n)
        stats = files.files_behind(spark.read.parquet(folder)).collect()[0]
        assert (stats.rows, stats.files) == (1000, n)


def test_zone_rerun_replaces_only_that_date(spark):
    root = work_dir(spark, "zone")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    lake.write_zone({"t": first}, root, "2024-01-15")
    lake.write_zone({"t": first}, root, "2024-01-16")
    lake.write_zone({"t": spark.createDataFrame([(9,)], "x int")}, root, "2024-01-15")
    assert [r.x for r in spark.read.parquet(lake.dated_path(root, "2024-01-15", "t")).collect()] == [9]
    assert sorted(r.x for r in spark.read.parquet(lake.dated_path(root, "2024-01-16", "t")).collect()) == [1, 2]


def test_a_failed_rerun_leaves_the_date_as_it_was(spark):
    root = work_dir(spark, "zone-failure")
    lake.write_zone({"t": spark.range(2)}, root, "2024-01-15")
    broken = spark.range(3).select(F.assert_true(F.col("id") < 0).cast("string").alias("id"))
    with pytest.raises(Exception):
        lake.write_zone({"t": broken}, root, "2024-01-15")
    day = lake.dated_path(root, "2024-01-15")
    assert spark.read.parquet(f"{day}/t").count() == 2
    assert os.listdir(local_path(day)) == ["t"]


def test_land_raw_keeps_records_as_text(spark):
    df = spark.createDataFrame(ODD_TEXT, ODD_SCHEMA)
    root = work_dir(spark, "raw")
    folder = lake.land_raw(df, root, "input-local", "2024-02-03", sep="|")
    assert folder.endswith("Raw/input-local/2024/02/03")
    assert sorted(lake.read_landed(spark, folder, sep="|").collect()) == sorted(df.collect())


def test_register_folders_exposes_tables_by_name(spark):
    root = work_dir(spark, "register")
    paths = lake.write_zone({"alpha": spark.range(3), "beta": spark.range(5)}, root, "2024-01-01")
    names = lake.register_folders(spark, paths, "registry_test")
    counts = {r.table_name: r.rows for r in lake.row_counts(spark, {n: spark.table(n) for n in names}).collect()}
    assert counts == {"registry_test.alpha": 3, "registry_test.beta": 5}


def test_publish_database_and_describe(spark):
    tables = {"orders_t": spark.createDataFrame([("o1", 2), ("o1", 2)], "order_id string, n int")}
    counts = catalog.publish_database(spark, "publish_test", tables, work_dir(spark, "publish_test"))
    assert [(r.table_name, r.rows) for r in counts.collect()] == [("orders_t", 2)]
    described = [tuple(r) for r in catalog.describe_tables(spark, "publish_test").collect()]
    assert described == [("orders_t", 1, "order_id", "string"), ("orders_t", 2, "n", "int")]
    assert "CREATE TABLE" in catalog.creation_statements(spark, "publish_test", ["orders_t"])["orders_t"]
    spark.catalog.setCurrentDatabase("default")


def test_views_are_shared_between_sessions(spark):
    df = spark.createDataFrame([("o1", "delivered"), ("o2", "canceled")], "order_id string, order_status string")
    catalog.register_views(df, "views_test")
    delivered = catalog.sql_view(spark, "views_test_delivered", "SELECT order_id FROM views_test WHERE order_status = 'delivered'")
    other = catalog.global_view(spark.newSession(), "views_test").filter("order_status = 'delivered'").select("order_id")
    assert delivered.collect() == other.collect() == [("o1",)]


DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _derby_url(name: str) -> str:
    return f"jdbc:derby:memory:{name};create=true"


def test_landing_a_date_again_replaces_only_that_date_and_leaves_no_partial_folders(spark):
    root = work_dir(spark, "raw-rerun")
    first = spark.createDataFrame([("1", "a"), ("2", "b")], "id string, v string")
    lake.land_raw(first, root, "input-local", "2024-01-15")
    lake.land_raw(first, root, "input-local", "2024-01-16")
    lake.land_raw(spark.createDataFrame([("9", "z")], "id string, v string"), root, "input-local", "2024-01-15")
    day_one = lake.read_landed(spark, lake.dated_path(f"{root}/Raw/input-local", "2024-01-15"))
    day_two = lake.read_landed(spark, lake.dated_path(f"{root}/Raw/input-local", "2024-01-16"))
    assert [tuple(r) for r in day_one.collect()] == [("9", "z")]
    assert sorted(tuple(r) for r in day_two.collect()) == [("1", "a"), ("2", "b")]
    leftovers = [d for d, _, _ in os.walk(local_path(root)) if os.path.basename(d).startswith("_temporary")]
    assert leftovers == []


def test_partitioned_json_table_reads_back_with_one_folder_per_value(spark):
    location = work_dir(spark, "partitioned_test")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS partitioned_test LOCATION '{location}'")
    rows = [("ANA", "F", 10, dt.date(1990, 1, 1)), ("RUI", "M", 3, None), ("ANA", "F", 10, dt.date(1990, 1, 1)), ("EVA", None, 1, dt.date(1880, 1, 1))]
    df = spark.createDataFrame(rows, "nome string, sexo string, total int, ano date")
    catalog.save_partitioned(df, "partitioned_test.names", ["sexo", "ano"], fmt="json")
    back = spark.table("partitioned_test.names").select("nome", "sexo", "total", "ano")
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    folders = {os.path.relpath(d, local_path(location)) for d, _, names in os.walk(local_path(location)) if any(n.startswith("part-") for n in names)}
    assert folders == {"names/sexo=F/ano=1990-01-01", "names/sexo=M/ano=__HIVE_DEFAULT_PARTITION__",
                       "names/sexo=__HIVE_DEFAULT_PARTITION__/ano=1880-01-01"}


def test_partition_columns_keep_empty_text_and_null_apart(spark):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS partition_values LOCATION '{work_dir(spark, 'partition-values')}'")
    rows = [(1, "", 1), (2, None, 1), (3, "~", None), (4, "~~", 2), (5, " ", 2), (6, "a~", 2), (7, "F", 2), (8, "\n", 3)]
    catalog.save_partitioned(spark.createDataFrame(rows, "n int, sexo string, ano int"), "partition_values.t", ["sexo", "ano"])
    found = catalog.read_partitioned(spark, "partition_values.t")
    assert sorted(map(tuple, found.select("n", "sexo", "ano").collect())) == rows
    scan = found.where("sexo = ''")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in scan and "PartitionFilters: []" not in scan and found.where("sexo = ''").count() == 1


def test_name_frequency_table_keeps_rows_with_an_empty_sex(spark):
    tables = work_dir(spark, "names-with-gaps")
    rows = [("ana", "", "1", "2000"), ("Ana", None, "2", "2000"), ("bia", "F", "3", "x")]
    spark.createDataFrame(rows, "nome string, sexo string, total string, ano string").write.parquet(f"{tables}/name_counts.parquet")
    found = names.name_frequency_job(spark, tables).select("nome", "sexo", "total").collect()
    assert sorted(map(tuple, found), key=str) == [("ANA", "", 1), ("ANA", None, 2), ("BIA", "F", 3)]
