"""DataFrame operators checked against brute-force versions on small built rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from lakeshape.operators.numbering import sequence_ids
from lakeshape.operators.quality import band_counts, quarantine
from lakeshape.operators.ranking import best_row_per_group, top_k, top_k_per_group


def test_sequence_ids_equal_a_global_row_number(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["b", "a", None, "c"]), rng.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, label string, n int")
    order = [F.col("label").asc_nulls_first(), F.col("n").desc(), F.col("k").asc()]
    ours = {r.k: r.seq for r in sequence_ids(df, order, "seq", partitions=7).collect()}
    expected = {r.k: r.seq for r in df.withColumn("seq", F.row_number().over(Window.orderBy(*order))).collect()}
    assert ours == expected


def test_sequence_ids_do_not_depend_on_partitioning(spark):
    rows = [(i, f"name{i % 13}") for i in range(300)]
    base = spark.createDataFrame(rows, "k int, name string")
    order = [F.col("name").asc(), F.col("k").asc()]
    one = {r.k: r.seq for r in sequence_ids(base.repartition(1), order, "seq", partitions=1).collect()}
    seven = {r.k: r.seq for r in sequence_ids(base.repartition(7), order, "seq", partitions=7).collect()}
    assert one == seven


def test_tied_rows_get_distinct_gap_free_ids(spark):
    # A third of the rows share one label: they must still be spread and numbered without gaps.
    rows = [("hot",)] * 100 + [(f"v{i}",) for i in range(200)]
    numbered = sequence_ids(spark.createDataFrame(rows, "label string"), [F.col("label").asc()], "seq", partitions=5)
    got = numbered.collect()
    assert sorted(r.seq for r in got) == list(range(1, 301))
    hot_ids = sorted(r.seq for r in got if r.label == "hot")
    assert hot_ids == list(range(1, 101))


def test_sequence_ids_on_empty_input(spark):
    empty = spark.createDataFrame([], "x string")
    assert sequence_ids(empty, [F.col("x").asc()], "seq").collect() == []


def _details(spark):
    rows = [
        ("tt1", ["Drama", "Drama", "Comedy"]),
        ("tt2", None),
        ("tt3", []),
        ("tt4", [None]),
        ("tt5", ["drama", "Drama ", None, "Ação"]),
        ("tt1", ["Drama", "Drama", "Comedy"]),
    ]
    return spark.createDataFrame(rows, "imdb_id string, generos array<string>")


def test_top_k_and_top_k_per_group_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), i, rng.randint(0, 9)) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    order = [F.col("v").desc(), F.col("k").asc()]
    top = [(r.rank, r.k) for r in top_k(df, order, 5).collect()]
    expected = [(i + 1, k) for i, (_, k) in enumerate(sorted(((-v, k) for _, k, v in rows))[:5])]
    assert sorted(top) == expected
    grouped = {(r.g, r.rank): r.k for r in top_k_per_group(df, ["g"], order, 3).collect()}
    for g in "abc":
        best = sorted((-v, k) for gg, k, v in rows if gg == g)[:3]
        for i, (_, k) in enumerate(best, start=1):
            assert grouped[(g, i)] == k


def test_best_row_per_group_prefers_measure_then_tiebreaks(spark):
    rows = [("F", "ANA", 10, 1990), ("F", "BIA", 10, 1980), ("F", "ANA", 10, None), ("M", "JOAO", 3, 2000),
            ("M", "JOSE", 7, None), ("M", "LUIS", 7, 1950)]
    df = spark.createDataFrame(rows, "sexo string, nome string, total int, ano int")
    best = best_row_per_group(df, ["sexo"], [-F.col("total"), F.col("nome"), F.col("ano").isNull(), F.col("ano")],
                              ["nome", "total", "ano"])
    assert sorted(tuple(r) for r in best.collect()) == [("F", "ANA", 10, 1990), ("M", "JOSE", 7, None)]


def test_quarantine_names_bad_columns_in_order(spark):
    rows = [("1", "2000"), ("x", "2000"), ("1", "20"), ("y", "z"), (None, "")]
    df = spark.createDataFrame(rows, "a string, b string")
    accepted, rejected = quarantine(df, {"a": ~F.col("a").rlike("^[0-9]+$"), "b": ~F.col("b").rlike("^[0-9]{4}$")})
    assert sorted(tuple(r) for r in accepted.collect()) == [("1", "2000")]
    got = sorted((r.a, r.b, tuple(r.bad_columns)) for r in rejected.collect() if r.a is not None)
    assert got == [("1", "20", ("b",)), ("x", "2000", ("a",)), ("y", "z", ("a", "b"))]


def test_band_counts_skip_nulls_and_empty_bands(spark):
    df = spark.createDataFrame([(0,), (1,), (3,), (9,), (None,)], "n int")
    got = {r.band: r.rows for r in band_counts(df, F.col("n"), [("low", 0, 1), ("mid", 2, 4), ("x", 5, 6), ("hi", 7, None)]).collect()}
    assert got == {"low": 2, "mid": 1, "hi": 1}


def test_sequence_ids_with_adaptive_range_count(spark):
    rows = [(i, f"n{(i * 37) % 101}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, name string").repartition(5)
    order = [F.col("name").desc(), F.col("k").asc()]
    expected = {r.k: r.seq for r in df.withColumn("seq", F.row_number().over(Window.orderBy(*order))).collect()}
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    try:
        ours = {r.k: r.seq for r in sequence_ids(df, order, "seq").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    assert ours == expected
