"""Small tables with answers worked out by hand: seven ferry crossings and four ticket sales."""

from __future__ import annotations

import decimal
import os
import tempfile

from pyspark.sql import functions as F

from lakeshape.functions.casts import parse_timestamp_ntz
from lakeshape.operators.ranking import top_k
from lakeshape.sources import files

# Made up for the test: ships with accents and doubled inner spaces, harbours, passengers, departures.
CROSSINGS_CSV = """1,Aurora  do Sul,Setúbal,118,2021-02-03 06:40:00
2,Garça,Tróia,95,2021-07-19 12:00:00
3,Maré  Alta,Setúbal,240,2022-01-08 09:30:00
4,Ícaro,Lagos,61,2022-05-27 18:20:00
5,Nortada,Lagos,95,2022-11-30 07:15:00
6,Órion,Setúbal,7,2023-03-14 21:05:00
7,Vela  Branca,Tróia,180,2023-08-02 10:10:00
"""


def crossings(spark):
    folder = tempfile.mkdtemp(prefix="crossings-")
    with open(os.path.join(folder, "crossings.csv"), "w", encoding="utf-8") as handle:
        handle.write(CROSSINGS_CSV)
    schema = "id INT, ship STRING, harbour STRING, passengers INT, departure STRING"
    return files.read_csv_schema(spark, folder, schema, header=False)


def test_positional_schema_keeps_inner_spaces(spark):
    df = crossings(spark)
    assert df.count() == 7
    assert df.filter("id = 3").first().ship == "Maré  Alta"


def test_passenger_filters(spark):
    df = crossings(spark)
    assert sorted(r.id for r in df.filter("passengers > 100").collect()) == [1, 3, 7]
    assert sorted(r.id for r in df.filter("passengers > 60 AND passengers < 120").collect()) == [1, 2, 4, 5]


def test_groups_and_totals(spark):
    df = crossings(spark)
    years = df.groupBy(F.year(parse_timestamp_ntz("departure")).alias("year")).count()
    assert {r.year: r["count"] for r in years.collect()} == {2021: 2, 2022: 3, 2023: 2}
    harbours = df.groupBy("harbour").agg(F.sum("passengers").alias("total"))
    assert {r.harbour: r.total for r in harbours.collect()} == {"Setúbal": 365, "Tróia": 275, "Lagos": 156}


def test_ranking_keeps_both_tied_ships(spark):
    ranked = top_k(crossings(spark), [F.col("passengers").desc(), F.col("id").asc()], 7)
    assert [r.id for r in ranked.orderBy("rank").collect()] == [3, 7, 1, 2, 5, 4, 6]


def test_product_with_a_decimal_stays_exact(spark):
    tickets = spark.createDataFrame([("ida", 15), ("volta", 25), ("ida", 5), ("noite", 8)], "kind STRING, price INT")
    shares = sorted(r.share for r in tickets.select(F.expr("price * 0.3").alias("share")).collect())
    assert shares == [decimal.Decimal(x) for x in ("1.5", "2.4", "4.5", "7.5")]
