"""Column functions: casts, text, dates, tax ids and the Python user functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeshape.functions import casts, tax_ids
from lakeshape.functions.dates import age_years
from lakeshape.functions.python import apply_scalar, python_upper


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_lenient_int_keeps_integer_part_and_nulls_junk(spark):
    values = ["x", "7.5", " 7 ", "12.0", "\\N", "", "n/a", "8,5", "99999999999", "-3.9", "\t42\n", None]
    df = one_column(spark, values).select(casts.lenient_int("v").alias("i"))
    assert [r.i for r in df.collect()] == [None, 7, 7, 12, None, None, None, None, None, -3, 42, None]


def test_lenient_float_accepts_only_point_decimals(spark):
    values = ["7.5", " 8 ", "8,5", "NaN", "Infinity", "1.5f", "n/a", None]
    got = [r.f for r in one_column(spark, values).select(casts.lenient_float("v").alias("f")).collect()]
    assert got == [7.5, 8.0, None, None, None, None, None, None]


def test_strict_int_fails_the_job_on_junk(spark):
    ok = one_column(spark, ["01310", " 5", None]).select(casts.strict_int("v", "zip").alias("i"))
    assert [r.i for r in ok.collect()] == [1310, 5, None]
    with pytest.raises(PySparkException):
        one_column(spark, ["12a"]).select(casts.strict_int("v", "zip")).collect()


def test_timestamp_parsing_is_zone_less_and_strict_when_asked(spark):
    df = one_column(spark, ["2021-03-14 02:30:00", "2023-12-31 23:59:59", None, "2021-02-30 00:00:00"])
    parsed = df.select(casts.parse_timestamp_ntz("v").alias("t"))
    assert parsed.schema["t"].dataType.typeName() == "timestamp_ntz"
    assert [r.t for r in parsed.collect()] == [
        dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2023, 12, 31, 23, 59, 59), None, None,
    ]
    with pytest.raises(PySparkException):
        one_column(spark, ["2021-13-01 00:00:00"]).select(casts.strict_timestamp_ntz("v", "ts")).collect()


def test_year_start(spark):
    got = one_column(spark, ["1880", "2014", " 1990", "19x0", "12345", None]).select(casts.year_start("v").alias("d"))
    assert [r.d for r in got.collect()] == [dt.date(1880, 1, 1), dt.date(2014, 1, 1), None, None, None, None]


def test_python_upper_matches_builtin_including_sharp_s(spark):
    df = one_column(spark, ["straße", "josé", "Ana maria ", None, "ǆ"])
    rows = df.select(F.upper("v").alias("builtin"), python_upper("v").alias("python")).collect()
    assert [r.python for r in rows] == [r.builtin for r in rows]
    assert rows[0].python == "STRASSE" and rows[3].python is None


def test_apply_scalar_passes_nulls_through(spark):
    df = one_column(spark, ["ab", None]).select(apply_scalar("v", lambda s: s[::-1]).alias("r"))
    assert [r.r for r in df.collect()] == ["ba", None]


def test_age_uses_day_count_over_365(spark):
    as_of = dt.date(2024, 1, 1)
    births = [as_of - dt.timedelta(days=364), as_of - dt.timedelta(days=365), as_of - dt.timedelta(days=30 * 365), None]
    df = spark.createDataFrame([(b,) for b in births], "b date").select(age_years("b", as_of).alias("age"))
    assert [r.age for r in df.collect()] == [0, 1, 30, None]


def test_tax_id_status(spark):
    # Made-up tax ids for the test: two valid ones (the second exercises the 10-reads-as-0 rule),
    # a wrong last digit, a short one, letters, punctuation, repeated digits, a trailing newline and null.
    values = ["74682489070", "36440847007", "74682489071", "7468248907", "7468248907a", "746.824.890-70",
              "11111111111", "74682489070\n", None]
    got = [r.s for r in one_column(spark, values).select(tax_ids.tax_id_status("v").alias("s")).collect()]
    assert got == ["valid", "valid", "invalid", "malformed", "malformed", "malformed", "valid", "malformed", "missing"]
