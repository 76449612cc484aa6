"""Raw text at the edges of what typed reads accept."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshape.functions.casts import lenient_int, parse_timestamp_ntz
from lakeshape.plans.enrichment import is_json_object
from lakeshape.plans.names import top_name_by_sex
from lakeshape.plans.quality import approx_visitors


@pytest.mark.parametrize("text, value", [
    ("7.9999999999", 7), ("2147483647.9999999999", 2147483647), ("-3.5", -3), (".5", 0), ("12\n", 12), ("2147483648", None), ("8,5", None),
])
def test_a_decimal_becomes_its_integer_part(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(lenient_int("t")).first()[0] == value


def test_a_timestamp_with_a_line_break_behind_it_does_not_parse(spark):
    rows = spark.createDataFrame([("2021-01-01 00:00:00\n",), ("2021-01-01 00:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp_ntz("t")).collect()] == [True, False]


def test_only_a_whole_body_in_strict_json_counts(spark):
    bodies = ['{"a": 1}', ' {"a": {}} \n', '{"a": 1} x', "{'a': 1}", "[1]", '{"a": ', ""]  # made up for the test
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(is_json_object(F.col("body")))
    assert [bool(r[0]) for r in rows.collect()] == [True, True, False, False, False, False, False]


def test_the_smallest_integer_can_be_ranked(spark):
    names = spark.createDataFrame([("A", "F", -2147483648, None)], "nome string, sexo string, total int, ano date")
    assert top_name_by_sex(names).first().total == -2147483648


def test_days_with_only_unknown_visitors_stay(spark):
    visits = spark.sql("SELECT CAST(NULL AS BIGINT) AS customer_id, TIMESTAMP_NTZ'2022-01-01 10:00:00' AS visit_page_date")
    assert [r.visitors for r in approx_visitors(visits).collect()] == [0]
