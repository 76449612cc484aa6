"""Property tests: column functions agree with plain-Python statements of their rules.

Each generated example is a batch of values checked in one Spark job.
"""

from __future__ import annotations

import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshape.functions import casts, tax_ids

NUMBER_TEXT = st.text(alphabet="0123456789.+- \t,a", max_size=12)
TAX_ID_TEXT = st.text(alphabet="0123456789x.-", min_size=9, max_size=12)


def lenient_int_rule(value: str | None) -> int | None:
    if value is None:
        return None
    text = value.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return None
    whole = int(decimal.Decimal(text))
    return whole if -(2**31) <= whole < 2**31 else None


def tax_id_rule(value: str | None) -> str:
    if value is None:
        return "missing"
    if not re.fullmatch(r"[0-9]{11}", value):
        return "malformed"
    digits = [int(ch) for ch in value]

    def check(count: int, first_weight: int) -> int:
        remainder = sum(d * (first_weight - i) for i, d in enumerate(digits[:count])) * 10 % 11
        return 0 if remainder == 10 else remainder

    return "valid" if check(9, 10) == digits[9] and check(10, 11) == digits[10] else "invalid"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), NUMBER_TEXT), min_size=1, max_size=40))
def test_lenient_int_follows_its_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string").select(casts.lenient_int("v").alias("i"))
    assert [r.i for r in df.collect()] == [lenient_int_rule(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), TAX_ID_TEXT, st.from_regex(r"[0-9]{11}", fullmatch=True)), min_size=1, max_size=40))
def test_tax_id_status_follows_its_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string").select(tax_ids.tax_id_status("v").alias("s"))
    assert [r.s for r in df.collect()] == [tax_id_rule(v) for v in values]


LIST_TEXT = st.text(alphabet="ab ,\t\n", max_size=15)
SIZES = st.one_of(st.none(), st.integers(min_value=0, max_value=400).map(lambda n: n / 2))
