"""Python user functions, kept as the extension point for per-value logic.

The jobs themselves use the built-in equivalents (``upper`` and
``functions.text.format_dimensions``); these Arrow-batched forms exist for
callers who need Python and must agree with the built-ins value for value.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _upper_or_none(value: str | None) -> str | None:
    return None if value is None else value.upper()


def _python_upper(values: pd.Series) -> pd.Series:
    return values.map(_upper_or_none, na_action="ignore")


python_upper = F.pandas_udf(_python_upper, StringType())
python_upper.__doc__ = "Upper-case by Python's full Unicode rules ('ß' becomes 'SS'); null stays null."


def _format_whole(value: float | None) -> str:
    if value is None or pd.isna(value):
        return "nan"
    return f"{value:.0f}"


def _python_dimensions(width: pd.Series, height: pd.Series, length: pd.Series) -> pd.Series:
    rows = zip(width.astype("float64"), height.astype("float64"), length.astype("float64"))
    return pd.Series(["x".join(_format_whole(v) for v in row) for row in rows], dtype="object")


python_dimensions = F.pandas_udf(_python_dimensions, StringType())
python_dimensions.__doc__ = "``WxHxL`` text built in Python: round half to even, no decimals, 'nan' when missing."


def apply_scalar(c: Column | str, fn, return_type=StringType()) -> Column:
    """Apply a per-value Python function through Arrow batches, passing nulls through."""

    def run(values: pd.Series) -> pd.Series:
        return values.map(fn, na_action="ignore")

    return F.pandas_udf(run, return_type)(F.col(c) if isinstance(c, str) else c)


# Ship this module's worker-side functions by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
