"""Date expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_years(birth: Column | str, as_of: str | dt.date) -> Column:
    """Whole days from ``birth`` to ``as_of``, integer-divided by 365.

    This is the day-count age of the customer reports, not calendar age:
    364 days give 0 and 365 give 1.
    """
    birth_col = F.col(birth) if isinstance(birth, str) else birth
    days = F.datediff(F.lit(str(as_of)).cast("date"), birth_col)
    return F.floor(days / F.lit(365)).cast("int")
