"""Brazilian CPF tax-id check, as a built-in column expression.

An id is well formed when it is exactly 11 ASCII digits d1..d11. The first
check digit is ``(10*d1 + 9*d2 + ... + 2*d9) * 10 mod 11`` and the second is
``(11*d1 + 10*d2 + ... + 2*d10) * 10 mod 11``, a result of 10 being read as 0.
Ids made of one repeated digit follow the same rule (they are not rejected
specially).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "valid"
INVALID = "invalid"
MALFORMED = "malformed"
MISSING = "missing"


def _check_digit(digits: list[Column], first_weight: int) -> Column:
    weighted = sum((digit * (first_weight - i) for i, digit in enumerate(digits)), F.lit(0))
    remainder = (weighted * 10) % 11
    return F.when(remainder == 10, F.lit(0)).otherwise(remainder)


def tax_id_status(c: Column | str) -> Column:
    """One of ``valid``, ``invalid``, ``malformed`` or ``missing`` per value."""
    text = F.col(c) if isinstance(c, str) else c
    digits = [F.substring(text, i, 1).cast("int") for i in range(1, 12)]
    well_formed = (F.length(text) == 11) & text.rlike("^[0-9]{11}$")
    first_ok = _check_digit(digits[:9], 10) == digits[9]
    second_ok = _check_digit(digits[:10], 11) == digits[10]
    return (
        F.when(text.isNull(), F.lit(MISSING))
        .when(~well_formed, F.lit(MALFORMED))
        .when(first_ok & second_ok, F.lit(VALID))
        .otherwise(F.lit(INVALID))
    )
