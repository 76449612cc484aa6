"""Typed reads of raw text columns.

Raw zones hold text. Two regimes turn it into types:

* *lenient* casts never fail: junk becomes null (used by the trusted lake
  jobs and the name-frequency job);
* *strict* casts fail the whole job on a non-null value that does not parse
  (used by the warehouse loads, where bad input must stop the load).

Both are written with ``try_*`` functions plus explicit ``raise_error``, so
they behave the same whatever the session's ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space (ASCII and Unicode) that numeric fields may carry.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"
# An optional sign, digits and an optional fractional part: what counts as "a number".
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The one timestamp layout the raw sources use: yyyy-MM-dd HH:mm:ss.
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, including tabs and line breaks."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def lenient_int(c: Column | str, type_name: str = "int") -> Column:
    """Text to integer; a decimal keeps its integer part, anything else is null.

    ``' 7 '`` gives 7, ``'12.0'`` gives 12, ``'7.5'`` gives 7, while ``'n/a'``,
    ``'8,5'``, ``'\\N'``, empty text and out-of-range values give null.
    """
    text = strip_space(c)
    whole = F.regexp_replace(text, r"\.[0-9]*\z", "")
    digits = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(text.rlike(_DECIMAL_TEXT), digits.try_cast(type_name))


def lenient_float(c: Column | str, type_name: str = "float") -> Column:
    """Text to a floating-point number written with a '.' point; anything else is null."""
    text = strip_space(c)
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(type_name))


def _fail_unless_parsed(raw: Column, parsed: Column, message: str) -> Column:
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(F.lit(message))).otherwise(parsed)


def strict_int(c: Column | str, what: str) -> Column:
    """Text of a whole number to int; a non-null value that is not one fails the job."""
    raw = _col(c)
    text = strip_space(raw)
    parsed = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))
    return _fail_unless_parsed(raw, parsed, f"{what}: value is not a whole number")


def parse_timestamp_ntz(c: Column | str) -> Column:
    """Lenient parse of ``yyyy-MM-dd HH:mm:ss`` text to a zone-less timestamp."""
    text = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    built = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(text.rlike(_TIMESTAMP_TEXT), built)


def strict_timestamp_ntz(c: Column | str, what: str) -> Column:
    """Strict parse of ``yyyy-MM-dd HH:mm:ss`` text; a bad non-null value fails the job."""
    raw = _col(c)
    return _fail_unless_parsed(raw, parse_timestamp_ntz(raw), f"{what}: value is not a yyyy-MM-dd HH:mm:ss timestamp")


def year_start(c: Column | str) -> Column:
    """``'1880'`` becomes the date 1880-01-01; anything but exactly four digits is null."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]{4}\z"), F.try_to_date(F.concat(text, F.lit("-01-01")), "yyyy-MM-dd"))
