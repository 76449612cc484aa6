"""Array expressions used when flattening nested records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pluck_field(array: Column | str, field: str) -> Column:
    """Array of objects to the array of one field, order kept."""
    return F.transform(_col(array), lambda element: element.getField(field))


def first_field(array: Column | str, field: str) -> Column:
    """A field of the first element; null for a null or empty array."""
    return F.try_element_at(_col(array), F.lit(1)).getField(field)


def present_elements(array: Column | str) -> Column:
    """The array without null elements (null stays null)."""
    return F.filter(_col(array), lambda element: element.isNotNull())


def distinct_present_elements(array: Column | str) -> Column:
    """Distinct non-null elements, so that a record listing a value twice counts it once."""
    return F.array_distinct(present_elements(array))
