"""Data-quality splits and banded counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quarantine(df: DataFrame, bad_when: Mapping[str, Column], name: str = "bad_columns") -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected) by named bad-value predicates.

    ``bad_when`` maps a column name to a predicate that is true when that
    column's value is bad; the mapping order is the order of names in
    ``name``. Rejected rows keep all their columns and add ``name``, the
    array of bad column names. One pass computes the tag for both outputs.
    """
    flags = [F.when(F.coalesce(pred, F.lit(False)), F.lit(col)) for col, pred in bad_when.items()]
    tagged = df.withColumn(name, F.array_compact(F.array(*flags)))
    bad = F.size(F.col(name)) > 0
    accepted = tagged.filter(~bad).drop(name)
    rejected = tagged.filter(bad)
    return accepted, rejected


def band_counts(df: DataFrame, value: Column, bands: Sequence[tuple[str, int | None, int | None]], band_name: str = "band", count_name: str = "rows") -> DataFrame:
    """Row counts per labelled inclusive range ``(label, low, high)``; None is open-ended.

    Rows outside every band and rows whose value is null are not counted.
    Only bands with at least one row appear.
    """
    label = None
    for band, low, high in bands:
        test = F.lit(True)
        if low is not None:
            test = test & (value >= low)
        if high is not None:
            test = test & (value <= high)
        label = F.when(test, F.lit(band)) if label is None else label.when(test, F.lit(band))
    labelled = df.select(label.alias(band_name)).filter(F.col(band_name).isNotNull())
    return labelled.groupBy(band_name).agg(F.count(F.lit(1)).alias(count_name))
