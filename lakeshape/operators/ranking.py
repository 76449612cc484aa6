"""Top-k and best-row operators.

* ``top_k``: the first k rows of a total order, ranked. Spark plans
  ``orderBy(...).limit(k)`` as ``TakeOrderedAndProject``: each task keeps k
  rows and only those reach the final merge.
* ``top_k_per_group``: a partitioned ``row_number() <= k``; Spark adds a
  partial ``WindowGroupLimit`` before the shuffle, so a hot group sends at
  most k rows per map task.
* ``best_row_per_group``: k = 1 as an aggregation over a sortable struct,
  combined map-side, so no group is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """First ``k`` rows of ``order_by`` with their rank 1..k (fewer if fewer exist)."""
    head = df.orderBy(*order_by).limit(k)
    # Ranking only the k kept rows: this window never sees more than k rows.
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order_by``, with their rank."""
    window = Window.partitionBy(*group).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(window)).filter(F.col(rank_name) <= k)


def best_row_per_group(df: DataFrame, group: Sequence[str], sort_key: Sequence[Column], keep: Sequence[str]) -> DataFrame:
    """One row per group: the row whose ``sort_key`` struct is smallest.

    ``sort_key`` lists ascending key expressions (negate a measure to prefer
    the largest). Struct comparison goes field by field, so later keys break
    ties of earlier ones.
    """
    key_fields = [expr.alias(f"__k{i}") for i, expr in enumerate(sort_key)]
    packed = F.struct(*key_fields, *[F.col(c) for c in keep])
    best = df.groupBy(*group).agg(F.min(packed).alias("__best"))
    return best.select(*group, *[F.col(f"__best.{c}").alias(c) for c in keep])
