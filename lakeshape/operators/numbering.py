"""Gap-free sequence ids in a sort order, without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here
rows are range-partitioned on the ordering instead, sorted inside each
partition and tagged with their partition and their position in it. That
layout is written to the reliable checkpoint directory once, so a lost
executor cannot re-sample different range bounds and shift the numbering.
The per-partition row counts (one small row per partition) give each
partition's starting offset, and ``id = offset + position + 1``.

Rows that tie on every sort key get distinct ids in an arbitrary order. The
input's own row id is used as a last range key, so even a huge group of
identical keys (or of identical copies) is spread over many partitions
instead of landing in one. Each input partition is first sorted by its row
contents, so a recomputed map task hands out the same row ids and sends every
row to the same range as the first attempt.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StructField, StructType, VariantType

from lakeshape.session import checkpoint_root

_PART = "__seq_part"
_POS = "__seq_pos"
_SPREAD = "__seq_spread"


def sequence_ids(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: ids 1..n without gaps, following the sort ``order_by``.

    ``order_by`` holds sort expressions such as ``F.col("a").asc_nulls_first()``.
    Without ``partitions`` the range count follows the session's shuffle
    settings and adaptive execution may merge neighbouring small ranges,
    which keeps their order and so the numbering.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    columns = df.columns
    sortable = [F.col(f"`{f.name}`") for f in df.schema.fields if not isinstance(f.dataType, (MapType, VariantType))]
    spread = df.sortWithinPartitions(*sortable).withColumn(_SPREAD, F.monotonically_increasing_id())
    range_keys = [*order_by, F.col(_SPREAD).asc()]
    ranged = spread.repartitionByRange(partitions, *range_keys) if partitions else spread.repartitionByRange(*range_keys)
    laid_out = (
        ranged
        .sortWithinPartitions(*range_keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("bigint"), 33))
        .drop(_SPREAD)
        .checkpoint(eager=True)
    )
    counts = laid_out.groupBy(_PART).count().collect()
    by_part = sorted((row[_PART], row["count"]) for row in counts)
    starts = [0, *accumulate(count for _, count in by_part)][:-1]
    offsets = spark.createDataFrame(
        [(part, start) for (part, _), start in zip(by_part, starts)],
        StructType([StructField(_PART, LongType(), False), StructField("__seq_start", LongType(), False)]),
    )
    numbered = laid_out.join(
        F.broadcast(offsets.withColumn(_PART, F.col(_PART).cast("int"))), _PART
    ).withColumn(name, F.col("__seq_start") + F.col(_POS) + F.lit(1))
    return numbered.select(*columns, name)
