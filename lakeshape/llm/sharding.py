"""Shards of nearly equal size from sampled splitters.

Records are laid out along a key. A sample that prefers large records gives the
key's size-weighted quantiles, which cut the layout into ranges of about equal
size; a range that still is overfull, because one key fills it, is subdivided.
Exact running sizes along the ranges then cut the shards.

Records with equal keys form a group and stay together in a shard, so shards
differ from an equal share by one group at most. Only a group of more than
``WHOLE_GROUPS`` of a share can be cut, at the record where the shard is full.
The splitters, and the figures of each range, are the only data that pass
through the driver: a bounded number for every ``rows_per_range`` records.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.session import checkpoint_root, read_table

SAMPLES_PER_RANGE = 64
#: Groups up to this part of an equal share are never cut.
WHOLE_GROUPS = 0.02


def _even(*columns: str | Column) -> Column:
    """A number from 0 up to 1 that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def _range_of(splitters: np.ndarray):
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right").astype("int32"))

    return F.pandas_udf(place, "int")


def choose_splitters(sample: np.ndarray, ranges: int) -> np.ndarray:
    """The sample's quantiles; a key that fills a whole range gets a range of its own."""
    if not len(sample) or ranges < 2:
        return np.array([], dtype="int64")
    ordered = np.sort(sample)
    cuts = ordered[np.arange(1, ranges) * len(ordered) // ranges]
    keys, times = np.unique(cuts, return_counts=True)
    heavy = keys[(times > 1) & (keys < np.iinfo("int64").max)]
    return np.unique(np.concatenate([keys, heavy + 1]))


def shard_records(
    records: DataFrame, key: Column, size: Column, shards: int = 16, rows_per_range: int = 250_000
) -> DataFrame:
    """Add ``shard`` (0 up to ``shards``) and ``slot`` (0, 1, 2 ... within the shard).

    ``key`` is a bigint, ``size`` a positive bigint without nulls. ``records``
    is written to the checkpoint folder once, so pass only the columns that the
    result needs. Repeated rows are records of their own. An empty input gives
    an empty result. Columns of ``records`` named ``shard`` or ``slot`` are replaced.
    """
    checkpoint_root(records.sparkSession)
    columns = [F.col(f"r.`{c}`") for c in records.columns if c not in ("shard", "slot")]
    laid = (
        records.select(F.struct(*(F.col(f"`{c}`") for c in records.columns)).alias("r"), key.alias("key"), size.alias("size"))
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    rows, total = laid.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(4 * shards, math.ceil(rows / rows_per_range))
    chance = F.lit(float(ranges * SAMPLES_PER_RANGE)) * F.col("size") / F.lit(float(max(total, 1)))
    sample = laid.where(_even(F.lit("sample"), "row") < chance).select("key").toPandas()["key"].to_numpy("int64")
    ranged = laid.withColumn("range", _range_of(choose_splitters(sample, ranges))("key"))

    most = 2 * max(total, 1) / ranges
    full = ranged.groupBy("range").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n"), (F.min("key") == F.max("key")).alias("one_key")
    )
    parts = full.select(
        "range", "one_key", F.ceil(F.greatest(F.col("bytes") / most, F.col("n") / (2 * rows_per_range))).alias("parts")
    )
    # Only a range that is a single group is dealt by record.
    place_in_range = F.when(F.col("one_key"), _even(F.lit("part"), "row")).otherwise(_even(F.lit("part"), "key"))
    divided = (
        ranged.join(F.broadcast(parts), "range")
        .withColumn("part", F.floor(place_in_range * F.col("parts")).cast("int"))
        .drop("parts")
    )
    sums = divided.groupBy("range", "part").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n"), F.first("one_key").alias("one_key")
    ).toPandas()
    sums = sums.sort_values(["range", "part"])
    sums["bytes_before"] = sums["bytes"].cumsum() - sums["bytes"]
    sums["rows_before"] = sums["n"].cumsum() - sums["n"]
    of_range = sums.groupby("range")
    sums["range_bytes"] = of_range["bytes"].transform("sum")
    sums["range_before"] = of_range["bytes_before"].transform("min")
    kept = ["range", "part", "bytes_before", "rows_before", "range_bytes", "range_before"]
    before = records.sparkSession.createDataFrame(sums[kept].astype("int64"), ", ".join(f"{c} long" for c in kept))

    by_part = Window.partitionBy("range", "part")
    along = by_part.orderBy("key", "row")
    by_key = by_part.orderBy("key")
    group = F.when(F.col("one_key"), F.col("range_bytes")).otherwise(F.sum("size").over(by_key.rangeBetween(0, 0)))
    group_end = F.when(F.col("one_key"), F.col("range_before") + F.col("range_bytes")).otherwise(
        F.col("bytes_before") + F.sum("size").over(by_key.rangeBetween(Window.unboundedPreceding, 0))
    )
    own_middle = F.col("bytes_before") + F.sum("size").over(along) - F.col("size") / 2
    middle = F.when(group <= WHOLE_GROUPS * total / shards, group_end - group / 2).otherwise(own_middle)
    placed = divided.join(F.broadcast(before), ["range", "part"]).select(
        "r",
        F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(along) - 1).alias("place"),
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(*columns, "shard", (F.col("place") - F.col("first")).alias("slot"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, documents with equal texts together.

    A document's size is its text's UTF-8 length plus 1, so null and empty texts
    count too. ``grown_shard`` is null: shards of equal bytes move when their
    number grows.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    return shard_records(documents, F.col("text_hash"), F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


# Ship the worker-side functions by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
