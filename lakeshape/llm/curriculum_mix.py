"""Mixing sources to target weights along a curriculum.

``source_targets`` turns weights into words to take from each source.
``plan_mix`` lays each source's documents end to end in a random but repeatable
order, again and again until the source's target is reached, and gives every
copy taken a training position between 0 and 1. A source's weight changes
linearly over training; its schedule's integral says how much of the source is
due by when, and the inverse of that integral says when a document is due.
``training_order`` returns the copies sorted by position.

Running sums are taken within slices of each source, and the slices' totals are
summed up before, so a source that holds most documents is no task of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.llm.words import word_count
from lakeshape.session import checkpoint_root, read_table

WEIGHTS = (5.0, 2.0, 1.0)
#: How much the weight of a source grows over training: 1 from nothing to twice its mean, -1 the reverse.
RAMPS = (-0.5, 0.0, 0.5)
MAX_REPEATS = 3
SLICES = 4096


def _by_turn(values: Sequence[float], place: Column) -> Column:
    return F.element_at(F.array(*(F.lit(float(v)) for v in values)), (place % len(values) + 1).cast("int"))


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, ramps: Sequence[float] = RAMPS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Add ``target`` and ``ramp`` to ``source, source_size``, one row per source.

    Sources in order of their names (null last) take the weights in turn. They
    share the sum of all sizes by weight, but none gets more than
    ``max_repeats`` times its size; what is over goes to the others by weight.

    In order of how little they can take per unit of weight, sources are capped
    as long as their limit lies below the level that all later ones would reach.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.withColumn("place", F.row_number().over(named) - 1).select(
        "source",
        "source_size",
        _by_turn(weights, F.col("place")).alias("weight"),
        _by_turn(ramps, F.col("place")).alias("ramp"),
        (F.col("source_size") * float(max_repeats)).alias("most"),
    )
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    )
    capped = rows.withColumn("capped", F.col("most") / F.col("weight") <= level)
    free = F.when(~F.col("capped"), F.col("weight"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("capped"), F.col("most"))).over(everything), F.lit(0.0))
    shared = F.coalesce(left * F.col("weight") / F.sum(free).over(everything), F.lit(0.0))
    return capped.select("source", "source_size", F.when(F.col("capped"), F.col("most")).otherwise(shared).alias("target"), "ramp")


def due_time(share: Column, ramp: Column) -> Column:
    """When ``share`` of a source has been asked for, if its weight is 1 - ramp at 0 and 1 + ramp at 1.

    By time t the demand is (1 - ramp) t + ramp t^2; this is its inverse.
    """
    start = 1 - ramp
    return F.when(share <= 0, F.lit(0.0)).otherwise(2 * share / (start + F.sqrt(start * start + 4 * ramp * share)))


def plan_mix(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    ramps: Sequence[float] = RAMPS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents with ``doc_id, source, size``.

    ``copies`` has an entry for each time the document is taken: ``words`` taken
    and ``position``. The copy at which a source's target is reached is taken in
    part, so a source's words add up to its target, rounded to a whole number.
    Documents not taken have no copies. A null source is a source of its own,
    null sizes count as 0, repeated rows as documents of their own. Documents
    with equal ids and sizes in one source follow each other in no fixed order.
    Columns that have the name of an added one are replaced.
    """
    columns = [F.col(f"d.`{c}`") for c in documents.columns if c not in ("source_size", "target", "copies")]
    rows = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("d"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("key"),
        F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("order"),
    ).withColumn("slice", F.pmod(F.shiftright("order", 40), F.lit(SLICES)))
    slices = rows.groupBy("key", "slice").agg(F.sum("size").alias("slice_size"), F.first(F.col("d.source"), True).alias("source"))
    sizes = slices.groupBy("key").agg(F.first("source", True).alias("source"), F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes.drop("key"), weights, ramps, max_repeats).withColumn(
        "key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    )
    up_to = Window.partitionBy("key").orderBy("slice")
    starts = slices.select("key", "slice", (F.sum("slice_size").over(up_to) - F.col("slice_size")).alias("slice_start"))
    plan = starts.join(targets.drop("source"), "key")

    along = Window.partitionBy("key", "slice").orderBy("order", F.col("doc_id"), "size")
    begin = F.col("slice_start") + F.sum("size").over(along.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")

    def copy(times: Column) -> Column:
        start = F.col("begin") + times * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))
        share = F.least(F.lit(1.0), F.try_divide(start + words / 2, "target"))
        return F.struct(words.alias("words"), due_time(share, F.col("ramp")).alias("position"))

    taken = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), copy), lambda c: c["words"] > 0)
    return (
        rows.withColumn("doc_id", F.col("d.doc_id"))
        .join(plan, ["key", "slice"])
        .withColumn("begin", begin)
        .select(*columns, "source_size", "target", taken.alias("copies"))
    )


def training_order(planned: DataFrame) -> DataFrame:
    """One row per copy taken, with its ``words`` and ``position``, sorted by position.

    These two replace columns of their names; the figures of the source are left out.
    """
    kept = [F.col(f"`{c}`") for c in planned.columns if c not in ("copies", "source_size", "target", "words", "position")]
    return planned.select(*kept, F.inline("copies")).orderBy("position", "doc_id")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document, and at which training positions."""
    checkpoint_root(spark)
    documents = read_table(spark, tables_dir, "documents")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    return plan_mix(sized).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"]).alias("taken"),
        F.transform("copies", lambda c: c["position"]).alias("positions"),
    )
