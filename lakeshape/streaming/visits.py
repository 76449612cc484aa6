"""Streaming count of store visits per day.

Visits arrive as files in a watched folder, in arrival order. Each visit id
counts once: a redelivered row is dropped by streaming de-duplication on
``visit_id``, whose state lives in the checkpoint. A late row still counts
towards its own day, because the per-day counts are kept as streaming state
and re-emitted whole (complete mode) after every micro-batch.

Each micro-batch's snapshot of the counts is written under
``<output>/batch_id=<n>``; ``read_daily_visits`` returns the newest snapshot.
A replayed batch rewrites only its own snapshot folder, so a restart from
the checkpoint never double counts.

State size: the de-duplication state holds every visit id seen, since a visit may
come however late. On large streams set the session's
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB state store,
which keeps the state on disk instead of in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def daily_visit_counts(visits: DataFrame) -> DataFrame:
    """Distinct visit ids per calendar day of ``visit_page_date`` (batch or streaming)."""
    unique = visits.dropDuplicates(["visit_id"])
    return unique.groupBy(F.to_date("visit_page_date").alias("day")).agg(F.count(F.lit(1)).alias("visits"))


def _snapshot_writer(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch_id={batch_id}")

    return write


def start_daily_visits(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming count over Parquet visit files arriving in ``input_dir``."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)
    writer = (
        daily_visit_counts(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_daily_visits(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest snapshot of the per-day counts."""
    snapshots = spark.read.parquet(output_dir)
    newest = snapshots.agg(F.max("batch_id")).scalar()
    return snapshots.filter(F.col("batch_id") == newest).select("day", "visits")
