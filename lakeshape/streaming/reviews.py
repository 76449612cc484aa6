"""Streaming append of review documents to the review dimension.

Review documents arrive as JSON-lines files in a watched folder. Each row is
shaped exactly as the batch review dimension (``plans.warehouse``) shapes it,
strict parsing included, and appended to a Parquet folder by Spark's file
sink. The sink and the checkpoint together make the output exactly once
across stops and restarts: readers of the output folder see only committed
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeshape.plans.warehouse import review_dimension


def start_reviews_to_dimension(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending arriving review documents to the dimension folder ``output_dir``."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).json(input_dir)
    writer = (
        review_dimension(stream)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_review_dimension(spark: SparkSession, output_dir: str) -> DataFrame:
    """The committed rows of the streamed review dimension."""
    return spark.read.parquet(output_dir)
