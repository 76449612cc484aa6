"""Session settings that hold while an operator runs its own steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Rows handed to Python at a time. Whole texts are large, so a few hundred fill a batch.
TEXTS_A_BATCH = 500


@contextmanager
def lean_steps(spark: SparkSession) -> Iterator[None]:
    """Small batches for Python, and no shuffle files left from steps that are over.

    For operators that store the result of each step, so that nothing reads the
    files of its shuffles again. The session's own settings return at the end.
    """
    wanted = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(TEXTS_A_BATCH),
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
