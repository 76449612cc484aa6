"""Lake zones: Raw, Trusted and Refined folders laid out by run date.

Every zone table lives under ``<root>/yyyy/MM/dd/<name>``. Rerunning a date
replaces exactly that date's tables and leaves other dates untouched. New files
are written beside the old ones and take their place only when complete, so a
failed run leaves the date as it was. The replaced copy stays beside the new one
under a name starting with ``_``, which Spark's readers skip, until the lake's
retention rules remove it. Raw landing keeps records, not bytes: all columns are
text, written as CSV.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.sources.files import read_csv_text, write_csv


def as_date(run_date: str | dt.date) -> dt.date:
    """A run date given as ``date`` or ISO text, as a ``date``."""
    return run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))


def dated_path(root: str, run_date: str | dt.date, *parts: str) -> str:
    """``root/yyyy/MM/dd[/parts...]``."""
    day = as_date(run_date)
    return "/".join([root.rstrip("/"), f"{day:%Y}", f"{day:%m}", f"{day:%d}", *parts])


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Replace the folder ``path`` by what ``write(folder)`` writes, once that is complete.

    Needs a classic (not Spark Connect) session, whose file system renames the folders.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    run = uuid.uuid4().hex[:12]
    incoming = hadoop.Path(target.getParent(), f"_{target.getName()}-incoming-{run}")
    replaced = hadoop.Path(target.getParent(), f"_{target.getName()}-replaced-{run}")
    try:
        write(incoming.toString())
    except Exception:
        store.delete(incoming, True)
        raise
    if store.exists(target) and not store.rename(target, replaced):
        raise OSError(f"{path} could not be set aside; the new files are in {incoming.toString()}")
    if not store.rename(incoming, target):
        store.rename(replaced, target)
        raise OSError(f"{path} could not be replaced; the new files are in {incoming.toString()}")
    spark.catalog.refreshByPath(path)


def land_raw(df: DataFrame, root: str, source: str, run_date: str | dt.date, sep: str = ",") -> str:
    """Land records as all-text CSV under ``root/Raw/<source>/yyyy/MM/dd``; returns that folder."""
    target = dated_path(f"{root.rstrip('/')}/Raw/{source}", run_date)
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    replace_folder(df.sparkSession, target, lambda folder: write_csv(as_text, folder, header=True, sep=sep))
    return target


def read_landed(spark: SparkSession, folder: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Read landed CSV records back as text."""
    return read_csv_text(spark, folder, sep=sep, header=True)


def write_zone(
    tables: Mapping[str, DataFrame],
    root: str,
    run_date: str | dt.date,
    n_files: int | None = None,
    fmt: str = "parquet",
) -> dict[str, str]:
    """Write each table under ``root/yyyy/MM/dd/<name>``, replacing only that date.

    ``n_files`` shuffles each table into that many files; the upstream scan
    and filters keep their parallelism (a ``coalesce`` would run them in
    ``n_files`` tasks). By default each table keeps its natural partitioning.
    """
    paths = {}
    for name, table in tables.items():
        path = dated_path(root, run_date, name)
        out = table.repartition(n_files) if n_files else table
        replace_folder(table.sparkSession, path, out.write.format(fmt).save)
        paths[name] = path
    return paths


def register_folders(
    spark: SparkSession, folders: Mapping[str, str], database: str, fmt: str = "parquet"
) -> list[str]:
    """Register each folder as an external catalog table ``database.<name>``.

    The database is created when missing; an earlier registration of the
    same name is replaced (only the catalog entry, never the files).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, path in folders.items():
        qualified = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(f"{database}.{name}", path=path, source=fmt)
        names.append(f"{database}.{name}")
    return names


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``rows``, as one union of small aggregates."""
    parts = [
        table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, table in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
