"""Catalog operations: databases, managed tables, descriptions and views."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeshape.sources.lake import row_counts


def publish_database(
    spark: SparkSession, database: str, tables: Mapping[str, DataFrame], location: str | None = None
) -> DataFrame:
    """Create and select ``database``, save each table as a managed table, list them with row counts.

    Tables replace earlier copies of the same name. ``location`` places a new
    database's folder (for example in a shared work folder).
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    spark.catalog.setCurrentDatabase(database)
    for name, table in tables.items():
        table.write.mode("overwrite").saveAsTable(f"`{database}`.`{name}`")
    listed = [t.name for t in spark.catalog.listTables(database) if not t.isTemporary]
    return row_counts(spark, {name: spark.table(f"`{database}`.`{name}`") for name in sorted(listed)})


def list_databases(spark: SparkSession) -> list[str]:
    """Names of the catalog's databases."""
    return [db.name for db in spark.catalog.listDatabases()]


def describe_tables(spark: SparkSession, database: str, names: list[str] | None = None) -> DataFrame:
    """One row per table and column: position from 1, column name and simple type name."""
    names = names or sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    rows = []
    for name in names:
        for position, column in enumerate(spark.catalog.listColumns(f"{database}.{name}"), start=1):
            rows.append((name, position, column.name, column.dataType))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def creation_statements(spark: SparkSession, database: str, names: list[str]) -> dict[str, str]:
    """Each table's ``CREATE TABLE`` statement as the catalog reports it."""
    return {
        name: spark.sql(f"SHOW CREATE TABLE `{database}`.`{name}`").collect()[0][0] for name in names
    }


def register_views(df: DataFrame, name: str) -> None:
    """Register ``df`` as a session view and as a view shared by all sessions of the application."""
    df.createOrReplaceTempView(name)
    df.createOrReplaceGlobalTempView(name)


def sql_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Define a session view in SQL and return it."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW `{name}` AS {query}")
    return spark.table(name)


def global_view(spark: SparkSession, name: str) -> DataFrame:
    """Read a view shared between sessions."""
    database = spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return spark.table(f"{database}.{name}")


def _folder_value(value: Column) -> Column:
    """Text as a partition value: the catalog cannot tell empty text from null, so it gets a ``~``, as do runs of ``~``."""
    return F.when(value.rlike(r"\A~*\z"), F.concat(value, F.lit("~"))).otherwise(value)


def _text_value(value: Column) -> Column:
    """The inverse of ``_folder_value``."""
    return F.when(value.rlike(r"\A~+\z"), F.substring(value, 2, 2**31 - 1)).otherwise(value)


def _text_keys(df: DataFrame, keys: Iterable[str]) -> list[str]:
    return [key for key in keys if isinstance(df.schema[key].dataType, StringType)]


def read_partitioned(spark: SparkSession, table: str) -> DataFrame:
    """Read a table that ``save_partitioned`` wrote, with empty text and null in its partition columns as they were.

    Filters on these columns still select folders.
    """
    df = spark.table(table)
    keys = [column.name for column in spark.catalog.listColumns(table) if column.isPartition]
    return df.withColumns({key: _text_value(F.col(f"`{key}`")) for key in _text_keys(df, keys)})


def save_partitioned(df: DataFrame, table: str, keys: list[str] | tuple[str, ...], fmt: str = "parquet") -> None:
    """Save ``df`` as a catalog table partitioned by ``keys``, replacing an earlier copy.

    The ``rebalance`` hint groups rows by the partition columns while adaptive
    execution splits values too large for one writer task and merges small
    ones, so a popular value is written by several tasks and rare values do
    not scatter into a file per input task. Empty text in a partition column is
    stored as ``~``; ``read_partitioned`` gives it back.
    """
    (
        df.withColumns({key: _folder_value(F.col(f"`{key}`")) for key in _text_keys(df, keys)})
        .hint("rebalance", *keys)
        .write.mode("overwrite")
        .format(fmt)
        .partitionBy(*keys)
        .saveAsTable(table)
    )
