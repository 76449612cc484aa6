"""File readers and writers: CSV, JSON lines, JSON arrays, key lists, Parquet.

Text round trips must give back every value unchanged, so the CSV writers
keep leading and trailing blanks, quote where needed and distinguish null
(an empty field) from empty text (``""``). The readers read quoted line breaks
by default, which keeps each file in one task; pass ``multi_line=False`` for
large files without line breaks inside values, so that Spark can split them.
Files written here hold a bounded number of records, so either way is parallel.

JSON arrays are produced by the executors: Spark serialises each record with
``to_json`` and a small Arrow-batched step adds the brackets and commas while
streaming, so no array is ever assembled in memory.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Options that make a CSV text round trip exact.
CSV_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "quote": '"',
    "maxRecordsPerFile": "500000",
}
CSV_READ_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "mode": "FAILFAST",
    # Only an unquoted empty field is null; a quoted "" stays empty text. The
    # reader maps empty fields to this marker first, so it must never be real data.
    "nullValue": "\u0000",
}
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write CSV files; values keep their blanks, null and empty text stay distinct."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("header", header).option("sep", sep).csv(path)


def _csv_reader(spark: SparkSession, header: bool, sep: str, multi_line: bool) -> DataFrameReader:
    return spark.read.options(**CSV_READ_OPTIONS).options(header=header, sep=sep, multiLine=multi_line)


def read_csv_text(
    spark: SparkSession, paths: str | Sequence[str], sep: str = ",", header: bool = True, multi_line: bool = True
) -> DataFrame:
    """Read CSV with a header as all-text columns; typing is left to later casts."""
    return _csv_reader(spark, header, sep, multi_line).csv(list(paths) if not isinstance(paths, str) else paths)


def read_csv_schema(
    spark: SparkSession, path: str, schema: str | StructType, header: bool = False, sep: str = ",", multi_line: bool = True
) -> DataFrame:
    """Read CSV with a positional schema (DDL string or ``StructType``)."""
    return _csv_reader(spark, header, sep, multi_line).schema(schema).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """Read CSV with a header and types inferred from the values (an extra pass over the data)."""
    return _csv_reader(spark, True, sep, multi_line).option("inferSchema", True).csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line; zone-less timestamps keep their microseconds."""
    df.write.mode(mode).option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read JSON lines with a fixed schema (no inference pass)."""
    return spark.read.schema(schema).option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT).json(path)


def _array_lines(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that turns a partition's JSON records into the lines of arrays of ``length`` records.

    The first record of an array gets an opening bracket, later ones a comma, the
    last a closing bracket. One line is held back between Arrow batches until it is
    known whether another record follows it.
    """
    def lines_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, done = None, 0
        for batch in batches:
            records = batch["value"]
            if records.empty:
                continue
            opens = [place % length == 0 for place in range(done, done + len(records))]
            done += len(records)
            if held is not None:
                yield pd.DataFrame({"value": [held + "]" if opens[0] else held]})
            lines = [
                ("[" if first else ",") + record + ("]" if next_first else "")
                for record, first, next_first in zip(records, opens, [*opens[1:], False])
            ]
            held = lines.pop()
            yield pd.DataFrame({"value": pd.Series(lines, dtype="object")})
        if held is not None:
            yield pd.DataFrame({"value": [held + "]"]})

    return lines_of


def write_json_array(
    df: DataFrame,
    path: str,
    shards: int | None = None,
    key: str | None = None,
    records_per_file: int = 100_000,
    mode: str = "errorifexists",
) -> None:
    """Write records as JSON arrays, one array per file.

    By default the number of files follows the data: each holds at most
    ``records_per_file`` records. ``shards`` instead sets the most files to write.
    Records are dealt to them round robin, which keeps the files even however the
    records repeat; with ``key``, equal keys go to one file. Null fields are written
    as null and non-ASCII text is kept as is.
    """
    value = F.to_json(F.struct(*[df[c] for c in df.columns]), {"ignoreNullFields": "false"}).alias("value")
    if shards is None:
        if key is not None:
            raise ValueError("a key needs a number of shards")
        lines = df.select(value).mapInPandas(_array_lines(records_per_file), "value string")
        lines.write.mode(mode).option("maxRecordsPerFile", records_per_file).text(path)
        return
    if key is None:
        spread = df.select(value).repartition(shards)
    else:
        spread = df.select(value, df[key].alias("__key")).repartition(shards, "__key").select("value")
    spread.mapInPandas(_array_lines(sys.maxsize), "value string").write.mode(mode).option("maxRecordsPerFile", 0).text(path)


def read_json_array(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read files that each hold one JSON array, one row per element, with a fixed schema."""
    return spark.read.schema(schema).option("multiLine", True).option("recursiveFileLookup", True).json(path)


def write_key_list(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Newline-separated keys without a header; duplicates are kept."""
    df.select(F.col(column).cast("string")).write.mode(mode).text(path)


def write_compacted(df: DataFrame, path: str, n_files: int = 1, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Rewrite a table as exactly ``n_files`` files (fewer only with fewer rows).

    Rows are dealt round robin, so the files are even whatever the key skew.
    """
    df.repartition(n_files).write.mode(mode).format(fmt).save(path)


def files_behind(df: DataFrame) -> DataFrame:
    """Row count and number of distinct data files the rows were read from."""
    return df.select(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file").cast("int").alias("files")
    )


# Ship this module's worker-side functions by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
