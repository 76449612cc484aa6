"""Large single files from outside, read by many tasks at once.

A CSV file whose quoted values hold line breaks, or a JSON array, has no mark that
says where a record ends: a line break or bracket may stand inside a text. Spark's
own readers therefore give such a file to one task. Here Spark divides it into byte
ranges of pieces that end with a possible end of record, and reads them twice:

1. Each range reports what it changes (quotes opened or closed, brackets opened),
   for both cases: that it starts inside a text or outside. Going through these few
   figures in order tells how every range really starts.
2. Knowing that, each range puts its pieces together to records. Records that
   reach across ranges come in parts, which are joined afterwards.

Files are in UTF-8, with texts in double quotes. The records are stored once in the
session's work folder, since ranges must not change between the two steps.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakeshape.session import stored
from lakeshape.sources.files import CSV_READ_OPTIONS, TIMESTAMP_NTZ_FORMAT

RANGE_BYTES = 64 * 2**20
RECORDS_AT_ONCE = 5_000
ESCAPED = re.compile(r"\\.", re.DOTALL)


class Layout(NamedTuple):
    """``end`` ends a record where nothing is open; each ``opening`` needs an ``end`` of its own."""

    end: str
    opening: str | None
    escapes: bool


CSV, JSON = Layout("\n", None, False), Layout("}", "{", True)


class State(NamedTuple):
    """Whether a text is open, and how many brackets."""

    in_text: bool = False
    depth: int = 0

    def after(self, piece: str, layout: Layout) -> State:
        """The state behind a piece and the end sign that follows it."""
        if layout.opening is None:
            return State(self.in_text ^ bool(piece.count('"') % 2))
        parts = ESCAPED.sub("", piece).split('"')
        opened = sum(part.count(layout.opening) for part in parts[int(self.in_text) :: 2])
        in_text = self.in_text ^ (len(parts) % 2 == 0)
        return State(in_text, self.depth + opened - (not in_text))

    @property
    def is_open(self) -> bool:
        return self.in_text or self.depth > 0


@contextmanager
def _fixed_ranges(spark: SparkSession, range_bytes: int) -> Iterator[None]:
    """Divide files alike each time, however many executors there are."""
    wanted = {"maxPartitionBytes": range_bytes, "openCostInBytes": 1, "minPartitionNum": 1}
    before = {name: spark.conf.get(f"spark.sql.files.{name}", None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(f"spark.sql.files.{name}", str(value))
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(f"spark.sql.files.{name}") if value is None else spark.conf.set(f"spark.sql.files.{name}", value)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], str]]:
    for batch in batches:
        yield from zip(zip(batch["file"].to_pylist(), batch["start"].to_pylist()), batch["value"].to_pylist())


def _changes(layout: Layout):
    """What each range changes, if it starts outside a text and if inside."""

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int], list[State]] = {}
        for place, piece in _pieces(batches):
            found[place] = [state.after(piece, layout) for state in found.get(place, (State(False), State(True)))]
        rows = [(*place, *outside, *inside) for place, (outside, inside) in found.items()]
        names = ["file", "start", "text_a", "depth_a", "text_b", "depth_b"]
        kinds = [pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.bool_(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [()] * 6, kinds)], names)

    return changes


def _starts(changes: DataFrame) -> dict[tuple[str, int], State]:
    """How each range starts; there is one row for each of them."""
    found, state, last = {}, State(), None
    for row in sorted(changes.collect(), key=lambda row: (row.file, row.start)):
        if row.file != last:
            state, last = State(), row.file
        found[row.file, row.start] = state
        text, depth = (row.text_b, row.depth_b) if state.in_text else (row.text_a, row.depth_a)
        state = State(text, state.depth + depth)
    return found


def _join(layout: Layout, starts: dict[tuple[str, int], State]):
    """Records, or what a range has of them: ``whole``, or else ``first`` if a record starts here."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now, state, number, held, first = None, State(), 0, [], True
        for place, piece in _pieces(batches):
            if place != now:
                if held:
                    yield *now, number, False, first, layout.end.join(held)
                now, state, number, held = place, starts[place], 0, []
                first = not state.is_open
            held.append(piece)
            state = state.after(piece, layout)
            if not state.is_open:
                yield *now, number, first, first, layout.end.join(held)
                number, held, first = number + 1, [], True
        if held:
            yield *now, number, False, first, layout.end.join(held)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = []
        names = ["file", "start", "number", "whole", "first", "record"]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.string()]
        for row in rows(batches):
            some.append(row)
            if len(some) == RECORDS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*some), kinds)], names)
                some = []
        if some:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*some), kinds)], names)

    return join


def read_records(spark: SparkSession, path: str, layout: Layout, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``file, start, number, record`` for each record; ``start`` and ``number`` are 0 for a file's first one."""
    with _fixed_ranges(spark, range_bytes):
        pieces = spark.read.option("lineSep", layout.end).text(path).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value"
        )
        changes = pieces.mapInArrow(_changes(layout), "file string, start long, text_a boolean, depth_a long, text_b boolean, depth_b long")
        schema = "file string, start long, number long, whole boolean, first boolean, record string"
        found = stored(pieces.mapInArrow(_join(layout, _starts(changes)), schema), "file-records")
    columns = ["file", "start", "number", "record"]
    # There are a few parts for each range at most.
    parts = found.where("NOT whole").withColumn(
        "chain", F.sum(F.col("first").cast("int")).over(Window.partitionBy("file").orderBy("start", "number"))
    )
    joined = parts.groupBy("file", "chain").agg(F.array_sort(F.collect_list(F.struct("start", "number", "record"))).alias("parts"))
    joined = joined.select("file", F.col("parts")[0]["start"].alias("start"), F.col("parts")[0]["number"].alias("number"),
                           F.array_join("parts.record", layout.end).alias("record"))
    return found.where("whole").select(columns).unionByName(joined.select(columns))


def read_large_csv(spark: SparkSession, path: str, sep: str = ",", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read CSV files with a header, all columns as text, several tasks a file.

    Line breaks, quotes (doubled) and separators inside quotes are part of the text.
    An empty field is null, an empty text in quotes stays one. Records end with a
    line feed, before which a carriage return is left out. Blank lines are skipped.
    All files need the header of the first.
    """
    records = read_records(spark, path, CSV, range_bytes).withColumn("record", F.regexp_replace("record", r"\r\z", ""))
    is_header = (F.col("start") == 0) & (F.col("number") == 0)
    header = records.where(is_header).orderBy("file").select("record").first()
    if header is None:
        raise ValueError(f"{path} has no header")
    names = next(csv.reader([header.record.removeprefix("\ufeff")], delimiter=sep))
    schema = StructType()
    for name in names:
        schema.add(name, StringType())
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "lineSep"} | {"sep": sep}
    rows = records.where(~is_header & (F.col("record") != ""))
    return rows.select(F.from_csv("record", schema.toDDL(), options).alias("row")).select("row.*")


def read_large_json_array(spark: SparkSession, path: str, schema: str | StructType, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read files that each hold one JSON array of objects, several tasks a file, also if all stands in one line."""
    records = read_records(spark, path, JSON, range_bytes)
    whole = F.concat(F.regexp_extract("record", r"(?s)\{.*", 0), F.lit("}"))
    options = {"mode": "FAILFAST", "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT}
    return records.where(F.contains("record", F.lit("{"))).select(F.from_json(whole, schema, options).alias("row")).select("row.*")


# Ship the worker-side functions by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
