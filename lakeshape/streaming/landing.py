"""Streaming landing of credit files into the dated Raw zone.

CSV files (with a header, all columns read as text) dropped into a watched
folder are landed record by record under ``<root>/Raw/<source>/yyyy/MM/dd``
by Spark's file sink. The checkpoint records which input files were taken and
the sink's log which output files were committed, so every record lands
exactly once however often the job is stopped and restarted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshape.sources.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from lakeshape.sources.lake import dated_path

# Columns of the raw credits file, in file order.
CREDIT_COLUMNS = (
    "id", "tituloPincipal", "tituloOriginal", "anoLancamento", "tempoMinutos", "genero", "notaMedia",
    "numeroVotos", "generoArtista", "personagem", "nomeArtista", "anoNascimento", "anoFalecimento",
    "profissao", "titulosMaisConhecidos",
)
CREDITS_TEXT_SCHEMA = ", ".join(f"{name} string" for name in CREDIT_COLUMNS)


def landing_folder(root: str, source: str, run_date: str | dt.date) -> str:
    """The dated Raw folder ``root/Raw/<source>/yyyy/MM/dd`` the stream lands into."""
    return dated_path(f"{root.rstrip('/')}/Raw/{source}", run_date)


def start_landing(
    spark: SparkSession,
    input_dir: str,
    root: str,
    checkpoint_dir: str,
    run_date: str | dt.date,
    source: str = "input-local",
    sep: str = "|",
    schema: str = CREDITS_TEXT_SCHEMA,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing CSV files that appear in ``input_dir``."""
    stream = (
        spark.readStream.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("header", True)
        .option("sep", sep)
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(input_dir)
    )
    writer = (
        stream.writeStream.outputMode("append")
        .format("csv")
        .options(**CSV_WRITE_OPTIONS)
        .option("header", True)
        .option("sep", sep)
        .option("path", landing_folder(root, source, run_date))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_landed_credits(
    spark: SparkSession, root: str, run_date: str | dt.date, source: str = "input-local", sep: str = "|"
) -> DataFrame:
    """The committed landed records of one date, as text."""
    folder = landing_folder(root, source, run_date)
    return (
        spark.read.schema(CREDITS_TEXT_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .option("header", True)
        .option("sep", sep)
        .csv(folder)
        .select(*[F.col(c) for c in CREDIT_COLUMNS])
    )
