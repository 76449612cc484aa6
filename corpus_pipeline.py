"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before
kept, and the folder of tables (``labels`` for the classifier). All but the last
return the columns of ``docs``. ``run`` writes each stage's result under the
session's checkpoint folder and reads it back for the next, so a stage never
repeats the work of those before it. Documents may have more columns, whatever
their names: the first four stages pass them on unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm import bpe_codec, curriculum_mix, jaccard_join, quality_model, site_lines
from lakeshape.llm.words import word_count
from lakeshape.session import read_table, work_dir

GOOD_ENOUGH = 0.3
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _packed(docs: DataFrame, *inputs: str | Column) -> DataFrame:
    """Only the ``inputs`` of an operator, and all columns in one, ``document``, where no name can clash with an added one."""
    return docs.select(*inputs, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labels, scores below ``GOOD_ENOUGH``."""
    weights = quality_model.train_on_labels(docs, read_table(spark, sf_dir, "labels"))
    scored = quality_model.score(_packed(docs, "text"), weights)
    return scored.where(F.col("score") >= GOOD_ENOUGH).select("document.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out that many documents of one source share; ``n_chars`` follows the text."""
    cleaned = site_lines.drop_boilerplate(_packed(docs, "source", "text"))
    n_chars = F.when(F.col("dropped_lines") > 0, F.char_length("text")).otherwise(F.col("document.n_chars")).cast("long")
    new = {"text": F.col("text"), "n_chars": n_chars}
    return cleaned.select(*(new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 percent of their five-word n-grams."""
    return jaccard_join.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents up to their source's target, some several times, in training order.

    Documents stay whole: the copy at which a source reaches its target is taken
    if at least half of it fits.
    """
    sized = _packed(docs, "doc_id", "source", word_count(F.col("text")).alias("size"))
    copies = curriculum_mix.training_order(curriculum_mix.plan_mix(sized))
    return copies.where(2 * F.col("words") >= F.col("size")).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text.

    The documents' files are in training order. ``part`` and ``row`` say where in
    them a document stands, so sorting by these two gives that order again.
    """
    bpe = bpe_codec.BytePairEncoding(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int").alias("part")
    coded = bpe.round_trip(docs.select("doc_id", "source", "text", part, F.col("_metadata.row_index").alias("row")))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.floor(F.octet_length("ids") / 4).alias("n_tokens")
    return coded.select("part", "row", "doc_id", "source", "ids", n_tokens, same.alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("n-gram jaccard join", drop_near_duplicates),
    ("source mix", mix_sources),
    ("byte-level bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents; returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = work_dir(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
