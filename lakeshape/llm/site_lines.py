"""Line dedup by site-relative frequency.

Menus, banners and footers stand on many pages of one site and mean nothing
there. For every site this counts on how many of its pages each line stands,
and drops lines whose share of the site's pages exceeds a ratio. Pages with the
same text count once, so that copies do not make their own lines frequent.

Lines are compared by a 64-bit hash, without white space around them. A site's
boilerplate is short however large the site is: pages of L lines on average
have at most L / ratio lines above the ratio. The table of all sites'
boilerplate is written out before the join, so that Spark sees its true size
and broadcasts it only below the session's threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.session import read_table, work_dir


def _stripped(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\x0b\f"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_stripped(line))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def boilerplate_lines(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """The hashes of each site's boilerplate lines: ``site`` and array ``common``, from ``site, text``."""
    pages = pages.withColumn("page", F.xxhash64("text"))
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    hashes = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda x: _stripped(x) != ""), _line_hash))
    texts = pages.select("site", "page", hashes.alias("lines")).dropDuplicates(["site", "page"])
    counts = texts.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("n"))
    often = counts.where(F.col("n") >= min_pages)
    return (
        often.join(totals.withColumnRenamed("site", "of_site"), F.col("site").eqNullSafe(F.col("of_site")))
        .where(F.col("n") > ratio * F.col("pages"))
        .groupBy("site")
        .agg(F.collect_list("line").alias("common"))
    )


def drop_boilerplate(
    pages: DataFrame,
    site: str = "source",
    text: str = "text",
    ratio: float = 0.05,
    min_pages: int = 3,
) -> DataFrame:
    """Take lines that stand on more than ``ratio`` of their site's pages out of ``text``.

    Adds ``dropped_lines``. A line must stand on ``min_pages`` pages at least,
    so that small sites lose nothing by chance. Pages of a site with the same text
    count as one. Near copies do not: if they are more than ``ratio`` of a site,
    all of them lose the lines they share. Blank lines stay. Null texts stay null
    and count as one page; pages with a null site form a site of their own. Other
    columns are passed on, but one named ``dropped_lines`` is replaced.
    """
    folder = work_dir(pages.sparkSession, "boilerplate")
    boilerplate_lines(pages.select(F.col(site).alias("site"), F.col(text).alias("text")), ratio, min_pages).write.parquet(folder)
    common = pages.sparkSession.read.schema("site string, common array<bigint>").parquet(folder)
    columns = pages.columns
    joined = pages.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("p")).join(
        common, F.col(f"p.`{site}`").eqNullSafe(F.col("site")), "left"
    )
    old = F.col(f"p.`{text}`")
    kept = F.filter(_lines(old), lambda x: ~F.array_contains("common", _line_hash(x)))
    cleaned = joined.withColumn("kept", F.when(F.col("common").isNotNull(), kept))
    new = F.when(F.col("kept").isNotNull(), F.array_join("kept", "\n")).otherwise(old)
    dropped = F.when(F.col("kept").isNotNull(), F.size(_lines(old)) - F.size("kept")).otherwise(0)
    return cleaned.select(
        *(new.alias(text) if c == text else F.col(f"p.`{c}`") for c in columns if c != "dropped_lines"),
        dropped.cast("long").alias("dropped_lines"),
    )


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the boilerplate lines of their source."""
    return drop_boilerplate(read_table(spark, tables_dir, "documents"))
