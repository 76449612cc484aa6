"""How far the sources of each language differ in the words they use.

A source that writes unlike the others of its language may be mislabelled,
machine-made or about one subject only. ``count_terms`` counts terms per
language and source: one pass over a text's bytes lowers capitals and blanks
everything that is no letter, a split gives the terms, and a counter per document
their frequencies. Tasks add the counters up before anything is shuffled.

``compare_sources`` turns the counts into smoothed shares and reports how far the
sources lie apart, and which terms a source uses more than its language does.
Shares are whole numbers, in parts of ``PARTS``, so every run gives the same.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.session import read_table, stored

#: ASCII letters become small ones, bytes of other characters stay, all else separates terms.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: A term must stand in this many documents of its language.
LEAST_DOCUMENTS = 30
#: Occurrences added to every count, so that a term a source lacks has a share as well.
SMOOTHING = 5
PARTS = 1_000_000_000
#: Terms reported per source at most.
TOP_TERMS = 50
#: Distinct terms that a counting task gathers before it passes them on.
TERMS_AT_ONCE = 300_000
COUNTED = "lang string, source string, term string, n long, documents long"


class _Tally:
    """Occurrences of each term, and the documents it stands in, for each language and source."""

    def __init__(self) -> None:
        self.groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def add(self, group: tuple[str, str], text: bytes) -> None:
        found = Counter(text.translate(LETTERS).split())
        occurrences, documents = self.groups.setdefault(group, (Counter(), Counter()))
        documents.update(found.keys())
        for term, n in found.items():
            occurrences[term] += n

    def __len__(self) -> int:
        return sum(len(documents) for _, documents in self.groups.values())

    def batches(self) -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in self.groups.items():
            terms = pa.array(documents.keys(), pa.binary()).cast(pa.string())
            yield pa.record_batch({
                "lang": pa.repeat(lang, len(terms)),
                "source": pa.repeat(source, len(terms)),
                "term": terms,
                "n": pa.array([occurrences[term] for term in documents], pa.int64()),
                "documents": pa.array(documents.values(), pa.int64()),
            })


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tally = _Tally()
    for batch in batches:
        groups = zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
        for group, text in zip(groups, batch["text"].cast(pa.binary())):
            tally.add(group, text.as_py())
        if len(tally) > TERMS_AT_ONCE:
            yield from tally.batches()
            tally = _Tally()
    yield from tally.batches()


def _labels(documents: DataFrame) -> list[Column]:
    return [F.coalesce(documents[name], F.lit("")).alias(name) for name in ("lang", "source")]


def count_terms(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents``: how often each term occurs, and in how many documents.

    Needs ``lang, source, text``; other columns are ignored. Nulls count as empty
    text. Repeated rows are documents of their own.
    """
    texts = documents.select(*_labels(documents), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(_count, COUNTED)
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in parts of ``PARTS``, rounded down, plus one."""
    smoothed = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)")
    return F.call_function("div", smoothed, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up how far each two sources of a language lie apart; ``shares`` has a term's share in each of them."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch["lang"].to_numpy(zero_copy_only=False)
        for lang in dict.fromkeys(langs):
            shares = batch["shares"].filter(pa.array(langs == lang)).flatten().to_numpy().reshape(np.sum(langs == lang), -1)
            apart = np.stack([np.abs(shares - shares[:, [i]]).sum(axis=0) for i in range(shares.shape[1])])
            sums[lang] = sums.get(lang, 0) + apart
    for lang, apart in sums.items():
        for place, row in enumerate(apart):
            yield pa.record_batch({
                "lang": pa.repeat(lang, len(row)),
                "place": pa.repeat(np.int32(place), len(row)),
                "other": np.arange(len(row), dtype="int32"),
                "value": row,
            })


def compare_sources(
    documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS
) -> tuple[DataFrame, DataFrame]:
    """How far sources lie apart, and the terms each of them favours; both have ``lang, source, item, value, rank``.

    Shares are taken over the terms that stand in ``least_documents`` documents of
    a language. In the first table ``item`` is another source of the language and
    ``value`` the sum of the differences between the two sources' shares. In the
    second it is a term that the source uses more than its language as a whole,
    and ``value`` the difference; only the first ``top_terms`` are listed.

    The farthest come first, ties by name. Null languages and sources count as
    empty names. A source without terms, or in a language without common ones, is
    compared too. Each term carries a number for every source of its language, so
    sources must be kinds of origin, some thousands at most, not single pages.
    """
    counts = stored(count_terms(documents), "term-counts")
    common = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"))
    common = common.where(F.col("documents") >= least_documents).drop("documents")
    used = stored(counts.drop("documents").join(common, ["lang", "term"]), "common-terms")

    groups = documents.select(*_labels(documents)).distinct()
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    vocabulary = used.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    sources = (
        groups.join(totals, ["lang", "source"], "left")
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources"))
        .join(vocabulary, "lang", "left")
    )
    langs = stored(sources, "compared-sources")

    found = used.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("found"))
    shares = found.join(langs, "lang").select("lang", F.transform("sources", lambda s: _share(
        F.coalesce(F.try_element_at("found", s["source"]), F.lit(0)), s["total"], F.col("terms"))).alias("shares"))
    apart = shares.mapInArrow(_distances, "lang string, place int, other int, value long")
    apart = apart.groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
    placed = langs.select("lang", F.posexplode("sources").alias("place", "own"), "sources")
    pairs = placed.select("lang", "place", "own.source", F.posexplode("sources").alias("other", "item")).where("place <> other")
    pairs = pairs.join(apart, ["lang", "place", "other"], "left").select(
        "lang", "source", F.col("item.source").alias("item"), F.coalesce("value", F.lit(0)).cast("long").alias("value"))

    lang_total = F.aggregate("sources", F.lit(0).cast("long"), lambda total, s: total + s["total"])
    own = langs.select("lang", "terms", lang_total.alias("lang_total"), F.inline("sources"))
    value = _share(F.col("n"), F.col("total"), F.col("terms")) - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    favoured = used.join(own, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), value.alias("value"))

    farthest = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (
        pairs.withColumn("rank", farthest),
        favoured.where("value > 0").withColumn("rank", farthest).where(F.col("rank") <= top_terms),
    )


def audit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both comparisons of all documents' sources in one table; ``part`` is ``pair`` or ``term``."""
    pairs, terms = compare_sources(read_table(spark, tables_dir, "documents"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(terms.withColumn("part", F.lit("term")).select(columns))


# Ship the worker-side functions by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
