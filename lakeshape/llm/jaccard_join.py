"""N-gram Jaccard join with PartEnum signatures, and the groups of documents that its links form.

A document is the set of its word n-grams. Two documents are linked if their
sets' Jaccard similarity reaches a threshold, which bounds in how many n-grams
they may differ, given their sizes. For sets of one band of sizes the n-grams
are dealt into more partitions than they may differ in, so similar sets agree in
some partitions entirely. The hash of what a set has in one partition is a
signature; empty partitions, in which many sets agree, count only in subsets of
several. Similar sets therefore share a signature, without exception.

Sets that share one are compared in two steps, which never list all pairs:

1. Within each signature's group, every set with the one that meets most others
   there. In a group of near copies that is usually what they were copied from.
2. Where a group still falls into several components, the rest of its pairs
   across components, in blocks within tasks. Each set has a parity sketch: bits
   that each of its n-grams flips. Two sketches differ in no more bits than the
   sets in n-grams, so most pairs are ruled out at once, and only the others
   leave the task.

The sets of all pairs left are built again from the texts and compared exactly.
Documents with equal sets count as one throughout. Sets are told apart by 64-bit
hashes, as are n-grams.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.components import connected_components
from lakeshape.llm.settings import lean_steps
from lakeshape.llm.words import WordHasher, binary_portions, mix
from lakeshape.session import checkpoint_root, read_table, work_dir

#: Sets of one signature that are compared as one block, and rows of such blocks in a task.
BLOCK = 2_000
ROWS_A_TASK = 12_000
PLACES = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xFF51AFD7ED558CCD, 0x9FB21C651E98DF25, 0xA0761D6478BD642F], "uint64")


class Similarity:
    """A threshold in percent, and what follows from it for sets of given sizes."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        ends, low = [], 1
        while low < 2**40:
            ends.append(low * 100 // percent)
            low = ends[-1] + 1
        self.band_ends = np.array(ends)
        self.known: dict[int, tuple[int, int]] = {}

    def most_different(self, sizes: np.ndarray | int) -> np.ndarray | int:
        """In how many n-grams two similar sets differ at most, from the sum of their sizes."""
        return (100 - self.percent) * sizes // (100 + self.percent)

    def partitions(self, band: int) -> tuple[int, int]:
        """Partitions for a band, 0 if its sets are similar only when equal, and how many of them are to spare.

        Similar sets agree in more partitions than are to spare. There are enough
        for few sets to have more empty ones, even among the smallest sets.
        """
        if band not in self.known:
            differ = int(self.most_different(2 * int(self.band_ends[band])))
            smallest = int(self.band_ends[band - 2]) + 1 if band > 1 else 1
            about = 1.1 * (differ + 1)
            empty = about * math.exp(-smallest / about)
            spare = math.ceil(1.3 * empty + 4 * math.sqrt(empty))
            self.known[band] = (differ + 1 + spare if differ else 0, spare)
        return self.known[band]

    def reached(self, shared: Column, sizes: Column) -> Column:
        return 100 * shared >= self.percent * (sizes - shared)


def shingle_sets(texts: list[bytes], hasher: WordHasher, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams. A shorter text is one n-gram, an empty one has none."""
    hashes, cuts = hasher.hash(texts)
    grams = np.zeros(len(hashes), "uint64")
    for place in range(min(words, len(hashes))):
        grams[: len(hashes) - place] += hashes[place:] * PLACES[place % len(PLACES)] * np.uint64(2 * (place // len(PLACES)) + 1)
    grams = mix(grams)
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if end - start >= words:
            yield np.unique(grams[start : end - words + 1])
        elif end > start:
            yield mix(np.array([sum(int(h) * int(p) for h, p in zip(hashes[start:end], PLACES)) % 2**64], "uint64"))
        else:
            yield grams[:0]


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a set."""
    return int(mix(np.array([mix(shingles).sum(dtype="uint64") + np.uint64(len(shingles))], "uint64")).view("int64")[0])


def parity_sketch(shingles: np.ndarray) -> bytes:
    """At least four bits for each n-gram, of which each n-gram flips one."""
    bits = max(64, 1 << (4 * len(shingles) - 1).bit_length())
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype("int64"), minlength=bits) & 1
    return np.packbits(flips.astype("u1")).tobytes()


def signatures(shingles: np.ndarray, similarity: Similarity) -> list[np.ndarray]:
    """Signatures shared with every similar set: for the band of the set's size, and for the next, where larger ones are."""
    found = []
    own = int(np.searchsorted(similarity.band_ends, len(shingles)))
    for band in (own, own + 1):
        count, spare = similarity.partitions(band)
        if not count:
            continue
        dealt = mix(shingles + np.uint64(band + 1))
        place = (dealt % np.uint64(count)).astype("int64")
        values = mix(dealt)
        low, high = (np.bincount(place, half.astype("float64"), count).astype("uint64") for half in (values & np.uint64(2**32 - 1), values >> np.uint64(32)))
        held = np.bincount(place, minlength=count) > 0
        names = np.arange(count, dtype="uint64") + np.uint64(band << 40)
        found.append(mix(low + (high << np.uint64(32)) + mix(names))[held])
        if count - held.sum() > spare:
            subsets = np.array(list(itertools.combinations(mix(names[~held] + np.uint64(1 << 39)).tolist(), spare + 1)), "uint64")
            found.append(mix(subsets.sum(axis=1, dtype="uint64")))
    return found


def _describe(words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher(fold_case=True), set()
        for batch in batches:
            at = 0
            for texts in binary_portions(batch["text"]):
                sizes, sets, sketches = [], [], []
                for shingles in shingle_sets(texts, hasher, words):
                    name = set_id(shingles) if len(shingles) else None
                    new = name is not None and name not in seen
                    seen.add(name)
                    sizes.append(len(shingles))
                    sets.append(name)
                    sketches.append(parity_sketch(shingles) if new else None)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][at : at + len(texts)],
                    "text_hash": batch["text_hash"][at : at + len(texts)],
                    "size": pa.array(sizes, pa.int64()),
                    "set": pa.array(sets, pa.int64()),
                    "sketch": pa.array(sketches, pa.binary()),
                })
                at += len(texts)

    return describe


def _sign(words: int, similarity: Similarity):
    """A row for each signature of each set. They are many, so they are shuffled at once and stored nowhere else."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher(fold_case=True), set()
        for batch in batches:
            for texts in binary_portions(batch["text"]):
                signed, names = [np.array([], "uint64")], [np.array([], "int64")]
                for shingles in shingle_sets(texts, hasher, words):
                    name = set_id(shingles) if len(shingles) else None
                    if name is None or name in seen:
                        continue
                    seen.add(name)
                    for found in signatures(shingles, similarity):
                        signed.append(found)
                        names.append(np.full(len(found), name, "int64"))
                yield pa.record_batch({"signature": np.concatenate(signed).view("int64"), "set": np.concatenate(names)})

    return sign


def _rebuild(words: int):
    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            for texts in binary_portions(batch["text"]):
                sets = [shingles for shingles in shingle_sets(texts, hasher, words) if len(shingles)]
                yield pa.record_batch({
                    "set": pa.array([set_id(shingles) for shingles in sets], pa.int64()),
                    "shingles": pa.array([shingles.tobytes() for shingles in sets], pa.binary()),
                })

    return rebuild


def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = zip(a.to_pylist(), b.to_pylist())
    return pa.array([
        len(np.intersect1d(np.frombuffer(x, "uint64"), np.frombuffer(y, "uint64"), assume_unique=True)) for x, y in pairs
    ], pa.int64())


def _sketch_matrix(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit numbers, longer ones folded to the length of the shortest."""
    width = min(map(len, sketches))
    rows = [np.bitwise_xor.reduce(np.frombuffer(s, "uint64").reshape(-1, width // 8), axis=0) for s in sketches]
    return np.stack(rows)


def _near_pairs(similarity: Similarity):
    """Pairs across components within the blocks here whose sketches do not rule them out."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("signature", "ascending"), ("left", "ascending"), ("right", "ascending")])
        keys = np.stack([rows[c].to_numpy() for c in ("signature", "left", "right", "block")], 1)
        sets, sizes, component = (rows[c].to_numpy() for c in ("set", "size", "component"))
        sketches = rows["sketch"].to_pylist()
        cuts = [0, *(np.flatnonzero((np.diff(keys[:, :3], axis=0) != 0).any(axis=1)) + 1).tolist(), len(sets)]
        found = set()
        for start, end in zip(cuts, cuts[1:]):
            if end - start < 2:
                continue
            bits, block = _sketch_matrix(sketches[start:end]), keys[start:end, 3]
            left, right = keys[start, 1], keys[start, 2]
            for i in np.flatnonzero(block == left):
                others = np.flatnonzero((block == right) & (component[start:end] != component[start + i]))
                if left == right:
                    others = others[others > i]
                apart = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1)
                near = others[apart <= similarity.most_different(sizes[start + others] + sizes[start + i])]
                found.update((min(sets[start + i], s), max(sets[start + i], s)) for s in sets[start + near])
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _differ_at_least(similarity: Similarity):
    def possible(a: pa.Array, b: pa.Array, sizes: pa.Array) -> pa.Array:
        apart = [int(np.bitwise_count(np.bitwise_xor(*_sketch_matrix([x, y]))).sum()) for x, y in zip(a.to_pylist(), b.to_pylist())]
        return pa.array(np.array(apart, "int64") <= similarity.most_different(sizes.to_numpy(zero_copy_only=False)), pa.bool_())

    return F.arrow_udf(possible, "boolean")


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` and hashes ``group, text_hash`` for every row of ``documents`` (``doc_id, text``, a bigint and a string).

    Texts are compared by their sets of ``words``-word n-grams, ASCII letters in
    lower case; sets are linked from a Jaccard similarity of ``percent`` / 100 on.
    ``component_id`` is the smallest id that links lead to. A text of fewer words
    is one n-gram; null, empty and blank texts have none and link with nothing.
    Rows with a repeated or null id are rows of their own.
    """
    spark, similarity = documents.sparkSession, Similarity(percent)
    checkpoint_root(spark)
    folder = work_dir(spark, "shingle-sets")
    schema = "doc_id long, text_hash long, size long, set long, sketch binary"
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    with lean_steps(spark):
        documents.mapInArrow(_describe(words), schema).write.parquet(folder)
        described = spark.read.schema(schema).parquet(folder)
        groups = _linked_sets(documents, described, words, similarity)

    labelled = described.select("doc_id", "text_hash", "size", "set").join(groups, described["set"] == groups["node"], "left").select(
        "doc_id", "text_hash", "size", F.coalesce("component", "set").alias("group")
    )
    firsts = labelled.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("first"))
    return labelled.join(firsts, "group", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"), "group", "text_hash"
    )


def _linked_sets(documents: DataFrame, described: DataFrame, words: int, similarity: Similarity) -> DataFrame:
    """``node, component`` for every set that is linked with another."""
    sets = described.where("sketch IS NOT NULL").select("set", "size", "sketch").dropDuplicates(["set"])

    # A set stays if it has a neighbour other than itself in its signature's group.
    by_set = "OVER (PARTITION BY signature ORDER BY set)"
    members = (
        documents.select("text").mapInArrow(_sign(words, similarity), "signature long, set long")
        .select("signature", "set", F.expr(f"lag(set) {by_set}").alias("before"), F.expr(f"lead(set) {by_set}").alias("after"))
        .where("before <> set OR after <> set")
        .select("signature", "set").distinct()
        .checkpoint()
    )
    group_sizes = members.groupBy("signature").agg(F.count("*").alias("members"))
    met = members.join(group_sizes, "signature").groupBy("set").agg(F.sum("members").alias("met"))
    hubs = members.join(met, "set").groupBy("signature").agg(F.max(F.struct("met", "set"))["set"].alias("hub"))
    pairs = members.join(hubs, "signature").where("set <> hub").select(F.least("set", "hub").alias("a"), F.greatest("set", "hub").alias("b")).distinct()
    a, b = (sets.select(F.col("set").alias(x), F.col("size").alias(f"{x}_size"), F.col("sketch").alias(f"{x}_sketch")) for x in "ab")
    possible = pairs.join(a, "a").join(b, "b").where(
        _differ_at_least(similarity)("a_sketch", "b_sketch", F.col("a_size") + F.col("b_size"))
    ).select("a", "b")
    links = _verified(documents, described, possible, words, similarity)
    found = connected_components(links)

    # What hubs did not join: every pair across components, in blocks.
    placed = members.join(found, members["set"] == found["node"], "left").select(
        "signature", "set", F.coalesce("component", "set").alias("component")
    )
    split = (
        placed.groupBy("signature").agg(F.count("*").alias("members"), F.min("component").alias("least"), F.max("component").alias("most"))
        .where("members > 2 AND least <> most")
        .select("signature", "members", F.ceil(F.col("members") / BLOCK).cast("long").alias("blocks"))
        .checkpoint()
    )
    rows = split.agg(F.sum(F.col("members") * F.col("blocks"))).first()[0] or 0
    open_rows = (
        placed.join(split.select("signature", "blocks"), "signature")
        .withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .join(sets, "set")
        .select("signature", "set", "component", "size", "sketch", "block",
                F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    )
    part = F.pmod(F.xxhash64("signature", "left", "right"), F.lit(max(1, math.ceil(rows / ROWS_A_TASK))))
    rest = open_rows.withColumn("part", part).groupBy("part").applyInArrow(_near_pairs(similarity), "a long, b long").distinct()
    more = _verified(documents, described, rest, words, similarity)
    return connected_components(links.union(more))


def one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays.

    Texts without words are in no group and all stay, repeated rows of them once.
    """
    by_text = F.xxhash64("text").alias("text_hash")
    groups = similar_groups(documents, words, percent)
    first = groups.groupBy(F.coalesce("group", F.xxhash64("doc_id", "text_hash")).alias("group")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")).alias("first")
    )
    kept = first.select(F.xxhash64("first.doc_id", "first.text_hash").alias("row")).distinct()
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("d"), F.xxhash64("doc_id", by_text).alias("row"))
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("d.*")


def _verified(documents: DataFrame, described: DataFrame, pairs: DataFrame, words: int, similarity: Similarity) -> DataFrame:
    """Those of the ``pairs`` of sets whose similarity, computed from their texts, reaches the threshold."""
    pairs = pairs.checkpoint()
    wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    folder = work_dir(documents.sparkSession, "sets-to-compare")
    described.where("sketch IS NOT NULL").join(wanted, "set").groupBy("set").agg(F.min("text_hash").alias("text_hash")).select("text_hash").distinct().write.parquet(folder)
    hashes = documents.sparkSession.read.schema("text_hash long").parquet(folder)  # Spark sees how large it is
    texts = documents.join(hashes, "text_hash", "left_semi").select("text")
    built = texts.mapInArrow(_rebuild(words), "set long, shingles binary").dropDuplicates(["set"])
    a, b = (built.select(F.col("set").alias(x), F.col("shingles").alias(f"{x}_shingles")) for x in "ab")
    sizes = F.octet_length("a_shingles") / 8 + F.octet_length("b_shingles") / 8
    compared = pairs.join(a, "a").join(b, "b").select("a", "b", sizes.alias("sizes"), F.arrow_udf(_shared, "long")("a_shingles", "b_shingles").alias("shared"))
    return compared.where(similarity.reached(F.col("shared"), F.col("sizes"))).select("a", "b").checkpoint()


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in groups linked by at least 85 percent of their four-word n-grams."""
    groups = similar_groups(read_table(spark, tables_dir, "documents"), words=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


# Ship the worker-side functions by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
