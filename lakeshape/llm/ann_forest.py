"""Approximate nearest neighbours from a forest of random-projection trees.

Each tree halves the space again and again by a plane between two random
vectors, so that near vectors tend to end in the same leaf. The trees are fitted
on a bounded sample; every vector is then filed under its leaf in each tree. A
query walks all trees through one shared priority queue, nearest branch first,
until it has enough leaves, and the vectors filed there are ranked by their exact
distance.

How many leaves are enough depends on the vectors. The default finds over nine
in ten of the true neighbours even among vectors without any structure, where a
large share of the table is about as near as the nearest; clustered embeddings
need a small part of it, which is worth measuring before large runs.

Equal vectors are filed once, with as many of their ids as any answer can hold,
so a vector that a third of the table repeats costs no more than another.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.session import checkpoint_root, read_table

TREES = 12
#: Vectors that the trees are fitted on at most.
SAMPLE = 50_000
LEAF_VECTORS = 100
#: Leaves that a query reads over all trees, as a share of the leaves of one tree.
READ_SHARE = 0.8
#: Leaves that it reads at least, so that small tables are searched almost whole.
LEAST_READ = 50
#: Filed vectors that one task ranks at a time.
VECTORS_A_TASK = 50_000


class Forest(NamedTuple):
    """Inner nodes of all trees. A child below 0 is leaf ``-1 - child``; roots are nodes or leaves."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: np.ndarray


def grow_forest(sample: np.ndarray, trees: int, leaf_size: int, seed: int = 0) -> Forest:
    """Split the sample at the median along the line between two random members until leaves are small."""
    rng = np.random.default_rng(seed)
    normals, offsets, children, roots, leaves = [], [], [], [], 0
    for _ in range(trees):
        todo = [(np.arange(len(sample)), None, 0)]
        while todo:
            members, parent, side = todo.pop()
            here = None
            if len(members) > leaf_size:
                a, b = sample[rng.choice(members, 2, replace=False)]
                along = sample[members] @ (a - b)
                middle = np.median(along)
                right = along > middle
                if 0 < right.sum() < len(members):
                    here = len(normals)
                    normals.append(a - b)
                    offsets.append(middle)
                    children.append([0, 0])
                    todo += [(members[~right], here, 0), (members[right], here, 1)]
            if here is None:
                leaves += 1
                here = -leaves
            if parent is None:
                roots.append(here)
            else:
                children[parent][side] = here
    width = sample.shape[1] if sample.ndim == 2 else 0
    return Forest(
        np.array(normals, "float32").reshape(len(normals), width), np.array(offsets, "float32"),
        np.array(children, "int64").reshape(-1, 2), np.array(roots, "int64"),
    )


def leaves_of(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector in each tree."""
    at = np.tile(forest.roots, (len(vectors), 1))
    while (inner := at >= 0).any():
        row, tree = np.nonzero(inner)
        node = at[row, tree]
        right = np.einsum("ij,ij->i", vectors[row], forest.normals[node]) > forest.offsets[node]
        at[row, tree] = forest.children[node, right.astype("int64")]
    return -1 - at


def leaves_near(forest: Forest, vectors: np.ndarray, most: int) -> list[list[int]]:
    """For each vector the leaves to read, found in all trees through one queue ordered by distance to the planes."""
    found = []
    for vector in vectors:
        margins = forest.normals @ vector - forest.offsets
        queue = [(-math.inf, int(root)) for root in forest.roots]
        heapq.heapify(queue)
        leaves: list[int] = []
        while queue and len(leaves) < most:
            far, node = heapq.heappop(queue)
            if node < 0:
                leaves.append(-1 - node)
                continue
            margin = float(margins[node])
            left, right = forest.children[node].tolist()
            heapq.heappush(queue, (max(far, margin), left))
            heapq.heappush(queue, (max(far, -margin), right))
        found.append(leaves)
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _rank(rows: pa.Table, reads: pa.Table, most: int) -> Iterator[tuple[int, int, float]]:
    """The nearest ids among the leaves here that each query reads: ``search, vec_id, score``."""
    leaf, ids, vectors = rows["leaf"].to_numpy(), rows["ids"].to_pylist(), _matrix(rows["vector"]).astype("float64")
    number = rows["number"].to_numpy()
    order = np.argsort(leaf, kind="stable")
    ordered = leaf[order]
    reads = reads.sort_by("search")
    wanted, search = reads["leaf"].to_numpy(), reads["search"].to_numpy()
    starts, ends = np.searchsorted(ordered, wanted, "left"), np.searchsorted(ordered, wanted, "right")
    cuts = [0, *(np.flatnonzero(np.diff(search)) + 1).tolist(), len(search)]
    asked = _matrix(reads["vector"].take(pa.array(cuts[:-1]))).astype("float64")
    for vector, a, b in zip(asked, cuts, cuts[1:]):
        members = np.concatenate([order[start:end] for start, end in zip(starts[a:b], ends[a:b])])
        members = members[np.unique(number[members], return_index=True)[1]]  # several trees file a vector here
        scores = np.sqrt(((vectors[members] - vector) ** 2).sum(axis=1))
        limit = np.partition(scores, most - 1)[most - 1] if len(scores) > most else np.inf
        near = sorted((float(scores[i]), vec_id) for i in np.flatnonzero(scores <= limit) for vec_id in ids[members[i]])
        yield from ((int(search[a]), vec_id, score) for score, vec_id in near[:most])


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    trees: int = TREES,
    leaf_vectors: int = LEAF_VECTORS,
    read_share: float = READ_SHARE,
) -> DataFrame:
    """The ``k`` nearest ``rows`` found for each of the ``queries``, both ``vec_id, vector``.

    Gives ``query_id, rank`` (from 1), ``vec_id`` and ``score``, the Euclidean
    distance in double precision; ties go to the smaller id. A query's own id is
    never in its answer. Vectors that are null, all zero, or hold null or
    non-finite components take no part, nor do vectors of another length than
    most. A row repeated with the same id counts once.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    sound = "vec_id IS NOT NULL AND exists(vector, x -> x <> 0) AND NOT exists(vector, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))"
    rows, queries = (t.select("vec_id", "vector").where(sound) for t in (rows, queries))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    same = F.size("vector") == (lengths["n"] if lengths else 0)

    # An answer has k ids besides the query's own, so k + 1 ids of equal vectors are enough.
    among_equal = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (
        rows.where(same).withColumn("place", F.dense_rank().over(among_equal)).where(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
        .withColumn("number", F.monotonically_increasing_id())
        .checkpoint()
    )
    count = distinct.count()
    chosen = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE) if count > SAMPLE else distinct.select("vector")
    sample = np.array([row["vector"] for row in chosen.collect()], "float32")
    forest = grow_forest(sample, trees, max(4, leaf_vectors * len(sample) // max(count, 1)))

    leaves_read = max(LEAST_READ, math.ceil(read_share * (len(forest.normals) / trees + 1)))

    file_rows = F.arrow_udf(lambda v: pa.array(leaves_of(forest, _matrix(v).astype("float32")).tolist(), pa.list_(pa.int64())), "array<bigint>")
    file_queries = F.arrow_udf(lambda v: pa.array(leaves_near(forest, _matrix(v).astype("float32"), leaves_read), pa.list_(pa.int64())), "array<bigint>")
    parts = max(1, math.ceil(count * trees / VECTORS_A_TASK))
    part = F.pmod(F.xxhash64("leaf"), F.lit(parts)).alias("part")
    filed = distinct.select("vector", "ids", "number", F.explode(file_rows("vector")).alias("leaf")).select("*", part)
    searches = queries.where(same).groupBy("vector").agg(F.min("vec_id").alias("search")).checkpoint()
    reads = searches.select("vector", "search", F.explode(file_queries("vector")).alias("leaf")).select("*", part)

    def rank(some_rows: pa.Table, some_queries: pa.Table) -> pa.Table:
        found = list(_rank(some_rows, some_queries, k + 1)) if some_rows.num_rows and some_queries.num_rows else []
        columns = list(zip(*found)) or [(), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("search", "vec_id", "score"), columns, kinds)})

    near = filed.groupBy("part").cogroup(reads.groupBy("part")).applyInArrow(rank, "search long, vec_id long, score double").distinct()
    best = near.withColumn("place", F.row_number().over(Window.partitionBy("search").orderBy("score", "vec_id"))).where(F.col("place") <= k + 1)
    asked = queries.where(same).distinct().join(searches, "vector").select(F.col("vec_id").alias("query_id"), "search")
    answers = asked.join(best, "search").where(F.col("vec_id") != F.col("query_id"))
    ranked = answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "search").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings of each whose id is divisible by 100."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(rows, rows.where(F.col("vec_id") % 100 == 0))


# Ship the worker-side functions by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
