"""Sharding, neighbour search, source mixing and the Jaccard join, against brute force and on odd rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshape.llm import ann_forest, curriculum_mix, jaccard_join, sharding


def test_shards_are_even_although_one_key_fills_a_third(spark):
    records = spark.range(3000).select("id", F.expr("IF(id % 3 = 0, 7, xxhash64(id))").alias("key"), F.expr("1 + id % 50").alias("size"))
    found = sharding.shard_records(records, F.col("key"), F.col("size"), shards=8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3000 and sizes.max() - sizes.min() <= 100
    assert all(sorted(some) == list(range(len(some))) for _, some in found.groupby("shard")["slot"])
    assert sharding.shard_records(records.limit(0), F.col("key"), F.col("size")).count() == 0


def test_equal_keys_share_a_shard_and_shards_match_a_plain_layout(spark):
    records = spark.range(8000).select("id", F.expr("id % 2000").alias("key"), F.expr("1 + id % 7").alias("size"))
    found = sharding.shard_records(records, F.col("key"), F.col("size"), shards=16).toPandas()
    assert (found.groupby("key")["shard"].nunique() == 1).all()
    groups = found.groupby("key")["size"].sum()
    middles = groups.cumsum() - groups / 2
    assert (found.groupby("key")["shard"].first() == (middles * 16 // groups.sum()).astype(int)).all()
    assert all(sorted(some) == list(range(len(some))) for _, some in found.groupby("shard")["slot"])


def test_neighbours_match_brute_force_on_a_small_table(spark):
    vectors = np.random.default_rng(0).normal(size=(120, 6)).round(3)
    vectors[40:80] = vectors[40]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(200, None), (201, [0.0] * 6), (202, [float("nan")] * 6), (203, [1.0]), (204, [None] * 6), (205, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, vector array<double>")
    found = ann_forest.nearest_neighbours(table, table.where("vec_id % 20 = 0")).toPandas()
    assert sorted(found.query_id.unique()) == [0, 20, 40, 60, 80, 100]
    for query, some in found.groupby("query_id"):
        far = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(120), far)) if i != query][:10]
        assert some.sort_values("rank").vec_id.tolist() == best
    assert ann_forest.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_are_found_without_reading_the_whole_table(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(80, 16))[rng.integers(0, 80, 4000)] * 3 + rng.normal(size=(4000, 16))).astype("float32")
    forest = ann_forest.grow_forest(vectors, trees=8, leaf_size=20)
    filed = ann_forest.leaves_of(forest, vectors)
    most = int(0.25 * (len(forest.normals) / 8 + 1))
    assert most > ann_forest.LEAST_READ
    read = [np.isin(filed, leaves).any(axis=1).mean() for leaves in ann_forest.leaves_near(forest, vectors[:40], most)]
    assert np.mean(read) < 0.3

    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<float>")
    found = ann_forest.nearest_neighbours(table, table.where("vec_id < 40"), trees=8, leaf_vectors=20, read_share=0.25).toPandas()
    hits = 0
    for query, some in found.groupby("query_id"):
        far = np.sqrt(((vectors.astype("float64") - vectors[query]) ** 2).sum(axis=1))
        assert np.array_equal(some.sort_values("rank").score, far[some.sort_values("rank").vec_id])
        hits += len(set(some.vec_id) & set(np.argsort(far)[1:11].tolist()))
    assert len(found) == 400 and hits >= 0.9 * 400


def test_sources_are_taken_up_to_their_targets(spark):
    rows = [(i, "a" if i < 5 else "b" if i < 300 else None, 10) for i in range(400)] + [(999, "c", None), (None, "b", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, size long")
    planned = curriculum_mix.plan_mix(documents)
    found = planned.selectExpr("source", "size", "target", "aggregate(copies, 0L, (t, c) -> t + c.words) AS taken").toPandas()
    assert len(found) == len(rows) and (found.taken <= 3 * found["size"].fillna(0)).all()
    taken = found.groupby("source", dropna=False).agg({"taken": "sum", "target": "max"})
    assert np.allclose(taken.taken, taken.target, atol=1)
    assert taken.target["a"] == 150 and taken.target.sum() == pytest.approx(4000)
    places = [r.position for r in curriculum_mix.training_order(planned).collect()]
    assert places == sorted(places) and 0 <= places[0] and places[-1] <= 1
    assert curriculum_mix.plan_mix(documents.limit(0)).count() == 0


def test_groups_match_brute_force(make_documents):
    rng = np.random.default_rng(3)
    texts = []
    for _ in range(12):
        base = rng.integers(0, 500, rng.integers(3, 150)).astype(str)
        for _ in range(5):
            copy = base.copy()
            copy[rng.integers(0, len(copy), rng.integers(0, 4))] = "new"
            texts.append(" ".join(copy))
    texts += ["", " \n", "One two", "one TWO", None, None]
    documents = make_documents(*enumerate(texts), (None, "null id"), (2, texts[2]))
    found = [tuple(r)[:3] for r in jaccard_join.similar_groups(documents, words=3, percent=80).collect()]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    want = [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))] + [(2, len(sets[2]), group[2]), (None, 1, None)]
    assert sorted(map(str, found)) == sorted(map(str, want))
    kept = jaccard_join.one_of_each_group(documents, words=3, percent=80)
    assert kept.count() == len(set(group)) + 1
    assert jaccard_join.similar_groups(documents.limit(0)).count() == 0
