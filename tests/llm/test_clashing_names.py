"""Operators on tables that already have columns of the names they add."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from lakeshape.llm import bpe_codec, compression_rules, curriculum_mix, jaccard_join, quality_model, sharding, site_lines


def test_added_columns_replace_those_of_their_names(make_documents):
    names = [
        "shard", "slot", "key", "range", "part", "measures", "dropped_lines", "site", "common", "p", "score", "row", "d",
        "source_size", "target", "copies", "words", "position", "order", "slice", "ids", "decoded", "coded",
    ]
    documents = make_documents((1, "one text"), (2, "one text"), (3, None), (None, "")).select(
        "*", *(F.lit("own").alias(name) for name in names), F.lit(5).cast("long").alias("size")
    )
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    planned = curriculum_mix.plan_mix(documents)
    results = {
        ("shard", "slot"): sharding.shard_records(documents, F.xxhash64("text"), F.col("size"), shards=2),
        ("measures",): compression_rules.measure_texts(documents),
        ("dropped_lines",): site_lines.drop_boilerplate(documents),
        ("score",): quality_model.score(documents, np.zeros(2**quality_model.TABLE_BITS + 1, "float32")),
        ("source_size", "target", "copies"): planned,
        ("ids", "decoded"): bpe_codec.BytePairEncoding(path).round_trip(documents),
    }
    for added, found in results.items():
        assert sorted(found.columns) == sorted(documents.columns)
        rows = found.collect()
        assert len(rows) == 4
        assert all((row[name] == "own") == (name not in added) for row in rows for name in names)
    copies = curriculum_mix.training_order(planned).first()
    assert copies["order"] == "own" and copies["words"] > 0 and 0 <= copies["position"] <= 1
    kept = jaccard_join.one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert {row.doc_id for row in kept.collect()} == {1, 3, None}
