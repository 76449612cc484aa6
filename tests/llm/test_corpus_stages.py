"""The corpus pipeline's stages on tables with odd rows and column names."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

ADDED_BY_OPERATORS = ["score", "dropped_lines", "row", "size", "position", "words", "target", "copies", "document", "ids", "decoded", "part"]


def test_stages_pass_on_every_column_and_keep_clean_documents(spark, make_documents, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(i, f"menu\nstory {i} of {i * i} told in {i + 7} words", "site") for i in range(1, 31)]
    documents = make_documents(*rows, (40, None), (41, ""), (None, "no id"), rows[0])
    for name in ADDED_BY_OPERATORS:
        documents = documents.withColumn(name, F.concat(F.lit(f"{name} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))))
    found = documents
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, found, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        found = spark.read.parquet(f"{tmp_path}/{number}")
        assert found.columns == documents.columns
    kept = found.collect()
    assert {row.doc_id for row in kept} >= set(range(1, 31))
    assert all(row[name] == f"{name} {'none' if row.doc_id is None else row.doc_id}" for row in kept for name in ADDED_BY_OPERATORS)
    assert all("menu" not in row.text and row.n_chars == len(row.text) for row in kept if row.text)
    encoded = corpus_pipeline.encode_texts(spark, found, str(tmp_path)).collect()
    assert len(encoded) == len(kept) and all(row.round_trip for row in encoded)


def test_stages_take_an_empty_table(spark, make_documents, tmp_path):
    make_documents((1, "x")).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
