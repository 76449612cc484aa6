"""Whole runs over small tables that the tests write: refined zone, studio profit, creation statements."""

from __future__ import annotations

from test_film_lake import DETAILS, frames

from lakeshape.plans import film_lake, storage
from lakeshape.session import work_dir
from lakeshape.sources import lake


def test_refined_tables_go_to_the_given_root_date_and_artist(spark):
    details, credits = frames(spark)
    tables = work_dir(spark, "small-tables")
    details.write.parquet(f"{tables}/film_details.parquet")
    credits.write.parquet(f"{tables}/film_credits.parquet")
    root = work_dir(spark, "own-root")
    counts = film_lake.refined_zone_write(spark, tables, "2024-03-01", "Other Person", root)
    assert {r.table_name: r.rows for r in counts.collect()}["filme"] == 5
    titles = spark.read.parquet(lake.dated_path(root, "2024-03-01", "filme"))
    assert {r.ator for r in titles.collect()} == {"Other Person", None}


def test_studio_profit_counts_records_of_equal_profit_apart(spark):
    # Made-up records of one title, with different budgets and the same profit.
    rows = [("tt5", "en", 1.0, ["Drama"], ["Z"], 10, 20), ("tt5", "en", 1.0, ["Drama"], ["Z"], 30, 40)]
    details = spark.createDataFrame(rows, DETAILS)
    _, credits = frames(spark)
    trusted = film_lake.details_trusted(details, numbered_links=False)
    model = film_lake.refined_model(trusted, film_lake.credits_trusted(credits, "Ana Lia"), numbered=False)
    assert [tuple(r) for r in film_lake.studio_profit_from_model(model).collect()] == [("Z", 20, 1)]


def test_creation_statements_can_be_read(spark):
    tables = work_dir(spark, "small-marketplace")
    for name in storage.MARKETPLACE_TABLES:
        spark.range(1).write.parquet(f"{tables}/{name}.parquet")
    storage.describe_tables(spark, tables, "described_test")
    spark.catalog.setCurrentDatabase("default")
    statements = spark.table("described_test_creation_statements").collect()
    assert sorted(r.table_name for r in statements) == sorted(storage.MARKETPLACE_TABLES)
    assert all(r.statement.startswith("CREATE TABLE") for r in statements)
