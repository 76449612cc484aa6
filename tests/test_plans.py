"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeshape.operators.numbering import sequence_ids
from lakeshape.operators.ranking import best_row_per_group, top_k_per_group
from lakeshape.plans import film_lake, film_metrics, marketplace
from lakeshape.session import read_table, stored, work_dir


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_numbering_never_gathers_rows_in_one_partition(spark):
    df = spark.range(10_000).withColumn("g", F.col("id") % 7)
    plan = executed_plan(sequence_ids(df, [F.col("g").asc(), F.col("id").desc()], "seq"))
    assert "SinglePartition" not in plan
    assert "Window" not in plan


def test_top_k_per_group_limits_rows_before_the_shuffle(spark):
    df = spark.range(10_000).withColumn("g", F.col("id") % 3)
    plan = executed_plan(top_k_per_group(df, ["g"], [F.col("id").desc()], 2))
    assert "WindowGroupLimit" in plan


def test_best_row_per_group_is_a_partial_aggregation(spark):
    df = spark.range(10_000).withColumn("g", F.col("id") % 3)
    plan = executed_plan(best_row_per_group(df, ["g"], [-F.col("id")], ["id"]))
    assert "partial_min" in plan and "Window" not in plan


def test_film_metrics_stay_in_the_jvm(spark, data_dir):
    for query in (film_metrics.profit_by_studio, film_metrics.popularity_by_genre, film_metrics.top_titles_by_studio):
        plan = executed_plan(query(spark, data_dir))
        assert "Python" not in plan and "CartesianProduct" not in plan


def test_wide_dataset_joins_on_keys_only(spark, data_dir):
    plan = executed_plan(film_lake.film_wide_dataset(spark, data_dir))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_shared_join_reads_each_side_twice(spark):
    # Made-up titles and credits: repeated and missing ids, and titles that only one side has.
    folder = work_dir(spark, "shared-join")
    spark.createDataFrame([("tt1", 10), ("tt1", 10), ("tt2", None), (None, 5)], "imdb_id string, orcamento bigint").write.parquet(f"{folder}/details")
    spark.createDataFrame([("tt1", "a"), ("tt1", "a"), ("tt3", "b"), (None, None)], "imdb_id string, titulo string").write.parquet(f"{folder}/credits")
    details, credits = spark.read.parquet(f"{folder}/details"), spark.read.parquet(f"{folder}/credits")
    for some_details, some_credits in ((details, credits), (details.limit(0), credits), (details, credits.limit(0))):
        joined = film_lake.shared_join(some_details, some_credits)
        expected = some_details.join(some_credits, "imdb_id", "full_outer")
        assert joined.columns == expected.columns
        assert sorted(joined.collect(), key=repr) == sorted(expected.collect(), key=repr)
    plan = film_lake.shared_join(details, credits)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 4


def test_stored_rows_of_one_task_are_cut_into_files(spark):
    rows = spark.range(10).coalesce(1)
    assert len(stored(rows, "rows").inputFiles()) == 1
    cut = stored(rows, "rows", rows_per_file=4)
    assert len(cut.inputFiles()) == 3 and sorted(r.id for r in cut.collect()) == list(range(10))


def test_filters_and_columns_reach_the_parquet_scan(spark, data_dir):
    lines = marketplace.lines_in_price_range(spark, data_dir)
    lines.collect()
    scan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,20.0), LessThan(price,40.0)]" in scan
    orders = read_table(spark, data_dir, "shop_orders").select("order_id")
    assert "ReadSchema: struct<order_id:string>" in executed_plan(orders)
