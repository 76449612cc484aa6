"""Warehouse, enrichment, name-frequency, approximate and streaming jobs on small built rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeshape.plans import enrichment, names, quality
from lakeshape.session import work_dir
from lakeshape.sources import files
from lakeshape.streaming import landing, visits

LINES = "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date string, price double, freight_value double"
PAYMENTS = "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double"


# Made-up replies of the film service for the test: a good lookup, an empty result list, a
# truncated body, a movie reply without an original title and a movie reply fetched twice.
REPLIES = [
    (1, "find", "tt1", None, 200, json.dumps({"movie_results": [{"id": 11}, {"id": 99}]}), dt.datetime(2023, 1, 1)),
    (2, "find", "tt2", None, 200, json.dumps({"movie_results": []}), dt.datetime(2023, 1, 1)),
    (3, "find", "tt3", None, 200, '{"movie_results": [{"id": 3', dt.datetime(2023, 1, 1)),
    (4, "find", "tt4", None, 200, json.dumps({"movie_results": [{"id": 44}]}), dt.datetime(2023, 1, 1)),
    (5, "find", "tt5", None, 429, None, dt.datetime(2023, 1, 1)),
    (6, "movie", "11", 11, 200, json.dumps({"imdb_id": "tt1", "original_title": "Um", "original_language": "pt",
                                            "popularity": 1.5, "genres": [{"name": "Drama"}, {"name": "Ação"}],
                                            "budget": 10, "revenue": 3000000000}), dt.datetime(2023, 1, 1)),
    (7, "movie", "11", 11, 200, json.dumps({"imdb_id": "tt1", "original_title": "Um (novo)", "original_language": "pt",
                                            "popularity": 2.5, "genres": [], "production_companies": [{"name": "Estúdio"}],
                                            "budget": 10, "revenue": 20}), dt.datetime(2023, 2, 1)),
    (8, "movie", "44", 44, 200, json.dumps({"imdb_id": "tt4", "title": "sem título original"}), dt.datetime(2023, 1, 1)),
]


def replies_frame(spark):
    return spark.createDataFrame(REPLIES, "request_id bigint, request_kind string, request_key string, movie_id bigint, http_status int, body string, fetched_at timestamp_ntz")


def test_resolve_and_fetch_reject_misses_with_reasons(spark):
    keys = spark.createDataFrame([(k,) for k in ["tt1", "tt1", "tt2", "tt3", "tt4", "tt5", "tt6"]], "imdb_id string")
    resolved, rejects = enrichment.resolve_ids(keys, replies_frame(spark))
    assert sorted(tuple(r) for r in resolved.collect()) == [("tt1", 11), ("tt4", 44)]
    assert dict(tuple(r) for r in rejects.collect()) == {
        "tt2": "no result", "tt3": "malformed", "tt5": "no reply", "tt6": "no reply"}
    details, detail_rejects = enrichment.fetch_details(resolved, replies_frame(spark))
    rows = details.collect()
    assert len(rows) == 1 and rows[0].popularidade == 2.5 and rows[0].produtoras == ["Estúdio"]
    assert dict(tuple(r) for r in detail_rejects.collect()) == {44: "no title"}


def fake_service(replies):
    """In-process stand-in for the film service (no network, no port), shipped to workers by value."""
    table = {(kind, key): (status, body) for _, kind, key, _, status, body, _ in replies}

    def call(kind, key):
        return table.get((kind, key), (404, None))

    return call


def test_live_enrichment_stores_replies_then_parses_them(spark):
    # Made-up credits of a made-up artist for the test.
    credit_columns = ", ".join(f"{c} string" for c in landing.CREDIT_COLUMNS)
    row = dict.fromkeys(landing.CREDIT_COLUMNS, "x")
    credits = spark.createDataFrame(
        [tuple(dict(row, id=i, nomeArtista="Ana Lia")[c] for c in landing.CREDIT_COLUMNS) for i in ("tt1", "tt2", "tt1")],
        credit_columns,
    )
    live = [r for r in REPLIES if r[0] != 6]
    root = work_dir(spark, "live-enrichment")
    paths = enrichment.live_title_enrichment(credits, fake_service(live), root, "2024-01-15", "Ana Lia", concurrency=2)
    details = files.read_json_array(spark, paths["details"], enrichment.ENRICHED_SCHEMA).collect()
    assert [(r.imdb_id, r.receita) for r in details] == [("tt1", 20)]
    rejects = {r.imdb_id: r.reason for r in spark.read.parquet(paths["id_rejects"]).collect()}
    assert rejects == {"tt2": "no result"}


def test_name_typing_and_reports(spark):
    # Made-up name-frequency rows for the test, with junk counts and years.
    raw = spark.createDataFrame(
        [("maria", "F", "10", "1990"), ("Straße", "F", " 12.0 ", "1990"), ("JOAO", "M", "n/d", "199x"),
         ("ana", "f", "7", None), ("ANA", "F", "12", "1980"), (" jo ", None, "", "2000")],
        "nome string, sexo string, total string, ano string")
    typed = names.typed_names(raw)
    rows = typed.collect()
    assert rows[1].nome == "STRASSE" and rows[1].total == 12 and rows[2].total is None and rows[2].ano is None
    top = {r.sexo: (r.nome, r.total, r.ano) for r in names.top_name_by_sex(typed).collect()}
    # The only M row has no parsable total, so M has no top row.
    assert top == {"F": ("ANA", 12, dt.date(1980, 1, 1))}
    bands = {r.band: r.rows for r in names.name_length_counts(typed).collect()}
    assert bands == {"5-6": 1, "7+": 1, "2-4": 4}
    accepted, rejected = names.split_name_counts(raw)
    assert sorted((r.nome, tuple(r.bad_columns)) for r in rejected.collect()) == [("JOAO", ("total", "ano")), ("Straße", ("total",))]
    assert accepted.count() == 4


def test_approximate_distinct_counts_stay_within_five_percent(spark):
    rows = [(i, (i * 7919) % 3000 - 50, dt.datetime(2022, 1, 1 + i % 3, 12)) for i in range(20000)]
    visits_df = spark.createDataFrame(rows, "visit_id bigint, customer_id bigint, visit_page_date timestamp_ntz")
    exact = {r.day: r.n for r in visits_df.groupBy(F.to_date("visit_page_date").alias("day")).agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in quality.approx_visitors(visits_df).collect():
        assert abs(r.visitors - exact[r.day]) <= 0.05 * exact[r.day]


def test_streaming_daily_visits_counts_each_visit_once_across_a_restart(spark):
    schema = "visit_id bigint, visit_page_date timestamp_ntz, received_at timestamp_ntz"
    day = dt.datetime(2022, 3, 1, 9)
    batches = [
        [(1, day, day), (2, day, day)],
        [(3, day + dt.timedelta(days=1), day + dt.timedelta(days=1)), (1, day, day + dt.timedelta(days=1))],
        [(4, day, day + dt.timedelta(days=3))],  # a late row for the first day
        [(2, day, day + dt.timedelta(days=9)), (3, day + dt.timedelta(days=1), day + dt.timedelta(days=9))],  # redeliveries
    ]
    root = work_dir(spark, "stream-test")
    watched = f"{root}/in"
    spark.createDataFrame([], schema).write.parquet(watched)

    def run():
        visits.start_daily_visits(spark, watched, schema, f"{root}/out", f"{root}/cp").awaitTermination()

    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(watched)
        if i in (1, 3):
            run()
    got = {r.day: r.visits for r in visits.read_daily_visits(spark, f"{root}/out").collect()}
    assert got == {dt.date(2022, 3, 1): 3, dt.date(2022, 3, 2): 1}


def test_streaming_landing_lands_each_record_once_across_a_restart(spark):
    row = dict.fromkeys(landing.CREDIT_COLUMNS, "")
    records = [tuple(dict(row, id=f"tt{i}", nomeArtista="Ana Lia" if i % 2 else None, notaMedia="\\N", profissao=" actor, ")[c]
                     for c in landing.CREDIT_COLUMNS) for i in range(6)]
    schema = landing.CREDITS_TEXT_SCHEMA
    root = work_dir(spark, "stream-landing")
    watched = f"{root}/in"
    spark.createDataFrame([], schema).write.csv(watched)

    def run():
        landing.start_landing(spark, watched, f"{root}/lake", f"{root}/cp", "2024-01-15").awaitTermination()

    for chunk in (records[:3], records[3:]):
        files.write_csv(spark.createDataFrame(chunk, schema).coalesce(1), watched, sep="|", mode="append")
        run()
    run()
    landed = landing.read_landed_credits(spark, f"{root}/lake", "2024-01-15")
    assert sorted(landed.collect(), key=repr) == sorted(spark.createDataFrame(records, schema).collect(), key=repr)


def test_enrichment_run_writes_its_artefacts(spark):
    credit_columns = ", ".join(f"{c} string" for c in landing.CREDIT_COLUMNS)
    row = dict.fromkeys(landing.CREDIT_COLUMNS, "x")
    credits = spark.createDataFrame(
        [tuple(dict(row, id=i, nomeArtista="Ana Lia")[c] for c in landing.CREDIT_COLUMNS) for i in ("tt1", "tt4", "tt1")],
        credit_columns,
    )
    paths = enrichment.run_enrichment(credits, replies_frame(spark), work_dir(spark, "enrich-test"), "2024-01-15", "Ana Lia")
    assert paths["keys"].endswith("Raw/film-service/txt/2024/01/15/imdb_ids")
    assert sorted(r.value for r in spark.read.text(paths["keys"]).collect()) == ["tt1", "tt1", "tt4"]
    header = spark.read.text(paths["resolved"]).filter(~F.col("value").rlike("^[0-9]+$")).distinct().collect()
    assert [r.value for r in header] == ["id_movie"]
    assert sorted(r.id_movie for r in files.read_csv_inferred(spark, paths["resolved"]).collect()) == [11, 44]
    assert dict(tuple(r) for r in spark.read.parquet(paths["detail_rejects"]).collect()) == {44: "no title"}


def test_approximate_names_per_year_stay_within_five_percent(spark, data_dir):
    typed = names.typed_names(spark.read.parquet(f"{data_dir}/name_counts.parquet"))
    exact = {r.ano: r.n for r in typed.filter(F.col("ano").isNotNull()).groupBy("ano").agg(F.count_distinct("nome").alias("n")).collect()}
    estimated = {r.ano: r.distinct_names for r in names.approx_names_per_year(typed).collect()}
    assert estimated.keys() == exact.keys()
    assert all(abs(estimated[year] - exact[year]) <= 0.05 * exact[year] for year in exact)


def test_name_frequency_job_writes_table_and_reports(spark):
    # Made-up raw name rows for the test.
    raw = spark.createDataFrame([("ana", "F", "5", "1990"), ("ANA", "F", "7", "1990"), ("rui", "M", "n/d", "1991")],
                                "nome string, sexo string, total string, ano string")
    folder = work_dir(spark, "names-raw-test")
    files.write_csv(raw, folder)
    location = work_dir(spark, "names_job_test")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS names_job_test LOCATION '{location}'")
    reports_dir = work_dir(spark, "names-reports-test")
    names.run_name_frequency(spark, folder, "names_job_test.freq", report_dir=reports_dir)
    assert spark.read.parquet(f"{reports_dir}/rows").first().rows == 3
    totals = {(r.ano.year, r.sexo): r.total_registros for r in spark.read.parquet(f"{reports_dir}/totals_by_year_sex").collect()}
    assert totals == {(1990, "F"): 12, (1991, "M"): None}
    top = [tuple(r) for r in spark.read.parquet(f"{reports_dir}/top_name_per_sex").collect()]
    assert top == [("F", "ANA", 7, dt.date(1990, 1, 1))]


def test_a_resumed_enrichment_asks_only_for_what_is_missing(spark, tmp_path):
    # Made-up credits of a made-up artist for the test.
    credits = spark.createDataFrame([(i, "Ana Lia") for i in ("tt1", "tt2", "tt4", "tt6", "tt1")], "id string, nomeArtista string")
    known = fake_service(REPLIES)

    def service(stops: bool):
        def call(kind, key):
            if stops and kind == "movie":
                raise ConnectionError("stopped for the test")
            with open(tmp_path / "calls", "a") as calls:
                calls.write(f"{kind} {key}\n")
            return known(kind, key)

        return call

    def calls():
        found = sorted((tmp_path / "calls").read_text().splitlines())
        (tmp_path / "calls").write_text("")
        return found

    root = work_dir(spark, "resumed")
    with pytest.raises(PySparkException, match="stopped for the test"):
        enrichment.live_title_enrichment(credits, service(stops=True), root, artist="Ana Lia")
    assert calls() == ["find tt1", "find tt2", "find tt4", "find tt6"]
    paths = enrichment.live_title_enrichment(credits, service(stops=False), root, artist="Ana Lia")
    assert calls() == ["find tt6", "movie 11", "movie 44"]
    first = files.read_json_array(spark, paths["details"], enrichment.ENRICHED_SCHEMA).collect()
    paths = enrichment.live_title_enrichment(credits, service(stops=False), root, artist="Ana Lia")
    assert calls() == ["find tt6"]
    assert files.read_json_array(spark, paths["details"], enrichment.ENRICHED_SCHEMA).collect() == first and len(first) == 1
