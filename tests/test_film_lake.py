"""Film lake and metrics on small built records with the awkward cases planted."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from lakeshape.plans import film_lake, film_metrics
from lakeshape.session import work_dir
from lakeshape.sources import files, lake

DETAILS = film_lake.DETAILS_SCHEMA
CREDIT_COLUMNS = (
    "id", "tituloPincipal", "tituloOriginal", "anoLancamento", "tempoMinutos", "genero", "notaMedia",
    "numeroVotos", "generoArtista", "personagem", "nomeArtista", "anoNascimento", "anoFalecimento",
    "profissao", "titulosMaisConhecidos",
)


def details_rows():
    # Made-up film records for the test.
    return [
        # Revenue above 32 bits and a budget of 1.
        ("tt1", "en", 10.0, ["Drama", "Comedy"], ["A", "B", "C"], 1, 3_000_000_000),
        # A zero budget: profit counts it as real, the percentage is null.
        ("tt2", "pt", 5.0, ["Drama"], ["A", "A"], 0, 500),
        # A loss, null popularity and odd arrays.
        ("tt3", "en", None, [], None, 100, 40),
        ("tt4", "en", 2.0, None, ["X Films", "X Films "], 10, None),
        # An exact repeat of tt2.
        ("tt2", "pt", 5.0, ["Drama"], ["A", "A"], 0, 500),
    ]


def credit(title_id, artist, year="1990", minutes="100", rating="7.5", votes="10"):
    values = dict.fromkeys(CREDIT_COLUMNS, "x")
    values.update(id=title_id, tituloOriginal=f"title {title_id}", anoLancamento=year, tempoMinutos=minutes,
                  notaMedia=rating, numeroVotos=votes, nomeArtista=artist)
    return tuple(values[c] for c in CREDIT_COLUMNS)


def credits_rows():
    # Made-up credits of a made-up artist for the test.
    return [
        credit("tt1", "Ana Lia"),
        credit("tt1", "Ana Lia"),  # a repeated credit repeats the film
        credit("tt2", "Ana Lia", year="n/a", minutes=" 95 ", rating="8,5", votes="12.0"),
        credit("tt9", "Ana Lia", year="2001"),  # a film only on the credits side
        credit("tt3", "Other Person"),
    ]


def frames(spark):
    details = spark.createDataFrame(details_rows(), DETAILS)
    credits = spark.createDataFrame(credits_rows(), ", ".join(f"{c} string" for c in CREDIT_COLUMNS))
    return details, credits


def test_trusted_credits_casts_leniently(spark):
    _, credits = frames(spark)
    rows = sorted(film_lake.credits_trusted(credits, "Ana Lia").collect(), key=repr)
    assert len(rows) == 4
    tt2 = next(r for r in rows if r.imdb_id == "tt2")
    assert (tt2.lancamento, tt2.duracao_minutos, tt2.media_votos, tt2.quantidade_votos) == (None, 95, None, 12)


def test_profit_by_studio_counts_each_record_once_per_studio(spark):
    details, _ = frames(spark)
    got = {r.produtora: (r.lucro_total, r.filmes) for r in film_metrics.studio_profit(details).collect()}
    assert got == {"A": (2_999_999_999 + 500, 2), "B": (2_999_999_999, 1), "C": (2_999_999_999, 1),
                   "X Films": (None, 1), "X Films ": (None, 1)}


def test_refined_profit_and_scores(spark):
    details, credits = frames(spark)
    trusted = film_lake.details_trusted(details)
    model = film_lake.refined_model(trusted, film_lake.credits_trusted(credits, "Ana Lia"))
    profit = model["filme_lucro"].collect()
    assert sorted(r.id_filme_lucro for r in profit) == list(range(1, len(profit) + 1))
    tt1 = [r for r in profit if r.imdb_id == "tt1"]
    assert len(tt1) == 2 and all(r.lucro == 2_999_999_999 for r in tt1)
    assert all(math.isclose(r.percent_lucro, 2_999_999_999 * 100, rel_tol=1e-6) for r in tt1)
    assert {r.percent_lucro for r in profit if r.imdb_id == "tt2"} == {None}
    assert [r.lucro for r in profit if r.imdb_id == "tt9"] == [None]
    titles = Counter(r.imdb_id for r in model["filme"].collect())
    # tt2 appears twice in the details and once in the credits; tt9 and tt3/tt4 come from one side only.
    assert titles == Counter({"tt1": 2, "tt2": 2, "tt3": 1, "tt4": 1, "tt9": 1})


def test_wide_dataset_multiplies_links_with_the_films_own_scores(spark):
    details, credits = frames(spark)
    model = film_lake.refined_model(film_lake.details_trusted(details), film_lake.credits_trusted(credits, "Ana Lia"))
    wide = film_lake.wide_dataset(model).filter(F.col("imdb_id") == "tt1").collect()
    # tt1: 2 joined rows x 2 genres x 3 studios x 2 score rows x 2 profit rows.
    assert len(wide) == 2 * 2 * 3 * 2 * 2
    assert {r.lucro for r in wide} == {2_999_999_999}


def test_wide_dataset_spreads_a_title_with_many_rows_over_tasks(spark):
    titles = 40
    joined = spark.range(titles).select(
        F.lit("tt1").alias("imdb_id"), F.lit("Uma").alias("titulo"), F.lit(1990).alias("lancamento"),
        F.lit(95).alias("duracao_minutos"), F.lit("Ana Lia").alias("nomeArtista"), F.col("id").cast("int").alias("quantidade_votos"),
        F.lit(7.5).alias("media_votos"), F.lit(1.0).alias("popularidade"), F.lit(10).alias("orcamento"), F.lit(30).alias("receita"),
    )
    model = {
        "filme": film_lake.titles_table(joined),
        "filme_score": film_lake.score_table(joined, numbered=False),
        "filme_lucro": film_lake.profit_table(joined, numbered=False).filter("false"),
        "genero": spark.createDataFrame([(1, "Drama")], "id_genero bigint, genero string"),
        "produtora": spark.createDataFrame([(1, "A")], "id_produtora bigint, produtora string"),
        "filme_genero": spark.createDataFrame([("tt1", 1)], "imdb_id string, id_genero bigint"),
        "filme_produtora": spark.createDataFrame([("tt1", 1)], "imdb_id string, id_produtora bigint"),
    }
    wide = film_lake.wide_dataset(model)
    # Every film row meets every score row; without profit rows, each is kept once with none.
    assert {r.quantidade_votos: r["count"] for r in wide.filter("lucro IS NULL").groupBy("quantidade_votos").count().collect()} == dict.fromkeys(
        range(titles), titles)
    in_tasks = [r["count"] for r in wide.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_tasks) == titles**2 and max(in_tasks) <= titles**2 / 2


def test_trusted_and_refined_zones_through_folders(spark):
    details, credits = frames(spark)
    root = work_dir(spark, "lake-test")
    raw_details = film_lake.land_details(details, root, "2024-03-01", shards=2)
    raw_credits = lake.land_raw(credits, root, "input-local", "2024-03-01", sep="|")
    folders = film_lake.run_trusted_details(spark, raw_details, f"{root}/Trusted/details", "2024-03-01")
    folders["credits"] = film_lake.run_trusted_credits(spark, raw_credits, f"{root}/Trusted/credits", "Ana Lia", "2024-03-01")
    assert files.files_behind(spark.read.parquet(folders["credits"])).collect()[0].files == 1
    lake.register_folders(spark, folders, "lake_test_trusted")
    refined = film_lake.run_refined(spark, "lake_test_trusted", f"{root}/Refined", "2024-03-01")
    counts = {r.table_name: r.rows for r in film_lake.refined_counts(spark, refined).collect()}
    assert counts == {"filme": 7, "filme_lucro": 7, "filme_score": 7, "genero": 2, "produtora": 5,
                      "filme_genero": 4, "filme_produtora": 9}


def test_popularity_quantiles_are_close_to_exact_ranks(spark):
    rows = [(f"tt{i}", "en", float(i % 97), ["G"] if i % 2 else ["G", "H"], [], 0, 0) for i in range(2000)]
    details = spark.createDataFrame(rows, DETAILS)
    got = {r.genero: (r.p50, r.p90) for r in film_metrics.genre_popularity_quantiles(details).collect()}
    for genre in ("G", "H"):
        values = sorted(float(i % 97) for i in range(2000) if genre == "G" or i % 2 == 0)
        n = len(values)
        for estimate, q in zip(got[genre], (0.5, 0.9)):
            ranks = [i for i, v in enumerate(values) if v == estimate]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
