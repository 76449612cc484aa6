"""Dashboard metrics over film detail records.

A *film record* is a distinct row of the detail table: identical repeats
count once, while one title with two different records gives two records.
Studio and genre metrics credit each listed value once per record (a record
listing a studio twice counts once) and every co-producer receives the
record's whole profit. Profit is ``receita - orcamento`` in 64 bits; a zero
budget is a real budget.

Each metric explodes the de-duplicated per-record array on the executors and
aggregates with Spark's partial-then-final aggregation, so a studio or genre
holding a large share of the records is combined map-side rather than
gathered in one task. Each report has DuckDB reference SQL beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.arrays import distinct_present_elements
from lakeshape.operators.numbering import sequence_ids
from lakeshape.operators.ranking import top_k, top_k_per_group
from lakeshape.plans.film_lake import (
    DEFAULT_ARTIST,
    SHARED_JOIN_SQL,
    TRUSTED_CREDITS_VIEW_SQL,
    credits_trusted,
    details_scalars,
    shared_join,
)
from lakeshape.session import read_table


def film_records(details: DataFrame) -> DataFrame:
    """Distinct detail rows with ``lucro`` (64-bit profit) added."""
    return details.distinct().withColumn(
        "lucro", F.col("receita").cast("bigint") - F.col("orcamento").cast("bigint")
    )


def studio_pairs(records: DataFrame, *keep: str) -> DataFrame:
    """One row per record and distinct non-null studio it lists."""
    return records.select(*keep, F.explode(distinct_present_elements("produtoras")).alias("produtora"))


def genre_pairs(records: DataFrame, *keep: str) -> DataFrame:
    """One row per record and distinct non-null genre it lists."""
    return records.select(*keep, F.explode(distinct_present_elements("generos")).alias("genero"))


def studio_profit(details: DataFrame) -> DataFrame:
    """Total profit and number of titles per studio."""
    pairs = studio_pairs(film_records(details), "imdb_id", "lucro")
    return pairs.groupBy("produtora").agg(
        F.sum("lucro").cast("bigint").alias("lucro_total"),
        F.count_distinct("imdb_id").alias("filmes"),
    )


PROFIT_BY_STUDIO_SQL = """
WITH records AS (SELECT DISTINCT * FROM film_details),
pairs AS (
  SELECT imdb_id, CAST(receita AS BIGINT) - CAST(orcamento AS BIGINT) AS lucro,
         unnest(list_distinct(produtoras)) AS produtora
  FROM records)
SELECT produtora, CAST(SUM(lucro) AS BIGINT) AS lucro_total, COUNT(DISTINCT imdb_id) AS filmes
FROM pairs WHERE produtora IS NOT NULL GROUP BY produtora
"""


def profit_by_studio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which studios made the most profit: summed profit and titles per studio."""
    return studio_profit(read_table(spark, tables_dir, "film_details"))


def budget_revenue_ratio(details: DataFrame) -> DataFrame:
    """Budget, revenue and revenue-to-budget ratio per film record."""
    records = details.distinct()
    return records.select(
        "imdb_id",
        F.col("orcamento").cast("bigint").alias("orcamento"),
        F.col("receita").cast("bigint").alias("receita"),
        F.try_divide(F.col("receita").cast("double"), F.col("orcamento").cast("double")).alias("ratio"),
    )


BUDGET_VS_REVENUE_SQL = """
SELECT imdb_id, CAST(orcamento AS BIGINT) AS orcamento, CAST(receita AS BIGINT) AS receita,
       CAST(receita AS DOUBLE) / NULLIF(CAST(orcamento AS DOUBLE), 0) AS ratio
FROM (SELECT DISTINCT * FROM film_details)
"""


def budget_vs_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget against revenue for every film record."""
    return budget_revenue_ratio(read_table(spark, tables_dir, "film_details"))


def most_profitable(details: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most profitable film records, ranked from 1."""
    records = film_records(details).filter(F.col("lucro").isNotNull())
    order = [F.col("lucro").desc(), F.col("imdb_id").asc(), F.col("orcamento").asc(), F.col("receita").asc()]
    ranked = top_k(records, order, k)
    return ranked.select(F.col("rank").cast("int"), "imdb_id", "lucro")


TOP_PROFIT_TITLES_SQL = """
SELECT CAST(rank AS INT) AS rank, imdb_id, lucro FROM (
  SELECT imdb_id, lucro,
         row_number() OVER (ORDER BY lucro DESC, imdb_id, orcamento, receita) AS rank
  FROM (SELECT imdb_id, orcamento, receita, CAST(receita AS BIGINT) - CAST(orcamento AS BIGINT) AS lucro
        FROM (SELECT DISTINCT * FROM film_details))
  WHERE lucro IS NOT NULL)
WHERE rank <= 10
"""


def top_profit_titles(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top-k film records by profit."""
    return most_profitable(read_table(spark, tables_dir, "film_details"), k)


def genre_popularity(details: DataFrame) -> DataFrame:
    """Summed popularity per genre, each record counted once per genre."""
    pairs = genre_pairs(film_records(details), "popularidade")
    return pairs.groupBy("genero").agg(F.sum(F.col("popularidade").cast("double")).alias("total_popularidade"))


POPULARITY_BY_GENRE_SQL = """
WITH records AS (SELECT DISTINCT * FROM film_details),
pairs AS (SELECT popularidade, unnest(list_distinct(generos)) AS genero FROM records)
SELECT genero, SUM(CAST(popularidade AS DOUBLE)) AS total_popularidade
FROM pairs WHERE genero IS NOT NULL GROUP BY genero
"""


def popularity_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which genres draw the most popularity."""
    return genre_popularity(read_table(spark, tables_dir, "film_details"))


def studio_popularity(details: DataFrame) -> DataFrame:
    """Summed popularity per studio with its rank (largest first, nulls last, then name)."""
    pairs = studio_pairs(film_records(details), "popularidade")
    totals = pairs.groupBy("produtora").agg(F.sum(F.col("popularidade").cast("double")).alias("total_popularidade"))
    # The studio list grows with the data, so the rank uses distributed numbering.
    order = [F.col("total_popularidade").desc_nulls_last(), F.col("produtora").asc()]
    return sequence_ids(totals, order, "rank")


POPULARITY_BY_STUDIO_SQL = """
WITH records AS (SELECT DISTINCT * FROM film_details),
pairs AS (SELECT popularidade, unnest(list_distinct(produtoras)) AS produtora FROM records),
totals AS (SELECT produtora, SUM(CAST(popularidade AS DOUBLE)) AS total_popularidade
           FROM pairs WHERE produtora IS NOT NULL GROUP BY produtora)
SELECT produtora, total_popularidade,
       row_number() OVER (ORDER BY total_popularidade DESC NULLS LAST, produtora) AS rank
FROM totals
"""


def popularity_by_studio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which studios' films are the most popular, ranked."""
    return studio_popularity(read_table(spark, tables_dir, "film_details"))


def studio_top_titles(details: DataFrame, k: int = 3) -> DataFrame:
    """Each studio's ``k`` most profitable records."""
    pairs = studio_pairs(film_records(details), "imdb_id", "orcamento", "lucro").filter(F.col("lucro").isNotNull())
    order = [F.col("lucro").desc(), F.col("imdb_id").asc(), F.col("orcamento").asc()]
    ranked = top_k_per_group(pairs, ["produtora"], order, k)
    return ranked.select("produtora", F.col("rank").cast("int"), "imdb_id", "lucro")


TOP_TITLES_BY_STUDIO_SQL = """
WITH records AS (SELECT DISTINCT * FROM film_details),
pairs AS (SELECT imdb_id, orcamento, CAST(receita AS BIGINT) - CAST(orcamento AS BIGINT) AS lucro,
                 unnest(list_distinct(produtoras)) AS produtora FROM records)
SELECT produtora, CAST(rank AS INT) AS rank, imdb_id, lucro FROM (
  SELECT produtora, imdb_id, lucro,
         row_number() OVER (PARTITION BY produtora ORDER BY lucro DESC, imdb_id, orcamento) AS rank
  FROM pairs WHERE produtora IS NOT NULL AND lucro IS NOT NULL)
WHERE rank <= 3
"""


def top_titles_by_studio(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The films behind each studio's profit."""
    return studio_top_titles(read_table(spark, tables_dir, "film_details"), k)


def studio_appearances(details: DataFrame) -> DataFrame:
    """Number of distinct titles per studio."""
    pairs = details.select("imdb_id", F.explode(distinct_present_elements("produtoras")).alias("produtora"))
    return pairs.groupBy("produtora").agg(F.count_distinct("imdb_id").alias("filmes"))


APPEARANCES_BY_STUDIO_SQL = """
SELECT produtora, COUNT(DISTINCT imdb_id) AS filmes FROM (
  SELECT imdb_id, unnest(list_distinct(produtoras)) AS produtora FROM film_details)
WHERE produtora IS NOT NULL GROUP BY produtora
"""


def appearances_by_studio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many films each studio appears in."""
    return studio_appearances(read_table(spark, tables_dir, "film_details"))


def genre_popularity_quantiles(details: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of popularity per genre.

    ``percentile_approx`` keeps a mergeable sketch per genre, so the work is
    partial-aggregated like a sum; rank error is at most ``n / accuracy``.
    """
    pairs = genre_pairs(film_records(details), "popularidade").filter(F.col("popularidade").isNotNull())
    quantiles = F.percentile_approx(F.col("popularidade").cast("double"), [0.5, 0.9], accuracy)
    return pairs.groupBy("genero").agg(quantiles.alias("q")).select(
        "genero", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_popularity_quantiles_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity distribution per genre, approximately."""
    return genre_popularity_quantiles(read_table(spark, tables_dir, "film_details"))


# ---------------------------------------------------------------- metrics using the artist's credits

def _artist_credits(spark: SparkSession, tables_dir: str, artist: str) -> DataFrame:
    return credits_trusted(read_table(spark, tables_dir, "film_credits"), artist)


def distinct_genre_links(details: DataFrame) -> DataFrame:
    """Distinct (title id, genre) pairs listed by the detail records."""
    return details.select("imdb_id", F.explode(distinct_present_elements("generos")).alias("genero")).distinct()


def scored_titles(scores: DataFrame, by: str = "popularidade", k: int = 10) -> DataFrame:
    """Top-k distinct (title, score) pairs by a chosen score, highest first."""
    if by not in ("popularidade", "media_votos", "quantidade_votos"):
        raise ValueError(f"unknown score {by!r}")
    pairs = scores.select("imdb_id", F.col(by).cast("double").alias("score")).filter(F.col("score").isNotNull()).distinct()
    ranked = top_k(pairs, [F.col("score").desc(), F.col("imdb_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "imdb_id", "score")


TOP_SCORED_TITLES_SQL = f"""
SELECT CAST(rank AS INT) AS rank, imdb_id, score FROM (
  SELECT imdb_id, score, row_number() OVER (ORDER BY score DESC, imdb_id) AS rank FROM (
    SELECT DISTINCT imdb_id, CAST(popularidade AS DOUBLE) AS score FROM ({SHARED_JOIN_SQL}) WHERE popularidade IS NOT NULL))
WHERE rank <= 10
"""


def top_scored_titles(
    spark: SparkSession, tables_dir: str, by: str = "popularidade", k: int = 10, artist: str = DEFAULT_ARTIST
) -> DataFrame:
    """Films ranked by popularity, mean rating or vote count over the refined score rows."""
    details = read_table(spark, tables_dir, "film_details")
    joined = shared_join(details_scalars(details), _artist_credits(spark, tables_dir, artist))
    return scored_titles(joined, by, k)


def genre_ratings(credits: DataFrame, details: DataFrame) -> DataFrame:
    """Unweighted mean rating and total votes of the credited films per genre."""
    ratings = credits.select("imdb_id", "media_votos", "quantidade_votos").distinct()
    joined = ratings.join(distinct_genre_links(details), "imdb_id")
    return joined.groupBy("genero").agg(
        F.avg(F.col("media_votos").cast("double")).alias("media_avaliacao"),
        F.sum("quantidade_votos").cast("bigint").alias("total_votos"),
    )


RATING_BY_GENRE_SQL = f"""
WITH r AS (SELECT DISTINCT imdb_id, media_votos, quantidade_votos FROM ({TRUSTED_CREDITS_VIEW_SQL})),
g AS (SELECT DISTINCT imdb_id, genero FROM (SELECT imdb_id, unnest(generos) AS genero FROM film_details) WHERE genero IS NOT NULL)
SELECT g.genero, AVG(CAST(r.media_votos AS DOUBLE)) AS media_avaliacao, CAST(SUM(r.quantidade_votos) AS BIGINT) AS total_votos
FROM r JOIN g ON r.imdb_id = g.imdb_id GROUP BY g.genero
"""


def rating_by_genre(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Mean rating and total votes of the artist's films per genre."""
    return genre_ratings(_artist_credits(spark, tables_dir, artist), read_table(spark, tables_dir, "film_details"))


def genre_decade_appearances(credits: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct credited films per genre and release decade."""
    films = credits.filter(F.col("lancamento").isNotNull()).select(
        "imdb_id", (F.col("lancamento") - F.col("lancamento") % 10).cast("int").alias("decada")
    )
    joined = films.join(distinct_genre_links(details), "imdb_id")
    return joined.groupBy("genero", "decada").agg(F.count_distinct("imdb_id").alias("filmes"))


APPEARANCES_BY_GENRE_DECADE_SQL = f"""
WITH f AS (SELECT imdb_id, CAST(lancamento - lancamento % 10 AS INT) AS decada FROM ({TRUSTED_CREDITS_VIEW_SQL}) WHERE lancamento IS NOT NULL),
g AS (SELECT DISTINCT imdb_id, genero FROM (SELECT imdb_id, unnest(generos) AS genero FROM film_details) WHERE genero IS NOT NULL)
SELECT g.genero, f.decada, COUNT(DISTINCT f.imdb_id) AS filmes FROM f JOIN g ON f.imdb_id = g.imdb_id GROUP BY g.genero, f.decada
"""


def appearances_by_genre_decade(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """How many of the artist's films fall in each genre and decade."""
    return genre_decade_appearances(_artist_credits(spark, tables_dir, artist), read_table(spark, tables_dir, "film_details"))



def genre_profit(details: DataFrame) -> DataFrame:
    """Per genre over film records: films, total and mean profit, and loss-making records."""
    pairs = genre_pairs(film_records(details), "imdb_id", "lucro")
    return pairs.groupBy("genero").agg(
        F.count_distinct("imdb_id").alias("filmes"),
        F.sum("lucro").cast("bigint").alias("lucro_total"),
        F.avg("lucro").alias("lucro_medio"),
        F.count_if(F.col("lucro") < 0).alias("com_prejuizo"),
    )


GENRE_PROFIT_SUMMARY_SQL = """
WITH records AS (SELECT DISTINCT * FROM film_details),
pairs AS (SELECT imdb_id, CAST(receita AS BIGINT) - CAST(orcamento AS BIGINT) AS lucro,
                 unnest(list_distinct(generos)) AS genero FROM records)
SELECT genero, COUNT(DISTINCT imdb_id) AS filmes, CAST(SUM(lucro) AS BIGINT) AS lucro_total,
       AVG(lucro) AS lucro_medio, COUNT(*) FILTER (WHERE lucro < 0) AS com_prejuizo
FROM pairs WHERE genero IS NOT NULL GROUP BY genero
"""


def genre_profit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How profitable each genre is, and how often its films lose money."""
    return genre_profit(read_table(spark, tables_dir, "film_details"))


# Budget bands of the dashboard: label and lower bound (inclusive); each band ends where the next starts.
BUDGET_BANDS = (("sem orcamento", 0), ("ate 1M", 1), ("1M-10M", 1_000_000), ("10M-50M", 10_000_000), ("50M+", 50_000_000))


def budget_band(budget: Column) -> Column:
    """The label of the band a budget falls in; null budget gives null."""
    label = None
    for name, low in reversed(BUDGET_BANDS):
        test = budget >= low
        label = F.when(test, F.lit(name)) if label is None else label.when(test, F.lit(name))
    return label


def genre_budget_profit(details: DataFrame) -> DataFrame:
    """Per genre and budget band over film records: titles, total and mean profit."""
    records = film_records(details).withColumn("faixa_orcamento", budget_band(F.col("orcamento").cast("bigint")))
    pairs = genre_pairs(records.filter(F.col("faixa_orcamento").isNotNull()), "imdb_id", "lucro", "faixa_orcamento")
    return pairs.groupBy("genero", "faixa_orcamento").agg(
        F.count_distinct("imdb_id").alias("filmes"),
        F.sum("lucro").cast("bigint").alias("lucro_total"),
        F.avg("lucro").alias("lucro_medio"),
    )


GENRE_BUDGET_BANDS_SQL = """
WITH records AS (SELECT DISTINCT * FROM film_details),
banded AS (
  SELECT imdb_id, CAST(receita AS BIGINT) - CAST(orcamento AS BIGINT) AS lucro, generos,
         CASE WHEN orcamento >= 50000000 THEN '50M+' WHEN orcamento >= 10000000 THEN '10M-50M'
              WHEN orcamento >= 1000000 THEN '1M-10M' WHEN orcamento >= 1 THEN 'ate 1M'
              WHEN orcamento >= 0 THEN 'sem orcamento' END AS faixa_orcamento
  FROM records),
pairs AS (SELECT imdb_id, lucro, faixa_orcamento, unnest(list_distinct(generos)) AS genero FROM banded WHERE faixa_orcamento IS NOT NULL)
SELECT genero, faixa_orcamento, COUNT(DISTINCT imdb_id) AS filmes, CAST(SUM(lucro) AS BIGINT) AS lucro_total, AVG(lucro) AS lucro_medio
FROM pairs WHERE genero IS NOT NULL GROUP BY genero, faixa_orcamento
"""


def genre_budget_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How genres fare at different budget levels."""
    return genre_budget_profit(read_table(spark, tables_dir, "film_details"))


def studio_year_profit(credits: DataFrame, details: DataFrame) -> DataFrame:
    """Per studio and release year of the credited films: titles and summed profit.

    Release years come from the credits (a title credited with two years
    counts in both); profit is summed over each distinct record once per studio.
    """
    years = credits.filter(F.col("lancamento").isNotNull()).select("imdb_id", F.col("lancamento").alias("ano")).distinct()
    pairs = studio_pairs(film_records(details), "imdb_id", "lucro").join(years, "imdb_id")
    return pairs.groupBy("produtora", "ano").agg(
        F.count_distinct("imdb_id").alias("filmes"),
        F.sum("lucro").cast("bigint").alias("lucro_total"),
    )


STUDIO_PROFIT_BY_YEAR_SQL = f"""
WITH y AS (SELECT DISTINCT imdb_id, lancamento AS ano FROM ({TRUSTED_CREDITS_VIEW_SQL}) WHERE lancamento IS NOT NULL),
records AS (SELECT DISTINCT * FROM film_details),
pairs AS (SELECT imdb_id, CAST(receita AS BIGINT) - CAST(orcamento AS BIGINT) AS lucro,
                 unnest(list_distinct(produtoras)) AS produtora FROM records)
SELECT p.produtora, y.ano, COUNT(DISTINCT p.imdb_id) AS filmes, CAST(SUM(p.lucro) AS BIGINT) AS lucro_total
FROM pairs p JOIN y ON p.imdb_id = y.imdb_id WHERE p.produtora IS NOT NULL GROUP BY p.produtora, y.ano
"""


def studio_profit_by_year(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Studio profit over the release years of the artist's films."""
    return studio_year_profit(_artist_credits(spark, tables_dir, artist), read_table(spark, tables_dir, "film_details"))
