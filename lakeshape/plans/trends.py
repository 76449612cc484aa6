"""Reports over time and outcome: the visit funnel, returning buyers, late deliveries, artists' careers.

Each one reduces its rows before it joins: visits to counts per product and
month, reviews to sums per order, orders to one row per buyer and month. Hot
products and accounts are therefore combined before any shuffle on their key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.functions.casts import lenient_float, lenient_int, parse_timestamp_ntz
from lakeshape.plans.film_lake import DEFAULT_ARTIST, TRUSTED_CREDITS_VIEW_SQL, credits_trusted
from lakeshape.plans.marketplace import distinct_orders
from lakeshape.session import read_table

FUNNEL_STAGES = {
    "carts": "add_to_cart_date", "checkouts": "start_checkout_date", "finished": "finish_checkout_date", "paid": "paid_date",
}


def _month(moment: Column) -> Column:
    return F.trunc(F.to_date(moment), "month")


def funnel_per_month(visits: DataFrame, products: DataFrame) -> DataFrame:
    """Visits per month and category, and how many reached each stage; redelivered visits count once."""
    once = visits.select("visit_id", "product_id", "visit_page_date", *FUNNEL_STAGES.values()).dropDuplicates(["visit_id"])
    per_product = once.groupBy("product_id", _month(F.col("visit_page_date")).alias("month")).agg(
        F.count("*").alias("visits"), *(F.count(stage).alias(name) for name, stage in FUNNEL_STAGES.items())
    )
    categories = products.select("product_id", F.col("product_category_name").alias("category"))
    totals = per_product.join(categories, "product_id", "left").groupBy("month", "category").agg(
        *(F.sum(name).alias(name) for name in ("visits", *FUNNEL_STAGES))
    )
    return totals.withColumn("conversion", F.col("paid") / F.col("visits"))


FUNNEL_CONVERSION_SQL = """
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM funnel_visits)
SELECT CAST(date_trunc('month', visit_page_date) AS DATE) AS month, product_category_name AS category, COUNT(*) AS visits,
       COUNT(add_to_cart_date) AS carts, COUNT(start_checkout_date) AS checkouts, COUNT(finish_checkout_date) AS finished,
       COUNT(paid_date) AS paid, COUNT(paid_date) / COUNT(*) AS conversion
FROM v LEFT JOIN catalog_products USING (product_id) GROUP BY 1, 2
"""


def funnel_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many store visits reach the cart, the checkout and payment."""
    return funnel_per_month(read_table(spark, tables_dir, "funnel_visits"), read_table(spark, tables_dir, "catalog_products"))


def returning_buyers(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Buyers by the month of their first order, and how many of them order in each later month."""
    months = (
        orders.select("customer_id", _month(parse_timestamp_ntz("order_purchase_timestamp")).alias("month")).distinct()
        .join(shoppers.select("customer_id", "customer_unique_id"), "customer_id")
        .select("customer_unique_id", "month").distinct()
    )
    first = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_unique_id")))
    later = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    counts = first.groupBy("cohort", later.cast("int").alias("months_later")).agg(F.count("*").alias("buyers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("buyers") / F.col("cohort_size"))


BUYER_COHORTS_SQL = """
WITH o AS (SELECT DISTINCT customer_unique_id AS buyer, CAST(date_trunc('month', CAST(order_purchase_timestamp AS TIMESTAMP)) AS DATE) AS month
           FROM shop_orders JOIN shoppers USING (customer_id)),
f AS (SELECT buyer, MIN(month) AS cohort FROM o GROUP BY buyer),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_later, COUNT(*) AS buyers, cohort_size, COUNT(*) / cohort_size AS retention
FROM o JOIN f USING (buyer) JOIN s USING (cohort) GROUP BY cohort, months_later, cohort_size
"""


def buyer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many buyers come back in the months after their first order."""
    return returning_buyers(read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "shoppers"))


def delivery_scores(orders: DataFrame, shoppers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delay and mean review score of late and punctual deliveries per customer state; unknown customers have none."""
    delivered, estimated = (F.to_date(parse_timestamp_ntz(f"order_{name}_date")) for name in ("delivered_customer", "estimated_delivery"))
    done = distinct_orders(orders, "customer_id", "order_delivered_customer_date", "order_estimated_delivery_date").where(
        "order_delivered_customer_date IS NOT NULL"
    ).select("order_id", "customer_id", F.date_diff(delivered, estimated).alias("delay"))
    scores = (
        reviews.where("review_score IS NOT NULL").select("_id", "order_id", F.col("review_score").cast("int").alias("score"))
        .dropDuplicates(["_id"]).groupBy("order_id").agg(F.count("*").alias("reviews"), F.sum("score").alias("score"))
    )
    joined = done.join(scores, "order_id", "left").join(shoppers.select("customer_id", "customer_state"), "customer_id", "left")
    return joined.groupBy("customer_state", (F.col("delay") > 0).alias("late")).agg(
        F.count("*").alias("orders"),
        F.avg("delay").alias("mean_delay_days"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        (F.sum("score") / F.sum("reviews")).alias("mean_score"),
    )


LATE_DELIVERIES_AND_REVIEWS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id,
             date_diff('day', CAST(CAST(order_estimated_delivery_date AS TIMESTAMP) AS DATE),
                              CAST(CAST(order_delivered_customer_date AS TIMESTAMP) AS DATE)) AS delay
           FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL),
r AS (SELECT order_id, COUNT(*) AS n, SUM(CAST(review_score AS INT)) AS score
      FROM (SELECT DISTINCT * FROM product_reviews) WHERE review_score IS NOT NULL GROUP BY order_id)
SELECT customer_state, delay > 0 AS late, COUNT(*) AS orders, AVG(delay) AS mean_delay_days,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS reviews, SUM(score) / SUM(n) AS mean_score
FROM o LEFT JOIN r USING (order_id) LEFT JOIN shoppers USING (customer_id) GROUP BY 1, 2
"""


def late_deliveries_and_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late delivery does to review scores, per customer state."""
    return delivery_scores(*(read_table(spark, tables_dir, name) for name in ("shop_orders", "shoppers", "product_reviews")))


def decade_scores(credits: DataFrame, details: DataFrame) -> DataFrame:
    """Mean rating, votes and popularity of typed ``credits`` per release decade; repeated rows change nothing."""
    dated = credits.where("lancamento IS NOT NULL").withColumn("decada", (F.floor(F.col("lancamento") / 10) * 10).cast("int"))
    ratings = dated.select("decada", "imdb_id", "media_votos").distinct().groupBy("decada").agg(
        F.avg(F.col("media_votos").cast("double")).alias("media_avaliacao")
    )
    votes = dated.select("decada", "imdb_id", "quantidade_votos").distinct().groupBy("decada").agg(
        F.sum("quantidade_votos").alias("total_votos")
    )
    popularity = (
        dated.select("decada", "imdb_id").distinct().join(details.select("imdb_id", "popularidade").distinct(), "imdb_id")
        .groupBy("decada").agg(F.sum(F.col("popularidade").cast("double")).alias("total_popularidade"))
    )
    return ratings.join(votes, "decada").join(popularity, "decada", "left")


TITLE_SCORES_BY_DECADE_SQL = f"""
WITH c AS (SELECT *, CAST(floor(lancamento / 10) * 10 AS INT) AS decada FROM ({TRUSTED_CREDITS_VIEW_SQL}) WHERE lancamento IS NOT NULL),
a AS (SELECT decada, AVG(CAST(media_votos AS DOUBLE)) AS media_avaliacao FROM (SELECT DISTINCT decada, imdb_id, media_votos FROM c) GROUP BY decada),
v AS (SELECT decada, CAST(SUM(quantidade_votos) AS BIGINT) AS total_votos FROM (SELECT DISTINCT decada, imdb_id, quantidade_votos FROM c) GROUP BY decada),
p AS (SELECT decada, SUM(CAST(popularidade AS DOUBLE)) AS total_popularidade
      FROM (SELECT DISTINCT decada, imdb_id, popularidade FROM c JOIN film_details USING (imdb_id)) GROUP BY decada)
SELECT decada, media_avaliacao, total_votos, total_popularidade FROM a JOIN v USING (decada) LEFT JOIN p USING (decada)
"""


def title_scores_by_decade(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """How an artist's films were rated and followed, decade by decade."""
    return decade_scores(credits_trusted(read_table(spark, tables_dir, "film_credits"), artist), read_table(spark, tables_dir, "film_details"))


def careers(raw_credits: DataFrame, details: DataFrame) -> DataFrame:
    """Films, active years, ratings, votes and profit of every credited artist; repeated rows change nothing."""
    credits = raw_credits.where("nomeArtista IS NOT NULL").select(
        F.col("nomeArtista").alias("ator"), F.col("id").alias("imdb_id"), lenient_int("anoLancamento").alias("lancamento"),
        lenient_float("notaMedia").alias("media_votos"), lenient_int("numeroVotos").alias("quantidade_votos"),
    )
    films = credits.groupBy("ator", "imdb_id").agg(F.min("lancamento").alias("first"), F.max("lancamento").alias("last"))
    profit = details.distinct().groupBy("imdb_id").agg(
        F.sum(F.col("receita").cast("bigint") - F.col("orcamento").cast("bigint")).alias("lucro")
    )
    figures = films.join(profit, "imdb_id", "left").groupBy("ator").agg(
        F.count("*").alias("filmes"), F.min("first").alias("primeiro_ano"), F.max("last").alias("ultimo_ano"),
        F.sum("lucro").alias("lucro_total"),
    )
    ratings = credits.select("ator", "imdb_id", "media_votos").distinct().groupBy("ator").agg(
        F.avg(F.col("media_votos").cast("double")).alias("media_avaliacao")
    )
    votes = credits.select("ator", "imdb_id", "quantidade_votos").distinct().groupBy("ator").agg(
        F.sum("quantidade_votos").alias("total_votos")
    )
    return figures.join(ratings, "ator").join(votes, "ator").select(
        "ator", "filmes", "primeiro_ano", "ultimo_ano", "media_avaliacao", "total_votos", "lucro_total"
    )


ARTIST_CAREERS_SQL = f"""
WITH c AS ({TRUSTED_CREDITS_VIEW_SQL.replace("nomeArtista = 'Teodoro Valquense'", "nomeArtista IS NOT NULL")}),
f AS (SELECT nomeArtista AS ator, COUNT(DISTINCT imdb_id) AS filmes, MIN(lancamento) AS primeiro_ano, MAX(lancamento) AS ultimo_ano FROM c GROUP BY 1),
r AS (SELECT ator, AVG(CAST(media_votos AS DOUBLE)) AS media_avaliacao FROM (SELECT DISTINCT nomeArtista AS ator, imdb_id, media_votos FROM c) GROUP BY 1),
v AS (SELECT ator, CAST(SUM(quantidade_votos) AS BIGINT) AS total_votos FROM (SELECT DISTINCT nomeArtista AS ator, imdb_id, quantidade_votos FROM c) GROUP BY 1),
p AS (SELECT ator, CAST(SUM(CAST(receita AS BIGINT) - orcamento) AS BIGINT) AS lucro_total
      FROM (SELECT DISTINCT nomeArtista AS ator, imdb_id FROM c) JOIN (SELECT DISTINCT * FROM film_details) USING (imdb_id) GROUP BY 1)
SELECT ator, filmes, primeiro_ano, ultimo_ano, media_avaliacao, total_votos, lucro_total
FROM f JOIN r USING (ator) JOIN v USING (ator) LEFT JOIN p USING (ator)
"""


def artist_careers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career figures of every artist in the credits."""
    return careers(read_table(spark, tables_dir, "film_credits"), read_table(spark, tables_dir, "film_details"))
