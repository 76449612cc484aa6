"""Retail reports over the marketplace tables (orders, lines, payments, products).

Orders carry exact repeated rows (equal order ids are copies), so reports
that count orders first drop repeats by ``order_id``. Dropping by the join key
leaves the orders hash-partitioned on ``order_id``, which the following join
with the lines reuses instead of shuffling the orders a second time. Lines of
the few best-selling products are skewed; joins are left to adaptive
execution, which splits skewed partitions and broadcasts sides that turn out
small at run time, instead of forcing a broadcast of a table that grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.functions.casts import parse_timestamp_ntz
from lakeshape.operators.numbering import sequence_ids
from lakeshape.operators.ranking import top_k
from lakeshape.session import read_table

# Default labels of the payment-type lookup table.
PAYMENT_LABELS = (("credit_card", "cartao"), ("boleto", "boleto"), ("voucher", "voucher"), ("debit_card", "debito"))


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per order id (repeated rows of an order are copies)."""
    wanted = list(dict.fromkeys(["order_id", *columns]))
    return orders.select(*wanted).dropDuplicates(["order_id"])


def _ranked_small(totals: DataFrame, value: str, key: str) -> DataFrame:
    # One row per order status or state: a bounded domain, so one ordered window is cheap.
    window = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return totals.withColumn("rank", F.row_number().over(window).cast("int"))


def value_by_state(lines: DataFrame, orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Summed line price per customer state, ranked by value."""
    joined = (
        lines.select("order_id", "price")
        .join(distinct_orders(orders, "customer_id"), "order_id")
        .join(shoppers.select("customer_id", "customer_state"), "customer_id")
    )
    totals = joined.groupBy("customer_state").agg(F.sum("price").alias("total_value"))
    return _ranked_small(totals, "total_value", "customer_state")


ORDER_VALUE_BY_STATE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
t AS (SELECT s.customer_state, SUM(l.price) AS total_value
      FROM order_lines l JOIN o ON l.order_id = o.order_id JOIN shoppers s ON o.customer_id = s.customer_id
      GROUP BY s.customer_state)
SELECT customer_state, total_value, CAST(row_number() OVER (ORDER BY total_value DESC, customer_state) AS INT) AS rank FROM t
"""


def order_value_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which states buy the most, by line value."""
    return value_by_state(
        read_table(spark, tables_dir, "order_lines"),
        read_table(spark, tables_dir, "shop_orders"),
        read_table(spark, tables_dir, "shoppers"),
    )


def value_by_status(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Summed line price per order status, ranked by value."""
    joined = lines.select("order_id", "price").join(distinct_orders(orders, "order_status"), "order_id")
    totals = joined.groupBy("order_status").agg(F.sum("price").alias("total_value"))
    return _ranked_small(totals, "total_value", "order_status")


ORDER_VALUE_BY_STATUS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
t AS (SELECT o.order_status, SUM(l.price) AS total_value
      FROM order_lines l JOIN o ON l.order_id = o.order_id GROUP BY o.order_status)
SELECT order_status, total_value, CAST(row_number() OVER (ORDER BY total_value DESC, order_status) AS INT) AS rank FROM t
"""


def order_value_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales value per order status, largest first."""
    return value_by_status(read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "shop_orders"))


def payments_per_label(payments: DataFrame, labels: Sequence[tuple[str, str]] = PAYMENT_LABELS) -> DataFrame:
    """Payments joined to a literal label table; count and value per label.

    The label table is a literal of the caller's making, so its size is known
    and it is broadcast explicitly.
    """
    lookup = payments.sparkSession.createDataFrame(list(labels), "payment_type string, label string")
    joined = payments.select("payment_type", "payment_value").join(F.broadcast(lookup), "payment_type")
    return joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("value")
    )


LITERAL_LABEL_JOIN_SQL = """
WITH labels(payment_type, label) AS (VALUES ('credit_card','cartao'), ('boleto','boleto'), ('voucher','voucher'), ('debit_card','debito'))
SELECT label, COUNT(*) AS payments, SUM(payment_value) AS value
FROM order_payments p JOIN labels USING (payment_type) GROUP BY label
"""


def literal_label_join(spark: SparkSession, tables_dir: str, labels: Sequence[tuple[str, str]] = PAYMENT_LABELS) -> DataFrame:
    """Payment counts and value per payment-type label."""
    return payments_per_label(read_table(spark, tables_dir, "order_payments"), labels)


def line_sales_report(lines: DataFrame, orders: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Per order line: buyer, purchase date, category, seller and line total."""
    joined = (
        lines.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
        .join(distinct_orders(orders, "customer_id", "order_purchase_timestamp"), "order_id")
        .join(shoppers.select("customer_id", "customer_unique_id"), "customer_id")
        .join(products.select("product_id", "product_category_name"), "product_id")
    )
    return joined.select(
        "order_id", "order_item_id", "customer_unique_id",
        F.to_date(parse_timestamp_ntz("order_purchase_timestamp")).alias("purchase_date"),
        F.col("product_category_name").alias("categoria"),
        "seller_id",
        (F.col("price") + F.col("freight_value")).alias("total"),
    )


SALES_REPORT_SNOWFLAKE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT l.order_id, l.order_item_id, s.customer_unique_id,
       CAST(CAST(o.order_purchase_timestamp AS TIMESTAMP) AS DATE) AS purchase_date,
       p.product_category_name AS categoria, l.seller_id, l.price + l.freight_value AS total
FROM order_lines l JOIN o ON l.order_id = o.order_id
JOIN shoppers s ON o.customer_id = s.customer_id
JOIN catalog_products p ON l.product_id = p.product_id
"""


def sales_report_snowflake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five-table line sales report."""
    return line_sales_report(
        read_table(spark, tables_dir, "order_lines"),
        read_table(spark, tables_dir, "shop_orders"),
        read_table(spark, tables_dir, "shoppers"),
        read_table(spark, tables_dir, "catalog_products"),
    )


def _purchase_year():
    return F.year(parse_timestamp_ntz("order_purchase_timestamp")).cast("int")


ORDERS_PER_YEAR_SQL = """
SELECT CAST(year(CAST(order_purchase_timestamp AS TIMESTAMP)) AS INT) AS year, COUNT(*) AS orders
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1
"""


def orders_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct orders per purchase year."""
    orders = distinct_orders(read_table(spark, tables_dir, "shop_orders"), "order_purchase_timestamp")
    return orders.groupBy(_purchase_year().alias("year")).agg(F.count(F.lit(1)).alias("orders"))


DISTINCT_ORDER_YEARS_SQL = """
SELECT DISTINCT CAST(year(CAST(order_purchase_timestamp AS TIMESTAMP)) AS INT) AS year FROM shop_orders
"""


def distinct_order_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase years present in the orders."""
    orders = read_table(spark, tables_dir, "shop_orders")
    return orders.select(_purchase_year().alias("year")).distinct()


EARLIEST_ORDERS_SQL = """
SELECT CAST(position AS INT) AS position, order_id, customer_id, purchased_at FROM (
  SELECT order_id, customer_id, CAST(order_purchase_timestamp AS TIMESTAMP) AS purchased_at,
         row_number() OVER (ORDER BY CAST(order_purchase_timestamp AS TIMESTAMP), order_id) AS position
  FROM (SELECT DISTINCT * FROM shop_orders))
WHERE position <= 10
"""


def earliest_orders(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` orders by purchase time, then order id."""
    orders = distinct_orders(read_table(spark, tables_dir, "shop_orders"), "customer_id", "order_purchase_timestamp")
    timed = orders.select("order_id", "customer_id", parse_timestamp_ntz("order_purchase_timestamp").alias("purchased_at"))
    first = top_k(timed, [F.col("purchased_at").asc(), F.col("order_id").asc()], n, "position")
    return first.select(F.col("position").cast("int"), "order_id", "customer_id", "purchased_at")


def products_per_category(products: DataFrame) -> DataFrame:
    """Number of products per category (null is a category of its own)."""
    return products.groupBy(F.col("product_category_name").alias("categoria")).agg(
        F.count(F.lit(1)).alias("products")
    )


CATEGORY_COUNTS_SQL = """
SELECT product_category_name AS categoria, COUNT(*) AS products FROM catalog_products GROUP BY 1
"""


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many products each category holds."""
    return products_per_category(read_table(spark, tables_dir, "catalog_products"))


CATEGORIES_OVER_THRESHOLD_SQL = """
SELECT product_category_name AS categoria, COUNT(*) AS products FROM catalog_products GROUP BY 1 HAVING COUNT(*) > 100
"""


def categories_over_threshold(spark: SparkSession, tables_dir: str, more_than: int = 100) -> DataFrame:
    """Categories holding more than ``more_than`` products."""
    counts = products_per_category(read_table(spark, tables_dir, "catalog_products"))
    return counts.filter(F.col("products") > more_than)


PRODUCTS_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY product_category_name ASC NULLS FIRST, product_weight_g DESC NULLS LAST, product_id) AS position,
       product_id, product_category_name AS categoria, product_weight_g AS peso
FROM catalog_products
"""


def products_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products by category, heaviest first, then id, with their position."""
    products = read_table(spark, tables_dir, "catalog_products").select(
        "product_id", F.col("product_category_name").alias("categoria"), F.col("product_weight_g").alias("peso")
    )
    order = [F.col("categoria").asc_nulls_first(), F.col("peso").desc_nulls_last(), F.col("product_id").asc()]
    return sequence_ids(products, order, "position").select("position", "product_id", "categoria", "peso")


LINES_IN_PRICE_RANGE_SQL = """
SELECT * FROM order_lines WHERE price > 20 AND price < 40
"""


def lines_in_price_range(spark: SparkSession, tables_dir: str, above: float = 20, below: float = 40) -> DataFrame:
    """Order lines priced strictly between ``above`` and ``below`` (pushed to the scan)."""
    lines = read_table(spark, tables_dir, "order_lines")
    return lines.filter((F.col("price") > above) & (F.col("price") < below))


ORDERS_IN_ANY_STATUS_SQL = """
SELECT DISTINCT order_id, customer_id, order_status FROM shop_orders WHERE order_status = 'canceled' OR order_status = 'unavailable'
"""


def orders_in_any_status(spark: SparkSession, tables_dir: str, statuses: Sequence[str] = ("canceled", "unavailable")) -> DataFrame:
    """Distinct orders whose status equals any of ``statuses``: an OR of equality predicates."""
    orders = read_table(spark, tables_dir, "shop_orders")
    predicate = None
    for status in statuses:
        test = F.col("order_status") == F.lit(status)
        predicate = test if predicate is None else predicate | test
    matching = orders.filter(predicate) if predicate is not None else orders.limit(0)
    return distinct_orders(matching, "customer_id", "order_status")


ORDER_VALUE_TOTALS_SQL = """
SELECT COUNT(*) AS lines, SUM(price) AS total_price, SUM(freight_value) AS total_freight,
       MIN(price) AS min_price, MAX(price) AS max_price FROM order_lines
"""


def order_value_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global line count, price and freight totals, cheapest and dearest price."""
    lines = read_table(spark, tables_dir, "order_lines")
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def seller_months(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: lines sold, distinct orders and line value.

    Sellers are heavily skewed; the counts and sums combine map-side and the
    distinct-order count first groups by (seller, month, order), so a hot
    seller never lands whole in one task.
    """
    dated = distinct_orders(orders, "order_purchase_timestamp").select(
        "order_id", F.date_trunc("month", parse_timestamp_ntz("order_purchase_timestamp")).cast("date").alias("month")
    )
    joined = lines.select("order_id", "seller_id", "price").join(dated, "order_id")
    return joined.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("value"),
    )


SELLER_VALUE_BY_MONTH_SQL = """
WITH o AS (SELECT DISTINCT order_id,
                  CAST(date_trunc('month', strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS DATE) AS month
           FROM shop_orders)
SELECT l.seller_id, o.month, COUNT(*) AS lines, COUNT(DISTINCT l.order_id) AS orders, SUM(l.price) AS value
FROM order_lines l JOIN o ON l.order_id = o.order_id GROUP BY l.seller_id, o.month
"""


def seller_value_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales of each seller: lines, orders and value."""
    return seller_months(read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "shop_orders"))
