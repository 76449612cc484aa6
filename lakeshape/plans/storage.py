"""Storage jobs: file round trips, compaction, catalog tables, views, documents and JDBC.

Each job writes into a fresh folder of the shared work area (or a fresh
embedded database) and reads its output back, so what it returns is what a
downstream reader would see. Relational jobs take a JDBC URL and properties
from the caller; without one they use an embedded Derby database that lives
only inside the current JVM (a local stand-in, no server).
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.casts import parse_timestamp_ntz
from lakeshape.operators.modeling import rejoin_vertical, split_vertical
from lakeshape.plans.film_lake import DETAILS_SCHEMA
from lakeshape.plans.marketplace import distinct_orders
from lakeshape.plans.warehouse import READ_KEYS, WAREHOUSE_TABLES, build_warehouse, sales_by_month_and_category
from lakeshape.session import read_table, work_dir
from lakeshape.sources import catalog, documents, files, jdbc

LOG = logging.getLogger(__name__)

SHOPPERS_DDL = (
    "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
    "customer_city string, customer_state string"
)
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
MARKETPLACE_TABLES = ("shop_orders", "order_lines", "order_payments", "shoppers", "catalog_products")


def embedded_database() -> tuple[str, dict[str, str]]:
    """URL and properties of a fresh in-memory Derby database (visible to this JVM only)."""
    return f"jdbc:derby:memory:lakeshape_{uuid.uuid4().hex[:12]};create=true", {"driver": DERBY_DRIVER}


# ---------------------------------------------------------------- file round trips

HEADERLESS_CSV_READ_SQL = "SELECT * FROM shoppers"


def headerless_csv_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write shoppers as headerless CSV and read it back with a positional schema."""
    folder = work_dir(spark, "headerless-csv")
    files.write_csv(read_table(spark, tables_dir, "shoppers"), folder, header=False)
    return files.read_csv_schema(spark, folder, SHOPPERS_DDL, header=False)


INFERRED_CSV_ROUND_TRIP_SQL = "SELECT * FROM order_payments"


def inferred_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write payments as CSV with a header and read them back with inferred types."""
    folder = work_dir(spark, "inferred-csv")
    files.write_csv(read_table(spark, tables_dir, "order_payments"), folder, header=True)
    return files.read_csv_inferred(spark, folder)


EXPORT_JSON_LINES_SQL = "SELECT * FROM funnel_visits"


def export_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write visits as JSON lines and read them back with the input schema."""
    visits = read_table(spark, tables_dir, "funnel_visits")
    folder = work_dir(spark, "json-lines")
    files.write_json_lines(visits, folder)
    return files.read_json_lines(spark, folder, visits.schema)


COMPACT_FILES_SQL = "SELECT COUNT(*) AS rows, CAST(LEAST(COUNT(*), 1) AS INT) AS files FROM film_credits"


def compact_files(spark: SparkSession, tables_dir: str, n_files: int = 1) -> DataFrame:
    """Rewrite the credits into ``n_files`` Parquet files; rows and files read back."""
    folder = work_dir(spark, "compacted")
    files.write_compacted(read_table(spark, tables_dir, "film_credits"), folder, n_files)
    return files.files_behind(spark.read.parquet(folder))


DETAILS_JSON_ARRAY_EXPORT_SQL = "SELECT * FROM film_details"


def details_json_array_export(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Write detail records as at most ``shards`` JSON array files and read them back."""
    folder = work_dir(spark, "json-arrays")
    files.write_json_array(read_table(spark, tables_dir, "film_details"), folder, shards=shards)
    return files.read_json_array(spark, folder, DETAILS_SCHEMA)


# Column groups of the vertical product split.
PRODUCT_GROUPS = {
    "descriptive": ("product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty"),
    "physical": ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"),
}
SPLIT_PRODUCTS_VERTICAL_SQL = "SELECT * FROM catalog_products"


def split_products_vertical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split products into narrow tables, write each, read back and rejoin on the id."""
    products = read_table(spark, tables_dir, "catalog_products")
    folder = work_dir(spark, "vertical-split")
    for name, part in split_vertical(products, "product_id", PRODUCT_GROUPS).items():
        part.write.parquet(f"{folder}/{name}")
    parts = {name: spark.read.parquet(f"{folder}/{name}") for name in PRODUCT_GROUPS}
    return rejoin_vertical(parts, "product_id", products.columns)


# ---------------------------------------------------------------- catalog

def _scratch_database(spark: SparkSession, label: str) -> tuple[str, str]:
    return f"{label}_{uuid.uuid4().hex[:8]}", work_dir(spark, label)


PARTITIONED_ORDERS_WRITE_SQL = """
SELECT order_status, CAST(year(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS INT) AS year, COUNT(*) AS rows
FROM shop_orders GROUP BY ALL
"""


def partitioned_orders_write(spark: SparkSession, tables_dir: str, table: str = "orders_by_status_year") -> DataFrame:
    """Save orders partitioned by status and purchase year; rows per partition read back."""
    database, location = _scratch_database(spark, "orders")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    orders = read_table(spark, tables_dir, "shop_orders")
    with_year = orders.withColumn("year", F.year(parse_timestamp_ntz("order_purchase_timestamp")).cast("int"))
    qualified = f"`{database}`.`{table}`"
    catalog.save_partitioned(with_year, qualified, ["order_status", "year"])
    return catalog.read_partitioned(spark, qualified).groupBy("order_status", "year").agg(F.count(F.lit(1)).alias("rows"))


def _marketplace(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in MARKETPLACE_TABLES}


PUBLISH_DATABASE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows FROM {name}" for name in sorted(MARKETPLACE_TABLES)
)


def publish_database(spark: SparkSession, tables_dir: str, database: str = "ecommerce") -> DataFrame:
    """Save the marketplace tables in ``database`` and list them with their row counts."""
    location = None if database in catalog.list_databases(spark) else work_dir(spark, database)
    return catalog.publish_database(spark, database, _marketplace(spark, tables_dir), location)


DESCRIBE_TABLES_SQL = """
SELECT table_name, CAST(ordinal_position AS INT) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
                      WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('shop_orders', 'order_lines', 'order_payments', 'shoppers', 'catalog_products')
"""


def describe_tables(spark: SparkSession, tables_dir: str, database: str = "ecommerce") -> DataFrame:
    """Columns and types of the published marketplace tables.

    Their creation statements are left in the session view ``<database>_creation_statements``
    (``table_name``, ``statement``).
    """
    publish_database(spark, tables_dir, database)
    names = sorted(MARKETPLACE_TABLES)
    statements = catalog.creation_statements(spark, database, names)
    spark.createDataFrame(list(statements.items()), "table_name string, statement string").createOrReplaceTempView(
        f"{database}_creation_statements"
    )
    return catalog.describe_tables(spark, database, names)


VIEWS_OVER_ORDERS_SQL = """
SELECT order_id, customer_id, order_purchase_timestamp FROM shop_orders WHERE order_status = 'delivered'
"""


def views_over_orders(spark: SparkSession, tables_dir: str, name: str = "shop_orders_view") -> DataFrame:
    """Delivered orders served through a SQL view defined over session and global views."""
    orders = read_table(spark, tables_dir, "shop_orders")
    catalog.register_views(orders, name)
    query = f"SELECT order_id, customer_id, order_purchase_timestamp FROM `{name}` WHERE order_status = 'delivered'"
    return catalog.sql_view(spark, f"{name}_delivered", query)


def views_agree(spark: SparkSession, name: str = "shop_orders_view") -> dict[str, DataFrame]:
    """The delivered orders through each kind of view, including from a second session."""
    columns = ["order_id", "customer_id", "order_purchase_timestamp"]
    delivered = F.col("order_status") == "delivered"
    other = spark.newSession()
    return {
        "session": spark.table(name).filter(delivered).select(columns),
        "global": catalog.global_view(spark, name).filter(delivered).select(columns),
        "global_other_session": catalog.global_view(other, name).filter(delivered).select(columns),
        "sql": spark.table(f"{name}_delivered"),
    }


# ---------------------------------------------------------------- documents

REVIEW_COLUMNS = (
    "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
    "review_creation_date", "review_answer_timestamp",
)
REVIEWS_DOCUMENT_ROUND_TRIP_SQL = f"SELECT {', '.join(REVIEW_COLUMNS)} FROM product_reviews"


def reviews_document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write reviews (without their old id) to a fresh collection and read it back without ids."""
    reviews = read_table(spark, tables_dir, "product_reviews").select(*REVIEW_COLUMNS)
    collection = work_dir(spark, "reviews-collection")
    documents.write_documents(reviews, collection)
    schema = documents.with_store_id(reviews.schema)
    return documents.read_documents(spark, collection, schema).select(*REVIEW_COLUMNS)


# ---------------------------------------------------------------- relational store

def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per distinct order: purchase date and summed line price (null without lines)."""
    totals = lines.groupBy("order_id").agg(F.sum("price").alias("total"))
    dated = distinct_orders(orders, "order_purchase_timestamp").select(
        "order_id", F.to_date(parse_timestamp_ntz("order_purchase_timestamp")).alias("purchase_date")
    )
    return dated.join(totals, "order_id", "left")


ORDERS_JDBC_EXPORT_SQL = """
WITH o AS (SELECT DISTINCT order_id, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date FROM shop_orders),
t AS (SELECT order_id, SUM(price) AS total FROM order_lines GROUP BY order_id)
SELECT o.order_id, o.purchase_date, t.total FROM o LEFT JOIN t ON o.order_id = t.order_id
"""


def orders_jdbc_export(
    spark: SparkSession, tables_dir: str, url: str | None = None, properties: Mapping[str, str] | None = None,
    table: str = "order_totals", slices: int = 4,
) -> DataFrame:
    """Create a relational table of order totals (fails if it exists) and read it back in date ranges."""
    if url is None:
        url, properties = embedded_database()
    totals = order_totals(read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "order_lines"))
    jdbc.create_table(totals, url, table, properties)
    return jdbc.read_table_split(spark, url, table, "purchase_date", slices=slices, properties=properties)


ORDERS_JDBC_READ_SPLIT_SQL = "SELECT * FROM funnel_visits"


def orders_jdbc_read_split(
    spark: SparkSession, tables_dir: str, lower: int | None = None, upper: int | None = None, slices: int = 4,
    url: str | None = None, properties: Mapping[str, str] | None = None, table: str = "funnel_visits",
) -> DataFrame:
    """Store the visits in a relational table, then read it back in parallel ``visit_id`` ranges.

    The ranges span the stored ids unless bounds are given.
    """
    if url is None:
        url, properties = embedded_database()
    props = {**dict(properties or {}), "preferTimestampNTZ": "true"}
    jdbc.create_table(read_table(spark, tables_dir, "funnel_visits"), url, table, props)
    return jdbc.read_table_split(spark, url, table, "visit_id", lower, upper, slices, props)


# ---------------------------------------------------------------- warehouse load

# Raw source tables of the warehouse and the role each plays.
WAREHOUSE_SOURCES = {
    "reviews": "product_reviews",
    "orders": "shop_orders",
    "customers": "shoppers",
    "items": "order_lines",
    "payments": "order_payments",
    "products": "catalog_products",
}


def stage_warehouse_sources(spark: SparkSession, tables_dir: str, root: str) -> dict[str, str]:
    """Land the reviews as a document collection and the other five sources as CSV files."""
    paths = {}
    for role, name in WAREHOUSE_SOURCES.items():
        paths[role] = f"{root}/{name}"
        table = read_table(spark, tables_dir, name)
        if role == "reviews":
            table.write.json(paths[role])
        else:
            files.write_csv(table, paths[role])
    return paths


def read_warehouse_sources(spark: SparkSession, paths: Mapping[str, str], schemas: Mapping[str, object]) -> dict[str, DataFrame]:
    """Read the collection without its ``_id`` and the CSV sources with fixed schemas."""
    sources = {}
    for role, path in paths.items():
        if role == "reviews":
            sources[role] = documents.read_documents(spark, path, schemas[role])
        else:
            sources[role] = files.read_csv_schema(spark, path, schemas[role], header=True)
    return sources


def load_warehouse(
    spark: SparkSession, sources: Mapping[str, DataFrame], url: str, properties: Mapping[str, str] | None = None,
    schema: str = "ecommerce",
) -> DataFrame:
    """Build the five tables and append each, all or nothing, to ``schema`` in the store.

    One status row per table: rows appended (0 when its append failed), whether it
    committed, and otherwise the ``reason``. The other tables still load.
    """
    jdbc.ensure_schema(spark, url, schema, properties)
    results = []
    for name, table in build_warehouse(sources).items():
        written, loaded, error = jdbc.append_atomic(spark, table, url, f"{schema}.{name}", properties)
        if error:
            LOG.error("%s was not loaded: %s", name, error)
        results.append((name, written, loaded, error))
    return spark.createDataFrame(results, "table_name string, rows_written bigint, loaded boolean, reason string")


def read_warehouse(
    spark: SparkSession, url: str, properties: Mapping[str, str] | None = None, schema: str = "ecommerce", slices: int = 4
) -> dict[str, DataFrame]:
    """The five stored tables, each read over ``slices`` connections."""
    props = {**dict(properties or {}), "preferTimestampNTZ": "true"}
    return {name: jdbc.read_table_by_text(spark, url, f"{schema}.{name}", key, slices, props) for name, key in READ_KEYS.items()}


def _warehouse_inputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    root = work_dir(spark, "warehouse-sources")
    paths = stage_warehouse_sources(spark, tables_dir, root)
    schemas = {role: read_table(spark, tables_dir, name).schema for role, name in WAREHOUSE_SOURCES.items()}
    return read_warehouse_sources(spark, paths, schemas)


def _built_counts_sql() -> str:
    counts = {
        "dim_produto_review": "SELECT COUNT(*) FROM product_reviews",
        "fato_vendas": "SELECT COUNT(*) FROM shop_orders",
        "dim_cliente": "SELECT COUNT(*) FROM shoppers",
        "dim_item": "SELECT COUNT(*) FROM order_lines l LEFT JOIN order_payments p ON l.order_id = p.order_id",
        "dim_produto": "SELECT COUNT(*) FROM catalog_products",
    }
    return " UNION ALL ".join(f"SELECT '{name}' AS table_name, ({counts[name]}) AS n" for name in WAREHOUSE_TABLES)


WAREHOUSE_LOAD_SQL = f"SELECT table_name, n AS rows_written, true AS loaded FROM ({_built_counts_sql()})"


def warehouse_load(
    spark: SparkSession, tables_dir: str, url: str | None = None, properties: Mapping[str, str] | None = None,
    schema: str = "ecommerce",
) -> DataFrame:
    """Read the six staged sources, build the warehouse and append it to the store."""
    if url is None:
        url, properties = embedded_database()
    return load_warehouse(spark, _warehouse_inputs(spark, tables_dir), url, properties, schema).drop("reason")


WAREHOUSE_SALES_SQL = """
WITH lines AS (SELECT DISTINCT order_id, order_item_id, product_id, price, freight_value FROM order_lines),
orders AS (
    SELECT DISTINCT order_id, CAST(date_trunc('month', strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS DATE) AS mes FROM shop_orders
),
sales AS (SELECT * FROM lines JOIN orders USING (order_id) LEFT JOIN catalog_products USING (product_id)),
reviews AS (SELECT DISTINCT * EXCLUDE (_id) FROM product_reviews),
scores AS (
    SELECT mes, product_category_name, AVG(CAST(review_score AS INT)) AS nota_media
    FROM (SELECT DISTINCT mes, product_category_name, order_id FROM sales) JOIN reviews USING (order_id) GROUP BY ALL
)
SELECT s.mes, s.product_category_name AS categoria, COUNT(DISTINCT order_id) AS pedidos, COUNT(*) AS itens,
       SUM(price) AS valor, SUM(freight_value) AS frete, ANY_VALUE(nota_media) AS nota_media
FROM sales s LEFT JOIN scores c ON s.mes = c.mes AND s.product_category_name IS NOT DISTINCT FROM c.product_category_name
GROUP BY ALL
"""


def warehouse_sales_end_to_end(
    spark: SparkSession, tables_dir: str, url: str | None = None, properties: Mapping[str, str] | None = None,
    schema: str = "ecommerce",
) -> DataFrame:
    """Load the warehouse from its raw sources, then report sales per month and category from the stored tables alone."""
    if url is None:
        url, properties = embedded_database()
    loads = load_warehouse(spark, _warehouse_inputs(spark, tables_dir), url, properties, schema)
    failed = loads.where("NOT loaded").collect()
    if failed:
        raise RuntimeError("not loaded: " + "; ".join(f"{row.table_name}: {row.reason}" for row in failed))
    return sales_by_month_and_category(read_warehouse(spark, url, properties, schema))


def _distinct_counts_sql() -> str:
    distinct = {
        "dim_produto_review": "SELECT DISTINCT * EXCLUDE (_id) FROM product_reviews",
        "fato_vendas": "SELECT DISTINCT * FROM shop_orders",
        "dim_cliente": "SELECT DISTINCT * FROM shoppers",
        "dim_item": "SELECT DISTINCT l.*, p.* EXCLUDE (order_id) FROM order_lines l LEFT JOIN order_payments p ON l.order_id = p.order_id",
        "dim_produto": "SELECT DISTINCT * FROM catalog_products",
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM ({distinct[name]})) AS d" for name in WAREHOUSE_TABLES
    )


WAREHOUSE_RERUN_APPEND_SQL = f"""
SELECT c.table_name, 2 * c.n AS rows_in_table, d.d AS distinct_rows
FROM ({_built_counts_sql()}) c JOIN ({_distinct_counts_sql()}) d USING (table_name)
"""


def warehouse_rerun_append(
    spark: SparkSession, tables_dir: str, url: str | None = None, properties: Mapping[str, str] | None = None,
    schema: str = "ecommerce",
) -> DataFrame:
    """Load twice into an empty store; rows and distinct rows each table then holds."""
    if url is None:
        url, properties = embedded_database()
    sources = _warehouse_inputs(spark, tables_dir)
    for _ in range(2):
        load_warehouse(spark, sources, url, properties, schema).collect()
    parts = []
    for name, stored in read_warehouse(spark, url, properties, schema).items():
        # Grouping on every column counts copies per distinct row (nulls compare equal) in one pass.
        copies = stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            copies.agg(
                F.sum("copies").cast("bigint").alias("rows_in_table"), F.count(F.lit(1)).alias("distinct_rows")
            ).select(F.lit(name).alias("table_name"), "rows_in_table", "distinct_rows")
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
