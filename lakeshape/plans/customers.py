"""Customer reports over the CRM table and the store-visit funnel.

Income is expressed in minimum wages (1200 per wage). Ages are whole days
since birth integer-divided by 365 as of a given date (not calendar age).
Every report is a projection, filter or aggregation that Spark pushes down to
the Parquet scan; the richest-customer report uses a scalar subquery, and the
visit count aggregates the visits before joining them to the customers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions import tax_ids
from lakeshape.functions.dates import age_years
from lakeshape.functions.text import starts_with_ignore_case
from lakeshape.operators.numbering import sequence_ids
from lakeshape.session import read_table

# Monthly minimum wage used to express income in wages.
MINIMUM_WAGE = 1200.0
DEFAULT_AS_OF = dt.date(2024, 1, 1)


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crm_customers")


def income_in_wages(customers: DataFrame) -> DataFrame:
    """Income in minimum wages and whether it is above four."""
    wages = F.col("income") / F.lit(MINIMUM_WAGE)
    return customers.select(
        "customer_id", "email", "income",
        wages.alias("salarios_minimos"),
        (wages > 4).alias("acima_de_4"),
    )


INCOME_IN_MIN_WAGES_SQL = """
SELECT customer_id, email, income, income / 1200.0 AS salarios_minimos, income / 1200.0 > 4 AS acima_de_4
FROM crm_customers
"""


def income_in_min_wages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's income in minimum wages."""
    return income_in_wages(_customers(spark, tables_dir))


CUSTOMERS_BETWEEN_4_AND_5_WAGES_SQL = """
SELECT * FROM (
  SELECT customer_id, email, income, income / 1200.0 AS salarios_minimos, income / 1200.0 > 4 AS acima_de_4
  FROM crm_customers)
WHERE salarios_minimos BETWEEN 4 AND 5
"""


def customers_between_4_and_5_wages(spark: SparkSession, tables_dir: str, low: float = 4, high: float = 5) -> DataFrame:
    """Customers earning from ``low`` to ``high`` minimum wages, both ends included."""
    return income_in_wages(_customers(spark, tables_dir)).filter(F.col("salarios_minimos").between(low, high))


def _contact(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "email", "city", "state")


CUSTOMERS_IN_STATES_SQL = """
SELECT customer_id, email, city, state FROM crm_customers WHERE state IN ('MT', 'MG')
"""


def customers_in_states(spark: SparkSession, tables_dir: str, states: Sequence[str] = ("MT", "MG")) -> DataFrame:
    """Contact details of customers living in one of ``states`` (exact match)."""
    return _contact(_customers(spark, tables_dir).filter(F.col("state").isin(list(states))))


CUSTOMERS_OUTSIDE_STATE_SQL = """
SELECT customer_id, email, city, state FROM crm_customers WHERE state NOT IN ('SP')
"""


def customers_outside_state(spark: SparkSession, tables_dir: str, states: Sequence[str] = ("SP",)) -> DataFrame:
    """Contact details of customers whose known state is none of ``states``."""
    customers = _customers(spark, tables_dir)
    return _contact(customers.filter(F.col("state").isNotNull() & ~F.col("state").isin(list(states))))


CITIES_STARTING_WITH_SQL = """
SELECT DISTINCT city FROM crm_customers WHERE starts_with(lower(city), 'z')
"""


def cities_starting_with(spark: SparkSession, tables_dir: str, prefix: str = "z") -> DataFrame:
    """Distinct cities whose name starts with ``prefix``, case ignored."""
    customers = _customers(spark, tables_dir)
    return customers.filter(starts_with_ignore_case("city", prefix)).select("city").distinct()


CUSTOMERS_UNDER_30_SQL = """
SELECT COUNT(*) AS n FROM crm_customers
WHERE birth_date IS NOT NULL AND floor(datediff('day', birth_date, DATE '2024-01-01') / 365) < 30
"""


def customers_under_30(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, age: int = 30) -> DataFrame:
    """How many customers are younger than ``age`` on ``as_of``."""
    customers = _customers(spark, tables_dir)
    young = customers.filter(F.col("birth_date").isNotNull() & (age_years("birth_date", as_of) < age))
    return young.agg(F.count(F.lit(1)).alias("n"))


AGE_EXTREMES_SQL = """
SELECT CAST(max(age) AS INT) AS oldest, CAST(min(age) AS INT) AS youngest FROM (
  SELECT floor(datediff('day', birth_date, DATE '2024-01-01') / 365) AS age FROM crm_customers
  WHERE birth_date IS NOT NULL)
"""


def age_extremes(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Ages of the oldest and youngest customers on ``as_of``."""
    age = age_years("birth_date", as_of)
    return _customers(spark, tables_dir).agg(F.max(age).alias("oldest"), F.min(age).alias("youngest"))


RICHEST_CUSTOMERS_SQL = """
SELECT * FROM crm_customers WHERE income = (SELECT max(income) FROM crm_customers)
"""


def richest_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer whose income equals the highest income (ties kept)."""
    customers = _customers(spark, tables_dir)
    top_income = customers.select(F.max("income")).scalar()
    return customers.filter(F.col("income") == top_income)


def visit_counts(customers: DataFrame, visits: DataFrame) -> DataFrame:
    """Customers with their number of visits; no visit gives null, not 0.

    Visits are counted per customer first (partial aggregation absorbs the
    few accounts holding many visits) and only the counts are joined.
    """
    counts = visits.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_visitas")
    )
    return customers.select("customer_id", "email").join(counts, "customer_id", "left")


VISITS_PER_CUSTOMER_SQL = """
WITH v AS (SELECT customer_id, COUNT(*) AS n_visitas FROM funnel_visits GROUP BY customer_id)
SELECT c.customer_id, c.email, v.n_visitas FROM crm_customers c LEFT JOIN v ON c.customer_id = v.customer_id
"""


def visits_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer with the number of store visits recorded for them."""
    return visit_counts(_customers(spark, tables_dir), read_table(spark, tables_dir, "funnel_visits"))


def tax_id_counts(customers: DataFrame, by: str = "state", id_col: str = "cpf") -> DataFrame:
    """Valid, invalid, malformed and missing tax ids per group."""
    status = tax_ids.tax_id_status(id_col)
    tagged = customers.select(by, status.alias("status"))
    counts = [
        F.count_if(F.col("status") == F.lit(kind)).alias(kind)
        for kind in (tax_ids.VALID, tax_ids.INVALID, tax_ids.MALFORMED, tax_ids.MISSING)
    ]
    return tagged.groupBy(by).agg(*counts)


TAX_ID_AUDIT_SQL = """
WITH t AS (
  SELECT state, cpf,
    CASE WHEN cpf IS NULL THEN 'missing'
         WHEN NOT regexp_full_match(cpf, '[0-9]{11}') THEN 'malformed'
         ELSE 'digits' END AS kind
  FROM crm_customers),
d AS (
  SELECT state, kind,
    [CAST(substr(cpf, i, 1) AS INT) FOR i IN range(1, 12)] AS dg
  FROM t),
c AS (
  SELECT state, kind, dg,
    ((10*dg[1] + 9*dg[2] + 8*dg[3] + 7*dg[4] + 6*dg[5] + 5*dg[6] + 4*dg[7] + 3*dg[8] + 2*dg[9]) * 10) % 11 AS c1,
    ((11*dg[1] + 10*dg[2] + 9*dg[3] + 8*dg[4] + 7*dg[5] + 6*dg[6] + 5*dg[7] + 4*dg[8] + 3*dg[9] + 2*dg[10]) * 10) % 11 AS c2
  FROM d WHERE kind = 'digits'),
s AS (
  SELECT state, CASE WHEN (CASE WHEN c1 = 10 THEN 0 ELSE c1 END) = dg[10]
                      AND (CASE WHEN c2 = 10 THEN 0 ELSE c2 END) = dg[11] THEN 'valid' ELSE 'invalid' END AS kind
  FROM c
  UNION ALL SELECT state, kind FROM t WHERE kind <> 'digits')
SELECT state,
  COUNT(*) FILTER (WHERE kind = 'valid') AS valid,
  COUNT(*) FILTER (WHERE kind = 'invalid') AS invalid,
  COUNT(*) FILTER (WHERE kind = 'malformed') AS malformed,
  COUNT(*) FILTER (WHERE kind = 'missing') AS missing
FROM s GROUP BY state
"""


def tax_id_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the customers' CPF tax ids per state."""
    return tax_id_counts(_customers(spark, tables_dir))


SURROGATE_CUSTOMER_IDS_SQL = """
SELECT customer_id,
       row_number() OVER (ORDER BY last_name ASC NULLS FIRST, first_name ASC NULLS FIRST, customer_id) AS seq
FROM crm_customers
"""


def customer_sequence(customers: DataFrame) -> DataFrame:
    """Gap-free ids 1..n by last name, first name and key (nulls first)."""
    order = [F.col("last_name").asc_nulls_first(), F.col("first_name").asc_nulls_first(), F.col("customer_id").asc()]
    return sequence_ids(customers.select("customer_id", "last_name", "first_name"), order, "seq").select(
        "customer_id", "seq"
    )


def surrogate_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable gap-free customer numbering, whatever the input partitioning."""
    return customer_sequence(_customers(spark, tables_dir))
