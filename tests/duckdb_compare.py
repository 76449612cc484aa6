"""Order-insensitive comparison of query results with DuckDB reference SQL.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable; it has no default.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "shoppers", "catalog_products", "shop_orders", "order_lines", "order_payments", "product_reviews",
    "film_credits", "film_details", "api_responses", "name_counts", "crm_customers", "funnel_visits",
]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _normal(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, int(value))
    if isinstance(value, (int, decimal.Decimal)):
        return (2, float(f"{float(value):.10g}"))
    if isinstance(value, float):
        return (2, float(f"{value:.10g}")) if not math.isnan(value) else (3, "nan")
    if isinstance(value, (list, tuple)):
        return (4, tuple(_normal(v) for v in value))
    if isinstance(value, (dt.datetime, dt.date)):
        return (5, value.isoformat())
    return (6, str(value))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=1e-6, abs_tol=1e-6)
    if a[0] == 4:
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Order-insensitive comparison of two row lists; floats agree to about 1e-6."""
    left = Counter(tuple(_normal(v) for v in row) for row in actual)
    right = Counter(tuple(_normal(v) for v in row) for row in expected)
    assert sum(left.values()) == sum(right.values()), f"{sum(left.values())} rows, expected {sum(right.values())}"
    # Exact matches first; only the few rows whose floats differ in the last digits are matched loosely.
    unmatched = list((right - left).elements())
    for row in (left - right).elements():
        for i, candidate in enumerate(unmatched):
            if all(_close(a, b) for a, b in zip(row, candidate)):
                unmatched.pop(i)
                break
        else:
            raise AssertionError(f"row {row} not expected; first unmatched expected: {unmatched[:1]}")


def assert_matches_sql(df, sql: str, folder: str) -> None:
    columns, expected = duckdb_rows(sql, folder)
    assert df.columns == columns, f"columns {df.columns} != {columns}"
    actual = [tuple(row) for row in df.collect()]
    assert_same_rows(actual, expected)
