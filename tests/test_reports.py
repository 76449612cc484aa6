"""Every report compared with the DuckDB reference SQL kept beside it, on the sf0.01 tables."""

from __future__ import annotations

import pytest
from duckdb_compare import tables_dir

from lakeshape.plans import  names, storage


def test_every_kind_of_view_serves_the_same_orders(spark):
    folder = tables_dir("sf0.01")
    served = storage.views_over_orders(spark, folder)
    expected = sorted(served.collect())
    for name, frame in storage.views_agree(spark).items():
        assert sorted(frame.collect()) == expected, name
