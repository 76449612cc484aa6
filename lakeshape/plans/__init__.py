"""Jobs and reports, each a function of ``(spark, tables_dir)`` over ``<table>.parquet`` files.

* ``customers`` - CRM reports: income in minimum wages, state filters, day-count ages,
  richest customers, visits per customer, the tax-id audit, stable customer numbering.
* ``marketplace`` - retail reports: value per state and status, the five-table line report,
  orders per year, earliest orders, category counts, sorted products, seller months.
* ``warehouse`` - the five warehouse tables built from the raw marketplace sources.
* ``storage`` - file round trips, compaction, catalog tables and views, documents, JDBC
  exports and split reads, and the all-or-nothing warehouse load.
* ``film_lake`` - raw landing, the trusted and refined zones, catalog registration and the
  dashboard's wide dataset.
* ``film_metrics`` - profit, popularity, rating and appearance metrics per studio and genre.
* ``enrichment`` - title ids to film-service ids to detail records, with rejects.
* ``names`` - the name-frequency job and its reports.
* ``quality`` - quarantine splits, list cleanup, banded and approximate counts.

Most reports carry DuckDB reference SQL beside them as ``<NAME>_SQL`` constants.
"""
