"""lakeshape: batch data-lake and warehouse jobs written as Spark DataFrame plans.

Subpackages:

* ``functions`` - column expressions (lenient and strict casts, text cleanup,
  tax-id checks, the few Python UDFs).
* ``operators`` - DataFrame to DataFrame building blocks (gap-free numbering,
  array dimensions and bridges, top-k, quarantine splits).
* ``sources`` - readers, writers, lake zones, catalog, JDBC and document I/O.
* ``plans`` - the jobs and reports, each a function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the landing and counting jobs.
"""

__version__ = "0.1.0"
