"""ledgerloom: procurement data migration and reporting on Apache Spark.

The library turns a flat, error-prone purchase-order extract into four normalized
tables (suppliers, orders, order lines, invoice payments), checks the tables against
their declared constraints, and produces the purchase-order details view and the
reports built on it. Every step is a function from DataFrames to DataFrames built
on ``pyspark.sql.functions``, so Catalyst plans and distributes the work.

Layout:

* ``ledgerloom.functions``  column expressions: cleaning, parsing, formatting
* ``ledgerloom.operators``  table operators: routing, first-per-key, dense ids,
  constraint checks, joins, aggregates, ranking, sketches, graph components
* ``ledgerloom.sources``    staging scan, normalized-table readers, table store, sinks
* ``ledgerloom.plans``      extraction, migration, reports, diagnostics, and one
  ``(spark, data_dir)`` job per query
* ``ledgerloom.streaming``  Structured Streaming forms of the load and monitors
"""

__version__ = "0.1.0"
