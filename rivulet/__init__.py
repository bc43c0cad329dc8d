"""rivulet: click, text-feed, goods, gateway and ledger analytics on Spark.

The library is a set of DataFrame operators and jobs built on Spark SQL and
Structured Streaming:

* ``sources``   - table, text, JSON, JDBC, catalog, document, socket and topic readers
* ``functions`` - column expressions: tokenizers, click and goods parsers, JSON paths
* ``operators`` - DataFrame -> DataFrame building blocks: de-duplication, windows,
  bucketed prefix sums, joins, offsets and ledgers
* ``streaming`` - stream runners and idempotent per-batch sinks
* ``plans``     - the end-to-end jobs, each a function of ``(spark, data_dir)``

Operators never create sessions, collect data or use RDDs; only sinks and
jobs start Spark actions.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
