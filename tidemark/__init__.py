"""tidemark: market-data analytics on Apache Spark.

The library turns raw vendor price deliveries, a trade feed with its
corrections, corporate actions and stored model forecasts into clean tables,
trading statistics, technical indicators, statistical tests, trained direction
models and the aggregates behind a model-performance dashboard.

Layout:

* ``sources``   -- reading the market tables, vendor files and databases.
* ``functions`` -- column expressions (UTC dates, symbols, ratios, p-values).
* ``operators`` -- reusable DataFrame transforms (latest row per key, bars,
  indicators, statistics, evaluation, sketches, reshaping).
* ``plans``     -- the named jobs, each a function of ``(spark, root)`` where
  ``root`` is a folder holding one Parquet file per table.
* ``streaming`` -- Structured Streaming jobs over the trade feed.
"""

__version__ = "0.1.0"
