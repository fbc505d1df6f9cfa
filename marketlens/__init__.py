"""marketlens: market price panels and conflict-event exposure on Apache Spark.

The package loads and revises survey price feeds into a star schema, derives
standardized price trends, measures each market's exposure to nearby events,
compares survey and modelled prices, scans lead/lag correlations against a
producer-price indicator and fits one forecast model per series, all as
DataFrame, Spark SQL and Structured Streaming jobs.

Layout:

* ``functions`` - Column expressions (finite checks, great-circle distance,
  month keys, Student-t p-values, text cleaning).
* ``sources``   - typed readers for the raw feeds, file sources and CSV sinks.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - end-to-end jobs of ``(spark, data_dir)`` that read the raw
  tables and return one result DataFrame each.
* ``streaming`` - the Structured Streaming event-rollup job.
"""

__version__ = "0.1.0"
