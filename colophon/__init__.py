"""colophon: publisher analytics on Spark.

Revenue and audience per article and day, daily traffic, engagement and weekly
trends, data-quality checks, exports, HTML reports and incremental landing, all
written as DataFrame functions over Spark's own operators.

Sub-packages:

* ``functions``  -- Column -> Column helpers (URLs, calendars, parameters, rounding).
* ``operators``  -- DataFrame -> DataFrame building blocks (filters, enrichment,
  baselines, top-k, merges, checks).
* ``sources``    -- declared-schema readers for the input tables and SQL sources.
* ``sinks``      -- CSV, gzip CSV, partitioned and text writers.
* ``plans``      -- end-to-end jobs: each takes a SparkSession and a table folder.
* ``streaming``  -- Structured Streaming versions of the landing and daily jobs.
* ``models``     -- Spark ML jobs (bot classifier, traffic expectation model).
"""

__version__ = "0.1.0"
