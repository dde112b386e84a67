"""spendscope: spending, ownership and community analytics for a game store on Spark.

The package turns SQL dump text and raw crawler tables into typed tables, values each
player's library, rolls players up into community groups, measures how concentrated
value is across percentiles, and fits correlations and linear models that relate value
to activity.  Every operator is a function from DataFrames to DataFrames built on Spark
SQL and MLlib; nothing here prints, caches or creates a session on its own.

Layout:

* ``sources``    reading raw tables, SQL dump parsing, CSV and Parquet sinks
* ``functions``  reusable column expressions and statistics (exact percentiles, summaries,
                 correlations, reproducible split buckets)
* ``operators``  the analytics themselves, grouped by subject
* ``plans``      end-to-end queries over a folder of tables and the jobs that write the
                 derived tables
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
