"""martkit: dimensional modelling, loading and data-quality jobs on Spark DataFrames.

The package turns raw activity logs, catalogs, trip records and admission records into
checked star schemas, lookup tables and reports. Every transform is a function from
DataFrames to DataFrames; only readers, writers and jobs touch storage.

Subpackages:

* ``martkit.sources``   - readers for Parquet, JSON, CSV and raw log lines
* ``martkit.functions`` - column expressions (epoch times, calendar parts, keys, text)
* ``martkit.operators`` - relational helpers, load modes and data-quality checks
* ``martkit.plans``     - the subject-area models and reports (listening, arrivals, bikes)
* ``martkit.streaming`` - incremental loads driven by file streams
"""

__version__ = "0.1.0"
