"""ledgerloom: retail, customer and media analytics and ELT jobs on PySpark.

The package is a set of functions from DataFrames to DataFrames (and from
Columns to Columns), meant to be chained with ``DataFrame.transform``:

* ``sources``    -- table, file, web, database and workbook readers and writers
* ``functions``  -- column expressions (text, dates, lookups) built from Spark built-ins
* ``operators``  -- cleaning, profiling, validation, loading, nested data, model enrichment
* ``plans``      -- the business queries and end-to-end pipelines, one module per dataset
* ``streaming``  -- Structured Streaming forms of the ingest and merge loads
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
