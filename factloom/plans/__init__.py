"""Predefined jobs that run on a warehouse directory containing one `<table>.parquet` per table.

Each job takes `(spark, warehouse)` and returns a DataFrame. Jobs that write tables also take an `output`
directory, which defaults to a new directory under `spark.checkpoint.dir` whose path is logged. The companion
`_sql` modules contain equivalent DuckDB queries, which the tests compare against the job results.
"""
