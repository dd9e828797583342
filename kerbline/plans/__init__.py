"""Spark jobs, organised into one package per domain.

Each module provides up to three layers:

* transformations that take DataFrames and return a DataFrame;
* entry points that take paths, named ``run_*`` for batch jobs and ``stream_*`` for streaming jobs;
* reports that take ``(spark, tables)``, run a job over a directory of stored tables and return its
  result.

The ``.sql`` files next to the modules are reference implementations in plain DuckDB SQL. The tests
compare their results with Spark's.
"""
