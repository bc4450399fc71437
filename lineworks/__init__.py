"""lineworks: turn raw delimited text lines into typed, queryable Spark tables.

The library is a set of plain functions over Spark DataFrames:

* ``sources``   read export files (or tables that hold their lines) as data lines;
* ``functions`` column expressions: CSV field splitting, number checks, report formats;
* ``operators`` DataFrame -> DataFrame steps: parse, validate, count, group, join;
* ``sinks``     text shards and catalog tables;
* ``plans``     the ready-made batch jobs and named queries;
* ``streaming`` the same loads as Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
