"""Line tables: one row per physical line of an export file.

A line table has the columns ``file``, ``line_no`` (1-based), ``line`` and
``landed_at``.  It is the landed form of the export files and carries everything the
file readers would see, so every batch query can run straight from it: no text has to
be re-read, and a file's first line is simply ``line_no = 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_TABLE_COLUMNS = ("file", "line_no", "line", "landed_at")


def strip_final_cr(line: Column) -> Column:
    """Drop one trailing carriage return (CRLF files).

    A suffix test and a substring, not a regular expression: this runs on every
    line of every scan, and the plain string functions are several times cheaper.
    """
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def all_lines(lines: DataFrame) -> DataFrame:
    """Every line of every file, the final ``\\r`` dropped."""
    return lines.withColumn("line", strip_final_cr(F.col("line")))


def data_lines(lines: DataFrame) -> DataFrame:
    """All lines but each file's line 1, blank ones included, final ``\\r`` dropped.

    The filter on ``line_no`` reaches the Parquet scan as a pushed filter.
    """
    return lines.where(F.col("line_no") != 1).withColumn("line", strip_final_cr(F.col("line")))
