"""Export files that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Files that repeat the content of an earlier one: file, landed_at, original and number of lines.

    ``lines`` has all lines of one feed, the first of each file included, without a final
    carriage return.  A file's content is known by its number of lines and two sums of line
    hashes with the place in them, so no file is put together in one task; what the sums call
    equal differs with a chance of about one in 2**100.  Files of one line are left out.
    """

    def digest(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), "line_no", "line").cast("decimal(38,0)")).alias(f"digest_{seed}")

    files = lines.groupBy("file").agg(F.min("landed_at").alias("landed_at"), F.count("*").alias("lines"), F.max("line_no").alias("last"), digest(1), digest(2))
    content = ["lines", "digest_1", "digest_2"]
    original = files.groupBy(content).agg(F.min(F.struct("landed_at", "file")).alias("first"), F.count("*").alias("copies"))
    repeated = files.where("last > 1").join(original.where("copies > 1"), content)
    return repeated.where(F.col("file") != F.col("first.file")).select("file", "landed_at", F.col("first.file").alias("original"), "lines")


def without_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``lines`` without those of the listed ``file``s, for loads that skip repeated deliveries."""
    return lines.join(files.select("file"), "file", "left_anti").select(lines.columns)
