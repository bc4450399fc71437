"""Loans joined with what the lender-list files say about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.functions.lists import member_count, trimmed, trimmed_key


def lender_totals_by_key(lender_lines: DataFrame) -> DataFrame:
    """Sum of piece counts per trimmed key (``__key``, ``total_lenders``)."""
    line = F.col("line")
    return (
        lender_lines.select(trimmed_key(line).alias("__key"), member_count(line).alias("n"))
        .groupBy("__key")
        .agg(F.sum("n").cast("long").alias("total_lenders"))
    )


def loans_with_lender_totals(loans: DataFrame, lender_lines: DataFrame) -> DataFrame:
    """Every loan row with the total lender count of its (trimmed) id; 0 if none.

    The lender side is aggregated to one row per id before the join, so however many
    lines a popular loan has, it meets the loans as a single row.  The join is a left
    outer equi-join; Spark broadcasts the aggregated side only when its runtime size
    is under the broadcast threshold, and adaptive execution splits skewed loan
    partitions.
    """
    totals = lender_totals_by_key(lender_lines)
    keyed = loans.withColumn("__key", trimmed(F.col("loan_id")))
    joined = keyed.join(totals, on="__key", how="left")
    return joined.select(
        "loan_id",
        "funded_amount",
        "loan_amount",
        "status",
        F.coalesce(F.col("total_lenders"), F.lit(0).cast("long")).alias("total_lenders"),
    )


def loans_without_lender_list(loans: DataFrame, lender_lines: DataFrame) -> DataFrame:
    """Loan rows whose (trimmed) id is the key of no lender-list line.

    The lender side is reduced to its distinct keys (a partial aggregate, one row per
    key and task) before a left anti join, so a key on many lines is shipped once per
    task; adaptive execution broadcasts the key set only when its runtime size is
    under the broadcast threshold and splits skewed loan partitions otherwise.
    """
    keys = lender_lines.select(trimmed_key(F.col("line")).alias("__key")).distinct()
    keyed = loans.withColumn("__key", trimmed(F.col("loan_id")))
    return keyed.join(keys, on="__key", how="left_anti").drop("__key")
