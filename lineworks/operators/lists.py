"""Lender-list operators: split key-and-list lines, count, list and total members.

Every operator takes a DataFrame with a ``line`` column holding data lines.  Per-line
work is a narrow projection; the totals group by key with partial (map-side)
aggregation, so a key that holds a large share of all lines is summed inside each
task first and only one partial row per task and key is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.functions.lists import (
    clean_member_count,
    clean_members,
    list_key,
    list_members,
    member_count,
    trimmed_key,
)


def split_key_list(lines: DataFrame) -> DataFrame:
    """``loan_id`` (first piece, as is) and ``lenders`` (all later pieces, untrimmed)."""
    line = F.col("line")
    return lines.select(list_key(line).alias("loan_id"), list_members(line).alias("lenders"))


def lender_counts(lines: DataFrame) -> DataFrame:
    """One row per line: the key and the number of pieces after it (= commas)."""
    line = F.col("line")
    return lines.select(list_key(line).alias("loan_id"), member_count(line).alias("total_lenders"))


def lender_counts_clean(lines: DataFrame) -> DataFrame:
    """One row per line: the key and the number of non-empty cleaned names after it."""
    line = F.col("line")
    return lines.select(list_key(line).alias("loan_id"), clean_member_count(line).alias("total_lenders"))


def lender_list_members(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One ``(loan_id, lender)`` row per cleaned, non-empty name, with the ``keep`` columns; the key is trimmed."""
    line = F.col("line")
    return lines.select(
        trimmed_key(line).alias("loan_id"), F.explode(clean_members(line)).alias("lender"), *keep
    )


def loan_lender_totals(lines: DataFrame) -> DataFrame:
    """Per trimmed key: the number of lines and the sum of their piece counts."""
    line = F.col("line")
    per_line = lines.select(trimmed_key(line).alias("loan_id"), member_count(line).alias("n"))
    return per_line.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("n").cast("long").alias("total_lenders")
    )


def lender_loan_reach(lines: DataFrame) -> DataFrame:
    """Per cleaned lender name: list ``entries`` and distinct (trimmed) ``loans``.

    Two grouping steps instead of a distinct count: first per (lender, loan), which
    spreads a popular lender over its loans, then per lender.  Both steps aggregate
    partially inside each task before their shuffle.
    """
    members = lender_list_members(lines)
    per_loan = members.groupBy("lender", "loan_id").agg(F.count(F.lit(1)).alias("n"))
    return per_loan.groupBy("lender").agg(
        F.sum("n").cast("long").alias("entries"), F.count(F.lit(1)).cast("long").alias("loans")
    )


def lender_counts_by_file(lines: DataFrame) -> DataFrame:
    """Per file of a lender line table: ``data_lines``, distinct ``loan_ids`` and ``lender_pieces``.

    Takes every line with its ``file`` and ``line_no``; line 1 of each file is the
    header and is not counted, but a file holding only its header still gets a row of
    zeros.  The distinct count is two grouping steps, per (file, key) and then per
    file, so a file that holds a large share of all lines is spread over its keys and
    both steps aggregate partially inside each task.
    """
    line = F.col("line")
    is_data = F.col("line_no") != 1
    per_key = lines.groupBy(
        "file", F.when(is_data, trimmed_key(line)).alias("__key")
    ).agg(
        F.count_if(is_data).alias("n"),
        F.sum(F.when(is_data, member_count(line)).otherwise(F.lit(0).cast("long"))).alias("pieces"),
    )
    return per_key.groupBy("file").agg(
        F.sum("n").cast("long").alias("data_lines"),
        F.count("__key").cast("long").alias("loan_ids"),
        F.sum("pieces").cast("long").alias("lender_pieces"),
    )


def top_lenders(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` names on the most list entries; ties go to the smaller name.

    Names are counted with partial aggregation (a popular name costs one partial row
    per task), then the top ``n`` are taken with a bounded per-task heap
    (``TakeOrderedAndProject``): only ``n`` rows per task reach the final merge.
    """
    counts = (
        lines.select(F.explode(clean_members(F.col("line"))).alias("lender"))
        .groupBy("lender")
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    top = counts.orderBy(F.col("entries").desc(), F.col("lender").asc()).limit(n)
    # The window runs over at most n rows, after the limit.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("entries").desc(), F.col("lender").asc()))
    )
    return ranked.select(F.col("rank").cast("long").alias("rank"), "lender", "entries")
