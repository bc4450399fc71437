"""Every exported version of each loan, kept so that loans can be looked up as they stood at any time.

A history holds only the start of each version (``loan_id``, ``valid_from`` and the values),
so later exports are appended and no row is ever rewritten; a version ends where the next one
of its loan starts.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.operators.merge import LOAN_VALUE_COLUMNS, latest_per_id


def last_of_each_arrival(exported: DataFrame) -> DataFrame:
    """``loan_id``, ``valid_from`` and values: of an id's rows that arrived together, the last one.

    ``exported`` has loans with ``file``, ``line_no`` and ``landed_at``.  An id on many lines is
    reduced inside each task.
    """
    last = F.max(F.struct("file", "line_no", *LOAN_VALUE_COLUMNS)).alias("last")
    rows = exported.groupBy("loan_id", F.col("landed_at").alias("valid_from")).agg(last)
    return rows.select("loan_id", "valid_from", *[F.col(f"last.{c}").alias(c) for c in LOAN_VALUE_COLUMNS])


def version_starts(exported: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """The versions that ``exported`` adds to a ``history``: rows whose values differ from those before.

    Exports that the history already covers add nothing, so a load can be repeated.  NaN
    equals NaN.
    """
    rows = last_of_each_arrival(exported).withColumn("known", F.lit(False))
    if history is not None:
        newest = F.max(F.struct("valid_from", *LOAN_VALUE_COLUMNS)).alias("newest")
        current = history.join(rows.select("loan_id").distinct(), "loan_id", "left_semi").groupBy("loan_id").agg(newest)
        later = rows.join(current, "loan_id", "left").where("newest is null or valid_from > newest.valid_from").drop("newest")
        rows = later.unionByName(current.select("loan_id", "newest.*", F.lit(True).alias("known")))
    in_order = Window.partitionBy("loan_id").orderBy("valid_from")
    same = reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in LOAN_VALUE_COLUMNS])
    starts = rows.withColumn("starts", (F.row_number().over(in_order) == 1) | ~same)
    return starts.where("starts and not known").drop("starts", "known")


def with_ends(history: DataFrame) -> DataFrame:
    """The versions with ``valid_to``, the start of the loan's next one; null for the newest."""
    following = F.lead("valid_from").over(Window.partitionBy("loan_id").orderBy("valid_from"))
    return history.select("loan_id", "valid_from", following.alias("valid_to"), *LOAN_VALUE_COLUMNS)


def loans_as_of(history: DataFrame, at: datetime) -> DataFrame:
    """All loans with the values that they had at a time; loans not exported by then are absent."""
    begun = history.where(F.col("valid_from") <= F.lit(at))
    places = begun.withColumns({"landed_at": F.col("valid_from"), "file": F.lit(""), "line_no": F.lit(0)})
    return latest_per_id(places)
