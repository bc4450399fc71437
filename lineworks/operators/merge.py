"""Bring a loan table up to the latest exported values of each id, and find where it is not."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAN_VALUE_COLUMNS = ("funded_amount", "loan_amount", "status")


def latest_per_id(new_rows: DataFrame, columns: Sequence[str] = LOAN_VALUE_COLUMNS) -> DataFrame:
    """``columns`` of one row per exact ``loan_id``: the one with the latest (landed_at, file, line_no).

    A ``max`` over a struct that leads with the ordering fields is an ordinary
    aggregate with a partial step, so an id exported many times is reduced inside
    each task instead of gathering all its rows in one place (as a window would).
    """
    order_then_values = F.struct(
        "landed_at", "file", "line_no", *columns
    )
    latest = new_rows.groupBy("loan_id").agg(F.max(order_then_values).alias("__latest"))
    return latest.select("loan_id", *[F.col(f"__latest.{c}").alias(c) for c in columns])


def replace_ids(latest: DataFrame, table_rows: DataFrame) -> DataFrame:
    """All rows of ``latest``, plus every table row whose ``loan_id`` is not among them.

    Old rows of a new id are replaced whatever their values; other old rows stay, repeats
    included.  Further columns of the table are null in new rows.  ``latest`` is used twice,
    so store it first if it takes work.
    """
    kept_old = table_rows.join(latest.select("loan_id"), on="loan_id", how="left_anti")
    return latest.select("loan_id", *LOAN_VALUE_COLUMNS).unionByName(kept_old, allowMissingColumns=True)


def reconcile(new_rows: DataFrame, table_rows: DataFrame) -> DataFrame:
    """Per ``loan_id`` whose table rows are not all as last exported: what is wrong, and the exported values.

    ``finding`` is ``missing`` (not in the table), ``unknown`` (not exported), ``outdated``
    (no table row has the exported values) or ``mixed`` (some have).  NaN equals NaN.  Both
    sides are reduced before the join, to one row for an exported id and one for each
    distinct table row.
    """
    values = F.struct(*[F.col(c) for c in LOAN_VALUE_COLUMNS])
    exported = latest_per_id(new_rows).select("loan_id", values.alias("exported"))
    held = table_rows.groupBy("loan_id", *LOAN_VALUE_COLUMNS).agg(F.count("*").alias("n"))
    agrees = reduce(and_, [F.col(c).eqNullSafe(F.col(f"exported.{c}")) for c in LOAN_VALUE_COLUMNS])
    n = F.coalesce("n", F.lit(0))
    per_id = held.join(exported, "loan_id", "full_outer").groupBy("loan_id").agg(
        F.sum(n).alias("table_rows"),
        F.sum(F.when(F.col("exported").isNotNull() & agrees, n).otherwise(0)).alias("agreeing_rows"),
        F.first("exported").alias("exported"),
    )
    finding = (
        F.when(F.col("exported").isNull(), "unknown")
        .when(F.col("table_rows") == 0, "missing")
        .when(F.col("agreeing_rows") == 0, "outdated")
        .when(F.col("agreeing_rows") < F.col("table_rows"), "mixed")
    )
    found = per_id.withColumn("finding", finding).where("finding is not null")
    return found.select("loan_id", "finding", "table_rows", "agreeing_rows", "exported.*")
