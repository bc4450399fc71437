"""Loans whose amount is far from what is usual in their sector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a quantile sketch: ranks are right to about 0.1%, and exact for small sectors.
SKETCH_SIZE = 4096


def usual_amounts(loans: DataFrame) -> DataFrame:
    """Per sector: its loans and the quartiles of their amounts, ``low``, ``median`` and ``high``.

    Each task sums its amounts up in a sketch of bounded size, and only the sketches are
    merged, so a sector that holds most loans is never sorted.  Amounts that are not finite
    don't count.
    """
    finite = loans.where(F.abs("loan_amount") < float("inf"))
    sketches = finite.groupBy("sector_name").agg(F.kll_sketch_agg_double("loan_amount", F.lit(SKETCH_SIZE)).alias("amounts"))
    quartile = {name: F.kll_sketch_get_quantile_double("amounts", F.lit(rank)) for name, rank in (("low", 0.25), ("median", 0.5), ("high", 0.75))}
    return sketches.select("sector_name", F.kll_sketch_get_n_double("amounts").alias("loans"), *[q.alias(name) for name, q in quartile.items()])


def amount_outliers(loans: DataFrame, most_spreads: float = 3.0, least_loans: int = 20) -> DataFrame:
    """Loans more than ``most_spreads`` quartile distances outside the quartiles of their sector.

    ``loans`` has one row per loan: ``loan_id``, ``sector_name`` and ``loan_amount``.  An amount
    that isn't finite is always unusual.  Sectors with fewer than ``least_loans`` loans, or
    whose quartiles are equal, have no usual range, and a null sector is a sector.
    """
    usual = usual_amounts(loans).where((F.col("loans") >= least_loans) & (F.col("high") > F.col("low")))
    usual = usual.withColumnRenamed("sector_name", "of_sector").drop("loans")
    known = loans.join(usual, F.col("sector_name").eqNullSafe(F.col("of_sector")), "left")
    distance = F.greatest(F.col("low") - F.col("loan_amount"), F.col("loan_amount") - F.col("high")) / (F.col("high") - F.col("low"))
    finite = F.abs("loan_amount") < float("inf")
    far = known.withColumn("spreads", F.when(finite, distance)).where(~finite | (F.col("spreads") > most_spreads))
    return far.select("loan_id", "sector_name", "loan_amount", "median", "spreads")
