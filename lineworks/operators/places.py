"""Country and sector of loans: added to loan rows, and summed up per pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineworks.functions.lists import trimmed
from lineworks.schema import PLACE_FIELDS


def with_places(loans: DataFrame, places: DataFrame) -> DataFrame:
    """Every loan row with the country and sector of its exact id in ``places``, null if it has none.

    ``places`` has one row per id, so no loan row is repeated.  Places that the rows had
    before are replaced.
    """
    return loans.drop(*PLACE_FIELDS).join(places.select("loan_id", *PLACE_FIELDS), "loan_id", "left")


def place_summary(latest: DataFrame, members: DataFrame) -> DataFrame:
    """Per country and sector: loans, their finite amounts and their distinct lenders.

    ``latest`` has one row per loan id and is used twice, so store it first if it takes
    work.  ``members`` has a row per loan (trimmed id) and lender, which may be repeated.  They
    stream past hashed loans, one row per id, so a loan with very many of them takes no more
    memory.  Lenders are made distinct in two grouping steps, so a country that holds most loans
    is spread over its lenders.
    """
    located = latest.withColumns({name: F.coalesce(name, F.lit("")) for name in PLACE_FIELDS})

    def total(amount: str) -> Column:
        finite = ~F.isnan(amount) & (F.abs(amount) != float("inf"))
        return F.coalesce(F.sum(F.when(finite, F.col(amount))), F.lit(0.0))

    loans = located.groupBy(*PLACE_FIELDS).agg(
        F.count("*").alias("loans"), total("funded_amount").alias("funded_total"), total("loan_amount").alias("loan_total")
    )
    keys = located.select(trimmed(F.col("loan_id")).alias("loan_id"), *PLACE_FIELDS).distinct()
    lenders = members.join(keys.hint("shuffle_hash"), "loan_id").select(*PLACE_FIELDS, "lender").distinct()
    counted = lenders.groupBy(*PLACE_FIELDS).agg(F.count("*").alias("lenders"))
    return loans.join(counted, list(PLACE_FIELDS), "left").withColumn("lenders", F.coalesce("lenders", F.lit(0).cast("long")))
