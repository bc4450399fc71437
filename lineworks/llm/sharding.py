"""Shuffle rows into shards by a permutation of their row numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.llm.words import mixed

ROUNDS = 4


def permuted(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The place of each row number in a seeded shuffle of 0 .. n-1.

    A Feistel network permutes the smallest range of 4**k numbers that holds n; a number
    that lands at n or above is sent through it again until it is below (cycle walking).
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) + (np.uint64(seed) << np.uint64(8)))

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for key in keys:
            left, right = right, left ^ (mixed(right ^ key) & low)
        return (left << half) | right

    out = once(np.asarray(numbers, np.uint64))
    while len(far := np.flatnonzero(out >= np.uint64(n))):
        out[far] = once(out[far])
    return out.astype(np.int64)


def with_row_numbers(rows: DataFrame, order: list[str], buckets: int = 4096) -> tuple[DataFrame, int]:
    """``rows`` with ``row_number`` from 0, without gaps, and their count.

    Rows are numbered bucket by bucket, a bucket being a hash of the ``order`` columns, so
    no task sorts more than a bucket.  Rows equal in all of them are interchangeable.
    """
    bucketed = rows.withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        bucketed.groupBy("__bucket")
        .agg(F.count("*").alias("__n"))
        .withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
        .collect()  # one row for each bucket
    )
    total = sum(r["__n"] for r in starts)
    known = rows.sparkSession.createDataFrame([(r["__bucket"], r["__before"]) for r in starts], "__bucket long, __before long")
    place = F.row_number().over(Window.partitionBy("__bucket").orderBy(*order))
    numbered = bucketed.join(F.broadcast(known), "__bucket").withColumn("row_number", F.col("__before") + place - 1)
    return numbered.drop("__bucket", "__before"), total


def assign_shards(rows: DataFrame, order: list[str], *, shards: int = 24, seed: int = 5) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` and ``slot`` in a reproducible shuffle.

    The permuted row number p gives shard p mod ``shards`` and slot p div ``shards``: shard
    sizes differ by one at most, slots have no gaps, and any row's place can be computed
    from its number alone.  ``order`` names the columns that tell rows apart (pass small
    ones: they are sorted, the texts need not be).  Nulls are values like any other, equal
    rows get places of their own, and an empty table gives an empty result.
    """
    numbered, total = with_row_numbers(rows, order)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), total, seed))

    return (
        numbered.withColumn("__place", place("row_number"))
        .withColumn("shard", (F.col("__place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("__place") / shards).cast("long"))
        .drop("__place")
    )
