"""Open loans to suggest to each lender, from what lenders with similar loans fund."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hide_one_open_loan(members: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Per lender drawn for the test: ``hidden_loan_id``, one of their open loans.

    ``members`` has distinct pairs of ``lender`` and ``loan_id`` with the flag ``open``.  Lenders with two
    or more loans, an open one among them, are drawn by a hash of their name.
    """
    draw = F.xxhash64("lender", F.lit("tested"))
    any_open = F.min_by(F.when(F.col("open"), F.col("loan_id")), F.when(F.col("open"), F.xxhash64("lender", "loan_id")))
    lenders = members.groupBy("lender").agg(F.count("*").alias("n"), any_open.alias("hidden_loan_id"))
    eligible = lenders.where("n >= 2 and hidden_loan_id is not null").withColumn("draw", draw).checkpoint()
    last_drawn = eligible.agg(F.percentile_approx("draw", test_share)).first()[0]
    return eligible.where(F.col("draw") <= F.lit(last_drawn)).select("lender", "hidden_loan_id")


def by_popularity(members: DataFrame, open_loans: DataFrame) -> DataFrame:
    """Every open loan with its number of lenders and its ``place``, from 1, most lenders first.

    Places are counted within the parts of a distributed sort and moved on by the sizes of the parts before.
    """
    counts = members.where("open").groupBy("loan_id").agg(F.count("*").alias("lenders"))
    known = open_loans.join(counts, "loan_id", "left").na.fill(0, ["lenders"])
    in_order = known.orderBy(F.desc("lenders"), "loan_id").withColumn("at", F.monotonically_increasing_id())
    in_order = in_order.withColumn("part", F.shiftright("at", 33)).withColumn("within", F.col("at").bitwiseAND((1 << 33) - 1)).checkpoint()
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")  # a row for each part
    parts = in_order.groupBy("part").agg(F.count("*").alias("n")).select("part", before.alias("before"))
    return in_order.join(parts, "part").select("loan_id", "lenders", (F.col("before") + F.col("within") + 1).alias("place"))


def similar_lenders(members: DataFrame, groupings: int) -> DataFrame:
    """The group of each lender in each of several groupings.

    Two lenders are in the same group as often as the share of their loans that both are on: a
    group is the loan with the smallest hash (a min-hash), so no pairs of lenders are compared.
    """
    groups = [F.min(F.xxhash64("loan_id", F.lit(g))) for g in range(groupings)]
    return members.groupBy("lender").agg(F.array(*groups).alias("groups")).select("lender", F.posexplode("groups").alias("grouping", "group"))


def loan_suggestions(members: DataFrame, open_loans: DataFrame, n: int = 10, groupings: int = 8, doubt: float = 20.0) -> DataFrame:
    """Per lender and ``rank`` from 1 to ``n``: an open loan that the lender isn't on, and the loan hidden as a test.

    ``members`` has distinct pairs of ``loan_id`` and ``lender``, ``open_loans`` distinct ids.  A loan's
    score is the share of all lenders who are on it, plus the mean share of those who are grouped
    with the lender.  The first of them counts for nothing and ``doubt`` lenders without the loan are
    added to each group, so that chance meetings don't outweigh what is popular.  The most popular loans fill what groups leave free,
    so a lender gets fewer than ``n`` only if fewer are left.  Only the ``2 n`` best loans of a group are looked at.
    """
    flagged = members.join(open_loans.withColumn("open", F.lit(True)), "loan_id", "left").na.fill(False, ["open"]).checkpoint()
    hidden = hide_one_open_loan(flagged).checkpoint()
    known = flagged.join(hidden, (flagged.loan_id == hidden.hidden_loan_id) & (flagged.lender == hidden.lender), "left_anti").checkpoint()
    popular = by_popularity(known, open_loans).checkpoint()

    grouped = similar_lenders(known, groupings).checkpoint()
    group = ["grouping", "group"]
    sizes = grouped.groupBy(group).agg(F.count("*").alias("size")).where("size > 1")
    funded = known.where("open").join(grouped, "lender").groupBy(*group, "loan_id").agg((F.count("*") - 1).alias("n")).where("n > 0")
    best_first = Window.partitionBy(group).orderBy(F.desc("n"), "loan_id")
    best = funded.withColumn("nth", F.row_number().over(best_first)).where(F.col("nth") <= 2 * n).join(sizes, group)
    of_group = grouped.join(best, group).select("lender", "loan_id", (F.col("n") / (F.col("size") + doubt) / groupings).alias("share"))

    # Among a lender's number of open loans and n more of the most popular ones, n are new to them.
    places = known.groupBy("lender").agg(F.count_if("open").alias("held")).select("lender", F.explode(F.sequence(F.lit(1), F.col("held") + n)).alias("place"))
    of_all = places.join(popular, "place").select("lender", "loan_id", F.lit(0.0).alias("share"))

    candidates = of_group.unionByName(of_all).groupBy("lender", "loan_id").agg(F.sum("share").alias("share"))
    new = candidates.join(known.where("open"), ["lender", "loan_id"], "left_anti").join(popular, "loan_id")
    lenders = F.lit(max(1, known.select("lender").distinct().count()))
    rank = F.row_number().over(Window.partitionBy("lender").orderBy(F.desc(F.col("share") + F.col("lenders") / lenders), "place"))
    ranked = new.withColumn("rank", rank.cast("long")).where(F.col("rank") <= n)
    return ranked.join(hidden, "lender", "left").select("lender", "rank", "loan_id", "hidden_loan_id")
