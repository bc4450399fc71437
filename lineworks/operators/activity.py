"""What lenders do together and over time, and hours in which postings are unusual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.operators.overlaps import pairs_to_compare
from lineworks.operators.summaries import utc_day

#: Registers of a day's sketch, as a power of two: 16 kB each, and errors of about 0.8%.
SKETCH_BITS = 14

#: Loans with more lenders than this bring two of them together only if both have few rarer ones.
POPULAR = 1000


def lender_day_sketches(members: DataFrame) -> DataFrame:
    """Per UTC day on which lists landed: a sketch of the lenders named in them.

    ``members`` has ``lender`` and ``landed_at``.  A sketch keeps its size however many lenders
    it covers, and sketches of the same or of other days can be united.
    """
    day = utc_day(F.col("landed_at")).alias("day")
    return members.groupBy(day).agg(F.hll_sketch_agg("lender", F.lit(SKETCH_BITS)).alias("lenders"))


def lenders_in_spans(sketches: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per day from the first to the last: about how many lenders were active in the days up to it.

    There is a column ``lenders_<n>d`` for each span of n days.  Only the stored sketches are
    read; several of one day count as one.
    """
    daily = sketches.groupBy("day").agg(F.hll_union_agg("lenders").alias("lenders"))
    reached = daily.select("day", "lenders", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("later"))
    counts = [
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("later") < n, F.col("lenders")))), F.lit(0)).cast("double").alias(f"lenders_{n}d")
        for n in spans
    ]
    first_and_last = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = first_and_last.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    found = reached.groupBy(F.date_add("day", F.col("later")).alias("day")).agg(*counts)
    return days.join(found, "day", "left").na.fill(0.0)


def lender_retention(members: DataFrame) -> DataFrame:
    """Per month in which lenders began, and per later month: how many of them joined a further loan.

    ``members`` has ``loan_id``, ``lender`` and ``landed_at``.  A lender joins a loan once, when
    a list first names them there.
    """
    joined = members.groupBy("lender", "loan_id").agg(F.min("landed_at").alias("at"))
    months = joined.select("lender", F.trunc(utc_day(F.col("at")), "month").alias("month")).distinct()
    began = months.groupBy("lender").agg(F.min("month").alias("cohort_month"))
    later = F.months_between("month", "cohort_month").cast("long").alias("months_later")
    counts = months.join(began, "lender").groupBy("cohort_month", later).agg(F.count("*").alias("lenders"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("lenders"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size)


def lenders_funding_together(members: DataFrame, least_shared: int = 3, least_similarity: float = 0.2) -> DataFrame:
    """Pairs of lenders with many loans in common: shared_loans, either_loans and their ratio, similarity.

    ``members`` has pairs of ``loan_id`` and ``lender``, which may be repeated.  Two lenders with
    enough loans in common share one of their rarer loans: of n loans a lender can leave out the
    most popular ones, one fewer than a partner must share.  So popular loans bring lenders
    together only if they are among the rarer ones of both.  What the pairs found so have in
    common is then counted over all their loans.
    """
    popular = members.groupBy("loan_id").agg(F.count("*").alias("popularity")).where(F.col("popularity") > POPULAR)
    usual, ranked = F.when(F.col("popularity").isNull(), F.col("loan_id")), F.when(F.col("popularity").isNotNull(), F.struct("popularity", "loan_id"))
    loans = members.where("lender is not null").join(F.broadcast(popular), "loan_id", "left").groupBy("lender").agg(F.collect_set(usual).alias("usual"), F.sort_array(F.collect_set(ranked)).alias("popular"))
    loans = loans.withColumn("size", (F.size("usual") + F.size("popular")).cast("long")).where(F.col("size") >= least_shared)
    needed = F.greatest(F.lit(least_shared), F.ceil(F.col("size") * least_similarity - 1e-9))
    rarer = F.greatest(F.lit(0), F.col("size") - needed + 1 - F.size("usual")).cast("int")
    listed = F.concat("usual", F.slice("popular", F.lit(1), rarer)["loan_id"])
    hashes = F.transform(listed, lambda loan: F.pmod(F.xxhash64(loan), F.lit(2**31 - 1)).cast("int"))
    sets = loans.select(F.col("lender").alias("name"), "size", hashes.alias("items")).withColumn("left", F.col("size") - F.size("items"))
    pairs = pairs_to_compare(sets, members.count(), least_shared, least_similarity)
    of_lender = loans.select("lender", F.concat("usual", F.col("popular")["loan_id"]).alias("loans"))
    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("lender"))
    of_pair = of_lender.join(sides.hint("shuffle_hash"), "lender").groupBy("a", "b").agg(F.collect_list("loans").alias("of"))
    loans_a, loans_b = F.col("of")[0], F.col("of")[1]
    shared = F.size(F.array_intersect(loans_a, loans_b)).cast("long")
    counted = of_pair.select("a", "b", shared.alias("shared_loans"), (F.size(loans_a) + F.size(loans_b)).alias("sizes"))
    either = F.col("sizes") - F.col("shared_loans")
    found = counted.select(F.col("a").alias("lender_a"), F.col("b").alias("lender_b"), "shared_loans", either.alias("either_loans"), (F.col("shared_loans") / either).alias("similarity"))
    return found.where((F.col("shared_loans") >= least_shared) & (F.col("similarity") >= least_similarity))


def middle(values: Column) -> Column:
    """The median of an array with an even number of values."""
    in_order, half = F.sort_array(values), F.floor(F.size(values) / 2).cast("int")
    return (F.get(in_order, half - 1) + F.get(in_order, half)) / 2


def posting_anomalies(postings: DataFrame, weeks: int = 8, most_spreads: float = 5.0) -> DataFrame:
    """Per hour: distinct loans posted, the usual number for that hour of the week, and an alert.

    ``postings`` has ``posted_hour`` and ``loan_id``.  The usual number is the median of the same
    hour in the ``weeks`` weeks before (an even number), and the spread the median distance from
    it, 1 at least.  An hour is ``high`` or ``low`` if it lies more than ``most_spreads`` spreads
    off.  Hours less than ``weeks`` weeks after the first have neither.  Hours without loans are
    listed only with an alert, so each hour need only tell the ones after it what it had.
    """
    hours = postings.distinct().groupBy("posted_hour").agg(F.count("*").alias("loans"))
    ends = hours.agg(F.min("posted_hour").alias("first"), F.max("posted_hour").alias("last"))
    seen = hours.select("posted_hour", "loans", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("later"))
    at = F.timestamp_seconds(F.unix_seconds("posted_hour") + F.col("later") * 7 * 86400)
    now, before = F.col("later") == 0, F.collect_list(F.when(F.col("later") > 0, F.col("loans")))
    of_hour = seen.groupBy(at.alias("posted_hour")).agg(F.coalesce(F.max(F.when(now, F.col("loans"))), F.lit(0)).alias("loans"), before.alias("before"))
    of_hour = of_hour.join(F.broadcast(ends)).where("posted_hour <= last")  # one row
    known = F.col("posted_hour") >= F.timestamp_seconds(F.unix_seconds("first") + weeks * 7 * 86400)
    # Weeks without loans told nothing: they count as 0.
    numbers = F.concat("before", F.array_repeat(F.lit(0).cast("long"), F.lit(weeks) - F.size("before")))
    usual = of_hour.withColumn("numbers", numbers).withColumn("usual", F.when(known, middle(F.col("numbers"))))
    spread = F.greatest(F.lit(1.0), middle(F.transform("numbers", lambda n: F.abs(n - F.col("usual")))))
    off = F.col("loans") - F.col("usual")
    alert = F.when(off > most_spreads * spread, "high").when(-off > most_spreads * spread, "low")
    return usual.withColumn("alert", alert).where("loans > 0 or alert is not null").select("posted_hour", "loans", "usual", "alert")
