"""Summaries of the loan records: per file, per status, per repeated id.

All are hash aggregations with a partial (map-side) step, so a hot key (one status
or one loan id holding a large share of the rows) is pre-summed inside each task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.operators.parse import OK, validate_records
from lineworks.schema import LOAN_LAYOUT, RecordLayout


def parse_errors_by_file(lines: DataFrame, layout: RecordLayout = LOAN_LAYOUT) -> DataFrame:
    """Per file of a line table: ``data_lines``, ``kept`` and ``rejected``.

    Takes every line, line 1 included, so a file holding only its header still gets a
    row (0, 0, 0).  Line 1 is parsed with the rest but never counted.
    """
    validated = validate_records(lines, layout, keep=["file", "line_no"])
    is_data = F.col("line_no") != 1
    return validated.groupBy("file").agg(
        F.count_if(is_data).cast("long").alias("data_lines"),
        F.count_if(is_data & F.col(OK)).cast("long").alias("kept"),
        F.count_if(is_data & ~F.col(OK)).cast("long").alias("rejected"),
    )


def totals_by_status(loans: DataFrame) -> DataFrame:
    """Per exact status: number of rows and the sums of both amounts (IEEE sums)."""
    return loans.groupBy("status").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("funded_amount").alias("funded_total"),
        F.sum("loan_amount").alias("loan_total"),
    )


def repeated_ids(loans: DataFrame) -> DataFrame:
    """Ids on two or more rows: ``lines`` and the number of distinct value ``variants``.

    Two grouping steps instead of a distinct-count: first per (id, values), then per
    id.  Spark's grouping treats NaN as equal to NaN and -0.0 as 0.0.
    """
    per_variant = loans.groupBy("loan_id", "funded_amount", "loan_amount", "status").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_id = per_variant.groupBy("loan_id").agg(
        F.sum("n").cast("long").alias("lines"), F.count(F.lit(1)).alias("variants")
    )
    return per_id.where(F.col("lines") >= 2)



def _finite(x):
    return ~F.isnan(x) & (F.abs(x) != float("inf"))


def funding_gaps_by_status(loans: DataFrame) -> DataFrame:
    """Per exact status: loans, how many were funded below the asked amount, and by how much.

    ``underfunded`` counts rows whose funded amount is below the loan amount, and
    ``shortfall`` sums the differences over those rows; both only look at rows where
    both amounts are finite.  Rows with a NaN or infinite amount are counted apart in
    ``non_finite`` rather than being ordered against numbers.
    """
    funded, asked = F.col("funded_amount"), F.col("loan_amount")
    finite = _finite(funded) & _finite(asked)
    short = finite & (funded < asked)
    return loans.groupBy("status").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(short).cast("long").alias("underfunded"),
        F.coalesce(F.sum(F.when(short, asked - funded)), F.lit(0.0)).alias("shortfall"),
        F.count_if(~finite).cast("long").alias("non_finite"),
    )


_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def totals_by_landing_day(loans: DataFrame) -> DataFrame:
    """Per UTC day of arrival and exact status: loan rows and the sums of both amounts.

    Takes loans with their ``landed_at``; a partial aggregate, so a busy day is
    pre-summed inside each task.
    """
    return loans.groupBy(utc_day(F.col("landed_at")).alias("landing_day"), "status").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("funded_amount").alias("funded_total"),
        F.sum("loan_amount").alias("loan_total"),
    )


def status_history(loans: DataFrame) -> DataFrame:
    """Per loan id on two or more rows, one row per status it held, in arrival terms.

    Takes loans with their ``file``, ``line_no`` and ``landed_at``.  Each row gives the
    ``lines`` of that (id, status) and the first and last arrival, ordered by
    (``landed_at``, ``file``, ``line_no``); sorting an id's rows by first arrival
    reads as its history.  The rows are first reduced to one per (id, status) with
    partial aggregates (``count`` and ``min``/``max`` of an arrival struct), so an id
    holding a large share of the lines is pre-reduced inside each task.  The per-id
    line total is then a window over those reduced rows: it sees one row per distinct
    status of an id, never the id's lines, and keeps the plan to one scan (a join
    with a separate per-id count would read and parse the input twice).
    """
    arrival = F.struct("landed_at", "file", "line_no")
    spans = loans.groupBy("loan_id", "status").agg(
        F.count(F.lit(1)).alias("lines"), F.min(arrival).alias("first"), F.max(arrival).alias("last")
    )
    with_total = spans.withColumn("id_lines", F.sum("lines").over(Window.partitionBy("loan_id")))
    return with_total.where(F.col("id_lines") >= 2).select(
        "loan_id",
        "status",
        "lines",
        F.col("first.landed_at").alias("first_landed_at"),
        F.col("first.file").alias("first_file"),
        F.col("first.line_no").alias("first_line_no"),
        F.col("last.landed_at").alias("last_landed_at"),
        F.col("last.file").alias("last_file"),
        F.col("last.line_no").alias("last_line_no"),
    )


def feed_gaps(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed (name and line table): the unbroken runs of UTC days on which it brought no data.

    Every feed should bring a data line, which is any but a file's first, on each day from
    the first to the last arrival in all of them.  Lines are reduced to days inside each
    task, and a gap is what lies between two days with data, so no calendar is built.
    """
    day = utc_day(F.col("landed_at")).alias("day")
    lines = [df.select(F.lit(name).alias("feed"), day, (F.col("line_no") != 1).alias("data")) for name, df in feeds.items()]
    days = reduce(DataFrame.unionByName, lines).where("day is not null").groupBy("feed", "day").agg(F.max("data").alias("data"))
    whole = days.agg(F.min("day").alias("from"), F.max("day").alias("to")).where("`from` is not null")
    names = F.array(*[F.lit(name) for name in feeds])
    ends = F.explode(F.array(F.date_sub("from", 1), F.date_add("to", 1)))
    edges = whole.select("*", F.explode(names).alias("feed")).select("feed", ends.alias("day"))
    following = F.lead("day").over(Window.partitionBy("feed").orderBy("day"))
    between = days.where("data").select("feed", "day").unionByName(edges).withColumn("next", following)
    gaps = between.where(F.datediff("next", "day") > 1)
    return gaps.select(
        "feed",
        F.date_add("day", 1).alias("first_day"),
        F.date_sub("next", 1).alias("last_day"),
        (F.datediff("next", "day") - 1).cast("long").alias("days"),
    )
