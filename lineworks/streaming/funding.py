"""Money newly raised for loans per day and country, followed as exports land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lineworks.operators.parse import clean_loans_with_source
from lineworks.operators.summaries import utc_day
from lineworks.schema import PLACE_FIELDS
from lineworks.sinks.tables import qualified
from lineworks.sources.tables import data_lines
from lineworks.streaming.loads import ensure_stream_table, load_id_of, put_batch, start_stream

LINE_TABLE_SCHEMA = "file string, line_no bigint, line string, landed_at timestamp"
CHANGES_SCHEMA = {"day": "DATE", "country_code": "STRING", "change": "DOUBLE", "times": "BIGINT", "loans": "BIGINT"}
SUMS_SCHEMA = {"day": "DATE", "country_code": "STRING", "raised": "DOUBLE", "withdrawn": "DOUBLE", "loans": "BIGINT", "changes": "BIGINT", "batch": "BIGINT"}


def amounts_by_loan(lines: DataFrame) -> DataFrame:
    """Per ``loan_id``: every finite funded amount exported so far, with its place in time and when it was read."""
    loans = clean_loans_with_source(data_lines(lines), more={"country_code": PLACE_FIELDS["country_code"]})
    finite = loans.where(~F.isnan("funded_amount") & (F.abs("funded_amount") < float("inf"))).withColumn("read_at", F.current_timestamp())
    country = F.coalesce("country_code", F.lit("")).alias("country_code")
    export = F.struct("landed_at", "file", "line_no", "funded_amount", country, "read_at")
    return finite.groupBy("loan_id").agg(F.collect_list(export).alias("exports"))


def _changes(exports: str) -> Column:
    """Day, country and size of every change of the amount between exports, which are in order."""

    def change(export: Column, i: Column) -> Column:
        before = F.coalesce(F.get(F.col(exports), i - 1)["funded_amount"], F.lit(0.0))
        return F.struct(utc_day(export["landed_at"]).alias("day"), export["country_code"].alias("country_code"), (export["funded_amount"] - before).alias("change"))

    return F.filter(F.transform(exports, change), lambda c: c["change"] != 0)


def net_changes(loans: DataFrame) -> DataFrame:
    """What the latest batch changes about the published changes, from whole loans that it touched.

    A row says that a change of this size now occurs ``times`` more often (or less) on a day in
    a country, or that so many more ``loans`` have a positive one.  The changes of a loan as it was
    before the batch are taken back and those with the batch put in their place, so an export
    that is read late corrects the change of the one after it.
    """
    in_order = loans.select(F.array_sort("exports").alias("now"), F.array_max(F.transform("exports", lambda e: e["read_at"])).alias("last_read"))
    both = in_order.withColumn("before", F.filter("now", lambda e: e["read_at"] < F.col("last_read")))
    changes = both.select(_changes("now").alias("now"), _changes("before").alias("before"))

    def rows(side: str, sign: int) -> list[Column]:
        entry = lambda c, change, times, loans: F.struct(
            c["day"].alias("day"), c["country_code"].alias("country_code"), change.alias("change"),
            F.lit(times).cast("long").alias("times"), F.lit(loans).cast("long").alias("loans"),
        )
        positive = F.transform(F.filter(side, lambda c: c["change"] > 0), lambda c: F.struct(c["day"].alias("day"), c["country_code"].alias("country_code")))
        return [
            F.transform(side, lambda c: entry(c, c["change"], sign, 0)),
            F.transform(F.array_distinct(positive), lambda c: entry(c, F.lit(None).cast("double"), 0, sign)),
        ]

    every = changes.select(F.inline(F.concat(*rows("now", 1), *rows("before", -1))))
    net = every.groupBy("day", "country_code", "change").agg(F.sum("times").alias("times"), F.sum("loans").alias("loans"))
    return net.where("times != 0 or loans != 0")


def day_sums(changes: DataFrame) -> DataFrame:
    """Raised and withdrawn sums, loans and number of changes per day and country.

    Changes that were taken back cancel by their number, before any amounts are added, so
    corrections leave no rounding errors behind.
    """
    times = changes.groupBy("day", "country_code", "change").agg(F.sum("times").alias("times"), F.sum("loans").alias("loans"))
    amount = F.when(F.col("times") > 0, F.col("change") * F.col("times"))
    return times.groupBy("day", "country_code").agg(
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("raised"),
        F.coalesce(F.sum(F.when(amount < 0, -amount)), F.lit(0.0)).alias("withdrawn"),
        F.sum("loans").alias("loans"),
        F.sum("times").alias("changes"),
    )


def stream_money_raised(
    spark: SparkSession,
    landing: str,
    dataset: str,
    view_name: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start following line tables that land as Parquet files in ``landing``; ``dataset.view_name`` shows the sums.

    A loan's change is its funded amount less that of its export before; the first counts from 0.
    Exports may be read in any order: their place is by ``landed_at``, ``file`` and ``line_no``.
    The query's state holds the exported amounts of every loan for good (on a large feed, set
    ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB store).  After each batch
    only the days and countries that it changed are summed again, and the view shows the latest
    sums of each.  A view belongs to one checkpoint.
    """
    changes = ensure_stream_table(spark, dataset, f"{view_name}_changes", CHANGES_SCHEMA, None)
    sums = ensure_stream_table(spark, dataset, f"{view_name}_sums", SUMS_SCHEMA, None)
    latest = f"SELECT day, country_code, max_by(struct(raised, withdrawn, loans, changes), batch) AS s FROM {sums} GROUP BY day, country_code"
    shown = f"SELECT day, country_code, s.raised, s.withdrawn, s.loans FROM ({latest}) WHERE s.changes > 0"
    spark.sql(f"CREATE VIEW IF NOT EXISTS {qualified(dataset, view_name)} AS {shown}")
    stream_name = f"funding-{load_id_of(spark, checkpoint)}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        put_batch(spark, net_changes(batch), changes, stream_name, batch_id)
        held = spark.read.table(changes)
        of_batch = held.where(F.col("_metadata.file_path").contains(f"/batch-{batch_id:012d}/")).select("day", "country_code").distinct()
        touched = day_sums(held.join(of_batch, ["day", "country_code"], "left_semi"))
        put_batch(spark, touched.withColumn("batch", F.lit(batch_id).cast("long")), sums, stream_name, batch_id)

    reader = spark.readStream.schema(LINE_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return start_stream(amounts_by_loan(reader.parquet(landing)), checkpoint, write_batch, available_now, processing_time, "update")
