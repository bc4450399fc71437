"""Named queries over a folder of line tables and warehouse tables.

Each function takes a session and the folder that holds ``loan_lines``,
``lender_lines``, ``loan_table`` and ``lender_count_table`` as Parquet, and returns a
lazy DataFrame.  The line tables are the landed form of the export files (one row
per physical line), so a file's first line is simply ``line_no = 1`` and that filter
reaches the Parquet scan.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.csv import csv_fields
from lineworks.functions.numbers import is_number
from lineworks.functions.text import format_lender_line, format_loan_line
from lineworks.operators import activity, deliveries, lists, parse, summaries
from lineworks.operators import merge, outliers, risk, suggestions
from lineworks.operators.joins import loans_with_lender_totals as join_lender_totals
from lineworks.operators.joins import loans_without_lender_list as join_loans_without_lists
from lineworks.operators import rows as user_rows
from lineworks.operators.rows import compose
from lineworks.schema import LOAN_LAYOUT, PLACE_FIELDS, POSTED_FIELDS, POSTED_TIME_FIELD
from lineworks.session import ensure_checkpoint_dir
from lineworks.sources.tables import all_lines, data_lines


log = logging.getLogger("lineworks.alerts")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def loan_data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_lines(table(spark, tables_dir, "loan_lines"))


def lender_data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_lines(table(spark, tables_dir, "lender_lines"))


# Loan lines ----------------------------------------------------------------------


def parse_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan data line with the list of all its fields."""
    return parse.parse_csv_lines(loan_data_lines(spark, tables_dir).select("line"))


def loan_fields_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields 0, 5, 6 and 7 of each loan data line, as strings."""
    return parse.loan_fields_by_position(loan_data_lines(spark, tables_dir).select("line")).select(
        "c0", "c5", "c6", "c7"
    )


def cast_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and both amounts of each loan data line, amounts NULL when not numbers."""
    return parse.cast_amounts(loan_data_lines(spark, tables_dir).select("line"))


def clean_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The well-formed loan records as typed rows."""
    return parse.clean_loans(loan_data_lines(spark, tables_dir))


def clean_loans_with_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The well-formed loan records with the file, line number and arrival of their line."""
    return parse.clean_loans_with_source(loan_data_lines(spark, tables_dir))


def rejected_previews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 40 characters of every rejected loan data line."""
    validated = parse.validate_records(loan_data_lines(spark, tables_dir), keep=["line"])
    return parse.rejected_previews(validated)


def count_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of rejected loan data lines."""
    return parse.count_parse_errors(parse.validate_records(loan_data_lines(spark, tables_dir), keep=[]))


def loan_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected loan data line, whole, with its file, line number and arrival."""
    return parse.loan_quarantine(loan_data_lines(spark, tables_dir))


def parse_errors_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan export file: data lines, kept and rejected."""
    return summaries.parse_errors_by_file(all_lines(table(spark, tables_dir, "loan_lines")))


def loan_totals_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact status: loan rows and the totals of both amounts."""
    return summaries.totals_by_status(clean_loans(spark, tables_dir))


def loan_funding_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status: well-formed loans, how many were funded below the asked amount, and the shortfall."""
    return summaries.funding_gaps_by_status(clean_loans(spark, tables_dir))


def loan_funding_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of arrival and status: well-formed loans and their funded and asked totals."""
    return summaries.totals_by_landing_day(clean_loans_with_source(spark, tables_dir))


def repeated_loan_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan ids on two or more well-formed lines, with how many distinct values they had."""
    return summaries.repeated_ids(clean_loans(spark, tables_dir))


def loan_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan id on two or more well-formed lines: each status held, its lines, first and last arrival."""
    return summaries.status_history(clean_loans_with_source(spark, tables_dir))


def loans_with_lender_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed loans with the total lender count of their id in the lender lists."""
    return join_lender_totals(clean_loans(spark, tables_dir), lender_data_lines(spark, tables_dir))


def loans_without_lender_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed loans whose trimmed id is on no lender-list data line."""
    return join_loans_without_lists(clean_loans(spark, tables_dir), lender_data_lines(spark, tables_dir))


# Lender lines --------------------------------------------------------------------


def split_key_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lender data line as its key and the list of pieces after it."""
    return lists.split_key_list(lender_data_lines(spark, tables_dir))


def lender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lender data line as its key and its number of pieces (commas)."""
    return lists.lender_counts(lender_data_lines(spark, tables_dir))


def lender_counts_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lender data line as its key and its number of real names."""
    return lists.lender_counts_clean(lender_data_lines(spark, tables_dir))


def lender_list_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (loan, lender) row per name on every lender data line."""
    return lists.lender_list_members(lender_data_lines(spark, tables_dir))


def loan_lender_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trimmed loan id: its lender data lines and the sum of their counts."""
    return lists.loan_lender_totals(lender_data_lines(spark, tables_dir))


def lender_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lender-list export file: data lines, distinct loan ids and lender pieces."""
    return lists.lender_counts_by_file(all_lines(table(spark, tables_dir, "lender_lines")))


def top_lenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 lenders on the most list entries."""
    return lists.top_lenders(lender_data_lines(spark, tables_dir), 20)


def lender_loan_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lender name: its list entries and the distinct loans it appears on."""
    return lists.lender_loan_reach(lender_data_lines(spark, tables_dir))


def lender_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month in which lenders began and per later month: how many of them joined a further loan."""
    return activity.lender_retention(lists.lender_list_members(lender_data_lines(spark, tables_dir), ["landed_at"]))


def lenders_funding_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of lenders who share at least 3 loans and a fifth of all that either is on."""
    return activity.lenders_funding_together(lender_list_members(spark, tables_dir))


# Both feeds and the warehouse ----------------------------------------------------


def export_feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the loan or the lender export brought no data; each gap is logged as an alert."""
    gaps = summaries.feed_gaps({"loans": table(spark, tables_dir, "loan_lines"), "lenders": table(spark, tables_dir, "lender_lines")})
    for gap in gaps.toLocalIterator():
        log.warning("no data from feed %s from %s to %s (%d days)", *gap)
    return gaps


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of either feed that repeat the content of an earlier one, and which."""
    loans, lenders = (deliveries.duplicate_deliveries(all_lines(table(spark, tables_dir, name))) for name in ("loan_lines", "lender_lines"))
    return loans.select(F.lit("loans").alias("feed"), "*").unionByName(lenders.select(F.lit("lenders").alias("feed"), "*"))


def amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans, as last exported, whose asked amount is far from what is usual in their sector."""
    exported = parse.clean_loans_with_source(loan_data_lines(spark, tables_dir), more={"sector_name": PLACE_FIELDS["sector_name"]})
    ensure_checkpoint_dir(spark)
    return outliers.amount_outliers(merge.latest_per_id(exported, ["loan_amount", "sector_name"]).checkpoint())


def expiry_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each loan, as last exported, is to expire unfunded, judged by its page alone."""
    exported = parse.clean_loans_with_source(loan_data_lines(spark, tables_dir), more=POSTED_FIELDS)
    ensure_checkpoint_dir(spark)
    return risk.expiry_risk(merge.latest_per_id(exported, ["loan_amount", "status", *POSTED_FIELDS]).checkpoint())


def loan_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten open loans for each lender that lenders with similar loans fund."""
    ensure_checkpoint_dir(spark)
    latest = merge.latest_per_id(clean_loans_with_source(spark, tables_dir), ["status"])
    open_loans = latest.where(F.col("status") == risk.OPEN).select("loan_id").checkpoint()
    return suggestions.loan_suggestions(lender_list_members(spark, tables_dir).distinct(), open_loans)


def reconcile_loan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans that the warehouse table lacks, has with other values than last exported, or has alone."""
    return merge.reconcile(clean_loans_with_source(spark, tables_dir), table(spark, tables_dir, "loan_table"))


# Warehouse tables ----------------------------------------------------------------


def format_loan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan-table row as a labelled report line."""
    rows = table(spark, tables_dir, "loan_table")
    return rows.select(
        format_loan_line(F.col("loan_id"), F.col("funded_amount"), F.col("loan_amount"), F.col("status")).alias("line")
    )


def format_lender_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lender-count-table row as a labelled report line."""
    rows = table(spark, tables_dir, "lender_count_table")
    return rows.select(format_lender_line(F.col("loan_id"), F.col("total_lenders")).alias("line"))


# Declared schema of the conformed loan rows.
CONFORMED_LOAN_SCHEMA = {"loan_id": "STRING", "loan_amount": "DOUBLE", "status": "STRING"}


# User functions ------------------------------------------------------------------

def record_problems(row: dict[str, Any]) -> Iterator[tuple[str, int, str, str | None]]:
    """Everything that is wrong with the fields of a rejected loan line, one row for each."""
    where, fields = (row["file"], row["line_no"]), row["fields"] or []
    if len(fields) < LOAN_LAYOUT.min_fields:
        yield *where, "fields missing", str(LOAN_LAYOUT.min_fields - len(fields))
    for name, is_number, value in (("funded_amount", row["funded_ok"], fields[5:6]), ("loan_amount", row["loan_ok"], fields[6:7])):
        if value and not is_number:
            yield *where, f"{name} is not a number", value[0][:40]


def flat_map_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each problem of each rejected loan line: one or several rows for a line.

    Only the rejected lines reach the Python function.
    """
    checked = parse.validate_records(loan_data_lines(spark, tables_dir), keep=["file", "line_no", "line"])
    rejected = parse.rejected_records(checked, ["file", "line_no", "line"])
    fields = csv_fields(F.col("line"))
    problems = rejected.select(
        "file",
        "line_no",
        fields.alias("fields"),
        is_number(F.get(fields, F.lit(5))).alias("funded_ok"),
        is_number(F.get(fields, F.lit(6))).alias("loan_ok"),
    )
    return user_rows.flat_map_rows(problems, record_problems, "file string, line_no long, problem string, detail string")


def python_plain_decimal(x: float | None) -> str | None:
    """Shortest round-trip digits of ``x`` without an exponent (Python's ``repr``)."""
    if x is None:
        return None
    if math.isnan(x):
        return "nan"
    if math.isinf(x):
        return "inf" if x > 0 else "-inf"
    text = repr(x)
    if "e" not in text and "E" not in text:
        return text
    mantissa, exponent = text.split("e")
    sign = "-" if mantissa.startswith("-") else ""
    int_part, _, frac_part = mantissa.lstrip("-").partition(".")
    digits = (int_part + frac_part).lstrip("0")
    point = len(int_part) + int(exponent) - (len(int_part + frac_part) - len((int_part + frac_part).lstrip("0")))
    digits = digits.rstrip("0") or "0"
    if point <= 0:
        return f"{sign}0.{'0' * -point}{digits}"
    if point >= len(digits):
        return f"{sign}{digits}{'0' * (point - len(digits))}.0"
    return f"{sign}{digits[:point]}.{digits[point:]}"


def python_loan_line(loan_id: str, funded: float, loan: float, status: str) -> str:
    """The loan report line, built in Python."""
    return (
        f"loan: {loan_id}, amount: {python_plain_decimal(funded)}, "
        f"funded: {python_plain_decimal(loan)}, status: {status}"
    )


def map_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan report lines built by a Python function run through ``map_rows``."""
    loans = clean_loans(spark, tables_dir)
    mapped = user_rows.map_rows(
        loans, python_loan_line, "string", "loan_id", "funded_amount", "loan_amount", "status", name="line"
    )
    return mapped.select("line")


def _loan_lines_data(lines: DataFrame) -> DataFrame:
    return data_lines(lines)


def _clean(lines: DataFrame) -> DataFrame:
    return parse.clean_loans(lines)
