"""The four load jobs: loan exports and lender lists, to text reports or to tables.

Each job reads every file matching a pattern (plain, gzip or bzip2), drops each
file's first line, and runs one narrow stage from scan to write: no shuffle, no
second pass over the data for the counters or the log.  Rejected loan lines are
counted by an ``Observation`` computed alongside the write, and their first 40
characters are logged on the executors by the same Arrow step that drops each file's
first line; pass ``log_rejects=False`` to skip the log.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.text import format_lender_line, format_loan_line
from lineworks.functions.lists import list_key, member_count
from lineworks.operators.activity import lender_day_sketches
from lineworks.operators.history import version_starts
from lineworks.operators.lists import lender_list_members
from lineworks.operators.merge import LOAN_VALUE_COLUMNS, latest_per_id, replace_ids
from lineworks.operators.parse import (
    OK,
    PREVIEW_LENGTH,
    clean_loans_with_source,
    clean_records,
    loan_quarantine,
    log_rejected_batch,
    observe_parse_errors,
    preview,
    validate_records,
)
from lineworks.operators.places import place_summary, with_places
from lineworks.operators.repair import repaired_loans, still_rejected
from lineworks.schema import LENDER_COUNT_TABLE_SCHEMA, LOAN_LAYOUT, LOAN_TABLE_SCHEMA, PLACE_FIELDS, RecordLayout
from lineworks.sinks.tables import append_to_table, put_table_rows, qualified, replace_table_rows, table_exists
from lineworks.session import ensure_checkpoint_dir
from lineworks.sinks.text import write_text
from lineworks.sources.files import BatchStep, drop_first_line_of_files, read_text, tag_splits
from lineworks.sources.tables import data_lines, strip_final_cr

log = logging.getLogger("lineworks.jobs")


@dataclass(frozen=True)
class LoadReport:
    """What a load did: rows written and (for loans) lines rejected."""

    rows_written: int
    num_parse_errors: int = 0
    target: str = ""


def validate_loan_scan(
    tagged: DataFrame, layout: RecordLayout = LOAN_LAYOUT, log_rejects: bool = True, each_batch: BatchStep | None = None
) -> DataFrame:
    """Parse and check every line of a tagged text scan, then drop each file's first line.

    Lines are validated straight off the scan (the header lines too, which is one
    line per file); the Arrow step that drops each file's first line also logs the
    rejected lines, on the executors, as the batches pass: one narrow pass, no
    second scan for the log.

    Only rejected lines keep the start of their text (``line`` is NULL on kept rows, and
    absent without ``log_rejects``): the parsed fields are all the loads need, so the long
    line text of kept rows never crosses into the Arrow step.  ``each_batch``, if given, is
    called there too, with every Arrow batch of data lines.
    """
    checked = validate_records(tagged, layout)
    if not log_rejects:
        return drop_first_line_of_files(checked.drop("line"), each_batch)
    slim = checked.withColumn("line", F.when(~F.col(OK), preview(F.col("line"), PREVIEW_LENGTH)))
    if each_batch is None:
        return drop_first_line_of_files(slim, log_rejected_batch)

    def log_and_visit(batch: pa.RecordBatch) -> None:
        log_rejected_batch(batch)
        each_batch(batch)

    return drop_first_line_of_files(slim, log_and_visit)


def validated_loan_files(
    spark: SparkSession, input_pattern: str, layout: RecordLayout = LOAN_LAYOUT, log_rejects: bool = True
) -> DataFrame:
    """The data lines of loan export files, each parsed and checked once (see ``validate_loan_scan``)."""
    raw = read_text(spark, input_pattern)
    tagged = tag_splits(raw, [strip_final_cr(F.make_valid_utf8("value")).alias("line")])
    return validate_loan_scan(tagged, layout, log_rejects)


def loans_to_text(
    spark: SparkSession,
    input_pattern: str,
    output_dir: str,
    overwrite: bool = False,
    layout: RecordLayout = LOAN_LAYOUT,
    log_rejects: bool = True,
) -> LoadReport:
    """Loan export files to report text files, one labelled line per well-formed loan."""
    validated = validated_loan_files(spark, input_pattern, layout, log_rejects)
    observed, obs = observe_parse_errors(validated)
    clean = clean_records(observed)
    report = clean.select(
        format_loan_line(F.col("loan_id"), F.col("funded_amount"), F.col("loan_amount"), F.col("status")).alias("value")
    )
    write_text(report, output_dir, overwrite=overwrite)
    metrics = obs.get
    errors, kept = int(metrics["num_parse_errors"]), int(metrics["num_kept"])
    log.info("num_parse_errors=%d rows_written=%d output=%s", errors, kept, output_dir)
    return LoadReport(kept, errors, output_dir)


def loans_to_table(
    spark: SparkSession,
    input_pattern: str,
    dataset: str,
    table_name: str,
    location: str | None = None,
    layout: RecordLayout = LOAN_LAYOUT,
    log_rejects: bool = True,
) -> LoadReport:
    """Loan export files appended to a loan table (created if absent)."""
    validated = validated_loan_files(spark, input_pattern, layout, log_rejects)
    observed, obs = observe_parse_errors(validated)
    table = append_to_table(clean_records(observed), dataset, table_name, LOAN_TABLE_SCHEMA, location)
    metrics = obs.get
    errors, kept = int(metrics["num_parse_errors"]), int(metrics["num_kept"])
    log.info("num_parse_errors=%d rows_written=%d table=%s", errors, kept, table)
    return LoadReport(kept, errors, table)


def count_lender_scan(tagged: DataFrame, each_batch: BatchStep | None = None) -> DataFrame:
    """Per data line of a tagged text scan: ``loan_id`` and ``total_lenders``.

    The key and count are taken on the JVM before each file's first line is dropped,
    so only those two small values, not the list text, cross into the Arrow step.
    """
    line = F.col("line")
    counted = tagged.withColumns({"loan_id": list_key(line), "total_lenders": member_count(line)}).drop("line")
    return drop_first_line_of_files(counted, each_batch)


def counted_lender_files(spark: SparkSession, input_pattern: str) -> DataFrame:
    """One ``(loan_id, total_lenders)`` row per data line of the lender-list files."""
    raw = read_text(spark, input_pattern)
    return count_lender_scan(tag_splits(raw, [strip_final_cr(F.make_valid_utf8("value")).alias("line")]))


def lender_count_lines(counts: DataFrame) -> DataFrame:
    """Lender counts as report lines (``value``)."""
    return counts.select(format_lender_line(F.col("loan_id"), F.col("total_lenders")).alias("value"))


def lender_counts_to_text(spark: SparkSession, input_pattern: str, output_dir: str, overwrite: bool = False) -> LoadReport:
    """Lender-list files to report text files, one count line per data line."""
    obs = Observation(f"lender_lines_{uuid.uuid4().hex[:12]}")
    counted = counted_lender_files(spark, input_pattern).observe(obs, F.count(F.lit(1)).alias("n"))
    write_text(lender_count_lines(counted), output_dir, overwrite=overwrite)
    return LoadReport(int(obs.get["n"]), 0, output_dir)


def lender_counts_to_table(
    spark: SparkSession, input_pattern: str, dataset: str, table_name: str, location: str | None = None
) -> LoadReport:
    """Lender-list files appended to a lender-count table (created if absent)."""
    obs = Observation(f"lender_lines_{uuid.uuid4().hex[:12]}")
    counted = counted_lender_files(spark, input_pattern).observe(obs, F.count(F.lit(1)).alias("n"))
    table = append_to_table(counted, dataset, table_name, LENDER_COUNT_TABLE_SCHEMA, location)
    return LoadReport(int(obs.get["n"]), 0, table)


def merge_loans_into_table(
    spark: SparkSession, loan_lines: DataFrame, dataset: str, table_name: str, layout: RecordLayout = LOAN_LAYOUT
) -> str:
    """Upsert the well-formed loans of a line table into a loan table, in place.

    Each loan id among the new records gets its latest exported values (by arrival,
    then file, then line); rows of other ids stay as they are.  The latest values are
    worked out once and kept in the shared checkpoint folder for both of their uses.
    """
    ensure_checkpoint_dir(spark)
    table = qualified(dataset, table_name)
    new_rows = clean_loans_with_source(data_lines(loan_lines), layout)
    old_rows = spark.read.table(table)
    replace_table_rows(replace_ids(latest_per_id(new_rows).checkpoint(), old_rows), old_rows, table)
    return table


def add_places_to_table(spark: SparkSession, loan_lines: DataFrame, dataset: str, table_name: str) -> str:
    """Give a loan table the columns ``country_code`` and ``sector_name``, filled from the exports.

    Each loan has those of its latest exported line; rows of loans that were never exported
    have nulls.  The table is readable all the while and changes over at once.  Run it again
    to fill the columns of rows loaded since.
    """
    table = qualified(dataset, table_name)
    exported = clean_loans_with_source(data_lines(loan_lines), more=PLACE_FIELDS)
    old_rows = spark.read.table(table)
    replace_table_rows(with_places(old_rows, latest_per_id(exported, list(PLACE_FIELDS))), old_rows, table)
    return table


def publish_place_summary(
    spark: SparkSession, loan_lines: DataFrame, lender_lines: DataFrame, project: str, dataset: str, table_name: str
) -> str:
    """Loans, amounts and lenders per country and sector, as the rows of a table.

    The table is ``project.dataset.table_name``, where a project is a catalog of the session.
    It is created if absent; else its rows are replaced at once.  Loans count as last exported.
    """
    ensure_checkpoint_dir(spark)
    exported = clean_loans_with_source(data_lines(loan_lines), more=PLACE_FIELDS)
    latest = latest_per_id(exported, [*LOAN_VALUE_COLUMNS, *PLACE_FIELDS]).checkpoint()
    summary = place_summary(latest, lender_list_members(data_lines(lender_lines)))
    return put_table_rows(summary, f"{project}.{dataset}", table_name)


def repair_rejected_loans(spark: SparkSession, loan_lines: DataFrame, dataset: str, table_name: str) -> DataFrame:
    """The loans recovered from rejected lines; the lines that stay rejected become the quarantine table's rows."""
    ensure_checkpoint_dir(spark)
    lines = data_lines(loan_lines)
    repaired = repaired_loans(lines).checkpoint()
    put_table_rows(still_rejected(loan_quarantine(lines), repaired), dataset, table_name)
    return repaired


def add_loan_versions(spark: SparkSession, loan_lines: DataFrame, dataset: str, table_name: str) -> str:
    """Append the versions of loans that newly landed exports bring to a history table.

    See ``lineworks.operators.history`` for how to read it.  Exports are to be added in the
    order of their arrival; adding some again changes nothing.
    """
    table = qualified(dataset, table_name)
    history = spark.read.table(table) if table_exists(spark, table) else None
    starts = version_starts(clean_loans_with_source(data_lines(loan_lines)), history)
    return append_to_table(starts, dataset, table_name, {"loan_id": "STRING", "valid_from": "TIMESTAMP", **LOAN_TABLE_SCHEMA})


def add_lender_days(spark: SparkSession, lender_lines: DataFrame, dataset: str, table_name: str) -> str:
    """Append one sketch of the active lenders per day on which the given lender lists landed.

    ``lineworks.operators.activity.lenders_in_spans`` answers from the table alone.  Adding
    lists again, or the rest of a day's lists later, keeps the numbers right.
    """
    members = lender_list_members(data_lines(lender_lines), ["landed_at"])
    return append_to_table(lender_day_sketches(members), dataset, table_name, {"day": "DATE", "lenders": "BINARY"})
