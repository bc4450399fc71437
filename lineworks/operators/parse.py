"""Loan record parsing, validation and rejection reporting.

Every operator takes a DataFrame with a ``line`` column (data lines, from a line table
or from files) and keeps any other columns it is asked to keep.  The CSV split runs
once per line: the field tokens are materialised by a one-row generator, which also
stops Catalyst from copying the parse into pushed-down filters.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lineworks.functions.csv import complete_tokens, field_at, fields_of_tokens, scan_field_tokens
from lineworks.functions.numbers import is_number, to_double
from lineworks.schema import LOAN_LAYOUT, RecordLayout

_TOKENS = "__tokens"
OK = "__ok"


def materialize(df: DataFrame, keep: Sequence[str], **columns: Column) -> DataFrame:
    """Evaluate ``columns`` once per row and expose them as plain columns."""
    named = [c.alias(n) for n, c in columns.items()]
    return df.select(*keep, F.inline(F.array(F.struct(*named))))


def _others(df: DataFrame, drop: Sequence[str] = ()) -> list[str]:
    return [c for c in df.columns if c not in drop]


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """``line`` plus ``fields``: every field of the line, unquoted, nothing trimmed."""
    keep = _others(lines, ["fields"])
    tokens = materialize(lines, keep, **{_TOKENS: scan_field_tokens(F.col("line"))})
    return tokens.select(*keep, fields_of_tokens(complete_tokens(F.col(_TOKENS))).alias("fields"))


def loan_fields_by_position(lines: DataFrame, positions: Sequence[int] = LOAN_LAYOUT.positions) -> DataFrame:
    """Fields at ``positions`` as ``c<N>`` strings; NULL where the line is too short."""
    keep = _others(lines)
    tokens = materialize(lines, keep, **{_TOKENS: scan_field_tokens(F.col("line"))})
    t = complete_tokens(F.col(_TOKENS))
    return tokens.select(*keep, *[field_at(t, p).alias(f"c{p}") for p in positions])


def validate_records(
    lines: DataFrame,
    layout: RecordLayout = LOAN_LAYOUT,
    keep: Sequence[str] | None = None,
    more: Mapping[str, int] | None = None,
) -> DataFrame:
    """Parse and check each line once.

    Adds ``loan_id``, ``funded_amount``, ``loan_amount``, ``status`` (typed, NULL where
    absent or not a number) and the boolean ``__ok``: at least ``layout.min_fields``
    fields and both amounts numbers.  ``more`` names further fields to add, as text, by
    their position.  Nothing is checked on the id, ranges, status or
    repeats.  The line is split once, each used field is unquoted once, and the typed
    values are a plain projection of those, all in one code-generated stage.
    """
    keep, more = list(_others(lines) if keep is None else keep), more or {}
    tokens = materialize(lines, keep, **{_TOKENS: scan_field_tokens(F.col("line"))})
    t = complete_tokens(F.col(_TOKENS))
    if more:  # each field would repeat the completion, and many make too large a method
        tokens, t = materialize(tokens, keep, **{_TOKENS: t}), F.col(_TOKENS)
    a, b = layout.amount_positions
    fields = materialize(
        tokens,
        keep,
        __n=F.size(t),
        __id=field_at(t, layout.id_position),
        __a=field_at(t, a),
        __b=field_at(t, b),
        __status=field_at(t, layout.status_position),
        **{name: field_at(t, position) for name, position in more.items()},
    )
    fa, fb = F.col("__a"), F.col("__b")
    return fields.select(
        *keep,
        F.col("__id").alias("loan_id"),
        to_double(fa).alias("funded_amount"),
        to_double(fb).alias("loan_amount"),
        F.col("__status").alias("status"),
        ((F.col("__n") >= layout.min_fields) & is_number(fa) & is_number(fb)).alias(OK),
        *more,
    )


def cast_amounts(lines: DataFrame, layout: RecordLayout = LOAN_LAYOUT) -> DataFrame:
    """One row per line: ``loan_id`` and the two amounts as doubles (NULL if not numbers)."""
    return validate_records(lines, layout, keep=[]).select("loan_id", "funded_amount", "loan_amount")


LOAN_COLUMNS = ("loan_id", "funded_amount", "loan_amount", "status")


def clean_records(validated: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Kept records of a ``validate_records`` result, with ``extra`` columns after."""
    return validated.where(F.col(OK)).select(*LOAN_COLUMNS, *extra)


def rejected_records(validated: DataFrame, columns: Sequence[str] = ("line",)) -> DataFrame:
    """Rejected lines of a ``validate_records`` result."""
    return validated.where(~F.col(OK)).select(*columns)


def preview(line: Column, length: int = 40) -> Column:
    """The first ``length`` characters (code points) of ``line``."""
    return F.substring(line, 1, length)


def rejected_previews(validated: DataFrame, length: int = 40) -> DataFrame:
    return validated.where(~F.col(OK)).select(preview(F.col("line"), length).alias("preview"))


# Logger of the rejected-line previews, and how many characters each preview keeps.
REJECT_LOGGER = "lineworks.rejects"
PREVIEW_LENGTH = 40


def log_rejected_batch(batch: pa.RecordBatch) -> None:
    """Log the first 40 characters of every rejected line of an Arrow batch.

    The batch holds ``line`` and the ``__ok`` flag of ``validate_records``; this runs
    on the executors inside an Arrow step, as rows go by.
    """
    rejected = batch.filter(pc.invert(batch.column(OK)))
    if rejected.num_rows == 0:
        return
    reject_log = logging.getLogger(REJECT_LOGGER)
    for text in pc.utf8_slice_codeunits(rejected.column("line"), 0, PREVIEW_LENGTH).to_pylist():
        reject_log.error("Failed to parse: %s", text)


def count_parse_errors(validated: DataFrame) -> DataFrame:
    """One row: ``num_parse_errors``, the number of rejected lines (0 when none)."""
    return validated.agg(F.count_if(~F.col(OK)).cast("long").alias("num_parse_errors"))


def observe_parse_errors(validated: DataFrame, name: str = "parse_errors") -> tuple[DataFrame, Observation]:
    """Attach the rejected-line counter to a plan; read it after the plan's action.

    The counter is computed alongside the action's own pass (no second scan) and is
    exact under task retries.
    """
    obs = Observation(f"{name}_{uuid.uuid4().hex[:12]}")
    observed = validated.observe(
        obs,
        F.count_if(~F.col(OK)).alias("num_parse_errors"),
        F.count_if(F.col(OK)).alias("num_kept"),
    )
    return observed, obs


SOURCE_COLUMNS = ("file", "line_no", "landed_at")


def clean_loans(lines: DataFrame, layout: RecordLayout = LOAN_LAYOUT) -> DataFrame:
    """Well-formed records of data lines as ``loan_id, funded_amount, loan_amount, status``."""
    return clean_records(validate_records(lines, layout, keep=[]))


def clean_loans_with_source(
    lines: DataFrame, layout: RecordLayout = LOAN_LAYOUT, more: Mapping[str, int] | None = None
) -> DataFrame:
    """Well-formed records with the ``file``, ``line_no`` and ``landed_at`` of their line, and ``more`` fields."""
    return clean_records(validate_records(lines, layout, list(SOURCE_COLUMNS), more), (*SOURCE_COLUMNS, *(more or {})))


def loan_quarantine(lines: DataFrame, layout: RecordLayout = LOAN_LAYOUT) -> DataFrame:
    """Rejected data lines whole, located by ``file`` and ``line_no``, for later repair."""
    validated = validate_records(lines, layout, keep=["file", "line_no", "line", "landed_at"])
    return rejected_records(validated, ("file", "line_no", "line", "landed_at"))
