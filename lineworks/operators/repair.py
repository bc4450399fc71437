"""Recover loans from rejected lines: records broken over several lines, and the older export layout."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.operators.parse import LOAN_COLUMNS, OK, validate_records
from lineworks.schema import OLDER_LOAN_LAYOUT

#: A field with its comma; ``end`` is the closing quote of a quoted one.
FIELD = re.compile(r'(?:(?P<quote>")(?:[^"]|"")*+(?P<end>"?+)[^,]*+|[^,]*+)(?:,|\Z)')


def ends_inside_quotes(line: str, inside: bool = False) -> bool:
    """Whether a quoted field is unclosed at the end of ``line``; ``inside``: one was before it."""
    last = None
    for last in FIELD.finditer('"' + line if inside else line):
        if last["quote"] and not last["end"]:
            return True
    return False


def joined_lines(rejected: Iterable[dict]) -> Iterator[dict]:
    """For each rejected line, in order: the text to repair it from, and its number of lines.

    That is the line itself in the older layout, or else as many consecutive lines as its open
    quote needs.  Lines that nothing could be made of are left out.  Lines are held only while
    a quote is open.
    """
    held: list[dict] = []  # consecutive lines from the first whose quote is still open
    for row in rejected:
        if held and (row["file"], row["line_no"]) != (held[-1]["file"], held[-1]["line_no"] + 1):
            yield from _repairs(held, closed=False)
            held = []
        if held and not ends_inside_quotes(row["line"], True):
            yield from _repairs([*held, row], closed=True)
            held = []
        row["open"] = not row["older"] and ends_inside_quotes(row["line"])
        if held or row["open"]:
            held.append(row)
        elif row["older"] and not row.get("told"):
            yield from _repairs([row], closed=False)
    yield from _repairs(held, closed=False)


def _repairs(lines: list[dict], closed: bool) -> Iterator[dict]:
    """Repairs that begin in ``lines``; the last one closes the open quotes if ``closed``."""
    for i, row in enumerate(lines):
        ends = i + 1 if row["older"] else len(lines) if closed and row.get("open") else i
        if ends > i:
            row["told"] = True
            yield {"file": row["file"], "line_no": row["line_no"], "lines": ends - i, "line": "\n".join(r["line"] for r in lines[i:ends])}


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repairs of rows sorted by file and line number, in batches."""
    schema = pa.schema([("file", pa.string()), ("line_no", pa.int64()), ("lines", pa.int64()), ("line", pa.string())])
    rows = joined_lines(row for batch in batches for row in batch.to_pylist())
    while some := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_pylist(some, schema)


def _take_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs sorted by file and line number, without those that begin in lines of an earlier one."""
    file, free = None, 0
    for batch in batches:
        taken = []
        for name, line_no, lines in zip(*(batch.column(c).to_pylist() for c in ("file", "line_no", "lines"))):
            taken.append(name != file or line_no >= free)
            if taken[-1]:
                file, free = name, line_no + lines
        yield batch.filter(pa.array(taken, pa.bool_()))


def repaired_loans(lines: DataFrame) -> DataFrame:
    """One row per loan recovered: file, line_no and number of its lines, and its four values.

    ``lines`` are data lines with ``file`` and ``line_no``; well-formed ones are left alone.
    In the order of a file, a rejected line in the older layout is repaired as it is, and one
    that ends inside quotes is joined with the next ones until none is open.  All of them
    must be rejected lines, and the whole a record of either layout.  A line serves one
    repair at most.  Only rejected lines are shuffled, by their file.
    """
    rejected = validate_records(lines, keep=["file", "line_no", "line"]).where(~F.col(OK)).select("file", "line_no", "line")
    older = validate_records(rejected, OLDER_LOAN_LAYOUT).select("file", "line_no", "line", F.col(OK).alias("older"))
    in_order = older.repartition("file").sortWithinPartitions("file", "line_no")
    whole = in_order.mapInArrow(_join, "file string, line_no long, lines long, line string")
    now = validate_records(whole).select("file", "line_no", "lines", "line", F.struct(OK, *LOAN_COLUMNS).alias("now"))
    both = validate_records(now, OLDER_LOAN_LAYOUT, keep=["file", "line_no", "lines", "now"])
    values = [F.when(F.col("now")[OK], F.col("now")[c]).otherwise(F.col(c)).alias(c) for c in LOAN_COLUMNS]
    found = both.where(F.col("now")[OK] | F.col(OK)).select("file", "line_no", "lines", *values)
    return found.mapInArrow(_take_in_order, found.schema)  # these steps keep the rows' order


def still_rejected(quarantine: DataFrame, repaired: DataFrame) -> DataFrame:
    """The rows of a quarantine whose lines no repair used."""
    used = repaired.select("file", F.explode(F.sequence("line_no", F.col("line_no") + F.col("lines") - 1)).alias("line_no"))
    return quarantine.join(used, ["file", "line_no"], "left_anti").select(quarantine.columns)
