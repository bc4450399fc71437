"""The named table queries over the given tables: they run whole, and agree with plain Python."""

from __future__ import annotations

import csv
import re
from collections import Counter

import pytest

from lineworks.plans import queries as Q

TABLE_QUERIES = [
    "parse_csv_lines", "loan_fields_by_position", "cast_amounts", "clean_loans", "clean_loans_with_source",
    "rejected_previews", "count_parse_errors", "parse_errors_by_file", "loan_totals_by_status",
    "repeated_loan_ids", "loans_with_lender_totals", "split_key_list", "lender_counts", "lender_counts_clean",
    "lender_list_members", "loan_lender_totals", "top_lenders", "format_loan_lines", "format_lender_lines",
    "flat_map_rows", "map_rows",
]

NUMBER = re.compile(r"(?i)^ *[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf(?:inity)?|nan) *$")


@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_runs_on_odd_tables(spark, odd_dir, name):
    df = getattr(Q, name)(spark, odd_dir)
    assert df.count() > 0
    assert len(df.columns) == len(set(df.columns))


def python_data_lines(spark, tables_dir: str, name: str) -> list[tuple[str, int, str]]:
    rows = Q.table(spark, tables_dir, name).select("file", "line_no", "line").collect()
    out = []
    for r in rows:
        if r["line_no"] == 1:
            continue
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        out.append((r["file"], r["line_no"], line))
    return out


def python_record(line: str):
    """Brute-force record check with the standard csv module; None when rejected."""
    fields = next(csv.reader([line]), []) if line else []
    if len(fields) >= 8 and NUMBER.match(fields[5]) and NUMBER.match(fields[6]):
        return fields[0], fields[5], fields[6], fields[7]
    return None


def test_clean_loans_agree_with_python_csv(spark, tables_dir):
    lines = python_data_lines(spark, tables_dir, "loan_lines")
    # Lines whose quoting the csv module reads differently (a quote inside an opened
    # field, or a line break in a field) are left to the unit tests.
    simple = [line for _, _, line in lines if line.count('"') % 2 == 0 and "\r" not in line]
    want = Counter((r[0], r[3]) for r in map(python_record, simple) if r)
    kept = Q.clean_loans(spark, tables_dir).collect()
    got = Counter((r["loan_id"], r["status"]) for r in kept)
    assert sum(want.values()) > 0 and not want - got
    # What else is kept comes from the lines left out above.
    assert sum((got - want).values()) <= len(lines) - len(simple)


def test_kept_plus_rejected_equals_data_lines(spark, tables_dir):
    data = len(python_data_lines(spark, tables_dir, "loan_lines"))
    kept = Q.clean_loans(spark, tables_dir).count()
    rejected = Q.count_parse_errors(spark, tables_dir).collect()[0][0]
    assert kept + rejected == data
    assert Q.rejected_previews(spark, tables_dir).count() == rejected
    per_file = Q.parse_errors_by_file(spark, tables_dir).agg({"data_lines": "sum", "kept": "sum", "rejected": "sum"}).collect()[0]
    assert (per_file["sum(data_lines)"], per_file["sum(kept)"], per_file["sum(rejected)"]) == (data, kept, rejected)


def test_lender_totals_and_top_lenders_brute_force(spark, tables_dir):
    lines = [line for _, _, line in python_data_lines(spark, tables_dir, "lender_lines")]
    totals = Counter()
    lines_per_key = Counter()
    names = Counter()
    for line in lines:
        key = line.split(",")[0].strip(" ")
        totals[key] += line.count(",")
        lines_per_key[key] += 1
        names.update(p.strip(' \t[]"') for p in line.split(",")[1:] if p.strip(' \t[]"'))
    got = {r["loan_id"]: (r["lines"], r["total_lenders"]) for r in Q.loan_lender_totals(spark, tables_dir).collect()}
    assert got == {k: (lines_per_key[k], totals[k]) for k in totals}
    want_top = sorted(names.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got_top = [(r["lender"], r["entries"]) for r in Q.top_lenders(spark, tables_dir).collect()]
    assert got_top == want_top
