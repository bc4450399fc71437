"""Export files in, text and tables out: scans, header skipping, sinks and the load jobs."""

from __future__ import annotations

import tempfile
from collections import Counter
from pathlib import Path

import pytest

from line_helpers import write_file
from lineworks.plans import jobs
from lineworks.sinks.text import write_text

HEADER = "loan_id,loan_name,original_language,description,description_translated,funded_amount,loan_amount,status"


def fresh(scratch: str) -> Path:
    return Path(tempfile.mkdtemp(prefix="case-", dir=scratch))


def test_text_round_trip_and_no_silent_overwrite(spark, scratch):
    out = str(fresh(scratch) / "out")
    lines = [f"line {k}" for k in range(500)] + ["", "é ∞"]
    df = spark.createDataFrame([(s,) for s in lines], "value string").repartition(4)
    write_text(df, out)
    assert Counter(r["value"] for r in spark.read.text(out).collect()) == Counter(lines)
    with pytest.raises(Exception):
        write_text(df, out)
    write_text(df.limit(3), out, overwrite=True)
    assert spark.read.text(out).count() == 3


LOAN_FILE = [
    HEADER,
    "1,Ana,en,d,x,300.0,500.0,fundraising",
    "5,Ed,en,d,x,10,20",
    "3,Cy,en,d,x,10000000,0.000015,funded",
    "",
    "7,Gi,en,d,x,10,abc,funded",
]


def test_loans_to_text(spark, scratch):
    root = fresh(scratch)
    write_file(root / "in" / "loans.csv", LOAN_FILE)
    report = jobs.loans_to_text(spark, f"{root}/in/*.csv", f"{root}/out")
    assert (report.rows_written, report.num_parse_errors) == (2, 3)
    got = sorted(r["value"] for r in spark.read.text(f"{root}/out").collect())
    assert got == [
        "loan: 1, amount: 300.0, funded: 500.0, status: fundraising",
        "loan: 3, amount: 10000000.0, funded: 0.000015, status: funded",
    ]


def test_loans_to_table(spark, scratch):
    root = fresh(scratch)
    write_file(root / "in" / "loans.csv.gz", LOAN_FILE)
    report = jobs.loans_to_table(spark, f"{root}/in/*", "lw_tests", "loans_job", str(root / "table"))
    assert (report.rows_written, report.num_parse_errors) == (2, 3)
    jobs.loans_to_table(spark, f"{root}/in/*", "lw_tests", "loans_job")
    rows = Counter(tuple(r) for r in spark.read.table(report.target).collect())
    assert rows == Counter({("1", 300.0, 500.0, "fundraising"): 2, ("3", 1e7, 0.000015, "funded"): 2})


LENDER_FILE = ["loan_id,lenders", "1,[a, b, c]", "4,", "6", "", "1,[z]"]


def test_lender_counts_to_text(spark, scratch):
    root = fresh(scratch)
    write_file(root / "in" / "lenders.csv", LENDER_FILE, eol="\r\n")
    report = jobs.lender_counts_to_text(spark, f"{root}/in/*", f"{root}/out")
    assert report.rows_written == 5
    got = sorted(r["value"] for r in spark.read.text(f"{root}/out").collect())
    assert got == sorted([
        "loan_id: 1 total_lenders: 3", "loan_id: 4 total_lenders: 1", "loan_id: 6 total_lenders: 0",
        "loan_id:  total_lenders: 0", "loan_id: 1 total_lenders: 1",
    ])


def test_lender_counts_to_table(spark, scratch):
    root = fresh(scratch)
    write_file(root / "in" / "lenders.csv.bz2", LENDER_FILE)
    report = jobs.lender_counts_to_table(spark, f"{root}/in/*", "lw_tests", "lender_job", str(root / "table"))
    rows = spark.read.table(report.target)
    assert dict(rows.dtypes) == {"loan_id": "string", "total_lenders": "bigint"}
    assert Counter(tuple(r) for r in rows.collect()) == Counter([("1", 3), ("4", 1), ("6", 0), ("", 0), ("1", 1)])


def test_strip_final_cr_edges(spark):
    from pyspark.sql import functions as F

    from lineworks.sources.tables import strip_final_cr

    cases = [("a\r", "a"), ("\r", ""), ("", ""), ("a\r\r", "a\r"), ("\ra", "\ra"), ("a\rb", "a\rb"), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "line string")
    got = [r[0] for r in df.select(strip_final_cr(F.col("line"))).collect()]
    assert got == [want for _, want in cases]


def test_command_line_jobs(spark, scratch):
    from lineworks.plans import cli

    root = fresh(scratch)
    write_file(root / "loans" / "loans.csv.bz2", LOAN_FILE)
    # Made-up lender list with a header, a repeated key and a blank line.
    write_file(root / "lenders" / "lenders.csv", ["loan_id,lenders", "1,[a, b]", "1,[c]", ""])
    text = cli.main(["loans-to-text", "--input", f"{root}/loans/*", "--output", f"{root}/out", "--no-reject-log"])
    assert (text["rows_written"], text["num_parse_errors"]) == (2, 3)
    with pytest.raises(Exception):
        cli.main(["loans-to-text", "--input", f"{root}/loans/*", "--output", f"{root}/out"])
    again = cli.main(["loans-to-text", "--input", f"{root}/loans/*", "--output", f"{root}/out", "--overwrite"])
    assert again["rows_written"] == 2
    table = cli.main([
        "lender-counts-to-table", "--input", f"{root}/lenders/*", "--dataset", "lw_cli",
        "--table", "counts", "--location", f"{root}/counts",
    ])
    assert table["rows_written"] == 3
    rows = sorted(tuple(r) for r in spark.read.table("lw_cli.counts").collect())
    assert rows == [("", 0), ("1", 1), ("1", 2)]
