"""Summaries of loan records, report-line formats, and the latest-value merge."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from line_helpers import line_table
from lineworks.functions.text import format_lender_line, format_loan_line, plain_decimal
from lineworks.operators import summaries
from lineworks.operators.merge import latest_per_id, reconcile, replace_ids
from lineworks.plans.queries import python_plain_decimal
from lineworks.sources.tables import data_lines

LOAN_SCHEMA = "loan_id string, funded_amount double, loan_amount double, status string"


def test_parse_errors_by_file(spark):
    lines = line_table(spark, {
        "a.csv": ["h", "1,a,en,d,x,1,2,ok", "bad", ""],
        "b.csv": ["h"],
        "c.csv": ["1,a,en,d,x,1,2,ok", "2,a,en,d,x,1,2,ok"],
    })
    got = sorted(tuple(r) for r in summaries.parse_errors_by_file(lines).collect())
    assert got == [("a.csv", 3, 1, 2), ("b.csv", 0, 0, 0), ("c.csv", 1, 1, 0)]


def test_totals_by_status(spark):
    loans = spark.createDataFrame(
        [("1", 1.0, 2.0, "funded"), ("2", 3.5, 4.0, "funded"), ("3", 1.0, 1.0, "Funded"), ("4", float("nan"), 1.0, "")],
        LOAN_SCHEMA,
    )
    got = {r["status"]: (r["loans"], r["funded_total"], r["loan_total"]) for r in summaries.totals_by_status(loans).collect()}
    assert got["funded"] == (2, 4.5, 6.0) and got["Funded"] == (1, 1.0, 1.0)
    assert got[""][0] == 1 and math.isnan(got[""][1]) and got[""][2] == 1.0


def test_repeated_ids(spark):
    loans = spark.createDataFrame(
        [("1", 1.0, 2.0, "a"), ("1", 1.0, 2.0, "a"), ("1", 1.0, 2.0, "b"), ("2", 1.0, 2.0, "a"),
         ("3", float("nan"), 1.0, "a"), ("3", float("nan"), 1.0, "a"), ("03", 1.0, 1.0, "a")],
        LOAN_SCHEMA,
    )
    got = sorted(tuple(r) for r in summaries.repeated_ids(loans).collect())
    assert got == [("1", 3, 2), ("3", 2, 1)]


def test_latest_per_id_and_merge(spark):
    t1, t2 = datetime(2025, 1, 1), datetime(2025, 2, 1)
    new_rows = spark.createDataFrame(
        [("1", 1.0, 5.0, "fundraising", "f1", 2, t1), ("1", 5.0, 5.0, "funded", "f2", 2, t2),
         ("1", 2.0, 5.0, "fundraising", "f2", 1, t2), ("2", 0.0, 9.0, "expired", "f1", 3, t1)],
        LOAN_SCHEMA + ", file string, line_no bigint, landed_at timestamp",
    )
    assert sorted(tuple(r) for r in latest_per_id(new_rows).collect()) == [
        ("1", 5.0, 5.0, "funded"), ("2", 0.0, 9.0, "expired")
    ]
    old = spark.createDataFrame(
        [("1", 0.0, 5.0, "fundraising"), ("1", 0.0, 5.0, "fundraising"), ("7", 1.0, 1.0, "funded"), ("7", 1.0, 1.0, "funded")],
        LOAN_SCHEMA,
    )
    got = Counter(tuple(r) for r in replace_ids(latest_per_id(new_rows), old).collect())
    assert got == Counter({("1", 5.0, 5.0, "funded"): 1, ("2", 0.0, 9.0, "expired"): 1, ("7", 1.0, 1.0, "funded"): 2})


def test_reconcile_names_each_difference(spark):
    nan, at = float("nan"), datetime(2025, 3, 1)
    new = [("same", nan, 0.0, "s"), ("gone", 1.0, 1.0, "s"), ("old", 1.0, 1.0, "s"), ("some", 1.0, 1.0, "s")]
    new_rows = spark.createDataFrame(
        [(*r, "f", i + 2, at) for i, r in enumerate(new)], LOAN_SCHEMA + ", file string, line_no bigint, landed_at timestamp"
    )
    held = [("same", nan, -0.0, "s"), ("same", nan, 0.0, "s"), ("old", 1.0, 1.0, "S"), ("some", 1.0, 1.0, "s"),
            ("some", 1.0, 1.0, "s"), ("some", 2.0, 1.0, "s"), ("alone", 1.0, 1.0, "s"), (None, 1.0, None, "s")]
    got = {r.loan_id: tuple(r)[1:] for r in reconcile(new_rows, spark.createDataFrame(held, LOAN_SCHEMA)).collect()}
    assert got == {
        "gone": ("missing", 0, 0, 1.0, 1.0, "s"),
        "old": ("outdated", 1, 0, 1.0, 1.0, "s"),
        "some": ("mixed", 3, 2, 1.0, 1.0, "s"),
        "alone": ("unknown", 1, 0, None, None, None),
        None: ("unknown", 1, 0, None, None, None),
    }


def test_feed_gaps_at_the_ends_and_between(spark):
    from datetime import date

    schema = "line_no bigint, landed_at timestamp"
    one = spark.createDataFrame([(1, datetime(2025, 3, 1, 12)), (2, datetime(2025, 3, 3, 12)), (2, datetime(2025, 3, 6, 12))], schema)
    two = spark.createDataFrame([(2, datetime(2025, 3, d, 12)) for d in range(1, 7)], schema)
    none = spark.createDataFrame([], schema)
    got = {(r.feed, r.first_day.day, r.last_day.day, r.days) for r in summaries.feed_gaps({"a": one, "b": two, "c": none}).collect()}
    assert got == {("a", 1, 2, 2), ("a", 4, 5, 2), ("c", 1, 6, 6)}
    assert summaries.feed_gaps({"c": none}).count() == 0


def test_report_lines(spark):
    rows = spark.createDataFrame(
        [("1", 300.0, 500.0, "fundraising"), ("016", float("nan"), float("inf"), ""), ("x", 1e7, -2.5e-7, "s")],
        LOAN_SCHEMA,
    )
    got = sorted(r[0] for r in rows.select(format_loan_line(*[rows[c] for c in rows.columns])).collect())
    assert got == [
        "loan: 016, amount: nan, funded: inf, status: ",
        "loan: 1, amount: 300.0, funded: 500.0, status: fundraising",
        "loan: x, amount: 10000000.0, funded: -0.00000025, status: s",
    ]
    counts = spark.createDataFrame([("7", 3), ("", 0)], "loan_id string, total_lenders bigint")
    got = sorted(r[0] for r in counts.select(format_lender_line(counts["loan_id"], counts["total_lenders"])).collect())
    assert got == ["loan_id:  total_lenders: 0", "loan_id: 7 total_lenders: 3"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(allow_nan=True, allow_infinity=True), min_size=1, max_size=200))
def test_plain_decimal_matches_python_shortest_digits(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_decimal(df["x"])).collect()]
    assert got == [python_plain_decimal(v) for v in values]


def test_plain_decimal_hard_values(spark):
    values = [1e23, 5e-324, 2.2250738585072014e-308, 0.1 + 0.2, 123456789012345680.0, 1e16, -0.0, 0.0, 9007199254740993.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_decimal(df["x"])).collect()]
    want = [python_plain_decimal(v) for v in values]
    assert got[:6] == want[:6] and got[8] == want[8]
    assert got[7] == "0.0"


def test_data_lines_drop_line_one_and_final_cr(spark):
    lines = line_table(spark, {"a": ["h\r", "x\r", "y", "\r"], "b": ["only"]})
    assert sorted(r["line"] for r in data_lines(lines).collect()) == ["", "x", "y"]


def test_funding_gaps_by_status(spark):
    from lineworks.operators.summaries import funding_gaps_by_status

    nan, inf = float("nan"), float("inf")
    loans = spark.createDataFrame(
        [("1", 100.0, 250.0, "funded"), ("2", 250.0, 250.0, "funded"), ("3", 300.0, 200.0, "funded"),
         ("4", nan, 50.0, "funded"), ("5", 10.0, inf, "expired"), ("6", 0.0, 25.5, "expired"),
         ("6", 0.0, 25.5, "expired"), ("7", 5.0, 5.0, "")],
        "loan_id string, funded_amount double, loan_amount double, status string",
    )
    got = {r["status"]: (r["loans"], r["underfunded"], r["shortfall"], r["non_finite"])
           for r in funding_gaps_by_status(loans).collect()}
    assert got == {"funded": (4, 1, 150.0, 1), "expired": (3, 2, 51.0, 1), "": (1, 0, 0.0, 0)}


def test_totals_by_landing_day_uses_the_utc_day(spark):
    from datetime import date, datetime, timezone

    from lineworks.operators.summaries import totals_by_landing_day

    rows = [
        ("1", 10.0, 20.0, "funded", datetime(2025, 3, 1, 23, 30, tzinfo=timezone.utc)),
        ("2", 5.0, 5.0, "funded", datetime(2025, 3, 2, 0, 30, tzinfo=timezone.utc)),
        ("2", 5.0, 5.0, "funded", datetime(2025, 3, 2, 0, 30, tzinfo=timezone.utc)),
        ("3", 1.0, 2.0, "expired", datetime(2025, 3, 2, 12, 0, tzinfo=timezone.utc)),
    ]
    schema = "loan_id string, funded_amount double, loan_amount double, status string, landed_at timestamp"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        loans = spark.createDataFrame(rows, schema)
        got = sorted(tuple(r) for r in totals_by_landing_day(loans).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [
        (date(2025, 3, 1), "funded", 1, 10.0, 20.0),
        (date(2025, 3, 2), "expired", 1, 1.0, 2.0),
        (date(2025, 3, 2), "funded", 2, 10.0, 10.0),
    ]



def test_status_history_matches_a_plain_python_walk(spark):
    from datetime import timezone

    day = lambda d, h: datetime(2025, 3, d, h, tzinfo=timezone.utc)
    rows = (
        # A hot id: many lines, three statuses, a copied line and an arrival tie
        # broken by file and then line number.
        [("hot", 1.0, 2.0, "fundraising", "a.csv", n, day(1, 0)) for n in range(2, 60)]
        + [("hot", 1.0, 2.0, "fundraising", "a.csv", 7, day(1, 0))]
        + [("hot", 2.0, 2.0, "funded", "b.csv", 3, day(2, 0)), ("hot", 2.0, 2.0, "funded", "a.csv", 9, day(2, 0))]
        + [("hot", 2.0, 2.0, "fundraising", "c.csv", 2, day(3, 0))]
        # An id seen once (left out), an id seen twice with one status, and an id
        # whose only difference is the status text.
        + [("once", 1.0, 1.0, "funded", "a.csv", 90, day(1, 0))]
        + [("twice", 1.0, 1.0, "expired", "b.csv", 5, day(4, 0)), ("twice", 1.0, 1.0, "expired", "a.csv", 5, day(4, 1))]
        + [("case", 1.0, 1.0, "funded", "a.csv", 91, day(1, 0)), ("case", 1.0, 1.0, "Funded", "a.csv", 92, day(1, 0))]
    )
    schema = (
        "loan_id string, funded_amount double, loan_amount double, status string, "
        "file string, line_no long, landed_at timestamp"
    )
    loans = spark.createDataFrame(rows, schema).repartition(4)
    got = sorted(tuple(r) for r in summaries.status_history(loans).collect())

    per_id = Counter(r[0] for r in rows)
    spans = {}
    for loan_id, _, _, status, file, line_no, landed in rows:
        if per_id[loan_id] >= 2:
            spans.setdefault((loan_id, status), []).append((landed, file, line_no))
    want = sorted(
        (loan_id, status, len(seen), *min(seen), *max(seen)) for (loan_id, status), seen in spans.items()
    )
    # Collected timestamps are local wall-clock times; compare them as UTC instants.
    as_utc = lambda r: (*r[:3], r[3].astimezone(timezone.utc), *r[4:6], r[6].astimezone(timezone.utc), *r[7:])
    assert [as_utc(r) for r in got] == want

def test_shared_dir_needs_a_configured_folder():
    from types import SimpleNamespace

    from lineworks.session import shared_dir

    def session(conf_value, context_dir):
        conf = SimpleNamespace(get=lambda key, default=None: conf_value)
        context = SimpleNamespace(getCheckpointDir=lambda: context_dir)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert shared_dir(session("hdfs://cluster/shared/", None)) == "hdfs://cluster/shared"
    assert shared_dir(session(None, "file:/shared/ck")) == "file:/shared/ck"
    with pytest.raises(RuntimeError):
        shared_dir(session(None, None))
