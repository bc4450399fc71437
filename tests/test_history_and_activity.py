"""Loan versions, lender activity, posting alerts and repeated deliveries, on rows made up here."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from line_helpers import  line_table
from lineworks.operators.activity import lenders_funding_together, posting_anomalies
from lineworks.operators.deliveries import duplicate_deliveries, without_files
from lineworks.operators.outliers import amount_outliers, usual_amounts
from lineworks.operators.overlaps import BITS, pairs_to_compare
from lineworks.plans import sql
from lineworks.sources.tables import all_lines


def loan(loan_id: str, funded: str, status: str = "funded") -> str:
    return f"{loan_id},,,,,{funded},100,{status}"


def test_lenders_together_match_all_pairs(spark):
    rng = random.Random(4)
    loans = {f"l{i}": set(rng.sample(range(40), rng.choice([1, 2, 3, 4, 9, 25]))) | ({99} if i % 3 else set()) for i in range(120)}
    rows = [(str(loan_id), lender) for lender, of in loans.items() for loan_id in of]
    got = {(r.lender_a, r.lender_b): tuple(r)[2:] for r in lenders_funding_together(spark.createDataFrame(rows, "loan_id string, lender string")).collect()}
    want = {}
    for a, b in combinations(sorted(loans), 2):
        both, either = len(loans[a] & loans[b]), len(loans[a] | loans[b])
        if both >= 3 and 5 * both >= either:
            want[a, b] = (both, either, both / either)
    assert got == want and len(want) > 100


def test_few_lenders_are_compared_although_many_meet(spark, monkeypatch):
    monkeypatch.setattr("lineworks.operators.overlaps.GROUP_ITEMS", 5000)
    compared = []
    monkeypatch.setattr("lineworks.operators.activity.pairs_to_compare", lambda *of: compared.append(pairs_to_compare(*of)) or compared[0])
    rng = random.Random(5)
    loans = {f"l{i:03}": set(rng.sample(range(2000), 25)) for i in range(600)}
    loans |= {f"m{i:03}": set(rng.sample(sorted(loans[f"l{i:03}"]), 15)) | {3000 + i} for i in range(40)}
    rows = [(str(loan_id), lender) for lender, of in loans.items() for loan_id in of]
    found = lenders_funding_together(spark.createDataFrame([*rows, *rows[:500]], "loan_id string, lender string"))
    assert sorted((r.lender_a, r.lender_b, r.shared_loans, r.either_loans) for r in found.collect()) == [(f"l{i:03}", f"m{i:03}", 15, 26) for i in range(40)]
    meet = sum(not loans[a].isdisjoint(loans[b]) for a, b in combinations(loans, 2))
    assert meet > 40_000 and compared[0].count() < 1000


def test_pairs_share_enough_over_all_groups_to_be_compared(spark, monkeypatch):
    monkeypatch.setattr("lineworks.operators.overlaps.GROUP_ITEMS", 20)
    other = 2 * BITS  # items this far apart have the same bit and group
    sets = {
        "one group a": [*range(10)],
        "one group b": [0, 1, *range(other + 2, other + 10)],
        "two groups a": [100, 101, BITS + 100, BITS + 101, *range(102, 108)],
        "two groups b": [100, 101, BITS + 100, BITS + 101, *range(other + 102, other + 108)],
    }
    rows = [(name, len(items), 0, items) for name, items in sets.items()]
    pairs = pairs_to_compare(spark.createDataFrame(rows, "name string, size long, left long, items array<int>"), 40, 3, 0.2)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(a#.*\n *\+- Project", plan)  # searches hold no pairs to add them up
    assert [tuple(pair) for pair in pairs.collect()] == [("two groups a", "two groups b")]


def test_rows_without_loan_or_lender_bring_nobody_together(spark):
    rows = [(loan, lender) for lender in ("ann", "bo", "") for loan in ("1", "2", "", None)] + [(loan, None) for loan in ("1", "2", "", "3")]
    found = lenders_funding_together(spark.createDataFrame([*rows, *rows, ("3", "bo")], "loan_id string, lender string"))
    assert sorted(tuple(pair) for pair in found.collect()) == [("", "ann", 3, 3, 1.0), ("", "bo", 3, 4, 0.75), ("ann", "bo", 3, 4, 0.75)]


def test_unusual_hours_are_flagged(spark):
    start, hours = datetime(2025, 1, 6, 10), defaultdict(int)
    for week in range(12):
        hours[start + timedelta(weeks=week)] = 20 + week % 3
    hours[start + timedelta(weeks=9)] = 60
    hours[start + timedelta(weeks=10)] = 0
    hours[start + timedelta(weeks=11, hours=5)] = 7  # nothing in the weeks before
    rows = [(hour, f"{n}") for hour, loans in hours.items() for n in range(loans)]
    frame = spark.createDataFrame([*rows, *rows[:30]], "posted_hour timestamp, loan_id string")
    got = {r.posted_hour: (r.loans, r.usual, r.alert) for r in posting_anomalies(frame).collect()}
    assert got[start] == (20, None, None) and got[start + timedelta(weeks=8)] == (22, 21.0, None)
    assert got[start + timedelta(weeks=9)] == (60, 21.0, "high") and got[start + timedelta(weeks=10)] == (0, 21.5, "low")
    assert got[start + timedelta(weeks=11, hours=5)] == (7, 0.0, "high") and len(got) == 13


def test_amounts_far_from_their_sector_are_found(spark):
    rng = random.Random(9)
    rows = [(f"{s}{i}", s, rng.uniform(100, 200) * scale) for s, scale in (("food", 1), ("housing", 50), (None, 3)) for i in range(3000)]
    odd = [("a", "food", 5000.0), ("b", "housing", -5000.0), ("c", None, float("nan")), ("d", "housing", float("-inf")), ("e", None, -300.0)]
    rare = [(f"r{i}", "rare", 10.0**i) for i in range(12)] + [(f"s{i}", "same", 5.0 + 100 * (i == 0)) for i in range(50)]
    loans = spark.createDataFrame([*rows, *odd, *rare], "loan_id string, sector_name string, loan_amount double")
    got = {r.loan_id: r for r in amount_outliers(loans).collect()}
    assert got.keys() == set("abcde") and got["c"].spreads is None and got["a"].spreads > 50
    amounts = sorted(a for _, s, a in [*rows, *odd] if s == "food")
    for r in usual_amounts(loans).where("sector_name = 'food'").collect():
        for value, rank in ((r.low, 0.25), (r.median, 0.5), (r.high, 0.75)):
            assert abs(amounts.index(value) / len(amounts) - rank) < 0.01
    assert amount_outliers(loans.limit(0)).count() == 0


def test_repeated_deliveries_can_be_left_out(spark):
    files = {"b": ["h", "1", ""], "a": ["h", "1", "\r"], "c": ["h", "", "1"], "d": ["h"], "e": ["h"], "f": ["h", "1"], "g": ["h", "1", ""]}
    lines = line_table(spark, files)
    found = duplicate_deliveries(all_lines(lines))
    assert sorted((r.file, r.original, r.lines) for r in found.collect()) == [("a", "b", 3), ("g", "b", 3)]
    assert {r.file for r in without_files(lines, found).select("file").distinct().collect()} == set("bcdef")
