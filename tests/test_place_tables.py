"""Country and sector in warehouse tables: the wider loan table and the published summary."""

from __future__ import annotations

import re

import pytest
from lineworks.operators.places import place_summary

LOAN_SCHEMA = "loan_id string, funded_amount double, loan_amount double, status string"


def loan(loan_id: str, funded: float, sector: str | None = None, country: str = "") -> str:
    fields = [loan_id, "", "", "", "", str(funded), "10", "funded"]
    return ",".join(fields if sector is None else [*fields, "", "", "", sector, "", country])


def test_summary_shuffles_lenders_for_the_join_and_once_more(spark):
    latest = spark.createDataFrame(
        [("1", 1.0, 10.0, "KE", "Food"), (" 1", 2.0, 10.0, "PE", "Food"), ("2", 4.0, float("nan"), "KE", "Food"), ("", 8.0, 10.0, None, None), ("3", 0.0, 0.0, "KE", "Arts")],
        "loan_id string, funded_amount double, loan_amount double, country_code string, sector_name string",
    )
    rows = [("1", "ann"), ("1", "ann"), ("2", "ann"), ("2", "bo"), ("2", None), ("", "cy"), (None, "di"), ("9", "ed"), *[("1", f"l{i % 50}") for i in range(500)]]
    summary = place_summary(latest, spark.createDataFrame(rows, "loan_id string, lender string"))
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\([^)]*lender", plan)) == 1 and "SortMergeJoin [loan_id" not in plan
    assert sorted(tuple(row) for row in summary.collect()) == [("", "", 1, 8.0, 10.0, 1), ("KE", "Arts", 1, 0.0, 0.0, 0), ("KE", "Food", 2, 5.0, 10.0, 53), ("PE", "Food", 1, 2.0, 10.0, 51)]
