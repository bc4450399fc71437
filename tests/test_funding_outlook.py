"""Money raised as exports land, the risk that loans expire, and loans to suggest, on rows made up here."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from lineworks.operators.risk import expiry_risk
from lineworks.operators.suggestions import loan_suggestions
from lineworks.plans import sql
from lineworks.schema import POSTED_FIELDS


def posted_loans(spark, rows):
    others = [name for name in POSTED_FIELDS if name != "country"]
    schema = ", ".join(["loan_id string", "status string", "loan_amount double", "country string", *[f"{name} string" for name in others]])
    return spark.createDataFrame([(*row, *[None] * len(others)) for row in rows], schema)


def test_risk_is_learned_from_the_page_of_a_loan(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        country = rng.choice(["KE", "PE"])
        expires = rng.random() < (0.6 if country == "KE" else 0.1)
        rows.append((f"l{i}", rng.choice(["fundraising", "expired" if expires else "funded"]), rng.choice([100.0, float("inf"), -1.0]), country))
    loans = posted_loans(spark, [*rows, ("gone", "refunded", 1.0, "KE"), ("none", None, None, None)])
    got = {r.loan_id: r for r in expiry_risk(loans).collect()}
    assert got.keys() == {r[0] for r in rows}
    risks = defaultdict(list)
    for loan_id, _, _, country in rows:
        risks[country].append(got[loan_id].risk)
    assert min(risks["KE"]) > 0.4 > 0.25 > max(risks["PE"])
    decided = [r for r in got.values() if r.status != "fundraising"]
    assert 0.15 < sum(r.tested for r in decided) / len(decided) < 0.25 and not any(r.tested for r in got.values() if r.status == "fundraising")


def test_without_decided_loans_the_risk_is_even(spark):
    open_only = posted_loans(spark, [("a", "fundraising", 1.0, "KE")])
    assert [tuple(r) for r in expiry_risk(open_only).collect()] == [("a", "fundraising", False, 0.5)]
    assert expiry_risk(open_only.limit(0)).count() == 0


def test_lenders_get_the_open_loans_of_similar_lenders(spark):
    rng = random.Random(5)
    tastes = {f"{kind}{i}": {f"{kind}-{rng.randrange(30)}" for _ in range(12)} for kind in ("farm", "shop") for i in range(150)}
    tastes["everything"] = {f"{kind}-{i}" for kind in ("farm", "shop") for i in range(30)} - {"shop-3"}
    tastes["newcomer"] = {"closed"}
    members = spark.createDataFrame([(loan, lender) for lender, loans in tastes.items() for loan in sorted(loans)], "loan_id string, lender string")
    open_ids = {f"{kind}-{i}" for kind in ("farm", "shop") for i in range(25)} | {"unknown"}
    open_loans = spark.createDataFrame([(i,) for i in sorted(open_ids)], "loan_id string")
    given, hidden = defaultdict(dict), {}
    for r in loan_suggestions(members, open_loans).collect():
        given[r.lender][r.rank], hidden[r.lender] = r.loan_id, r.hidden_loan_id
    assert given.keys() == tastes.keys()
    for lender, loans in tastes.items():
        new = open_ids - (loans - {hidden[lender]})
        assert sorted(given[lender]) == list(range(1, min(10, len(new)) + 1))
        assert set(given[lender].values()) <= new and len(set(given[lender].values())) == len(given[lender])
    alike = [loan.startswith(lender[:4]) for lender in tastes if lender[:4] in ("farm", "shop") for loan in given[lender].values()]
    assert sum(alike) / len(alike) > 0.8
    assert sum(h is not None for h in hidden.values()) >= len(tastes) / 10
    assert loan_suggestions(members, open_loans.limit(0)).count() == 0
