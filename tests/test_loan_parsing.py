"""Loan line parsing: which lines are kept, the typed values, and what is reported."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from line_helpers import lines_df
from lineworks.functions.csv import csv_fields
from lineworks.operators import parse
from lineworks.schema import RecordLayout

NAN = float("nan")
INF = float("inf")

# (line, expected record or None when the line is rejected).  All rows are made up.
CASES = [
    ("1,Ana,en,d,x,300.0,500.0,fundraising", ("1", 300.0, 500.0, "fundraising")),
    ('2,Bo,en,"seed, tools",x,25,25,funded,9,,Farming', ("2", 25.0, 25.0, "funded")),
    ('3,Cy,en,"say ""hi"", ok",x,1e3, 1000 ,expired', ("3", 1000.0, 1000.0, "expired")),
    ("4,Di,en,d,x,10,20,", ("4", 10.0, 20.0, "")),
    ("5,Ed,en,d,x,10,20", None),
    ("6,Fa,en,d,x,,20,funded", None),
    ("7,Gi,en,a description long enough to be cut,x,10,abc,funded", None),
    ("", None),
    ('9,Hu,en,"first half', None),
    ('second half",x,10,20,funded', None),
    ("11,Io,en,d,300,500,funded,77", None),
    (",Jo,en,d,x,-5,.5,funded", ("", -5.0, 0.5, "funded")),
    ("13,Ka,en,d,x,10d,20,funded", None),
    ("14,Lu,en,d,x,1_000,20,funded", None),
    ('15,Mo,en,"a\\",x,1,2,funded', ("15", 1.0, 2.0, "funded")),
    ("016,Ni,en,d,x,-nan,inf,funded", ("016", NAN, INF, "funded")),
    ('17,Om,en,d,x,1,2,"open', ("17", 1.0, 2.0, "open")),
    ("18,Pé,es,café,x,1,2,funded", ("18", 1.0, 2.0, "funded")),
    ("19,Qi,en,d,x,1,2,,,", ("19", 1.0, 2.0, "")),
    ('20,Ro,en,d,x,"1,000",2000,funded', None),
]


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.fixture(scope="module")
def validated(spark):
    df = lines_df(spark, [line for line, _ in CASES])
    rows = parse.validate_records(df).collect()
    return {r["line"]: r for r in rows}


@pytest.mark.parametrize("line,expected", CASES)
def test_each_line(validated, line, expected):
    row = validated[line]
    assert row[parse.OK] is (expected is not None)
    if expected is not None:
        got = (row["loan_id"], row["funded_amount"], row["loan_amount"], row["status"])
        assert all(same(g, e) for g, e in zip(got, expected)), got


def test_clean_loans_keeps_ten(spark):
    df = lines_df(spark, [line for line, _ in CASES])
    clean = parse.clean_loans(df)
    assert clean.columns == ["loan_id", "funded_amount", "loan_amount", "status"]
    assert dict(clean.dtypes) == {
        "loan_id": "string", "funded_amount": "double", "loan_amount": "double", "status": "string"
    }
    assert clean.count() == 10
    # A kept row never holds NULL: an empty field is the empty string.
    assert clean.where("loan_id IS NULL OR status IS NULL OR funded_amount IS NULL").count() == 0


def test_rejected_previews_and_count(spark):
    df = lines_df(spark, [line for line, _ in CASES])
    validated = parse.validate_records(df, keep=["line"])
    previews = sorted(r["preview"] for r in parse.rejected_previews(validated).collect())
    want = sorted(line[:40] for line, exp in CASES if exp is None)
    assert previews == want
    assert "7,Gi,en,a description long enough to be " in previews
    assert parse.count_parse_errors(validated).collect()[0]["num_parse_errors"] == 10


def test_count_parse_errors_is_zero_on_no_rows(spark):
    validated = parse.validate_records(lines_df(spark, []), keep=[])
    assert parse.count_parse_errors(validated).collect()[0]["num_parse_errors"] == 0


def test_cast_amounts_nulls(spark):
    df = lines_df(spark, ["5,Ed,en,d,x,10,20", "6,Fa,en,d,x,,20,funded", "1,a", "7,G,en,d,x,1,n/a,s"])
    rows = {r["loan_id"]: (r["funded_amount"], r["loan_amount"]) for r in parse.cast_amounts(df).collect()}
    assert rows == {"5": (10.0, 20.0), "6": (None, 20.0), "1": (None, None), "7": (1.0, None)}


def test_fields_by_position_ignores_header_names(spark):
    df = lines_df(spark, ["a,b,c,d,e,f,g,h,i", "x,y"])
    rows = parse.loan_fields_by_position(df).select("c0", "c5", "c6", "c7").collect()
    assert sorted(tuple(r) for r in rows) == sorted([("a", "f", "g", "h"), ("x", None, None, None)])


def test_parse_csv_lines_fields(spark):
    df = lines_df(spark, ['a,"b,c",,"d ""e""",f"g', ""])
    rows = {r["line"]: r["fields"] for r in parse.parse_csv_lines(df).collect()}
    assert rows['a,"b,c",,"d ""e""",f"g'] == ["a", "b,c", "", 'd "e"', 'f"g']
    assert rows[""] == []


def test_unclosed_quote_swallowing_a_final_comma(spark):
    lines = ['",', 'a,"b,', '"x,,', 'a,', ',', '"b",', '"""",']
    df = lines_df(spark, lines)
    rows = {r["line"]: r["fields"] for r in parse.parse_csv_lines(df).collect()}
    assert [rows[s] for s in lines] == [[","], ["a", "b,"], ["x,,"], ["a", ""], ["", ""], ["b", ""], ['"', ""]]
    assert [rows[s] for s in lines] == [python_csv_fields(s) for s in lines]


def test_number_forms(spark):
    good = ["325.0", "325", "3.250e+02", " 325.0 ", "-25.0", "nan", "inf", "-inf", "Infinity", "+.5", "5.", "1E5"]
    bad = ["", "n/a", "10d", "1_000", "1,000", "$25", "0x1p3", "３２", "10f", "1e", "e5", ".", "--1"]
    lines = [f"{k},n,l,d,x,{v if ',' not in v else chr(34) + v + chr(34)},1,s" for k, v in enumerate(good + bad)]
    validated = parse.validate_records(lines_df(spark, lines), keep=["line"]).collect()
    ok = {int(r["loan_id"]): r[parse.OK] for r in validated}
    assert [ok[k] for k in range(len(good))] == [True] * len(good)
    assert [ok[k] for k in range(len(good), len(good) + len(bad))] == [False] * len(bad)


def test_other_layout(spark):
    layout = RecordLayout(id_position=1, amount_positions=(2, 3), status_position=0)
    df = lines_df(spark, ["open,9,1.5,2", "open,9,x,2", "open,9"])
    rows = parse.clean_loans(df, layout).collect()
    assert [tuple(r) for r in rows] == [("9", 1.5, 2.0, "open")]


def test_quarantine_keeps_whole_lines(spark):
    from line_helpers import line_table

    long_line = "7,Gi,en," + "word " * 2000 + ",x,10,abc,funded"
    lines = line_table(spark, {"a.csv": ["header", long_line, "1,A,en,d,x,1,2,ok"]})
    from lineworks.sources.tables import data_lines

    rows = parse.loan_quarantine(data_lines(lines)).collect()
    assert [(r["file"], r["line_no"], r["line"]) for r in rows] == [("a.csv", 2, long_line)]


def test_log_rejected_batch_logs_first_40_characters(caplog):
    import logging

    import pyarrow as pa

    from lineworks.operators.parse import OK, REJECT_LOGGER, log_rejected_batch

    # Made-up lines: one kept, two rejected (one long, with non-ASCII text).
    long_line = "ü" * 10 + "x" * 50
    batch = pa.RecordBatch.from_pydict({"line": ["ok line", long_line, "short"], OK: [True, False, False]})
    with caplog.at_level(logging.ERROR, logger=REJECT_LOGGER):
        log_rejected_batch(batch)
    assert [r.getMessage() for r in caplog.records] == [
        "Failed to parse: " + long_line[:40],
        "Failed to parse: short",
    ]


def python_csv_fields(line: str) -> list[str]:
    """The field dialect written out as a plain character loop, for comparison."""
    if line == "":
        return []
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if not closed:
                fields.append("".join(buf))
                return fields
            k = line.find(",", j)
            if k < 0:
                fields.append("".join(buf) + line[j:])
                return fields
            fields.append("".join(buf) + line[j:k])
            i = k + 1
        else:
            k = line.find(",", i)
            if k < 0:
                fields.append(line[i:])
                return fields
            fields.append(line[i:k])
            i = k + 1


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet=['"', ",", "a", "b", " ", "\\", "é", "\t"], max_size=14), min_size=1, max_size=150))
def test_csv_fields_match_a_character_loop(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [list(r[0]) for r in df.select(csv_fields(df["line"])).collect()]
    assert got == [python_csv_fields(s) for s in lines]
