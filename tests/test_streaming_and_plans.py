"""Continuous loads across restarts, user row functions, and the shape of the plans."""

from __future__ import annotations

import tempfile
from collections import Counter
from pathlib import Path

import pytest
from line_helpers import line_table, lines_df, write_file
from pyspark.sql import functions as F

from lineworks.functions.lists import trimmed_key
from lineworks.functions.numbers import to_double
from lineworks.operators import lists, parse
from lineworks.operators.rows import compose, flat_map_rows, map_rows
from lineworks.plans import jobs
from lineworks.plans import queries as Q

HEADER = "loan_id,loan_name,original_language,description,description_translated,funded_amount,loan_amount,status"


def fresh(scratch: str) -> Path:
    return Path(tempfile.mkdtemp(prefix="case-", dir=scratch))


def tasks_of(context, group: str) -> list[int]:
    """The number of tasks of each job of a group."""
    status = context.statusTracker()
    jobs_run = [status.getJobInfo(job) for job in status.getJobIdsForGroup(group)]
    return [sum(status.getStageInfo(stage).numTasks for stage in job.stageIds) for job in jobs_run]


def test_flat_map_rows_lists_every_problem_of_a_line(spark, tmp_path):
    good, bare_cr = "1,a,en,d,x,1,2,funded", "5,a\rb,en,d,x,1,?,funded"
    lines = ["header", good, "2,a,en,d,x,one,2 pounds,funded", f'3,{"long " * 40_000},en,d,x,1,2,funded', "4,a", bare_cr]
    line_table(spark, {"loans/f.csv": lines}).write.parquet(str(tmp_path / "loan_lines.parquet"))
    got = sorted(tuple(r)[1:] for r in Q.flat_map_rows(spark, str(tmp_path)).collect())
    assert got == [
        (3, "funded_amount is not a number", "one"),
        (3, "loan_amount is not a number", "2 pounds"),
        (5, "fields missing", "6"),
        (6, "loan_amount is not a number", "?"),
    ]


def test_flat_map_rows_yields_output_in_bounded_chunks(spark):
    out = flat_map_rows(lines_df(spark, ["x"]), lambda row: ((i,) for i in range(25_001)), "n int")
    assert out.agg({"n": "sum"}).first()[0] == 25_000 * 25_001 // 2


@pytest.mark.parametrize("end", ["\r", "\u0085", "\u2028"])
def test_numbers_end_at_the_end(spark, end):
    df = spark.createDataFrame([(f"25{end}",), ("25 ",)], "t string").select(to_double(F.col("t")).alias("n"))
    assert [r.n for r in df.collect()] == [None, 25.0]


def test_padded_ids_are_one_loan(spark):
    rows = lines_df(spark, ["7,[a, b]", "\t7 ,[c]"]).select(trimmed_key(F.col("line")).alias("k"))
    assert {r.k for r in rows.collect()} == {"7"}


def test_only_rejected_lines_reach_the_user_function(spark, tables_dir):
    plan = Q.flat_map_rows(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("NOT coalesce(RLIKE")  # the number rule filters below it
    assert Q.flat_map_rows(spark, tables_dir).select("file", "line_no").distinct().count() <= Q.count_parse_errors(spark, tables_dir).first()[0]


def test_lines_that_are_not_utf8_load_and_count(spark, tmp_path):
    (tmp_path / "f.csv").write_bytes(b"header\n1,caf\xe9,en,d,x,1,2,funded\n2,caf\xe9,en\n")
    report = jobs.loans_to_text(spark, str(tmp_path / "f.csv"), str(tmp_path / "out"))
    assert (report.rows_written, report.num_parse_errors) == (1, 1)


def test_flat_map_rows_many_outputs(spark):
    df = lines_df(spark, ["a b c", "", "d"])
    out = flat_map_rows(df, lambda row: ((w,) for w in row["line"].split()), "word string")
    assert sorted(r["word"] for r in out.collect()) == ["a", "b", "c", "d"]


def test_map_rows_and_compose(spark):
    df = lines_df(spark, ["x", "yy"])
    mapped = map_rows(df, lambda s: len(s), "int", "line", name="n")
    assert sorted(tuple(r) for r in mapped.collect()) == [("x", 1), ("yy", 2)]
    step = compose(lambda d: d.where("length(line) > 1"), lambda d: d.selectExpr("upper(line) AS line"), name="long_upper")
    assert step.__name__ == "long_upper"
    assert [r["line"] for r in df.transform(step).collect()] == ["YY"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_loans_plan_is_one_narrow_stage(spark, tables_dir):
    plan = plan_text(Q.clean_loans(spark, tables_dir))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("regexp_extract_all") == 1
    assert "PushedFilters: [IsNotNull(line_no), Not(EqualTo(line_no,1))]" in plan
    assert "ReadSchema: struct<line_no:bigint,line:string>" in plan


def test_lender_totals_pre_aggregate_before_the_shuffle(spark, tables_dir):
    plan = plan_text(Q.loan_lender_totals(spark, tables_dir))
    assert "partial_sum" in plan and "partial_count" in plan
    top = plan_text(Q.top_lenders(spark, tables_dir))
    assert "TakeOrderedAndProject" in top and "partial_count" in top


def test_merge_latest_has_no_window(spark):
    rows = spark.createDataFrame(
        [("1", 1.0, 1.0, "s", "f", 2, None)],
        "loan_id string, funded_amount double, loan_amount double, status string, file string, line_no bigint, landed_at timestamp",
    )
    from lineworks.operators.merge import latest_per_id

    plan = plan_text(latest_per_id(rows))
    assert "Window" not in plan and "partial_max" in plan


def test_list_counts_do_not_depend_on_partitioning(spark, tables_dir):
    raw = Q.lender_data_lines(spark, tables_dir)
    a = Counter(tuple(r) for r in lists.lender_counts(raw.coalesce(1)).collect())
    b = Counter(tuple(r) for r in lists.lender_counts(raw.repartition(17)).collect())
    assert a == b
    # A line's count is its number of commas.
    brute = Counter((line.split(",")[0], line.count(",")) for line in (r["line"] for r in raw.collect()))
    assert a == brute


def test_new_summaries_pre_aggregate_and_prune(spark, tables_dir):
    reach = plan_text(Q.lender_loan_reach(spark, tables_dir))
    assert reach.count("partial_count") >= 1 and "partial_sum" in reach
    assert "ReadSchema: struct<line_no:bigint,line:string>" in reach
    missing = plan_text(Q.loans_without_lender_list(spark, tables_dir))
    assert "LeftAnti" in missing
    # The lender side is reduced to distinct keys inside each task before any exchange.
    lender_side = missing[missing.index("LeftAnti"):]
    assert lender_side.count("HashAggregate(keys=[__key") >= 2
    by_file = plan_text(Q.lender_counts_by_file(spark, tables_dir))
    assert "partial_count" in by_file and "count(distinct" not in by_file.lower()


def test_load_job_plans_are_one_narrow_pass(spark, scratch):
    from pyspark.sql import functions as F

    from lineworks.functions.text import format_loan_line
    from lineworks.plans import jobs

    root = Path(tempfile.mkdtemp(prefix="plans-", dir=scratch))
    write_file(root / "loans" / "a.csv.gz", ["h", "1,a,b,c,d,10,20,funded"])
    write_file(root / "lenders" / "a.csv", ["h", "1,[x, y]"])
    loans = parse.clean_records(jobs.validated_loan_files(spark, f"{root}/loans/*"))
    report = loans.select(format_loan_line(*[F.col(c) for c in parse.LOAN_COLUMNS]).alias("value"))
    counts = jobs.counted_lender_files(spark, f"{root}/lenders/*")
    for df in (report, loans, counts):
        plan = plan_text(df)
        assert "Exchange" not in plan
        assert plan.count("FileScan") == 1 and plan.count("MapInArrow") == 1
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan_text(loans).count("regexp_extract_all") == 1
    # The lender lines are counted before the Arrow step: no list text goes through it.
    arrow_line = next(line for line in plan_text(counts).splitlines() if "MapInArrow" in line)
    assert "line#" not in arrow_line
