"""Every table query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from line_helpers import canon_rows, duckdb_rows, spark_rows
from lineworks.plans import queries as Q
from lineworks.plans import sql as S

# Query name -> reference SQL stating what it returns.
REFERENCE_SQL = {
    "parse_csv_lines": S.PARSE_CSV_LINES_SQL,
    "loan_fields_by_position": S.LOAN_FIELDS_BY_POSITION_SQL,
    "cast_amounts": S.CAST_AMOUNTS_SQL,
    "clean_loans": S.CLEAN_LOANS_SQL,
    "clean_loans_with_source": S.CLEAN_LOANS_WITH_SOURCE_SQL,
    "rejected_previews": S.REJECTED_PREVIEWS_SQL,
    "count_parse_errors": S.COUNT_PARSE_ERRORS_SQL,
    "parse_errors_by_file": S.PARSE_ERRORS_BY_FILE_SQL,
    "loan_totals_by_status": S.LOAN_TOTALS_BY_STATUS_SQL,
    "loan_funding_gaps": S.LOAN_FUNDING_GAPS_SQL,
    "loan_funding_by_landing_day": S.LOAN_FUNDING_BY_LANDING_DAY_SQL,
    "repeated_loan_ids": S.REPEATED_LOAN_IDS_SQL,
    "loan_status_history": S.LOAN_STATUS_HISTORY_SQL,
    "loans_with_lender_totals": S.LOANS_WITH_LENDER_TOTALS_SQL,
    "loans_without_lender_list": S.LOANS_WITHOUT_LENDER_LIST_SQL,
    "split_key_list": S.SPLIT_KEY_LIST_SQL,
    "lender_counts": S.LENDER_COUNTS_SQL,
    "lender_counts_clean": S.LENDER_COUNTS_CLEAN_SQL,
    "lender_list_members": S.LENDER_LIST_MEMBERS_SQL,
    "loan_lender_totals": S.LOAN_LENDER_TOTALS_SQL,
    "lender_loan_reach": S.LENDER_LOAN_REACH_SQL,
    "lender_counts_by_file": S.LENDER_COUNTS_BY_FILE_SQL,
    "top_lenders": S.TOP_LENDERS_SQL,
    "format_loan_lines": S.FORMAT_LOAN_LINES_SQL,
    "format_lender_lines": S.FORMAT_LENDER_LINES_SQL,
    "map_rows": S.LOANS_TO_TEXT_SQL,
    "export_feed_gaps": S.EXPORT_FEED_GAPS_SQL,
    "duplicate_deliveries": S.DUPLICATE_DELIVERIES_SQL,
    "lender_retention": S.LENDER_RETENTION_SQL,
    "lenders_funding_together": S.LENDERS_FUNDING_TOGETHER_SQL,
    "reconcile_loan_table": S.RECONCILE_LOAN_TABLE_SQL,
}


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    got = canon_rows(spark_rows(getattr(Q, name)(spark, tables)))
    want = canon_rows(duckdb_rows(tables, REFERENCE_SQL[name]))
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
