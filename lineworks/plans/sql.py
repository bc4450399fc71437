"""Reference SQL for the named queries, in DuckDB's dialect.

Each constant states, over the line tables registered as views under their own
names (``loan_lines``, ``lender_lines``, ``loan_table``, ``lender_count_table``),
what the Spark query of the same name returns.  The tests run both and compare.
The SQL is written independently of the Spark expressions: fields are found with
RE2 patterns that require a comma after every field (one is appended to the line),
instead of the look-behind patterns the Spark side uses.
"""

from __future__ import annotations

# The strict number rule: optional spaces, sign, digits with optional point and
# exponent, or inf / infinity / nan in any case.
_NUMBER_RE = r"(?i) *[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf(?:inity)?|nan) *"
_QUOTED_RE = r'^"((?:[^"]|"")*)"?(.*)$'


def _unquote(token: str) -> str:
    return (
        f"CASE WHEN starts_with({token}, '\"') THEN "
        f"replace(regexp_extract({token}, '{_QUOTED_RE}', 1), '\"\"', '\"') || regexp_extract({token}, '{_QUOTED_RE}', 2) "
        f"ELSE {token} END"
    )


def _number(field: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({field}, '{_NUMBER_RE}') THEN "
        f"CASE WHEN lower(trim({field})) IN ('nan', '+nan', '-nan') THEN 'NaN'::DOUBLE "
        f"ELSE CAST(trim({field}) AS DOUBLE) END END"
    )


def _data_lines(table: str, columns: str = "file, line_no, landed_at") -> str:
    return (
        f"SELECT {columns}, regexp_replace(line, '\\r$', '') AS line "
        f"FROM {table} WHERE line_no <> 1"
    )


_FIELDS = (
    "list_transform(CASE WHEN line = '' THEN []::VARCHAR[] ELSE "
    "regexp_extract_all(line || ',', '(\"(?:[^\"]|\"\")*\"?[^,]*|[^,]*),', 1) END, "
    f"lambda t: {_unquote('t')})"
)

# Every data line of loan_lines with its fields, typed values and kept flag.
PARSED_LOAN_LINES_SQL = f"""
WITH data AS ({_data_lines('loan_lines')}),
split AS (SELECT *, {_FIELDS} AS fields FROM data)
SELECT file, line_no, landed_at, line, fields,
       fields[1] AS c0, fields[6] AS c5, fields[7] AS c6, fields[8] AS c7,
       {_number('fields[6]')} AS funded_amount,
       {_number('fields[7]')} AS loan_amount,
       coalesce(len(fields) >= 8 AND regexp_full_match(fields[6], '{_NUMBER_RE}')
                AND regexp_full_match(fields[7], '{_NUMBER_RE}'), false) AS ok
FROM split
"""


def _from_parsed(select: str) -> str:
    return f"WITH parsed AS ({PARSED_LOAN_LINES_SQL}) {select}"


PARSE_CSV_LINES_SQL = _from_parsed("SELECT line, fields FROM parsed")
LOAN_FIELDS_BY_POSITION_SQL = _from_parsed("SELECT c0, c5, c6, c7 FROM parsed")
CAST_AMOUNTS_SQL = _from_parsed("SELECT c0 AS loan_id, funded_amount, loan_amount FROM parsed")
CLEAN_LOANS_SQL = _from_parsed(
    "SELECT c0 AS loan_id, funded_amount, loan_amount, c7 AS status FROM parsed WHERE ok"
)
CLEAN_LOANS_WITH_SOURCE_SQL = _from_parsed(
    "SELECT c0 AS loan_id, funded_amount, loan_amount, c7 AS status, file, line_no, landed_at "
    "FROM parsed WHERE ok"
)
REJECTED_PREVIEWS_SQL = _from_parsed("SELECT substring(line, 1, 40) AS preview FROM parsed WHERE NOT ok")
COUNT_PARSE_ERRORS_SQL = _from_parsed("SELECT count(*) FILTER (WHERE NOT ok)::BIGINT AS num_parse_errors FROM parsed")
LOAN_QUARANTINE_SQL = _from_parsed("SELECT file, line_no, line, landed_at FROM parsed WHERE NOT ok")
PARSE_ERRORS_BY_FILE_SQL = _from_parsed(
    "SELECT f.file, count(p.line)::BIGINT AS data_lines, "
    "count(*) FILTER (WHERE p.ok)::BIGINT AS kept, count(*) FILTER (WHERE NOT p.ok)::BIGINT AS rejected "
    "FROM (SELECT DISTINCT file FROM loan_lines) f LEFT JOIN parsed p ON p.file = f.file GROUP BY f.file"
)
LOAN_TOTALS_BY_STATUS_SQL = _from_parsed(
    "SELECT c7 AS status, count(*)::BIGINT AS loans, sum(funded_amount) AS funded_total, "
    "sum(loan_amount) AS loan_total FROM parsed WHERE ok GROUP BY c7"
)
LOAN_FUNDING_GAPS_SQL = (
    f"WITH loans AS ({CLEAN_LOANS_SQL}), flagged AS (SELECT *, "
    "(isfinite(funded_amount) AND isfinite(loan_amount)) AS finite FROM loans) "
    "SELECT status, count(*)::BIGINT AS loans, "
    "count(*) FILTER (WHERE finite AND funded_amount < loan_amount)::BIGINT AS underfunded, "
    "coalesce(sum(loan_amount - funded_amount) FILTER (WHERE finite AND funded_amount < loan_amount), 0.0) "
    "AS shortfall, count(*) FILTER (WHERE NOT finite)::BIGINT AS non_finite FROM flagged GROUP BY status"
)
LOAN_FUNDING_BY_LANDING_DAY_SQL = _from_parsed(
    "SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_day, c7 AS status, count(*)::BIGINT AS loans, "
    "sum(funded_amount) AS funded_total, sum(loan_amount) AS loan_total FROM parsed WHERE ok GROUP BY 1, 2"
)
REPEATED_LOAN_IDS_SQL = _from_parsed(
    "SELECT loan_id, sum(n)::BIGINT AS lines, count(*)::BIGINT AS variants FROM ("
    "SELECT c0 AS loan_id, count(*) AS n FROM parsed WHERE ok "
    "GROUP BY c0, funded_amount, loan_amount, c7) GROUP BY loan_id HAVING sum(n) >= 2"
)

LOAN_STATUS_HISTORY_SQL = (
    f"WITH loans AS ({CLEAN_LOANS_WITH_SOURCE_SQL}), ranked AS (SELECT *, "
    "row_number() OVER (PARTITION BY loan_id, status ORDER BY landed_at, file, line_no) AS r_first, "
    "row_number() OVER (PARTITION BY loan_id, status ORDER BY landed_at DESC, file DESC, line_no DESC) AS r_last, "
    "count(*) OVER (PARTITION BY loan_id, status) AS lines, "
    "count(*) OVER (PARTITION BY loan_id) AS id_lines FROM loans) "
    "SELECT f.loan_id, f.status, f.lines::BIGINT AS lines, f.landed_at AS first_landed_at, f.file AS first_file, "
    "f.line_no AS first_line_no, l.landed_at AS last_landed_at, l.file AS last_file, l.line_no AS last_line_no "
    "FROM ranked f JOIN ranked l ON f.loan_id = l.loan_id AND f.status = l.status AND l.r_last = 1 "
    "WHERE f.r_first = 1 AND f.id_lines >= 2"
)

# Lender lines: split at every comma.
_LENDER_DATA = f"WITH data AS ({_data_lines('lender_lines')}), pieces AS (SELECT *, string_split(line, ',') AS p FROM data)"
_CLEAN_PIECES = "list_filter(list_transform(p[2:], lambda x: trim(x, ' \t[]\"')), lambda x: x <> '')"

SPLIT_KEY_LIST_SQL = f"{_LENDER_DATA} SELECT p[1] AS loan_id, p[2:] AS lenders FROM pieces"
LENDER_COUNTS_SQL = f"{_LENDER_DATA} SELECT p[1] AS loan_id, (len(p) - 1)::BIGINT AS total_lenders FROM pieces"
LENDER_COUNTS_CLEAN_SQL = (
    f"{_LENDER_DATA} SELECT p[1] AS loan_id, len({_CLEAN_PIECES})::BIGINT AS total_lenders FROM pieces"
)
LENDER_LIST_MEMBERS_SQL = (
    f"{_LENDER_DATA} SELECT trim(p[1]) AS loan_id, unnest({_CLEAN_PIECES}) AS lender FROM pieces"
)
LOAN_LENDER_TOTALS_SQL = (
    f"{_LENDER_DATA} SELECT trim(p[1]) AS loan_id, count(*)::BIGINT AS lines, "
    "sum(len(p) - 1)::BIGINT AS total_lenders FROM pieces GROUP BY trim(p[1])"
)
TOP_LENDERS_SQL = (
    f"{_LENDER_DATA}, names AS (SELECT unnest({_CLEAN_PIECES}) AS lender FROM pieces), "
    "counted AS (SELECT lender, count(*)::BIGINT AS entries FROM names GROUP BY lender) "
    "SELECT row_number() OVER (ORDER BY entries DESC, lender)::BIGINT AS rank, lender, entries "
    "FROM counted ORDER BY entries DESC, lender LIMIT 20"
)
LOANS_WITH_LENDER_TOTALS_SQL = (
    f"WITH loans AS ({CLEAN_LOANS_SQL}), "
    f"ldata AS ({_data_lines('lender_lines')}), "
    "totals AS (SELECT trim(split_part(line, ',', 1)) AS k, "
    "sum(length(line) - length(replace(line, ',', '')))::BIGINT AS t FROM ldata GROUP BY 1) "
    "SELECT l.loan_id, l.funded_amount, l.loan_amount, l.status, coalesce(t.t, 0)::BIGINT AS total_lenders "
    "FROM loans l LEFT JOIN totals t ON trim(l.loan_id) = t.k"
)

LENDER_COUNTS_BY_FILE_SQL = (
    "WITH l AS (SELECT file, line_no, regexp_replace(line, '\\r$', '') AS line FROM lender_lines) "
    "SELECT file, count(*) FILTER (WHERE line_no <> 1)::BIGINT AS data_lines, "
    "count(DISTINCT trim(split_part(line, ',', 1))) FILTER (WHERE line_no <> 1)::BIGINT AS loan_ids, "
    "coalesce(sum(length(line) - length(replace(line, ',', ''))) FILTER (WHERE line_no <> 1), 0)::BIGINT "
    "AS lender_pieces FROM l GROUP BY file"
)
LOANS_WITHOUT_LENDER_LIST_SQL = (
    f"WITH loans AS ({CLEAN_LOANS_SQL}), "
    f"ldata AS ({_data_lines('lender_lines')}), "
    "keys AS (SELECT DISTINCT trim(split_part(line, ',', 1)) AS k FROM ldata) "
    "SELECT l.loan_id, l.funded_amount, l.loan_amount, l.status FROM loans l "
    "WHERE NOT EXISTS (SELECT 1 FROM keys WHERE keys.k = trim(l.loan_id))"
)
LENDER_LOAN_REACH_SQL = (
    f"{_LENDER_DATA}, names AS (SELECT trim(p[1]) AS loan_id, unnest({_CLEAN_PIECES}) AS lender FROM pieces) "
    "SELECT lender, count(*)::BIGINT AS entries, count(DISTINCT loan_id)::BIGINT AS loans "
    "FROM names GROUP BY lender"
)

CONFORM_TO_SCHEMA_SQL = "SELECT loan_id, loan_amount, status FROM loan_table"

# The latest exported line of each loan id, with its country and sector.
LATEST_PLACES_SQL = _from_parsed(
    "SELECT c0 AS loan_id, funded_amount, loan_amount, fields[14] AS country_code, fields[12] AS sector_name "
    "FROM parsed WHERE ok QUALIFY row_number() OVER (PARTITION BY c0 ORDER BY landed_at DESC, file DESC, line_no DESC) = 1"
)
LOAN_TABLE_WITH_PLACES_SQL = (
    f"WITH latest AS ({LATEST_PLACES_SQL}) SELECT t.loan_id, t.funded_amount, t.loan_amount, t.status, "
    "l.country_code, l.sector_name FROM loan_table t LEFT JOIN latest l ON t.loan_id = l.loan_id"
)
COUNTRY_SECTOR_SUMMARY_SQL = (
    f"WITH latest AS (SELECT * REPLACE (coalesce(country_code, '') AS country_code, coalesce(sector_name, '') AS sector_name) "
    f"FROM ({LATEST_PLACES_SQL})), members AS ({LENDER_LIST_MEMBERS_SQL}), "
    "lenders AS (SELECT country_code, sector_name, count(DISTINCT lender) AS n FROM latest l "
    "JOIN members m ON trim(l.loan_id, E' \\t\\n\\v\\f\\r') = m.loan_id GROUP BY ALL) "
    "SELECT l.country_code, l.sector_name, count(*)::BIGINT AS loans, "
    "coalesce(sum(funded_amount) FILTER (isfinite(funded_amount)), 0.0) AS funded_total, "
    "coalesce(sum(loan_amount) FILTER (isfinite(loan_amount)), 0.0) AS loan_total, coalesce(any_value(n), 0)::BIGINT AS lenders "
    "FROM latest l LEFT JOIN lenders USING (country_code, sector_name) GROUP BY 1, 2"
)

POSTING_TRAFFIC_SQL = _from_parsed(
    "SELECT date_trunc('hour', try_strptime(fields[19], '%Y-%m-%dT%H:%M:%SZ')) AS posted_hour, "
    "coalesce(fields[14], '') AS country_code, count(DISTINCT c0)::BIGINT AS loans FROM parsed "
    "WHERE ok AND regexp_full_match(fields[19], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') "
    "AND try_strptime(fields[19], '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL GROUP BY 1, 2"
)

MONEY_RAISED_SQL = _from_parsed(
    ", changes AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, coalesce(fields[14], '') AS country_code, c0, "
    "funded_amount - coalesce(lag(funded_amount) OVER (PARTITION BY c0 ORDER BY landed_at, file, line_no), 0) AS change "
    "FROM parsed WHERE ok AND isfinite(funded_amount)) "
    "SELECT day, country_code, coalesce(sum(change) FILTER (change > 0), 0.0) AS raised, "
    "coalesce(-sum(change) FILTER (change < 0), 0.0) AS withdrawn, count(DISTINCT c0) FILTER (change > 0)::BIGINT AS loans "
    "FROM changes WHERE change <> 0 GROUP BY 1, 2"
)

LOANS_MERGE_LATEST_SQL = (
    f"WITH new AS ({CLEAN_LOANS_WITH_SOURCE_SQL}), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY loan_id "
    "ORDER BY landed_at DESC, file DESC, line_no DESC) AS r FROM new) "
    "SELECT loan_id, funded_amount, loan_amount, status FROM ranked WHERE r = 1 "
    "UNION ALL SELECT loan_id, funded_amount, loan_amount, status FROM loan_table "
    "WHERE loan_id NOT IN (SELECT loan_id FROM new)"
)

RECONCILE_LOAN_TABLE_SQL = (
    f"WITH new AS ({CLEAN_LOANS_WITH_SOURCE_SQL}), "
    "latest AS (SELECT * FROM new QUALIFY row_number() OVER (PARTITION BY loan_id "
    "ORDER BY landed_at DESC, file DESC, line_no DESC) = 1), "
    "counted AS (SELECT coalesce(t.loan_id, l.loan_id) AS loan_id, l.loan_id IS NOT NULL AS exported, "
    "count(t.here)::BIGINT AS table_rows, "
    "count(t.here) FILTER (l.loan_id IS NOT NULL AND t.funded_amount IS NOT DISTINCT FROM l.funded_amount "
    "AND t.loan_amount IS NOT DISTINCT FROM l.loan_amount AND t.status IS NOT DISTINCT FROM l.status)::BIGINT AS agreeing_rows, "
    "any_value(l.funded_amount) AS funded_amount, any_value(l.loan_amount) AS loan_amount, any_value(l.status) AS status "
    "FROM (SELECT *, 1 AS here FROM loan_table) t FULL JOIN latest l ON t.loan_id = l.loan_id GROUP BY 1, 2) "
    "SELECT loan_id, CASE WHEN NOT exported THEN 'unknown' WHEN table_rows = 0 THEN 'missing' "
    "WHEN agreeing_rows = 0 THEN 'outdated' ELSE 'mixed' END AS finding, table_rows, agreeing_rows, "
    "funded_amount, loan_amount, status FROM counted WHERE NOT exported OR table_rows = 0 OR agreeing_rows < table_rows"
)

EXPORT_FEED_GAPS_SQL = (
    "WITH lines AS (SELECT 'loans' AS feed, CAST(timezone('UTC', landed_at) AS DATE) AS day, line_no FROM loan_lines "
    "UNION ALL SELECT 'lenders', CAST(timezone('UTC', landed_at) AS DATE), line_no FROM lender_lines), "
    "calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM lines), "
    "empty AS (SELECT feed, day FROM (VALUES ('loans'), ('lenders')) f(feed), calendar "
    "EXCEPT SELECT feed, day FROM lines WHERE line_no <> 1), "
    "runs AS (SELECT feed, day, day - CAST(row_number() OVER (PARTITION BY feed ORDER BY day) AS INTEGER) AS run FROM empty) "
    "SELECT feed, min(day) AS first_day, max(day) AS last_day, count(*)::BIGINT AS days FROM runs GROUP BY feed, run"
)

LOANS_TO_TABLE_SQL = (
    f"SELECT loan_id, funded_amount, loan_amount, status FROM loan_table UNION ALL "
    f"SELECT loan_id, funded_amount, loan_amount, status FROM ({CLEAN_LOANS_SQL})"
)
LOANS_STREAM_TO_TABLE_SQL = LOANS_TO_TABLE_SQL
LENDER_COUNTS_TO_TABLE_SQL = (
    f"SELECT loan_id, total_lenders FROM lender_count_table UNION ALL "
    f"SELECT loan_id, total_lenders FROM ({LENDER_COUNTS_SQL})"
)
LENDER_COUNTS_STREAM_TO_TABLE_SQL = LENDER_COUNTS_TO_TABLE_SQL

SCAN_TEXT_LINES_SQL = "SELECT regexp_replace(line, '\\r$', '') AS line FROM loan_lines"
SCAN_SKIP_HEADER_SQL = f"SELECT line FROM ({_data_lines('loan_lines')})"


# Plain decimal text of a double: the shortest round-trip digits (DuckDB's own
# rendering), written out without an exponent and with at least one fraction digit.
def plain_decimal_sql(x: str) -> str:
    text = f"CAST({x} AS VARCHAR)"
    pat = r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:e([+-]?[0-9]+))?$"
    sign = f"regexp_extract({text}, '{pat}', 1)"
    digits = f"(regexp_extract({text}, '{pat}', 2) || regexp_extract({text}, '{pat}', 3))"
    int_len = f"length(regexp_extract({text}, '{pat}', 2))"
    exp = f"coalesce(TRY_CAST(regexp_extract({text}, '{pat}', 4) AS INTEGER), 0)"
    lead = f"(length({digits}) - length(ltrim({digits}, '0')))"
    core = f"rtrim(ltrim({digits}, '0'), '0')"
    point = f"({int_len} + {exp} - {lead})"
    n = f"length({core})"
    body = (
        f"CASE WHEN {n} = 0 THEN '0.0' "
        f"WHEN {point} <= 0 THEN '0.' || repeat('0', -{point}) || {core} "
        f"WHEN {point} >= {n} THEN {core} || repeat('0', {point} - {n}) || '.0' "
        f"ELSE substring({core}, 1, {point}) || '.' || substring({core}, {point} + 1) END"
    )
    return (
        f"CASE WHEN {text} IN ('nan', '-nan') THEN 'nan' WHEN {x} = 'inf'::DOUBLE THEN 'inf' "
        f"WHEN {x} = '-inf'::DOUBLE THEN '-inf' ELSE {sign} || {body} END"
    )


FORMAT_LOAN_LINES_SQL = (
    "SELECT 'loan: ' || loan_id || ', amount: ' || "
    + plain_decimal_sql("funded_amount")
    + " || ', funded: ' || "
    + plain_decimal_sql("loan_amount")
    + " || ', status: ' || status AS line FROM loan_table"
)
FORMAT_LENDER_LINES_SQL = (
    "SELECT 'loan_id: ' || loan_id || ' total_lenders: ' || CAST(total_lenders AS VARCHAR) AS line "
    "FROM lender_count_table"
)
LOANS_TO_TEXT_SQL = (
    f"WITH loans AS ({CLEAN_LOANS_SQL}) SELECT 'loan: ' || loan_id || ', amount: ' || "
    + plain_decimal_sql("funded_amount")
    + " || ', funded: ' || "
    + plain_decimal_sql("loan_amount")
    + " || ', status: ' || status AS line FROM loans"
)
LENDER_COUNTS_TO_TEXT_SQL = (
    f"SELECT 'loan_id: ' || loan_id || ' total_lenders: ' || CAST(total_lenders AS VARCHAR) AS line "
    f"FROM ({LENDER_COUNTS_SQL})"
)

LOAN_VERSIONS_SQL = (
    f"WITH new AS ({CLEAN_LOANS_WITH_SOURCE_SQL}), "
    "arrivals AS (SELECT * FROM new QUALIFY row_number() OVER (PARTITION BY loan_id, landed_at ORDER BY file DESC, line_no DESC) = 1), "
    "marked AS (SELECT *, row_number() OVER w = 1 OR funded_amount IS DISTINCT FROM lag(funded_amount) OVER w "
    "OR loan_amount IS DISTINCT FROM lag(loan_amount) OVER w OR status IS DISTINCT FROM lag(status) OVER w AS starts "
    "FROM arrivals WINDOW w AS (PARTITION BY loan_id ORDER BY landed_at)) "
    "SELECT loan_id, landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY loan_id ORDER BY landed_at) AS valid_to, "
    "funded_amount, loan_amount, status FROM marked WHERE starts"
)

_MEMBERS_SQL = f"{_LENDER_DATA} SELECT trim(p[1]) AS loan_id, landed_at, unnest({_CLEAN_PIECES}) AS lender FROM pieces"

LENDERS_FUNDING_TOGETHER_SQL = (
    f"WITH members AS (SELECT DISTINCT loan_id, lender FROM ({_MEMBERS_SQL})), "
    "sizes AS (SELECT lender, count(*) AS n FROM members GROUP BY 1 HAVING count(*) >= 3), "
    "often AS (SELECT members.* FROM members JOIN sizes USING (lender)), shared AS (SELECT a.lender AS lender_a, b.lender AS lender_b, count(*)::BIGINT AS shared_loans "
    "FROM often a JOIN often b ON a.loan_id = b.loan_id AND a.lender < b.lender GROUP BY 1, 2 HAVING count(*) >= 3) "
    "SELECT lender_a, lender_b, shared_loans, (x.n + y.n - shared_loans)::BIGINT AS either_loans, "
    "shared_loans / (x.n + y.n - shared_loans) AS similarity FROM shared "
    "JOIN sizes x ON x.lender = lender_a JOIN sizes y ON y.lender = lender_b WHERE 5 * shared_loans >= x.n + y.n - shared_loans"
)

LENDER_RETENTION_SQL = (
    f"WITH joined AS (SELECT loan_id, lender, min(landed_at) AS first_at FROM ({_MEMBERS_SQL}) GROUP BY 1, 2), "
    "months AS (SELECT DISTINCT lender, CAST(date_trunc('month', timezone('UTC', first_at)) AS DATE) AS month FROM joined), "
    "began AS (SELECT lender, min(month) AS cohort_month FROM months GROUP BY 1), "
    "sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM began GROUP BY 1) "
    "SELECT cohort_month, date_diff('month', cohort_month, month)::BIGINT AS months_later, count(*)::BIGINT AS lenders, "
    "any_value(cohort_size) AS cohort_size FROM months JOIN began USING (lender) JOIN sizes USING (cohort_month) GROUP BY 1, 2"
)

#: Exact numbers, from which those of the sketches may differ by 5%.
DISTINCT_LENDERS_SQL = (
    f"WITH active AS (SELECT DISTINCT CAST(timezone('UTC', landed_at) AS DATE) AS day, lender FROM ({_MEMBERS_SQL})), "
    "days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM active) "
    "SELECT d.day, count(DISTINCT lender) FILTER (a.day = d.day)::DOUBLE AS lenders_1d, "
    "count(DISTINCT lender) FILTER (a.day > d.day - 7)::DOUBLE AS lenders_7d, count(DISTINCT lender)::DOUBLE AS lenders_30d "
    "FROM days d LEFT JOIN active a ON a.day BETWEEN d.day - 29 AND d.day GROUP BY 1"
)

POSTING_ANOMALIES_SQL = (
    f"WITH hours AS (SELECT posted_hour, count(DISTINCT loan_id)::BIGINT AS loans FROM ({_from_parsed('')}"
    "SELECT c0 AS loan_id, date_trunc('hour', try_strptime(fields[19], '%Y-%m-%dT%H:%M:%SZ')) AS posted_hour FROM parsed "
    "WHERE ok AND regexp_full_match(fields[19], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')) "
    "WHERE posted_hour IS NOT NULL GROUP BY 1), "
    "every AS (SELECT unnest(generate_series(min(posted_hour), max(posted_hour), INTERVAL 1 HOUR)) AS posted_hour, min(posted_hour) AS first FROM hours), "
    "filled AS (SELECT e.*, coalesce(loans, 0)::BIGINT AS loans FROM every e LEFT JOIN hours USING (posted_hour)), "
    "past AS (SELECT f.posted_hour, f.loans, list(p.loans) AS numbers, median(p.loans) AS usual FROM filled f LEFT JOIN filled p "
    "ON epoch(f.posted_hour) - epoch(p.posted_hour) BETWEEN 1 AND 8 * 604800 AND (epoch(f.posted_hour) - epoch(p.posted_hour)) % 604800 = 0 "
    "AND f.posted_hour >= f.first + INTERVAL 56 DAY GROUP BY 1, 2), "
    "spread AS (SELECT *, greatest(1, list_median(list_transform(numbers, lambda n: abs(n - usual)))) AS spread FROM past), "
    "judged AS (SELECT posted_hour, loans, usual::DOUBLE AS usual, CASE WHEN loans - usual > 5 * spread THEN 'high' "
    "WHEN usual - loans > 5 * spread THEN 'low' END AS alert FROM spread) SELECT * FROM judged WHERE loans > 0 OR alert IS NOT NULL"
)

_CONTENTS_SQL = (
    "SELECT '{0}' AS feed, file, min(landed_at) AS landed_at, count(*)::BIGINT AS lines, "
    "list((line_no, regexp_replace(line, '\\r$', '')) ORDER BY line_no) AS content FROM {1} GROUP BY file HAVING max(line_no) > 1"
)
DUPLICATE_DELIVERIES_SQL = (
    f"WITH files AS ({_CONTENTS_SQL.format('loans', 'loan_lines')} UNION ALL {_CONTENTS_SQL.format('lenders', 'lender_lines')}), "
    "firsts AS (SELECT *, first_value(file) OVER (PARTITION BY feed, content ORDER BY landed_at, file) AS original FROM files) "
    "SELECT feed, file, landed_at, original, lines FROM firsts WHERE file <> original"
)
