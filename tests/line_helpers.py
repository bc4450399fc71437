"""Small inputs and row comparison for the tests."""

from __future__ import annotations

from pathlib import Path


def lines_df(spark, lines: list[str]):
    """A DataFrame of data lines, one column ``line``, in the given order."""
    return spark.createDataFrame([(s,) for s in lines], "line string")


def line_table(spark, files: dict[str, list[str]]):
    """A line table (file, line_no, line, landed_at) from ``{file: [lines]}``."""
    from datetime import datetime

    rows = []
    for k, (name, lines) in enumerate(files.items()):
        landed = datetime(2025, 1, 1 + k)
        rows.extend((name, i + 1, text, landed) for i, text in enumerate(lines))
    return spark.createDataFrame(rows, "file string, line_no bigint, line string, landed_at timestamp")


def write_file(path: Path, lines: list[str], eol: str = "\n", final_eol: bool = True) -> None:
    """Write ``lines`` to ``path``, compressed by its extension (.gz, .bz2, else plain)."""
    import bz2
    import gzip

    text = eol.join(lines) + (eol if final_eol else "")
    data = text.encode("utf-8")
    path.parent.mkdir(parents=True, exist_ok=True)
    if path.suffix == ".gz":
        data = gzip.compress(data)
    elif path.suffix == ".bz2":
        data = bz2.compress(data)
    path.write_bytes(data)


TABLES = ("loan_lines", "lender_lines", "loan_table", "lender_count_table")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    """Rows of ``sql`` run by DuckDB over the Parquet tables of ``tables_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _canon(value):
    import math
    from datetime import datetime, timezone

    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.12g}")
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v) for v in value)
    if hasattr(value, "tolist"):
        return _canon(value.tolist())
    return value


def canon_rows(rows):
    """A multiset of rows with floats rounded to 12 digits and NaN/inf as text."""
    from collections import Counter

    return Counter(tuple(_canon(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    table = df.toArrow()
    columns = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return list(zip(*columns)) if columns else []
