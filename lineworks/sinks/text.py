"""Text sink: one line per row, one file per task, in no set order."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text(lines: DataFrame, output_dir: str, overwrite: bool = False, compression: str | None = None) -> None:
    """Write a one-string-column DataFrame as text files under ``output_dir``.

    An existing ``output_dir`` is an error unless ``overwrite`` is set.  Every task
    writes its own file, so the write is as parallel as the plan; nothing is
    coalesced into one file.
    """
    if len(lines.columns) != 1:
        raise ValueError(f"text output needs exactly one column, got {lines.columns}")
    writer = lines.write.mode("overwrite" if overwrite else "errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(output_dir)
