"""Key-and-list lines: ``1000123,[name1, name2, name3]``.

Lines are split at every comma; quotes and brackets do not protect commas.  The first
piece is the key and the other pieces are the list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a list piece when cleaning it.
PIECE_TRIM_CHARS = ' \t[]"'


def trimmed(text: Column) -> Column:
    """``text`` without ASCII white space at either end."""
    return F.btrim(text, F.lit(" \t\n\v\f\r"))


def pieces(line: Column) -> Column:
    """All comma-separated pieces of ``line``, empty ones kept."""
    return F.split(line, ",", -1)


def list_key(line: Column) -> Column:
    """The first piece, as is ('' for a blank line)."""
    return F.substring_index(line, ",", 1)


def list_members(line: Column) -> Column:
    """The pieces after the first, untrimmed; empty for a line without a comma."""
    p = pieces(line)
    return F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0)))


def member_count(line: Column) -> Column:
    """Number of pieces after the first, which equals the number of commas."""
    return (F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))).cast("long")


def _regex_class(chars: str) -> str:
    return "".join("\\" + c if c in "[]\\^-" else c for c in chars)


_TRIM = _regex_class(PIECE_TRIM_CHARS)
# One list piece (from the line start or a comma): trim characters skipped, then the
# name up to its last character that is neither a comma nor a trim character.  A
# piece made only of trim characters does not match, so it yields no name.
CLEAN_NAME_PATTERN = f"(?:^|,)[{_TRIM}]*+([^,]*[^,{_TRIM}])"


def _after_key(line: Column) -> Column:
    """The text after the first comma; '' when there is none (NULL stays NULL)."""
    pos = F.instr(line, ",")
    return F.when(pos > 0, F.substr(line, pos + 1)).when(pos == 0, F.lit(""))


def clean_members(line: Column) -> Column:
    """Cleaned, non-empty pieces after the first, in order, repeats kept.

    Equal to trimming ``PIECE_TRIM_CHARS`` off every piece and dropping empty ones, but
    done by one regular-expression scan, which stays inside generated code (array
    lambdas are evaluated row by row outside it).
    """
    return F.regexp_extract_all(_after_key(line), F.lit(CLEAN_NAME_PATTERN), F.lit(1))


def clean_member_count(line: Column) -> Column:
    return F.size(clean_members(line)).cast("long")


def trimmed_key(line: Column) -> Column:
    """The first piece without white space at either end."""
    return trimmed(list_key(line))
