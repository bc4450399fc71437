"""CSV field splitting as JVM-side column expressions.

Dialect: fields are separated by commas.  A field that *opens* with a double quote
runs to the next quote that is not doubled (``""`` stands for one quote), or to the
end of the line when the quote is never closed; whatever follows the closing quote up
to the next comma is kept literally.  Everything else is literal: backslashes,
quotes inside unquoted fields, non-ASCII text.  Nothing is trimmed.  An empty line
has no fields.

The splitting is one ``regexp_extract_all`` per line.  The patterns use possessive
quantifiers and an unrolled loop for doubled quotes, so a description thousands of
characters long is scanned iteratively (no regex backtracking or deep recursion).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field plus its separator.  The look-behind pins every match to the start of the
# line or the character after a comma, so empty fields (",,") are matched and no
# spurious empty field is produced after the last one.
FIELD_TOKEN_PATTERN = (
    r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+)?+|[^,]*+)(?:,|\z)'
)

# A raw token whose opening quote is never closed: it runs to the end of the line.
UNCLOSED_TOKEN_PATTERN = r'(?s)\A"[^"]*+(?:""[^"]*+)*+\z'

# A raw quoted token: group 1 is the quoted text (quotes still doubled), group 2 the
# literal rest after the closing quote.
QUOTED_TOKEN_PATTERN = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)"?+(.*+)\z'


def _lit(value: str) -> Column:
    return F.lit(value)


def scan_field_tokens(line: Column) -> Column:
    """The single regular-expression scan of ``line``; see ``complete_tokens``."""
    return F.regexp_extract_all(line, _lit(FIELD_TOKEN_PATTERN), F.lit(1))


def complete_tokens(tokens: Column) -> Column:
    """Raw field tokens from the result of ``scan_field_tokens``.

    The scan yields one token too many in two cases, and the last one is dropped: an
    empty line (exactly one empty token, but a line with no fields), and a line whose
    unclosed quote swallows a final comma (the look-behind sees that comma and adds
    an empty field).  An unclosed token always runs to the end of the line, so any
    token after one is that extra field.  Only the token array is inspected, with the
    cheap tests first, so the line is not scanned again.
    """
    n = F.size(tokens)
    last, before = F.get(tokens, n - 1), F.get(tokens, n - 2)
    extra = ((n == 1) & (last == _lit(""))) | (
        (n >= 2)
        & (last == _lit(""))
        & before.endswith(_lit(","))
        & before.rlike(UNCLOSED_TOKEN_PATTERN)
    )
    return F.when(extra, F.slice(tokens, 1, n - 1)).otherwise(tokens)


def raw_field_tokens(line: Column) -> Column:
    """ARRAY<STRING> of raw field tokens (quotes not yet removed)."""
    return complete_tokens(scan_field_tokens(line))


def unquote_token(token: Column) -> Column:
    """Value of one raw token: enclosing quotes dropped, doubled quotes undoubled."""
    inner = F.regexp_extract(token, QUOTED_TOKEN_PATTERN, 1)
    rest = F.regexp_extract(token, QUOTED_TOKEN_PATTERN, 2)
    return F.when(token.startswith('"'), F.concat(F.replace(inner, _lit('""'), _lit('"')), rest)).otherwise(
        token
    )


def fields_of_tokens(tokens: Column) -> Column:
    """ARRAY<STRING> of field values from raw tokens."""
    return F.transform(tokens, unquote_token)


def csv_fields(line: Column) -> Column:
    """ARRAY<STRING> of all field values of ``line``."""
    return fields_of_tokens(raw_field_tokens(line))


def field_at(tokens: Column, position: int) -> Column:
    """Value of field ``position`` (0-based) from raw tokens; NULL when absent."""
    return unquote_token(F.get(tokens, position))
