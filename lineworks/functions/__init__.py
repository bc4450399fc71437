"""Column expressions (all JVM-side built-ins)."""

from lineworks.functions.csv import csv_fields, field_at, raw_field_tokens, unquote_token
from lineworks.functions.lists import (
    clean_member_count,
    clean_members,
    list_key,
    list_members,
    member_count,
    trimmed_key,
)
from lineworks.functions.numbers import NUMBER_PATTERN, is_number, to_double
from lineworks.functions.text import format_lender_line, format_loan_line, plain_decimal

__all__ = [
    "NUMBER_PATTERN",
    "clean_member_count",
    "clean_members",
    "csv_fields",
    "field_at",
    "format_lender_line",
    "format_loan_line",
    "is_number",
    "list_key",
    "list_members",
    "member_count",
    "plain_decimal",
    "raw_field_tokens",
    "to_double",
    "trimmed_key",
    "unquote_token",
]
