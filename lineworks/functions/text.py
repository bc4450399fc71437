"""Report-line formatting.

Amounts are printed as plain decimals with the fewest significant digits that read
back to the same double, and at least one digit after the point: ``325.0``,
``1234.5``, ``10000000.0``, ``0.000015``.  NaN prints ``nan`` and infinities print
``inf`` and ``-inf``.

Spark renders a double with Java's ``Double.toString``.  From Java 19 on that is the
shortest round-trip form; older runtimes give a longer form for a few values (for
example ``9.999999999999999E22`` for 1e23).  Those values all print 16 or more digits,
or are subnormal, so for them the shortest form is searched explicitly: the value
is rendered with 1 to 17 significant digits and the first rendering that casts back
to the same double is taken.  Every step is a built-in
expression, so formatting stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# sign, integer digits, fraction digits, exponent of a rendered double
_DOUBLE_TEXT = r"^(-?)([0-9]+)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$"


def _significant_digits(text: Column) -> Column:
    mantissa = F.regexp_replace(F.regexp_replace(text, r"[eE].*$", ""), r"[-.]", "")
    return F.length(F.regexp_replace(mantissa, r"^0+", ""))


def _shortest_text(x: Column) -> Column:
    """A round-trip text of finite ``x`` with the fewest significant digits."""
    java = x.cast("string")
    # Renderings with 1 to 17 significant digits; the first that reads back wins.
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda d: F.printf(F.concat(F.lit("%."), d.cast("string"), F.lit("e")), x),
    )
    searched = F.coalesce(F.get(F.filter(candidates, lambda t: t.try_cast("double") == x), 0), java)
    needs_search = (_significant_digits(java) >= 16) | (
        (F.abs(x) < F.lit(2.2250738585072014e-308)) & (x != 0.0)
    )
    return F.when(needs_search, searched).otherwise(java)


def _plain_from_text(text: Column) -> Column:
    """A plain decimal (no exponent) from a finite double's rendered ``text``."""
    sign = F.regexp_extract(text, _DOUBLE_TEXT, 1)
    int_part = F.regexp_extract(text, _DOUBLE_TEXT, 2)
    frac_part = F.regexp_extract(text, _DOUBLE_TEXT, 3)
    exponent = F.coalesce(F.regexp_extract(text, _DOUBLE_TEXT, 4).try_cast("int"), F.lit(0))
    raw_digits = F.concat(int_part, frac_part)
    leading_zeros = F.length(raw_digits) - F.length(F.ltrim(raw_digits, F.lit("0")))
    digits = F.rtrim(F.ltrim(raw_digits, F.lit("0")), F.lit("0"))
    point = F.length(int_part) + exponent - leading_zeros
    n = F.length(digits)
    body = (
        F.when(n == 0, F.lit("0.0"))
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
    )
    return F.concat(sign, body)


def plain_decimal(x: Column) -> Column:
    """``x`` as a plain decimal string (no exponent); see the module docstring.

    Java already prints doubles between 1e-3 and 1e7 without an exponent, and a
    rendering of at most 16 characters holds at most 15 significant digits, so such
    texts are returned as they are, unless they end in a surplus zero (older runtimes
    print ``0.0020`` for 0.002).  Only the remaining values (exponent form, or 16
    or more digits) go through the shortest-digit search and the digit shifting; the
    searched text is bound once through a one-element array so the shifting steps
    reuse it instead of re-evaluating the search for every reference.
    """
    java = x.cast("string")
    already_plain = (
        (F.length(java) <= 16)
        & ~java.contains("E")
        & (java.endswith(".0") | ~java.endswith("0"))
    )
    rebuilt = F.get(F.transform(F.array(_shortest_text(x)), _plain_from_text), 0)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when(already_plain, java)
        .otherwise(rebuilt)
    )


def format_loan_line(loan_id: Column, funded_amount: Column, loan_amount: Column, status: Column) -> Column:
    """``loan: A, amount: B, funded: C, status: D`` with B the funded amount and C the loan amount."""
    return F.concat(
        F.lit("loan: "), loan_id,
        F.lit(", amount: "), plain_decimal(funded_amount),
        F.lit(", funded: "), plain_decimal(loan_amount),
        F.lit(", status: "), status,
    )


def format_lender_line(loan_id: Column, total_lenders: Column) -> Column:
    """``loan_id: K total_lenders: N``."""
    return F.concat(
        F.lit("loan_id: "), loan_id, F.lit(" total_lenders: "), total_lenders.cast("long").cast("string")
    )
