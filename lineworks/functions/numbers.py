"""Strict number recognition for text amounts.

A field is a number when it is: optional ASCII spaces, an optional sign, then ASCII
digits with an optional point and optional exponent, or ``inf``, ``infinity`` or
``nan`` in any case, then optional ASCII spaces.  Everything else is not a number:
empty text, ``n/a``, ``10d`` (a Java literal suffix), ``1_000``, ``1,000``, ``$25``,
hex floats and non-ASCII digits.

``try_cast`` alone is not enough: it accepts ``10d`` and hex floats and refuses
``-nan``, so the pattern decides and the cast only supplies the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"(?i)^ *[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf(?:inity)?|nan) *\z"


def is_number(text: Column) -> Column:
    """True when ``text`` is a number under the rules above; false for NULL."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def to_double(text: Column) -> Column:
    """The nearest double of a number field, NULL when the field is not a number.

    Spark's cast reads every accepted form except a signed ``nan``; that one is NaN.
    """
    return F.when(
        is_number(text),
        F.coalesce(F.trim(text).try_cast("double"), F.lit(float("nan"))),
    )
