"""Guarded numeric parsing of text fields.

Spark's casts accept more than the warehouse allows (``'1e2'`` becomes 100,
``'3.0'`` an integer), so each cast is guarded by a pattern for the accepted
spelling. Casting text to ``decimal(18,2)`` rounds half-up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings, checked after removing surrounding spaces:
# a plain decimal is an optional sign, digits, and optionally a point and digits;
# an integer numeral is an optional sign and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_NUMERAL = r"^[+-]?[0-9]+\z"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c, precision: int = 18, scale: int = 2) -> Column:
    """Text to ``decimal(precision, scale)`` rounded half-up; null unless plain."""
    t = F.trim(_c(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def integer_numeral(c) -> Column:
    """Text to int; null unless an integer numeral that fits."""
    t = F.trim(_c(c))
    return F.when(t.rlike(INTEGER_NUMERAL), t.try_cast("int"))
