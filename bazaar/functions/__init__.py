"""Column expressions shared by all jobs; built only from Spark built-ins."""

from bazaar.functions.text import ci_key, is_present, longer_than
from bazaar.functions.numbers import plain_decimal, integer_numeral, PLAIN_DECIMAL, INTEGER_NUMERAL
from bazaar.functions.times import epoch_seconds_floor, utc_midnight_after, tick_end, months_before

__all__ = [
    "ci_key",
    "is_present",
    "longer_than",
    "plain_decimal",
    "integer_numeral",
    "PLAIN_DECIMAL",
    "INTEGER_NUMERAL",
    "epoch_seconds_floor",
    "utc_midnight_after",
    "tick_end",
    "months_before",
]
