"""Text predicates under the warehouse's comparison rules.

The source database compares text ignoring case and trailing spaces but not
leading spaces. Rather than relying on collations inside joins and hash
aggregates, jobs compare, join and group on an explicit normalised key,
``lower(rtrim(x))``, and keep the original spelling alongside it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci_key(c) -> Column:
    """Comparison key: lower-cased, trailing spaces removed, leading kept."""
    return F.lower(F.rtrim(_c(c)))


def is_present(c) -> Column:
    """Not null and not empty or only spaces."""
    c = _c(c)
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def longer_than(c, n: int) -> Column:
    """True when the text is longer than ``n`` characters (null-safe: false)."""
    return F.coalesce(F.length(_c(c)) > F.lit(n), F.lit(False))
