"""Top-1 per key without a sorting window.

A ``row_number() == 1`` window shuffles every row of a key to one task and
sorts it; a hot key then lands in a single task. Expressing "the row with the
greatest ordering key" as ``max_by(struct(row), struct(order))`` is an
ordinary aggregate: Spark combines it map-side before the shuffle, so a key
holding a third of all rows costs one small partial result per input task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def negate(c: Column | str, kind: str = "number") -> Column:
    """Negated ordering component, to break ties ascending under greatest-wins."""
    c = F.col(c) if isinstance(c, str) else c
    if kind == "time":
        return -F.unix_micros(c)
    if kind == "date":
        return -F.unix_date(c)
    return -c


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str] | None = None,
                 largest: bool = True) -> DataFrame:
    """One row per key: the row whose ``struct(*order)`` is greatest (or least).

    ``keys`` name existing columns. ``order`` should make the rows of one key
    distinct for a deterministic result. The output holds the key columns
    followed by ``columns`` (default: every other column of ``df``).
    """
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(f"`{c}`") for c in columns])
    ordering = F.struct(*order)
    pick = F.max_by(payload, ordering) if largest else F.min_by(payload, ordering)
    out = df.groupBy(*keys).agg(pick.alias("_row"))
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in columns])
