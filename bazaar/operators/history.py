"""Type-2 slowly changing dimensions.

Two entry points share one definition of "changed":

* :func:`scd2_merge` applies one refresh: new keys get a first version; a
  key whose tracked values differ from its current version has that version
  closed at ``as_of`` and a new one opened; unchanged, absent and invalid keys
  stay as they are. A repeated refresh changes nothing, nor does one at a time
  before a key's current version began.
* :func:`scd2_backfill` rebuilds the whole history from every refresh's
  incoming rows in one pass, with windows per key instead of one job per
  refresh. It equals applying :func:`scd2_merge` refresh by refresh.

Text compares ignoring case and trailing spaces; a null on either side never
counts as a change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.text import ci_key
from bazaar.operators.keys import assign_surrogate_keys


def _cmp(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    return ci_key(F.col(c)) if isinstance(dtype, T.StringType) else F.col(c)


def _differs(a: Column, b: Column) -> Column:
    return F.coalesce(a != b, F.lit(False))


def any_differs(pairs: Sequence[tuple[Column, Column]]) -> Column:
    out = F.lit(False)
    for a, b in pairs:
        out = out | _differs(a, b)
    return out


def scd2_merge(history: DataFrame, incoming: DataFrame, key: str, tracked: Sequence[str], as_of,
               tech_id: str | None = None) -> DataFrame:
    """The history after one refresh at ``as_of``.

    ``incoming`` holds at most one row per key with the key and tracked
    columns. ``history`` holds the same columns plus ``valid_from``,
    ``valid_to``, ``is_current`` and, if ``tech_id`` is given, that key column.
    """
    as_of_col = F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of
    value_cols = [key, *tracked]
    cur = history.filter(F.col("is_current")).select(
        ci_key(key).alias("_k"), F.lit(True).alias("_known"), F.col("valid_from").alias("_since"),
        *[_cmp(history, c).alias(f"_cur_{i}") for i, c in enumerate(tracked)])
    inc = incoming.select(*value_cols).withColumn("_k", ci_key(key))
    joined = inc.join(cur, "_k", "left")
    differs = any_differs([(_cmp(incoming, c), F.col(f"_cur_{i}")) for i, c in enumerate(tracked)])
    is_new = F.col("_known").isNull()
    # Resolve the comparison once: both the versions to open and the keys to
    # close come from this one join.
    decided = joined.select(*value_cols, "_k", is_new.alias("_new"), (differs & (F.col("_since") < as_of_col)).alias("_chg")).filter(
        F.col("_new") | F.col("_chg"))
    closing = decided.filter(~F.col("_new")).select("_k", F.lit(True).alias("_close"))
    kept = history.withColumn("_k", ci_key(key)).join(closing, "_k", "left")
    close_now = F.coalesce(F.col("_close"), F.lit(False)) & F.col("is_current")
    kept = kept.withColumn("valid_to", F.when(close_now, as_of_col).otherwise(F.col("valid_to"))).withColumn(
        "is_current", F.when(close_now, F.lit(False)).otherwise(F.col("is_current"))).drop("_k", "_close")
    opened = decided.select(*value_cols).withColumns({
        "valid_from": as_of_col, "valid_to": F.lit(None).cast("timestamp"), "is_current": F.lit(True)})
    if tech_id is not None:
        start = history.agg(F.coalesce(F.max(tech_id), F.lit(0)).alias("m")).first()["m"]
        opened = assign_surrogate_keys(opened, [key], out_col=tech_id, start=int(start))
    return kept.unionByName(opened.select(*kept.columns))


def scd2_backfill(candidates: DataFrame, key: str, tracked: Sequence[str], time_col: str,
                  tech_id: str | None = None, key_col: str | None = None) -> DataFrame:
    """The full history from the incoming row of every refresh.

    ``candidates`` has one row per (key, refresh time ``time_col``) at which
    the key was delivered. A version opens at the first delivery and at every
    delivery that differs from the previous one; that previous delivery equals
    the then-current version (it either opened it or matched it). Each key's
    window holds at most one row per refresh, so no key can overload a task.
    ``key_col`` names a column already holding the normalised key (so a
    partitioning on it is reused instead of shuffling again).
    """
    keyed = candidates.withColumnRenamed(key_col, "_k") if key_col else candidates.withColumn("_k", ci_key(key))
    w = Window.partitionBy("_k").orderBy(time_col)
    pairs = [(_cmp(candidates, c), F.lag(_cmp(candidates, c)).over(w)) for c in tracked]
    first = F.lag(F.col(time_col)).over(w).isNull()
    versions = keyed.withColumn("_open", first | any_differs(pairs)).filter(F.col("_open"))
    wv = Window.partitionBy("_k").orderBy(time_col)
    out = versions.withColumn("valid_from", F.col(time_col)).withColumn(
        "valid_to", F.lead(F.col(time_col)).over(wv)).withColumn("is_current", F.col("valid_to").isNull())
    out = out.select(key, *tracked, "valid_from", "valid_to", "is_current")
    if tech_id is not None:
        out = assign_surrogate_keys(out, [key], out_col=tech_id, group=F.unix_micros("valid_from"))
        out = out.select(tech_id, key, *tracked, "valid_from", "valid_to", "is_current")
    return out


def versions_at(history: DataFrame, at) -> DataFrame:
    """Versions valid at ``at``: valid_from <= at < valid_to (open-ended when null)."""
    at_col = F.lit(at).cast("timestamp") if not isinstance(at, Column) else at
    return history.filter((F.col("valid_from") <= at_col) & (F.col("valid_to").isNull() | (F.col("valid_to") > at_col)))


def consecutive_changes(history: DataFrame, key: str, column: str, ci: bool = True) -> DataFrame:
    """Pairs of consecutive versions of a key whose ``column`` differs.

    Returns key, changed_at (the later version's valid_from), old_<column>,
    new_<column>. Windows are per key and hold one row per version.
    """
    w = Window.partitionBy(ci_key(key)).orderBy("valid_from")
    cmp = ci_key(column) if ci else F.col(column)
    out = history.select(
        key, "valid_from", F.lag(column).over(w).alias("_old"), F.col(column).alias("_new"),
        F.lag(cmp).over(w).alias("_old_cmp"), cmp.alias("_new_cmp"))
    return out.filter(F.col("_old_cmp").isNotNull() & (F.col("_old_cmp") != F.col("_new_cmp"))).select(
        key, F.col("valid_from").alias("changed_at"), F.col("_old").alias(f"old_{column}"),
        F.col("_new").alias(f"new_{column}"))
