"""Surrogate keys without a global sort.

``row_number()`` over the whole table runs in one task. Instead rows are
spread over hash buckets within each ordering group (for example a refresh
time); a tiny aggregate of (group, bucket) counts gives each bucket its
offset, and rows are numbered within their bucket in parallel. Keys are dense,
unique, deterministic, and increase with the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one (group, bucket) are numbered by one window task: 256 buckets keep
# a first load of tens of millions of versions at about 100k rows per task.
DEFAULT_BUCKETS = 256


def assign_surrogate_keys(df: DataFrame, key_cols: Sequence[str], out_col: str = "tech_id", group: Column | None = None,
                          start: int | Column = 0, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out_col`` = start + 1, start + 2, ... ordered by (group, bucket, key).

    ``group`` must be a number (e.g. ``unix_micros(valid_from)``); keys of a
    later group are always larger than keys of an earlier one. The offsets
    table has one row per non-empty (group, bucket), at most
    ``distinct groups x buckets`` rows; adaptive execution broadcasts it when
    its measured size allows and joins by shuffle otherwise.
    """
    g = group if group is not None else F.lit(0)
    staged = df.withColumn("_grp", g.cast("long")).withColumn(
        "_bkt", F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets)))
    counts = staged.groupBy("_grp", "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    # A window without partitioning over the small counts table only.
    offsets = counts.withColumn(
        "_base", F.sum("_n").over(Window.orderBy("_grp", "_bkt").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_grp", "_bkt", F.coalesce(F.col("_base"), F.lit(0)).alias("_base"))
    numbered = staged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_grp", "_bkt").orderBy(*[F.col(c) for c in key_cols])))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = numbered.join(offsets, ["_grp", "_bkt"]).withColumn(
        out_col, (start_col + F.col("_base") + F.col("_rn")).cast("long"))
    return out.drop("_grp", "_bkt", "_rn", "_base")
