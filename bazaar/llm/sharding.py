"""Reproducible global shuffle of rows into shards."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows are numbered within so many hash buckets; their sizes are the only
# global state, so this also bounds the table of offsets.
BUCKETS = 8192
ROUNDS = 6


def _mixed(values: np.ndarray, key: int) -> np.ndarray:
    """A keyed 64-bit finaliser (multiply and shift), the round function's randomness."""
    x = values.astype(np.uint64) + np.uint64(key)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _keys(seed: int) -> list[int]:
    return [(seed * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03) % 2**64 for r in range(1, ROUNDS + 1)]


def permute(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Where each row number in [0, total) goes in the shuffled order; a permutation of [0, total).

    A Feistel network over the least square that holds ``total``; numbers that
    land outside [0, total) walk on along their cycle until they are back.
    """
    side = np.uint64(max(1, math.isqrt(max(total, 1) - 1) + 1))
    out, walking = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(walking):
        left, right = np.divmod(out[walking], side)
        for key in _keys(seed):
            left, right = right, (left + _mixed(right, key) % side) % side
        out[walking] = left * side + right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def restore(places: np.ndarray, total: int, seed: int) -> np.ndarray:
    """The row number at each place of the shuffled order: the inverse of ``permute``."""
    side = np.uint64(max(1, math.isqrt(max(total, 1) - 1) + 1))
    out, walking = places.astype(np.uint64), np.arange(len(places))
    while len(walking):
        left, right = np.divmod(out[walking], side)
        for key in reversed(_keys(seed)):
            left, right = (right + side - _mixed(left, key) % side) % side, left
        out[walking] = left * side + right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def _place(seed: int):
    @F.arrow_udf("long")
    def place(number: pa.Array, total: pa.Array) -> pa.Array:
        return pa.array(permute(number.to_numpy(), total[0].as_py(), seed) if len(number) else [], pa.int64())
    return place


def number_rows(rows: DataFrame, order_by: list[str]) -> DataFrame:
    """Number all rows from 0 without gaps (``row_number``) and give their count (``row_count``).

    The order is that of a hash of the ``order_by`` columns, then of the
    columns themselves. It depends on their values alone, not on files,
    partitions or retries. Rows equal in all of them take neighbouring
    numbers in any order. Columns of those two names are replaced.
    """
    held = rows.select(F.struct("*").alias("row"), F.pmod(F.xxhash64(*order_by), F.lit(BUCKETS)).alias("bucket"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (held.groupBy("bucket").count()
             .select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"),
                     F.sum("count").over(Window.partitionBy()).alias("total")))
    within = Window.partitionBy("bucket").orderBy(*(F.col("row").getField(c) for c in order_by))
    return (held.withColumn("rank", F.row_number().over(within) - 1)
            .join(F.broadcast(sizes), "bucket")  # at most BUCKETS rows
            .select(*(F.col("row").getField(c).alias(c) for c in rows.columns if c not in ("row_number", "row_count")),
                    (F.col("offset") + F.col("rank")).alias("row_number"), F.col("total").alias("row_count")))


def assign_shards(rows: DataFrame, shards: int, *, order_by: list[str], seed: int = 0) -> DataFrame:
    """Deal all rows in a reproducible random order into ``shards`` shards.

    Adds ``shard`` (0 to shards - 1) and ``slot`` (the row's place in its
    shard, gapless from 0); shard sizes differ by one row at most. Both follow
    from the row number: ``place = permute(row_number, row_count, seed)``,
    shard ``place % shards``, slot ``place // shards``; ``restore`` leads back.
    Nulls in ``order_by`` sort first; an empty table stays empty. Input
    columns named shard, slot, row_number or row_count are replaced.

    Only the given columns are shuffled: pass keys and sizes, not texts, and
    join the shards back where the texts are written.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    place: Column = _place(seed)("row_number", "row_count")
    return (number_rows(rows.select(*kept), order_by)
            .withColumn("place", place)
            .withColumns({"shard": (F.col("place") % shards).cast("int"),
                          "slot": F.floor(F.col("place") / shards).cast("long")})
            .drop("place"))
