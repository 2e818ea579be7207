"""Point-in-time lookup of a versioned dimension (an as-of join).

Joining facts to versions on the key alone pairs every fact with every
version of its key; a hot product with many versions multiplies. Instead:

* closed versions (with a ``valid_to``) are replicated into the calendar
  months they overlap, facts are tagged with their month, and the equi-join
  runs on (key, month) before the exact ``valid_from <= ts < valid_to``
  filter, so a fact only meets the versions of its own month;
* the one open version of each key joins on the key alone with
  ``valid_from <= ts``.

Versions of a key never overlap, so each fact matches at most one version in
total and no join fans out. A hot key's facts spread over as many join tasks
as it has months, and adaptive execution splits a skewed key of the open
join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asof_join(facts: DataFrame, fact_key: Column, fact_ts: str, versions: DataFrame, version_key: Column,
              value_cols: list[str]) -> DataFrame:
    """Attach to each fact the ``value_cols`` of the version valid at ``fact_ts`` (nulls when none).

    ``fact_key`` and ``version_key`` are Columns producing comparable join
    keys. ``versions`` needs ``valid_from`` and ``valid_to`` (null = open).
    """
    f = facts.withColumn("_fk", fact_key).withColumn("_month", F.date_trunc("month", F.col(fact_ts)))

    closed = versions.filter(F.col("valid_to").isNotNull()).select(
        version_key.alias("_ck"), F.col("valid_from").alias("_cfrom"), F.col("valid_to").alias("_cto"),
        *[F.col(c).alias(f"_c_{c}") for c in value_cols],
        F.explode(F.sequence(F.date_trunc("month", F.col("valid_from")),
                             F.date_trunc("month", F.col("valid_to") - F.expr("INTERVAL 1 MICROSECOND")),
                             F.expr("INTERVAL 1 MONTH"))).alias("_cmonth"))
    in_closed = ((f["_fk"] == closed["_ck"]) & (f["_month"] == closed["_cmonth"])
                 & (closed["_cfrom"] <= f[fact_ts]) & (closed["_cto"] > f[fact_ts]))
    step = f.join(closed, in_closed, "left")

    opened = versions.filter(F.col("valid_to").isNull()).select(
        version_key.alias("_ok"), F.col("valid_from").alias("_ofrom"), *[F.col(c).alias(f"_o_{c}") for c in value_cols])
    in_open = (step["_fk"] == opened["_ok"]) & (opened["_ofrom"] <= step[fact_ts])
    joined = step.join(opened, in_open, "left")
    matched_closed = F.col("_ck").isNotNull()
    return joined.select(*facts.columns, *[
        F.when(matched_closed, F.col(f"_c_{c}")).otherwise(F.col(f"_o_{c}")).alias(c) for c in value_cols])
