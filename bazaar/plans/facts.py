"""Silver facts: orders, order lines and clicks, loaded at nightly refreshes.

A key is loaded at the first midnight after its earliest valid row; the row
loaded is the latest valid one delivered that day. Once loaded a key is
frozen: later rows (status updates, re-sends) are ignored.

The closed form used for a full rebuild picks, per key, the greatest
``(-load_day, load_datetime, tie-breaks...)``: the earliest delivery day first,
then the latest row within it. It is one map-side combined aggregate.
:func:`load_new` is the incremental nightly load that appends unseen keys
only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.text import ci_key
from bazaar.functions.times import utc_midnight_after
from bazaar.operators.ranking import negate, pick_per_key

SILVER_ORDER_COLUMNS = ["order_id", "line_no", "product_id", "customer_id", "quantity", "unit_price", "status",
                        "order_ts"]
SILVER_CLICK_COLUMNS = ["event_id", "session_id", "user_id", "url", "event_type", "event_ts"]


def _first_day_latest(df: DataFrame, keys: Sequence[str], tiebreak: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    staged = df.withColumn("_day", F.to_date("load_datetime"))
    order = [negate("_day", "date"), F.col("load_datetime"), *tiebreak]
    picked = pick_per_key(staged, list(keys), order, columns=[*columns, "load_datetime"])
    return picked.withColumn("silver_load_datetime", utc_midnight_after("load_datetime")).select(
        *columns, "silver_load_datetime")


def silver_orders(clean_lines: DataFrame) -> DataFrame:
    """One row per order (order id compared ignoring case and trailing spaces)."""
    keyed = clean_lines.withColumn("_oid", ci_key("order_id"))
    return _first_day_latest(keyed, ["_oid"], order_tiebreak(), SILVER_ORDER_COLUMNS)


def silver_order_lines(clean_lines: DataFrame) -> DataFrame:
    """One row per (order, line_no): every item of an order is kept."""
    keyed = clean_lines.withColumn("_oid", ci_key("order_id")).withColumn("_ln", F.col("line_no"))
    return _first_day_latest(keyed, ["_oid", "_ln"], message_tiebreak(), SILVER_ORDER_COLUMNS)


def silver_clicks(clean_clicks: DataFrame) -> DataFrame:
    """One row per click event (event id compared ignoring case and trailing spaces)."""
    keyed = clean_clicks.withColumn("_eid", ci_key("event_id"))
    return _first_day_latest(keyed, ["_eid"], message_tiebreak(), SILVER_CLICK_COLUMNS)


def order_keys() -> dict[str, Column]:
    return {"_oid": ci_key("order_id")}


def order_line_keys() -> dict[str, Column]:
    return {"_oid": ci_key("order_id"), "_ln": F.col("line_no")}


def click_keys() -> dict[str, Column]:
    return {"_eid": ci_key("event_id")}


def order_tiebreak() -> list[Column]:
    return [negate("line_no"), negate("partition_id"), negate("sequence_number")]


def message_tiebreak() -> list[Column]:
    return [negate("partition_id"), negate("sequence_number")]


def load_new(silver: DataFrame, clean_rows: DataFrame, keys: dict[str, Column], as_of, tiebreak: Sequence[Column],
             columns: Sequence[str]) -> DataFrame:
    """Rows to append at a refresh at midnight ``as_of``: keys not yet in silver.

    ``keys`` are expressions over column names that silver shares with the
    clean rows. Only rows loaded before ``as_of`` are seen; a repeated refresh
    finds every key already present and appends nothing. Rows of nights that
    no refresh ran for are stamped with their own midnight all the same.
    """
    cand = clean_rows.filter(F.col("load_datetime") < F.lit(as_of).cast("timestamp")).withColumns(keys)
    seen = silver.select(*[expr.alias(name) for name, expr in keys.items()]).distinct()
    unseen = cand.join(seen, list(keys), "left_anti")
    staged = unseen.withColumn("_day", F.to_date("load_datetime"))
    order = [negate("_day", "date"), F.col("load_datetime"), *tiebreak]
    picked = pick_per_key(staged, list(keys), order, columns=[*columns, "load_datetime"])
    loaded = F.least(utc_midnight_after("load_datetime"), F.lit(as_of).cast("timestamp"))
    return picked.withColumn("silver_load_datetime", loaded).select(
        *columns, "silver_load_datetime")


# ---- reference SQL (DuckDB) over ``clean_order_lines`` / ``clean_clicks`` ----------

_SQL_DAY = "CAST(timezone('UTC', load_datetime) AS DATE)"
_SQL_NIGHT = f"timezone('UTC', CAST({_SQL_DAY} + INTERVAL 1 DAY AS TIMESTAMP))"


def _sql_first_day_latest(source: str, key: str, tiebreak: str, columns: str) -> str:
    return f"""
SELECT {columns}, silver_load_datetime FROM (
  SELECT *, {_SQL_NIGHT} AS silver_load_datetime,
         row_number() OVER (PARTITION BY {key} ORDER BY {_SQL_DAY}, load_datetime DESC, {tiebreak}) AS rn
  FROM {source})
WHERE rn = 1
"""


SILVER_ORDERS_SQL = _sql_first_day_latest(
    "clean_order_lines", "lower(rtrim(order_id))", "line_no, partition_id, sequence_number",
    "order_id, line_no, product_id, customer_id, quantity, unit_price, status, order_ts")
SILVER_ORDER_LINES_SQL = _sql_first_day_latest(
    "clean_order_lines", "lower(rtrim(order_id)), line_no", "partition_id, sequence_number",
    "order_id, line_no, product_id, customer_id, quantity, unit_price, status, order_ts")
SILVER_CLICKS_SQL = _sql_first_day_latest(
    "clean_clicks", "lower(rtrim(event_id))", "partition_id, sequence_number",
    "event_id, session_id, user_id, url, event_type, event_ts")

def unseen_order_ids(silver: DataFrame, clean_lines: DataFrame, loaded_by) -> DataFrame:
    """Valid order ids (smallest spelling) not in silver as loaded by ``loaded_by``, with their valid line counts."""
    loaded = silver.filter(F.col("silver_load_datetime") <= F.lit(loaded_by).cast("timestamp"))
    seen = loaded.select(ci_key("order_id").alias("_k")).distinct()
    cands = clean_lines.withColumn("_k", ci_key("order_id")).join(seen, "_k", "left_anti")
    return cands.groupBy("_k").agg(F.min("order_id").alias("order_id"), F.count(F.lit(1)).alias("valid_lines")).select(
        "order_id", "valid_lines")


UNSEEN_ORDER_IDS_SQL = """
SELECT min(order_id) AS order_id, count(*) AS valid_lines FROM clean_order_lines
WHERE lower(rtrim(order_id)) NOT IN (SELECT lower(rtrim(order_id)) FROM silver_orders
                                      WHERE silver_load_datetime <= TIMESTAMPTZ '2025-07-01 00:00:00+00')
GROUP BY lower(rtrim(order_id))
"""
