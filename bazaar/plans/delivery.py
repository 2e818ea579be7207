"""Broker delivery diagnostics: lateness and duplicate deliveries per topic and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.numbers import integer_numeral, plain_decimal
from bazaar.plans.bronze import MESSAGE_KEY, distinct_messages

LATE_AFTER_S = 60


def _lateness_micros():
    return F.unix_micros("enqueued_at") - F.unix_micros("event_ts")


def late_arrivals(decoded: DataFrame, topic: str) -> DataFrame:
    msgs = distinct_messages(decoded.filter(F.col("parse_ok") & F.col("event_ts").isNotNull()),
                             ["enqueued_at", "event_ts"])
    lat = _lateness_micros()
    return msgs.groupBy(F.lit(topic).alias("topic"), F.to_date("enqueued_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(lat > LATE_AFTER_S * 1_000_000, F.lit(1))).alias("late"),
        F.floor(F.max(lat) / F.lit(1_000_000)).cast("bigint").alias("max_lateness_s"))


def late_arrival_report(decoded_orders: DataFrame, decoded_clicks: DataFrame) -> DataFrame:
    return late_arrivals(decoded_orders, "orders").unionByName(late_arrivals(decoded_clicks, "clicks"))


def duplicate_deliveries(decoded: DataFrame, topic: str, raw: DataFrame | None = None) -> DataFrame:
    """Replayed rows and re-sent copies per arrival day.

    A re-sent message repeats an event id delivered earlier, so a day's
    re-sent messages are those with an event id less the ids first delivered
    that day. Row counts need no decoding, so they are taken from ``raw`` (the
    undecoded messages) when given.
    """
    day = F.to_date("enqueued_at").alias("arrival_date")
    rows = (raw if raw is not None else decoded).groupBy(day).agg(F.count(F.lit(1)).alias("rows"))
    msgs = distinct_messages(decoded, ["enqueued_at", "event_id"])
    per_day = msgs.groupBy(day).agg(F.count(F.lit(1)).alias("messages"), F.count("event_id").alias("_with_id"))
    firsts = (msgs.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(F.min("enqueued_at").alias("enqueued_at"))
              .groupBy(day).agg(F.count(F.lit(1)).alias("_firsts")))
    return rows.join(per_day, "arrival_date", "left").join(firsts, "arrival_date", "left").select(
        F.lit(topic).alias("topic"), "arrival_date", "rows", (F.col("rows") - F.col("messages")).alias("replayed_rows"),
        "messages", (F.col("_with_id") - F.coalesce("_firsts", F.lit(0))).alias("resent_messages"))


def duplicate_delivery_report(decoded_orders: DataFrame, decoded_clicks: DataFrame, raw_orders: DataFrame | None = None,
                              raw_clicks: DataFrame | None = None) -> DataFrame:
    return duplicate_deliveries(decoded_orders, "orders", raw_orders).unionByName(
        duplicate_deliveries(decoded_clicks, "clicks", raw_clicks))


def order_total_mismatch(decoded_orders: DataFrame, tolerance: float = 0.015) -> DataFrame:
    """Messages whose stated total disagrees with their priced items, or cannot be priced."""
    msgs = distinct_messages(decoded_orders.filter(F.col("parse_ok") & (F.size("items") > 0)),
                             ["order_id", "total_amount", "items"])
    zero = F.lit(0).cast("decimal(38,2)")
    total = F.aggregate(
        "items", zero,
        lambda acc, it: (acc + plain_decimal(it["unit_price"]) * integer_numeral(it["quantity"])).cast("decimal(38,2)"))
    priced = msgs.select(*MESSAGE_KEY, "order_id", "total_amount", total.alias("computed_total"))
    issue = (F.when(F.col("computed_total").isNull(), F.lit("unpriceable"))
             .when(F.col("total_amount").isNull()
                   | (F.abs(F.col("total_amount") - F.col("computed_total").cast("double")) > F.lit(tolerance)),
                   F.lit("mismatch")))
    return priced.withColumn("issue", issue).filter(F.col("issue").isNotNull())


# ---- reference SQL (DuckDB) over the decoded message views and raw tables ----------

def _sql_late(topic: str, view: str) -> str:
    return f"""
SELECT '{topic}' AS topic, CAST(timezone('UTC', enqueued_at) AS DATE) AS arrival_date, count(*) AS messages,
       count(*) FILTER (lat > 60000000) AS late, CAST(floor(max(lat) / 1000000) AS BIGINT) AS max_lateness_s
FROM (SELECT enqueued_at, epoch_us(enqueued_at) - epoch_us(event_ts) AS lat
      FROM (SELECT DISTINCT partition_id, sequence_number, enqueued_at, event_ts FROM {view}
            WHERE parse_ok AND event_ts IS NOT NULL))
GROUP BY ALL
"""


LATE_ARRIVAL_REPORT_SQL = _sql_late("orders", "decoded_orders") + " UNION ALL " + _sql_late("clicks", "decoded_clicks")


def _sql_duplicates(topic: str, table: str, view: str) -> str:
    return f"""
SELECT '{topic}' AS topic, r.arrival_date, r.rows, r.rows - m.messages AS replayed_rows, m.messages, m.resent_messages
FROM (SELECT CAST(timezone('UTC', enqueued_at) AS DATE) AS arrival_date, count(*) AS rows FROM {table} GROUP BY 1) r
JOIN (SELECT CAST(timezone('UTC', enqueued_at) AS DATE) AS arrival_date, count(*) AS messages,
             count(*) FILTER (event_id IS NOT NULL AND rn > 1) AS resent_messages
      FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY enqueued_at, partition_id, sequence_number) AS rn
            FROM (SELECT DISTINCT partition_id, sequence_number, enqueued_at, event_id FROM {view}))
      GROUP BY 1) m USING (arrival_date)
"""


DUPLICATE_DELIVERY_REPORT_SQL = (_sql_duplicates("orders", "order_messages", "decoded_orders") + " UNION ALL "
                                 + _sql_duplicates("clicks", "click_messages", "decoded_clicks"))

ORDER_TOTAL_MISMATCH_SQL = r"""
SELECT partition_id, sequence_number, order_id, total_amount, computed_total,
       CASE WHEN computed_total IS NULL THEN 'unpriceable' ELSE 'mismatch' END AS issue
FROM (
  SELECT *, CASE WHEN len(list_filter(amounts, lambda a: a IS NULL)) = 0
                 THEN CAST(list_sum(amounts) AS DECIMAL(38,2)) END AS computed_total
  FROM (
    SELECT partition_id, sequence_number, order_id, total_amount,
           list_transform(items, lambda x:
             (CASE WHEN regexp_full_match(trim(x.unit_price), '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(trim(x.unit_price) AS DECIMAL(18,2)) END)
             * (CASE WHEN regexp_full_match(trim(x.quantity), '[+-]?[0-9]+')
                     THEN TRY_CAST(trim(x.quantity) AS INTEGER) END)) AS amounts
    FROM (SELECT DISTINCT partition_id, sequence_number, order_id, total_amount, items FROM decoded_orders
          WHERE parse_ok AND len(items) > 0)))
WHERE computed_total IS NULL OR total_amount IS NULL OR abs(total_amount - CAST(computed_total AS DOUBLE)) > 0.015
"""
