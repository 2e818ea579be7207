"""Accounts for every order message from the broker to gold, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.validation import passes_all
from bazaar.plans import cleaning
from bazaar.plans.bronze import MESSAGE_KEY
from bazaar.plans.gold import attach_current_seller

COUNTS = ["messages", "empty_messages", "bronze_lines", "invalid_lines", "superseded_lines", "loaded_lines", "unattributed_lines"]


def reconcile_order_loads(messages: DataFrame, bronze_lines: DataFrame, silver_lines: DataFrame, gold_product: DataFrame) -> DataFrame:
    """Per day of arrival: messages, those without a line in bronze, and what became of the lines.

    Each bronze line is invalid, loaded into silver, or superseded: a re-sent
    copy or a later status message of a line that is loaded. Silver stamps a
    line with the midnight after its arrival, which tells the day it came from.
    Loaded lines whose product has no current seller are unattributed.
    """
    valid = passes_all(cleaning.order_line_rules())
    lines = bronze_lines.groupBy(*MESSAGE_KEY).agg(F.count("*").alias("bronze_lines"), F.count(F.when(~valid, 1)).alias("invalid_lines"))
    arrived = messages.select(*MESSAGE_KEY, F.to_date("enqueued_at").alias("load_date")).distinct()
    days = arrived.join(lines, MESSAGE_KEY, "left").groupBy("load_date").agg(
        F.count("*").alias("messages"), F.count(F.when(F.col("bronze_lines").isNull(), 1)).alias("empty_messages"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("bronze_lines", "invalid_lines")))
    came = F.date_sub(F.to_date("silver_load_datetime"), 1).alias("load_date")
    loads = attach_current_seller(silver_lines, gold_product).groupBy(came).agg(
        F.count("*").alias("loaded_lines"), F.count(F.when(F.col("seller_id").isNull(), 1)).alias("unattributed_lines"))
    loaded = F.coalesce("loaded_lines", F.lit(0))
    return (days.join(loads, "load_date", "left")
            .withColumn("superseded_lines", F.col("bronze_lines") - F.col("invalid_lines") - loaded)
            .select("load_date", *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS)))


# ---- reference SQL (DuckDB): each count on its own, over the reference views --------

RECONCILE_ORDER_LOADS_SQL = """
SELECT * FROM (WITH day AS (SELECT DISTINCT partition_id, sequence_number, CAST(timezone('UTC', enqueued_at) AS DATE) AS load_date FROM order_messages),
 bronze AS (SELECT CAST(timezone('UTC', load_datetime) AS DATE) AS load_date, count(*) AS n FROM bronze_order_lines GROUP BY 1),
 clean AS (SELECT CAST(timezone('UTC', load_datetime) AS DATE) AS load_date, count(*) AS n FROM clean_order_lines GROUP BY 1),
 later AS (SELECT load_date, count(*) AS n FROM (
   SELECT CAST(timezone('UTC', load_datetime) AS DATE) AS load_date,
          row_number() OVER (PARTITION BY lower(rtrim(order_id)), line_no ORDER BY CAST(timezone('UTC', load_datetime) AS DATE), load_datetime DESC,
                             partition_id, sequence_number) AS rn FROM clean_order_lines) WHERE rn > 1 GROUP BY 1),
 loaded AS (SELECT CAST(timezone('UTC', s.silver_load_datetime) AS DATE) - 1 AS load_date, count(*) AS n, count(*) - count(p.seller_id) AS alone
            FROM silver_order_lines s LEFT JOIN gold_product p ON lower(rtrim(p.product_id)) = lower(rtrim(s.product_id)) GROUP BY 1)
SELECT d.load_date, d.messages, d.empty_messages, coalesce(b.n, 0) AS bronze_lines, coalesce(b.n, 0) - coalesce(c.n, 0) AS invalid_lines,
       coalesce(t.n, 0) AS superseded_lines, coalesce(l.n, 0) AS loaded_lines, coalesce(l.alone, 0) AS unattributed_lines
FROM (SELECT load_date, count(*) AS messages, count(*) FILTER (NOT EXISTS (
        SELECT 1 FROM bronze_order_lines x WHERE x.partition_id = day.partition_id AND x.sequence_number = day.sequence_number)) AS empty_messages
      FROM day GROUP BY 1) d
LEFT JOIN bronze b USING (load_date) LEFT JOIN clean c USING (load_date) LEFT JOIN later t USING (load_date) LEFT JOIN loaded l USING (load_date)
)
"""
