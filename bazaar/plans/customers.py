"""What customers buy and leave behind: lifetime value, order lifecycle, baskets and abandoned checkouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.text import ci_key
from bazaar.plans.clickstream import viewed_product_id
from bazaar.plans.gold import line_total
from bazaar.sources import tables

# An order's states; where two begin at the same time, the later one in this list holds.
LIFECYCLE = {"PLACED": "placed_ts", "SHIPPED": "shipped_ts", "CANCELLED": "cancelled_ts", "RETURNED": "returned_ts"}


def customer_lifetime_value(gold_customer: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per current customer: orders, revenue, and the mean days from one order to the next."""
    orders = order_lines.groupBy(ci_key("customer_id").alias("_ck"), ci_key("order_id").alias("_ok")).agg(
        F.min("order_ts").alias("_at"), F.sum(line_total()).alias("_total"))
    totals = orders.groupBy("_ck").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_total").alias("revenue"), F.min("_at").alias("_first"),
        F.max("_at").alias("last_order_ts"))
    days = (F.unix_micros("last_order_ts") - F.unix_micros("_first")) / F.lit(86_400_000_000.0)
    return gold_customer.select("customer_id", ci_key("customer_id").alias("_ck")).join(totals, "_ck", "left").select(
        "customer_id", F.coalesce("orders", F.lit(0)).alias("orders"), F.col("revenue").cast("decimal(38,2)"),
        "last_order_ts", F.when(F.col("orders") > 1, days / (F.col("orders") - 1)).alias("next_order_days"))


def _lifecycle(rows: DataFrame) -> DataFrame:
    """One row per order from rows that each know some of its times."""
    latest = F.greatest(*LIFECYCLE.values())
    status = F.coalesce(*(F.when(F.col(c) == latest, F.lit(name)) for name, c in reversed(LIFECYCLE.items())))
    return rows.groupBy(ci_key("order_id").alias("_ok")).agg(
        F.min("order_id").alias("order_id"), *(F.min(c).alias(c) for c in LIFECYCLE.values())).drop("_ok").withColumn(
        "current_status", status)


def order_lifecycle(clean_lines: DataFrame) -> DataFrame:
    """When each order was placed, shipped, cancelled or returned, and where it stands."""
    status = F.upper(F.rtrim("status"))
    return _lifecycle(clean_lines.select(
        "order_id", *(F.when(status == name, F.col("order_ts")).alias(c) for name, c in LIFECYCLE.items())))


def update_order_lifecycle(spark: SparkSession, root: str, clean_lines: DataFrame) -> DataFrame:
    """Merge further order lines into the stored gold table; lines merged twice change nothing."""
    table = ("gold", "order_lifecycle")
    fresh = order_lifecycle(clean_lines)
    if tables.exists(spark, tables.path_of(root, *table)):
        stored = tables.read_table(spark, root, *table)
        tables.replace_table(_lifecycle(stored.unionByName(fresh)), root, *table)
    else:
        tables.write_new_table(fresh, root, *table)
    return tables.read_table(spark, root, *table)


def products_bought_together(order_lines: DataFrame, gold_product: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others that share most orders with it.

    Pairs are formed inside one order's set of products. They are counted
    before the ranking, which keeps ``k`` rows a product on each partition
    before its shuffle.
    """
    products = gold_product.select(ci_key("product_id").alias("_pk"), F.col("product_id").alias("_product"))
    baskets = (order_lines.select(ci_key("order_id").alias("_ok"), ci_key("product_id").alias("_pk")).join(products, "_pk")
               .groupBy("_ok").agg(F.collect_set("_product").alias("_basket")))
    held = baskets.select(F.explode("_basket").alias("product_id"), "_basket")
    sizes = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    pairs = (held.select("product_id", F.explode("_basket").alias("companion_id"))
             .filter(F.col("product_id") != F.col("companion_id"))
             .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together")))
    best = Window.partitionBy("product_id").orderBy(F.col("orders_together").desc(), "companion_id")
    return (pairs.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).join(sizes, "product_id")
            .select("product_id", "rank", "companion_id", "orders_together",
                    (F.col("orders_together") / F.col("_orders")).alias("share")))


def _next_orders(orders: DataFrame) -> DataFrame:
    """Per customer and day: the day's last order and the next day's first.

    These two tell whether any order followed within 24 hours of a time on
    that day, without comparing every checkout with every order.
    """
    day = F.to_date("order_ts")
    per_day = orders.groupBy(ci_key("customer_id").alias("_ck"), day.alias("_day")).agg(
        F.max("order_ts").alias("_last"), F.min("order_ts").alias("_first"))
    null = F.lit(None).cast("timestamp")
    return per_day.select("_ck", F.explode(F.array(
        F.struct(F.col("_day"), F.col("_last").alias("_last"), null.alias("_next")),
        F.struct(F.date_sub("_day", 1).alias("_day"), null.alias("_last"), F.col("_first").alias("_next")))).alias("_o")).groupBy(
        "_ck", F.col("_o._day").alias("_day")).agg(F.max("_o._last").alias("_last"), F.min("_o._next").alias("_next"))


def _last_viewed(silver_clicks: DataFrame, gold_product: DataFrame) -> DataFrame:
    """Per session, the known product whose page was viewed last."""
    products = gold_product.select(ci_key("product_id").alias("_pk"), "product_id")
    views = silver_clicks.filter((ci_key("event_type") == "view_page") & F.col("url").startswith("/product/"))
    found = views.select("session_id", "event_ts", ci_key(viewed_product_id()).alias("_pk")).join(products, "_pk")
    newest = F.min(F.struct((-F.unix_micros("event_ts")).alias("age"), "product_id"))
    return found.groupBy("session_id").agg(newest["product_id"].alias("last_product_id"))


def abandoned_checkouts(silver_clicks: DataFrame, silver_orders: DataFrame, gold_customer: DataFrame,
                        gold_product: DataFrame, as_of) -> DataFrame:
    """Checkouts of known customers that no order followed within a day, with the product viewed last."""
    day = F.expr("INTERVAL 24 HOURS")
    started: Column = ci_key("event_type") == "checkout_start"
    checkouts = (silver_clicks.filter(started).groupBy("session_id", ci_key("user_id").alias("_ck"))
                 .agg(F.min("event_ts").alias("checkout_ts"))
                 .filter(F.col("checkout_ts") <= F.lit(as_of).cast("timestamp") - day)
                 .join(gold_customer.select(ci_key("customer_id").alias("_ck"), "customer_id"), "_ck")
                 .withColumn("_day", F.to_date("checkout_ts")))
    ordered = (F.col("_last") >= F.col("checkout_ts")) | (F.col("_next") <= F.col("checkout_ts") + day)
    return (checkouts.join(_next_orders(silver_orders), ["_ck", "_day"], "left")
            .filter(~F.coalesce(ordered, F.lit(False)))
            .join(_last_viewed(silver_clicks, gold_product), "session_id", "left")
            .select("session_id", "customer_id", "checkout_ts", "last_product_id"))


# ---- reference SQL (DuckDB) over the silver and gold reference views --------------------

CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT c.customer_id, count(o.k) AS orders, CAST(sum(o.total) AS DECIMAL(38,2)) AS revenue, max(o.at) AS last_order_ts,
       CASE WHEN count(o.k) > 1
            THEN (epoch_us(max(o.at)) - epoch_us(min(o.at))) / 86400000000.0 / (count(o.k) - 1) END AS next_order_days
FROM gold_customer c
LEFT JOIN (SELECT lower(rtrim(customer_id)) AS ck, lower(rtrim(order_id)) AS k, min(order_ts) AS at,
                  sum(total_price) AS total
           FROM gold_order_lines GROUP BY 1, 2) o ON o.ck = lower(rtrim(c.customer_id))
GROUP BY c.customer_id
"""

ORDER_LIFECYCLE_SQL = """
SELECT order_id, placed_ts, shipped_ts, cancelled_ts, returned_ts, current_status FROM (
  SELECT min(order_id) OVER w AS order_id,
         min(order_ts) FILTER (upper(rtrim(status)) = 'PLACED') OVER w AS placed_ts,
         min(order_ts) FILTER (upper(rtrim(status)) = 'SHIPPED') OVER w AS shipped_ts,
         min(order_ts) FILTER (upper(rtrim(status)) = 'CANCELLED') OVER w AS cancelled_ts,
         min(order_ts) FILTER (upper(rtrim(status)) = 'RETURNED') OVER w AS returned_ts,
         st AS current_status, k, row_number() OVER (PARTITION BY k ORDER BY began DESC, pos DESC) AS rn
  FROM (SELECT *, lower(rtrim(order_id)) AS k, upper(rtrim(status)) AS st,
               list_position(['PLACED', 'SHIPPED', 'CANCELLED', 'RETURNED'], upper(rtrim(status))) AS pos,
               min(order_ts) OVER (PARTITION BY lower(rtrim(order_id)), upper(rtrim(status))) AS began
        FROM clean_order_lines)
  WINDOW w AS (PARTITION BY k))
WHERE rn = 1
"""

ORDERED_PRODUCTS_SQL = """
SELECT DISTINCT lower(rtrim(o.order_id)) AS k, p.product_id
FROM silver_order_lines o JOIN gold_product p ON lower(rtrim(p.product_id)) = lower(rtrim(o.product_id))
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
SELECT product_id, CAST(rank AS INTEGER) AS rank, companion_id, n AS orders_together,
       n / (SELECT count(*) FROM ordered_products h WHERE h.product_id = r.product_id) AS share
FROM (SELECT a.product_id, b.product_id AS companion_id, count(*) AS n,
             row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS rank
      FROM ordered_products a JOIN ordered_products b ON a.k = b.k AND a.product_id <> b.product_id GROUP BY 1, 2) r
WHERE rank <= 5
"""

ABANDONED_CHECKOUTS_SQL = """
SELECT c.session_id, c.customer_id, c.checkout_ts, v.product_id AS last_product_id
FROM (SELECT s.session_id, g.customer_id, min(s.event_ts) AS checkout_ts
      FROM silver_clicks s JOIN gold_customer g ON lower(rtrim(g.customer_id)) = lower(rtrim(s.user_id))
      WHERE lower(rtrim(s.event_type)) = 'checkout_start' GROUP BY 1, 2) c
LEFT JOIN (SELECT s.session_id, p.product_id,
                  row_number() OVER (PARTITION BY s.session_id ORDER BY s.event_ts DESC, p.product_id) AS rn
           FROM silver_clicks s
           JOIN gold_product p ON lower(rtrim(p.product_id)) = lower(rtrim(split_part(substring(rtrim(s.url), 10), '?', 1)))
           WHERE lower(rtrim(s.event_type)) = 'view_page' AND starts_with(s.url, '/product/')) v
  ON v.session_id = c.session_id AND v.rn = 1
WHERE c.checkout_ts <= TIMESTAMPTZ '2025-12-31 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM silver_orders o
                  WHERE lower(rtrim(o.customer_id)) = lower(rtrim(c.customer_id))
                    AND o.order_ts BETWEEN c.checkout_ts AND c.checkout_ts + INTERVAL 24 HOURS)
"""
