"""Browsing analytics over the silver clickstream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.text import ci_key


def session_summary(silver_clicks: DataFrame) -> DataFrame:
    """Per session: span, events, distinct signed-in users, product views, funnel depth."""
    et = ci_key("event_type")
    return silver_clicks.groupBy("session_id").agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
        F.count(F.when(F.col("url").startswith("/product/"), F.lit(1))).alias("product_views"),
        F.coalesce(F.max(et == "add_to_cart"), F.lit(False)).alias("reached_cart"),
        F.coalesce(F.max(et == "checkout_start"), F.lit(False)).alias("reached_checkout"))


def conversion_funnel_daily(silver_clicks: DataFrame) -> DataFrame:
    s = session_summary(silver_clicks)
    return s.groupBy(F.to_date("first_ts").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("reached_cart"), F.lit(1))).alias("cart_sessions"),
        F.count(F.when(F.col("reached_checkout"), F.lit(1))).alias("checkout_sessions"))


def viewed_product_id(url_col: str = "url"):
    """Product id from a '/product/<id>' url: trailing spaces removed, query string cut."""
    url = F.rtrim(F.col(url_col))
    rest = F.substring(url, F.lit(10), F.length(url))
    return F.substring_index(rest, "?", 1)


def top_viewed_products(silver_clicks: DataFrame, gold_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed products per category.

    Views are counted per product first; the per-category ranking window is
    limited to the top ``k`` on each partition before its shuffle, so a
    category's window never sees more than ``k`` rows per input partition.
    """
    views = silver_clicks.filter((ci_key("event_type") == "view_page") & F.col("url").startswith("/product/"))
    counts = views.groupBy(ci_key(viewed_product_id()).alias("_pk")).agg(F.count(F.lit(1)).alias("views"))
    prods = gold_product.select(ci_key("product_id").alias("_pk"), "product_id", "category")
    joined = counts.join(prods, "_pk")
    w = Window.partitionBy("category").orderBy(F.col("views").desc(), F.col("product_id").asc())
    ranked = joined.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("category", "rank", "product_id", "views")


def approx_daily_unique_visitors(silver_clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    signed_in = silver_clicks.filter(F.col("user_id").isNotNull())
    return signed_in.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("visitors"), F.count(F.lit(1)).alias("events"))


# ---- reference SQL (DuckDB) over the ``silver_clicks`` / ``gold_product`` views ----

SESSION_SUMMARY_SQL = """
SELECT session_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS events,
       count(DISTINCT user_id) AS users, count(*) FILTER (starts_with(url, '/product/')) AS product_views,
       coalesce(bool_or(lower(rtrim(event_type)) = 'add_to_cart'), false) AS reached_cart,
       coalesce(bool_or(lower(rtrim(event_type)) = 'checkout_start'), false) AS reached_checkout
FROM silver_clicks GROUP BY session_id
"""

CONVERSION_FUNNEL_DAILY_SQL = """
SELECT CAST(timezone('UTC', first_ts) AS DATE) AS session_date, count(*) AS sessions,
       count(*) FILTER (reached_cart) AS cart_sessions, count(*) FILTER (reached_checkout) AS checkout_sessions
FROM session_summary GROUP BY ALL
"""

TOP_VIEWED_PRODUCTS_SQL = """
SELECT category, rank, product_id, views FROM (
  SELECT p.category, p.product_id, v.views,
         CAST(row_number() OVER (PARTITION BY p.category ORDER BY v.views DESC, p.product_id) AS INTEGER) AS rank
  FROM (SELECT lower(rtrim(split_part(substring(rtrim(url), 10), '?', 1))) AS k, count(*) AS views
        FROM silver_clicks
        WHERE lower(rtrim(event_type)) = 'view_page' AND starts_with(url, '/product/') GROUP BY 1) v
  JOIN gold_product p ON lower(rtrim(p.product_id)) = v.k)
WHERE rank <= 10
"""
