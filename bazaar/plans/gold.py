"""Gold layer: current dimensions and denormalised facts for reporting.

Fact-to-dimension joins are plain equi-joins on normalised keys; Catalyst and
adaptive execution broadcast the product dimension when its measured size is
under the broadcast threshold and fall back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.text import ci_key

GOLD_CUSTOMER_COLUMNS = ["customer_id", "name", "email", "country", "city"]
GOLD_PRODUCT_COLUMNS = ["product_id", "seller_id", "name", "category", "unit_price", "stock"]
GOLD_SELLER_COLUMNS = ["seller_id", "name", "category", "status"]
GOLD_ORDER_COLUMNS = ["order_id", "product_id", "customer_id", "quantity", "unit_price", "status", "order_ts",
                      "seller_id", "total_price", "order_year", "order_month", "order_day"]
GOLD_ORDER_LINE_COLUMNS = ["order_id", "line_no", "product_id", "customer_id", "quantity", "unit_price", "status",
                           "order_ts", "seller_id", "total_price", "order_year", "order_month", "order_day"]


def gold_customer(customer_history: DataFrame) -> DataFrame:
    return customer_history.filter(F.col("is_current")).select(*GOLD_CUSTOMER_COLUMNS)


def gold_product(product_history: DataFrame) -> DataFrame:
    return product_history.filter(F.col("is_current")).select(*GOLD_PRODUCT_COLUMNS)


def gold_seller(seller_history: DataFrame) -> DataFrame:
    return seller_history.filter(F.col("is_current")).select(*GOLD_SELLER_COLUMNS)


def line_total(quantity="quantity", unit_price="unit_price"):
    """quantity x unit_price exactly: int x decimal(18,2) gives decimal(29,2)."""
    return F.col(quantity) * F.col(unit_price)


def attach_current_seller(facts: DataFrame, gold_prod: DataFrame) -> DataFrame:
    """Left join facts to the product's current seller; unknown products keep a null seller."""
    prod = gold_prod.select(ci_key("product_id").alias("_pk"), F.col("seller_id").alias("_seller"))
    return facts.withColumn("_pk", ci_key("product_id")).join(prod, "_pk", "left").drop("_pk").withColumnRenamed(
        "_seller", "seller_id")


def _with_order_parts(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "total_price": line_total(),
        "order_year": F.year("order_ts"),
        "order_month": F.month("order_ts"),
        "order_day": F.dayofmonth("order_ts"),
    })


def gold_orders(silver_orders: DataFrame, gold_prod: DataFrame) -> DataFrame:
    return _with_order_parts(attach_current_seller(silver_orders, gold_prod)).select(*GOLD_ORDER_COLUMNS)


def gold_order_lines(silver_order_lines: DataFrame, gold_prod: DataFrame) -> DataFrame:
    return _with_order_parts(attach_current_seller(silver_order_lines, gold_prod)).select(*GOLD_ORDER_LINE_COLUMNS)


def gold_clickstream(silver_clicks: DataFrame) -> DataFrame:
    return silver_clicks.select(
        "event_id", "session_id", "user_id", "url", "event_type", "event_ts",
        F.to_date("event_ts").alias("event_date"), F.date_format("event_ts", "HH:mm:ss.SSS").alias("event_time"))


# ---- reference SQL (DuckDB) over the silver reference views --------------------------

GOLD_PRODUCT_SQL = "SELECT product_id, seller_id, name, category, unit_price, stock FROM product_history WHERE is_current"
GOLD_SELLER_SQL = "SELECT seller_id, name, category, status FROM seller_history WHERE is_current"
GOLD_CUSTOMER_SQL = "SELECT customer_id, name, email, country, city FROM customer_history WHERE is_current"


def _sql_gold_fact(source: str, line_no: bool) -> str:
    ln = "o.line_no, " if line_no else ""
    return f"""
SELECT o.order_id, {ln}o.product_id, o.customer_id, o.quantity, o.unit_price, o.status, o.order_ts, p.seller_id,
       CAST(o.quantity * o.unit_price AS DECIMAL(29,2)) AS total_price,
       CAST(year(timezone('UTC', o.order_ts)) AS INTEGER) AS order_year,
       CAST(month(timezone('UTC', o.order_ts)) AS INTEGER) AS order_month,
       CAST(day(timezone('UTC', o.order_ts)) AS INTEGER) AS order_day
FROM {source} o LEFT JOIN gold_product p ON lower(rtrim(o.product_id)) = lower(rtrim(p.product_id))
"""


GOLD_ORDERS_SQL = _sql_gold_fact("silver_orders", False)
GOLD_ORDER_LINES_SQL = _sql_gold_fact("silver_order_lines", True)

GOLD_CLICKSTREAM_SQL = """
SELECT event_id, session_id, user_id, url, event_type, event_ts, CAST(timezone('UTC', event_ts) AS DATE) AS event_date,
       strftime(timezone('UTC', event_ts), '%H:%M:%S.%g') AS event_time
FROM silver_clicks
"""
