"""Bronze layer: raw rows as the warehouse receives them.

The functions here are the per-micro-batch transformations of the streaming
ingest and, applied to a whole table, its batch replay. Decoded messages are
flattened into order lines, customers and clicks; rows the bronze tables
cannot hold (text longer than the column) are dropped and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.text import ci_key, longer_than
from bazaar.operators.ranking import pick_per_key
from bazaar.operators.validation import failed_rules, passes_all, rule_counts

MESSAGE_KEY = ["partition_id", "sequence_number"]

# Column widths of the bronze tables (characters).
ORDER_LINE_WIDTHS = {"order_id": 50, "product_id": 50, "customer_id": 50, "quantity": 100, "unit_price": 100, "status": 50}
CUSTOMER_WIDTHS = {"customer_id": 50, "name": 255, "email": 255, "address": 500, "city": 100, "country": 100}
CLICK_WIDTHS = {"event_id": 50, "session_id": 50, "user_id": 50, "event_type": 100}
PRODUCT_WIDTHS = {"product_id": 100, "seller_id": 100, "name": 255, "category": 100, "unit_price": 255}
SELLER_WIDTHS = {"seller_id": 100, "category": 100, "status": 100, "name": 255}


def width_rule(widths: dict[str, int]) -> tuple[str, object]:
    cond = F.lit(False)
    for c, n in widths.items():
        cond = cond | longer_than(c, n)
    return ("too_long", cond)


def distinct_messages(decoded: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per broker message, projected to ``columns`` (default: all).

    Replays are exact copies sharing (partition_id, sequence_number), so a
    plain ``distinct`` over a projection that keeps that key is exact; unlike
    ``dropDuplicates`` on a key with wide payload columns it runs as a hash
    aggregate, combined map-side, over only the columns the job needs.
    """
    cols = columns or decoded.columns
    missing = [k for k in MESSAGE_KEY if k not in cols]
    return decoded.select(*missing, *cols).distinct()


def order_lines_all(decoded_orders: DataFrame) -> DataFrame:
    """Every item of every parsed message as a raw line, before width checks.

    ``items`` is null unless the message parsed, and exploding a null or
    empty list yields no row, so no filter is needed before the explode.
    """
    exploded = decoded_orders.select(
        *MESSAGE_KEY, "order_id", "customer_id", "status", "event_ts", "enqueued_at",
        F.posexplode("items").alias("line_no", "item"))
    return exploded.select(
        *MESSAGE_KEY, F.col("line_no").cast("int").alias("line_no"), "order_id",
        F.col("item.product_id").alias("product_id"), "customer_id",
        F.col("item.quantity").alias("quantity"), F.col("item.unit_price").alias("unit_price"), "status",
        F.col("event_ts").alias("order_ts"), F.col("enqueued_at").alias("load_datetime"))


def order_lines(decoded_orders: DataFrame) -> DataFrame:
    """Bronze order lines: one row per item of each distinct parsed message.

    Messages without items give no line. Lines with text wider than the
    bronze columns are dropped (see :func:`order_line_drops`). Replayed
    messages give identical lines, removed by one hash aggregate.
    """
    lines = order_lines_all(decoded_orders).distinct()
    return lines.filter(passes_all([width_rule(ORDER_LINE_WIDTHS)]))


def order_line_copies(decoded_orders: DataFrame) -> DataFrame:
    """As :func:`order_lines` but keeping replayed copies.

    For consumers that pick one row per key (silver loads): replays are exact
    copies, so picking from copies gives the same row and skips a shuffle.
    """
    return order_lines_all(decoded_orders).filter(passes_all([width_rule(ORDER_LINE_WIDTHS)]))


def order_line_drops(decoded_orders: DataFrame) -> DataFrame:
    lines = order_lines_all(decoded_orders).distinct()
    return rule_counts(lines, [width_rule(ORDER_LINE_WIDTHS)], "rule", "dropped_rows", keep_zero=False)


def order_customers(decoded_orders: DataFrame, keep_copies: bool = False) -> DataFrame:
    """The customer object of each distinct parsed message, unflattened otherwise.

    Needs ``decode_order_messages(..., with_customer_flag=True)``. With
    ``keep_copies`` replayed messages are not removed (for consumers that pick
    one record per key, where copies change nothing).
    """
    msgs = decoded_orders.filter(F.col("has_customer"))
    out = msgs.select(
        *MESSAGE_KEY, "customer_id", F.col("customer_name").alias("name"), F.col("customer_email").alias("email"),
        F.col("customer_address").alias("address"), F.col("customer_city").alias("city"),
        F.col("customer_country").alias("country"), F.col("enqueued_at").alias("load_datetime"))
    return out if keep_copies else out.distinct()


def writable_customer_candidates(decoded_orders: DataFrame) -> DataFrame:
    cands = order_customers(decoded_orders, keep_copies=True).filter(F.col("customer_id").isNotNull())
    return cands.filter(passes_all([width_rule(CUSTOMER_WIDTHS)]))


def first_seen_customers(candidates: DataFrame) -> DataFrame:
    """Per customer id (ignoring case and trailing spaces) the earliest record.

    Earliest by (load_datetime, partition_id, sequence_number), kept exactly as
    received. A map-side combined aggregate, so a customer present in a third
    of all messages costs one partial row per task.
    """
    keyed = candidates.withColumn("_cid", ci_key("customer_id"))
    cols = ["customer_id", "name", "email", "address", "city", "country", "load_datetime"]
    picked = pick_per_key(keyed, ["_cid"], [F.col("load_datetime"), F.col("partition_id"), F.col("sequence_number")],
                          columns=cols, largest=False)
    return picked.select(*cols)


def bronze_customers(decoded_orders: DataFrame) -> DataFrame:
    return first_seen_customers(writable_customer_candidates(decoded_orders))


def clicks_all(decoded_clicks: DataFrame) -> DataFrame:
    return decoded_clicks.filter(F.col("parse_ok")).select(
        *MESSAGE_KEY, "event_id", "session_id", "user_id", "url", "event_type", "event_ts",
        F.col("enqueued_at").alias("load_datetime"))


def clicks(decoded_clicks: DataFrame) -> DataFrame:
    """Bronze clickstream: one row per distinct parsed message, without browser and network fields."""
    return clicks_all(decoded_clicks).distinct().filter(passes_all([width_rule(CLICK_WIDTHS)]))


def click_copies(decoded_clicks: DataFrame) -> DataFrame:
    """As :func:`clicks` but keeping replayed copies (for per-key picks such as the silver load)."""
    return clicks_all(decoded_clicks).filter(passes_all([width_rule(CLICK_WIDTHS)]))


def click_drop_rules():
    return [("unparseable", ~F.col("parse_ok")), ("too_long", F.col("parse_ok") & width_rule(CLICK_WIDTHS)[1])]


def click_drops(decoded_clicks: DataFrame) -> DataFrame:
    """Rows the bronze clickstream cannot hold, counted per rule (replays count each time)."""
    tagged = decoded_clicks.select(F.try_element_at(failed_rules(click_drop_rules()), F.lit(1)).alias("rule"))
    return tagged.filter(F.col("rule").isNotNull()).groupBy("rule").agg(F.count(F.lit(1)).alias("dropped_rows"))


def feed_to_bronze(feed: DataFrame, columns: list[str], widths: dict[str, int]) -> DataFrame:
    """Catalog snapshot rows as bronze rows: values unchanged, stamped with the fetch time."""
    rows = feed.select(*columns, F.col("fetched_at").alias("load_datetime"))
    return rows.filter(passes_all([width_rule(widths)]))


def feed_drops(feed: DataFrame, widths: dict[str, int]) -> DataFrame:
    return rule_counts(feed, [width_rule(widths)], "rule", "dropped_rows", keep_zero=False)


PRODUCT_COLUMNS = ["product_id", "seller_id", "name", "category", "unit_price", "stock"]
SELLER_COLUMNS = ["seller_id", "name", "category", "status"]


def bronze_products(product_feed: DataFrame) -> DataFrame:
    return feed_to_bronze(product_feed, PRODUCT_COLUMNS, PRODUCT_WIDTHS)


def bronze_sellers(seller_feed: DataFrame) -> DataFrame:
    return feed_to_bronze(seller_feed, SELLER_COLUMNS, SELLER_WIDTHS)


def new_snapshots(snapshot_rows: DataFrame, bronze: DataFrame) -> DataFrame:
    """Rows of snapshots not yet in bronze (by load time), so re-ingestion adds nothing."""
    loaded = bronze.select("load_datetime").distinct()
    return snapshot_rows.join(loaded, "load_datetime", "left_anti")


# ---- reference SQL (DuckDB) ---------------------------------------------------------
# Fragments read the views ``decoded_orders`` / ``decoded_clicks`` (the decoding
# SQL next to the message readers); :mod:`bazaar.sql` assembles full queries.

BRONZE_ORDER_LINES_SQL = """
SELECT partition_id, sequence_number, line_no, order_id, product_id, customer_id, quantity, unit_price, status,
       order_ts, load_datetime
FROM (
  SELECT d.partition_id, d.sequence_number, CAST(i - 1 AS INTEGER) AS line_no, d.order_id,
         d.items[i].product_id AS product_id, d.customer_id, d.items[i].quantity AS quantity,
         d.items[i].unit_price AS unit_price, d.status, d.event_ts AS order_ts, d.enqueued_at AS load_datetime
  FROM (SELECT DISTINCT ON (partition_id, sequence_number) * FROM decoded_orders
        WHERE parse_ok AND len(items) > 0) d,
       LATERAL (SELECT unnest(range(1, len(d.items) + 1)) AS i)
)
WHERE coalesce(length(order_id) <= 50, true) AND coalesce(length(product_id) <= 50, true)
  AND coalesce(length(customer_id) <= 50, true) AND coalesce(length(quantity) <= 100, true)
  AND coalesce(length(unit_price) <= 100, true) AND coalesce(length(status) <= 50, true)
"""

ORDER_CUSTOMERS_SQL = """
SELECT partition_id, sequence_number, customer_id, customer_name AS name, customer_email AS email,
       customer_address AS address, customer_city AS city, customer_country AS country, enqueued_at AS load_datetime
FROM (SELECT DISTINCT ON (partition_id, sequence_number) * FROM decoded_orders WHERE has_customer)
"""

BRONZE_CUSTOMERS_SQL = """
SELECT customer_id, name, email, address, city, country, load_datetime
FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(rtrim(customer_id))
                               ORDER BY load_datetime, partition_id, sequence_number) AS rn
  FROM order_customers
  WHERE customer_id IS NOT NULL AND length(customer_id) <= 50 AND coalesce(length(name) <= 255, true)
    AND coalesce(length(email) <= 255, true) AND coalesce(length(address) <= 500, true)
    AND coalesce(length(city) <= 100, true) AND coalesce(length(country) <= 100, true)
)
WHERE rn = 1
"""

BRONZE_CLICKS_SQL = """
SELECT partition_id, sequence_number, event_id, session_id, user_id, url, event_type, event_ts,
       enqueued_at AS load_datetime
FROM (SELECT DISTINCT ON (partition_id, sequence_number) * FROM decoded_clicks WHERE parse_ok)
WHERE coalesce(length(event_id) <= 50, true) AND coalesce(length(session_id) <= 50, true)
  AND coalesce(length(user_id) <= 50, true) AND coalesce(length(event_type) <= 100, true)
"""

BRONZE_PRODUCTS_SQL = """
SELECT product_id, seller_id, name, category, unit_price, stock, fetched_at AS load_datetime
FROM product_feed
WHERE coalesce(length(product_id) <= 100, true) AND coalesce(length(seller_id) <= 100, true)
  AND coalesce(length(name) <= 255, true) AND coalesce(length(category) <= 100, true)
  AND coalesce(length(unit_price) <= 255, true)
"""

BRONZE_SELLERS_SQL = """
SELECT seller_id, name, category, status, fetched_at AS load_datetime
FROM seller_feed
WHERE coalesce(length(seller_id) <= 100, true) AND coalesce(length(category) <= 100, true)
  AND coalesce(length(status) <= 100, true) AND coalesce(length(name) <= 255, true)
"""

DROP_UNWRITABLE_CLICKS_SQL = """
SELECT rule, count(*) AS dropped_rows FROM (
  SELECT CASE WHEN NOT parse_ok THEN 'unparseable'
              WHEN length(event_id) > 50 OR length(session_id) > 50 OR length(user_id) > 50
                   OR length(event_type) > 100 THEN 'too_long' END AS rule
  FROM decoded_clicks)
WHERE rule IS NOT NULL GROUP BY rule
"""
