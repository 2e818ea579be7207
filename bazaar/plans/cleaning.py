"""Validation of bronze rows into silver candidates.

Each cleaner is a list of named rules plus an output projection; the same
rules drive the silent cleaners, the quarantine tables, per-seller feed
quality and the pre-load constraint report, so the definitions cannot drift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.numbers import integer_numeral, plain_decimal
from bazaar.functions.text import ci_key, is_present, longer_than
from bazaar.operators.validation import Rule, passes_all, quarantine, repeated_rows, rule_counts

# Accepted values, compared ignoring case and trailing spaces.
CATEGORIES = ["Electronics", "Home", "Clothing", "Books", "Beauty"]
SELLER_STATUSES = ["active", "pending", "suspended"]
ORDER_STATUSES = ["PLACED", "SHIPPED", "CANCELLED", "RETURNED"]
CLICK_EVENT_TYPES = ["view_page", "add_to_cart", "checkout_start"]

URL_MAX = 1000


def dec(text: str) -> Column:
    """An exact decimal(18,2) literal."""
    return F.lit(text).cast("decimal(18,2)")


def one_of(c, values) -> Column:
    return ci_key(c).isin([v.lower() for v in values])


def _missing(c: str) -> Column:
    return ~is_present(c)


# ---- products ----------------------------------------------------------------

def product_price(c="unit_price") -> Column:
    return plain_decimal(c)


def product_rules() -> list[Rule]:
    price = product_price()
    return [
        ("missing_product_id", _missing("product_id")),
        ("missing_seller_id", _missing("seller_id")),
        ("missing_name", _missing("name")),
        ("bad_category", ~F.coalesce(one_of("category", CATEGORIES), F.lit(False))),
        ("bad_price", price.isNull() | (price < dec("0.01")) | (price > dec("10000"))),
        ("bad_stock", F.col("stock").isNull() | (F.col("stock") < 0) | (F.col("stock") > 9999)),
    ]


def valid_products(bronze_product: DataFrame) -> DataFrame:
    """Valid bronze product rows, trimmed and typed, one per bronze row."""
    return bronze_product.filter(passes_all(product_rules())).select(
        F.trim("product_id").alias("product_id"), F.trim("seller_id").alias("seller_id"),
        F.trim("name").alias("name"), "category", product_price().alias("unit_price"), "stock", "load_datetime")


PRODUCT_VALUES = ["product_id", "seller_id", "name", "category", "unit_price", "stock"]
PRODUCT_TEXT = ["product_id", "seller_id", "name", "category"]


def collapse_alike(valid: DataFrame, values: list[str], text: list[str]) -> DataFrame:
    """Rows equal ignoring case and trailing spaces become one.

    Each text keeps its binary-smallest spelling; load_datetime is the latest.
    """
    keys = [ci_key(c).alias(f"_g_{c}") if c in text else F.col(c).alias(f"_g_{c}") for c in values]
    grouped = valid.groupBy(*keys).agg(
        *[F.min(c).alias(c) for c in text], F.max("load_datetime").alias("load_datetime"))
    return grouped.select(*[F.col(c) if c in text else F.col(f"_g_{c}").alias(c) for c in values], "load_datetime")


def clean_products(bronze_product: DataFrame) -> DataFrame:
    return collapse_alike(valid_products(bronze_product), PRODUCT_VALUES, PRODUCT_TEXT)


def quarantine_products(bronze_product: DataFrame) -> DataFrame:
    return quarantine(bronze_product, product_rules())


def feed_quality_by_seller(product_feed: DataFrame) -> DataFrame:
    """Per snapshot and seller: delivered rows and failures per rule."""
    rules = product_rules()
    sid = F.when(is_present("seller_id"), F.trim("seller_id"))
    fails = [F.count(F.when(F.coalesce(cond, F.lit(False)), F.lit(1))).alias(name) for name, cond in rules]
    out = product_feed.withColumn("_sid", sid).groupBy("fetched_at", F.lower(F.col("_sid")).alias("_sk")).agg(
        F.min("_sid").alias("seller_id"), F.count(F.lit(1)).alias("product_rows"),
        F.count(F.when(~passes_all(rules), F.lit(1))).alias("invalid_rows"), *fails)
    return out.select("fetched_at", "seller_id", "product_rows", "invalid_rows", "missing_product_id", "missing_name",
                      "bad_category", "bad_price", "bad_stock", "missing_seller_id")


# ---- sellers -----------------------------------------------------------------

def seller_rules() -> list[Rule]:
    return [
        ("missing_seller_id", _missing("seller_id")),
        ("missing_name", _missing("name")),
        ("bad_category", ~F.coalesce(one_of("category", CATEGORIES), F.lit(False))),
        ("bad_status", ~F.coalesce(one_of("status", SELLER_STATUSES), F.lit(False))),
    ]


SELLER_VALUES = ["seller_id", "name", "category", "status"]


def valid_sellers(bronze_seller: DataFrame) -> DataFrame:
    return bronze_seller.filter(passes_all(seller_rules())).select(
        F.trim("seller_id").alias("seller_id"), F.trim("name").alias("name"), "category",
        F.lower(F.rtrim("status")).alias("status"), "load_datetime")


def clean_sellers(bronze_seller: DataFrame) -> DataFrame:
    return collapse_alike(valid_sellers(bronze_seller), SELLER_VALUES, SELLER_VALUES)


# ---- customers ---------------------------------------------------------------

CUSTOMER_FIELDS = ["customer_id", "name", "email", "address", "city", "country"]


def customer_complete() -> Column:
    out = F.lit(True)
    for c in CUSTOMER_FIELDS:
        out = out & is_present(c)
    return out


def clean_customers(bronze_customer: DataFrame) -> DataFrame:
    return bronze_customer.filter(customer_complete()).select(*CUSTOMER_FIELDS, "load_datetime")


# ---- order lines -------------------------------------------------------------

ORDER_REQUIRED = ["order_id", "product_id", "customer_id", "quantity", "unit_price", "status"]


def order_line_rules() -> list[Rule]:
    qty = integer_numeral("quantity")
    price = plain_decimal("unit_price")
    missing = F.lit(False)
    for c in ORDER_REQUIRED:
        missing = missing | _missing(c)
    return [
        ("missing_field", missing),
        ("bad_quantity", is_present("quantity") & (qty.isNull() | (qty < 1) | (qty > 999))),
        ("bad_price", is_present("unit_price") & (price.isNull() | (price < dec("0")) | (price > dec("9999.99")))),
        ("bad_status", is_present("status") & ~F.coalesce(one_of("status", ORDER_STATUSES), F.lit(False))),
        ("bad_timestamp", F.col("order_ts").isNull()),
    ]


def clean_order_lines(bronze_lines: DataFrame) -> DataFrame:
    return bronze_lines.filter(passes_all(order_line_rules())).select(
        "partition_id", "sequence_number", "line_no", "order_id", "product_id", "customer_id",
        integer_numeral("quantity").alias("quantity"), plain_decimal("unit_price").alias("unit_price"),
        "status", "order_ts", "load_datetime")


def quarantine_order_lines(bronze_lines: DataFrame) -> DataFrame:
    return quarantine(bronze_lines, order_line_rules()).select(
        "partition_id", "sequence_number", "line_no", "order_id", "reasons")


def order_constraint_rules(typed: DataFrame) -> list[Rule]:
    """Silver order constraints over typed candidate lines (quantity/unit_price typed)."""
    rules: list[Rule] = [(f"{c}_null", _missing(c)) for c in ["order_id", "product_id", "customer_id"]]
    rules += [("quantity_null", F.col("quantity").isNull()), ("unit_price_null", F.col("unit_price").isNull()),
              ("status_null", _missing("status")), ("order_ts_null", F.col("order_ts").isNull())]
    rules += [(f"{c}_too_long", longer_than(c, 50)) for c in ["order_id", "product_id", "customer_id"]]
    rules += [
        ("quantity_range", (F.col("quantity") < 1) | (F.col("quantity") > 999)),
        ("unit_price_range", (F.col("unit_price") < dec("0")) | (F.col("unit_price") > dec("9999.99"))),
        ("status_allowed", F.col("status").isNotNull() & ~one_of("status", ORDER_STATUSES)),
    ]
    return rules


def order_constraint_violations(bronze_lines: DataFrame) -> DataFrame:
    """Per silver constraint, the number of candidate lines breaking it."""
    typed = bronze_lines.select(
        "order_id", "product_id", "customer_id", integer_numeral("quantity").alias("quantity"),
        plain_decimal("unit_price").alias("unit_price"), "status", "order_ts")
    return rule_counts(typed, order_constraint_rules(typed)).unionByName(
        repeated_rows(typed, [ci_key("order_id")], "order_id_repeated"))


# ---- clicks ------------------------------------------------------------------

def click_rules() -> list[Rule]:
    return [
        ("missing_event_id", _missing("event_id")),
        ("missing_session_id", _missing("session_id")),
        ("missing_url", _missing("url")),
        ("url_too_long", F.length(F.rtrim("url")) > URL_MAX),
        ("bad_event_type", ~F.coalesce(one_of("event_type", CLICK_EVENT_TYPES), F.lit(False))),
        ("missing_timestamp", F.col("event_ts").isNull()),
    ]


def clean_clicks(bronze_clicks: DataFrame) -> DataFrame:
    return bronze_clicks.filter(passes_all(click_rules())).select(
        "partition_id", "sequence_number", "event_id", "session_id", "user_id",
        F.substring("url", 1, URL_MAX).alias("url"), "event_type", "event_ts", "load_datetime")


# ---- reference SQL (DuckDB) ---------------------------------------------------------
# Read the views ``bronze_products``, ``bronze_sellers``, ``bronze_order_lines`` and
# ``bronze_clicks`` (see the bronze reference SQL).

def _sql_present(c: str) -> str:
    return f"({c} IS NOT NULL AND trim({c}) <> '')"


def _sql_decimal(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(trim({c}) AS DECIMAL(18,2)) END")


def _sql_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"


_SQL_CATS = "('electronics', 'home', 'clothing', 'books', 'beauty')"

VALID_PRODUCTS_SQL = f"""
SELECT trim(product_id) AS product_id, trim(seller_id) AS seller_id, trim(name) AS name, category,
       {_sql_decimal('unit_price')} AS unit_price, stock, load_datetime
FROM bronze_products
WHERE {_sql_present('product_id')} AND {_sql_present('seller_id')} AND {_sql_present('name')}
  AND lower(rtrim(category)) IN {_SQL_CATS}
  AND {_sql_decimal('unit_price')} BETWEEN 0.01 AND 10000 AND stock BETWEEN 0 AND 9999
"""

CLEAN_PRODUCTS_SQL = """
SELECT min(product_id) AS product_id, min(seller_id) AS seller_id, min(name) AS name, min(category) AS category,
       unit_price, stock, max(load_datetime) AS load_datetime
FROM valid_products
GROUP BY lower(product_id), lower(seller_id), lower(name), lower(rtrim(category)), unit_price, stock
"""

VALID_SELLERS_SQL = f"""
SELECT trim(seller_id) AS seller_id, trim(name) AS name, category, lower(rtrim(status)) AS status, load_datetime
FROM bronze_sellers
WHERE {_sql_present('seller_id')} AND {_sql_present('name')} AND lower(rtrim(category)) IN {_SQL_CATS}
  AND lower(rtrim(status)) IN ('active', 'pending', 'suspended')
"""

CLEAN_SELLERS_SQL = """
SELECT min(seller_id) AS seller_id, min(name) AS name, min(category) AS category, min(status) AS status,
       max(load_datetime) AS load_datetime
FROM valid_sellers
GROUP BY lower(seller_id), lower(name), lower(rtrim(category)), status
"""

PRODUCT_REASONS_SQL = f"""
SELECT *, list_filter([
    CASE WHEN NOT {_sql_present('product_id')} THEN 'missing_product_id' END,
    CASE WHEN NOT {_sql_present('seller_id')} THEN 'missing_seller_id' END,
    CASE WHEN NOT {_sql_present('name')} THEN 'missing_name' END,
    CASE WHEN NOT coalesce(lower(rtrim(category)) IN {_SQL_CATS}, false) THEN 'bad_category' END,
    CASE WHEN NOT coalesce({_sql_decimal('unit_price')} BETWEEN 0.01 AND 10000, false) THEN 'bad_price' END,
    CASE WHEN NOT coalesce(stock BETWEEN 0 AND 9999, false) THEN 'bad_stock' END], lambda x: x IS NOT NULL) AS reasons
FROM bronze_products
"""

QUARANTINE_BAD_PRODUCTS_SQL = "SELECT * FROM product_reasons WHERE len(reasons) > 0"

FEED_QUALITY_BY_SELLER_SQL = f"""
SELECT fetched_at, min(sid) AS seller_id, count(*) AS product_rows, count(*) FILTER (len(reasons) > 0) AS invalid_rows,
       count(*) FILTER (list_contains(reasons, 'missing_product_id')) AS missing_product_id,
       count(*) FILTER (list_contains(reasons, 'missing_name')) AS missing_name,
       count(*) FILTER (list_contains(reasons, 'bad_category')) AS bad_category,
       count(*) FILTER (list_contains(reasons, 'bad_price')) AS bad_price,
       count(*) FILTER (list_contains(reasons, 'bad_stock')) AS bad_stock,
       count(*) FILTER (list_contains(reasons, 'missing_seller_id')) AS missing_seller_id
FROM (SELECT *, CASE WHEN {_sql_present('seller_id')} THEN trim(seller_id) END AS sid
      FROM (SELECT *, fetched_at AS load_datetime FROM product_feed) pf,
           LATERAL (SELECT list_filter([
             CASE WHEN NOT {_sql_present('pf.product_id')} THEN 'missing_product_id' END,
             CASE WHEN NOT {_sql_present('pf.seller_id')} THEN 'missing_seller_id' END,
             CASE WHEN NOT {_sql_present('pf.name')} THEN 'missing_name' END,
             CASE WHEN NOT coalesce(lower(rtrim(pf.category)) IN {_SQL_CATS}, false) THEN 'bad_category' END,
             CASE WHEN NOT coalesce({_sql_decimal('pf.unit_price')} BETWEEN 0.01 AND 10000, false) THEN 'bad_price' END,
             CASE WHEN NOT coalesce(pf.stock BETWEEN 0 AND 9999, false) THEN 'bad_stock' END],
             lambda x: x IS NOT NULL) AS reasons))
GROUP BY fetched_at, lower(sid)
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, name, email, address, city, country, load_datetime FROM bronze_customers
WHERE {' AND '.join(_sql_present(c) for c in ['customer_id', 'name', 'email', 'address', 'city', 'country'])}
"""

CLEAN_ORDER_LINES_SQL = f"""
SELECT partition_id, sequence_number, line_no, order_id, product_id, customer_id, {_sql_int('quantity')} AS quantity,
       {_sql_decimal('unit_price')} AS unit_price, status, order_ts, load_datetime
FROM bronze_order_lines
WHERE {' AND '.join(_sql_present(c) for c in ['order_id', 'product_id', 'customer_id', 'quantity', 'unit_price', 'status'])}
  AND order_ts IS NOT NULL AND {_sql_int('quantity')} BETWEEN 1 AND 999
  AND {_sql_decimal('unit_price')} BETWEEN 0 AND 9999.99
  AND lower(rtrim(status)) IN ('placed', 'shipped', 'cancelled', 'returned')
"""

QUARANTINE_BAD_ORDER_LINES_SQL = f"""
SELECT partition_id, sequence_number, line_no, order_id, reasons FROM (
  SELECT *, list_filter([
    CASE WHEN NOT ({' AND '.join(_sql_present(c) for c in ['order_id', 'product_id', 'customer_id', 'quantity', 'unit_price', 'status'])}) THEN 'missing_field' END,
    CASE WHEN {_sql_present('quantity')} AND NOT coalesce({_sql_int('quantity')} BETWEEN 1 AND 999, false) THEN 'bad_quantity' END,
    CASE WHEN {_sql_present('unit_price')} AND NOT coalesce({_sql_decimal('unit_price')} BETWEEN 0 AND 9999.99, false) THEN 'bad_price' END,
    CASE WHEN {_sql_present('status')} AND NOT coalesce(lower(rtrim(status)) IN ('placed', 'shipped', 'cancelled', 'returned'), false) THEN 'bad_status' END,
    CASE WHEN order_ts IS NULL THEN 'bad_timestamp' END], lambda x: x IS NOT NULL) AS reasons
  FROM bronze_order_lines)
WHERE len(reasons) > 0
"""

CLEAN_CLICKS_SQL = f"""
SELECT partition_id, sequence_number, event_id, session_id, user_id, substring(url, 1, 1000) AS url, event_type,
       event_ts, load_datetime
FROM bronze_clicks
WHERE {_sql_present('event_id')} AND {_sql_present('session_id')} AND {_sql_present('url')}
  AND length(rtrim(url)) <= 1000 AND event_ts IS NOT NULL
  AND lower(rtrim(event_type)) IN ('view_page', 'add_to_cart', 'checkout_start')
"""

ORDER_CONSTRAINT_VIOLATIONS_SQL = f"""
UNPIVOT (
  SELECT
    count(*) FILTER (NOT {_sql_present('order_id')}) AS order_id_null,
    count(*) FILTER (NOT {_sql_present('product_id')}) AS product_id_null,
    count(*) FILTER (NOT {_sql_present('customer_id')}) AS customer_id_null,
    count(*) FILTER (q IS NULL) AS quantity_null,
    count(*) FILTER (p IS NULL) AS unit_price_null,
    count(*) FILTER (NOT {_sql_present('status')}) AS status_null,
    count(*) FILTER (order_ts IS NULL) AS order_ts_null,
    count(*) FILTER (length(order_id) > 50) AS order_id_too_long,
    count(*) FILTER (length(product_id) > 50) AS product_id_too_long,
    count(*) FILTER (length(customer_id) > 50) AS customer_id_too_long,
    count(*) FILTER (q < 1 OR q > 999) AS quantity_range,
    count(*) FILTER (p < 0 OR p > 9999.99) AS unit_price_range,
    count(*) FILTER (status IS NOT NULL AND lower(rtrim(status)) NOT IN ('placed', 'shipped', 'cancelled', 'returned'))
      AS status_allowed,
    count(*) FILTER (order_id IS NOT NULL AND n > 1) AS order_id_repeated
  FROM (SELECT *, {_sql_int('quantity')} AS q, {_sql_decimal('unit_price')} AS p,
               count(*) OVER (PARTITION BY lower(rtrim(order_id))) AS n FROM bronze_order_lines))
ON COLUMNS(*) INTO NAME rule VALUE violations
"""
