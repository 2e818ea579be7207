"""Silver dimensions: product, seller and customer history (type 2).

Catalog refreshes run at each snapshot's fetch time. The incoming row of a
key at a refresh is its latest clean row among everything loaded so far, so a
key only changes at refreshes whose snapshot delivered it. That makes the
whole history computable in one pass (:func:`product_history`), which equals
running :func:`refresh_products` once per snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.text import ci_key
from bazaar.functions.times import utc_midnight_after
from bazaar.operators.history import any_differs, scd2_backfill, scd2_merge
from bazaar.operators.ranking import pick_per_key
from bazaar.plans import cleaning
from bazaar.plans.privacy import anonymize, id_keys

PRODUCT_TRACKED = ["seller_id", "name", "category", "unit_price", "stock"]
SELLER_TRACKED = ["name", "category", "status"]
CUSTOMER_TRACKED = ["name", "email", "address", "city", "country"]

PRODUCT_HISTORY_COLUMNS = ["tech_id", "product_id", "seller_id", "name", "category", "unit_price", "stock",
                           "valid_from", "valid_to", "is_current"]
SELLER_HISTORY_COLUMNS = ["tech_id", "seller_id", "name", "category", "status", "valid_from", "valid_to", "is_current"]
CUSTOMER_HISTORY_COLUMNS = ["customer_id", "name", "email", "address", "city", "country", "valid_from", "valid_to",
                            "is_current"]


def _smallest_row(values: list[str]) -> Column:
    return F.min(F.struct(*[F.col(c) for c in values]))


def refresh_candidates(valid: DataFrame, values: list[str], text: list[str], key: str) -> DataFrame:
    """The incoming row of each key at every refresh that delivered it.

    ``valid`` holds validated, trimmed rows stamped with their snapshot's
    load_datetime. Rows equal ignoring case and trailing spaces form one clean
    row whose spelling is the smallest delivered so far (a running minimum over
    that row's snapshots); among a snapshot's rows of one key the smallest
    values win.

    Every later step is keyed by the normalised key or a finer key, so the
    rows are hash-partitioned on it once; the windows and the aggregate reuse
    that partitioning (one shuffle in all, which ``scd2_backfill`` also reuses
    through the ``_key`` column). A key holds one row per snapshot and
    delivered variant, so no partition can be overloaded by one key.
    """
    gcols = [f"_g_{c}" for c in values]
    g = [ci_key(c).alias(f"_g_{c}") if c in text else F.col(c).alias(f"_g_{c}") for c in values]
    staged = valid.select(*values, "load_datetime", *g).repartition(f"_g_{key}")
    w = Window.partitionBy(*gcols).orderBy("load_datetime").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    spelled = staged.select(*[F.min(c).over(w).alias(c) if c in text else F.col(c) for c in values],
                            "load_datetime", F.col(f"_g_{key}").alias("_key"))
    per_key = spelled.groupBy("_key", "load_datetime").agg(_smallest_row(values).alias("_r"))
    return per_key.select(*[F.col("_r")[c].alias(c) for c in values], "load_datetime", "_key")


# ---- product -----------------------------------------------------------------

def product_history(bronze_product: DataFrame, with_tech_id: bool = True) -> DataFrame:
    """Full product history after a refresh at every snapshot, in one pass.

    Without ``with_tech_id`` the surrogate key (and its extra stages) is
    skipped, for consumers that only need the versions.
    """
    cands = refresh_candidates(cleaning.valid_products(bronze_product), cleaning.PRODUCT_VALUES,
                               cleaning.PRODUCT_TEXT, "product_id")
    hist = scd2_backfill(cands, "product_id", PRODUCT_TRACKED, "load_datetime",
                         tech_id="tech_id" if with_tech_id else None, key_col="_key")
    return hist.select(*PRODUCT_HISTORY_COLUMNS) if with_tech_id else hist


def incoming_products(bronze_product: DataFrame, as_of=None) -> DataFrame:
    """The incoming row per product for a refresh at ``as_of`` (all rows when None)."""
    rows = bronze_product if as_of is None else bronze_product.filter(F.col("load_datetime") <= F.lit(as_of))
    clean = cleaning.clean_products(rows)
    return latest_per_key(clean, "product_id", cleaning.PRODUCT_VALUES)


def refresh_products(history: DataFrame, bronze_product: DataFrame, as_of) -> DataFrame:
    """Silver product history after one refresh at ``as_of``."""
    inc = incoming_products(bronze_product, as_of)
    return scd2_merge(history, inc, "product_id", PRODUCT_TRACKED, as_of, tech_id="tech_id").select(
        *PRODUCT_HISTORY_COLUMNS)


# ---- seller ------------------------------------------------------------------

def seller_history(bronze_seller: DataFrame, with_tech_id: bool = True) -> DataFrame:
    cands = refresh_candidates(cleaning.valid_sellers(bronze_seller), cleaning.SELLER_VALUES, cleaning.SELLER_VALUES,
                               "seller_id")
    hist = scd2_backfill(cands, "seller_id", SELLER_TRACKED, "load_datetime",
                         tech_id="tech_id" if with_tech_id else None, key_col="_key")
    return hist.select(*SELLER_HISTORY_COLUMNS) if with_tech_id else hist


def incoming_sellers(bronze_seller: DataFrame, as_of=None) -> DataFrame:
    rows = bronze_seller if as_of is None else bronze_seller.filter(F.col("load_datetime") <= F.lit(as_of))
    return latest_per_key(cleaning.clean_sellers(rows), "seller_id", cleaning.SELLER_VALUES)


def refresh_sellers(history: DataFrame, bronze_seller: DataFrame, as_of) -> DataFrame:
    inc = incoming_sellers(bronze_seller, as_of)
    return scd2_merge(history, inc, "seller_id", SELLER_TRACKED, as_of, tech_id="tech_id").select(
        *SELLER_HISTORY_COLUMNS)


def latest_per_key(clean: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Per key (ignoring case and trailing spaces) the clean row loaded last.

    Ties on load_datetime go to the smallest values in column order. Two
    aggregates: the latest load time per key, then the smallest row at it.
    """
    keyed = clean.withColumn("_key", ci_key(key))
    last = keyed.groupBy("_key").agg(F.max("load_datetime").alias("load_datetime"))
    top = keyed.join(last, ["_key", "load_datetime"])
    best = top.groupBy("_key", "load_datetime").agg(_smallest_row(values).alias("_r"))
    return best.select(*[F.col("_r")[c].alias(c) for c in values], "load_datetime")


def _tracked_pairs(left: str, right: str) -> list:
    def cmp(prefix: str, c: str) -> Column:
        col = F.col(f"{prefix}{c}")
        return ci_key(col) if c in ("seller_id", "name", "category") else col
    return [(cmp(left, c), cmp(right, c)) for c in PRODUCT_TRACKED]


def product_changes(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Products whose current version differs from the incoming row (nulls never count as a change).

    One row per product present on both sides, with the old and new value of
    every tracked column.
    """
    cur = current.select(ci_key("product_id").alias("_k"), *[F.col(c).alias(f"old_{c}") for c in PRODUCT_TRACKED])
    inc = incoming.select("product_id", ci_key("product_id").alias("_k"),
                          *[F.col(c).alias(f"new_{c}") for c in PRODUCT_TRACKED])
    out = inc.join(cur, "_k").filter(any_differs(_tracked_pairs("old_", "new_")))
    return out.select("product_id", "old_name", "new_name", "old_category", "new_category", "old_unit_price",
                      "new_unit_price", "old_stock", "new_stock", "old_seller_id", "new_seller_id")


def new_or_changed_products(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows that would open a version: unknown products (is_new) and changed ones."""
    cur = current.select(ci_key("product_id").alias("_k"), F.lit(True).alias("_known"),
                         *[F.col(c).alias(f"_c_{c}") for c in PRODUCT_TRACKED])
    joined = incoming.withColumn("_k", ci_key("product_id")).join(cur, "_k", "left")
    is_new = F.col("_known").isNull()
    return joined.filter(is_new | any_differs(_tracked_pairs("", "_c_"))).select(
        "product_id", "seller_id", "name", "category", "unit_price", "stock", is_new.alias("is_new"))


# ---- customer ----------------------------------------------------------------

def customer_records(order_customers: DataFrame) -> DataFrame:
    """Customer records from order messages with all six fields present."""
    return order_customers.filter(cleaning.customer_complete())


def customer_history(order_customers: DataFrame) -> DataFrame:
    """Customer history from nightly refreshes over contact details in order messages.

    Per customer and UTC day the day's last record is that night's incoming
    row; a version opens at the midnight ending the day when it differs from
    the current one.
    """
    recs = customer_records(order_customers).withColumn("_cid", ci_key("customer_id")).withColumn(
        "_night", utc_midnight_after("load_datetime"))
    cols = ["customer_id", *CUSTOMER_TRACKED]
    daily = pick_per_key(recs, ["_cid", "_night"], [F.col("load_datetime"), F.col("partition_id"),
                                                     F.col("sequence_number")], columns=cols)
    hist = scd2_backfill(daily, "customer_id", CUSTOMER_TRACKED, "_night")
    return hist.select(*CUSTOMER_HISTORY_COLUMNS)


def incoming_customers(order_customers: DataFrame, as_of, since=None) -> DataFrame:
    """Per customer the last complete record loaded before ``as_of``.

    ``since`` (the previous refresh) limits the scan to new records; customers
    without new records then simply have no incoming row.
    """
    recs = customer_records(order_customers).filter(F.col("load_datetime") < F.lit(as_of))
    if since is not None:
        recs = recs.filter(F.col("load_datetime") >= F.lit(since))
    recs = recs.withColumn("_cid", ci_key("customer_id"))
    cols = ["customer_id", *CUSTOMER_TRACKED]
    return pick_per_key(recs, ["_cid"], [F.col("load_datetime"), F.col("partition_id"), F.col("sequence_number")],
                        columns=cols).select(*cols)


def refresh_customers(history: DataFrame, order_customers: DataFrame, as_of, since=None,
                      erased: DataFrame | None = None) -> DataFrame:
    """Merge the last record of each customer into the history.

    Order messages still hold the personal data of customers erased since;
    for the ids in ``erased`` (audit rows) those fields stay null.
    """
    inc = incoming_customers(order_customers, as_of, since)
    if erased is not None:
        inc = anonymize(inc, id_keys(erased))
    return scd2_merge(history, inc, "customer_id", CUSTOMER_TRACKED, as_of).select(*CUSTOMER_HISTORY_COLUMNS)


# ---- reference SQL (DuckDB): history without surrogate keys -------------------------

def _sql_backfill(cands: str, key: str, tracked: list[str], text: set[str], time_col: str) -> str:
    def cmp(c: str) -> str:
        return f"lower(rtrim({c}))" if c in text else c
    differs = " OR ".join(f"coalesce({cmp(c)} <> lag({cmp(c)}) OVER w, false)" for c in tracked)
    cols = ", ".join([key, *tracked])
    return f"""
SELECT {cols}, valid_from, lead(valid_from) OVER v AS valid_to, lead(valid_from) OVER v IS NULL AS is_current
FROM (
  SELECT {cols}, {time_col} AS valid_from,
         row_number() OVER w = 1 OR {differs} AS opens
  FROM {cands}
  WINDOW w AS (PARTITION BY lower(rtrim({key})) ORDER BY {time_col}))
WHERE opens
WINDOW v AS (PARTITION BY lower(rtrim({key})) ORDER BY valid_from)
"""


def _sql_candidates(valid: str, values: list[str], text: list[str], key: str) -> str:
    g = ", ".join(f"lower(rtrim({c})) AS g_{c}" if c in text else f"{c} AS g_{c}" for c in values)
    gcols = ", ".join(f"g_{c}" for c in values)
    mins = ", ".join(f"min({c}) AS {c}" for c in text)
    spelled = ", ".join(f"min({c}) OVER s AS {c}" if c in text else f"g_{c} AS {c}" for c in values)
    order = ", ".join(values)
    return f"""
SELECT {', '.join(values)}, load_datetime FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(rtrim({key})), load_datetime ORDER BY {order}) AS rn
  FROM (
    SELECT {spelled}, load_datetime
    FROM (SELECT {gcols}, load_datetime, {mins} FROM (SELECT *, {g} FROM {valid}) GROUP BY {gcols}, load_datetime)
    WINDOW s AS (PARTITION BY {gcols} ORDER BY load_datetime ROWS UNBOUNDED PRECEDING)))
WHERE rn = 1
"""


PRODUCT_CANDIDATES_SQL = _sql_candidates("valid_products", ["product_id", "seller_id", "name", "category", "unit_price",
                                                            "stock"], ["product_id", "seller_id", "name", "category"],
                                         "product_id")
SELLER_CANDIDATES_SQL = _sql_candidates("valid_sellers", ["seller_id", "name", "category", "status"],
                                        ["seller_id", "name", "category", "status"], "seller_id")
PRODUCT_HISTORY_SQL = _sql_backfill("product_candidates", "product_id", PRODUCT_TRACKED,
                                    {"seller_id", "name", "category"}, "load_datetime")
SELLER_HISTORY_SQL = _sql_backfill("seller_candidates", "seller_id", SELLER_TRACKED, {"name", "category", "status"},
                                   "load_datetime")

CUSTOMER_DAILY_SQL = """
SELECT customer_id, name, email, address, city, country, night FROM (
  SELECT *, timezone('UTC', CAST(CAST(timezone('UTC', load_datetime) AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)) AS night,
         row_number() OVER (PARTITION BY lower(rtrim(customer_id)), CAST(timezone('UTC', load_datetime) AS DATE)
                            ORDER BY load_datetime DESC, partition_id DESC, sequence_number DESC) AS rn
  FROM order_customers
  WHERE customer_id IS NOT NULL AND trim(customer_id) <> '' AND name IS NOT NULL AND trim(name) <> ''
    AND email IS NOT NULL AND trim(email) <> '' AND address IS NOT NULL AND trim(address) <> ''
    AND city IS NOT NULL AND trim(city) <> '' AND country IS NOT NULL AND trim(country) <> '')
WHERE rn = 1
"""
CUSTOMER_HISTORY_SQL = _sql_backfill("customer_daily", "customer_id", CUSTOMER_TRACKED, set(CUSTOMER_TRACKED), "night")

SELLER_STATUS_CHANGES_SQL = """
SELECT seller_id, valid_from AS changed_at, old_status, status AS new_status FROM (
  SELECT *, lag(status) OVER (PARTITION BY lower(rtrim(seller_id)) ORDER BY valid_from) AS old_status
  FROM seller_history)
WHERE lower(rtrim(old_status)) <> lower(rtrim(status))
"""

PRODUCT_PRICE_CHANGES_SQL = """
SELECT product_id, valid_from AS changed_at, old_price, unit_price AS new_price,
       CAST((unit_price - old_price) / old_price AS DOUBLE) * 100.0 AS pct_change FROM (
  SELECT *, lag(unit_price) OVER (PARTITION BY lower(rtrim(product_id)) ORDER BY valid_from) AS old_price
  FROM product_history)
WHERE old_price <> unit_price
"""

VALID_PRODUCTS_BEFORE_LAST_SQL = """
SELECT * FROM valid_products WHERE load_datetime < (SELECT max(load_datetime) FROM bronze_products)
"""
PRODUCT_CANDIDATES_BEFORE_LAST_SQL = _sql_candidates(
    "valid_products_before_last", ["product_id", "seller_id", "name", "category", "unit_price", "stock"],
    ["product_id", "seller_id", "name", "category"], "product_id")
PRODUCT_HISTORY_BEFORE_LAST_SQL = _sql_backfill("product_candidates_before_last", "product_id", PRODUCT_TRACKED,
                                                {"seller_id", "name", "category"}, "load_datetime")
INCOMING_PRODUCTS_SQL = """
SELECT product_id, seller_id, name, category, unit_price, stock FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(rtrim(product_id))
                               ORDER BY load_datetime DESC, product_id, seller_id, name, category, unit_price, stock) AS rn
  FROM clean_products)
WHERE rn = 1
"""

_SQL_DIFFERS = " OR ".join([
    "lower(rtrim(c.seller_id)) <> lower(rtrim(i.seller_id))", "lower(rtrim(c.name)) <> lower(rtrim(i.name))",
    "lower(rtrim(c.category)) <> lower(rtrim(i.category))", "c.unit_price <> i.unit_price", "c.stock <> i.stock"])

PRODUCT_CHANGES_SQL = f"""
SELECT i.product_id, c.name AS old_name, i.name AS new_name, c.category AS old_category, i.category AS new_category,
       c.unit_price AS old_unit_price, i.unit_price AS new_unit_price, c.stock AS old_stock, i.stock AS new_stock,
       c.seller_id AS old_seller_id, i.seller_id AS new_seller_id
FROM incoming_products i JOIN (SELECT * FROM product_history_before_last WHERE is_current) c
  ON lower(rtrim(c.product_id)) = lower(rtrim(i.product_id))
WHERE {_SQL_DIFFERS}
"""

NEW_OR_CHANGED_PRODUCTS_SQL = f"""
SELECT i.product_id, i.seller_id, i.name, i.category, i.unit_price, i.stock, c.product_id IS NULL AS is_new
FROM incoming_products i LEFT JOIN (SELECT * FROM product_history_before_last WHERE is_current) c
  ON lower(rtrim(c.product_id)) = lower(rtrim(i.product_id))
WHERE c.product_id IS NULL OR {_SQL_DIFFERS}
"""
