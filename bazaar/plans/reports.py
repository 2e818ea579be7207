"""Sales and catalog reports over the gold layer.

Aggregations run before joins wherever the grain allows it (per product, per
customer), so the expensive shuffle carries partial aggregates rather than
fact rows, and a hot seller or customer is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.text import ci_key, is_present
from bazaar.operators.asof import asof_join
from bazaar.operators.history import versions_at
from bazaar.operators.ranking import negate, pick_per_key
from bazaar.plans.gold import line_total

REPORT_COLUMNS = ["seller_id", "seller_name", "total_sales", "total_orders", "unique_customers"]


def seller_order_lines(gold_seller: DataFrame, gold_product: DataFrame, orders: DataFrame) -> DataFrame:
    """Sellers left-joined to their products, then to those products' orders.

    Orders find their product by an inner join, so that a best-seller's rows
    can be split; products without orders and sellers without products follow.
    """
    sellers = gold_seller.select(ci_key("seller_id").alias("_sk"), "seller_id", F.col("name").alias("seller_name"))
    prods = gold_product.select(ci_key("seller_id").alias("_sk"), ci_key("product_id").alias("_pk"), "product_id")
    ords = orders.select(ci_key("product_id").alias("_pk"), "order_id", "customer_id", "quantity", "unit_price")
    catalog = sellers.join(prods, "_sk", "left")
    without = catalog.join(ords.select("_pk").distinct(), "_pk", "left_anti")
    return ords.join(catalog, "_pk").unionByName(without, allowMissingColumns=True).select(
        "seller_id", "seller_name", "product_id", "order_id", "customer_id", "quantity", "unit_price")


def _with_sales(gold_seller: DataFrame, gold_product: DataFrame, orders: DataFrame, measures: list) -> DataFrame:
    """Every seller with measures over the orders of its current products, null without any.

    The orders are aggregated per seller before the sellers are joined, and
    reach their products by an inner join, so a best-seller's rows can be split.
    """
    owner = gold_product.select(ci_key("product_id").alias("_pk"), ci_key("seller_id").alias("_sk"))
    sales = (orders.select(ci_key("product_id").alias("_pk"), "order_id", "customer_id", "quantity", "unit_price")
             .join(owner, "_pk").groupBy("_sk").agg(*measures))
    return gold_seller.withColumn("_sk", ci_key("seller_id")).join(sales, "_sk", "left")


def sales_by_seller(gold_seller: DataFrame, gold_product: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: total sales (null without orders), distinct orders and customers.

    Sales follow each product's current owner; every status counts.
    """
    return _with_sales(gold_seller, gold_product, orders, [
        F.sum(line_total()).alias("total_sales"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers")]).select(
        "seller_id", F.col("name").alias("seller_name"), "total_sales",
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        F.coalesce("unique_customers", F.lit(0)).alias("unique_customers"))


def approx_unique_customers_by_seller(gold_seller: DataFrame, gold_product: DataFrame, orders: DataFrame,
                                      rsd: float = 0.01) -> DataFrame:
    """As :func:`sales_by_seller` with a HyperLogLog++ customer estimate (fixed memory per seller)."""
    return _with_sales(gold_seller, gold_product, orders, [
        F.count_distinct("order_id").alias("total_orders"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_unique_customers")]).select(
        "seller_id", F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        F.coalesce("approx_unique_customers", F.lit(0)).alias("approx_unique_customers"))


def daily_sales_by_seller(order_lines: DataFrame, gold_product: DataFrame) -> DataFrame:
    prods = gold_product.select(ci_key("product_id").alias("_pk"), F.col("seller_id").alias("_seller"))
    lines = order_lines.withColumn("_pk", ci_key("product_id")).join(prods, "_pk")
    out = lines.groupBy(ci_key("_seller").alias("_sk"), F.to_date("order_ts").alias("order_date")).agg(
        F.min("_seller").alias("seller_id"), F.sum(line_total()).alias("revenue"),
        F.count_distinct("order_id").alias("orders"), F.sum("quantity").cast("bigint").alias("units"))
    return out.select("seller_id", "order_date", "revenue", "orders", "units")


def monthly_sales_by_category(order_lines: DataFrame, gold_product: DataFrame) -> DataFrame:
    prods = gold_product.select(ci_key("product_id").alias("_pk"), "category")
    lines = order_lines.withColumn("_pk", ci_key("product_id")).join(prods, "_pk", "left")
    return lines.groupBy(F.year("order_ts").alias("order_year"), F.month("order_ts").alias("order_month"),
                         "category").agg(
        F.sum(line_total()).alias("revenue"), F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"))


def sales_by_seller_at_order_time(order_lines: DataFrame, product_history: DataFrame) -> DataFrame:
    """Revenue per seller who owned the product when the order was placed (as-of join)."""
    owned = asof_join(order_lines, ci_key("product_id"), "order_ts", product_history, ci_key("product_id"),
                      ["seller_id"])
    return owned.groupBy("seller_id").agg(
        F.sum(line_total()).alias("revenue"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"))


def latest_order_status(clean_lines: DataFrame) -> DataFrame:
    """Per order (ignoring case and trailing spaces) the status of its last valid delivery."""
    keyed = clean_lines.withColumn("_oid", ci_key("order_id"))
    order = [F.col("load_datetime"), F.col("partition_id"), F.col("sequence_number"), negate("line_no")]
    return pick_per_key(keyed, ["_oid"], order, columns=["status"]).select(
        "_oid", F.upper(F.rtrim("status")).alias("final_status"))


def order_outcomes_by_seller(gold_orders: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Per current seller: orders and how many ended cancelled or returned.

    Silver keeps an order as first loaded, so later status messages never
    reach the sales report; this report follows every order to the status of
    its last valid message. Orders without a current seller form the null
    group.
    """
    final = latest_order_status(clean_lines)
    orders = gold_orders.select(ci_key("order_id").alias("_oid"), ci_key("seller_id").alias("_sk"), "seller_id")
    joined = orders.join(final, "_oid", "left")
    out = joined.groupBy("_sk").agg(
        F.min("seller_id").alias("seller_id"), F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("final_status") == "CANCELLED", F.lit(1))).alias("cancelled"),
        F.count(F.when(F.col("final_status") == "RETURNED", F.lit(1))).alias("returned"))
    return out.select("seller_id", "orders", "cancelled", "returned",
                      (F.col("cancelled") / F.col("orders")).alias("cancel_rate"),
                      (F.col("returned") / F.col("orders")).alias("return_rate"))


def seller_sales_trend(order_lines: DataFrame) -> DataFrame:
    """Weekly revenue per current seller with the change from the previous calendar week.

    Weeks start on Monday (UTC). The previous week is matched by an
    equi-join on (seller, week - 7 days), so a week without sales gives a null
    previous revenue rather than comparing with an older week.
    """
    lines = order_lines.filter(F.col("seller_id").isNotNull())
    weekly = lines.groupBy(ci_key("seller_id").alias("_sk"), F.to_date(F.date_trunc("week", "order_ts")).alias(
        "week_start")).agg(F.min("seller_id").alias("seller_id"), F.sum("total_price").cast("decimal(38,2)").alias(
        "revenue"))
    prev = weekly.select("_sk", F.date_add("week_start", 7).alias("week_start"),
                         F.col("revenue").alias("prev_week_revenue"))
    out = weekly.join(prev, ["_sk", "week_start"], "left")
    # decimal(38,2) / decimal(38,2) keeps only 6 fractional digits; divide in double
    prev_d = F.col("prev_week_revenue").cast("double")
    change = (F.col("revenue").cast("double") - prev_d) / prev_d * 100.0
    return out.select("seller_id", "week_start", "revenue", "prev_week_revenue",
                      F.when(F.col("prev_week_revenue") != 0, change).alias("pct_change"))


def orders_without_seller(gold_orders: DataFrame) -> DataFrame:
    orphan = F.col("seller_id").isNull()
    return gold_orders.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(orphan, F.lit(1))).alias("orphan_orders"),
        F.coalesce(F.sum(F.when(orphan, F.col("total_price"))), F.lit(0).cast("decimal(38,2)")).cast(
            "decimal(38,2)").alias("orphan_revenue"))


def stock_by_seller(gold_seller: DataFrame, gold_product: DataFrame) -> DataFrame:
    per_seller = gold_product.groupBy(ci_key("seller_id").alias("_sk")).agg(
        F.count(F.lit(1)).alias("products"), F.count(F.when(F.col("stock") == 0, F.lit(1))).alias("out_of_stock"),
        F.sum("stock").cast("bigint").alias("total_stock"), F.avg(F.col("unit_price").cast("double")).alias("mean_price"))
    sellers = gold_seller.select("seller_id", ci_key("seller_id").alias("_sk"))
    return sellers.join(per_seller, "_sk", "left").select(
        "seller_id", F.coalesce("products", F.lit(0)).alias("products"),
        F.coalesce("out_of_stock", F.lit(0)).alias("out_of_stock"), "total_stock", "mean_price")


def customer_order_summary(gold_customer: DataFrame, order_lines: DataFrame) -> DataFrame:
    per_customer = order_lines.groupBy(ci_key("customer_id").alias("_ck")).agg(
        F.count_distinct("order_id").alias("orders"), F.sum(line_total()).alias("revenue"),
        F.min("order_ts").alias("first_order_ts"), F.max("order_ts").alias("last_order_ts"))
    custs = gold_customer.select("customer_id", ci_key("customer_id").alias("_ck"))
    return custs.join(per_customer, "_ck", "left").select(
        "customer_id", F.coalesce("orders", F.lit(0)).alias("orders"), F.col("revenue").cast("decimal(38,2)"),
        "first_order_ts", "last_order_ts")


def customer_cohorts_monthly(silver_orders: DataFrame) -> DataFrame:
    """Retention: per first-order month, how many customers order again N months later."""
    orders = silver_orders.select(ci_key("customer_id").alias("_ck"), F.date_trunc("month", "order_ts").alias("_m"))
    months = orders.filter(F.col("_m").isNotNull()).distinct()
    cohorts = months.groupBy("_ck").agg(F.min("_m").alias("_cohort"))
    active = months.join(cohorts, "_ck").withColumn(
        "months_since", (F.months_between("_m", "_cohort")).cast("int"))
    counts = active.groupBy("_cohort", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "_cohort").select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort"), "months_since", "active_customers", "cohort_size")


def catalog_as_of(product_history: DataFrame, seller_history: DataFrame, at) -> DataFrame:
    prods = versions_at(product_history, at)
    sellers = versions_at(seller_history, at).select(
        ci_key("seller_id").alias("_sk"), F.col("name").alias("seller_name"), F.col("status").alias("seller_status"))
    return prods.withColumn("_sk", ci_key("seller_id")).join(sellers, "_sk", "left").select(
        "product_id", "seller_id", "name", "category", "unit_price", "stock", "seller_name", "seller_status")


def snapshot_presence_diff(feed: DataFrame, id_col: str, extra_set: str | None = None) -> DataFrame:
    """Per snapshot: present keys, new ones, ones missing since the previous snapshot, returning ones.

    With ``extra_set``, also counts keys present in both consecutive snapshots
    whose set of that column's values (trimmed, lower-cased) changed. Windows
    are per key and hold one row per snapshot of that key.
    """
    snaps = feed.select("fetched_at").distinct().withColumn(
        "_ord", F.dense_rank().over(Window.orderBy("fetched_at")))
    present = feed.filter(is_present(id_col)).select(F.lower(F.trim(id_col)).alias("_id"), "fetched_at", *(
        [F.lower(F.trim(extra_set)).alias("_v")] if extra_set else []))
    agg = [F.array_sort(F.collect_set("_v")).alias("_set")] if extra_set else []
    per_key = present.groupBy("_id", "fetched_at").agg(*agg) if agg else present.distinct()
    per_key = per_key.join(snaps, "fetched_at")
    w = Window.partitionBy("_id").orderBy("_ord")
    flagged = per_key.withColumns({
        "_prev": F.lag("_ord").over(w),
        "_next": F.lead("_ord").over(w),
        **({"_prev_set": F.lag("_set").over(w)} if extra_set else {}),
    })
    contig = F.col("_prev") == F.col("_ord") - 1
    here = flagged.groupBy("_ord").agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(F.col("_prev").isNull(), F.lit(1))).alias("new"),
        F.count(F.when(F.col("_prev").isNotNull() & ~contig, F.lit(1))).alias("returned"),
        *([F.count(F.when(contig & (F.col("_prev_set") != F.col("_set")), F.lit(1))).alias("changed")]
          if extra_set else []))
    # A key present at k-1 and not at k is missing at k (if snapshot k exists).
    gone = flagged.filter(F.col("_next").isNull() | (F.col("_next") != F.col("_ord") + 1)).groupBy(
        (F.col("_ord") + 1).alias("_ord")).agg(F.count(F.lit(1)).alias("missing"))
    out = snaps.join(here, "_ord", "left").join(gone, "_ord", "left")
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["present", "new", "missing", "returned"]]
    if extra_set:
        cols.append(F.coalesce(F.col("changed"), F.lit(0)).cast("bigint").alias("changed"))
    return out.select("fetched_at", *cols)


def catalog_snapshot_diff(product_feed: DataFrame) -> DataFrame:
    d = snapshot_presence_diff(product_feed, "product_id")
    return d.select("fetched_at", F.col("present").alias("products"), F.col("new").alias("new_products"),
                    F.col("missing").alias("missing_products"), F.col("returned").alias("returned_products"))


def seller_snapshot_diff(seller_feed: DataFrame) -> DataFrame:
    d = snapshot_presence_diff(seller_feed, "seller_id", extra_set="status")
    return d.select("fetched_at", F.col("present").alias("sellers"), F.col("new").alias("new_sellers"),
                    F.col("missing").alias("missing_sellers"), F.col("changed").alias("status_changed"))


# ---- reference SQL (DuckDB) over the gold reference views ------------------------------

def _sql_sales(facts: str) -> str:
    return f"""
SELECT s.seller_id, s.name AS seller_name, CAST(sum(o.quantity * o.unit_price) AS DECIMAL(38,2)) AS total_sales,
       count(DISTINCT o.order_id) AS total_orders, count(DISTINCT o.customer_id) AS unique_customers
FROM gold_seller s
LEFT JOIN gold_product p ON lower(rtrim(p.seller_id)) = lower(rtrim(s.seller_id))
LEFT JOIN {facts} o ON lower(rtrim(o.product_id)) = lower(rtrim(p.product_id))
GROUP BY s.seller_id, s.name
"""


SALES_BY_SELLER_SQL = _sql_sales("gold_orders")
SALES_BY_SELLER_LINE_GRAIN_SQL = _sql_sales("gold_order_lines")

SELLER_ORDER_LINES_SQL = """
SELECT s.seller_id, s.name AS seller_name, p.product_id, o.order_id, o.customer_id, o.quantity, o.unit_price
FROM gold_seller s
LEFT JOIN gold_product p ON lower(rtrim(p.seller_id)) = lower(rtrim(s.seller_id))
LEFT JOIN gold_orders o ON lower(rtrim(o.product_id)) = lower(rtrim(p.product_id))
"""

ORDERS_WITHOUT_SELLER_SQL = """
SELECT order_year, order_month, count(*) AS orders, count(*) FILTER (seller_id IS NULL) AS orphan_orders,
       CAST(coalesce(sum(total_price) FILTER (seller_id IS NULL), 0) AS DECIMAL(38,2)) AS orphan_revenue
FROM gold_orders GROUP BY ALL
"""

STOCK_BY_SELLER_SQL = """
SELECT s.seller_id, count(p.product_id) AS products, count(*) FILTER (p.stock = 0) AS out_of_stock,
       sum(p.stock) AS total_stock, avg(CAST(p.unit_price AS DOUBLE)) AS mean_price
FROM gold_seller s LEFT JOIN gold_product p ON lower(rtrim(p.seller_id)) = lower(rtrim(s.seller_id))
GROUP BY s.seller_id, lower(rtrim(s.seller_id))
"""

DAILY_SALES_BY_SELLER_SQL = """
SELECT min(p.seller_id) AS seller_id, CAST(timezone('UTC', o.order_ts) AS DATE) AS order_date,
       CAST(sum(o.quantity * o.unit_price) AS DECIMAL(38,2)) AS revenue, count(DISTINCT o.order_id) AS orders,
       sum(o.quantity) AS units
FROM silver_order_lines o JOIN gold_product p ON lower(rtrim(o.product_id)) = lower(rtrim(p.product_id))
GROUP BY lower(rtrim(p.seller_id)), CAST(timezone('UTC', o.order_ts) AS DATE)
"""

MONTHLY_SALES_BY_CATEGORY_SQL = """
SELECT CAST(year(timezone('UTC', o.order_ts)) AS INTEGER) AS order_year,
       CAST(month(timezone('UTC', o.order_ts)) AS INTEGER) AS order_month, p.category,
       CAST(sum(o.quantity * o.unit_price) AS DECIMAL(38,2)) AS revenue, count(DISTINCT o.order_id) AS orders,
       count(*) AS lines
FROM silver_order_lines o LEFT JOIN gold_product p ON lower(rtrim(o.product_id)) = lower(rtrim(p.product_id))
GROUP BY ALL
"""

SALES_BY_SELLER_AT_ORDER_TIME_SQL = """
SELECT h.seller_id, CAST(sum(o.quantity * o.unit_price) AS DECIMAL(38,2)) AS revenue, count(*) AS lines,
       count(DISTINCT o.order_id) AS orders
FROM silver_order_lines o LEFT JOIN product_history h
  ON lower(rtrim(o.product_id)) = lower(rtrim(h.product_id)) AND h.valid_from <= o.order_ts
 AND (h.valid_to IS NULL OR o.order_ts < h.valid_to)
GROUP BY h.seller_id
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT c.customer_id, count(DISTINCT o.order_id) AS orders, CAST(sum(o.total_price) AS DECIMAL(38,2)) AS revenue,
       min(o.order_ts) AS first_order_ts, max(o.order_ts) AS last_order_ts
FROM gold_customer c LEFT JOIN gold_order_lines o ON lower(rtrim(o.customer_id)) = lower(rtrim(c.customer_id))
GROUP BY c.customer_id, lower(rtrim(c.customer_id))
"""

CATALOG_AS_OF_SQL = """
SELECT p.product_id, p.seller_id, p.name, p.category, p.unit_price, p.stock, s.name AS seller_name,
       s.status AS seller_status
FROM product_history p LEFT JOIN seller_history s
  ON lower(rtrim(s.seller_id)) = lower(rtrim(p.seller_id))
 AND s.valid_from <= TIMESTAMPTZ '2024-06-15 12:00:00+00'
 AND (s.valid_to IS NULL OR s.valid_to > TIMESTAMPTZ '2024-06-15 12:00:00+00')
WHERE p.valid_from <= TIMESTAMPTZ '2024-06-15 12:00:00+00'
  AND (p.valid_to IS NULL OR p.valid_to > TIMESTAMPTZ '2024-06-15 12:00:00+00')
"""


def _sql_presence(table: str, id_col: str, extra: str | None) -> str:
    status = (f", coalesce(list_sort(list_distinct(list(lower(trim({extra}))) FILTER ({extra} IS NOT NULL))), []) AS st"
              if extra else "")
    changed = (""",
  (SELECT count(*) FROM ps a JOIN ps b ON a.id = b.id AND b.ord = s.ord - 1
   WHERE a.ord = s.ord AND a.st <> b.st) AS changed""" if extra else "")
    return f"""
WITH s AS (SELECT fetched_at, row_number() OVER (ORDER BY fetched_at) AS ord
           FROM (SELECT DISTINCT fetched_at FROM {table})),
ps AS (SELECT id, ord{', st' if extra else ''} FROM (
         SELECT lower(trim({id_col})) AS id, fetched_at{status} FROM {table}
         WHERE {id_col} IS NOT NULL AND trim({id_col}) <> '' GROUP BY 1, 2) JOIN s USING (fetched_at))
SELECT s.fetched_at,
  (SELECT count(*) FROM ps WHERE ps.ord = s.ord) AS present,
  (SELECT count(*) FROM ps WHERE ps.ord = s.ord
     AND NOT EXISTS (SELECT 1 FROM ps q WHERE q.id = ps.id AND q.ord < s.ord)) AS new,
  (SELECT count(*) FROM ps WHERE ps.ord = s.ord - 1
     AND NOT EXISTS (SELECT 1 FROM ps q WHERE q.id = ps.id AND q.ord = s.ord)) AS missing,
  (SELECT count(*) FROM ps WHERE ps.ord = s.ord
     AND NOT EXISTS (SELECT 1 FROM ps q WHERE q.id = ps.id AND q.ord = s.ord - 1)
     AND EXISTS (SELECT 1 FROM ps q WHERE q.id = ps.id AND q.ord < s.ord - 1)) AS returned{changed}
FROM s
"""


CATALOG_SNAPSHOT_DIFF_SQL = (
    "SELECT fetched_at, present AS products, new AS new_products, missing AS missing_products, "
    "returned AS returned_products FROM (" + _sql_presence("product_feed", "product_id", None) + ")")
SELLER_SNAPSHOT_DIFF_SQL = (
    "SELECT fetched_at, present AS sellers, new AS new_sellers, missing AS missing_sellers, "
    "changed AS status_changed FROM (" + _sql_presence("seller_feed", "seller_id", "status") + ")")

CUSTOMER_COHORTS_MONTHLY_SQL = """
SELECT strftime(co.cohort, '%Y-%m') AS cohort, CAST(datediff('month', co.cohort, m.mo) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(sz.cohort_size) AS cohort_size
FROM (SELECT DISTINCT lower(rtrim(customer_id)) AS c, date_trunc('month', timezone('UTC', order_ts)) AS mo
      FROM silver_orders WHERE order_ts IS NOT NULL) m
JOIN (SELECT lower(rtrim(customer_id)) AS c, min(date_trunc('month', timezone('UTC', order_ts))) AS cohort
      FROM silver_orders WHERE order_ts IS NOT NULL GROUP BY 1) co USING (c)
JOIN (SELECT cohort, count(*) AS cohort_size FROM (
        SELECT lower(rtrim(customer_id)) AS c, min(date_trunc('month', timezone('UTC', order_ts))) AS cohort
        FROM silver_orders WHERE order_ts IS NOT NULL GROUP BY 1) GROUP BY cohort) sz ON sz.cohort = co.cohort
GROUP BY co.cohort, months_since
"""

ORDER_OUTCOMES_BY_SELLER_SQL = """
SELECT min(o.seller_id) AS seller_id, count(*) AS orders, count(*) FILTER (f.final_status = 'CANCELLED') AS cancelled,
       count(*) FILTER (f.final_status = 'RETURNED') AS returned,
       count(*) FILTER (f.final_status = 'CANCELLED') / count(*) AS cancel_rate,
       count(*) FILTER (f.final_status = 'RETURNED') / count(*) AS return_rate
FROM gold_orders o LEFT JOIN (
  SELECT lower(rtrim(order_id)) AS k, upper(rtrim(status)) AS final_status FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(rtrim(order_id))
                                 ORDER BY load_datetime DESC, partition_id DESC, sequence_number DESC, line_no) AS rn
    FROM clean_order_lines) WHERE rn = 1) f ON f.k = lower(rtrim(o.order_id))
GROUP BY lower(rtrim(o.seller_id))
"""

SELLER_SALES_TREND_SQL = """
SELECT w.seller_id, w.week_start, w.revenue, p.revenue AS prev_week_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST((w.revenue - p.revenue) / p.revenue AS DOUBLE) * 100.0 END AS pct_change
FROM (SELECT lower(rtrim(seller_id)) AS k, CAST(date_trunc('week', timezone('UTC', order_ts)) AS DATE) AS week_start,
             min(seller_id) AS seller_id, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue
      FROM gold_order_lines WHERE seller_id IS NOT NULL GROUP BY 1, 2) w
LEFT JOIN (SELECT lower(rtrim(seller_id)) AS k, CAST(date_trunc('week', timezone('UTC', order_ts)) AS DATE) AS week_start,
                  CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue
           FROM gold_order_lines WHERE seller_id IS NOT NULL GROUP BY 1, 2) p
  ON p.k = w.k AND p.week_start = w.week_start - 7
"""
