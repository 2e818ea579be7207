"""Erasure of personal data and its audit trail.

Erasure nulls the personal fields of a customer in every stored version and
keeps the row and id as a tombstone: the nulled bronze record keeps later
order messages from re-inserting the customer, and fails cleaning, which is
what makes erasure stick across refreshes. Ids are matched ignoring case and
trailing spaces; the id set is joined, never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.text import ci_key
from bazaar.functions.times import months_before

PERSONAL_FIELDS = ["name", "email", "address", "city", "country"]
PURGE_INACTIVE = "PURGE_INACTIVE_CUSTOMER"
ON_REQUEST = "DROIT_OUBLI"
INACTIVITY_MONTHS = 30


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def id_keys(ids: DataFrame, id_col: str = "customer_id") -> DataFrame:
    """Distinct normalised ids (nulls dropped)."""
    return ids.filter(F.col(id_col).isNotNull()).select(ci_key(id_col).alias("_erase")).distinct()


def anonymize(df: DataFrame, keys: DataFrame, id_col: str = "customer_id",
              fields: list[str] | None = None) -> DataFrame:
    """Null the personal fields of rows whose id is in ``keys`` (from :func:`id_keys`).

    Same rows, same order of columns; other rows are unchanged. Repeated ids
    have no extra effect because ``keys`` is distinct.
    """
    fields = [f for f in (fields or PERSONAL_FIELDS) if f in df.columns]
    hit = keys.withColumn("_hit", F.lit(True))
    joined = df.withColumn("_erase", ci_key(id_col)).join(hit, "_erase", "left")
    erased = F.coalesce(F.col("_hit"), F.lit(False))
    out = joined.select(*[
        (F.when(erased, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c) if c in fields else F.col(c))
        for c in df.columns])
    return out


def erasure_target_rows(history: DataFrame, requests: DataFrame) -> DataFrame:
    keys = id_keys(requests)
    return history.withColumn("_erase", ci_key("customer_id")).join(keys, "_erase", "left_semi").drop("_erase")


def customer_activity(order_lines: DataFrame, clicks: DataFrame, cutoff=None) -> DataFrame:
    """Per normalised customer id: latest order and click times and counts.

    Facts are aggregated before meeting the customer table, so an account
    with a tenth of all clicks is combined map-side. With ``cutoff``, also
    whether any activity happened at or after it.
    """
    def agg(df: DataFrame, id_col: str, ts: str, prefix: str) -> DataFrame:
        recent = [F.max(F.col(ts) >= _ts(cutoff)).alias(f"_{prefix}_recent")] if cutoff is not None else []
        return df.filter(F.col(id_col).isNotNull()).groupBy(ci_key(id_col).alias("_ck")).agg(
            F.max(ts).alias(f"last_{prefix}_ts"), F.count(F.lit(1)).alias(f"_{prefix}_n"), *recent)
    return agg(order_lines, "customer_id", "order_ts", "order").join(
        agg(clicks, "user_id", "event_ts", "click"), "_ck", "full")


def customer_last_activity(customers: DataFrame, order_lines: DataFrame, clicks: DataFrame) -> DataFrame:
    act = customer_activity(order_lines, clicks)
    return customers.select("customer_id", ci_key("customer_id").alias("_ck")).join(act, "_ck", "left").select(
        "customer_id", "last_order_ts", "last_click_ts",
        F.coalesce("_order_n", F.lit(0)).alias("order_lines"), F.coalesce("_click_n", F.lit(0)).alias("clicks"))


def inactive_customers(customers: DataFrame, order_lines: DataFrame, clicks: DataFrame, as_of,
                       months: int = INACTIVITY_MONTHS) -> DataFrame:
    """Customers with no order and no click at or after ``as_of`` minus ``months`` calendar months."""
    cutoff = months_before(_ts(as_of), months)
    act = customer_activity(order_lines, clicks, cutoff)
    joined = customers.select("customer_id", ci_key("customer_id").alias("_ck")).join(act, "_ck", "left")
    active = F.coalesce(F.col("_order_recent"), F.lit(False)) | F.coalesce(F.col("_click_recent"), F.lit(False))
    return joined.filter(~active).select("customer_id", F.greatest("last_order_ts", "last_click_ts").alias(
        "last_activity"))


def audit_rows(ids: DataFrame, action: str, as_of, id_col: str = "customer_id") -> DataFrame:
    """One audit row per id for this run."""
    return ids.select(F.col(id_col).alias("customer_id"), _ts(as_of).alias("action_date"),
                      F.lit(action).alias("action_type"))


def requested_ids(requests: DataFrame, as_of) -> DataFrame:
    """Distinct ids requested before ``as_of`` (smallest spelling per normalised id)."""
    req = requests.filter((F.col("requested_at") < _ts(as_of)) & F.col("customer_id").isNotNull())
    return req.groupBy(ci_key("customer_id").alias("_k")).agg(F.min("customer_id").alias("customer_id")).select(
        "customer_id")


def replay_ids(purge_audit: DataFrame, restore_date) -> DataFrame:
    """Ids audited strictly after ``restore_date`` by either erasure action."""
    rows = purge_audit.filter((F.col("action_date") > _ts(restore_date))
                              & F.col("action_type").isin(PURGE_INACTIVE, ON_REQUEST) & F.col("customer_id").isNotNull())
    return rows.groupBy(ci_key("customer_id").alias("_k")).agg(
        F.min("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("audit_rows"),
        F.max("action_date").alias("last_action_date")).select("customer_id", "audit_rows", "last_action_date")


def erasure_request_coverage(requests: DataFrame, bronze_customers: DataFrame, history: DataFrame) -> DataFrame:
    """Per request: matched a known customer, versions covered, repeat of an earlier request."""
    known = bronze_customers.select(ci_key("customer_id").alias("_k")).distinct().withColumn("_known", F.lit(True))
    versions = history.groupBy(ci_key("customer_id").alias("_k")).agg(F.count(F.lit(1)).alias("_versions"))
    first = requests.filter(F.col("customer_id").isNotNull()).groupBy(ci_key("customer_id").alias("_k")).agg(
        F.min(F.struct("requested_at", "request_id")).alias("_first"))
    req = requests.withColumn("_k", ci_key("customer_id"))
    joined = req.join(known, "_k", "left").join(versions, "_k", "left").join(first, "_k", "left")
    return joined.select(
        "request_id", "customer_id",
        (F.col("customer_id").isNotNull() & F.coalesce("_known", F.lit(False))).alias("matched"),
        F.coalesce("_versions", F.lit(0)).alias("history_versions"),
        F.coalesce(F.struct("requested_at", "request_id") != F.col("_first"), F.lit(False)).alias("repeat_request"))


def purge_audit_summary(purge_audit: DataFrame) -> DataFrame:
    return purge_audit.groupBy(F.date_format("action_date", "yyyy-MM").alias("action_month"), "action_type").agg(
        F.count(F.lit(1)).alias("audit_rows"), F.count_distinct(ci_key("customer_id")).alias("customers"))


# ---- reference SQL (DuckDB, over the raw tables as views) -------------------------

PURGE_AUDIT_SUMMARY_SQL = """
SELECT strftime(timezone('UTC', action_date), '%Y-%m') AS action_month, action_type, count(*) AS audit_rows,
       count(DISTINCT lower(rtrim(customer_id))) AS customers
FROM purge_audit GROUP BY ALL
"""

REPLAY_IDS_SQL = """
SELECT min(customer_id) AS customer_id, count(*) AS audit_rows, max(action_date) AS last_action_date
FROM purge_audit
WHERE action_date > TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND action_type IN ('PURGE_INACTIVE_CUSTOMER', 'DROIT_OUBLI') AND customer_id IS NOT NULL
GROUP BY lower(rtrim(customer_id))
"""

REQUESTED_IDS_SQL = """
SELECT min(customer_id) AS customer_id, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS action_date,
       'DROIT_OUBLI' AS action_type
FROM erasure_requests
WHERE requested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AND customer_id IS NOT NULL
GROUP BY lower(rtrim(customer_id))
"""

_SQL_CUTOFF = "TIMESTAMPTZ '2023-07-01 00:00:00+00'"

CUSTOMER_LAST_ACTIVITY_SQL = """
SELECT c.customer_id,
  (SELECT max(order_ts) FROM bronze_order_lines o WHERE lower(rtrim(o.customer_id)) = lower(rtrim(c.customer_id))) AS last_order_ts,
  (SELECT max(event_ts) FROM bronze_clicks k WHERE lower(rtrim(k.user_id)) = lower(rtrim(c.customer_id))) AS last_click_ts,
  (SELECT count(*) FROM bronze_order_lines o WHERE lower(rtrim(o.customer_id)) = lower(rtrim(c.customer_id))) AS order_lines,
  (SELECT count(*) FROM bronze_clicks k WHERE lower(rtrim(k.user_id)) = lower(rtrim(c.customer_id))) AS clicks
FROM bronze_customers c
"""

INACTIVE_CUSTOMERS_SQL = f"""
SELECT customer_id, greatest(last_order_ts, last_click_ts) AS last_activity FROM ({CUSTOMER_LAST_ACTIVITY_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM bronze_order_lines o
                  WHERE lower(rtrim(o.customer_id)) = lower(rtrim(a.customer_id)) AND o.order_ts >= {_SQL_CUTOFF})
  AND NOT EXISTS (SELECT 1 FROM bronze_clicks k
                  WHERE lower(rtrim(k.user_id)) = lower(rtrim(a.customer_id)) AND k.event_ts >= {_SQL_CUTOFF})
"""

PURGE_INACTIVE_AUDIT_SQL = f"""
SELECT customer_id, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS action_date, 'PURGE_INACTIVE_CUSTOMER' AS action_type
FROM ({INACTIVE_CUSTOMERS_SQL})
"""

_SQL_REQUESTED = "(SELECT lower(rtrim(customer_id)) FROM erasure_requests WHERE customer_id IS NOT NULL)"

ERASURE_TARGET_ROWS_SQL = f"SELECT * FROM customer_history WHERE lower(rtrim(customer_id)) IN {_SQL_REQUESTED}"

ANONYMIZE_CUSTOMER_VERSIONS_SQL = f"""
SELECT customer_id, CASE WHEN hit THEN NULL ELSE name END AS name, CASE WHEN hit THEN NULL ELSE email END AS email,
       CASE WHEN hit THEN NULL ELSE address END AS address, CASE WHEN hit THEN NULL ELSE city END AS city,
       CASE WHEN hit THEN NULL ELSE country END AS country, valid_from, valid_to, is_current
FROM (SELECT *, coalesce(lower(rtrim(customer_id)) IN {_SQL_REQUESTED}, false) AS hit FROM customer_history)
"""

ERASURE_REQUEST_COVERAGE_SQL = """
SELECT r.request_id, r.customer_id,
  coalesce(r.customer_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM bronze_customers b WHERE lower(rtrim(b.customer_id)) = lower(rtrim(r.customer_id))), false) AS matched,
  (SELECT count(*) FROM customer_history h WHERE lower(rtrim(h.customer_id)) = lower(rtrim(r.customer_id))) AS history_versions,
  coalesce(EXISTS (SELECT 1 FROM erasure_requests e WHERE lower(rtrim(e.customer_id)) = lower(rtrim(r.customer_id))
    AND (e.requested_at < r.requested_at OR (e.requested_at = r.requested_at AND e.request_id < r.request_id))),
    false) AS repeat_request
FROM erasure_requests r
"""
