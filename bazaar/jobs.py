"""Named warehouse jobs over a folder of raw input tables.

Every function takes ``(spark, data_dir)``: the session and the folder that
holds the raw tables (``order_messages``, ``click_messages``,
``product_feed``, ``seller_feed``, ``metric_samples``, ``audit_logs``,
``erasure_requests``, ``purge_audit``) as Parquet. Each returns a DataFrame;
jobs with side effects (streams, erasure) write below the session's
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.history import consecutive_changes
from bazaar.plans import (access, bronze, cleaning, clickstream, customers, delivery, dimensions, erasure, facts, feeds, monitoring,
                          privacy, reconciliation, reports)
from bazaar.plans.warehouse import Marketplace
from bazaar.session import run_folder
from bazaar.sources import tables

UTC = dt.timezone.utc
# Run parameters of the scheduled jobs.
PURGE_AS_OF = dt.datetime(2026, 1, 1, tzinfo=UTC)
CHECKOUTS_AS_OF = dt.datetime(2026, 1, 1, tzinfo=UTC)
RESTORE_DATE = dt.datetime(2025, 1, 1, tzinfo=UTC)
CATALOG_AT = dt.datetime(2024, 6, 15, 12, 0, tzinfo=UTC)
STREAM_START = dt.datetime(2025, 7, 1, tzinfo=UTC)
SILVER_LOADED_BY = dt.datetime(2025, 7, 1, tzinfo=UTC)
ADMINS = ("sqladmin",)


def _m(spark: SparkSession, data_dir: str) -> Marketplace:
    return Marketplace(spark, data_dir)


# ---- decoding and bronze -------------------------------------------------------

def decode_order_messages(spark, data_dir) -> DataFrame:
    return _m(spark, data_dir).decoded_orders.drop("has_customer")


def decode_click_messages(spark, data_dir) -> DataFrame:
    return _m(spark, data_dir).decoded_clicks


def extract_order_customers(spark, data_dir) -> DataFrame:
    return _m(spark, data_dir).order_customers


def _ingested(spark, data_dir, table: str) -> DataFrame:
    root = run_folder(spark, "warehouse")
    feeds.land_feed(spark, root, _m(spark, data_dir).raw(f"{table}_feed"), table)
    return tables.read_table(spark, root, "bronze", table)


def ingest_product_feed(spark, data_dir) -> DataFrame:
    return _ingested(spark, data_dir, "product")


def ingest_seller_feed(spark, data_dir) -> DataFrame:
    return _ingested(spark, data_dir, "seller")


def reconcile_order_loads(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return reconciliation.reconcile_order_loads(m.raw("order_messages"), m.bronze_order_lines, m.silver_order_lines, m.gold_product)


def adjust_late_events(spark, data_dir) -> DataFrame:
    from bazaar.streaming.tolerance import adjust_late

    clicks = _m(spark, data_dir).decoded_clicks.filter(F.col("parse_ok") & F.col("event_ts").isNotNull())
    return adjust_late(clicks, "event_ts", "enqueued_at").select(
        "partition_id", "sequence_number", "event_id", "event_ts", "enqueued_at", "adjusted_ts", "is_late")


def adjust_out_of_order_events(spark, data_dir) -> DataFrame:
    """The batch form; ``bazaar.streaming.runs`` has the stream with its state."""
    from bazaar.streaming.tolerance import adjust_out_of_order

    m = _m(spark, data_dir)
    valid = m.decoded_clicks.filter(F.col("parse_ok") & F.col("event_ts").isNotNull())
    return adjust_out_of_order(bronze.distinct_messages(valid, ["event_ts"]))


# ---- cleaning and quality ------------------------------------------------------

def clean_products(spark, data_dir) -> DataFrame:
    return cleaning.clean_products(_m(spark, data_dir).bronze_products)


def clean_sellers(spark, data_dir) -> DataFrame:
    return cleaning.clean_sellers(_m(spark, data_dir).bronze_sellers)


def clean_customers(spark, data_dir) -> DataFrame:
    return cleaning.clean_customers(_m(spark, data_dir).bronze_customers)


def clean_order_lines(spark, data_dir) -> DataFrame:
    return _m(spark, data_dir).clean_order_lines


def clean_clicks(spark, data_dir) -> DataFrame:
    return _m(spark, data_dir).clean_clicks


def quarantine_bad_products(spark, data_dir) -> DataFrame:
    return cleaning.quarantine_products(_m(spark, data_dir).bronze_products)


def quarantine_bad_order_lines(spark, data_dir) -> DataFrame:
    return cleaning.quarantine_order_lines(_m(spark, data_dir).bronze_order_lines)


def feed_quality_by_seller(spark, data_dir) -> DataFrame:
    return cleaning.feed_quality_by_seller(_m(spark, data_dir).raw("product_feed"))


def order_constraint_violations(spark, data_dir) -> DataFrame:
    return cleaning.order_constraint_violations(_m(spark, data_dir).bronze_order_lines)


# ---- silver ---------------------------------------------------------------------

def product_history(spark, data_dir) -> DataFrame:
    return _m(spark, data_dir).product_history


def seller_history(spark, data_dir) -> DataFrame:
    return _m(spark, data_dir).seller_history


def customer_history(spark, data_dir) -> DataFrame:
    return _m(spark, data_dir).customer_history


def silver_orders(spark, data_dir) -> DataFrame:
    return _m(spark, data_dir).silver_orders


def silver_order_lines(spark, data_dir) -> DataFrame:
    return _m(spark, data_dir).silver_order_lines


def silver_clicks(spark, data_dir) -> DataFrame:
    return _m(spark, data_dir).silver_clicks


def _current_and_incoming(m: Marketplace):
    """Product versions current before the last snapshot, and the latest clean row per product."""
    last = m.bronze_products.agg(F.max("load_datetime")).first()[0]
    earlier = m.bronze_products.filter(F.col("load_datetime") < F.lit(last))
    current = dimensions.product_history(earlier, with_tech_id=False).filter(F.col("is_current"))
    incoming = dimensions.incoming_products(m.bronze_products)
    return current, incoming


def product_changes(spark, data_dir) -> DataFrame:
    return dimensions.product_changes(*_current_and_incoming(_m(spark, data_dir)))


def new_or_changed_products(spark, data_dir) -> DataFrame:
    return dimensions.new_or_changed_products(*_current_and_incoming(_m(spark, data_dir)))


def unseen_order_ids(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return facts.unseen_order_ids(m.silver_orders, m.clean_order_lines, SILVER_LOADED_BY)


def catalog_as_of(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return reports.catalog_as_of(m.product_versions, m.seller_versions, CATALOG_AT)


def seller_status_changes(spark, data_dir) -> DataFrame:
    ch = consecutive_changes(_m(spark, data_dir).seller_versions, "seller_id", "status", ci=True)
    return ch.select("seller_id", "changed_at", "old_status", "new_status")


def product_price_changes(spark, data_dir) -> DataFrame:
    ch = consecutive_changes(_m(spark, data_dir).product_versions, "product_id", "unit_price", ci=False)
    pct = ((F.col("new_unit_price") - F.col("old_unit_price")) / F.col("old_unit_price")).cast("double") * F.lit(100.0)
    return ch.select("product_id", "changed_at", F.col("old_unit_price").alias("old_price"),
                     F.col("new_unit_price").alias("new_price"), pct.alias("pct_change"))


# ---- gold -------------------------------------------------------------------------

def gold_customer(spark, data_dir) -> DataFrame:
    return _m(spark, data_dir).gold_customer


def gold_product(spark, data_dir) -> DataFrame:
    return _m(spark, data_dir).gold_product


def gold_seller(spark, data_dir) -> DataFrame:
    return _m(spark, data_dir).gold_seller


def gold_orders(spark, data_dir) -> DataFrame:
    return _m(spark, data_dir).gold_orders


def gold_order_lines(spark, data_dir) -> DataFrame:
    return _m(spark, data_dir).gold_order_lines


def gold_clickstream(spark, data_dir) -> DataFrame:
    return _m(spark, data_dir).gold_clickstream


# ---- reports ----------------------------------------------------------------------

def sales_by_seller(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return reports.sales_by_seller(m.gold_seller, m.gold_product, m.gold_orders)


def sales_by_seller_line_grain(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return reports.sales_by_seller(m.gold_seller, m.gold_product, m.gold_order_lines)


def approx_unique_customers_by_seller(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return reports.approx_unique_customers_by_seller(m.gold_seller, m.gold_product, m.gold_orders)


def seller_order_lines(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return reports.seller_order_lines(m.gold_seller, m.gold_product, m.gold_orders)


def _stored_gold(spark, data_dir) -> dict[str, DataFrame]:
    """The gold tables that sellers may see, written once and read by every view and count."""
    m, root = _m(spark, data_dir), run_folder(spark, "warehouse")
    for name, table in (("seller", m.gold_seller), ("product", m.gold_product), ("orders", m.gold_orders)):
        tables.write_new_table(table, root, "gold", name)
    return {name: tables.read_table(spark, root, "gold", name) for name in ("seller", "product", "orders")}


def seller_row_filter(spark, data_dir) -> DataFrame:
    gold = _stored_gold(spark, data_dir)
    return access.filter_by_seller(gold["orders"], access.busiest_seller(gold["seller"], gold["orders"]), ADMINS)


def seller_scoped_sales_report(spark, data_dir) -> DataFrame:
    """The busiest seller's report, read from the views published for it."""
    gold = _stored_gold(spark, data_dir)
    principal = access.busiest_seller(gold["seller"], gold["orders"])
    views = access.secured_views(gold, principal, ADMINS, register=True)
    return reports.sales_by_seller(*(spark.table(f"`{access.view_name(name, principal)}`") for name in views))


def publish_seller_views(spark, data_dir) -> DataFrame:
    return access.publish_views(_stored_gold(spark, data_dir), ADMINS)


def daily_sales_by_seller(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return reports.daily_sales_by_seller(m.silver_order_lines, m.gold_product)


def monthly_sales_by_category(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return reports.monthly_sales_by_category(m.silver_order_lines, m.gold_product)


def sales_by_seller_at_order_time(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return reports.sales_by_seller_at_order_time(m.silver_order_lines, m.product_versions)


def order_outcomes_by_seller(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return reports.order_outcomes_by_seller(m.gold_orders, m.clean_order_lines)


def seller_sales_trend(spark, data_dir) -> DataFrame:
    return reports.seller_sales_trend(_m(spark, data_dir).gold_order_lines)


def customer_order_summary(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return reports.customer_order_summary(m.gold_customer, m.silver_order_lines)


def customer_lifetime_value(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return customers.customer_lifetime_value(m.gold_customer, m.silver_order_lines)


def order_lifecycle(spark, data_dir) -> DataFrame:
    """The stored lifecycle table after two loads, the second with later status messages."""
    lines, root = _m(spark, data_dir).clean_order_lines, run_folder(spark, "warehouse")
    before = F.col("load_datetime") < F.lit(SILVER_LOADED_BY).cast("timestamp")
    customers.update_order_lifecycle(spark, root, lines.filter(before))
    return customers.update_order_lifecycle(spark, root, lines.filter(~before))


def products_bought_together(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return customers.products_bought_together(m.silver_order_lines, m.gold_product)


def abandoned_checkouts(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return customers.abandoned_checkouts(m.silver_clicks, m.silver_orders, m.gold_customer, m.gold_product,
                                         CHECKOUTS_AS_OF)


def customer_cohorts_monthly(spark, data_dir) -> DataFrame:
    return reports.customer_cohorts_monthly(_m(spark, data_dir).silver_orders)


def orders_without_seller(spark, data_dir) -> DataFrame:
    return reports.orders_without_seller(_m(spark, data_dir).gold_orders)


def stock_by_seller(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return reports.stock_by_seller(m.gold_seller, m.gold_product)


def catalog_snapshot_diff(spark, data_dir) -> DataFrame:
    return reports.catalog_snapshot_diff(_m(spark, data_dir).raw("product_feed"))


def seller_snapshot_diff(spark, data_dir) -> DataFrame:
    return reports.seller_snapshot_diff(_m(spark, data_dir).raw("seller_feed"))


def order_total_mismatch(spark, data_dir) -> DataFrame:
    return delivery.order_total_mismatch(_m(spark, data_dir).decoded_orders)


# ---- clickstream and delivery --------------------------------------------------------

def session_summary(spark, data_dir) -> DataFrame:
    return clickstream.session_summary(_m(spark, data_dir).silver_clicks)


def conversion_funnel_daily(spark, data_dir) -> DataFrame:
    return clickstream.conversion_funnel_daily(_m(spark, data_dir).silver_clicks)


def top_viewed_products(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return clickstream.top_viewed_products(m.silver_clicks, m.gold_product)


def approx_daily_unique_visitors(spark, data_dir) -> DataFrame:
    return clickstream.approx_daily_unique_visitors(_m(spark, data_dir).silver_clicks)


def late_arrival_report(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return delivery.late_arrival_report(m.decoded_orders, m.decoded_clicks)


def duplicate_delivery_report(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return delivery.duplicate_delivery_report(m.decoded_orders, m.decoded_clicks, m.raw("order_messages"),
                                              m.raw("click_messages"))


# ---- monitoring ------------------------------------------------------------------------

def cpu_alert(spark, data_dir) -> DataFrame:
    return monitoring.cpu_alert(_m(spark, data_dir).raw("metric_samples"))


def storage_alert(spark, data_dir) -> DataFrame:
    return monitoring.storage_alert(_m(spark, data_dir).raw("metric_samples"))


def failed_login_alert(spark, data_dir) -> DataFrame:
    return monitoring.failed_login_alert(_m(spark, data_dir).raw("audit_logs"))


def dropped_table_alert(spark, data_dir) -> DataFrame:
    return monitoring.dropped_table_alert(_m(spark, data_dir).raw("audit_logs"))


def failed_logins_by_principal_daily(spark, data_dir) -> DataFrame:
    return monitoring.failed_logins_by_principal_daily(_m(spark, data_dir).raw("audit_logs"))


def metric_hourly_peaks(spark, data_dir) -> DataFrame:
    return monitoring.metric_hourly_peaks(_m(spark, data_dir).raw("metric_samples"))


# ---- privacy -----------------------------------------------------------------------------

def customer_last_activity(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return privacy.customer_last_activity(m.bronze_customers, m.bronze_order_lines, m.bronze_clicks)


def inactive_customers(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return privacy.inactive_customers(m.bronze_customers, m.bronze_order_lines, m.bronze_clicks, PURGE_AS_OF)


def anonymize_customer_versions(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return privacy.anonymize(m.customer_history, privacy.id_keys(m.raw("erasure_requests")))


def erasure_target_rows(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return privacy.erasure_target_rows(m.customer_history, m.raw("erasure_requests"))


def erasure_request_coverage(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    return privacy.erasure_request_coverage(m.raw("erasure_requests"), m.bronze_customers, m.customer_history)


def purge_audit_summary(spark, data_dir) -> DataFrame:
    return privacy.purge_audit_summary(_m(spark, data_dir).raw("purge_audit"))


def _customer_layers(spark, m: Marketplace) -> str:
    """Write the customer tables of all three layers and an empty audit to a new warehouse folder."""
    root = run_folder(spark, "warehouse")
    tables.write_new_table(m.bronze_customers, root, "bronze", "customer")
    tables.write_new_table(m.customer_history, root, "silver", "customer")
    tables.write_new_table(m.gold_customer, root, "gold", "customer")
    tables.write_new_table(tables.empty_table(spark, tables.schema_of(*tables.AUDIT)), root, *tables.AUDIT)
    return root


def purge_inactive_customers(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    root = _customer_layers(spark, m)
    return erasure.purge_inactive(spark, root, m.bronze_order_lines, m.bronze_clicks, PURGE_AS_OF)


def purge_customers_on_request(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    root = _customer_layers(spark, m)
    return erasure.purge_on_request(spark, root, m.raw("erasure_requests"), PURGE_AS_OF)


def replay_purges_after_restore(spark, data_dir) -> DataFrame:
    m = _m(spark, data_dir)
    root = _customer_layers(spark, m)
    return erasure.replay_after_restore(spark, root, m.raw("purge_audit"), RESTORE_DATE)


# ---- layers and refresh -------------------------------------------------------------------

def create_warehouse_layers(spark, data_dir) -> DataFrame:
    return tables.create_layers(spark, run_folder(spark, "warehouse"))


def daily_warehouse_refresh(spark, data_dir) -> DataFrame:
    from bazaar.plans.refresh import refresh_warehouse

    m = _m(spark, data_dir)
    root = run_folder(spark, "warehouse")
    tables.create_layers(spark, root)
    last = max((t for name in ("order_messages", "click_messages")
                if (t := m.raw(name).agg(F.max("enqueued_at")).first()[0])), default=None)
    as_of = (last.replace(hour=0, minute=0, second=0, microsecond=0) + dt.timedelta(days=1)) if last else PURGE_AS_OF
    return refresh_warehouse(spark, root, m, as_of)
