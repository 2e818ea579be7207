"""Reference SQL for the jobs whose result plain SQL can state.

The SQL lives next to the Spark code it describes (``*_SQL`` constants in the
plan modules). Each constant is one SELECT over the raw tables, registered as
views under their names, or over other named fragments; :func:`assemble`
inlines the fragments a query needs as common table expressions, giving one
self-contained statement per job. The statements are written for DuckDB and
compute the same rows as the Spark jobs by a different route (row_number
windows, correlated joins), so tests can compare the two.
"""

from __future__ import annotations

from bazaar.plans import access, bronze, clickstream, cleaning, customers, delivery, dimensions, facts, gold, monitoring, privacy, reconciliation, reports
from bazaar.sources import messages
from bazaar.streaming import dedup, hourly_sales, tolerance

_STREAM_START = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"

# name -> (SELECT statement, fragments it reads)
FRAGMENTS: dict[str, tuple[str, list[str]]] = {
    "decoded_orders": (messages.DECODE_ORDER_MESSAGES_SQL, []),
    "decoded_clicks": (messages.DECODE_CLICK_MESSAGES_SQL, []),
    "bronze_order_lines": (bronze.BRONZE_ORDER_LINES_SQL, ["decoded_orders"]),
    "order_customers": (bronze.ORDER_CUSTOMERS_SQL, ["decoded_orders"]),
    "bronze_customers": (bronze.BRONZE_CUSTOMERS_SQL, ["order_customers"]),
    "bronze_clicks": (bronze.BRONZE_CLICKS_SQL, ["decoded_clicks"]),
    "bronze_products": (bronze.BRONZE_PRODUCTS_SQL, []),
    "bronze_sellers": (bronze.BRONZE_SELLERS_SQL, []),
    "valid_products": (cleaning.VALID_PRODUCTS_SQL, ["bronze_products"]),
    "valid_sellers": (cleaning.VALID_SELLERS_SQL, ["bronze_sellers"]),
    "product_reasons": (cleaning.PRODUCT_REASONS_SQL, ["bronze_products"]),
    "clean_order_lines": (cleaning.CLEAN_ORDER_LINES_SQL, ["bronze_order_lines"]),
    "clean_clicks": (cleaning.CLEAN_CLICKS_SQL, ["bronze_clicks"]),
    "silver_orders": (facts.SILVER_ORDERS_SQL, ["clean_order_lines"]),
    "silver_order_lines": (facts.SILVER_ORDER_LINES_SQL, ["clean_order_lines"]),
    "silver_clicks": (facts.SILVER_CLICKS_SQL, ["clean_clicks"]),
    "product_candidates": (dimensions.PRODUCT_CANDIDATES_SQL, ["valid_products"]),
    "seller_candidates": (dimensions.SELLER_CANDIDATES_SQL, ["valid_sellers"]),
    "product_history": (dimensions.PRODUCT_HISTORY_SQL, ["product_candidates"]),
    "seller_history": (dimensions.SELLER_HISTORY_SQL, ["seller_candidates"]),
    "customer_daily": (dimensions.CUSTOMER_DAILY_SQL, ["order_customers"]),
    "customer_history": (dimensions.CUSTOMER_HISTORY_SQL, ["customer_daily"]),
    "gold_product": (gold.GOLD_PRODUCT_SQL, ["product_history"]),
    "gold_seller": (gold.GOLD_SELLER_SQL, ["seller_history"]),
    "gold_customer": (gold.GOLD_CUSTOMER_SQL, ["customer_history"]),
    "gold_orders": (gold.GOLD_ORDERS_SQL, ["silver_orders", "gold_product"]),
    "gold_order_lines": (gold.GOLD_ORDER_LINES_SQL, ["silver_order_lines", "gold_product"]),
    "gold_clickstream": (gold.GOLD_CLICKSTREAM_SQL, ["silver_clicks"]),
    "clean_products": (cleaning.CLEAN_PRODUCTS_SQL, ["valid_products"]),
    "session_summary": (clickstream.SESSION_SUMMARY_SQL, ["silver_clicks"]),
    "valid_products_before_last": (dimensions.VALID_PRODUCTS_BEFORE_LAST_SQL, ["valid_products", "bronze_products"]),
    "product_candidates_before_last": (dimensions.PRODUCT_CANDIDATES_BEFORE_LAST_SQL, ["valid_products_before_last"]),
    "product_history_before_last": (dimensions.PRODUCT_HISTORY_BEFORE_LAST_SQL, ["product_candidates_before_last"]),
    "incoming_products": (dimensions.INCOMING_PRODUCTS_SQL, ["clean_products"]),
    "ordered_products": (customers.ORDERED_PRODUCTS_SQL, ["silver_order_lines", "gold_product"]),
    "sales_by_seller": (reports.SALES_BY_SELLER_SQL, ["gold_seller", "gold_product", "gold_orders"]),
}

# job name -> (final SELECT, fragments it reads)
JOBS: dict[str, tuple[str, list[str]]] = {
    "decode_order_messages": ("SELECT * EXCLUDE (has_customer) FROM decoded_orders", ["decoded_orders"]),
    "decode_click_messages": ("SELECT * FROM decoded_clicks", ["decoded_clicks"]),
    "extract_order_customers": ("SELECT * FROM order_customers", ["order_customers"]),
    "ingest_product_feed": ("SELECT * FROM bronze_products", ["bronze_products"]),
    "ingest_seller_feed": ("SELECT * FROM bronze_sellers", ["bronze_sellers"]),
    "clean_products": ("SELECT * FROM clean_products", ["clean_products"]),
    "clean_sellers": (cleaning.CLEAN_SELLERS_SQL, ["valid_sellers"]),
    "clean_customers": (cleaning.CLEAN_CUSTOMERS_SQL, ["bronze_customers"]),
    "clean_order_lines": ("SELECT * FROM clean_order_lines", ["clean_order_lines"]),
    "clean_clicks": ("SELECT * FROM clean_clicks", ["clean_clicks"]),
    "quarantine_bad_products": (cleaning.QUARANTINE_BAD_PRODUCTS_SQL, ["product_reasons"]),
    "quarantine_bad_order_lines": (cleaning.QUARANTINE_BAD_ORDER_LINES_SQL, ["bronze_order_lines"]),
    "feed_quality_by_seller": (cleaning.FEED_QUALITY_BY_SELLER_SQL, []),
    "silver_orders": ("SELECT * FROM silver_orders", ["silver_orders"]),
    "silver_order_lines": ("SELECT * FROM silver_order_lines", ["silver_order_lines"]),
    "silver_clicks": ("SELECT * FROM silver_clicks", ["silver_clicks"]),
    "customer_history": ("SELECT * FROM customer_history", ["customer_history"]),
    "gold_product": ("SELECT * FROM gold_product", ["gold_product"]),
    "gold_seller": ("SELECT * FROM gold_seller", ["gold_seller"]),
    "gold_customer": ("SELECT * FROM gold_customer", ["gold_customer"]),
    "gold_orders": ("SELECT * FROM gold_orders", ["gold_orders"]),
    "gold_order_lines": ("SELECT * FROM gold_order_lines", ["gold_order_lines"]),
    "gold_clickstream": ("SELECT * FROM gold_clickstream", ["gold_clickstream"]),
    "sales_by_seller": ("SELECT * FROM sales_by_seller", ["sales_by_seller"]),
    "sales_by_seller_line_grain": (reports.SALES_BY_SELLER_LINE_GRAIN_SQL,
                                   ["gold_seller", "gold_product", "gold_order_lines"]),
    "seller_order_lines": (reports.SELLER_ORDER_LINES_SQL, ["gold_seller", "gold_product", "gold_orders"]),
    "orders_without_seller": (reports.ORDERS_WITHOUT_SELLER_SQL, ["gold_orders"]),
    "stock_by_seller": (reports.STOCK_BY_SELLER_SQL, ["gold_seller", "gold_product"]),
    "daily_sales_by_seller": (reports.DAILY_SALES_BY_SELLER_SQL, ["silver_order_lines", "gold_product"]),
    "monthly_sales_by_category": (reports.MONTHLY_SALES_BY_CATEGORY_SQL, ["silver_order_lines", "gold_product"]),
    "sales_by_seller_at_order_time": (reports.SALES_BY_SELLER_AT_ORDER_TIME_SQL,
                                      ["silver_order_lines", "product_history"]),
    "customer_order_summary": (reports.CUSTOMER_ORDER_SUMMARY_SQL, ["gold_customer", "gold_order_lines"]),
    "catalog_as_of": (reports.CATALOG_AS_OF_SQL, ["product_history", "seller_history"]),
    "cpu_alert": (monitoring.CPU_ALERT_SQL, []),
    "storage_alert": (monitoring.STORAGE_ALERT_SQL, []),
    "failed_login_alert": (monitoring.FAILED_LOGIN_ALERT_SQL, []),
    "dropped_table_alert": (monitoring.DROPPED_TABLE_ALERT_SQL, []),
    "failed_logins_by_principal_daily": (monitoring.FAILED_LOGINS_BY_PRINCIPAL_DAILY_SQL, []),
    "metric_hourly_peaks": (monitoring.METRIC_HOURLY_PEAKS_SQL, []),
    "purge_audit_summary": (privacy.PURGE_AUDIT_SUMMARY_SQL, []),
    "replay_purges_after_restore": (privacy.REPLAY_IDS_SQL, []),
    "purge_customers_on_request": (privacy.REQUESTED_IDS_SQL, []),
    "session_summary": ("SELECT * FROM session_summary", ["session_summary"]),
    "conversion_funnel_daily": (clickstream.CONVERSION_FUNNEL_DAILY_SQL, ["session_summary"]),
    "top_viewed_products": (clickstream.TOP_VIEWED_PRODUCTS_SQL, ["silver_clicks", "gold_product"]),
    "late_arrival_report": (delivery.LATE_ARRIVAL_REPORT_SQL, ["decoded_orders", "decoded_clicks"]),
    "duplicate_delivery_report": (delivery.DUPLICATE_DELIVERY_REPORT_SQL, ["decoded_orders", "decoded_clicks"]),
    "order_total_mismatch": (delivery.ORDER_TOTAL_MISMATCH_SQL, ["decoded_orders"]),
    "catalog_snapshot_diff": (reports.CATALOG_SNAPSHOT_DIFF_SQL, []),
    "seller_snapshot_diff": (reports.SELLER_SNAPSHOT_DIFF_SQL, []),
    "customer_cohorts_monthly": (reports.CUSTOMER_COHORTS_MONTHLY_SQL, ["silver_orders"]),
    "customer_last_activity": (privacy.CUSTOMER_LAST_ACTIVITY_SQL,
                               ["bronze_customers", "bronze_order_lines", "bronze_clicks"]),
    "inactive_customers": (privacy.INACTIVE_CUSTOMERS_SQL, ["bronze_customers", "bronze_order_lines", "bronze_clicks"]),
    "purge_inactive_customers": (privacy.PURGE_INACTIVE_AUDIT_SQL,
                                 ["bronze_customers", "bronze_order_lines", "bronze_clicks"]),
    "erasure_target_rows": (privacy.ERASURE_TARGET_ROWS_SQL, ["customer_history"]),
    "anonymize_customer_versions": (privacy.ANONYMIZE_CUSTOMER_VERSIONS_SQL, ["customer_history"]),
    "erasure_request_coverage": (privacy.ERASURE_REQUEST_COVERAGE_SQL, ["bronze_customers", "customer_history"]),
    "adjust_late_events": (tolerance.ADJUST_LATE_EVENTS_SQL, ["decoded_clicks"]),
    "order_constraint_violations": (cleaning.ORDER_CONSTRAINT_VIOLATIONS_SQL, ["bronze_order_lines"]),
    "unseen_order_ids": (facts.UNSEEN_ORDER_IDS_SQL, ["clean_order_lines", "silver_orders"]),
    "seller_status_changes": (dimensions.SELLER_STATUS_CHANGES_SQL, ["seller_history"]),
    "product_price_changes": (dimensions.PRODUCT_PRICE_CHANGES_SQL, ["product_history"]),
    "product_changes": (dimensions.PRODUCT_CHANGES_SQL, ["incoming_products", "product_history_before_last"]),
    "new_or_changed_products": (dimensions.NEW_OR_CHANGED_PRODUCTS_SQL,
                                ["incoming_products", "product_history_before_last"]),
    "seller_sales_trend": (reports.SELLER_SALES_TREND_SQL, ["gold_order_lines"]),
    "order_outcomes_by_seller": (reports.ORDER_OUTCOMES_BY_SELLER_SQL, ["gold_orders", "clean_order_lines"]),
    "customer_lifetime_value": (customers.CUSTOMER_LIFETIME_VALUE_SQL, ["gold_customer", "gold_order_lines"]),
    "order_lifecycle": (customers.ORDER_LIFECYCLE_SQL, ["clean_order_lines"]),
    "products_bought_together": (customers.PRODUCTS_BOUGHT_TOGETHER_SQL, ["ordered_products"]),
    "abandoned_checkouts": (customers.ABANDONED_CHECKOUTS_SQL,
                            ["silver_clicks", "silver_orders", "gold_customer", "gold_product"]),
    "reconcile_order_loads": (reconciliation.RECONCILE_ORDER_LOADS_SQL,
                              ["bronze_order_lines", "clean_order_lines", "silver_order_lines", "gold_product"]),
    "publish_seller_views": (access.PUBLISH_SELLER_VIEWS_SQL, ["gold_seller", "gold_product", "gold_orders"]),
    "seller_row_filter": (access.SELLER_ROW_FILTER_SQL, ["gold_seller", "gold_orders"]),
    "seller_scoped_sales_report": (
        f"SELECT * FROM sales_by_seller WHERE seller_id = ({access.BUSIEST_SELLER_SQL})",
        ["sales_by_seller", "gold_seller", "gold_orders"]),
}


def _order(names: list[str]) -> list[str]:
    seen: list[str] = []

    def visit(n: str) -> None:
        if n in seen:
            return
        for dep in FRAGMENTS[n][1]:
            visit(dep)
        seen.append(n)
    for n in names:
        visit(n)
    return seen


def assemble(select: str, fragments: list[str]) -> str:
    """One statement: the needed fragments as CTEs, then ``select``."""
    names = _order(fragments)
    if not names:
        return select.strip()
    ctes = ",\n".join(f"{n} AS ({FRAGMENTS[n][0].strip()})" for n in names)
    return f"WITH {ctes}\n{select.strip()}"


ORACLE_SQL: dict[str, str] = {name: assemble(sel, deps) for name, (sel, deps) in JOBS.items()}
