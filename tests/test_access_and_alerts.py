"""Row filtering per seller, the scoped report law, and alert thresholds and windows."""

from bazaar import jobs, schemas
from bazaar.plans import access, monitoring, reports
from bazaar.plans.warehouse import Marketplace
from rows import ts, utc


def test_row_filter_principals(spark):
    df = spark.createDataFrame([("o1", "S1"), ("o2", "s2 "), ("o3", None)], "order_id string, seller_id string")

    def ids(p):
        return sorted(r["order_id"] for r in access.filter_by_seller(df, p).collect())
    assert ids("sqladmin") == ["o1", "o2", "o3"]
    assert ids("s1") == ["o1"] and ids("S2") == ["o2"]
    assert ids("nobody") == [] and ids(None) == []


def test_scoped_report_equals_admin_row_for_every_seller(spark, small_dir):
    m = Marketplace(spark, small_dir)
    gold = {"seller": m.gold_seller, "product": m.gold_product, "orders": m.gold_orders}
    admin = {r["seller_id"]: r for r in reports.sales_by_seller(gold["seller"], gold["product"], gold["orders"]).collect()}
    for seller in admin:
        views = access.secured_views(gold, seller)
        scoped = reports.sales_by_seller(views["seller"], views["product"], views["orders"]).collect()
        assert [r.asDict() for r in scoped] == [admin[seller].asDict()]
    principal = access.busiest_seller(m.gold_seller, m.gold_orders)
    assert [r.asDict() for r in jobs.seller_scoped_sales_report(spark, small_dir).collect()] == [admin[principal].asDict()]


def metrics(spark, rows):
    return spark.createDataFrame([("db", m, ts(t), v) for m, t, v in rows], schemas.METRIC_SAMPLES)


def test_cpu_alert_window_and_threshold(spark):
    rows = [("cpu_percent", "2024-01-01 10:00", 95.0),    # at the tick: counts for 10:00
            ("cpu_percent", "2024-01-01 10:05", 99.0),    # T-5 min for 10:10: outside the window
            ("cpu_percent", "2024-01-01 10:16", 90.0),    # exactly 90: no alert
            ("cpu_percent", "2024-01-01 10:21", 91.0),    # 9 minutes before the 10:30 tick: outside its window
            ("cpu_percent", "2024-01-01 10:26", 92.0),
            ("storage_percent", "2024-01-01 10:26", 99.0)]
    out = {(utc(r["alert_time"]).strftime("%H:%M"), r["max_cpu"]) for r in monitoring.cpu_alert(metrics(spark, rows)).collect()}
    assert out == {("10:00", 95.0), ("10:30", 92.0)}


def test_storage_alert_threshold(spark):
    rows = [("storage_percent", "2024-01-01 10:00", 95.0), ("storage_percent", "2024-01-01 10:14", 95.5),
            ("storage_percent", "2024-01-01 10:15", 96.0), ("storage_percent", "2024-01-01 10:16", None)]
    out = {(utc(r["alert_time"]).strftime("%H:%M"), r["max_storage"]) for r in
           monitoring.storage_alert(metrics(spark, rows)).collect()}
    assert out == {("10:15", 96.0)}


def logs(spark, rows):
    return spark.createDataFrame([(ts(t), "db", a, s, "u", "1.2.3.4", True) for t, a, s in rows], schemas.AUDIT_LOGS)


def test_failed_logins_ten_fire_nine_do_not(spark):
    rows = [(f"2024-01-01 10:{i:02d}", "DATABASE AUTHENTICATION FAILED", None) for i in range(10)]
    rows += [(f"2024-01-01 11:{i:02d}", "DATABASE AUTHENTICATION FAILED", None) for i in range(9)]
    rows += [("2024-01-01 11:30", "database authentication failed", None)]
    out = {(utc(r["hour_start"]).hour, r["failed_logins"]) for r in monitoring.failed_login_alert(logs(spark, rows)).collect()}
    assert out == {(10, 10)}


def test_dropped_table_statements(spark):
    rows = [("2024-01-01 10:00", "BATCH COMPLETED", "drop table x"),          # on the tick
            ("2024-01-01 10:01", "BATCH COMPLETED", "DROP TABLE IF EXISTS y"),
            ("2024-01-01 10:02", "BATCH COMPLETED", "  DROP TABLE z"),
            ("2024-01-01 10:03", "BATCH COMPLETED", "DROP VIEW v"),
            ("2024-01-01 10:04", "BATCH COMPLETED", "SELECT 1 -- drop table w"),
            ("2024-01-01 10:05", "BATCH STARTED", "DROP TABLE q")]
    out = {(utc(r["alert_time"]).strftime("%H:%M"), r["dropped_statements"]) for r in
           monitoring.dropped_table_alert(logs(spark, rows)).collect()}
    assert out == {("10:00", 1), ("10:15", 1)}


def test_views_of_two_sellers_exist_side_by_side(spark):
    rows = spark.createDataFrame([("s-1",), ("S-1 ",), ("s-2",), (None,)], "seller_id string")
    gold = {"seller": rows, "product": rows, "orders": rows}
    for principal in ("s-1", "s-2", "sqladmin"):
        access.secured_views(gold, principal, register=True)
    seen = [spark.table(f"`{access.view_name('orders', p)}`").count() for p in ("s-1", "s-2", "sqladmin")]
    assert seen == [2, 1, 4]
