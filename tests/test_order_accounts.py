"""Live hourly sales, daily accounts of order lines, seller views and catalog loads, with results worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from bazaar import schemas
from bazaar.plans import access, bronze, facts, feeds, reconciliation
from bazaar.plans.cleaning import clean_order_lines
from bazaar.sources import tables
from bazaar.sources.catalog import read_catalog_lists
from bazaar.sources.messages import decode_order_messages, read_messages_stream
from bazaar.streaming import hourly_sales
from rows import ts, utc


def order(number, arrived, ordered, order_id, *items, status="PLACED"):
    """An order message made up for these tests; an item is (product, quantity, price) or any other JSON value."""
    lines = [dict(zip(("product_id", "quantity", "unit_price"), i)) if isinstance(i, tuple) else i for i in items]
    body = {"order_id": order_id, "customer": {"id": "c"}, "items": lines, "status": status, "timestamp": ts(ordered).timestamp()}
    return (0, number, ts(arrived), json.dumps(body))


def catalog(spark, *rows):
    return spark.createDataFrame([(p, s, "n", "Books", Decimal(1), 1) for p, s in rows], schemas.GOLD_PRODUCT)


def test_hourly_sales_count_every_line_once_across_a_restart(spark, tmp_path):
    first = [order(1, "2024-05-01 10:59", "2024-05-01 10:58", "A", ("p1", 2, 5), ("p2", 1, 3)),
             order(2, "2024-05-01 11:00:30", "2024-05-01 10:59:50", "B", ("P1 ", 1, 5)),
             order(1, "2024-05-01 10:59", "2024-05-01 10:58", "A", ("p1", 2, 5), ("p2", 1, 3))]  # a replay
    second = [order(3, "2024-05-01 11:00:40", "2024-05-01 10:59:45", "C", ("p1", 4, 5)),  # late, but within the tolerance
              order(4, "2024-05-01 13:00:20", "2024-04-28 09:00", "D", ("p2", 1, 3)),  # days late: counts as 12:59:20
              order(5, "2024-05-01 13:10", "2024-05-01 23:00", "E", ("p2", 2, 3)),  # a clock ahead: counts as 13:10
              order(6, "2024-05-01 13:20", "2024-05-01 13:19", "a ", ("p1", 2, 5), ("p2", 1, 3), status="SHIPPED"),
              order(7, "2024-05-01 13:30", "2024-05-01 13:30", "F", ("gone", 1, 9))]
    landing, path = str(tmp_path / "in"), str(tmp_path / "out")
    owners = catalog(spark, ("p1", "s1"), ("p2", "s2"))

    def totals(products=owners):
        return {(r.seller_id, utc(r.hour_start).hour): (int(r.revenue), r.lines) for r in
                hourly_sales.sales_by_seller_hourly(spark, path, products).collect()}
    for rows, want in ((first, {("s1", 10): (15, 2), ("s2", 10): (3, 1)}),
                       (second, {("s1", 10): (35, 3), ("s2", 10): (3, 1), ("s2", 12): (3, 1), ("s2", 13): (6, 1)})):
        spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):  # the second start finds nothing new
            hourly_sales.start_order_hours(read_messages_stream(spark, landing), path, str(tmp_path / "a")).awaitTermination()
            hourly_sales.start_hourly_totals(spark, path, str(tmp_path / "b")).awaitTermination()
        assert totals() == want
    assert totals(catalog(spark, ("p1", "s2"), ("p2", "s2")))["s2", 10] == (38, 4)  # revenue follows a product to its new owner


def test_a_repeated_micro_batch_adds_nothing(spark, tmp_path):
    rows = spark.createDataFrame([order(1, "2024-05-01 10:59", "2024-05-01 10:58", "A", ("p1", 2, 5))], schemas.MESSAGE)
    for _ in range(2):
        hourly_sales.add_order_hours(decode_order_messages(rows), "s-1", str(tmp_path))
    added = spark.read.parquet(str(tmp_path / "added"))
    assert [(r.product_key, int(r.revenue), r.lines) for r in added.collect()] == [("p1", 10, 1)]


def test_every_order_line_is_accounted_for(spark):
    rows = [order(1, "2024-05-01 10:00", "2024-05-01 10:00", "A", ("p1", 1, 5), ("p2", 0, 5)), order(2, "2024-05-01 11:00", "2024-05-01 10:00", "A", ("p1", 1, 5)),
            order(1, "2024-05-01 10:00", "2024-05-01 10:00", "A", ("p1", 1, 5), ("p2", 0, 5)),
            order(3, "2024-05-01 12:00", "2024-05-01 10:00", "B"), (0, 4, ts("2024-05-01 12:00"), '{"order_id":'),
            order(5, "2024-05-02 09:00", "2024-05-01 10:00", "A", ("p1", 1, 5), status="SHIPPED"), order(6, "2024-05-02 09:00", "2024-05-02 09:00", "C", ("gone", 1, 5)),
            (0, 7, ts("2024-05-04 12:00"), "[]")]
    messages = spark.createDataFrame(rows, schemas.MESSAGE)
    lines = bronze.order_lines(decode_order_messages(messages))
    silver = facts.silver_order_lines(clean_order_lines(lines))
    out = reconciliation.reconcile_order_loads(messages, lines, silver, catalog(spark, ("P1", "s1"))).orderBy("load_date").collect()
    assert [tuple(r) for r in out] == [
        (dt.date(2024, 5, 1), 4, 2, 3, 1, 1, 1, 0), (dt.date(2024, 5, 2), 2, 0, 2, 0, 1, 1, 1), (dt.date(2024, 5, 4), 1, 1, 0, 0, 0, 0, 0)]


def test_an_odd_item_loses_only_itself(spark):
    good = ("p1", "2", 5)
    rows = [order(n, "2024-05-01 10:00", "2024-05-01 10:00", "A", *items) for n, items in enumerate(
        [(good, 5), ("text", good), (None, good, [good]), (good, {"product_id": {"a": 1}}), (5,)])]
    out = decode_order_messages(spark.createDataFrame(rows, schemas.MESSAGE)).orderBy("sequence_number").collect()
    found = [[i and i.product_id for i in r["items"]] for r in out]
    assert found == [["p1", None], [None, "p1"], [None, "p1", None], ["p1", None], [None]]
    assert all(r.parse_ok and r.order_id == "A" for r in out) and out[0]["items"][0].quantity == "2"


def test_sellers_see_their_own_rows_side_by_side(spark):
    sellers = spark.createDataFrame([("S1", "a", "Books", "active"), ("s2 ", "b", "Books", "active"), ("s3", "c", "Books", "active")], schemas.GOLD_SELLER)
    orders = spark.createDataFrame([("o1", "s1"), ("o2", "S1 "), ("o3", "s2"), ("o4", None)], "order_id string, seller_id string")
    gold = {"seller": sellers, "product": catalog(spark, ("p1", "s1"), ("p2", "lost")), "orders": orders}
    seen = {(r.principal, r.table_name): r.visible_rows for r in access.publish_views(gold, ("boss",)).collect()}
    assert seen == {("S1", "seller"): 1, ("S1", "product"): 1, ("S1", "orders"): 2, ("s2 ", "seller"): 1, ("s2 ", "product"): 0, ("s2 ", "orders"): 1,
                    ("s3", "seller"): 1, ("s3", "product"): 0, ("s3", "orders"): 0, ("boss", "seller"): 3, ("boss", "product"): 2, ("boss", "orders"): 4}
    assert {p: spark.table(f"`{access.view_name('orders', p)}`").count() for p in ("S1", "s2 ", "s3", "boss")} == {"S1": 2, "s2 ": 1, "s3": 0, "boss": 4}


def test_catalog_lists_keep_digits_and_load_once(spark, tmp_path):
    lists = [("2024-05-01 03:00", '[{"product_id":"p1","unit_price":19.90,"stock":3,"name":" \\u00e9{"}, 7, {"product_id":"p1","unit_price":"1e2","stock":"4"}]'),
             ("2024-05-02 03:00", json.dumps([{"product_id": "p2", "unit_price": None, "name": "x" * 300}, {"product_id": "p3", "stock": -1}])),
             ("2024-05-03 03:00", "[]"), ("2024-05-04 03:00", "not JSON"), ("2024-05-05 03:00", None)]
    frame = spark.createDataFrame([(ts(t), body) for t, body in lists], "fetched_at timestamp, body string")
    rows, root = read_catalog_lists(frame, schemas.PRODUCT_FEED), str(tmp_path)
    assert rows.columns == schemas.PRODUCT_FEED.fieldNames()
    assert [feeds.land_feed(spark, root, rows, "product") for _ in range(2)][0] == 1
    landed = tables.read_table(spark, root, "bronze", "product").orderBy("load_datetime", "stock").collect()
    assert [(r.product_id, r.unit_price, r.stock, r.name) for r in landed] == [("p1", "19.90", 3, " é{"), ("p1", "1e2", 4, None), ("p3", None, -1, None)]
    report = spark.read.parquet(feeds.drops_path(root, "product")).filter(F.col("until") == F.lit(ts("2024-05-02 03:00")))
    assert {(r.rule, r.dropped_rows) for r in report.collect()} == {("too_long", 1)}
