"""Validation rules on hand-built rows, including every bound."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bazaar import schemas
from bazaar.operators.validation import ConstraintViolation, assert_no_violations
from bazaar.plans import cleaning
from rows import ts

T0 = ts("2024-01-01 00:00")


def products(spark, rows):
    return spark.createDataFrame([(*r, T0) for r in rows], schemas.BRONZE_PRODUCT)


def test_product_price_and_stock_bounds(spark):
    rows = [(f"p{i}", "s1", "Name", "Books", price, stock) for i, (price, stock) in enumerate([
        ("0.01", 0), ("10000", 9999), ("12.345", 5), (" 19.90", 5),
        ("0", 5), ("10000.01", 5), ("oops", 5), ("$5", 5), ("1e2", 5), ("", 5), (None, 5),
        ("5", -1), ("5", 10000), ("5", None)])]
    out = {r["product_id"]: r["unit_price"] for r in cleaning.clean_products(products(spark, rows)).collect()}
    assert out == {"p0": Decimal("0.01"), "p1": Decimal("10000.00"), "p2": Decimal("12.35"), "p3": Decimal("19.90")}


def test_product_presence_category_and_collapse(spark):
    rows = [
        (" p1 ", "s1", " Lamp", "home ", "5", 1),     # trimmed ids and name, category ignoring case/trailing spaces
        ("p1", "s1", "Lamp", "Home", "5.00", 1),      # same ignoring case: collapses
        ("p2", "s1", "Lamp", " Home", "5", 1),        # leading space in category is invalid
        ("p3", "s1", "Lamp", "Toys", "5", 1),
        ("  ", "s1", "Lamp", "Home", "5", 1),
        ("p4", None, "Lamp", "Home", "5", 1),
        ("p5", "s1", "", "Home", "5", 1),
    ]
    out = cleaning.clean_products(products(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["product_id"], r["name"], r["category"]) == ("p1", "Lamp", "Home")


def test_quarantine_reasons_in_rule_order(spark):
    rows = [("", None, "", "Toys", "cheap", -1), ("p1", "s1", "n", "Books", "5", 3)]
    q = cleaning.quarantine_products(products(spark, rows)).collect()
    assert len(q) == 1
    assert q[0]["reasons"] == ["missing_product_id", "missing_seller_id", "missing_name", "bad_category",
                               "bad_price", "bad_stock"]


def test_seller_status_rules(spark):
    rows = [("s1", "A", "Books", "ACTIVE "), ("s2", "B", "Books", " active"), ("s3", "C", "Books", "inactive"),
            ("s4", "D", "books", "Pending")]
    df = spark.createDataFrame([(*r, T0) for r in rows], schemas.BRONZE_SELLER)
    out = {r["seller_id"]: r["status"] for r in cleaning.clean_sellers(df).collect()}
    assert out == {"s1": "active", "s4": "pending"}


def order_lines(spark, rows):
    full = [(0, i, 0, *r, T0) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, schemas.BRONZE_ORDER_LINES)


def test_order_line_bounds(spark):
    good = ("o", "p", "c")
    rows = [(*good, q, price, st, T0) for q, price, st in [
        ("1", "0", "PLACED"), ("999", "9999.99", "shipped "), (" 2 ", "1", "CANCELLED"),
        ("0", "1", "PLACED"), ("1000", "1", "PLACED"), ("3.0", "1", "PLACED"), ("", "1", "PLACED"),
        ("1", "10000", "PLACED"), ("1", "9999.995", "PLACED"), ("1", "-1", "PLACED"), ("1", "1", "LOST")]]
    rows.append((*good, "1", "1", "PLACED", None))
    out = cleaning.clean_order_lines(order_lines(spark, rows)).orderBy("sequence_number").collect()
    assert [r["sequence_number"] for r in out] == [0, 1, 2]
    assert out[1]["status"] == "shipped "
    assert out[2]["quantity"] == 2

    q = {r["sequence_number"]: r["reasons"] for r in cleaning.quarantine_order_lines(order_lines(spark, rows)).collect()}
    assert q[3] == ["bad_quantity"] and q[6] == ["missing_field"] and q[8] == ["bad_price"]
    assert q[10] == ["bad_status"] and q[11] == ["bad_timestamp"]


def test_click_url_length_and_guest(spark):
    rows = [("e1", "s", None, "/" + "a" * 999, "view_page"), ("e2", "s", "u", "/" + "a" * 1000, "view_page"),
            ("e3", "s", "u", "/" + "a" * 999 + "   ", "VIEW_PAGE "), ("e4", "s", "u", "/", "purchase")]
    df = spark.createDataFrame([(0, i, *r, T0, T0) for i, r in enumerate(rows)], schemas.BRONZE_CLICKSTREAM)
    out = {r["event_id"]: r for r in cleaning.clean_clicks(df).collect()}
    assert set(out) == {"e1", "e3"}
    assert out["e1"]["user_id"] is None
    assert len(out["e3"]["url"]) == 1000 and out["e3"]["event_type"] == "VIEW_PAGE "


def test_constraint_violations_listed_with_zeros(spark):
    rows = [("o1", "p", "c", "1", "1", "PLACED", T0), ("O1 ", "p", "c", "1", "1", "PLACED", T0),
            ("o2", "p", "c", "x", "1", "PLACED", T0)]
    out = {r["rule"]: r["violations"] for r in cleaning.order_constraint_violations(order_lines(spark, rows)).collect()}
    assert out["order_id_repeated"] == 2 and out["quantity_null"] == 1 and out["status_allowed"] == 0
    assert len(out) == 14
    counts = cleaning.order_constraint_violations(order_lines(spark, rows))
    with pytest.raises(ConstraintViolation):
        assert_no_violations(counts)
    assert_no_violations(counts.filter(F.col("rule") == "status_allowed"))


def test_silver_constraints_on_loaded_tables(spark, small_dir):
    from bazaar.plans.constraints import constraint_violations, silver_constraints
    from bazaar.plans.warehouse import Marketplace

    m = Marketplace(spark, small_dir)
    for table, df in (("orders", m.silver_orders), ("order_lines", m.silver_order_lines),
                      ("clickstream", m.silver_clicks), ("product", m.product_history),
                      ("seller", m.seller_history), ("customer", m.customer_history)):
        broken = {r["rule"]: r["violations"] for r in constraint_violations(df, silver_constraints(table)).collect()
                  if r["violations"]}
        assert broken == {}, (table, broken)
    bad = spark.createDataFrame([("o1", 0, "p", "c", 0, None, "LOST", None, None),
                                 ("O1 ", 0, "p", "c", 1, None, "PLACED", None, None)], schemas.SILVER_ORDERS)
    broken = {r["rule"]: r["violations"] for r in constraint_violations(bad, silver_constraints("orders")).collect()}
    assert broken["key_repeated"] == 2 and broken["quantity_range"] == 1 and broken["status_allowed"] == 1
    assert broken["unit_price_null"] == 2 and broken["order_ts_null"] == 2


def test_unwritable_rows_are_counted(spark):
    from bazaar.plans import bronze

    feed = spark.createDataFrame([("p" * 101, "s", "n", "Books", "1", 1, T0), ("p", "s", "n" * 256, "Books", "1", 1, T0),
                                  ("p", "s", "n", "Books", "1", 1, T0)], schemas.PRODUCT_FEED)
    assert [(r["rule"], r["dropped_rows"]) for r in bronze.feed_drops(feed, bronze.PRODUCT_WIDTHS).collect()] == [
        ("too_long", 2)]
    assert bronze.bronze_products(feed).count() == 1
