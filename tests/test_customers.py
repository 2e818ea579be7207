"""Customer reports on small inputs with results worked out by hand (all made up for the test)."""

from bazaar.plans import customers
from rows import ts, utc

LINE = "order_id string, product_id string, customer_id string, quantity int, unit_price decimal(18,2), status string, order_ts timestamp"
CLICK = "session_id string, user_id string, url string, event_type string, event_ts timestamp"


def line(order, product, customer, at, status="PLACED", price="2.50"):
    from decimal import Decimal
    return (order, product, customer, 2, Decimal(price), status, ts(at))


def test_lifetime_value(spark):
    lines = spark.createDataFrame([line("o1", "p", "C1 ", "2024-01-01 00:00"), line("O1", "q", "c1", "2024-01-01 00:00"),
                                   line("o2", "p", "c1", "2024-01-04 12:00"), line("o3", "p", "c2", "2024-01-01 00:00")], LINE)
    people = spark.createDataFrame([("c1",), ("C2",), ("c3",)], "customer_id string")
    got = {r[0]: (r[1], r[2] and float(r[2]), r[4]) for r in customers.customer_lifetime_value(people, lines).collect()}
    assert got == {"c1": (2, 15.0, 3.5), "C2": (1, 5.0, None), "c3": (0, None, None)}


def test_lifecycle_takes_later_messages_in_any_order(spark, tmp_path):
    first = spark.createDataFrame([line("O1", "p", "c", "2024-01-02 00:00", "shipped ")], LINE)
    later = spark.createDataFrame([line("o1", "p", "c", "2024-01-01 00:00"), line("o1", "p", "c", "2024-01-02 00:00", "RETURNED"),
                                   line("o2", "p", "c", "2024-01-05 00:00", "CANCELLED")], LINE)
    root = str(tmp_path)
    for lines in (first, later, first):
        out = customers.update_order_lifecycle(spark, root, lines)
    got = {r["order_id"]: r for r in out.collect()}
    assert {k: r["current_status"] for k, r in got.items()} == {"O1": "RETURNED", "o2": "CANCELLED"}
    assert utc(got["O1"]["placed_ts"]) == ts("2024-01-01 00:00") and got["o2"]["placed_ts"] is None


def test_bought_together(spark):
    lines = spark.createDataFrame([line(o, p, "c", "2024-01-01 00:00") for o, p in
                                   [("1", "a"), ("1", "B "), ("1", "b"), ("2", "a"), ("2", "b"), ("2", "c"), ("3", "a"), ("4", "x")]], LINE)
    products = spark.createDataFrame([("a",), ("b",), ("c",)], "product_id string")
    got = sorted(tuple(r) for r in customers.products_bought_together(lines, products, k=1).collect())
    assert got == [("a", 1, "b", 2, 2 / 3), ("b", 1, "a", 2, 1.0), ("c", 1, "a", 1, 1.0)]


def test_abandoned_checkouts(spark):
    day = "2024-03-01 12:00"
    clicks = [(s, u, "/checkout", "checkout_start", ts(day)) for s, u in
              [("s1", "c1"), ("s2", "c2"), ("s3", "c3"), ("s4", "c4"), ("s5", "guest")]]
    clicks += [("s1", None, "/product/P1?x=1", "view_page", ts("2024-03-01 11:00")),
               ("s1", None, "/product/gone", "view_page", ts("2024-03-01 13:00")),
               ("s6", "c1", "/checkout", "checkout_start", ts("2024-03-09 12:01"))]
    orders = [line("o1", "p", "c1", "2024-03-01 11:59"), line("o2", "p", "C2", "2024-03-02 12:00"),
              line("o3", "p", "c3", "2024-03-02 12:01"), line("o4", "p", "c4", day)]
    people = spark.createDataFrame([(f"c{k}",) for k in range(1, 5)], "customer_id string")
    products = spark.createDataFrame([("p1",)], "product_id string")
    out = customers.abandoned_checkouts(spark.createDataFrame(clicks, CLICK), spark.createDataFrame(orders, LINE), people,
                                        products, ts("2024-03-10 12:00"))
    assert sorted((r[0], r[1], r[3]) for r in out.collect()) == [("s1", "c1", "p1"), ("s3", "c3", None)]
