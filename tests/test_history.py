"""Type-2 history: merge semantics, and the one-pass backfill equals refresh-by-refresh merging."""

from bazaar import schemas
from bazaar.plans import dimensions
from bazaar.plans.warehouse import Marketplace
from rows import ts, utc

KEY_COLS = ["product_id", "seller_id", "name", "category", "unit_price", "stock", "valid_from", "valid_to", "is_current"]


def feed(spark, rows):
    return spark.createDataFrame([(p, s, n, "Books", price, 5, ts(t)) for p, s, n, price, t in rows],
                                 schemas.BRONZE_PRODUCT)


def replay(spark, bronze_rows):
    """Merge refresh by refresh at each distinct load time."""
    hist = spark.createDataFrame([], schemas.SILVER_PRODUCT)
    times = sorted({r["load_datetime"] for r in bronze_rows.select("load_datetime").distinct().collect()})
    for t in times:
        # the test data is tiny: materialise each refresh to keep plans short
        hist = spark.createDataFrame(dimensions.refresh_products(hist, bronze_rows, t).collect(), schemas.SILVER_PRODUCT)
    return hist


def rows_of(df, cols=KEY_COLS):
    return sorted(tuple(utc(r[c]) if c.startswith("valid") else r[c] for c in cols) for r in df.collect())


def test_a_b_a_case_only_and_absent(spark):
    rows = [
        ("p1", "s1", "Lamp", "5", "2024-01-01 00:00"), ("p2", "s1", "Desk", "9", "2024-01-01 00:00"),
        ("p1", "s1", "LAMP", "5", "2024-01-02 00:00"),                     # case only: no change; p2 absent
        ("p1", "s1", "Lamp", "6", "2024-01-03 00:00"), ("p2", "s1", "Desk", "9", "2024-01-03 00:00"),
        ("p1", "s1", "Lamp", "5", "2024-01-04 00:00"),                     # back to A: third version
    ]
    hist = dimensions.product_history(feed(spark, rows))
    got = {(r["product_id"], str(r["unit_price"]), utc(r["valid_from"]).day,
            utc(r["valid_to"]).day if r["valid_to"] else None, r["is_current"]) for r in hist.collect()}
    assert got == {("p1", "5.00", 1, 3, False), ("p1", "6.00", 3, 4, False), ("p1", "5.00", 4, None, True),
                   ("p2", "9.00", 1, None, True)}
    ids = [r["tech_id"] for r in hist.orderBy("valid_from", "product_id").collect()]
    assert len(set(ids)) == len(ids)
    by_time = {}
    for r in hist.collect():
        by_time.setdefault(r["valid_from"], []).append(r["tech_id"])
    ordered = [by_time[k] for k in sorted(by_time)]
    assert all(max(a) < min(b) for a, b in zip(ordered, ordered[1:]))


def test_merge_twice_changes_nothing(spark):
    rows = [("p1", "s1", "Lamp", "5", "2024-01-01 00:00"), ("p1", "s2", "Lamp", "5", "2024-01-02 00:00")]
    b = feed(spark, rows)
    h = spark.createDataFrame([], schemas.SILVER_PRODUCT)
    for t in (ts("2024-01-01 00:00"), ts("2024-01-02 00:00")):
        h = spark.createDataFrame(dimensions.refresh_products(h, b, t).collect(), schemas.SILVER_PRODUCT)
    again = dimensions.refresh_products(h, b, ts("2024-01-02 00:00"))
    assert rows_of(again, [*KEY_COLS, "tech_id"]) == rows_of(h, [*KEY_COLS, "tech_id"])


def test_backfill_equals_refresh_by_refresh(spark, odd_dir, small_dir):
    for data in (small_dir, odd_dir):
        m = Marketplace(spark, data)
        b = spark.createDataFrame(m.bronze_products.collect(), schemas.BRONZE_PRODUCT)
        assert rows_of(replay(spark, b)) == rows_of(dimensions.product_history(b))


def test_seller_backfill_equals_refresh_by_refresh(spark, odd_dir):
    m = Marketplace(spark, odd_dir)
    b = spark.createDataFrame(m.bronze_sellers.collect(), schemas.BRONZE_SELLER)
    hist = spark.createDataFrame([], schemas.SILVER_SELLER)
    for t in sorted({r[0] for r in b.select("load_datetime").distinct().collect()}):
        hist = spark.createDataFrame(dimensions.refresh_sellers(hist, b, t).collect(), schemas.SILVER_SELLER)
    cols = ["seller_id", "name", "category", "status", "valid_from", "valid_to", "is_current"]
    assert rows_of(hist, cols) == rows_of(dimensions.seller_history(b), cols)


def test_customer_history_nightly_versions(spark):
    recs = [
        (0, 1, "c1", "Ann", "a@x", "1 Road", "Town", "FR", "2024-01-01 10:00"),
        (0, 2, "C1 ", "Ann", "a@x", "1 road", "Town", "FR", "2024-01-01 11:00"),   # case only
        (0, 3, "c1", "Ann", "a@y", "1 Road", "Town", "FR", "2024-01-02 09:00"),
        (0, 4, "c1", "Ann", "a@z", "1 Road", "Town", "FR", "2024-01-02 08:00"),    # earlier the same day
        (0, 5, "c2", "Bob", "b@x", "", "Town", "FR", "2024-01-02 08:00"),         # incomplete: ignored
    ]
    df = spark.createDataFrame([(p, s, c, n, e, a, ci, co, ts(t)) for p, s, c, n, e, a, ci, co, t in recs],
                               "partition_id int, sequence_number long, customer_id string, name string, "
                               "email string, address string, city string, country string, load_datetime timestamp")
    hist = dimensions.customer_history(df).collect()
    got = sorted((r["email"], utc(r["valid_from"]).day, utc(r["valid_to"]).day if r["valid_to"] else None,
                  r["is_current"]) for r in hist)
    assert got == [("a@x", 2, 3, False), ("a@y", 3, None, True)]
