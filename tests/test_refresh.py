"""The daily refresh over a stored warehouse: history matches the one-pass rebuild, reruns change nothing."""

from pathlib import Path

from pyspark.sql import functions as F

from bazaar.plans import dimensions
from bazaar.plans.refresh import merge_customers, refresh_warehouse
from bazaar.plans.warehouse import Marketplace
from bazaar.sources import tables
from rows import ts, utc

COLS = ["product_id", "seller_id", "name", "category", "unit_price", "stock", "valid_from", "valid_to", "is_current"]


def rows_of(df, cols):
    return sorted(tuple(utc(r[c]) if c.startswith("valid") else r[c] for c in cols) for r in df.collect())


def test_refresh_per_snapshot_then_rerun(spark, small_dir, tmp_path):
    m = Marketplace(spark, small_dir)
    root = str(tmp_path / "wh")
    tables.create_layers(spark, root)
    snaps = sorted(r[0] for r in m.raw("product_feed").select("fetched_at").distinct().collect())[:3]
    for t in snaps:
        counts = {(r["layer"], r["table"]): r["rows"] for r in refresh_warehouse(spark, root, m, t).collect()}
    again = {(r["layer"], r["table"]): r["rows"] for r in refresh_warehouse(spark, root, m, snaps[-1]).collect()}
    assert again == counts

    silver = tables.read_table(spark, root, "silver", "product")
    upto = m.bronze_products.filter(F.col("load_datetime") <= F.lit(snaps[-1]))
    assert rows_of(silver, COLS) == rows_of(dimensions.product_history(upto), COLS)
    ids = [r["tech_id"] for r in silver.collect()]
    assert len(ids) == len(set(ids))

    gold_orders = tables.read_table(spark, root, "gold", "orders")
    silver_orders = tables.read_table(spark, root, "silver", "orders")
    assert gold_orders.count() == silver_orders.count()
    assert silver_orders.select(F.lower(F.rtrim("order_id"))).distinct().count() == silver_orders.count()


def test_erasure_survives_later_refreshes(spark, small_dir, tmp_path):
    from bazaar.plans import erasure

    m = Marketplace(spark, small_dir)
    root = str(tmp_path / "wh")
    tables.create_layers(spark, root)
    snaps = sorted(r[0] for r in m.raw("product_feed").select("fetched_at").distinct().collect())
    refresh_warehouse(spark, root, m, snaps[1])
    known = tables.read_table(spark, root, "bronze", "customer").filter(F.col("name").isNotNull()).limit(2).collect()
    assert known
    ids = [r["customer_id"] for r in known]
    requests = spark.createDataFrame([(i, c, snaps[1], "web_form") for i, c in enumerate(ids)],
                                     "request_id long, customer_id string, requested_at timestamp, channel string")
    erasure.purge_on_request(spark, root, requests, snaps[2])
    for t in snaps[2:5]:
        refresh_warehouse(spark, root, m, t)
    keys = [c.lower() for c in ids]
    for layer in ("bronze", "silver", "gold"):
        rows = tables.read_table(spark, root, layer, "customer").filter(F.lower(F.rtrim("customer_id")).isin(keys))
        assert rows.count() >= len(ids)
        assert rows.filter(F.col("name").isNotNull() | F.col("email").isNotNull()).count() == 0, layer


def test_a_backlog_gives_the_whole_history(spark, small_dir):
    from bazaar import jobs

    jobs.daily_warehouse_refresh(spark, small_dir)
    root = max(Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:")).glob("*warehouse*"), key=lambda p: p.stat().st_mtime)
    m = Marketplace(spark, small_dir)
    assert rows_of(tables.read_table(spark, str(root), "silver", "product"), COLS) == rows_of(m.product_history, COLS)
    cols = ["customer_id", "name", "email", "valid_from", "valid_to", "is_current"]
    assert rows_of(tables.read_table(spark, str(root), "silver", "customer"), cols) == rows_of(m.customer_history, cols)
    assert tables.read_table(spark, str(root), "silver", "clickstream").count() == m.silver_clicks.count()


def test_nights_that_are_merged_again_change_no_customer(spark, tmp_path):
    """Customer records made up for the test: versions A, B and C of one customer on three days."""
    root = str(tmp_path / "wh")
    tables.create_layers(spark, root)
    records = spark.createDataFrame(
        [(0, n, "c1", name, "e", "a", "t", "f", ts(f"2024-05-0{n} 10:00")) for n, name in enumerate("ABC", 1)],
        "partition_id int, sequence_number long, customer_id string, name string, email string, address string, city string, country string, load_datetime timestamp")
    want = rows_of(dimensions.customer_history(records), ["name", "valid_from", "valid_to", "is_current"])
    for day in (2, 4, 4, 5):
        merge_customers(spark, root, records.filter(F.col("load_datetime") < F.lit(ts(f"2024-05-0{day} 00:00"))), ts(f"2024-05-0{day} 00:00"))
    assert rows_of(tables.read_table(spark, root, "silver", "customer"), ["name", "valid_from", "valid_to", "is_current"]) == want
    history = tables.read_table(spark, root, "silver", "customer")
    late = dimensions.refresh_customers(history, records.filter("name = 'B'"), ts("2024-05-03 00:00"))
    assert rows_of(late, ["name", "valid_from", "valid_to", "is_current"]) == want


def test_a_record_too_wide_for_the_dimension_stops_no_refresh(spark, tmp_path):
    """Customer records made up for the test: two addresses are longer than their column."""
    root = str(tmp_path / "wh")
    tables.create_layers(spark, root)
    records = spark.createDataFrame(
        [(0, n, who, name, "e", address, "t", "f", ts(f"2024-05-0{n} 10:00"))
         for n, who, name, address in ((1, "c1", "A", "a"), (1, "c2", "X", "a" * 501), (2, "c1", "B", "a" * 501), (3, "c1", "C", "a" * 500))],
        "partition_id int, sequence_number long, customer_id string, name string, email string, address string, city string, country string, load_datetime timestamp")
    merge_customers(spark, root, records, ts("2024-05-04 00:00"))
    found = rows_of(tables.read_table(spark, root, "silver", "customer"), ["customer_id", "name", "valid_from", "valid_to", "is_current"])
    assert [r[:2] + r[4:] for r in found] == [("c1", "A", False), ("c1", "C", True)]
    assert found[0][3] == found[1][2] == utc(ts("2024-05-04 00:00"))


def test_a_later_night_with_only_a_too_wide_record_changes_no_customer(spark, tmp_path):
    """Customer records made up for the test: the second night's name is longer than its column."""
    root = str(tmp_path / "wh")
    tables.create_layers(spark, root)
    records = spark.createDataFrame(
        [(0, n, "c1", name, "e", "a", "t", "f", ts(f"2024-05-0{n} 10:00")) for n, name in enumerate(("A", "B" * 256), 1)],
        "partition_id int, sequence_number long, customer_id string, name string, email string, address string, city string, country string, load_datetime timestamp")
    for day in (2, 3):
        merge_customers(spark, root, records.filter(F.col("load_datetime") < F.lit(ts(f"2024-05-0{day} 00:00"))), ts(f"2024-05-0{day} 00:00"))
    assert rows_of(tables.read_table(spark, root, "silver", "customer"), ["name", "valid_to", "is_current"]) == [("A", None, True)]
