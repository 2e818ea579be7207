"""Rows, versions and erasures that must survive restarts, reruns and odd input."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bazaar import schemas
from bazaar.plans import dimensions, erasure, reports
from bazaar.sources import tables
from bazaar.sources.messages import decode_click_messages, read_messages_stream
from bazaar.streaming.tolerance import read_adjusted, start_out_of_order

START = dt.datetime(2024, 5, 1)


def clicks(spark, numbers):
    """Broker messages made up for these tests, one second apart but for a late one in seven."""
    rows = spark.createDataFrame([(n % 2, n, n - 100 * (n % 7 == 0)) for n in numbers], "partition_id int, sequence_number long, at long")
    at = F.unix_timestamp(F.lit(START)) + F.col("at")
    body = F.to_json(F.struct(F.concat(F.lit("e"), "sequence_number").alias("event_id"), F.lit("s").alias("session_id"),
                              F.lit("/").alias("url"), F.lit("view_page").alias("event_type"), at.alias("timestamp")))
    return rows.select("partition_id", "sequence_number", F.timestamp_seconds(at).alias("enqueued_at"), body.alias("body"))


def finished(query):
    query.awaitTermination()
    assert query.exception() is None


def test_out_of_order_stream_keeps_every_row_of_shuffled_files(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    for numbers in (range(14000, 30000), range(14010)):  # the earlier numbers come second, with replays
        shuffled = list(numbers)
        random.Random(1).shuffle(shuffled)
        clicks(spark, shuffled).repartition(8).write.mode("append").parquet(landing)
        rows = decode_click_messages(read_messages_stream(spark, landing)).filter("parse_ok")
        finished(start_out_of_order(rows, out, str(tmp_path / "ckpt")))
    rows = read_adjusted(spark, out).collect()
    got = {r.sequence_number: r for r in rows}
    assert len(rows) == len(got) == 30000
    for part in (0, 1):
        high = None
        for n in range(part, 30000, 2):
            high = max(high or got[n].event_ts, got[n].event_ts)
            assert got[n].adjusted_ts == max(got[n].event_ts, high - dt.timedelta(seconds=50))


def test_customers_erased_before_their_first_refresh_stay_erased(spark):
    # An invented customer.
    record = spark.createDataFrame([("c1", "Ann", "ann@example.org", "1 Road", "Town", "Land", START, 0, 1)],
                                   "customer_id string, name string, email string, address string, city string, country string, "
                                   "load_datetime timestamp, partition_id int, sequence_number long")
    history = spark.createDataFrame([], schemas.SILVER_CUSTOMER) if hasattr(schemas, "SILVER_CUSTOMER") else dimensions.customer_history(record.limit(0))
    erased = spark.createDataFrame([("C1 ",)], "customer_id string")
    (row,) = dimensions.refresh_customers(history, record, START + dt.timedelta(days=1), erased=erased).collect()
    assert row.customer_id == "c1" and row.name is None and row.email is None and row.address is None


def test_a_repeated_purge_returns_its_own_rows(spark, tmp_path):
    root = str(tmp_path / "wh")
    tables.create_layers(spark, root)
    for customer in ("a", "b"):
        requests = spark.createDataFrame([(1, customer, START, "email")], "request_id long, customer_id string, requested_at timestamp, channel string")
        out = erasure.purge_on_request(spark, root, requests, START + dt.timedelta(days=1))
        assert [r.customer_id for r in out.collect()] == [customer]


@pytest.mark.parametrize(("body", "ok", "known"), [
    ('{"event_id": "x", "timestamp": 1714521600.5}', True, True),
    ("{'event_id': 'x'}", False, False),
    ('{"event_id": "x"} junk', False, False),
    ('{"event_id": "x", "timestamp": 1714521600000000}', True, False),
    ('{"event_id": "x", "timestamp": "NaN"}', True, False),
])
def test_malformed_bodies_and_impossible_times(spark, body, ok, known):
    rows = spark.createDataFrame([(0, 1, START, body)], schemas.MESSAGE)
    (row,) = decode_click_messages(rows).collect()
    assert (row.parse_ok, row.event_ts is not None) == (ok, known)


def test_sales_by_seller_worked_out_by_hand(spark):
    sellers = spark.createDataFrame([("s1", "One"), ("s2", "Two")], "seller_id string, name string")
    products = spark.createDataFrame([("p1", "S1 "), ("p2", "s1"), ("p3", None)], "product_id string, seller_id string")
    orders = spark.createDataFrame([("o1", "c1", "P1", 2, 1.5), ("o2", "c1", "p2", 1, 4.0), ("o3", "c2", "p3", 1, 9.0), ("o4", "c2", "p9", 1, 9.0)],
                                   "order_id string, customer_id string, product_id string, quantity int, unit_price double")
    out = {r.seller_id: r for r in reports.sales_by_seller(sellers, products, orders).collect()}
    assert tuple(out["s1"]) == ("s1", "One", 7.0, 2, 1) and tuple(out["s2"]) == ("s2", "Two", None, 0, 0)
