"""Property: for random snapshot sequences, the one-pass history equals refresh-by-refresh merging."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bazaar import schemas
from bazaar.plans import dimensions
from rows import UTC, utc

NAMES = ["Lamp", "LAMP", "lamp ", "Desk", "Chair"]
PRICES = ["5", "5.00", "6", "cheap", "10000.01", "7.5"]

row = st.tuples(st.sampled_from(["p1", "P1", "p2", "p3 ", ""]), st.sampled_from(["s1", "S1 ", "s2"]),
                st.sampled_from(NAMES), st.sampled_from(["Books", "books ", "Toys"]), st.sampled_from(PRICES),
                st.sampled_from([0, 5, 9999, 10000, None]))
snapshots = st.lists(st.lists(row, min_size=0, max_size=5), min_size=1, max_size=4)

COLS = ["product_id", "seller_id", "name", "category", "unit_price", "stock", "valid_from", "valid_to", "is_current"]


def rows_of(df):
    return sorted(tuple(utc(r[c]) if c.startswith("valid") else r[c] for c in COLS) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(snapshots)
def test_backfill_equals_merging(spark, snaps):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    data = [(*r, start + dt.timedelta(days=i)) for i, snap in enumerate(snaps) for r in snap]
    bronze_rows = spark.createDataFrame(data, schemas.BRONZE_PRODUCT)
    hist = spark.createDataFrame([], schemas.SILVER_PRODUCT)
    for i in range(len(snaps)):
        # tiny inputs: materialise each refresh to keep plans short
        hist = spark.createDataFrame(
            dimensions.refresh_products(hist, bronze_rows, start + dt.timedelta(days=i)).collect(),
            schemas.SILVER_PRODUCT)
    assert rows_of(hist) == rows_of(dimensions.product_history(bronze_rows))
