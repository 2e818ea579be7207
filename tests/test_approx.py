"""Approximate distinct counts stay within 5% (or 2 below 40) of the exact counts."""

import os

import pytest
from pyspark.sql import functions as F

from bazaar import jobs


def close(approx, exact):
    return abs(approx - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_approx_counts_within_bounds(spark, scale):
    data = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    approx = {r["seller_id"]: r for r in jobs.approx_unique_customers_by_seller(spark, data).collect()}
    exact = {r["seller_id"]: r for r in jobs.sales_by_seller(spark, data).collect()}
    assert set(approx) == set(exact)
    for k, e in exact.items():
        assert approx[k]["total_orders"] == e["total_orders"]
        assert close(approx[k]["approx_unique_customers"], e["unique_customers"])
        assert e["unique_customers"] != 0 or approx[k]["approx_unique_customers"] == 0

    clicks = jobs.silver_clicks(spark, data).filter(F.col("user_id").isNotNull())
    daily = clicks.groupBy(F.to_date("event_ts").alias("d")).agg(F.count_distinct("user_id").alias("n"),
                                                                 F.count(F.lit(1)).alias("events"))
    want = {r["d"]: (r["n"], r["events"]) for r in daily.collect()}
    got = {r["event_date"]: (r["visitors"], r["events"]) for r in jobs.approx_daily_unique_visitors(spark, data).collect()}
    assert set(got) == set(want)
    assert all(close(got[d][0], want[d][0]) and got[d][1] == want[d][1] for d in want)
