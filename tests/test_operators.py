"""Generic operators against brute-force versions on small random inputs."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaar.operators.asof import asof_join
from bazaar.operators.keys import assign_surrogate_keys
from bazaar.operators.ranking import negate, pick_per_key
from bazaar.streaming.tolerance import adjust_out_of_order
from rows import ts, utc


def test_pick_per_key_matches_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), rnd.randint(0, 5), rnd.randint(0, 3), i, f"v{i}") for i in range(300)]
    rows += [(None, 1, 1, 1000, "null key")]
    df = spark.createDataFrame(rows, "k string, a int, b int, id int, v string")
    got = pick_per_key(df, ["k"], [F.col("a"), negate("b"), negate("id")], columns=["id", "v"])
    w = Window.partitionBy("k").orderBy(F.col("a").desc(), F.col("b").asc(), F.col("id").asc())
    want = df.withColumn("rn", F.row_number().over(w)).filter("rn = 1").select("k", "id", "v")
    def norm(rows):
        return sorted((r["k"] or "", r["k"] is None, r["id"], r["v"]) for r in rows)
    assert norm(got.collect()) == norm(want.collect())


def test_surrogate_keys_dense_unique_and_grouped(spark):
    rows = [(f"k{i}", i % 3) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, g int")
    out = assign_surrogate_keys(df, ["k"], group=F.col("g"), start=100, buckets=7).collect()
    ids = sorted(r["tech_id"] for r in out)
    assert ids == list(range(101, 601))
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append(r["tech_id"])
    assert max(by_group[0]) < min(by_group[1]) and max(by_group[1]) < min(by_group[2])


def test_asof_join_matches_brute_force(spark):
    versions = [("p1", ts("2024-01-01 00:00"), ts("2024-02-15 00:00"), "s1"),
                ("p1", ts("2024-02-15 00:00"), ts("2024-05-01 00:00"), "s2"),
                ("p1", ts("2024-05-01 00:00"), None, "s3"),
                ("P2", ts("2024-03-01 00:00"), None, "s4")]
    v = spark.createDataFrame(versions, "product_id string, valid_from timestamp, valid_to timestamp, seller_id string")
    rnd = random.Random(3)
    facts = [(i, rnd.choice(["p1", "p2 ", "p3"]), ts(f"2024-{rnd.randint(1, 8):02d}-{rnd.randint(1, 28):02d} 12:00"))
             for i in range(200)]
    facts += [(1000, "p1", ts("2024-02-15 00:00")), (1001, "p1", None)]
    f = spark.createDataFrame(facts, "id int, product_id string, order_ts timestamp")
    def key(c):
        return F.lower(F.rtrim(F.col(c)))
    got = {r["id"]: r["seller_id"] for r in asof_join(f, key("product_id"), "order_ts", v, key("product_id"),
                                                         ["seller_id"]).collect()}

    def owner(pid, t):
        for p, a, b, s in versions:
            if t is not None and p.lower() == pid.rstrip().lower() and a <= t and (b is None or t < b):
                return s
        return None
    want = {i: owner(p, t) for i, p, t in facts}
    assert got == want


def test_out_of_order_blocks_match_sequential_scan(spark):
    rnd = random.Random(11)
    rows = []
    for part in range(3):
        t = 1_700_000_000
        for seq in range(200):
            t += rnd.randint(-120, 60)
            rows.append((part, seq * 3 + rnd.randint(0, 2), t))
    df = spark.createDataFrame(rows, "partition_id int, sequence_number long, s long").withColumn(
        "event_ts", F.timestamp_seconds("s")).drop("s")
    got = {(r["partition_id"], r["sequence_number"]): utc(r["adjusted_ts"]) for r in
           adjust_out_of_order(df, block=50).collect()}
    want = {}
    for part in range(3):
        high = None
        for p, seq, t in sorted(r for r in rows if r[0] == part):
            high = t if high is None else max(high, t)
            want[(p, seq)] = max(t, high - 50)
    assert {k: int(v.timestamp()) for k, v in got.items()} == want
