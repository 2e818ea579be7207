import math
import random

from pyspark.sql import functions as F

from bazaar.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score long"


def by_hand(rows, anchors, positives=5, few=5, share=80):
    """Every anchor against all rows, one at a time."""
    known = {}
    for key, vector, label, _ in rows:
        if None not in (key, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            known[key] = min(known.get(key, (label, vector)), (label, vector))
    out = []
    for a in (k for k in known if anchors(k)):
        scored = sorted((-sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(known[a][1], v)), k, label == known[a][0])
                        for k, (label, v) in known.items() if k != a)
        for top, p, _ in [s for s in scored if s[2]][:positives]:
            window = [s for s in scored if not s[2] and share * -top <= 100 * -s[0] <= 100 * -top]
            out += [(a, p, n, k, -top, -s) for n, (s, k, _) in enumerate(window[:few], 1)]
    return sorted(out)


def test_negatives_equal_a_full_search_whatever_the_bounds(spark, monkeypatch):
    rng = random.Random(2)
    vectors = [[rng.choice([-0.5, -0.125, 0.0, 0.25, 0.3, 1.0]) for _ in range(3)] for _ in range(40)]
    rows = [(k, rng.choice(vectors), rng.randrange(3), 1) for k in range(300)]
    rows += [(300, None, 1, 1), (301, [1.0, None, 1.0], 1, 1), (302, [1.0, float("nan"), 0.0], 1, 1), (303, [float("inf"), 0.0, 0.0], 1, 1), (304, [1.0] * 3, None, 1),
             (None, [1.0] * 3, 1, 1), (305, [1.0], 2, 1), (306, [], 2, 1), (0, [9.0] * 3, 9, 1), *rows[:20]]
    frame, chosen = spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0
    want = by_hand(rows, lambda k: k % 10 == 0)
    assert len(want) > 300
    assert sorted(map(tuple, negatives.hard_negatives(frame, chosen).collect())) == want
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 8)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 3)
    assert sorted(map(tuple, negatives.hard_negatives(frame, chosen).collect())) == want
    assert negatives.hard_negatives(frame.limit(0), chosen).count() == 0
    assert negatives.hard_negatives(frame, F.lit(False)).count() == 0
