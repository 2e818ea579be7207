import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bazaar.llm import buffers, lm, quality
from bazaar.llm.quality import fit_quality, quality_score, train

WORDS = "river stone window morning garden paper engine little silver answer".split()


def prose(rng, n=40):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly", "ing"]) for _ in range(n)) + "."


def junk(rng, n=40):
    word = rng.choice(WORDS).upper()
    return rng.choice([" ".join([word + "!!"] * n), " | ".join(rng.choices(WORDS, k=n)), " ".join([prose(rng, 1)] * n)])


def test_classifier_separates_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(k, junk(rng) if k % 3 == 0 else prose(rng), "x") for k in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, "x"), (901, "", "x"), (902, None, "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    out = {r.doc_id: r.s for r in docs.select("doc_id", quality_score(docs, model).alias("s")).collect()}
    assert sum((out[k] >= 0.5) == (k % 3 != 0) for k in range(300, 600)) >= 290
    assert out[900] == out[901] == out[902] and 0 <= out[900] <= 1


def test_repeated_keys_and_labels_give_one_document_each(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE_PER_CLASS", 3)
    drawn = []
    monkeypatch.setattr(quality, "train", lambda texts, labels: drawn.extend(zip(texts, labels, strict=True)))
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(6)] + [(k, f"text {k} again") for k in range(6)] * 20, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k > 2)) for k in range(6)] * 9 + [(0, 1), (7, 0), (7, 1)], "doc_id long, quality int")
    fit_quality(docs, labels)
    assert sorted(drawn) == [(f"text {k}", int(k > 2)) for k in range(6)]


def test_classifier_without_labels_and_for_any_batching():
    assert train([], []).score(pa.array(["a", None])).tolist() == [0.5, 0.5]
    rng = random.Random(4)
    texts = [prose(rng), "", "é", None, junk(rng), " ", prose(rng, 300)]
    model = train([prose(rng), junk(rng)] * 5, [1, 0] * 5)
    alone = [model.score(pa.array([t], pa.string()))[0] for t in texts]
    assert model.score(pa.array(texts)) == pytest.approx(alone)


def test_word_baseline_equals_its_formula(spark, monkeypatch):
    monkeypatch.setattr(lm, "MAX_WORDS", 3)  # most words then take the way of rare ones
    rng = random.Random(5)
    rows = [(k, prose(rng, rng.randrange(0, 30))) for k in range(50)] + [(60, None), (61, ""), (62, "unseen words"), (None, "A a"), (None, "b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int")
    learn = F.coalesce(F.col("doc_id"), F.lit(0)) % 5 != 2
    tokens = [(k, [*(t or "").lower().split(), None]) for k, t in rows]
    counts = Counter(w for k, t in tokens if (k or 0) % 5 != 2 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((k or -1, len(t), sum(w in counts for w in t), round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in t), 6))
                  for k, t in tokens)
    out = lm.language_model_scores(docs, learn).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in out) == want
    assert {r.train_tokens for r in out} == {total}
    nothing = lm.language_model_scores(docs, F.lit(False)).collect()
    assert {(r.train_tokens, r.base_score, r.score) for r in nothing} == {(0, 0.0, 0.0)}


def test_scores_are_the_same_however_much_of_the_trie_tasks_hold(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(k, prose(rng, rng.randrange(0, 30)) if k % 4 else "".join(rng.choices("qxzjkvw é", k=40))) for k in range(60)] + [(60, None), (61, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = lambda: {r.doc_id: r.score for r in lm.language_model_scores(docs, F.col("doc_id") % 3 != 0).collect()}
    whole = scores()
    monkeypatch.setattr(lm, "PART_ENTRIES", 400)
    for held in (300, 0):
        monkeypatch.setattr(lm, "MAX_ENTRIES", held)
        assert scores() == pytest.approx(whole)


def test_parts_of_a_large_trie_meet_their_symbols_in_every_task(spark, monkeypatch):
    rng = random.Random(9)
    docs = spark.createDataFrame([(k, prose(rng, 30)) for k in range(40)], "doc_id long, text string")
    scores = lambda: {r.doc_id: r.score for r in lm.language_model_scores(docs, F.col("doc_id") % 3 != 0).collect()}
    whole = scores()
    monkeypatch.setattr(lm, "PART_ENTRIES", 100)
    monkeypatch.setattr(lm, "MAX_ENTRIES", 0)
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    try:
        for name, value in zip(before, ("false", "7"), strict=True):
            spark.conf.set(name, value)
        assert scores() == pytest.approx(whole)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def trie(texts, context=3):
    tally = lm._Tally()
    for _, _, packed, _ in lm.grams(*buffers.utf8(pa.array(texts)), context):
        tally.add(packed)
    tally.merge()
    return lm.ByteTrie(tally.keys, tally.counts, context)


def scored(model, texts):
    out, (data, starts) = np.zeros(len(texts)), buffers.utf8(pa.array(texts, pa.string()))
    for row, after, packed, at in lm.grams(data, starts, model.context):
        buffers.add_by_row(out[row:after], model.log10(packed), at)
    return out


def test_odds_of_all_next_symbols_sum_to_one():
    model = trie([prose(random.Random(6), 500), "", "ab"])
    symbols = np.array([s for s in range(256) if s != lm.BEFORE], np.uint64)
    for context in (b"\xfe\xfe\xfe", b"ing", b"zin", b"zzz", b"iv\xc3"):
        packed = (np.uint64(int.from_bytes(context, "big")) << np.uint64(8)) | symbols
        assert (10 ** model.log10(packed)).sum() == pytest.approx(1, abs=0.02)


def test_model_prefers_text_like_its_training_and_reads_long_texts_in_pieces(monkeypatch):
    rng = random.Random(7)
    model = trie([prose(rng, 200) for _ in range(20)])
    like, unlike = prose(rng, 50), "".join(rng.choices("qxzjkvw", k=300))
    texts = [like, unlike[:len(like)], None, "", like]
    whole = scored(model, texts)
    assert whole[0] / len(texts[0]) > 3 * whole[1] / len(texts[1]) and whole[2] == whole[3] < 0
    monkeypatch.setattr(lm, "pieces", lambda starts: buffers.pieces(starts, 37))
    assert scored(model, texts) == pytest.approx(whole)
