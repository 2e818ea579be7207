import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from bazaar.llm.segmentation import Sampler, Vocabulary, encode_texts, piece_decoder, piece_encoder

ODD = ["", None, " ", "  two  spaces ", "tab\tand\nline\r\n", "▁ sign", "日本語のテキスト", "émigré ñ ß", "🙂 smile", "\x00 zero", "a" * 500, " " * 70, "x" + " " * 40 + "y"]


@pytest.fixture(scope="module")
def vocabulary(piece_model):
    return Vocabulary.load(piece_model)


def test_every_text_decodes_to_itself_and_keys_decide(spark, vocabulary):
    rows = [(k, t) for k, t in enumerate(ODD)] + [(None, "no key"), (1, "the same thing"), (1, "the same thing"), (2, "the same thing")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    encode, decode = piece_encoder(spark, vocabulary), piece_decoder(spark, vocabulary)
    out = docs.select("doc_id", "text", encode("text", "doc_id").alias("pieces")).withColumn("back", decode("pieces")).collect()
    assert [r.back for r in out] == [r.text for r in out]
    assert out[0].pieces == [] and out[1].pieces is None
    again = docs.repartition(5).select("doc_id", "text", encode("text", "doc_id").alias("pieces")).collect()
    assert {(r.doc_id, r.text, str(r.pieces)) for r in again} == {(r.doc_id, r.text, str(r.pieces)) for r in out}


def test_segmentations_come_as_often_as_their_weights_say(vocabulary):
    sampler, word = Sampler(vocabulary, 1.0), " there"
    known = {p: w for p, w in zip(vocabulary.pieces, vocabulary.weights, strict=True) if len(p) > 1 or p.isalpha() or p == b" "}

    def ways(rest):
        if not rest:
            yield (), 0.0
        for n in range(1, len(rest) + 1):
            if rest[:n].encode() in known:
                for tail, weight in ways(rest[n:]):
                    yield (rest[:n].encode(), *tail), weight + best[rest[:n].encode()]
    # One-letter pieces also exist as bytes; only the ordinary ones are used.
    best = {}
    for k, (piece, weight) in enumerate(zip(vocabulary.pieces, vocabulary.weights, strict=True)):
        if piece and k not in vocabulary.byte_ids:
            best[piece] = weight
    odds = {way: math.exp(weight) for way, weight in ways(word)}
    total, n = sum(odds.values()), 20000
    out = encode_texts(pa.array([word[1:]] * n), np.random.default_rng(1).integers(0, 2**63, n).astype(np.uint64), sampler).to_pylist()
    seen = Counter(tuple(vocabulary.pieces[i] for i in ids) for ids in out)
    assert set(seen) <= set(odds) and len(seen) > 3
    for way, weight in odds.items():
        share = weight / total
        assert abs(seen[way] / n - share) < 5 * math.sqrt(share * (1 - share) / n) + 1e-3


def test_long_texts_are_read_in_runs(vocabulary, monkeypatch):
    text = pa.array([" ".join(random.Random(2).choices(["river", "stone", "  window", "été,", "x" * 90, "日本" * 50], k=2000))])
    seeds = np.array([7], np.uint64)
    whole = encode_texts(text, seeds, Sampler(vocabulary, 1.0))
    monkeypatch.setattr("bazaar.llm.segmentation.PIECE_BYTES", 1000)
    assert encode_texts(text, seeds, Sampler(vocabulary, 1.0)) == whole
