import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from bazaar.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def encoded(texts, ranks):
    return next(bpe.Encoder(bpe.Merges(ranks)).encode(iter([pa.array(texts)]))).to_pylist()


def test_ids_equal_the_reference_encoder(ranks, reference):
    rng = random.Random(3)
    letters = ["ab", "aA1 .\n\t'st", "the  ing", "日本語 x　՘\U00010940é 1²"]
    texts = ["".join(rng.choices(rng.choice(letters), k=rng.randrange(60))) for _ in range(3000)]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 0x3000), rng.randrange(0xE000, 0x110000)])) for _ in range(20)) for _ in range(500)]
    texts += ["<|endoftext|>", "a" * 50_000, " " * 30_000 + "x", "they'll say 'tis   so\r\n\r\n ", ""]
    assert encoded(texts, ranks) == [reference(t) for t in texts]


def test_every_assigned_character_is_split_as_by_the_reference(ranks, reference):
    chars = [chr(c) for c in range(1, 0x110000, 7) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1{c}!{c} " for c in chars[k:k + 500]) for k in range(0, len(chars), 500)]
    assert encoded(texts, ranks) == [reference(t) for t in texts]


def merged_alone(word, ranks):
    parts = [word[k:k + 1] for k in range(len(word))]
    while True:
        found = [(ranks[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not found:
            return [ranks[p] for p in parts]
        _, k = min(found)
        parts[k:k + 2] = [parts[k] + parts[k + 1]]


def test_merging_a_corpus_equals_merging_each_word_for_any_order_of_ranks():
    rng = random.Random(4)
    for _ in range(60):
        tokens = {bytes(rng.choices(b"abc", k=rng.randrange(2, 5))) for _ in range(25)}
        order = [*sorted(bytes([b]) for b in range(256)), *rng.sample(sorted(tokens), len(tokens))]
        ranks = {token: rank for rank, token in enumerate(order)}
        words = [bytes(rng.choices(b"abc", k=rng.randrange(1, 14))) for _ in range(40)]
        ids, counts = bpe.merge(words, bpe.Merges(ranks))
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [merged_alone(w, ranks) for w in words]


def test_texts_are_the_same_read_in_parts_and_batches(ranks, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(400)) for _ in range(6)]
    want = encoded(texts, ranks)
    monkeypatch.setattr(bpe, "PART_CHARS", 50)
    monkeypatch.setattr(bpe, "CORPUS_BYTES", 3000)
    monkeypatch.setattr(bpe, "KNOWN_IDS", 10)
    batches = bpe.Encoder(bpe.Merges(ranks)).encode(pa.array([t]) for t in texts)
    assert [b.to_pylist()[0] for b in batches] == want


def test_columns_round_trip(spark, documents, ranks):
    texts = {1: "Grüße, 42 times!\n\n  ok", 2: "", 3: None, 4: "\U0001F600" * 9}
    encode, decode = bpe.bpe_encoder(spark, ranks), bpe.bpe_decoder(spark, ranks)
    out = documents(*texts.items()).withColumn("ids", encode("text")).withColumn("back", decode("ids")).collect()
    assert {r.doc_id: r.back if r.back is None else r.back.decode() for r in out} == texts
    assert {r.doc_id: r.ids for r in out}[2] == [] and {r.doc_id: r.ids for r in out}[3] is None
    odd = spark.createDataFrame([([ranks[b"a"], None, -5, 10**6],)], "ids array<int>").select(decode("ids")).first()[0]
    assert odd == b"a" and documents().select(encode("text")).count() == 0
