import random

import numpy as np
import pytest

from bazaar.llm import simhash
from bazaar.llm.components import connected_components


def groups_by_hand(prints, max_bits):
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= max_bits and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize(("leaf", "hot"), [(512, 4096), (4, 8)])
def test_links_connect_exactly_the_near_fingerprints(spark, monkeypatch, leaf, hot):
    monkeypatch.setattr(simhash, "LEAF", leaf)
    monkeypatch.setattr(simhash, "HOT_LEAF", hot)
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for p in prints[:20]:  # chains and dense clusters around some of them
        for _ in range(rng.randrange(1, 9)):
            prints.append(p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))))
    prints = [0, 2**64 - 1, *{*prints}]
    rows = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.near_links(rows, 3)).collect()}
    by_hand, mine = groups_by_hand(prints, 3), {p: found.get(int(np.uint64(p).view(np.int64)), int(np.uint64(p).view(np.int64))) for p in prints}
    pairs = [(a, b) for a in prints for b in prints]
    assert all((by_hand[a] == by_hand[b]) == (mine[a] == mine[b]) for a, b in pairs)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(40)]
    star = [(100, k) for k in range(101, 160)]
    edges = spark.createDataFrame([*chain, *star, (100, 101), (7, 7), (None, 3), (500, 400)], "a long, b long")
    out = {r.node: r.component for r in connected_components(edges).collect()}
    assert {out[k] for k in range(1, 41)} == {0} and {out[k] for k in range(101, 160)} == {100} and out[500] == 400
    assert connected_components(edges.limit(0)).count() == 0


def test_fingerprint_of_long_text_doesnt_depend_on_how_it_is_read(monkeypatch):
    text = " ".join(random.Random(2).choices(["one", "two", "three", "four", "five"], k=3000)).encode()
    whole = simhash.fingerprint(text, 3)
    read = simhash.words
    monkeypatch.setattr(simhash, "words", lambda t: read(t, 50))
    assert simhash.fingerprint(text, 3) == whole


def test_odd_documents_are_grouped_too(documents):
    docs = documents((5, None), (3, ""), (9, " \n"), (4, "a b c d e"), (2, "A  b c\nd e"), (None, "alone here"), (2, "A  b c\nd e"), extra="component")
    out = simhash.near_duplicate_groups(docs, shingle=3).collect()
    assert len(out) == 7
    assert {r.component for r in out if r.doc_id in (5, 3, 9)} == {3}
    assert {r.component for r in out if r.doc_id in (4, 2)} == {2}
    assert [r.component for r in out if r.doc_id is None] == [None]
    assert all(r.fingerprint == 0 for r in out if r.doc_id in (5, 3, 9))
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
