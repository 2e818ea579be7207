import random
import re
from collections import Counter, defaultdict

from bazaar.llm import divergence
from bazaar.llm.perfecthash import PerfectHash

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def by_hand(rows, min_docs, top):
    """The same result by plain counting in one process."""
    docs, counts, sources, out = defaultdict(Counter), defaultdict(Counter), defaultdict(set), set()
    for text, lang, source in ((t or "", l or "", s or "") for t, l, s in rows):
        found = [t.translate(LOWER) for t in TERM.findall(text)]
        docs[lang].update(set(found))
        counts[lang, source].update(found)
        sources[lang].add(source)
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)
        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        own = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = sorted((-sum(apart(own[s][t], own[o][t]) for t in kept), o.encode(), o) for o in names - {s})
            over = sorted((-apart(own[s][t], whole[t]), t.encode(), t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t])
            out |= {(lang, s, "pair", o, -v, k) for k, (v, _, o) in enumerate(pairs, 1)}
            out |= {(lang, s, "term", t, -v, k) for k, (v, _, t) in enumerate(over[:top], 1)}
    return out


def test_result_equals_plain_counting_whatever_the_bounds(spark, monkeypatch):
    rng = random.Random(1)
    words = [a + b for a in ("Ka", "lo", "é", "日本", "z") for b in ("ra", "So", "É", "", "n" * 300)]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(40))) + rng.choice("\n0_["), rng.choice(["en", "de", None]), rng.choice(["web", "Web", "book", None]))
            for _ in range(150)]
    rows += [(None, "en", "silent"), ("", "fr", "a"), ("rare words", "fr", "b"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 AS n", "'x' AS term")
    want = by_hand(rows, 5, 3)
    assert {tuple(r) for r in divergence.source_divergence(docs, min_docs=5, top_terms=3).collect()} == want
    for name, bound in (("SHARD_TERMS", 7), ("SHARDS_AT_ONCE", 2), ("HELD_COUNTS", 20), ("PAGE_ENTRIES", 9), ("PIECE_BYTES", 30)):
        monkeypatch.setattr(divergence, name, bound)
    assert {tuple(r) for r in divergence.source_divergence(docs, min_docs=5, top_terms=3).collect()} == want
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_counts_beyond_a_long_stay_exact(spark):
    big = 10**17
    row = spark.createDataFrame([(big, 3 * big, 5)], "n long, total long, terms long")
    p = row.select(divergence._share(row.n, row.total, row.terms)).first()[0]
    assert p == 1 + 10**9 * (big + 2) // (3 * big + 10)


def test_perfect_hash_fills_all_slots_and_knows_its_keys():
    for size in (0, 1, 2, 5000):
        keys = [f"key {k}".encode() for k in range(size)]
        table = PerfectHash(keys)
        assert sorted(table.find(keys)) == list(range(size))
        assert all(table.keys[s] == k for s, k in zip(table.find(keys), keys))
        assert (table.find([b"other", b"", b"key -1"]) == -1).all()
