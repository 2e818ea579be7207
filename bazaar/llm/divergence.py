"""How far the sources of each language differ in the words they use."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.buffers import PIECE_BYTES, Numbers, small_batches
from bazaar.llm.perfecthash import PerfectHash
from bazaar.session import checkpoint_root

# Letters A-Z and everything beyond ASCII, in UTF-8 that is already in lower case.
TERM = re.compile(rb"[a-z\x80-\xFF]+")
NO_TERM = re.compile(rb"[^A-Za-z\x80-\xFF]")

# Terms in one hash table, and how many tables of every language tasks hold at once.
SHARD_TERMS = 1 << 16
SHARDS_AT_ONCE = 16
# Counts that a task holds before it passes them on.
HELD_COUNTS = 1 << 20
# Entries (terms times sources) that are compared at once.
PAGE_ENTRIES = 1 << 18

SHARE_OF = 1_000_000_000


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The text's terms with A-Z in lower case, in lists from about PIECE_BYTES bytes each."""
    low = 0
    while low < len(text):
        border = NO_TERM.search(text, low + PIECE_BYTES) if len(text) - low > PIECE_BYTES else None
        high = border.start() if border else len(text)
        yield TERM.findall(text[low:high].lower())
        low = high


def _texts(batch: pa.RecordBatch) -> Iterator[tuple]:
    """(group, text) of every row; the text comes last, as bytes."""
    groups = zip(*(c.to_pylist() for c in batch.columns[:-1]), strict=True)
    return zip(groups, (t.as_py() for t in batch.columns[-1].cast(pa.binary())), strict=True)


def _counts(held: dict[tuple, tuple[list[bytes], np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for group, (found, numbers) in held.items():
        columns = [pa.repeat(pa.scalar(value, pa.string()), len(found)) for value in group]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.binary()).cast(pa.string()), pa.array(numbers, pa.int64())],
                                         names=[*("lang", "source")[:len(group)], "term", "n"])


def _documents_by_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each language a term occurs."""
    held: dict[tuple, Counter] = {}

    def emit():
        yield from _counts({k: (list(c), np.fromiter(c.values(), np.int64, len(c))) for k, c in held.items()})
        held.clear()
    for batch in batches:
        for lang, text in _texts(batch):
            held.setdefault(lang, Counter()).update(set().union(*terms(text)))
            if sum(map(len, held.values())) > HELD_COUNTS:
                yield from emit()
    yield from emit()


class Slots:
    """Where a language's terms are counted: the tables' slots one after the other, and one more for all other terms."""

    def __init__(self, tables: dict[int, PerfectHash], shards: int):
        self.tables, self.shards, self.first, self.size = tables, shards, {}, 0
        for shard, table in tables.items():
            self.first[shard] = self.size
            self.size += len(table)
        self.keys = np.concatenate([table.keys for table in tables.values()])
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.slot = Numbers(), np.zeros(0, np.int64)

    def learn(self) -> None:
        """Look up the slots of all terms that got a number since the last time."""
        new = list(self.numbers)[len(self.slot):]
        shard = np.fromiter((crc32(t) % self.shards for t in new), np.int64, len(new))
        slot = np.full(len(new), self.size)
        for k, table in self.tables.items():
            own = np.flatnonzero(shard == k)
            at = table.find([new[n] for n in own])
            slot[own[at >= 0]] = self.first[k] + at[at >= 0]
        self.slot = np.concatenate([self.slot, slot])

    def trim(self) -> None:
        if len(self.numbers) > HELD_COUNTS:
            self._forget()


def _occurrences(tables: dict[str, dict[int, PerfectHash]], shards: int) -> Callable:
    """Count the occurrences of kept terms of each (language, source) in dense slots."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {lang: Slots(own, shards) for lang, own in tables.items()}
        counts: dict[tuple, np.ndarray] = {}

        def emit() -> Iterator[pa.RecordBatch]:
            for group, numbers in counts.items():
                there = np.flatnonzero(numbers[:-1])
                yield from _counts({group: (known[group[0]].keys[there].tolist(), numbers[there])})
            counts.clear()
        for batch in batches:
            read: dict[tuple, list[np.ndarray]] = {}
            for group, text in _texts(batch):
                if group[0] in known:
                    number = known[group[0]].numbers.__getitem__
                    read.setdefault(group, []).extend(np.fromiter(map(number, part), np.int64, len(part)) for part in terms(text))
            for slots in known.values():
                slots.learn()
            for group, parts in read.items():
                slots = known[group[0]]
                if group not in counts:
                    counts[group] = np.zeros(slots.size + 1, np.int64)
                if parts:
                    counts[group] += np.bincount(slots.slot[np.concatenate(parts)], minlength=slots.size + 1)
                if sum(map(len, counts.values())) > 8 * HELD_COUNTS:
                    yield from emit()
            for slots in known.values():
                slots.trim()
        yield from emit()
    return count


def _hash_table(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import pickle

    found = [t for batch in batches for t in batch["term"].cast(pa.binary()).to_pylist()]
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([key[1].as_py()], pa.int32()),
                                      pa.array([pickle.dumps(PerfectHash(found))])], names=["lang", "shard", "hash"])


def count_kept_terms(texts: DataFrame, kept: DataFrame) -> DataFrame:
    """Occurrences of each language's kept terms (lang, term) by source: lang, source, term, n.

    The terms of a language are dealt over hash tables of about SHARD_TERMS
    terms. The texts are read once for every SHARDS_AT_ONCE tables, so what a
    task holds stays the same however many terms there are.
    """
    import pickle

    spark = texts.sparkSession
    shards = 1 + kept.groupBy("lang").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0] // SHARD_TERMS
    hashes = (kept.select("lang", (F.crc32(F.col("term").cast("binary")) % shards).cast("int").alias("shard"), "term")
              .groupBy("lang", "shard").applyInArrow(_hash_table, "lang string, shard int, hash binary").checkpoint())
    counts = []
    for low in range(0, shards, SHARDS_AT_ONCE):
        tables: dict[str, dict[int, PerfectHash]] = {}
        for row in hashes.filter(F.col("shard").between(low, low + SHARDS_AT_ONCE - 1)).toLocalIterator():
            tables.setdefault(row.lang, {})[row.shard] = pickle.loads(row.hash)
        shared = spark.sparkContext.broadcast(tables)
        counts.append(texts.mapInArrow(lambda batches, shared=shared: _occurrences(shared.value, shards)(batches),
                                       "lang string, source string, term string, n long"))
    everything = counts[0]
    for more in counts[1:]:
        everything = everything.union(more)
    return everything.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, from 1, in whole numbers; decimals hold what a long can't."""
    above = (count + 2).cast("decimal(20,0)") * F.lit(SHARE_OF).cast("decimal(10,0)")
    below = F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)")
    return F.call_function("div", above, below) + 1


def _compared(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances between all sources of a language over one page of its terms.

    Rows without a term name every source with the share of a term it lacks.
    """
    page = pa.Table.from_batches(batches).combine_chunks()
    missing = pa.compute.is_null(page["term"])
    absent, there = page.filter(missing), page.filter(pa.compute.invert(missing))
    sources = absent["source"].to_pylist()
    row = pa.compute.index_in(there["source"], absent["source"].combine_chunks()).to_numpy()
    distinct = there["term"].unique()
    shares = np.repeat(absent["p"].to_numpy()[:, None], len(distinct), axis=1)
    shares[row, pa.compute.index_in(there["term"], distinct).to_numpy()] = there["p"].to_numpy()
    for source, p in zip(sources, shares, strict=True):
        value = ((p - shares) ** 2 // (p + shares)).sum(axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(key[0], len(sources)), pa.repeat(pa.scalar(source, pa.string()), len(sources)), pa.array(sources, pa.string()),
             pa.array(value, pa.int64())], names=["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, *, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 10,
                      top_terms: int = 10) -> DataFrame:
    """Compare the sources of every language by the terms in at least ``min_docs`` of its documents.

    A term is a run of letters A-Z, in any case, and characters beyond ASCII.
    Every source gives each kept term of its language the share
    p = 1 + floor(10**9 * (count + 2) / (N + 2 V)), for N occurrences of the V
    kept terms; so does the language as a whole. Two shares p, q are
    floor((p - q)**2 / (p + q)) apart.

    Returns lang, source, part, item, value and rank (from 1, greatest value
    first, then by item). Part ``pair`` has the other sources of the language
    with their distance summed over all kept terms; part ``term`` the
    ``top_terms`` terms that the source uses more than its language does, by
    their distance. A null text, language or source counts as empty; a source
    without terms is compared like any other, and a repeated row counts each
    time.

    Documents are read twice: to find the kept terms, and to count them.
    """
    small_batches(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce(lang, F.lit("")).alias("lang"), F.coalesce(source, F.lit("")).alias("source"),
                        F.coalesce(text, F.lit("")).alias("text"))
    kept = (texts.select("lang", "text").mapInArrow(_documents_by_term, "lang string, term string, n long")
            .groupBy("lang", "term").agg(F.sum("n").alias("docs")).filter(F.col("docs") >= min_docs).select("lang", "term").checkpoint())
    counts = count_kept_terms(texts, kept).checkpoint()

    groups = texts.select("lang", "source").distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
    groups = (groups.join(totals, ["lang", "source"], "left").join(sizes, "lang")
              .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"), "sources")
              .withColumn("pages", F.ceil((F.col("terms") * F.col("sources") + 1) / PAGE_ENTRIES)).checkpoint())
    shared = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))

    page = F.pmod(F.xxhash64("term"), F.col("pages")).alias("page")
    absent = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("pages") - 1)).alias("page"), "source", F.lit(None).cast("string").alias("term"),
                           _share(F.lit(0), F.col("total"), F.col("terms")).alias("p"))
    pairs = (shared.select("lang", page, "source", "term", "p").union(absent).groupBy("lang", "page")
             .applyInArrow(_compared, "lang string, source string, item string, value long")
             .filter("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    of_term = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    over = (shared.join(of_term, ["lang", "term"]).join(whole, "lang").withColumn("q", q).filter("p > q")
            .select("lang", "source", F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div (p + q)").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(columns)
            .union(over.withColumns({"part": F.lit("term"), "rank": rank}).filter(F.col("rank") <= top_terms).select(columns)))
