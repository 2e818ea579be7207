"""Language-model scores: prediction by partial matching over bytes, and a word unigram baseline."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.buffers import LOWER, add_by_row, pieces, utf8, words
from bazaar.llm.hashtable import HashTable
from bazaar.session import checkpoint_root

# Bytes of context, and the number of distinct context-and-symbol entries up
# to which every task can hold the trie. Of a larger trie tasks hold the most
# frequent entries, and the rest is looked up by a join.
MAX_CONTEXT = 5
# What each distinct symbol of a context gives up for symbols that are new to it.
DISCOUNT = 0.3
MAX_ENTRIES = 1 << 22
# Entries of a larger trie that are built into one part of it.
PART_ENTRIES = 1 << 20
# Words whose counts every task holds; the rest is looked up by a join.
MAX_WORDS = 1 << 20
# Distinct keys that a task gathers before it passes their counts on.
GATHER = 1 << 22

# Two bytes that UTF-8 never has stand for what precedes a text and for its end.
BEFORE, END = 0xFE, 0xFF
SYMBOLS = 255
END_WORD = b"\n"
WORD, GRAM = 0, 1


def grams(data: np.ndarray, starts: np.ndarray, context: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Every symbol of every text with its context, packed into one number, piece by piece.

    A text's symbols are its bytes, A-Z lower-cased, and its end. Yields first
    row, row after the last, the packed symbols, and where each row's begin.
    """
    for row, after, low, high in pieces(starts):
        at = np.clip(starts[row:after + 1], low, high) - low
        begun, ended = low > starts[row], high == starts[after]
        width = context + int(ended)
        rows = np.repeat(np.arange(after - row), np.diff(at))
        symbols = np.full((high - low) + (after - row) * width, BEFORE, np.uint8)
        symbols[np.arange(high - low) + rows * width + context] = LOWER[data[low:high]]
        if begun:
            symbols[:context] = LOWER[data[low - context:low]]
        if ended:
            symbols[at[1:] + np.arange(1, after - row + 1) * width - 1] = END
        packed = np.zeros(len(symbols) - context, np.uint64)
        for back in range(context, -1, -1):
            packed = (packed << np.uint64(8)) | symbols[context - back:len(symbols) - back]
        real = np.ones(len(packed), bool)
        for pad in range(context):  # positions that only precede the next text
            over = at[1:-1] + np.arange(1, after - row) * width + pad - context
            real[over] = False
        yield row, after, packed[real], at + np.arange(after - row + 1) * int(ended)


def word_keys(text: bytes) -> Iterator[np.ndarray]:
    """63-bit hashes of the text's lower-cased words, then of one end token."""
    for found in words(text.lower()):
        yield np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)) >> np.uint64(1)
    yield np.array([xxhash.xxh3_64_intdigest(END_WORD)], np.uint64) >> np.uint64(1)


class _Tally:
    """Counts of keys, merged as they grow."""

    def __init__(self):
        self.keys, self.counts, self.fresh, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

    def add(self, keys: np.ndarray) -> None:
        self.fresh.append(keys)
        self.size += len(keys)
        if self.size >= GATHER:
            self.merge()

    def merge(self) -> None:
        if self.size:
            fresh, counts = np.unique(np.concatenate(self.fresh), return_counts=True)
            self.keys, place = np.unique(np.concatenate([self.keys, fresh]), return_inverse=True)
            self.counts = np.bincount(place, np.concatenate([self.counts, counts])).astype(np.int64)
            self.fresh, self.size = [], 0

    def drain(self, kind: int, least: int = 0) -> Iterator[pa.RecordBatch]:
        self.merge()
        if len(self.keys) > least:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(self.keys), kind, np.int8)), pa.array(self.keys.view(np.int64)), pa.array(self.counts)],
                names=["kind", "key", "count"])
            self.__init__()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tallies = {WORD: _Tally(), GRAM: _Tally()}
    for batch in batches:
        for _, _, packed, _ in grams(*utf8(batch[0]), MAX_CONTEXT):
            tallies[GRAM].add(packed)
        for text in batch[0].cast(pa.binary()):
            for keys in word_keys(text.as_py() or b""):
                tallies[WORD].add(keys)
        for kind, tally in tallies.items():
            if len(tally.keys) > GATHER:
                yield from tally.drain(kind)
    for kind, tally in tallies.items():
        yield from tally.drain(kind)


class ByteTrie:
    """A context trie over bytes that predicts by partial matching.

    A node is a context of up to ``context`` bytes with the counts of the
    symbols seen after it. Prediction begins at the longest context seen. There
    each distinct symbol gives up DISCOUNT of its count for escapes to symbols
    that are new to the context; those are sought with one byte of context less, where
    all symbols of the longer context are excluded. The last resort is equal
    odds for all symbols never seen at all. The odds of all symbols sum to 1
    at most.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, context: int, pairs: tuple[np.ndarray, np.ndarray] | None = None):
        """``keys``: symbols packed with ``context`` bytes of context, distinct.

        A part of a trie has all entries whose contexts end with certain two
        bytes; ``pairs`` then holds the whole trie's sorted entries with one
        byte of context, and their counts.
        """
        self.context, self.levels = context, []
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        for k in range(context, -1, -1):
            nodes, owner = np.unique(keys >> np.uint64(8), return_inverse=True)
            seen, total = np.bincount(owner, minlength=len(nodes)), np.bincount(owner, counts, len(nodes))
            level = {"keys": HashTable(keys), "log": np.log10(counts - DISCOUNT), "nodes": HashTable(nodes),
                     "total": total, "seen": seen}
            if k:
                mask = np.uint64((1 << (8 * k)) - 1)
                if k == 2 and pairs:
                    (shorter, sums), place = pairs, np.searchsorted(pairs[0], keys & mask)
                else:
                    shorter, place = np.unique(keys & mask, return_inverse=True)
                    sums = np.bincount(place, counts)
                parents, parent = np.unique(shorter >> np.uint64(8), return_inverse=True)
                at = np.searchsorted(parents, nodes & (mask >> np.uint64(8)))
                # What is left one level up when this node's own symbols are excluded.
                level["rest_total"] = np.bincount(parent, sums)[at] - np.bincount(owner, sums[place], len(nodes))
                level["rest_seen"] = np.bincount(parent)[at] - seen
            if k == context:  # most symbols end here, with one look-up
                self.direct = level["log"] - np.log10(total[owner])
            if k:
                keys, counts = shorter, sums
            self.levels.append(level)

    def log10(self, packed: np.ndarray) -> np.ndarray:
        """The log10 probability of each packed symbol in its context."""
        entry = self.levels[0]["keys"].find(packed)
        out = np.where(entry >= 0, self.direct[entry], 0.0)
        left = np.flatnonzero(entry < 0)
        total, seen = np.full(len(left), -1.0), np.zeros(len(left))
        for k, level in zip(range(self.context, -1, -1), self.levels, strict=True):
            keys = packed[left] & np.uint64((1 << (8 * (k + 1))) - 1)
            node = level["nodes"].find(keys >> np.uint64(8))
            known = node >= 0
            fresh = known & (total < 0)  # the longest context seen: nothing is excluded yet
            total[fresh], seen[fresh] = level["total"][node[fresh]], level["seen"][node[fresh]]
            entry = level["keys"].find(keys)
            hit = entry >= 0
            out[left[hit]] += level["log"][entry[hit]] - np.log10(total[hit])
            escaped = ~hit & known & (seen > 0)
            out[left[escaped]] += np.log10(DISCOUNT * seen[escaped] / total[escaped])
            if k:
                total = np.where(known, level["rest_total"][node], -1.0)[~hit]
                seen = np.where(known, level["rest_seen"][node], 0)[~hit]
            left = left[~hit]
            if not len(left):
                return out
        out[left] -= np.log10(max(1, SYMBOLS - int(self.levels[-1]["seen"].sum())))
        return out


def _lists(rows: list[np.ndarray]) -> pa.Array:
    sizes = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate([np.zeros(0, np.uint64), *rows]).view(np.int64)))


@dataclass(frozen=True)
class FrequentSymbols:
    """The log10 probabilities of a large trie's most frequent entries."""

    keys: HashTable
    logs: np.ndarray
    context: int = MAX_CONTEXT

    def log10(self, packed: np.ndarray) -> np.ndarray:
        """As of ``ByteTrie``, but not a number for symbols that aren't held."""
        place = self.keys.find(packed)
        return np.where(place >= 0, self.logs[place], np.nan)


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, table, logs = shared.value
        for batch in batches:
            model, unheld = np.zeros(len(batch)), [[np.zeros(0, np.uint64)] for _ in range(len(batch))]
            if trie:
                for row, after, packed, at in grams(*utf8(batch[1]), trie.context):
                    found = trie.log10(packed)
                    missing = np.flatnonzero(np.isnan(found))
                    if len(missing):
                        found[missing] = 0
                        edges = np.searchsorted(missing, at)
                        for k in np.flatnonzero(np.diff(edges)):
                            unheld[row + k].append(packed[missing[edges[k]:edges[k + 1]]])
                    add_by_row(model[row:after], found, at)
            tokens, known, base, rare = [], [], [], []
            for text in batch[1].cast(pa.binary()):
                size = held = total = 0
                rest = []
                for keys in word_keys(text.as_py() or b""):
                    place = table.find(keys)
                    hit = place >= 0
                    size, held, total = size + len(keys), held + int(hit.sum()), total + float(logs[place[hit]].sum())
                    rest.append(keys[~hit])
                tokens.append(size)
                known.append(held)
                base.append(total)
                rare.append(np.concatenate(rest))
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(tokens, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()),
                 pa.array(model), _lists(rare), _lists([np.concatenate(u) for u in unheld])],
                names=["row", "n_tokens", "n_known", "base", "score", "rare", "unheld"])
    return score


def _byte_trie(counts: DataFrame) -> tuple[ByteTrie | FrequentSymbols | None, Callable[[DataFrame], DataFrame] | None]:
    """What tasks hold of the trie, and if that isn't all, a function that gives the odds of other symbols."""
    table = counts.filter(F.col("kind") == GRAM).select("key", "count")
    if table.count() > MAX_ENTRIES:
        look_up = _trie_in_parts(table)
        held = look_up(table.filter(F.col("count") >= _frequent(table, MAX_ENTRIES)).select("key")).toArrow()  # MAX_ENTRIES rows at most
        return FrequentSymbols(HashTable(held["key"].to_numpy().view(np.uint64)), np.append(held["log"].to_numpy(), np.nan)), look_up
    found = table.toArrow()  # MAX_ENTRIES rows at most
    if not len(found):
        return None, None
    return ByteTrie(found["key"].to_numpy().view(np.uint64), found["count"].to_numpy(), MAX_CONTEXT), None


def _trie_in_parts(table: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A function from distinct packed symbols (``key``) to their log10 probabilities (``log``) by the whole trie.

    All that a symbol's odds depend on has the same last two bytes of context,
    but for the contexts of one byte and none, which every task holds. So the
    trie falls into parts by those two bytes, each built in one task.
    """
    spark = table.sparkSession

    def ending(context: int) -> Column:
        return F.col("key").bitwiseAND(F.lit((1 << (8 * (context + 1))) - 1))

    found = table.groupBy(ending(1).alias("key")).agg(F.sum("count").alias("count")).orderBy("key").toArrow()  # 65,536 rows at most
    pairs = spark.sparkContext.broadcast((found["key"].to_numpy().view(np.uint64), found["count"].to_numpy().astype(float)))
    two = F.shiftright(ending(2), 8)
    sizes = table.groupBy(two.alias("two")).count().orderBy("two").collect()  # 65,536 rows at most
    rows, part, size = [], 0, 0
    for ends, n in sizes:
        if size and size + n > PART_ENTRIES:
            part, size = part + 1, 0
        rows.append((ends, part))
        size += n
    parts = F.broadcast(spark.createDataFrame(rows, "two long, part int"))

    def score(known: pa.Table, asked: pa.Table) -> pa.Table:
        keys = asked["asked"].to_numpy()
        if not len(keys):
            return pa.table({"key": pa.array([], pa.int64()), "log": pa.array([], pa.float64())})
        trie = ByteTrie(known["key"].to_numpy().view(np.uint64), known["count"].to_numpy(), MAX_CONTEXT, pairs.value)
        return pa.table({"key": keys, "log": trie.log10(keys.view(np.uint64))})

    def look_up(asked: DataFrame) -> DataFrame:
        # Contexts never seen with two bytes go to any part: only shorter ones count for them.
        # Both sides need the same type: Spark deals equal numbers of other types to other tasks.
        home = F.coalesce("part", F.col("two") % (part + 1)).cast("int")
        dealt = asked.withColumn("two", two).join(parts, "two", "left").select(F.col("key").alias("asked"), home.alias("home"))
        known = table.withColumn("two", two).join(parts, "two").select("key", "count", "part")
        return known.groupBy("part").cogroup(dealt.groupBy("home")).applyInArrow(score, "key long, log double")
    return look_up


def _frequent(counts: DataFrame, most: int) -> int:
    """The least count such that at most ``most`` keys reach it."""
    band = F.floor(F.log2("count") * 8)
    sizes = sorted(counts.groupBy(band.alias("band")).agg(F.count("*").alias("n"), F.min("count").alias("least")).collect(), reverse=True)
    held, least = 0, 2**62
    for _, n, smallest in sizes:
        held += n
        if held > most:
            break
        least = smallest
    return least


def language_model_scores(docs: DataFrame, learn: Column, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by models that learn from the rows where ``learn`` is true.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known`` (those seen
    in training), ``train_tokens``, ``base_score`` (add-one word unigrams) and
    ``score`` (the byte trie), both log10 probabilities of the lower-cased
    text. A null text counts as empty: only its end is scored. If there is
    nothing to learn from, ``train_tokens`` is 0 and both scores are 0.

    All training texts are counted, each task summing its own before the
    shuffle. Tasks hold the byte trie and the most frequent words; counts of
    rarer words, whose number has no bound, come by a join on their hash. So
    do the odds of rarer symbols in their contexts if the trie has more than
    MAX_ENTRIES entries: scores don't depend on where they are looked up.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = (texts.filter("learn").select("text").mapInArrow(_count, "kind byte, key long, count long")
              .groupBy("kind", "key").agg(F.sum("count").alias("count")).checkpoint())
    word_counts = counts.filter(F.col("kind") == WORD).select("key", "count")
    total, distinct = word_counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    least = _frequent(word_counts, MAX_WORDS)
    frequent = word_counts.filter(F.col("count") >= least).toArrow()  # MAX_WORDS rows at most
    trie, look_up = _byte_trie(counts)
    shared = spark.sparkContext.broadcast((
        trie, HashTable(frequent["key"].to_numpy().view(np.uint64)),
        np.log10(frequent["count"].to_numpy() + 1.0)))

    held = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    scored = (held.select(F.struct(F.monotonically_increasing_id().alias("id"), "key").alias("row"), "text")
              .mapInArrow(_scorer(shared), f"row struct<id: long, key: {held.schema['key'].dataType.simpleString()}>, "
                          "n_tokens long, n_known long, base double, score double, rare array<long>, unheld array<long>").checkpoint())
    rare = (scored.select(F.col("row.id").alias("id"), F.explode("rare").alias("key"))
            .join(word_counts.filter(F.col("count") < least), "key")
            .groupBy("id").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("logs")))
    if look_up:
        asked = scored.select(F.col("row.id").alias("id"), F.explode("unheld").alias("key"))
        odds = asked.join(look_up(asked.select("key").distinct()), "key").groupBy("id").agg(F.sum("log").alias("unheld_score"))
        scored = (scored.join(odds.withColumnRenamed("id", "of"), F.col("row.id") == F.col("of"), "left")
                  .withColumn("score", F.col("score") + F.coalesce("unheld_score", F.lit(0.0))))
    prior = float(np.log10(total + distinct + 1)) if total else 0.0
    return (scored.select("row.*", "n_tokens", "n_known", "base", "score").join(rare, "id", "left")
            .select(F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("logs", F.lit(0.0)) - F.col("n_tokens") * prior).alias("base_score"), "score"))
