"""Removal of passages that repeat across the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.buffers import BLANK, LOWER, pieces, span_hashes, utf8
from bazaar.session import run_folder

# A passage that isn't a whole line counts from this many words.
MIN_WORDS = 25
# More words than any text has: only its lines are read.
NO_PASSAGES = 1 << 62
# Words hashed together to find where texts may share a passage.
SEED_WORDS = 8

# Bytes of short texts that are read at once.
TOGETHER = 1 << 17

# Bits of the filter that holds the seeds shared by texts, 16 MB in every task.
FILTER_BITS = 1 << 27

# The lowest bit of a hash tells whole lines from other passages.
LINE = np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    x = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _words(text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every word; characters of scripts without spaces are words of their own."""
    following = np.append(text[1:], np.uint8(0))
    # U+3000 to U+9FFF (Chinese, Japanese), U+0E00 to U+0EFF (Thai, Lao): three bytes each.
    alone = ((text >= 0xE3) & (text <= 0xE9)) | ((text == 0xE0) & (following >= 0xB8) & (following <= 0xBB))
    solid = ~BLANK[text]
    first = alone.copy()
    first[3:] |= alone[:-3]
    first[1:] |= ~solid[:-1]
    first[at[:-1][at[:-1] < len(text)]] = True
    first[:1] = True
    first &= solid
    last = solid.copy()
    last[:-1] &= ~solid[1:] | first[1:]
    edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(text))] - 1
    last[edges] = solid[edges]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - width + size], values[width - size:])


@dataclass(frozen=True)
class Piece:
    """Lines and passages of ``min_words`` words in a piece of text, by the numbers of their words."""

    begins: np.ndarray  # of each word, in bytes
    ends: np.ndarray
    line_row: np.ndarray
    line: np.ndarray  # hashes
    line_first: np.ndarray
    line_after: np.ndarray
    row: np.ndarray
    passage: np.ndarray  # hashes
    seed: np.ndarray
    first: np.ndarray


def read(data: np.ndarray, starts: np.ndarray, min_words: int) -> Iterator[Piece]:
    """All lines and passages of every text. White space and the case of A-Z don't count in their hashes.

    A passage's seed is the least hash of SEED_WORDS words in it: equal
    passages have equal seeds, and neighbouring ones mostly share theirs.
    """
    width = min(SEED_WORDS, min_words)
    for row, after, low, high in pieces(starts, together=TOGETHER):
        text, at = LOWER[data[low:high]], np.clip(starts[row:after + 1], low, high) - low
        begins, ends = _words(text, at)
        if not len(begins):
            continue
        words = _mixed(span_hashes(text, begins, ends))
        owner = np.searchsorted(at, begins, side="right") - 1
        line = np.cumsum(text == 10)[begins]
        head = np.flatnonzero(np.concatenate([[True], (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])]))
        tail = np.append(head[1:], len(words))
        first, passage, seed = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        if len(words) >= min_words:
            first = np.arange(len(words) - min_words + 1)
            first = first[owner[first] == owner[first + min_words - 1]]
            passage = _mixed(span_hashes(words, first, first + min_words)) & ~LINE
            grams = np.arange(len(words) - width + 1)
            seed = (_least(_mixed(span_hashes(words, grams, grams + width)), min_words - width + 1) & ~LINE)[first]
        yield Piece(low + begins, low + ends, row + owner[head], _mixed(span_hashes(words, head, tail)) | LINE, head, tail,
                    row + owner[first], passage, seed, first)


def _rows(batch: pa.RecordBatch, row: np.ndarray, unit: np.ndarray) -> pa.RecordBatch:
    """Key, text hash and unit, each unit once a row."""
    order = np.lexsort((unit, row))
    row, unit = row[order], unit[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (unit[1:] != unit[:-1])
    at = pa.array(row[fresh])
    return pa.RecordBatch.from_arrays([batch[0].take(at), batch[1].take(at), pa.array(unit[fresh].view(np.int64))],
                                      names=["key", "text_hash", "unit"])


def _lines_and_seeds(min_words: int):
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in read(*utf8(batch[2]), min_words):
                fresh = np.ones(len(p.seed), bool)
                fresh[1:] = (p.seed[1:] != p.seed[:-1]) | (p.row[1:] != p.row[:-1])
                yield _rows(batch, np.concatenate([p.line_row, p.row[fresh]]), np.concatenate([p.line, p.seed[fresh]]))
    return explode


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of FILTER_BITS bits with all seeds, two bits each in one word; its size doesn't grow with them.

    Seeds are least hashes, so their highest bits are mostly 0; only lower ones choose a place.
    """
    def bit(shift: int) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("unit", shift).bitwiseAND(F.lit(63)).cast("int"))

    words = (seeds.groupBy(F.shiftright("unit", 7).bitwiseAND(F.lit(FILTER_BITS // 64 - 1)).alias("word"))
             .agg(F.bit_or(bit(1).bitwiseOR(bit(28))).alias("bits")).toArrow())
    out = np.zeros(FILTER_BITS // 64, np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def _held(known: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Whether the filter has each seed; of others it has a few too."""
    words = known[(seeds >> np.uint64(7)) & np.uint64(len(known) - 1)]
    return (words >> ((seeds >> np.uint64(1)) & np.uint64(63))) & (words >> ((seeds >> np.uint64(28)) & np.uint64(63))) & np.uint64(1) == 1


def _passages(min_words: int, shared: Broadcast):
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for p in read(*utf8(batch[2]), min_words):
                near = _held(known, p.seed)
                yield _rows(batch, p.row[near], p.passage[near])
    return explode


def _whole_texts(read: Iterator[Piece]) -> Iterator[list[Piece]]:
    """The pieces in lists that hold all words of their texts."""
    held = []
    for piece in read:
        if held and piece.line_row[0] != held[-1].line_row[-1]:
            yield held
            held = []
        held.append(piece)
    if held:
        yield held


def _removed(texts: pa.Array, repeats: pa.Array, copies: pa.Array, min_words: int) -> pa.Array:
    """Spans to remove from each text, as code point offsets: lines and passages that stand earlier, of copies all."""
    data, starts = utf8(texts)
    spans = [[] for _ in range(len(texts))]
    for held in _whole_texts(read(data, starts, min_words)):
        found, count = [], 0
        for p in held:
            first, after = np.concatenate([p.line_first, p.first]), np.concatenate([p.line_after, p.first + min_words])
            found.append((np.concatenate([p.line_row, p.row]), np.concatenate([p.line, p.passage]), count + first, count + after,
                          p.begins[first], p.ends[after - 1]))
            count += len(p.begins)
        columns = [np.concatenate(x) for x in zip(*found, strict=True)]
        order = np.lexsort((columns[2], columns[0]))
        row, digest, first, after, begin, end = (c[order] for c in columns)
        rows = np.arange(row[0], row[-1] + 1)
        for k, low, high in zip(rows.tolist(), np.searchsorted(row, rows), np.searchsorted(row, rows, side="right"), strict=True):
            own = slice(low, high)
            _, earliest, same = np.unique(digest[own], return_index=True, return_inverse=True)
            again = first[own] >= after[own][earliest][same]  # the first one stays whole
            if copies[k].as_py():
                again[:] = True
            elif repeats[k].is_valid:
                again |= np.isin(digest[own].view(np.int64), repeats[k].values.to_numpy())
            gone = low + np.flatnonzero(again)
            if not len(gone):
                continue
            reach = np.maximum.accumulate(after[gone])
            heads = np.flatnonzero(np.concatenate([[True], first[gone][1:] > reach[:-1]]))
            points = np.concatenate([[0], np.cumsum((data[starts[k]:starts[k + 1]] & 0xC0) != 0x80)])
            spans[k] = [{"begin": int(points[b - starts[k]]), "end": int(points[e - starts[k]])}
                        for b, e in zip(begin[gone][heads], np.maximum.reduceat(end[gone], heads), strict=True)]
    return pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, gone in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        place, kept = 0, []
        for span in gone or ():
            kept.append(text[place:span["begin"]])
            place = span["end"]
        out.append("".join([*kept, text[place:]]) if text is not None else None)
    return pa.array(out, pa.string())


def _stored(rows: DataFrame) -> DataFrame:
    """The rows as a table in the shared folder, which takes less room there than a checkpoint."""
    path = run_folder(rows.sparkSession, "repeats")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _repeated(rows: DataFrame) -> DataFrame:
    """Units that several rows have, with the least key that has each; stored, so that joins to them can split a frequent one."""
    return _stored(rows.groupBy("unit").agg(F.min("key").alias("first"), F.count("*").alias("n"))
                   .filter("n > 1 and first is not null").select("unit", "first"))


def _copies(found: DataFrame) -> DataFrame:
    """The ``text_hash`` of every row whose whole text another row with a lesser key has."""
    rows = found.select("key", "text_hash", F.xxhash64("text").alias("content"))
    least = rows.groupBy("content").agg(F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1 and first is not null")
    return _stored(rows.join(least, "content").filter(~F.col("key").eqNullSafe(F.col("first"))).select("text_hash").distinct())


def remove_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every line, and every passage of ``min_words`` or more words, that already stands earlier in the corpus.

    The occurrence in the document with the least key stays, and within a
    document the first. Lines count whatever their length; other passages go
    from their first to their last common word, wherever they were pasted. In
    scripts without spaces each character counts as a word.

    Passages are compared by the hashes of all their stretches of
    ``min_words`` words, but only where a seed, which equal stretches share,
    occurs in several documents. A filter of fixed size tells these seeds to
    the tasks that read the texts; a false hit only adds a passage to compare.
    Copies of whole texts are found first and take no part in this: all they
    have stands in the text that they copy.

    Returns the input columns with the text cut, plus ``removed``: the spans
    taken out, as code point offsets in the original text. A document that is
    a copy of an earlier one loses all its words; a null text stays null, an
    empty one empty. Of rows with equal keys each keeps what no other key had
    first; a null key ranks after all others. An input column ``removed`` is
    replaced.
    """
    text_hash = F.xxhash64(F.col(key), F.col(text))
    found = docs.select(F.col(key).alias("key"), text_hash.alias("text_hash"), F.col(text).alias("text"))
    copies = _copies(found)
    found = found.join(copies, "text_hash", "left_anti").select("key", "text_hash", "text")
    kind = found.schema["key"].dataType.simpleString()
    schema = f"key {kind}, text_hash long, unit long"
    repeated = _repeated(found.mapInArrow(_lines_and_seeds(min_words), schema))
    lines = found.mapInArrow(_lines_and_seeds(NO_PASSAGES), schema)
    is_line = F.col("unit").bitwiseAND(F.lit(1)) == 1
    seeds = docs.sparkSession.sparkContext.broadcast(_seed_filter(repeated.filter(~is_line)))
    passages = _stored(found.mapInArrow(_passages(min_words, seeds), schema))
    later = (lines.join(repeated.filter(is_line), "unit").unionByName(passages.join(_repeated(passages), "unit"))
             .filter(~F.col("key").eqNullSafe(F.col("first")))
             .groupBy("text_hash").agg(F.collect_set("unit").alias("units"), F.lit(False).alias("copy"))
             .unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True))

    def cut_texts(texts: pa.Array, repeats: pa.Array, copy: pa.Array) -> pa.Array:
        spans = _removed(texts, repeats, copy, min_words)
        return pa.StructArray.from_arrays([_cut(texts, spans), spans], names=["text", "removed"])

    # One function for both results: each would have a Python process of its own in every task.
    # A filter on its results, which explode() adds too, would run it again if it were declared deterministic.
    cut = F.arrow_udf(cut_texts, "struct<text: string, removed: array<struct<begin: long, end: long>>>").asNondeterministic()
    done = (docs.select(F.struct("*").alias("doc"), text_hash.alias("text_hash")).join(later, "text_hash", "left")
            .select("doc", cut(F.col("doc").getField(text), "units", "copy").alias("cut")))
    own = [F.col("doc").getField(c).alias(c) if c != text else F.col("cut.text").alias(c) for c in docs.columns if c != "removed"]
    return done.select(*own, "cut.removed")
