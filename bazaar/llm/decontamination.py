"""Finding benchmark passages in documents by q-gram filtering and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
# Passages searched for: benchmark texts are cut into overlapping windows of
# this many characters, of which one in EDIT_SHARE may be edited.
WINDOW = 80
EDIT_SHARE = 13
# Windows begin half a window apart, so any leaked part as long as a window
# shares all but a quarter with one. It is looked for up to REACH to either side.
REACH = WINDOW // 4 + WINDOW // EDIT_SHARE
# Characters of a document searched at once, and of the benchmark per scan.
SEGMENT = 1 << 16
BENCHMARK_CHARS = 1 << 22

SMALL = np.array([ord(chr(c).lower()) if len(chr(c).lower()) == 1 else c for c in range(0x530)], np.uint32)
MIXER, FACTOR = np.uint32(0x9E3779B1), 0x01000193


def normal(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's code points in lower case with single spaces, and where each stood."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    codes = np.where(codes < len(SMALL), SMALL[np.minimum(codes, len(SMALL) - 1)], codes)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13)) | (codes == 0xA0)
    kept = np.ones(len(codes), bool)
    kept[1:] = ~(blank[1:] & blank[:-1])
    place = np.flatnonzero(kept)
    return np.where(blank, np.uint32(32), codes)[place], place


def qgrams(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the Q characters from each position. Q is a power of two."""
    out, factor, step = codes, FACTOR, 1
    while step < Q and len(out) > step:
        out = out[:-step] * np.uint32(factor) + out[step:]
        factor, step = factor * factor % 2**32, 2 * step
    return out * MIXER if step == Q else out[:0]


@dataclass(frozen=True)
class Passages:
    """An index of the q-grams of all benchmark windows."""

    items: list
    texts: list[np.ndarray]
    wholes: list[tuple[np.ndarray, np.ndarray, int]]  # each window's benchmark text, its q-grams, and where the window begins
    least: np.ndarray  # q-grams a window must share with a band of diagonals
    flags: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    place: np.ndarray

    @staticmethod
    def of(rows: list[tuple]) -> Passages:
        items, texts, wholes = [], [], []
        for item, text in rows:
            codes, _ = normal((text or "").strip())
            whole = qgrams(codes)
            for begin in sorted({*range(0, max(1, len(codes) - WINDOW), WINDOW // 2), max(0, len(codes) - WINDOW)}):
                if len(codes) - begin >= Q:
                    items.append(item)
                    texts.append(codes[begin:begin + WINDOW])
                    wholes.append((codes, whole, begin))
        sizes = np.array([len(t) for t in texts], np.int64)
        grams = np.concatenate([qgrams(t) for t in texts]) if texts else np.zeros(0, np.uint32)
        owner = np.repeat(np.arange(len(texts)), sizes - Q + 1)
        place = np.concatenate([np.arange(n - Q + 1) for n in sizes]) if texts else np.zeros(0, np.int64)
        order = np.argsort(grams, kind="stable")
        distinct, first = np.unique(grams[order], return_index=True)
        flags = np.zeros(1 << 20, bool)
        flags[distinct >> np.uint32(12)] = True
        # By the q-gram lemma each edit destroys at most Q shared q-grams.
        common = np.where(sizes == WINDOW, WINDOW - WINDOW // 4, sizes)
        least = np.maximum(1, common - Q + 1 - Q * (common // EDIT_SHARE))
        return Passages(items, texts, wholes, least, flags, distinct, np.append(first, len(order)), owner[order], place[order])


def align(window: np.ndarray, text: np.ndarray, low: int, width: int) -> tuple[int, int, int]:
    """The fewest edits that turn the window into a part of the text on diagonals low to low + width - 1.

    Returns edits, begin and end of that part.
    """
    scale = 1 << 32  # edits above, the begin below, so that the least of both is taken at once
    lane = np.arange(width, dtype=np.int64)
    cost = np.maximum(low + lane, 0)
    padded = np.full(len(window) + width, np.iinfo(np.uint32).max, np.uint32)
    begin, end = max(0, low), min(len(text), low + len(padded))
    padded[begin - low:end - low] = text[begin:end]
    for i, code in enumerate(window):
        step = cost + scale * (padded[i:i + width] != code)
        step[:-1] = np.minimum(step[:-1], cost[1:] + scale)
        cost = np.minimum.accumulate(step - scale * lane) + scale * lane
    at = int(np.argmin(cost // scale))
    return int(cost[at] // scale), int(cost[at] % scale), min(len(text), max(0, low + at + len(window)))


def _starts(hashes: np.ndarray, grams: np.ndarray, begin: int, low: int, width: int) -> list[int]:
    """Where a window near ``begin`` of a benchmark text shares enough q-grams with the band: there itself, and at its best place."""
    first, last = max(0, begin - REACH), min(len(grams) + Q - 1 - WINDOW, begin + REACH)
    place = np.arange(first, last + WINDOW - Q + 1)
    other = (place + low - begin)[:, None] + np.arange(width)
    same = (hashes[np.clip(other, 0, len(hashes) - 1)] == grams[place, None]) & (other >= 0) & (other < len(hashes))
    upto = np.concatenate([[0], np.cumsum(same.any(axis=1))])
    shared = upto[WINDOW - Q + 1:] - upto[:last - first + 1]
    best, least = int(np.argmax(shared)), WINDOW - Q + 1 - Q * (WINDOW // EDIT_SHARE)
    return [start for start in dict.fromkeys((begin, first + best)) if shared[start - first] >= least]


def matches(codes: np.ndarray, known: Passages) -> Iterator[tuple[int, int, int, int]]:
    """Windows found in a segment of text: (window, begin, end, edits)."""
    hashes = qgrams(codes)
    hits = np.flatnonzero(known.flags[hashes >> np.uint32(12)])
    fewest, reach = int(known.least.min()), WINDOW + 2 * (WINDOW // EDIT_SHARE)
    if len(hits) < fewest:
        return
    dense = np.flatnonzero(hits[fewest - 1:] - hits[:len(hits) - fewest + 1] <= reach)
    if not len(dense):
        return
    near = np.zeros(len(hits) + 1, np.int64)
    np.add.at(near, dense, 1)
    np.add.at(near, dense + fewest, -1)
    hits = hits[np.cumsum(near)[:-1] > 0]
    gram = np.searchsorted(known.grams, hashes[hits])
    real = (gram < len(known.grams)) & (known.grams[np.minimum(gram, len(known.grams) - 1)] == hashes[hits])
    hits, gram = hits[real], gram[real]
    counts = known.first[gram + 1] - known.first[gram]
    posting = np.repeat(known.first[gram] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    owner, diagonal = known.owner[posting], np.repeat(hits, counts) - known.place[posting] + WINDOW
    # Bands overlap by half, so that the diagonals of any allowed match share one.
    half = WINDOW // EDIT_SHARE + 1
    band = diagonal // half
    keys = np.concatenate([owner * (1 << 32) + band, owner * (1 << 32) + np.maximum(band - 1, 0)])
    found, shared = np.unique(keys, return_counts=True)
    for key in found[shared >= known.least[found >> 32]]:
        window, low = int(key >> 32), int(key & 0xFFFFFFFF) * half - WINDOW
        whole, grams, first = known.wholes[window]
        for start in _starts(hashes, grams, first, low, 2 * half) if len(whole) >= WINDOW else [first]:
            text = whole[start:start + WINDOW]
            edits, begin, end = align(text, codes, low + start - first, 2 * half)
            if edits <= len(text) // EDIT_SHARE:
                yield window, begin, end, edits
                break


def _regions(text: str, known: Passages) -> Iterator[tuple]:
    """Merged matches of each benchmark item in one text: (item, begin, end, edits)."""
    codes, place = normal(text)
    # Segments overlap by two windows; each answers for what begins in its
    # middle, so that none reports a match that its own border cuts.
    half = WINDOW // 2
    found = {(known.items[w], low + begin, low + end, edits)
             for low in range(0, max(1, len(codes)), SEGMENT)
             for w, begin, end, edits in matches(codes[low:low + SEGMENT + 2 * WINDOW], known)
             if (begin >= half or not low) and begin < SEGMENT + half}
    merged: list[list] = []
    for item, begin, end, edits in sorted(found, key=lambda x: (str(x[0]), x[1], x[2])):
        if merged and merged[-1][0] == item and begin <= merged[-1][2]:
            merged[-1][2:] = [max(end, merged[-1][2]), max(edits, merged[-1][3])]
        else:
            merged.append([item, begin, end, edits])
    for item, begin, end, edits in merged:
        yield item, int(place[begin]), int(place[end - 1]) + 1, edits


def _scan(shared, schema: pa.Schema):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows = [(k, *region) for k, text in enumerate(batch[1].to_pylist()) if text for region in _regions(text, known)]
            row, *rest = zip(*rows, strict=True) if rows else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [batch[0].take(pa.array(row, pa.int64())), *(pa.array(c, f.type) for c, f in zip(rest, list(schema)[1:], strict=True))],
                schema=schema)
    return scan


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """Where documents hold benchmark passages, edited ones included: key, item, begin, end, edits.

    Both sides are compared in lower case with single spaces. A benchmark text
    is searched in overlapping windows of WINDOW characters (a shorter text as
    a whole), so a part of it is found too; in each, one character in
    EDIT_SHARE may be inserted, deleted or replaced. Overlapping finds of an
    item are merged: ``begin`` and ``end`` are code point offsets in the
    document, ``edits`` is the most in any window. A document may have several
    rows or none; null and empty texts have none. Benchmark texts under Q
    characters have no q-gram and are never found; repeated ones are found
    once for each item key, and items without a key count as one item.

    The benchmark is indexed in blocks of about BENCHMARK_CHARS characters,
    one scan of the documents each, so every task holds a bounded index.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).dropna(subset=["text"]).distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BENCHMARK_CHARS
    held = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kinds = held.schema["key"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    ddl = f"key {kinds[0]}, item {kinds[1]}, begin long, end long, edits int"
    found = spark.createDataFrame([], ddl)
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        known = Passages.of([tuple(r) for r in part.orderBy("item", "text").collect()])
        if known.texts:
            schema = _arrow_schema(found)
            found = found.union(held.mapInArrow(_scan(spark.sparkContext.broadcast(known), schema), ddl))
    return found.select(F.col("key").alias(key), F.col("item").alias(item), "begin", "end", "edits")


def _arrow_schema(frame: DataFrame) -> pa.Schema:
    return frame.limit(0).toArrow().schema
