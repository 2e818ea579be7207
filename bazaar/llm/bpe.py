"""Byte-level BPE: texts to the token ids of a rank file, and back."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from bazaar.llm.buffers import Numbers, small_batches

# Letters and numbers that Unicode has only known since version 17. Rank files
# and their usual encoders follow version 16, where these are no letters yet.
NEW_LETTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB"
    r"\U00011DF1\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF3\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168"
    r"\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE"
    r"\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F")
NEW_NUMBERS = r"\U00011DE0-\U00011DE9\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016FF4-\U00016FF6"


def _pattern(letter: str, number: str, space: str) -> str:
    """Contractions, words, numbers and signs, each with the space before it, and runs of white space."""
    return (f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
            f"|[{space}]+(?![^{space}])|[{space}]+")


WORD = regex.compile(_pattern(rf"[\p{{L}}--[{NEW_LETTERS}]]", rf"[\p{{N}}--[{NEW_NUMBERS}]]", r"\s"), regex.V1)
# The same for texts in Latin script only, where the simpler engine takes less than half the time.
LATIN_WORD = re.compile(_pattern(r"A-Za-z\xAA\xB5\xBA\xC0-\xD6\xD8-\xF6\xF8-\u024F", r"0-9\xB2\xB3\xB9\xBC-\xBE", r"\t-\r \x85\xA0"))
BEYOND_LATIN = re.compile("[\u0250-\U0010FFFF]")
# No word goes on from a visible character to white space.
BORDER = regex.compile(r"\S(?=\s)")

# Characters split into words at once.
PART_CHARS = 1 << 20
# Bytes of text whose new words are merged together.
CORPUS_BYTES = 16 << 20
# Ids of known words that a task keeps.
KNOWN_IDS = 1 << 21

# No token, no merge: greater than every rank.
NONE = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and its rank a line; ranks are ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def words(text: str) -> Iterator[list[str]]:
    """The text's words in lists from about PART_CHARS characters each; joined they are the text."""
    low, pattern = 0, WORD if BEYOND_LATIN.search(text) else LATIN_WORD
    while low < len(text):
        border = BORDER.search(text, low + PART_CHARS) if len(text) - low > PART_CHARS else None
        high = border.end() if border else len(text)
        yield pattern.findall(text, low, high)
        low = high


class Merges:
    """The merges of a rank file, looked up for whole arrays of token pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        halves = ((ranks.get(token[:cut]), ranks.get(token[cut:]), rank)
                  for token, rank in ranks.items() for cut in range(1, len(token)))
        found = np.array([(left << 32 | right, rank) for left, right, rank in halves if left is not None and right is not None],
                         np.int64).reshape(-1, 2)
        order = np.argsort(found[:, 0])
        self.pairs, self.results = np.append(found[order, 0], NONE), np.append(found[order, 1], NONE).astype(np.int32)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges to, NONE where it doesn't."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs[:-1], pair)
        return np.where(self.pairs[at] == pair, self.results[at], NONE)


class Index:
    """Where in a corpus each pair of tokens stands, by the rank of its merge."""

    def __init__(self):
        self.places: dict[int, list[np.ndarray]] = {}
        self.waiting: list[int] = []

    def add(self, ranks: np.ndarray, places: np.ndarray) -> None:
        ranks, places = ranks[ranks != NONE], places[ranks != NONE]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        first = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, low, high in zip(ranks[first].tolist(), first, [*first[1:], len(ranks)], strict=True):
            if rank not in self.places:
                self.places[rank] = []
                heappush(self.waiting, rank)
            self.places[rank].append(places[low:high])

    def least(self) -> tuple[int, np.ndarray]:
        """Take out the least rank with its places in order."""
        rank = heappop(self.waiting)
        return rank, np.sort(np.concatenate(self.places.pop(rank)))


def _apart(places: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of pairs that overlap, as in a row of equal tokens, every other one from the left."""
    heads = np.append(True, right[:-1] != places[1:])
    number = np.arange(len(places))
    return (number - np.maximum.accumulate(np.where(heads, number, 0))) % 2 == 0


def merge(corpus: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of many words, all end to end, and how many each word has.

    An index tells at which places of the corpus each mergeable pair stands.
    Merges are applied in the order of their ranks, each at all its places;
    only the pairs to the left and right of a merged one change. Where that
    makes a pair of lower rank, the word's later places wait until it is
    merged. A word's merges thus come least rank first and from left to right,
    as if it were merged alone. No word may be empty.
    """
    sizes = np.fromiter(map(len, corpus), np.int64, len(corpus))
    data, starts = np.frombuffer(b"".join(corpus), np.uint8), np.cumsum(sizes) - sizes
    size = len(data)
    inner = np.ones(size + 1, bool)  # no word begins here
    inner[starts], inner[-1] = False, False
    token, after, before = merges.single[np.append(data, 0)].astype(np.int32), np.arange(1, size + 2), np.arange(-1, size)
    both = merges.rank(np.repeat(merges.single, 256), np.tile(merges.single, 256))
    pair = np.full(size + 1, NONE, np.int32)  # the merge of each token with the next
    pair[:-2] = np.where(inner[1:-1], both[data[:-1].astype(np.int64) << 8 | data[1:]], NONE)
    index = Index()
    index.add(pair, np.arange(size + 1))
    while index.waiting:
        rank, left = index.least()
        left = left[pair[left] == rank]
        if not len(left):
            continue
        found, left = left, left[_apart(left, after[left])]
        right = after[left]
        end = after[right]
        joined = np.append(False, end[:-1] == left[1:]) & inner[left]  # the pair before it is merged too
        new = merges.rank(np.concatenate([np.where(joined, rank, token[before[left]]), np.full(len(left), rank)]),
                          np.concatenate([np.full(len(left), rank), token[end]]))
        new[~np.concatenate([inner[left], inner[end]])] = NONE
        lower = (new < rank).reshape(2, -1).any(axis=0)
        if lower.any():
            word = np.searchsorted(starts, left, side="right")
            ahead = np.cumsum(lower) - lower
            wait = ahead > ahead[np.searchsorted(word, word)]
            later = np.setdiff1d(found, left[~wait])
            index.add(np.full(len(later), rank, np.int32), later)
            new = new[~np.tile(wait, 2)]
            left, right, end, joined = left[~wait], right[~wait], end[~wait], joined[~wait]
        token[left], token[right], pair[right], after[left], before[end] = rank, NONE, NONE, end, left
        one, next_one = new.reshape(2, -1)
        next_one[:-1][joined[1:]] = one[1:][joined[1:]]
        own = inner[left] & ~joined
        pair[left], pair[before[left[own]]] = next_one, one[own]
        index.add(np.concatenate([next_one, one[own]]), np.concatenate([left, before[left[own]]]))
    kept = token[:-1] != NONE
    return token[:-1][kept], np.add.reduceat(kept.astype(np.int64), starts)


class Encoder:
    """Encodes batches of texts; words seen before aren't merged again."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self._clear()

    def _clear(self) -> None:
        self.numbers, self.ids, self.first, self.counts = Numbers(), *(np.zeros(0, np.int32 if k == 0 else np.int64) for k in range(3))

    def _learn(self) -> None:
        """Merge all words that have a number but no ids yet, as one corpus."""
        new = [w.encode() for w in list(self.numbers)[len(self.counts):]]
        if not new:
            return
        whole = np.fromiter((self.merges.ranks.get(w, -1) for w in new), np.int32, len(new))
        rest = np.flatnonzero(whole < 0)
        counts = np.ones(len(new), np.int64)
        merged = np.zeros(0, np.int32)
        if len(rest):
            merged, counts[rest] = merge([new[k] for k in rest], self.merges)
        ids, first = np.zeros(counts.sum(), np.int32), np.cumsum(counts) - counts
        single = np.zeros(len(ids), bool)
        single[first[whole >= 0]] = True
        ids[single], ids[~single] = whole[whole >= 0], merged
        self.first = np.concatenate([self.first, len(self.ids) + first])
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Token ids of every text; null stays null, an empty text has none."""
        held, chars = [], 0
        for texts in batches:
            number, parts, ends = self.numbers.__getitem__, [np.zeros(0, np.int32)], [0]
            for text in texts:
                size = 0
                for part in words(text.as_py() or ""):
                    parts.append(np.fromiter(map(number, part), np.int32, len(part)))
                    size += len(part)
                ends.append(ends[-1] + size)
            held.append((np.concatenate(parts), np.array(ends), texts.is_null()))
            chars += texts.nbytes
            if chars > CORPUS_BYTES:
                yield from self._encoded(held)
                held, chars = [], 0
        yield from self._encoded(held)

    def _encoded(self, held: list[tuple]) -> Iterator[pa.Array]:
        self._learn()
        for found, ends, null in held:
            counts = self.counts[found]
            upto = np.concatenate([[0], np.cumsum(counts)])
            ids = self.ids[np.repeat(self.first[found] - upto[:-1], counts) + np.arange(upto[-1])]
            yield pa.ListArray.from_arrays(pa.array(upto[ends].astype(np.int32)), pa.array(ids), mask=null)
        if len(self.ids) > KNOWN_IDS:
            self._clear()


def bpe_encoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A function (text) -> column of token ids, the same as any encoder for these ranks gives.

    Text that looks like a special token is text. Each task goes through its
    part of the corpus in steps of CORPUS_BYTES and merges all words that are
    new to it together, whatever texts they come from. Null stays null; an
    empty text has no ids. Memory is bounded but for words without a break,
    which take about 60 bytes for each of their own.
    """
    small_batches(spark)
    shared = spark.sparkContext.broadcast(Merges(ranks))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return Encoder(shared.value).encode(batches)
    return F.arrow_udf(encode, "array<int>")


def decode(ids: pa.Array, data: np.ndarray, first: np.ndarray) -> pa.Array:
    """The bytes of every row of ids; token k stands in ``data`` from ``first[k]`` to ``first[k + 1]``."""
    if len(ids) == 0:
        return pa.array([], pa.binary())
    flat = ids.flatten()
    known = flat.fill_null(-1).to_numpy().astype(np.int64)
    known = np.where((known < 0) | (known > len(first) - 2), len(first) - 2, known)
    sizes = first[known + 1] - first[known]
    upto = np.concatenate([[0], np.cumsum(sizes)])
    out = data[np.repeat(first[known] - upto[:-1], sizes) + np.arange(upto[-1])]
    counts = ids.value_lengths().fill_null(0).to_numpy()
    at = upto[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
    whole = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(at), pa.py_buffer(out)])
    return pa.compute.if_else(ids.is_valid(), whole, None)


def bpe_decoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A function (ids) -> column of the bytes they stand for; null stays null, unknown and null ids have no bytes."""
    small_batches(spark)
    tokens = [b""] * (max(ranks.values(), default=-1) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    table = (np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])]))
    shared = spark.sparkContext.broadcast(table)

    def decoded(ids: pa.Array) -> pa.Array:
        return decode(ids, *shared.value)
    return F.arrow_udf(decoded, "binary")
