"""Sampled segmentation of texts into SentencePiece pieces, and lossless decoding."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.buffers import PIECE_BYTES, small_batches, span_hashes, utf8
from bazaar.llm.hashtable import HashTable

# Texts are cut into units, which pieces don't cross: a word with the spaces
# and marks before it, the marks after it, or a line end. Letters are all bytes
# outside ASCII too. Longer units are cut every LONGEST bytes.
SPACE, LINE, LETTER, MARK = range(4)
KIND = np.full(256, MARK, np.uint8)
KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = LETTER
KIND[32], KIND[10] = SPACE, LINE
LONGEST = 64
GAP = re.compile(rb"(?<! ) ")
# Lattice nodes kept for reuse.
MAX_NODES = 3_000_000


def _parts(data: np.ndarray, starts: np.ndarray, size: int) -> Iterator[tuple[int, int, int, int]]:
    """Rows in groups of up to ``size`` bytes; a longer row is cut before spaces, or else between characters."""
    raw, row = memoryview(data), 0
    while row < len(starts) - 1:
        last = int(np.searchsorted(starts, starts[row] + size, side="right")) - 1
        if last > row:
            yield row, last, int(starts[row]), int(starts[last])
            row = last
            continue
        low, end = int(starts[row]), int(starts[row + 1])
        while low < end:
            high = end
            if end - low > size:
                gap = GAP.search(raw, low + size // 2, low + size)
                high = gap.start() if gap else low + size
                while high < end and data[high] & 0xC0 == 0x80:
                    high += 1
            yield row, row + 1, low, high
            low = high
        row += 1


def unit_borders(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the units of a text begin, whose rows begin at ``at``."""
    kind = KIND[data]
    cut = np.ones(len(data), bool)
    now, before = kind[1:], kind[:-1]
    cut[1:] = ((now == SPACE) & (before != SPACE)) | (now == LINE) | (before == LINE) | ((now == MARK) & (before == LETTER))
    cut[at[:-1][at[:-1] < len(data)]] = True
    begins = np.flatnonzero(cut)
    sizes = np.diff(np.append(begins, len(data)))
    if len(sizes) and sizes.max() > LONGEST:
        times = (sizes - 1) // LONGEST
        more = np.repeat(begins - LONGEST * (np.cumsum(times) - times), times) + LONGEST * np.arange(1, times.sum() + 1)
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        more = np.append(heads, len(data))[np.searchsorted(heads, more)]
        begins = np.union1d(begins, more[more < len(data)])
    return begins


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a SentencePiece model as bytes, with their log probabilities."""

    pieces: list[bytes]
    weights: np.ndarray
    byte_ids: np.ndarray

    @staticmethod
    def load(path: str) -> Vocabulary:
        """Read a model file with byte fallback.

        Unigram models carry log probabilities. Models of ranked merges carry
        only ranks, whose frequencies are taken to follow Zipf's law.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces, scores, byte_ids = [], [], np.full(256, -1)
        for k in range(model.get_piece_size()):
            name, plain = model.id_to_piece(k), not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k))
            if model.is_byte(k):
                byte_ids[int(name[3:5], 16)] = k
                pieces.append(bytes([int(name[3:5], 16)]))
            else:
                pieces.append(name.replace("▁", " ").encode() if plain else b"")
            scores.append(model.get_score(k))
        if (byte_ids < 0).any():
            raise ValueError("the model has no byte fallback, so not every text could be encoded")
        scores = np.array(scores)
        ranked = (scores == np.round(scores)).all()
        weights = -np.log(2 - np.maximum(scores, -1e9)) if ranked else scores
        weights[byte_ids] = min(weights.min(), -np.log(len(pieces)))
        return Vocabulary(pieces, weights, byte_ids)


def _uniform(state: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) that depend only on the state."""
    x = state * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


class PieceTrie:
    """All pieces as a trie over bytes, walked from every place of a text at once."""

    def __init__(self, vocabulary: Vocabulary):
        nodes, ends = {b"": 0}, {}
        spelled = set(vocabulary.byte_ids.tolist())
        for k, piece in enumerate(vocabulary.pieces):
            if piece and k not in spelled:
                for n in range(1, len(piece) + 1):
                    nodes.setdefault(piece[:n], len(nodes))
                ends[nodes[piece]] = k
        steps = [(nodes[p[:-1]] << 8 | p[-1], node) for p, node in nodes.items() if p]
        self.steps = HashTable(np.array([s for s, _ in steps], np.uint64))
        self.after = np.array([node for _, node in steps])
        self.piece = np.full(len(nodes), -1, np.int32)
        self.piece[list(ends)] = list(ends.values())

    def matches(self, data: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and id of every piece in the data; none reaches past its begin's ``stop``."""
        place, node, length, found = np.arange(len(data)), np.zeros(len(data), np.int64), 0, []
        while len(place):
            step = self.steps.find((node.astype(np.uint64) << np.uint64(8)) | data[place + length])
            on = step >= 0
            place, node, length = place[on], self.after[step[on]], length + 1
            whole = self.piece[node] >= 0
            found.append((place[whole], place[whole] + length, self.piece[node[whole]]))
            on = place + length < stop[place]
            place, node = place[on], node[on]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


class Sampler:
    """Piece lattices of the units met so far, filtered forward once, sampled backward for each occurrence."""

    def __init__(self, vocabulary: Vocabulary, sharpness: float):
        self.vocabulary, self.trie = vocabulary, PieceTrie(vocabulary)
        self.weights = sharpness * vocabulary.weights
        self.lengths = np.array([len(p) for p in vocabulary.pieces])
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.units = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.base, self.end = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.first, self.piece, self.upto = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32)

    def _learn(self, data: np.ndarray, starts: np.ndarray) -> None:
        """Forward filtering: the odds of each piece that may end at each node, given all ways to get there.

        Nodes are the byte borders of the units, one more than a unit has bytes.
        """
        sizes, units = np.diff(starts), len(starts) - 1
        owner = np.repeat(np.arange(units), sizes)
        begin, end, piece = self.trie.matches(data, starts[owner + 1])
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        widths = np.diff(np.append(heads, len(data)))
        known = np.zeros(len(data), bool)
        known[begin[end - begin == widths[np.searchsorted(heads, begin, side="right") - 1]]] = True
        # A character without a piece of its own can be spelled in bytes.
        spelled = np.flatnonzero(~np.repeat(known[heads], widths))
        begin, end = np.concatenate([begin, spelled]), np.concatenate([end, spelled + 1])
        piece = np.concatenate([piece, self.vocabulary.byte_ids[data[spelled]]])

        row, nodes = owner[begin], len(data) + units
        depth, begin, end = end - starts[row], begin + row, end + row
        order = np.argsort((depth * nodes + end) * 128 - (end - begin))  # long pieces first: mostly the likelier ones
        begin, end, piece, depth = begin[order], end[order], piece[order], depth[order]
        base = starts[:-1] + np.arange(units)
        odds, upto = np.full(nodes, -np.inf), np.zeros(len(end), np.float32)
        odds[base] = 0
        first = np.zeros(nodes, np.int32)
        borders = np.searchsorted(depth, np.arange(1, int(sizes.max()) + 2))
        for low, high in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
            if low == high:
                continue
            node = end[low:high]
            at = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            times = np.diff(np.append(at, high - low))
            value = odds[begin[low:high]] + self.weights[piece[low:high]]
            most = np.maximum(np.maximum.reduceat(value, at), -1e300)
            share = np.exp(value - np.repeat(most, times))
            sums = share.copy()
            for k in range(1, int(times.max())):
                more = at[times > k] + k
                sums[more] += sums[more - 1]
            total = sums[at + times - 1]
            reached = total > 0
            odds[node[at[reached]]] = most[reached] + np.log(total[reached])
            part = sums / np.repeat(np.maximum(total, 1e-300), times)
            # Rounding must not lead past a node's last possible piece.
            last = np.maximum.reduceat(np.where(share > 0, np.arange(high - low), 0), at)
            part[last] = 2
            upto[low:high] = part
            first[node[at]] = low + at
        shift, more = len(self.first), len(self.piece)
        self.base, self.end = np.append(self.base, base + shift), np.append(self.end, base + sizes + shift)
        self.first = np.append(self.first, first + np.int32(more))
        self.piece, self.upto = np.append(self.piece, piece.astype(np.int32)), np.append(self.upto, upto)

    def _known(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each unit's lattice, new ones learned; units are told apart by 64-bit hashes."""
        distinct, first, which = np.unique(span_hashes(data, begins, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, 0)[place] != distinct
        new |= place == len(self.hashes)
        if new.any():
            low, sizes = begins[first[new]], (ends - begins)[first[new]]
            starts = np.concatenate([[0], np.cumsum(sizes)])
            fresh = np.arange(len(self.base), len(self.base) + len(low))
            self._learn(data[np.repeat(low - starts[:-1], sizes) + np.arange(starts[-1])], starts)
            hashes, units = np.append(self.hashes, distinct[new]), np.append(self.units, fresh)
            order = np.argsort(hashes)
            self.hashes, self.units = hashes[order], units[order]
        return self.units[np.searchsorted(self.hashes, distinct)][which]

    def sample(self, data: np.ndarray, at: np.ndarray, seeds: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample pieces for the rows that begin at ``at``, backward through each unit's lattice.

        ``seeds`` belong to the rows; ``offset`` says how many bytes of the
        first row came before. Returns all ids and how many each row has.
        """
        if len(self.first) > MAX_NODES:
            self._clear()
        begins = unit_borders(data, at)
        which = self._known(data, begins, np.append(begins[1:], len(data)))
        row = np.searchsorted(at, begins, side="right") - 1
        place = begins - at[row] + np.where(row == 0, offset, 0)
        state = seeds[row] + place.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
        active, node, base, steps = np.arange(len(which)), self.end[which], self.base[which], []
        counts = np.zeros(len(which), np.int64)
        while len(active):
            draw, edge = _uniform(state + np.uint64(len(steps) + 1)), self.first[node]
            behind = np.flatnonzero(draw >= self.upto[edge])
            while len(behind):
                edge[behind] += 1
                behind = behind[draw[behind] >= self.upto[edge[behind]]]
            piece = self.piece[edge]
            steps.append((active, piece))
            counts[active] += 1
            node = node - self.lengths[piece]
            more = np.flatnonzero(node > base)
            active, node, base, state = active[more], node[more], base[more], state[more]
        ends = np.cumsum(counts)
        out = np.zeros(int(ends[-1]) if len(ends) else 0, np.int32)
        for step, (active, piece) in enumerate(steps):
            out[ends[active] - 1 - step] = piece
        return out, np.bincount(row, counts, len(at) - 1).astype(np.int64)


def encode_texts(texts: pa.Array, seeds: np.ndarray, sampler: Sampler) -> pa.Array:
    """Sample a segmentation of every text; null stays null, an empty text has no pieces."""
    data, starts = utf8(texts)
    full = np.diff(starts) > 0
    data = np.insert(data, starts[:-1][full], 32)  # every text is encoded with a space before it
    starts = starts + np.concatenate([[0], np.cumsum(full)])
    ids, sizes = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
    for row, after, low, high in _parts(data, starts, PIECE_BYTES):
        if low < high:
            at = np.clip(starts[row:after + 1], low, high) - low
            out, counts = sampler.sample(data[low:high], at, seeds[row:after], low - int(starts[row]))
            ids.append(out)
            sizes[row:after] += counts
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)), mask=texts.is_null())


def piece_encoder(spark: SparkSession, vocabulary: Vocabulary, *, sharpness: float = 1.0):
    """A function (text, key) -> column of piece ids: a random segmentation that the key decides.

    All segmentations of a text into pieces are possible, each with odds in
    proportion to the product of its pieces' probabilities to the power
    ``sharpness``. Equal keys and texts give equal ids, whatever the cluster
    does; a null key is a key like any other.
    """
    small_batches(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        sampler = Sampler(shared.value, sharpness)
        for texts, seeds in batches:
            yield encode_texts(texts, seeds.to_numpy(zero_copy_only=False).view(np.uint64), sampler)
    column = F.arrow_udf(encode, "array<int>")

    def encoded(text: str | Column, key: str | Column) -> Column:
        return column(text, F.xxhash64(key))
    return encoded


def piece_decoder(spark: SparkSession, vocabulary: Vocabulary):
    """A function (ids) -> column of text: exactly the text that was encoded, white space included."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(vocabulary.pieces)

    def decode(ids: pa.Array) -> pa.Array:
        piece = shared.value.__getitem__
        return pa.array([b"".join(map(piece, row.values.to_numpy().tolist()))[1:].decode() if row.is_valid else None
                         for row in ids], pa.string())
    return F.arrow_udf(decode, "string")
