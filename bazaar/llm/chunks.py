"""Document fingerprints made of content-defined chunks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from bazaar.llm.buffers import pieces, small_batches, utf8

# A border depends on the last REACH bytes; no chunk is shorter, so borders
# never depend on anything before the text. Up to NORMAL bytes a border is
# rare, beyond it frequent, which keeps chunk sizes near NORMAL.
REACH = 16
NORMAL = 32
LONGEST = 255
RARE, FREQUENT = np.uint32(0x7C00), np.uint32(0x7000)
GEAR = np.random.default_rng(20240229).integers(0, 2**32, 256, np.uint32)
# A chunk in a fingerprint: 12 hexadecimal digits of digest, 2 of length.
DIGITS = 14


def _borders(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the rolling gear hash allows a border (after so many bytes), and whether the rare kind."""
    rolled, step = GEAR[data], 1
    while step < REACH:
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
        step *= 2
    at = np.flatnonzero((rolled & FREQUENT) == 0)
    return at + 1, (rolled[at] & RARE) == 0


def _chunk_ends(size: int, borders: list[int], rare: list[bool]) -> list[int]:
    ends, begin = [], 0
    for border, strong in zip([*borders, size], [*rare, True], strict=True):
        while border - begin > LONGEST:
            begin += LONGEST
            ends.append(begin)
        if border - begin >= (REACH if strong else NORMAL):
            ends.append(border)
            begin = border
    if begin < size:
        ends.append(size)
    return ends


def fingerprints(texts: pa.Array) -> pa.Array:
    data, starts = utf8(texts)
    at, rare = [], []
    for row, _, low, high in pieces(starts):
        before = min(REACH, low - int(starts[row]))
        found, strong = _borders(data[low - before:high])
        new = found > before
        at.append(found[new] + low - before)
        rare.append(strong[new])
    at, rare = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (at, rare))
    first = np.searchsorted(at, starts, side="right")
    out, raw = [], memoryview(data)
    for k, (begin, end) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)):
        low, high = first[k], np.searchsorted(at, end)
        known, place = {}, begin
        for stop in _chunk_ends(end - begin, (at[low:high] - begin).tolist(), rare[low:high].tolist()):
            known[f"{xxhash.xxh3_64_intdigest(raw[place:begin + stop]) >> 16:012x}{begin + stop - place:02x}"] = None
            place = begin + stop
        out.append("".join(known))
    return pa.array(out, pa.string())


def _parts(fingerprint: str | None) -> set[str]:
    return {fingerprint[k:k + DIGITS] for k in range(0, len(fingerprint or ""), DIGITS)}


def _weight(parts: set[str]) -> int:
    return sum(int(p[-2:], 16) for p in parts)


def containments(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True):
        a, b = _parts(a), _parts(b)
        least = min(_weight(a), _weight(b))
        out.append(_weight(a & b) / least if least else float(a == b))
    return pa.array(out, pa.float64())


def chunk_fingerprint(text):
    """A column with the text's fingerprint: its distinct chunks' digests and lengths, in order of appearance.

    Chunk borders follow the content, so an insertion changes the chunks
    around it and no others. Equal texts have equal fingerprints; a null or
    empty text has an empty one. The whole text counts.
    """
    small_batches(SparkSession.active())
    return F.arrow_udf(fingerprints, "string")(text)


def containment(left, right):
    """A column with how much of the smaller document, in bytes, two fingerprints share: 0 to 1.

    Two empty fingerprints are alike (1); an empty and another one aren't (0).
    Null counts as empty.
    """
    return F.arrow_udf(containments, "double")(left, right)
