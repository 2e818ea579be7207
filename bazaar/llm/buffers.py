"""Numpy views of Arrow text columns, cut into pieces of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Bytes of text whose per-byte temporaries are held at once.
PIECE_BYTES = 1 << 20

SPACE = re.compile(rb"[\x20\x09-\x0D]")

BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15


@cache
def powers() -> tuple[np.ndarray, np.ndarray]:
    """BASE to the power of each place in a piece (from 1), and the inverses, modulo 2**64."""
    return tuple(np.cumprod(np.full(PIECE_BYTES + 8, b, np.uint64)) for b in (BASE, pow(BASE, -1, 2**64)))


def span_hashes(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values``, the same wherever the span stands."""
    power, inverse = powers()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[:len(values)])])
    return (sums[ends] - sums[begins]) * inverse[begins]


def word_hashes(text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and hash of every word of a piece of text whose rows begin at ``at``."""
    solid = ~BLANK[text]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    edges = at[1:-1][at[1:-1] < len(text)]
    first[edges] = solid[edges]
    last = solid.copy()
    last[:-1] &= ~solid[1:] | first[1:]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return begins, ends, span_hashes(text, begins, ends)


class Numbers(dict):
    """Numbers new keys as they are looked up."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python tasks in batches of a few megabytes, however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 * PIECE_BYTES))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each row begins (one more entry than rows).

    A null row has no bytes.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    starts = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    starts = starts[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    if not len(starts):
        return raw[:0], np.zeros(1, np.int64)
    return raw[starts[0]:starts[-1]], starts - starts[0]


def pieces(starts: np.ndarray, size: int = PIECE_BYTES, together: int | None = None) -> Iterator[tuple[int, int, int, int]]:
    """Cut rows into pieces (first row, row after the last, first byte, byte after the last).

    A piece holds whole rows of at most ``together`` bytes (``size`` if not
    given), or one of at most ``size``; a longer row is cut at multiples of
    ``size`` from its own start, so that how a row is cut never depends on its
    neighbours.
    """
    row, rows = 0, len(starts) - 1
    while row < rows:
        last = int(np.searchsorted(starts, starts[row] + (together or size), side="right")) - 1
        if last > row:
            last = min(last, rows)
            yield row, last, int(starts[row]), int(starts[last])
            row = last
        else:
            for low in range(int(starts[row]), int(starts[row + 1]), size):
                yield row, row + 1, low, min(low + size, int(starts[row + 1]))
            row += 1


def add_by_row(total: np.ndarray, values: np.ndarray, at: np.ndarray) -> None:
    """Add to each row's total its values; ``at`` says where each row's values begin and the last ends."""
    filled = np.flatnonzero(at[1:] > at[:-1])
    if len(filled):
        total[filled] += np.add.reduceat(values, at[:-1][filled])


def words(text: bytes, size: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The text's words, cut at ASCII white space, in lists from about ``size`` bytes of text each."""
    low = 0
    while len(text) - low > size:
        space = SPACE.search(text, low + size)
        high = space.start() if space else len(text)
        yield text[low:high].split()
        low = high
    yield text[low:].split()
