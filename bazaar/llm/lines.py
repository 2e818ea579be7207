"""Corpus-wide removal of lines that many documents share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import checkpoint_root


def line_key(line: bytes) -> bytes:
    """What makes two lines the same: ASCII white space at both ends and the case of A-Z don't count."""
    return line.strip().lower()


def _digest(line: bytes) -> bytes:
    return xxhash.xxh3_128_digest(line_key(line))


def _line_digests(min_chars: int):
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, digests = [], []
            for owner, text in zip(batch[0].to_pylist(), batch[1].cast(pa.binary()), strict=True):
                keys = {line_key(x) for x in (text.as_py() or b"").split(b"\n")}
                found = [xxhash.xxh3_128_digest(k) for k in keys
                         if len(k) >= 4 * min_chars or len(k.decode()) >= min_chars]
                owners += [owner] * len(found)
                digests += found
            yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(digests, pa.binary())],
                                             names=["text_hash", "line"])
    return explode


def _size(lines: list[bytes]) -> int:
    return sum(len(line.strip().decode()) for line in lines)


def _without(texts: pa.Array, common: pa.Array, max_share: float) -> pa.Array:
    kept, counts, dropped = [], [], []
    for text, gone in zip(texts.cast(pa.binary()), common.to_pylist(), strict=True):
        rows = (text.as_py() or b"").split(b"\n")
        gone = set(gone or ())
        stay = [x for x in rows if _digest(x) not in gone] if gone else rows
        if gone and _size(rows) - _size(stay) > max_share * _size(rows):
            stay = rows
        kept.append(b"\n".join(stay).decode())
        counts.append(len(rows))
        dropped.append(len(rows) - len(stay))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
        names=["text", "n_lines", "n_dropped"])


def drop_common_lines(docs: DataFrame, *, text: str = "text", min_docs: int = 10, min_chars: int = 1,
                      max_share: float = 1.0) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents.

    A line's key is the line without ASCII white space at its ends, A-Z
    lower-cased. Keys under ``min_chars`` characters never count as common.
    The remaining lines keep their order, joined by a line feed. A document
    with more than ``max_share`` of its characters in common lines is left
    whole: it is itself a copy, not a text with boilerplate around it. White
    space at the ends of lines doesn't count for that share.

    Returns the input columns with the text replaced, plus ``n_lines`` (before
    dropping) and ``n_dropped``; input columns of those names are replaced.
    Each row is a document, whatever its other columns hold; a null or empty
    text is one empty line and comes back empty. A document all of whose
    lines are common keeps an empty text.

    Only 128-bit digests of the distinct lines of each document are counted,
    combined before the shuffle. The digests to drop return to the documents
    by a hash of the text, so copies share them and no row id is needed. They
    are stored first, which lets Spark split the join at a very common line.
    """
    keyed = docs.select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    checkpoint_root(docs.sparkSession)
    lines = keyed.mapInArrow(_line_digests(min_chars), "text_hash long, line binary")
    common = lines.groupBy("line").count().filter(F.col("count") >= min_docs).select("line").checkpoint()
    drops = lines.join(common, "line").groupBy("text_hash").agg(F.collect_set("line").alias("lines"))
    without = F.arrow_udf(lambda texts, common: _without(texts, common, max_share),
                          "struct<text: string, n_lines: long, n_dropped: long>")
    held = docs.select(F.struct("*").alias("doc"), F.xxhash64(text).alias("text_hash"))
    done = (held.join(drops, "text_hash", "left")
            .select("doc", without(F.col("doc").getField(text), "lines").alias("done")))
    own = [F.col("doc").getField(c).alias(c) if c != text else F.col("done.text").alias(c)
           for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return done.select(*own, "done.n_lines", "done.n_dropped")
