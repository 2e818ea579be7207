"""Near-duplicate documents by SimHash fingerprints searched through vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.buffers import words
from bazaar.llm.components import connected_components
from bazaar.session import checkpoint_root

BITS = 64
HASH_SEED = 42
# Fingerprints that a leaf of a vantage-point tree should hold, and the number
# from which a leaf is split over several tasks.
LEAF = 512
HOT_LEAF = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without any word."""
    counts, total, tail = np.zeros(BITS, np.int64), 0, []
    for found in words(text.lower()):
        run = tail + found
        if len(run) >= shingle:
            joined, ends = b" ".join(run), np.cumsum([len(w) + 1 for w in run])
            begins = np.concatenate([[0], ends[:-shingle]]).tolist()
            hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                               for a, b in zip(begins, (ends[shingle - 1:] - 1).tolist(), strict=True)], "<u8")
            counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
            total += len(hashes)
            run = run[len(run) - shingle + 1:]
        tail = run
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(tail), HASH_SEED) if tail else 0
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_py() or b"", shingle) for t in texts.cast(pa.binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))
    return prints


def _vantage(node: np.ndarray) -> np.ndarray:
    """The vantage point of each tree node: a fixed pseudo-random half fingerprint."""
    x = (node.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(32)).astype(np.uint32)


def leaves(halves: np.ndarray, depth: int, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The leaves that can hold anything within ``radius`` of each half fingerprint.

    Every node splits by whether the Hamming distance to its vantage point is
    under half the width; by the triangle inequality a branch is left out when
    the distance is more than ``radius`` beyond that border. Returns index into
    ``halves``, leaf, and whether the half fingerprint itself lives there.
    """
    index, node, home = np.arange(len(halves)), np.ones(len(halves), np.int64), np.ones(len(halves), bool)
    for _ in range(depth):
        away = np.bitwise_count(halves[index] ^ _vantage(node)).astype(np.int64)
        far, near = away + radius >= 16, away - radius < 16
        index, home, node = (np.concatenate([index[near], index[far]]),
                             np.concatenate([(home & (away < 16))[near], (home & (away >= 16))[far]]),
                             np.concatenate([2 * node[near], 2 * node[far] + 1]))
    return index, node, home


def _dealt(depth: int, radius: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch[0].to_numpy().view(np.uint64)
            for tree in (0, 1):
                halves = (prints >> np.uint64(32 * tree)).astype(np.uint32)
                index, leaf, home = leaves(halves, depth, radius)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(2 * leaf + tree), pa.array(prints[index].view(np.int64)), pa.array(home)],
                    names=["leaf", "fingerprint", "home"])
    return deal


def _joined(left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    """Chains of near pairs between two sets of fingerprints, each member tied to its chain's first one."""
    step, ties = max(1, (1 << 21) // max(1, len(right))), []
    for low in range(0, len(left), step):
        part = left[low:low + step]
        a, b = np.nonzero(np.bitwise_count(part[:, None] ^ right[None, :]) <= max_bits)
        real = part[a] != right[b]
        if not real.any():
            continue
        nodes, place = np.unique(np.concatenate([part[a[real]], right[b[real]]]), return_inverse=True)
        a, b = place[:len(place) // 2], place[len(place) // 2:]
        first = np.arange(len(nodes))
        while True:
            least = np.minimum(first[a], first[b])
            new = first.copy()
            np.minimum.at(new, a, least)
            np.minimum.at(new, b, least)
            new = new[new]
            if (new == first).all():
                break
            first = new
        tied = first != np.arange(len(nodes))
        ties.append(np.stack([nodes[first[tied]], nodes[tied]]))
    return np.concatenate(ties, axis=1) if ties else np.zeros((2, 0), np.uint64)


def _search(max_bits: int):
    """Compare each leaf's residents with its visitors; rows come by leaf and part, residents first."""
    def edges(ties: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ties[0].view(np.int64)), pa.array(ties[1].view(np.int64))],
                                          names=["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, waiting, residents = None, [], None
        for batch in batches:
            leaf, part, prints = (c.to_numpy() for c in batch.columns[:3])
            home = batch[3].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((leaf[1:] != leaf[:-1]) | (part[1:] != part[:-1]) | (home[1:] != home[:-1])) + 1
            for low, high in zip([0, *cuts], [*cuts, len(leaf)], strict=True):
                if low == high:
                    continue
                run = prints[low:high].view(np.uint64)
                if group != (leaf[low], part[low]):
                    if waiting:
                        residents = np.concatenate(waiting)
                        yield edges(_joined(residents, residents, max_bits))
                    group, waiting, residents = (leaf[low], part[low]), [], None
                if home[low]:
                    waiting.append(run)
                    continue
                if waiting:
                    residents, waiting = np.concatenate(waiting), []
                    yield edges(_joined(residents, residents, max_bits))
                if residents is not None:
                    yield edges(_joined(run, residents, max_bits))
        if waiting:
            residents = np.concatenate(waiting)
            yield edges(_joined(residents, residents, max_bits))
    return search


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints differing in at most ``max_bits`` bits.

    Two fingerprints within ``max_bits`` differ by at most half of that in one
    of their 32-bit halves, so each half has its own vantage-point tree, which
    is searched with that smaller radius. A fingerprint lives in one leaf of
    each tree and visits every other leaf that the triangle inequality doesn't
    rule out; a leaf compares its residents with its visitors on all 64 bits.
    The result is exact: every chain of near fingerprints is connected by
    edges, though not by every single pair, whose number could be quadratic.

    Leaves with many residents (dense groups of near copies) are split over
    several tasks, each with a share of the residents.
    """
    depth = max(0, int(np.ceil(np.log2(max(1, prints.count()) / LEAF))))
    dealt = prints.select("fingerprint").mapInArrow(
        _dealt(depth, max_bits // 2), "leaf long, fingerprint long, home boolean")
    hot = (dealt.filter("home").groupBy("leaf").count().filter(F.col("count") > HOT_LEAF)
           .select("leaf", F.ceil(F.col("count") / (HOT_LEAF // 2)).alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1)))
    split = (dealt.join(hot, "leaf", "left")
             .select("leaf", "fingerprint", "home", own.alias("own"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("part"))
             .select("leaf", "part", "fingerprint", (F.col("home") & (F.col("own") == F.col("part"))).alias("home")))
    return (split.repartition("leaf", "part").sortWithinPartitions("leaf", "part", F.desc("home"))
            .mapInArrow(_search(max_bits), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 5,
                          max_bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked at ``max_bits`` or fewer differing bits.

    Words are cut at ASCII white space after lower-casing A-Z; shingles of
    ``shingle`` words, repeats included, vote on each bit. A shorter text is
    one shingle; null, empty and blank texts have fingerprint 0 and are linked
    like any other.

    Returns ``key``, ``fingerprint`` (a 64-bit pattern as long) and
    ``component``, the least key among all documents reachable by links, null
    if all of those keys are null. One row per input row; other columns are
    not carried along, so their names can't clash.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(key).alias("key"), _fingerprints(shingle)(text).alias("fingerprint")).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    linked = connected_components(near_links(nodes, max_bits))
    group = F.coalesce("component", "fingerprint")
    member = nodes.join(linked, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", group.alias("group"))
    first = member.groupBy("group").agg(F.min("first").alias("component"))
    found = member.join(first, "group").select("fingerprint", "component")
    return prints.join(found, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component")
