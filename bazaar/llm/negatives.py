"""Hard negatives: rows of other classes that score nearly as high with an anchor as its positives do."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.rdd import portable_hash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.session import checkpoint_root

# Anchors that a task compares with all its rows at a time.
ANCHORS_AT_ONCE = 1 << 14
# Scores computed at once: rows times anchors.
BLOCK_ROWS, BLOCK_ANCHORS = 1 << 11, 1 << 9

# Components are whole numbers after scaling; within these bounds sums of up to 4,096 products are exact.
LIMIT = 1 << 20
LOWEST = np.iinfo(np.int64).min


def whole_numbers(vectors: pa.Array, scale: int, size: int | None = None) -> np.ndarray:
    """One row of rounded components each; shorter vectors end in zeros, longer ones are cut to ``size``."""
    lengths = pa.compute.list_value_length(vectors).to_numpy()
    size = size if size is not None else int(lengths.max(initial=0))
    out = np.zeros((len(vectors), size))
    row = np.repeat(np.arange(len(vectors)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = np.clip(np.floor(scale * vectors.flatten().to_numpy().astype(np.float64)), -LIMIT, LIMIT)
    out[row[place < size], place[place < size]] = values[place < size]
    return out


class Best:
    """For each of many groups, the first few of all (score, id) pairs seen: greatest score first, then least id."""

    def __init__(self, groups: int, few: int):
        self.few = few
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.last = np.full(groups, LOWEST)  # the score below which nothing can enter

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if len(group):
            group, score, ids = (np.concatenate(x) for x in ((self.group, group), (self.score, score), (self.id, ids)))
            order = np.lexsort((ids, -score, group))
            group = group[order]
            rank = np.arange(len(group)) - np.searchsorted(group, group)
            kept = rank < self.few
            self.group, self.score, self.id = group[kept], score[order][kept], ids[order][kept]
            full = rank[kept] == self.few - 1
            self.last[self.group[full]] = self.score[full]


class Anchors:
    """Anchors with their vectors and, once known, the scores of their positives."""

    def __init__(self, table: pa.Table, scale: int):
        table = table.combine_chunks()
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        self.vectors = whole_numbers(table["vector"].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.float32())), scale)
        self.scale = scale

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(first anchor, scores, same label, ids) for blocks of anchors and rows; an anchor's own row has no score."""
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(low, BLOCK_ROWS)
                ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
                vectors = whole_numbers(part["vector"], self.scale, self.vectors.shape[1])
                for first in range(0, len(self.ids), BLOCK_ANCHORS):
                    own = slice(first, first + BLOCK_ANCHORS)
                    score = (self.vectors[own] @ vectors.T).astype(np.int64)
                    score[self.ids[own, None] == ids] = LOWEST
                    yield first, score, self.labels[own, None] == labels, ids

    def positives(self, few: int):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(len(self.ids), few)
            for first, score, same, ids in self.scores(batches):
                at, row = np.nonzero(same & (score > LOWEST) & (score >= best.last[first:first + len(score), None]))
                best.add(first + at, score[at, row], ids[row])
            yield pa.RecordBatch.from_arrays([pa.array(self.ids[best.group]), pa.array(best.score), pa.array(best.id)], names=["anchor", "score", "id"])
        return search

    def negatives(self, windows: np.ndarray, few: int, share: int):
        """Rows that can be among the first few of a window; ``windows`` has each anchor's positive scores, LOWEST if fewer."""
        floors = -(-share * np.where(windows == LOWEST, 0, windows) // 100)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [Best(len(self.ids), few) for _ in range(windows.shape[1])]
            for first, score, same, ids in self.scores(batches):
                own = slice(first, first + len(score))
                other = ~same & (score > LOWEST)
                for known, top, low in zip(best, windows[own].T, floors[own].T, strict=True):
                    at, row = np.nonzero(other & (score <= top[:, None]) & (score >= np.maximum(low, known.last[own])[:, None]))
                    known.add(first + at, score[at, row], ids[row])
            found = np.unique(np.concatenate([np.stack([b.group, b.score, b.id]) for b in best], axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(self.ids[found[0]]), pa.array(found[1]), pa.array(found[2])], names=["anchor", "score", "id"])
        return search


def _windows(few: int, share: int):
    """Read each anchor's pairs in order and give the first few negatives of every positive's window."""
    def read(pairs: Iterator[tuple[tuple, None]]) -> Iterator[tuple]:
        anchor, opened = None, []
        for (owner, minus, negative, row), _ in pairs:
            if owner != anchor:
                anchor, opened = owner, []
            if not negative:
                opened.append([row, -minus, 0])
                continue
            for window in opened:
                if window[2] < few and share * window[1] <= -100 * minus:
                    window[2] += 1
                    yield owner, window[0], window[2], row, window[1], -minus
    return read


def hard_negatives(rows: DataFrame, anchors: Column, *, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                   scale: int = 256, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """For every anchor and each of its best positives, the best rows of other labels that score no more than the positive.

    A score is the inner product of two vectors whose components are rounded
    down to multiples of 1/``scale`` (scores are in units of 1/``scale``**2);
    the higher comes first, then the least key. An anchor's positives are its
    first ``positives`` other rows of the same label. A positive's negatives
    are the first ``negatives`` rows of other labels with at least ``share``
    percent of its score, and no more than all of it.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows with a null key, label or vector, or with a null,
    infinite or NaN component take no part; of rows with the same key one does,
    with the least label and vector. A shorter vector counts as if it ended in
    zeros. Components over 2**20 / ``scale`` count as that much.

    Every row meets every anchor, ANCHORS_AT_ONCE anchors in each reading of
    the rows. Tasks only pass on pairs that can be among the first ones, keyed
    by (anchor, descending score, id); a secondary sort brings each anchor's
    pairs in order to one reader, which holds the open windows and no pairs.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    known = (rows.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & usable)
             .select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), anchors.alias("anchor"))
             .groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*").checkpoint())
    chosen, columns = known.filter("anchor").drop("anchor"), known.drop("anchor")
    rounds = 1 + chosen.count() // ANCHORS_AT_ONCE
    pairs, schema = [], "anchor long, score long, id long"
    for number in range(rounds):
        block = Anchors(chosen.filter(F.pmod(F.xxhash64("id"), F.lit(rounds)) == number).toArrow(), scale)
        shared = spark.sparkContext.broadcast(block)
        first = columns.mapInArrow(lambda b, s=shared: s.value.positives(positives)(b), schema).toArrow().combine_chunks()
        best, place = Best(len(block.ids), positives), {a: n for n, a in enumerate(block.ids.tolist())}
        best.add(np.array([place[a] for a in first["anchor"].to_pylist()], np.int64), first["score"].to_numpy(), first["id"].to_numpy())
        windows = np.full((len(block.ids), positives), LOWEST)
        windows[best.group, np.arange(len(best.group)) - np.searchsorted(best.group, best.group)] = best.score
        opened = spark.createDataFrame(pa.table({"anchor": block.ids[best.group], "score": best.score, "id": best.id}))
        bounds = spark.sparkContext.broadcast(windows)
        found = columns.mapInArrow(lambda b, s=shared, w=bounds: s.value.negatives(w.value, negatives, share)(b), schema)
        pairs += [opened.withColumn("negative", F.lit(0)), found.withColumn("negative", F.lit(1))]
    everything = pairs[0]
    for more in pairs[1:]:
        everything = everything.union(more)
    ordered = (everything.rdd.map(lambda r: ((r.anchor, -r.score, r.negative, r.id), None))
               .repartitionAndSortWithinPartitions(int(spark.conf.get("spark.sql.shuffle.partitions")), lambda k: portable_hash(k[0])))
    return spark.createDataFrame(ordered.mapPartitions(_windows(negatives, share)),
                                 "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
