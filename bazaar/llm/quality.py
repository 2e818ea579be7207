"""Quality classifier over supervised subword embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.buffers import add_by_row, pieces, utf8, word_hashes

# Sizes of the model: hashed features, embedding width, and the byte n-grams
# that count as features beside whole words.
BUCKET_BITS = 18
WIDTH = 8
GRAMS = (2, 3, 4)
# Bounds of the sample that the model learns from: documents per class, and
# the length in bytes beyond which a labelled document isn't drawn.
SAMPLE_PER_CLASS = 1500
SAMPLE_BYTES = 1 << 16

def _bucket(values: np.ndarray, kind: int) -> np.ndarray:
    mixed = (values + np.uint64(kind)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BUCKET_BITS)


def features(text: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of a piece of text whose rows begin at ``at``: n-grams of each length, words, repeats.

    The last kind only says of each word whether it repeats the word before,
    which no average of n-grams shows for words not seen in training.

    Yields the buckets and where each row's buckets begin.
    """
    sizes = np.diff(at)
    code = np.zeros(len(text), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        if n > len(text):
            break
        code = (code[:len(text) - n + 1] << np.uint64(8)) | text[n - 1:]
        if n in GRAMS:
            counts = np.maximum(sizes - n + 1, 0)
            inside = np.ones(len(code), bool)
            for back in range(1, n):  # an n-gram may not reach into the next row
                over = at[1:][sizes >= back] - back
                inside[over[over < len(code)]] = False
            yield _bucket(code[inside], n), np.concatenate([[0], np.cumsum(counts)])
    begins, _, words = word_hashes(text, at)
    begins_at = np.searchsorted(begins, at)
    yield _bucket(words, 0), begins_at
    again = np.zeros(len(words), np.uint64)
    again[1:] = words[1:] == words[:-1]
    again[begins_at[:-1][begins_at[:-1] < len(words)]] = 0
    yield _bucket(again, 1), begins_at


@dataclass(frozen=True)
class QualityModel:
    """What remains of the trained embeddings: each feature's pull towards label 1, and the bias."""

    pull: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        data, starts = utf8(texts)
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for row, after, low, high in pieces(starts):
            at = np.clip(starts[row:after + 1], low, high) - low
            for buckets, begins in features(data[low:high], at):
                add_by_row(total[row:after], self.pull[buckets], begins)
                count[row:after] += np.diff(begins)
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(count, 1), -500, 500)))


def train(texts: list[str], labels: list[int], *, epochs: int = 6, rate: float = 0.3, seed: int = 1) -> QualityModel:
    """Learn feature embeddings and a softmax layer over their document average, by stochastic gradient descent.

    At scoring time the two softmax outputs depend only on their difference,
    which is linear in the average; so each embedding folds into one number.
    Without any labelled text every score is 0.5.
    """
    rng = np.random.default_rng(seed)
    embedding = rng.uniform(-1 / WIDTH, 1 / WIDTH, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    output, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    rows = []
    for text in texts:
        data, starts = utf8(pa.array([text], pa.string()))
        found = [b for _, _, low, high in pieces(starts) for b, _ in features(data[low:high], np.array([0, high - low]))]
        index, count = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, int), np.zeros(0))
        rows.append((index.astype(np.int64), (count / max(1, count.sum())).astype(np.float32)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(len(rows)):
            index, weight = rows[k]
            hidden = weight @ embedding[index]
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[k]] -= 1
            back = output @ error
            output -= step * np.outer(hidden, error)
            bias -= 0.1 * step * error
            if len(index):
                # As long a step for the average as the rate says, however many features share it.
                embedding[index] -= np.outer(weight * (step / (weight @ weight)), back)
    gap = output[:, 1] - output[:, 0]
    return QualityModel(embedding @ gap, float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                label: str = "quality") -> QualityModel:
    """Train on a bounded sample of labelled documents, equally many of each label where there are enough.

    At most SAMPLE_PER_CLASS documents of up to SAMPLE_BYTES bytes per label
    are drawn, by the order of a hash of their key; that bounds what reaches
    the driver. Rows with a null key or a label other than 0 and 1 are unused. A
    key labelled several times takes the label it has more often, and none if
    both are as frequent; of several documents with its key the least text counts.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    known = (known.filter("label in (0, 1)").groupBy("key").agg(F.avg("label").alias("share")).filter("share != 0.5")
             .select("key", (F.col("share") > 0.5).cast("int").alias("label")))
    drawn = [known.filter(F.col("label") == c).orderBy(F.xxhash64("key"), "key").limit(SAMPLE_PER_CLASS) for c in (0, 1)]
    rows = (docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
            .filter(F.octet_length("text") <= SAMPLE_BYTES)
            .join(F.broadcast(drawn[0].union(drawn[1])), "key")  # at most 2 * SAMPLE_PER_CLASS rows
            .groupBy("key", "label").agg(F.min("text").alias("text")).toArrow().sort_by([("key", "ascending"), ("text", "ascending")]))
    return train(rows["text"].to_pylist(), rows["label"].to_pylist())


def quality_score(docs: DataFrame, model: QualityModel, *, text: str = "text"):
    """A column with each text's score: 0 to 1, higher where label 1 is likelier.

    The whole text counts. A null, empty or blank text scores as the model's
    bias alone says (blanks still have n-grams).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts), pa.float64())
    return F.arrow_udf(score, "double")(text)
