"""From raw documents to a clean, tokenized training corpus, in stages that each write a table.

Run it on a cluster with ``run(spark, data_dir)``: the folder holds the tables
``documents``, ``labels`` and ``benchmark``, TOKENIZER_DIR names the folder of
tokenizer models, and ``spark.checkpoint.dir`` the shared folder for what the
stages write.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.decontamination import find_leaks
from bazaar.llm.lines import drop_common_lines
from bazaar.llm.quality import fit_quality, quality_score
from bazaar.llm.queries import PIECE_MODEL
from bazaar.llm.segmentation import Vocabulary, piece_encoder
from bazaar.llm.simhash import near_duplicate_groups
from bazaar.session import checkpoint_root


def _identity() -> Column:
    """Tells documents apart even where ids repeat or are missing."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _columns(docs: DataFrame) -> Column:
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.filter(quality_score(docs, model) >= 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share, unless they make up nearly all of a document.

    A document with 95% of its characters in such lines is a copy among many. It stays whole for the next stage,
    which keeps one of them; here all copies would lose their text.
    """
    changed = drop_common_lines(docs, min_docs=10, max_share=0.95).select(*docs.columns)
    return changed.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near duplicates."""
    keyed = docs.select(_identity().alias("key"), "text")
    groups = near_duplicate_groups(keyed, key="key", shingle=3, max_bits=3)
    first = groups.select("component").distinct()
    return (docs.select(_identity().alias("component"), _columns(docs)).join(first, "component", "left_semi")
            .dropDuplicates(["component"]).select("doc.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that hold a passage of the benchmark."""
    held = docs.select(_identity().alias("key"), "text")
    leaks = find_leaks(held, spark.read.parquet(f"{data_dir}/benchmark.parquet"), key="key").select("key").distinct()
    return docs.select(_identity().alias("key"), _columns(docs)).join(leaks, "key", "left_anti").select("doc.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's sampled SentencePiece ids, which decode to its text."""
    encode = piece_encoder(spark, Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)))
    return docs.withColumn("pieces", encode("text", "doc_id"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_boilerplate),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before it wrote.

    The stages' tables stay in a new folder under the shared one, for
    inspection or to resume from.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
