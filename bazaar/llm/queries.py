"""The operators of this package applied to the tables of a data folder, one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.bpe import bpe_decoder, bpe_encoder, read_ranks
from bazaar.llm.chat import rotate_perspectives
from bazaar.llm.decontamination import find_leaks
from bazaar.llm.divergence import source_divergence
from bazaar.llm.lines import drop_common_lines
from bazaar.llm.lm import language_model_scores
from bazaar.llm.negatives import hard_negatives
from bazaar.llm.quality import fit_quality, quality_score
from bazaar.llm.repeats import remove_repeats
from bazaar.llm.segmentation import Vocabulary, piece_decoder, piece_encoder
from bazaar.llm.sharding import assign_shards
from bazaar.llm.simhash import near_duplicate_groups

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
SHARDS = 8
SHUFFLE_SEED = 20240229


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; the kept text as a digest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return (drop_common_lines(docs, min_docs=10)
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256")))


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle over eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return (assign_shards(rows, SHARDS, order_by=["doc_id", "text_crc32", "size"], seed=SHUFFLE_SEED)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "row_number"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group of near duplicates (3 bits)."""
    docs = _table(spark, data_dir, "documents")
    return (near_duplicate_groups(docs, shingle=3, max_bits=3)
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.col("component").alias("component_id")))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score by a model that learns from two thirds of the labelled documents."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, _table(spark, data_dir, "labels").filter(fold != 1))
    return (docs.select("doc_id", (fold == 1).alias("held_out"), quality_score(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a byte trie and word unigrams learned from six sevenths of them."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return (language_model_scores(docs, fold != 2)
            .withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line, and every passage of 25 or more words, that already stands earlier, as a span of the later text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", F.explode("removed").alias("span")).select("doc_id", "span.*")


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered for each participant as the assistant, with the spans to learn from."""
    return rotate_perspectives(_table(spark, data_dir, "conversations"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of the benchmark that stands in a document, edited ones included."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def piece_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as sampled SentencePiece ids, and whether they decode to the text again."""
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    encode, decode = piece_encoder(spark, vocabulary), piece_decoder(spark, vocabulary)
    return (_table(spark, data_dir, "documents").select("doc_id", "text", encode("text", "doc_id").alias("pieces"))
            .select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", decode("pieces").eqNullSafe(F.col("text")).alias("lossless")))


def word_use_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that set each source off."""
    return source_divergence(_table(spark, data_dir, "documents"), min_docs=10, top_terms=10)


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh vector's label is wrong on purpose, to give close ones."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(_table(spark, data_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's byte-level BPE ids and the text decoded from them, as digests."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS))
    encode, decode = bpe_encoder(spark, ranks), bpe_decoder(spark, ranks)
    return (_table(spark, data_dir, "documents").select("doc_id", encode(F.coalesce("text", F.lit(""))).alias("ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                    F.sha2(decode("ids"), 256).alias("decoded_sha256")))
