"""The operators of this package over a data folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import exact_dedup, language, line_dedup, negatives, neighbours, packing, periodic, pieces, ppm, sharding, simhash, token_counts, toxicity
from stratus.llm.words import fold
from stratus.session import new_run_folder, share_package
from stratus.sources.sinks import Warehouse

TOXIC_FROM = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated lines leave of each document."""
    kept = line_dedup.dedup_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-word ids of each document and what they decode to."""
    return pieces.round_trip(read(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learned from three quarters of the labels; the rest can measure it."""
    return toxicity.fit_toxicity(docs, labels.where(fold(F.col("doc_id"), 4) != 2))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = toxicity_model(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of each document, from one encoding of the whole text."""
    docs = read(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, token_counts.lines(F.col("text")), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of them."""
    docs = read(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.share").alias("score"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a model of six sevenths of them."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = ppm.score_texts(read(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    return neighbours.nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.dedup_texts(read(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Ten hard negatives for each of the five best matches of every hundredth vector."""
    return negatives.mine_negatives(vectors, F.col("vec_id") % 100 == 0)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, with their places there."""
    maps = Warehouse(spark, new_run_folder(spark, "shards"))
    dealt = sharding.shard_documents(read(spark, data_dir, "documents"), maps)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document's words: their number, the most regular one, and digests of all and of what stays."""
    found = docs.select("doc_id", periodic.collapse_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    ordered = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", F.array_min(ordered)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
