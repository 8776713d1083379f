"""Turn a table of documents into packed training sequences.

Five stages, each written as Parquet before the next one reads it: toxic
documents go, texts in other than the wanted languages go, lines that documents repeat go,
one document of each group of near copies stays, and what is left is packed.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm import language, line_dedup, packing, queries, simhash, toxicity
from stratus.session import new_run_folder, share_package

#: Languages to train on, and the share of a text's letters that must be in one of them.
LANGUAGES = ("de", "en", "es", "fr")
LEAST_SHARE = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxic level. The labels of the data folder teach the model."""
    share_package(spark)
    model = queries.toxicity_model(docs, queries.read(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < queries.TOXIC_FROM)


def keep_wanted_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, wanted: Collection[str] = LANGUAGES, least: float = LEAST_SHARE) -> DataFrame:
    """Documents with at least the share ``least`` of their letters in one of the ``wanted`` languages.

    Texts without letters are in none, and texts of many languages in none
    enough. The documents' own ``lang`` teaches the model; without any,
    nothing can be told, and all documents stay.
    """
    share_package(spark)
    model = language.fit_languages(docs)
    if not model.languages:
        return docs
    found = language.identify(F.col("text"), model)
    return docs.where(found["language"].isin(list(wanted)) & (found["share"] >= least))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one has; ``n_chars`` follows the text."""
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return line_dedup.dedup_lines(docs).select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; of equal rows one."""
    share_package(spark)
    first = simhash.near_duplicates(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("kept")).distinct()
    staying = docs.join(first, docs["doc_id"].eqNullSafe(first["kept"]), "left_semi")
    copy = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id"))
    return staying.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), copy.alias("copy")).where("copy = 1").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its sequence and offset."""
    share_package(spark)
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_wanted_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder. Results lie in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
