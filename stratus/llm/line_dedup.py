"""Drop lines that many documents repeat, with built-in functions only.

Every line is normalised and hashed, distinct documents are counted per hash,
and a repeated line stays only in the first document that holds it. What is
left of each document is put together again by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.words import ASCII_SPACE, lower_ascii


def line_key(line: Column) -> Column:
    """What must agree for two lines to be equal: outer ASCII white space and the case of A-Z don't count."""
    return lower_ascii(F.btrim(line, F.lit(ASCII_SPACE)))


def dedup_lines(docs: DataFrame, min_length: int = 10, max_documents: int = 1) -> DataFrame:
    """``doc_id``, ``text`` without repeated lines, ``n_lines`` before, ``n_dropped`` and ``row``, one per row of ``docs``.

    ``row`` is a struct of the columns as they came, so no name can clash.

    A line whose key has at least ``min_length`` characters and occurs in
    more than ``max_documents`` distinct documents is dropped everywhere but
    in the smallest ``doc_id`` that holds it, where all its copies stay. Null
    text is one empty line. Rows that repeat a ``doc_id`` belong to one
    document; a row without ``doc_id`` is left as it is.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"))
    rows = rows.withColumn("version", F.xxhash64("text"))  # tells apart rows that share a doc_id
    keyed = (
        rows.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .select("doc_id", "version", "position", line_key(F.col("line")).alias("key"))
        .where((F.char_length("key") >= min_length) & F.col("doc_id").isNotNull())
        .select("doc_id", "version", "position", F.xxhash64("key").alias("h"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    # Two 64-bit hashes with different seeds stand for the line. A line in a third of all
    # documents is counted within each task first; only the sums meet.
    per_line = keyed.groupBy("h", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    if max_documents > 1:
        per_line = (
            keyed.groupBy("h", "h2", "doc_id").agg(F.lit(1).alias("one"))
            .groupBy("h", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("one").alias("n"))
            .where(F.col("n") > max_documents)
        )
    repeated = per_line.where("first < last").select(F.struct("h", "h2").alias("line"), "first")
    dropped = (
        keyed.select("doc_id", "version", "position", F.struct("h", "h2").alias("line"))
        .join(repeated, "line")
        .where(F.col("doc_id") > F.col("first"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("position").alias("dropped"))
    )
    parts = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("dropped"))
    return rows.join(dropped, ["doc_id", "version"], "left").select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n"))
        .alias("text"),
        F.size(parts).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        "row",
    )
