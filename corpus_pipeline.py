"""Clean, deduplicate, mix and pack the documents of a corpus for training.

``STAGES`` lists the steps in order. Each takes what the one before kept, written as
Parquet and read again, so a lost executor never costs more than one step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jigger.llm import line_duplicates, mixing, near_duplicates, packing, queries, toxicity
from jigger.session import save_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5, by a model trained on the labels of the corpus."""
    return toxicity.score_toxicity(docs, queries.toxicity_model(spark, sf_dir)).where("score < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; those with nothing left are dropped."""
    cleaned = line_duplicates.remove_duplicate_lines(docs)
    return (cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
                        .otherwise(F.col("n_chars"))).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    groups = near_duplicates.group_near_duplicates(docs).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_text")).distinct()
    keyed = docs.withColumn("_key", near_duplicates.text_key()).dropDuplicates(["doc_id", "_key"])
    return keyed.join(groups, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("_key").eqNullSafe(F.col("_text")),
                      "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    mixed = mixing.mix(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens, as pieces of documents with their token ids."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), "corpus")
    return docs
