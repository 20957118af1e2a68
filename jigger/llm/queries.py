"""Jobs over the standard tables: each applies one operator to its whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jigger.llm import (line_duplicates, mixing, near_duplicates, packing, repeated_passages, source_divergence,
                        token_fertility, toxicity, vector_codes, vector_duplicates, vector_search)
from jigger.llm.texts import text_key
from jigger.session import save_table


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on runs of three words, linked from a similarity of 0.85."""
    return near_duplicates.group_near_duplicates(read(spark, tables_dir, "documents"), words=3, percent=85).select(
        "doc_id", "n_shingles", "component_id", "kept")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the 200-byte strings that occur more than once, as sizes and a digest."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    cut = repeated_passages.remove_repeated_passages(documents)
    digests = save_table(cut.select(
        "text_key", "n_bytes", F.octet_length("kept").alias("n_kept"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256")), "passages")
    n_bytes = F.coalesce("n_bytes", F.lit(0)).cast("long")
    return documents.select("doc_id", text_key().alias("text_key")).join(digests, "text_key", "left").select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.coalesce("n_kept", F.lit(0))).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", F.sha2(F.lit(b""), 256)).alias("kept_sha256"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mixture with source weights 5, 2, 1, repeating, takes of every document."""
    return mixing.copy_counts(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies", "excerpt")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` as pieces of training sequences of 2,048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def duplicate_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus up to one word."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return line_duplicates.remove_duplicate_lines(documents)


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """A model trained on the labelled documents outside the held-out fifth."""
    labels = read(spark, tables_dir, "labels").where(~held_out())
    return toxicity.fit_toxicity(read(spark, tables_dir, "documents"), labels)


def held_out() -> Column:
    """Documents whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model trained on four fifths of the labels."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, toxicity_model(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``embeddings`` linked by a cosine of at least 0.95."""
    return vector_duplicates.group_near_vectors(read(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all ``embeddings``, by integer inner product."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", vector_search.integer_vector().alias("vector"))
    return vector_search.top_matches(vectors, F.col("vec_id") % 100 == 0)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, line and symbol counts of every document, and whether tokenizers find it ordinary for its language."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return token_fertility.judge_documents(documents, os.environ["TOKENIZER_DIR"])


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector of ``embeddings`` as 16 code bytes, with its error, that of its label and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress(read(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = save_table(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "codes").withColumnRenamed(
        "label", "same")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def source_vocabulary_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the vocabulary of each source of ``documents`` lies from the other sources of its language, and why."""
    return source_divergence.audit(read(spark, tables_dir, "documents"))
