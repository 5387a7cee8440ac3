"""The text jobs: each reads its tables from a folder and runs one operator over all their rows."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatrank.llm import (
    alignment, bpe, exact_copies, licences, manifest, mixing, passages, quality, simhash, token_counts, top_k, toxicity,
)
from chatrank.llm.rows import read_documents


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def moderation_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled documents with the categories in the order of the chain: junk, then toxic."""
    labels = read_documents(spark, tables_dir, "labels")
    return labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def word_token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """What are the token numbers of every document, and the text they decode to, as digests?"""
    return bpe.encoded_documents(read_documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents does a chain fitted on the labelled ones call toxic?"""
    return toxicity.toxic_documents(read_documents(spark, tables_dir), moderation_labels(spark, tables_dir))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts?"""
    return exact_copies.exact_copies(read_documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words does a mix by source weights take from every document?"""
    return mixing.mixed_documents(read_documents(spark, tables_dir))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies, by fingerprints of four-word shingles and four differing bits?"""
    return simhash.near_duplicates(read_documents(spark, tables_dir), shingle=4, radius=4)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ten vectors are nearest to every hundredth one, by inner product?"""
    return top_k.nearest_vectors(read_documents(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and what stays?"""
    return passages.without_repeats(read_documents(spark, tables_dir)).drop("kept")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which known licences does every document carry?"""
    return licences.licensed_documents(read_documents(spark, tables_dir))


def byte_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens does every document have, and which exceed 512?"""
    return token_counts.token_counts(read_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), 512)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is every document a good one? A fifth of them, by identifier, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_documents(spark, tables_dir, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality.quality_scores(read_documents(spark, tables_dir), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How do the tokens of two tokenizers fit together in every document?"""
    pieces = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return alignment.aligned_tokens(read_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), pieces)


def manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does a manifest of all documents tell which ones were changed? A third of them, by identifier, is."""
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    return manifest.tampering_report(read_documents(spark, tables_dir), tampered)
