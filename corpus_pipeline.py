"""Prepare a training corpus from raw documents, stage by stage.

Toxic documents go, of equal texts and of near copies one document stays, the
rest is mixed to the source weights, and the mix is encoded with the byte-pair
tokenizer. Every stage takes (spark, docs, tables_dir) and returns a DataFrame;
``run`` stores the result of each stage and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatrank.llm import bpe, exact_copies, mixing, simhash, toxicity
from chatrank.llm.queries import moderation_labels, tokenizer_file
from chatrank.llm.rows import read_documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, moderation_labels(spark, tables_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.apply_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return bpe.token_ids(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder and return the token numbers of the mixed corpus."""
    docs = read_documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-pipeline")
    return docs
