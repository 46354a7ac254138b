"""From raw documents to packed training sequences, in four stages.

Each stage takes the documents that the one before it kept and returns those that it keeps; the last returns
the training sequences.  All stages but the last keep every column, whatever its name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm import jobs
from studyflow.llm.secret_scan import redacted
from studyflow.llm.simhash import without_near_duplicates
from studyflow.llm.toxicity import with_toxicity
from studyflow.llm.vocabulary import tokenizer_file
from studyflow.llm.workers import ship_library
from studyflow.workspace import shared_root

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.

    Null and empty texts stay, and repeated rows are judged alike.
    """
    scored = with_toxicity(docs.select(F.struct("*").alias("document"), "text"), jobs.toxicity_classifier(spark, sf_dir))
    return scored.where(F.col("toxicity") < TOXIC).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest ``doc_id``.

    Repeated rows are copies of each other, and so are all texts without words, null included; a row without an
    id stays only if no other of its group has one.
    """
    return without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with its secrets blotted out; null texts stay null."""
    return redacted(docs, tokenizer_file(jobs.RANKS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a training sequence.

    Each row is one part of a sequence with its bytes in ``content``; joined by ``position``, the parts of a
    ``bin_id`` are the sequence.  A null or empty text takes a place without bytes.
    """
    return jobs.packed_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = ship_library(spark).read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
