"""Named jobs over an input folder: each reads whole tables and returns one result table."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm import copy_groups, exact_copies, hilbert_search, language_model, packing, piece_count, secret_scan, simhash, surrogates, toxicity, voronoi_search, word_encoding
from studyflow.llm.vocabulary import tokenizer_file
from studyflow.llm.workers import ship_library

#: Rank file that tokenizes many languages, and the sentence-piece model, both in ``TOKENIZER_DIR``.
RANKS = "byte_bpe_multi_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
#: Longest sequence, in tokens, that a document may fill without being reported.
TOKEN_LIMIT = 4096
#: Length of a packed sequence.
SEQUENCE_BYTES = 8192


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return ship_library(spark).read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the group of near copies it belongs to."""
    groups = simhash.near_duplicates(_table(spark, sf_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the equal one that stays, taken in by a stream over the documents' files."""
    copies = exact_copies.exact_copies(ship_library(spark), f"{sf_dir}/documents.parquet")
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def secrets_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their places, and all spans."""
    found = secret_scan.secret_spans(_table(spark, sf_dir, "documents"), tokenizer_file(RANKS))
    spans = F.col("secret_spans")
    counts = [
        (F.size(spans) - F.size(F.array_remove(spans["kind"], kind))).cast("long").alias(f"n_{kind}")
        for kind in secret_scan.BASE_KINDS
    ]
    base = secret_scan.span_text(F.filter(spans, lambda s: s["kind"].isin(*secret_scan.BASE_KINDS)))
    return found.select(
        "doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), secret_scan.span_text(spans).alias("spans")
    )


def token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than one sequence."""
    counts = piece_count.token_counts(_table(spark, sf_dir, "documents"), tokenizer_file(PIECES))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encoding_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    both = word_encoding.encode(_table(spark, sf_dir, "documents"), tokenizer_file(RANKS), decoded=True)
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return hilbert_search.nearest(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def largest_vector_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector, after rounding down to 1/256."""
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    finite = F.when(F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))), whole)
    return voronoi_search.largest_products(_table(spark, sf_dir, "embeddings"), finite, F.col("vec_id") % 50 == 0, 5)


def _size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences for byte-level training; near copies never share one."""
    docs = _table(spark, sf_dir, "documents").withColumn("size", _size())
    return packing.packed(copy_groups.with_copy_group(docs, ["doc_id", "size", "source"]), SEQUENCE_BYTES)


def packed_corpus(docs: DataFrame) -> DataFrame:
    """Training sequences of documents without near copies, in parts with their bytes.

    Only texts that differ in case alone count as copies.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    items = docs.select(
        "doc_id", _size().alias("size"), "source", F.xxhash64(F.lower(text)).alias("cluster"), text.cast("binary").alias("content")
    )
    return packing.packed(items, SEQUENCE_BYTES)


def _remainder(parts: int) -> Column:
    """Fixed split of the documents by id, for holding some out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(-1))


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out of training."""
    held_out = _remainder(7) == 2
    scores = language_model.scored(_table(spark, sf_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def toxicity_classifier(spark: SparkSession, sf_dir: str) -> toxicity.Classifier:
    """Classifier fitted to the labelled documents, a fifth of which is held out."""
    labels = _table(spark, sf_dir, "labels").where(_remainder(5) != 0)
    return toxicity.fitted(_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, and whether that is more likely than not."""
    scored = toxicity.with_toxicity(_table(spark, sf_dir, "documents"), toxicity_classifier(spark, sf_dir))
    score = F.col("toxicity")
    return scored.select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def private_data_replaced(spark: SparkSession, sf_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced by surrogates.

    Keep the ``key`` secret, and pass the same one to get the same surrogates again; without one a new key is
    drawn and forgotten.
    """
    return surrogates.pseudonymized(_table(spark, sf_dir, "documents"), key or secrets.token_hex(32))
