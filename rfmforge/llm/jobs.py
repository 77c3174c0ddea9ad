"""Corpus jobs over a folder of Parquet tables: documents, labels and embeddings.

Each job takes (spark, folder) and reads whole tables. Tokenizer files come from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.llm import quality_rules
from rfmforge.llm.language_model import score_documents
from rfmforge.llm.line_dedup import drop_repeated_lines
from rfmforge.llm.mixing import mix_sources
from rfmforge.llm.near_duplicates import near_duplicate_groups
from rfmforge.llm.packing import pack_documents
from rfmforge.llm.piece_codec import encode_documents
from rfmforge.llm.source_divergence import source_divergence
from rfmforge.llm.token_store import read_token_store, write_token_store
from rfmforge.llm.tokens import count_tokens
from rfmforge.llm.toxicity import score_toxicity, train_toxicity
from rfmforge.llm.vector_codes import compress_vectors, with_label_errors
from rfmforge.llm.vector_search import top_k
from rfmforge.session import ensure_checkpoint_dir

CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 2048
END_ID = 1
PIECE_END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """Fold of a document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best inner-product matches for every hundredth vector, against all vectors."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed the context length."""
    return count_tokens(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"),
                        CONTEXT_TOKENS)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that small sources weigh more, in a global random order."""
    return mix_sources(table(spark, folder, "documents"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token store of all documents and report each document as read back from it."""
    path = os.path.join(ensure_checkpoint_dir(spark), f"token-store-{uuid.uuid4().hex}")
    write_token_store(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), path,
                      END_ID)
    return read_token_store(spark, path)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, similarity 0.85 or more."""
    return near_duplicate_groups(table(spark, folder, "documents"), words=3, percent=85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"),
                            SEQUENCE_TOKENS, END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out of training."""
    docs = table(spark, folder, "documents")
    model = train_toxicity(docs, table(spark, folder, "labels"), fold(5) != 0)
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document, and the checksum of what stays."""
    return drop_repeated_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out of training."""
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", (fold(7) == 2).alias("held_out"))
    return score_documents(docs, ~fold(7).eqNullSafe(2)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and failed rules of every document, and the current policy's verdict."""
    return (quality_rules.quality_ledger(table(spark, folder, "documents"))
            .withColumn("base_failed", ~quality_rules.passes("base"))
            .withColumn("kept", quality_rules.passes("v1")))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part code of every vector, its error, and the checksum of the codebooks."""
    codes, books = compress_vectors(table(spark, folder, "embeddings"))
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_label_errors(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(checksum).alias("codebooks_sha256"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's piece ids, and the checksum of the decoded text."""
    coded = encode_documents(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"),
                             PIECE_END_ID)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Distance between all sources of each language, and the terms typical of each source."""
    return source_divergence(table(spark, folder, "documents"))
