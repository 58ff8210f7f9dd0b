"""The operators applied to the tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm import (
    byte_bpe,
    language_model,
    mixing,
    packing,
    phrase_dedup,
    pivot_index,
    projection_forest,
    quality,
    simhash,
    source_audit,
    suffix_dedup,
    token_files,
)
from tastemap.sources.tables import read_table
from tastemap.storage import run_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
#: Follows every document in a packed sequence.
END_ID = 2


def repeated_word_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words or more that occur earlier."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = phrase_dedup.remove_repeated_passages(docs)
    return cut.select("doc_id", "passages.n_words", "passages.n_removed", "passages.kept_sha256")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes or more that occur earlier."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = suffix_dedup.remove_repeated_strings(docs)
    return cut.select("doc_id", *[f"strings.{c}" for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")])


def tokenizer_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus written to token files, and where and what each document is when they are read back."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    files = run_folder(spark, "tokens")
    token_files.write_token_files(docs, files, tokenizer_path("word_bpe_49k.json"), end_id=1)
    read = token_files.read_token_files(spark, files)
    n_tokens = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return read.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), END_ID)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the smallest id among its near-duplicates."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs).select("doc_id", "fingerprint", "component_id")


def _remainder(modulus: int) -> Column:
    """A fixed split of documents: the CRC-32 of the id, written in digits, modulo a number."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log-probability under an n-gram model of six sevenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scores = language_model.score_texts(docs, held_out=_remainder(7) == 2)
    return scores.drop("_row")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", *[f"mix.{c}" for c in ("size", "source_size", "target", "taken", "copies")], "source")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    scored = quality.score_quality(docs, labels, held_out=_remainder(5) == 0, metadata=["n_chars"])
    return scored.select("doc_id", "quality.held_out", "quality.score", "quality.predicted")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the five most similar vectors, by cosine, of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return projection_forest.nearest_neighbours(vectors, F.col("id") % 50 == 0)


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector, in whole numbers."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return pivot_index.largest_products(vectors, F.col("id") % 50 == 0)


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens by a table of ranks, and the text that they decode to, both as hashes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    bpe = byte_bpe.ByteTokenizer(tokenizer_path(BYTE_RANKS))
    decimal = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return bpe.encode(docs).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(decimal, 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return source_audit.divergence(read_table(spark, folder, "documents").select("lang", "source", "text"))
