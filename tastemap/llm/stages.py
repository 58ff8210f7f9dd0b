"""Pipeline stages: documents in, documents out, and packed sequences at the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm import mixing, packing, phrase_dedup, quality, simhash
from tastemap.llm.queries import BYTE_TOKENIZER, END_ID, tokenizer_path
from tastemap.sources.tables import read_table

#: Rows that Python workers get at a time.  Spark's default of 10,000 long texts fills much of a small executor.
ROWS_AT_ONCE = 1000


def _in_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))


def of_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels in the folder, accepts."""
    _in_small_batches(spark)
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    scored = quality.score_quality(docs, labels, metadata=["n_chars"])
    return scored.where(F.col("quality.predicted") == 1).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    _in_small_batches(spark)
    return simhash.first_of_each_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of 20 words or more that occur earlier; documents left without a word go."""
    _in_small_batches(spark)
    return phrase_dedup.cut_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it."""
    _in_small_batches(spark)
    taken = mixing.mix_sources(docs).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies"))))
    return taken.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as training sequences of 1024 tokens."""
    _in_small_batches(spark)
    return packing.pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), END_ID, forget=True)
