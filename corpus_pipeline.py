"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, folder) and returns the documents that the next
one reads; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.llm import stages
from tastemap.sources.tables import read_table
from tastemap.storage import materialize

STAGES = [
    ("quality", stages.of_good_quality),
    ("near-duplicates", stages.without_near_duplicates),
    ("repeated passages", stages.without_repeated_passages),
    ("mixing", stages.mixed),
    ("packing", stages.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of the folder, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
