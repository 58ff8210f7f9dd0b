"""The stages in a row over a small corpus with odd rows."""

from __future__ import annotations

import corpus_pipeline
from corpora import babble, frame


def test_stages_run_one_after_another(spark, scratch_dir):
    frame(spark, babble(7)).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(n, n % 2) for n in range(40)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == columns
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert packed.count() > 0 and "sequence_id" in packed.columns
