"""Remove passages that occur earlier in the corpus, by relative Lempel-Ziv factoring.

The corpus is its own reference.  A shuffle deals its phrases into reference
blocks by content, and each block indexes them by their first occurrence.
Every document is factored against all blocks: a phrase found earlier starts a
factor, and the factor grows for as long as the next phrases continue in the
same place of the reference.  Around the ends of factors, where a greedy parse
would miss passages that straddle two of them, each window of words is looked
up by itself.  Factors of ``min_words`` words or more are duplicate spans.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.rows import KEY, RECORD, columns_of, give_back, keyed
from tastemap.llm.windows import combine, compared, covered, grouped, open_pieces, repeated_runs, whole, window_hashes
from tastemap.storage import materialize

MIN_WORDS = 20


def anchor_words(min_words: int) -> int:
    """Words of a phrase's anchor: about two fifths of the shortest span."""
    return max(1, min_words * 2 // 5)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word; words are split at ASCII white space and nothing else."""
    return pd.util.hash_array(np.array(text.split(), dtype=object), categorize=False)


def _window_classes(min_words: int):
    anchor = anchor_words(min_words)

    def classes(texts: list[bytes]):
        sizes, ones, twos = [], [], []
        for text in texts:
            phrases, windows = window_hashes(word_hashes(text), 1, anchor, min_words)
            sizes.append(len(windows))
            ones.append(windows)
            twos.append(combine(phrases[min_words - anchor :], phrases[: len(windows)]))
        one, two = np.concatenate(ones), np.concatenate(twos)
        return np.array(sizes), combine(one, two), one, two

    return classes


def _repeats(texts: DataFrame, min_words: int) -> DataFrame:
    runs = materialize(
        repeated_runs(whole(texts), word_hashes, 1, anchor_words(min_words), min_words), "word-runs"
    )
    ends = open_pieces(whole(texts), runs, min_words, bytes.split, b" ")
    return runs.where(F.col("ref_doc").isNotNull()).unionByName(compared(ends, _window_classes(min_words)))


def factors(docs: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The factors that copy earlier text: (doc, start, words, ref_doc, ref_start), all counted from 0.

    ``doc`` and ``ref_doc`` are ids where ids are unique integers, else row
    numbers in (id, text) order.  Factors may overlap.  Each phrase refers to
    its first occurrence, so a copy whose parts first occur in different places
    is a factor for each of them.
    """
    runs = _repeats(keyed(docs, id_column, text_column), min_words)
    end, shift = F.col("start") + F.col("windows") + min_words - 1, F.col("start") - F.col("ref_start")
    found = runs.select("doc", "start", end.alias("end"), "ref_doc", shift.alias("shift"))
    # Copies from the same place of the reference that touch are one factor.
    along = Window.partitionBy("doc", "ref_doc", "shift").orderBy("start", "end")
    reach = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    begun = found.withColumn("begins", F.coalesce(F.col("start") > reach, F.lit(True)).cast("long"))
    grown = begun.withColumn("factor", F.sum("begins").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    joined = grown.groupBy("doc", "ref_doc", "shift", "factor").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return joined.select(
        *["doc", "start", (F.col("end") - F.col("start")).alias("words"), "ref_doc"],
        (F.col("start") - F.col("shift")).alias("ref_start"),
    )


def _cut(min_words: int):
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts, runs):
            words = text.as_py().split()
            total = len(words)
            if spans.is_valid:
                gone = covered(spans.as_py(), total, min_words)
                words = [word for word, drop in zip(words, gone.tolist()) if not drop]
            kept = b" ".join(words)
            out.append((total, total - len(words), kept.decode(), hashlib.sha256(kept).hexdigest()))
        give_back()
        counts, removed, kept, digests = zip(*out) if out else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), pa.array(digests, pa.string())],
            names=["n_words", "n_removed", "kept", "kept_sha256"],
        )

    return F.arrow_udf(cut, "n_words long, n_removed long, kept string, kept_sha256 string")


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each input row with what is left of its text: the input columns and a struct ``passages``.

    A word goes if a window of ``min_words`` consecutive words that covers it
    also starts earlier, in a row with a smaller id or before it in the same
    row; windows are judged on the input.  ``passages`` has n_words, n_removed,
    kept (the words left, joined by one space) and kept_sha256.

    Null and empty texts have no words and stay as rows.  Rows with null or
    repeated ids count as documents of their own, in (id, text) order with null
    ids last.  Of equal texts the first keeps its words.  An input column named
    ``passages`` is replaced.
    """
    texts = keyed(docs, id_column, text_column)
    runs = grouped(_repeats(texts, min_words))
    rest = [c for c in columns_of(docs, without="passages")]
    return texts.join(runs, KEY, "left").select(*rest, _cut(min_words)("text", "runs").alias("passages"))


def cut_documents(docs: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text, in the same columns.

    A text without repeats is returned as it was.  A document that loses all
    its words goes; one that had none stays.
    """
    texts = keyed(docs, id_column, text_column)
    runs = grouped(_repeats(texts, min_words))
    cut = texts.join(runs, KEY, "left").withColumn("_cut", _cut(min_words)("text", "runs"))
    left = F.when(F.col("_cut.n_removed") == 0, F.col(RECORD).getField(text_column)).otherwise(F.col("_cut.kept"))
    kept = cut.where((F.col("_cut.n_removed") == 0) | (F.col("_cut.n_removed") < F.col("_cut.n_words")))
    return kept.select(*[left.alias(c) if c == text_column else F.col(RECORD).getField(c).alias(c) for c in docs.columns])
