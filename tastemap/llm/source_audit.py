"""How far the sources of a corpus differ in the words they use, language by language.

Every task lays pointers on the starts of words in the Arrow buffer of its
texts and sorts them slice by slice, eight bytes of a word at a time (multikey
quicksort with long digits).  Runs of equal words give their uses in each
source and the number of documents they are in; Spark adds these up.

A word is a run of letters, of which all characters beyond ASCII count as one;
only A to Z are lowered.  Null texts have no words.  A null language or source
is the empty string.  Repeated rows are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.storage import materialize

#: Bytes of text whose words are sorted together.
SLICE_BYTES = 8 << 20
#: Words compared in one task, as far as a language has that many.
BLOCK_WORDS = 4096
#: Every word is taken to occur this many times more than it does.
MORE = 5

#: What becomes of each byte: letters in lower case, other ASCII characters 0, which is in no word.
_FOLDED = np.array([ord(chr(b).lower()) if chr(b).isalpha() and b < 128 else b * (b > 127) for b in range(256)], np.uint8)
#: Keeps the first bytes of eight, by how many they are.
_KEPT = np.array([(1 << 64) - (1 << 8 * (8 - size)) for size in range(9)], np.uint64)


def sort_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal words are neighbours, and where in it each run of equal words begins.

    ``data`` ends with eight bytes that are in no word.  A run that agrees in all
    bytes so far is sorted by the next eight, as long as its words go on.  Equal
    words keep their order.
    """
    eight = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    order, new = np.arange(len(starts)), np.zeros(len(starts), bool)
    new[:1] = True
    at, depth = order.copy(), 0
    while len(at):
        words, run = order[at], np.cumsum(new[at])
        key = eight[starts[words] + depth].astype(np.uint64) & _KEPT[np.minimum(sizes[words] - depth, 8)]
        by = np.lexsort((key, run)) if depth else np.argsort(key, kind="stable")
        words, key = words[by], key[by]
        order[at] = words
        new[at[1:]] |= key[1:] != key[:-1]
        depth += 8
        single = new[at] & np.append(new[at[1:]] | (np.diff(at) > 1), True)
        at = at[(sizes[words] >= depth) & ~single]
    return order, new


def count_words(texts: pa.Array, groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Each word of each group of texts: the word, its group, its uses and the texts that hold it."""
    by_group = np.argsort(groups, kind="stable")
    texts, groups = texts.take(pa.array(by_group)), groups[by_group]
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.zeros(bounds[-1] + 8, np.uint8)
    data[:-8] = _FOLDED[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: bounds[-1]]]
    inside, edge = data != 0, np.zeros(len(data), bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (edge | ~np.append(False, inside[:-1])))
    sizes = np.flatnonzero(inside & np.append(edge[1:] | ~inside[1:], True)) + 1 - starts
    order, new = sort_words(data, starts, sizes)
    text = np.searchsorted(bounds, starts[order], "right") - 1
    first = new | (np.diff(groups[text], prepend=-1) != 0)
    holds = first | (np.diff(text, prepend=-1) != 0)
    at = np.flatnonzero(first)
    starts, sizes = starts[order[at]], sizes[order[at]]
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    letters = data[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
    words = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return words, groups[text[at]], np.diff(at, append=len(new)), np.diff(np.append(0, np.cumsum(holds))[np.append(at, len(new))])


def _slices(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in parts of about ``SLICE_BYTES`` of text."""
    read = np.cumsum(pc.binary_length(rows.column("text")).to_numpy().astype(np.int64))
    cuts = np.flatnonzero(np.diff(read // SLICE_BYTES)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
        yield rows.slice(start, end - start)


def _counted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in rows if len(batch) for part in _slices(batch)):
        groups = part.select(["lang", "source"]).to_pandas().groupby(["lang", "source"], sort=False).ngroup()
        words, group, uses, docs = count_words(part.column("text"), groups.to_numpy())
        example = pa.array(groups.drop_duplicates().index.to_numpy()[group])
        columns = [part.column("lang").take(example), part.column("source").take(example), words, pa.array(uses), pa.array(docs)]
        yield pa.record_batch(columns, ["lang", "source", "word", "uses", "docs"])


def _named(docs: DataFrame) -> DataFrame:
    names = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]
    return docs.select(*names, F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))


def word_counts(docs: DataFrame, least_docs: int = 30) -> DataFrame:
    """(lang, word, source, uses) of the words that at least ``least_docs`` documents of a language use."""
    counted = _named(docs).mapInArrow(_counted, "lang string, source string, word string, uses long, docs long")
    each = counted.groupBy("lang", "word", "source").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    sources = F.collect_list(F.struct("source", "uses")).alias("sources")
    words = each.groupBy("lang", "word").agg(F.sum("docs").alias("docs"), sources)
    return words.where(F.col("docs") >= least_docs).select("lang", "word", F.inline("sources"))


def _share(uses: Column, total: Column, words: Column) -> Column:
    """Billionths of a group's uses that fall on a word, counting ``MORE`` of every word; whole and at least 1."""
    exact = "decimal(38,0)"
    part = (uses + MORE).cast("decimal(28,0)") * F.lit(10**9).cast("decimal(10,0)")
    return 1 + F.call_function("div", part.cast(exact), (total + MORE * words).cast(exact))


def _apart(key: tuple, words: pa.Table, sources: pa.Table) -> pa.Table:
    """What each pair of sources differs by over one block of words."""
    names = sources.column("source").to_pandas()
    row = pd.Series(range(len(names)), names)[words.column("source").to_pandas()].to_numpy()
    column, found = pd.factorize(words.column("word").to_pandas())
    shares = np.repeat(sources.column("unused").to_numpy()[:, None], max(len(found), 1), axis=1)
    shares[row, column] = words.column("share").to_numpy()
    parts = []
    for one in range(len(names)):
        value = np.abs(shares - shares[one]).sum(axis=1) if len(found) else np.zeros(len(names), np.int64)
        other = np.flatnonzero(np.arange(len(names)) != one)
        parts.append(pd.DataFrame({"lang": key[0].as_py(), "source": names[one], "item": names[other], "value": value[other]}))
    return pa.Table.from_pandas(pd.concat(parts), pa.schema([*[(c, pa.string()) for c in ("lang", "source", "item")], ("value", pa.int64())]), preserve_index=False)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def divergence(docs: DataFrame, least_docs: int = 30, top_words: int = 50) -> DataFrame:
    """How far each source of a language is from the others, and the words that set it apart.

    Returns lang, source, part, item, value and rank.  Part ``pair`` has every other source
    of the language with the summed differences of all words' shares; part
    ``term`` has up to ``top_words`` words whose share in the source is above that in
    the language.  Shares are in billionths.  Words in fewer than ``least_docs``
    documents of a language don't count.  A source without any words has
    its pairs; an empty table gives no rows.

    A language's words are compared in blocks, each with all its sources, so no
    task holds a whole language and no row is made for a pair and a word.
    """
    counts = materialize(word_counts(docs, least_docs), "word-counts")
    groups = _named(docs).select("lang", "source").distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    langs = counts.groupBy("lang").agg(F.count_distinct("word").alias("words"), F.sum("uses").alias("lang_total"))
    sized = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    used = counts.join(sized, ["lang", "source"]).withColumn("share", _share(F.col("uses"), F.col("total"), F.col("words")))

    blocks = F.greatest(F.ceil(F.col("words") / BLOCK_WORDS), F.lit(1)).cast("int")
    in_blocks = used.select("lang", F.pmod(F.xxhash64("word"), blocks).cast("int").alias("block"), "source", "word", "share")
    # A language without words has no uses to divide by.
    unused = F.when(F.col("words") > 0, _share(F.lit(0), F.col("total"), F.col("words"))).otherwise(0)
    sources = sized.select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "source", unused.alias("unused"))
    pairs = (
        in_blocks.groupBy("lang", "block")
        .cogroup(sources.groupBy("lang", "block"))
        .applyInArrow(_apart, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )

    overall = counts.groupBy("lang", F.col("word").alias("item")).agg(F.sum("uses").alias("lang_uses"))
    above = F.col("share") - _share(F.col("lang_uses"), F.col("lang_total"), F.col("words"))
    words = used.withColumnRenamed("word", "item").join(overall, ["lang", "item"]).withColumn("value", above)
    top = _ranked(words.where(F.col("value") > 0), "term").where(F.col("rank") <= top_words)
    return _ranked(pairs, "pair").unionByName(top)
