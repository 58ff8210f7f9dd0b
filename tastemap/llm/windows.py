"""Find windows of text that occur earlier in the corpus, without shuffling every window.

Each document is a sequence of symbols (words or bytes) and a *window* is a
fixed number of consecutive ones.  Every window is assigned to its *anchor*,
the short run of symbols inside it whose hash is smallest.  Equal windows have
equal anchors at equal places, so windows can only repeat where anchors do.
Neighbouring windows with the same anchor form a *stretch*; one row for each
stretch, about a seventh of the words, is all that the first shuffle carries.

* A stretch that occurs whole earlier in the corpus repeats in all its windows.
* A stretch whose anchor occurs nowhere else has no repeated window.
* The others are *open*: they lie at the edges of repeated passages.  Their text
  is cut out, and either goes through the same step again with longer anchors
  or has its windows compared one by one.

A task reports each stretch once, by its first occurrence, and at most two
stretches for an anchor, so no anchor sends more than two rows a task however
common its text is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.rows import KEY, give_back

#: Symbols that one round of array work covers, and stretches that a task compares at a time.
SYMBOLS_AT_ONCE = 1 << 16
STRETCHES_AT_ONCE = 1 << 19
#: Bytes of open text whose windows a task compares at a time.
OPEN_AT_ONCE = 1 << 20
_PLACE_BITS = 23

RUN_SCHEMA = "anchor long, phrase long, doc long, start long, windows long, ref_doc long, ref_start long"
PIECE_SCHEMA = "doc long, start long, text binary"
_FIELDS = [part.split()[0] for part in RUN_SCHEMA.split(", ")]

Symbols = Callable[[bytes], np.ndarray]
Classes = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of hashes, in order."""
    out = a * np.uint64(0x9E3779B97F4A7C15)
    out += b
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out


def fold(values: np.ndarray, width: int, length: int, join) -> np.ndarray:
    """Join the values over every run of ``length`` symbols; each given one covers ``width``.

    Runs are doubled until one more, overlapping, join reaches the length.
    """
    while width < length:
        step = min(width, length - width)
        values = join(values[: max(0, len(values) - step)], values[step:])
        width += step
    return values


def window_hashes(symbols: np.ndarray, covers: int, anchor: int, window: int):
    """Hashes of all anchors and of all windows that start at each place."""
    anchors = fold(symbols, covers, anchor, combine)
    return anchors, fold(anchors, anchor, window, combine)


def stretches(symbols: np.ndarray, sizes: np.ndarray, covers: int, anchor: int, window: int):
    """Stretches of documents laid end to end: (first window, windows, anchor hash, content hash).

    ``symbols`` has a value for each place (covering ``covers`` symbols from
    there), ``sizes`` the number of places of each document.
    """
    places = np.arange(len(symbols), dtype=np.int64)
    starts = np.flatnonzero(np.repeat(np.cumsum(sizes), sizes) - places >= window)
    if not len(starts):
        return starts, starts, np.empty(0, np.uint64), np.empty(0, np.uint64)
    anchors, windows = window_hashes(symbols, covers, anchor, window)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    ranked = (anchors & ~low) | places[: len(anchors)].astype(np.uint64)
    at = (fold(ranked, 1, window - anchor + 1, np.minimum)[starts] & low).astype(np.int64)
    edges = np.flatnonzero(at[1:] != at[:-1]) + 1
    first = starts[np.concatenate(([0], edges))]
    last = starts[np.concatenate((edges - 1, [len(starts) - 1]))]
    at = at[np.concatenate(([0], edges))]
    shape = ((at - first) << 32 | (last - first)).astype(np.uint64)
    return first, last - first + 1, anchors[at], combine(combine(windows[first], windows[last]), shape)


def _laid_out(batches: Iterator[pa.RecordBatch], symbols: Symbols, window: int):
    """The pieces (doc, start, text) of the batches as lists of (doc, start, symbols).

    A list has SYMBOLS_AT_ONCE or fewer.  Longer texts are cut into parts that
    overlap by one symbol less than a window.
    """
    held, total, most = [], 0, SYMBOLS_AT_ONCE
    for batch in batches:
        for doc, start, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            values = symbols(text.as_py())
            for at in range(0, max(1, len(values) - window + 1), most - window + 1):
                part = values[at : at + most]
                if len(part) < window:
                    continue
                if held and total + len(part) > most:
                    yield held
                    held, total = [], 0
                held.append((doc, start + at, part))
                total += len(part)
    if held:
        yield held


def merged(doc, start, windows, ref_doc=None, ref_start=None):
    """Join runs of windows that continue one another, in their reference too if it is given.

    The rows must be in (doc, start) order.
    """
    if not len(doc):
        return (doc, start, windows) + ((ref_doc, ref_start) if ref_doc is not None else ())
    more = (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + windows[:-1])
    if ref_doc is not None:
        more &= (ref_doc[1:] == ref_doc[:-1]) & (ref_start[1:] - ref_start[:-1] == windows[:-1])
    head = np.concatenate(([0], np.flatnonzero(~more) + 1))
    out = (doc[head], start[head], np.add.reduceat(windows, head))
    return out + ((ref_doc[head], ref_start[head]) if ref_doc is not None else ())


def batch_of(**columns) -> pa.RecordBatch:
    """A record batch of RUN_SCHEMA; columns that aren't given are null."""
    rows = len(columns["doc"])
    arrays = [
        pa.array(np.asarray(columns[f]).view(np.int64)) if f in columns else pa.nulls(rows, pa.int64())
        for f in _FIELDS
    ]
    return pa.record_batch(arrays, names=_FIELDS)


def _reported(doc, start, windows, anchor, phrase) -> Iterator[pa.RecordBatch]:
    """What a task reports of its stretches: first occurrences, repeats and open stretches."""
    order = np.lexsort((start, doc))
    doc, start, windows, anchor, phrase = (x[order] for x in (doc, start, windows, anchor, phrase))
    _, first, which = np.unique(combine(anchor, phrase), return_index=True, return_inverse=True)
    source = first[which]
    again = np.flatnonzero(source != np.arange(len(doc)))
    run = merged(doc[again], start[again], windows[again], doc[source[again]], start[source[again]])
    yield batch_of(anchor=run[0], doc=run[0], start=run[1], windows=run[2], ref_doc=run[3], ref_start=run[4])

    first.sort()
    by_anchor = first[np.argsort(anchor[first], kind="stable")]
    heads = np.flatnonzero(np.concatenate(([True], anchor[by_anchor][1:] != anchor[by_anchor][:-1])))
    count = np.diff(np.append(heads, len(by_anchor)))
    nth = np.arange(len(by_anchor)) - np.repeat(heads, count)
    sent = by_anchor[nth < 2]
    yield batch_of(anchor=anchor[sent], phrase=phrase[sent], doc=doc[sent], start=start[sent], windows=windows[sent])

    still = np.sort(by_anchor[np.repeat(count > 1, count)])
    run = merged(doc[still], start[still], windows[still])
    yield batch_of(anchor=run[0], doc=run[0], start=run[1], windows=run[2])


def _scan(symbols: Symbols, covers: int, anchor: int, window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for part in _laid_out(batches, symbols, window):
            keys = np.array([key for key, _, _ in part], np.int64)
            sizes = np.array([len(values) for _, _, values in part], np.int64)
            before = np.cumsum(sizes) - sizes
            first, windows, anchors, phrases = stretches(
                np.concatenate([values for _, _, values in part]), sizes, covers, anchor, window
            )
            of = np.searchsorted(before, first, side="right") - 1
            offset = np.array([at for _, at, _ in part], np.int64) - before
            held.append((keys[of], first + offset[of], windows, anchors, phrases))
            total += len(first)
            if total >= STRETCHES_AT_ONCE:
                yield from _reported(*map(np.concatenate, zip(*held)))
                held, total = [], 0
        if total:
            yield from _reported(*map(np.concatenate, zip(*held)))
        del held
        give_back()

    return scan


def repeated_runs(pieces: DataFrame, symbols: Symbols, covers: int, anchor: int, window: int) -> DataFrame:
    """Runs of windows of ``pieces`` (doc, start, text) that repeat, and open ones to compare.

    Returns (doc, start, windows, ref_doc, ref_start): the ``windows`` windows
    from ``start`` on all occur earlier, in the same order from ``ref_start``
    of ``ref_doc`` on.  Where the reference is null, the run is open.
    """
    rows = pieces.mapInArrow(_scan(symbols, covers, anchor, window), RUN_SCHEMA).repartition("anchor")
    near = Window.partitionBy("anchor")
    seen = _with_first(rows, (F.min("phrase").over(near) != F.max("phrase").over(near)).alias("varied"))
    itself = (F.col("ref_doc") == F.col("doc")) & (F.col("ref_start") == F.col("start"))
    kept = seen.where(F.col("known") | ~itself | F.col("varied"))
    return kept.select(
        *["doc", "start", "windows"],
        *[F.when(F.col("known") | ~itself, F.col(c)).alias(c) for c in ("ref_doc", "ref_start")],
    )


def _with_first(rows: DataFrame, *more) -> DataFrame:
    """Rows of RUN_SCHEMA with the first row of equal content as their reference.

    Rows without a phrase are settled already (``known``) and keep what they have.
    """
    same = Window.partitionBy("anchor", "phrase").orderBy("doc", "start")
    known = F.col("phrase").isNull()
    return rows.select(
        *["doc", "start", "windows", known.alias("known")],
        F.when(known, F.col("ref_doc")).otherwise(F.first("doc").over(same)).alias("ref_doc"),
        F.when(known, F.col("ref_start")).otherwise(F.first("start").over(same)).alias("ref_start"),
        *more,
    )


def _each(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The starts of all windows in runs of ``count`` from ``first`` on, ascending and each once."""
    before = np.cumsum(count) - count
    return np.unique(np.repeat(first - before, count) + np.arange(count.sum()))


def open_pieces(pieces: DataFrame, runs: DataFrame, window: int, cut: Callable[[bytes], Sequence], glue: bytes) -> DataFrame:
    """The text under the open ``runs``, as pieces in which every window is open.

    ``cut`` splits a text into its symbols and ``glue`` joins them again.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, offsets = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            ends, fields = batch.column(3).offsets.to_numpy(), batch.column(3).values
            first, count = (fields.field(name).to_numpy() for name in ("start", "windows"))
            out = []
            for doc, offset, text, low, high in zip(docs, offsets, batch.column(2), ends[:-1], ends[1:]):
                parts = cut(text.as_py())
                inside = (first[low:high] >= offset) & (first[low:high] <= offset + len(parts) - window)
                starts = _each(first[low:high][inside], count[low:high][inside])
                if not len(starts):
                    continue
                edges = np.flatnonzero(np.diff(starts) > 1)
                for at, last in zip(
                    starts[np.concatenate(([0], edges + 1))].tolist(), starts[np.concatenate((edges, [-1]))].tolist()
                ):
                    piece = parts[at - offset : last - offset + window]
                    out.append((doc, at, piece if isinstance(piece, bytes) else glue.join(piece)))
            doc, at, piece = zip(*out) if out else ((), (), ())
            yield pa.record_batch(
                [pa.array(doc, pa.int64()), pa.array(at, pa.int64()), pa.array(piece, pa.binary())],
                names=["doc", "start", "text"],
            )

    still_open = grouped(runs.where(F.col("ref_doc").isNull())).withColumnRenamed(KEY, "doc")
    joined = pieces.join(still_open, "doc").select("doc", "start", "text", "runs")
    return joined.mapInArrow(extract, PIECE_SCHEMA)


def compared(pieces: DataFrame, classes: Classes) -> DataFrame:
    """Repeats among all windows of the pieces, as :func:`repeated_runs` returns them.

    ``classes`` gets the texts of some pieces and returns how many windows each
    has and, for each window in turn, a number that equal windows share and two
    hashes of its content.  A
    task settles repeats among its own windows and passes on the first of each
    kind; those meet in one shuffle by content.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            for doc, start, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                held.append((doc, start, text.as_py()))
                total += len(held[-1][2])
                if total >= OPEN_AT_ONCE:
                    yield from _first_of_each(held, classes)
                    held, total = [], 0
        if held:
            yield from _first_of_each(held, classes)
        del held
        give_back()

    seen = _with_first(pieces.mapInArrow(compare, RUN_SCHEMA))
    return seen.where((F.col("ref_doc") != F.col("doc")) | (F.col("ref_start") != F.col("start"))).drop("known")


def _first_of_each(held: list, classes: Classes) -> Iterator[pa.RecordBatch]:
    held.sort()
    windows, kind, one, two = classes([text for _, _, text in held])
    before = np.cumsum(windows) - windows
    doc = np.repeat(np.array([doc for doc, _, _ in held], np.int64), windows)
    start = np.repeat(np.array([start for _, start, _ in held], np.int64) - before, windows) + np.arange(len(doc))
    _, first, which = np.unique(kind, return_index=True, return_inverse=True)
    source, ones = first[which], np.ones(len(doc), np.int64)
    again = np.flatnonzero(source != np.arange(len(doc)))
    run = merged(doc[again], start[again], ones[again], doc[source[again]], start[source[again]])
    yield batch_of(anchor=run[0], doc=run[0], start=run[1], windows=run[2], ref_doc=run[3], ref_start=run[4])
    yield batch_of(anchor=one[first], phrase=two[first], doc=doc[first], start=start[first], windows=ones[first])


def whole(texts: DataFrame) -> DataFrame:
    """Keyed texts as pieces that start at 0."""
    return texts.select(F.col(KEY).alias("doc"), F.lit(0).cast("long").alias("start"), "text")


def grouped(runs: DataFrame) -> DataFrame:
    """The runs of each document in one row: (_row, runs array<struct<start, windows>>).

    A document's own length bounds its array.
    """
    return runs.groupBy(F.col("doc").alias(KEY)).agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def covered(runs: list[dict] | None, length: int, window: int) -> np.ndarray:
    """Which of ``length`` symbols lie in a window of one of the runs."""
    edge = np.zeros(length + 1, np.int32)
    for run in runs or ():
        edge[run["start"]] += 1
        edge[run["start"] + run["windows"] - 1 + window] -= 1
    return np.cumsum(edge[:-1]) > 0
