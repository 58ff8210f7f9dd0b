"""Score the quality of texts with a factorisation machine.

A document's features are its hashed words, statistics of its structure and
numeric metadata.  Besides a weight for each feature, the machine gives each a
short vector; the product of two vectors is the weight of the two features
together.  The sum over all pairs needs no loop over pairs:

    sum over i < j of <v_i, v_j> x_i x_j
        = 1/2 sum over f of ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2)

The machine is fitted on a bounded sample of labelled documents and scores all.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.rows import KEY, RECORD, columns_of, give_back, keyed, name

#: Labelled documents that a fit uses at most, chosen by a hash of their ids.
SAMPLE_DOCUMENTS = 6000
WORD_BITS = 17
FACTORS = 6
ROUNDS = 12
LIMIT = 0.3

_UPPER, _DIGIT, _MARK = (re.compile(pattern) for pattern in (rb"[A-Z]+", rb"[0-9]+", rb"[^\sA-Za-z0-9\x80-\xff]+"))


def structure(text: bytes, words: list[bytes]) -> list[float]:
    """Statistics of a text's structure, each around 0 to 2."""
    size, count = max(len(text), 1), max(len(words), 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    marks = _MARK.findall(text)

    def share(parts: list[bytes]) -> float:
        return sum(map(len, parts)) / size

    return [
        math.log10(size) / 3,
        math.log10(count) / 3,
        size / count / 10,
        len(set(words)) / count,
        share(_UPPER.findall(text)) * 2,
        share(_DIGIT.findall(text)) * 4,
        share(marks) * 4,
        sum(len(mark) > 1 for mark in marks) / count * 2,
        len(set(lines)) / max(len(lines), 1),
        len(lines) / count * 5,
        max(map(len, words), default=0) / 50 if len(words) else 0.0,
    ]


STRUCTURE = 11


def features(text: bytes, numbers: Sequence[float | None]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: constants for structure and metadata, then hashed words.

    Words weigh by the logarithm of their count, scaled to length 1 together.
    A missing or non-finite number of the metadata is 0.
    """
    words = text.split()
    known = [math.copysign(math.log1p(abs(x)), x) / 5 if x is not None and math.isfinite(x) else 0.0 for x in numbers]
    dense = np.array([*structure(text, words), *known])
    if not words:
        return np.arange(len(dense)), dense
    hashes = pd.util.hash_array(np.array(text.lower().split(), dtype=object), categorize=False)
    slots, counts = np.unique(hashes >> np.uint64(64 - WORD_BITS), return_counts=True)
    weights = np.log1p(counts)
    weights /= np.sqrt((weights**2).sum())
    return np.concatenate((np.arange(len(dense)), slots.astype(np.int64) + len(dense))), np.concatenate((dense, weights))


@dataclass
class FactorisationMachine:
    """Weights of single features and vectors for their pairs."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, at: np.ndarray, values: np.ndarray) -> float:
        pairs = values @ self.vectors[at]
        return float(self.bias + values @ self.weights[at] + ((pairs**2).sum() - (values**2) @ (self.vectors[at] ** 2).sum(axis=1)) / 2)

    def score(self, at: np.ndarray, values: np.ndarray) -> float:
        """The probability of label 1."""
        return 1 / (1 + math.exp(-min(max(self.raw(at, values), -30.0), 30.0)))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], size: int, rounds: int = ROUNDS, seed: int = 1) -> FactorisationMachine:
    """Fit by stochastic gradient steps with a rate for each feature (AdaGrad), in a fixed random order.

    Without rows of both labels the machine gives the share of label 1, or 0.5.
    """
    random = np.random.default_rng(seed)
    ones = sum(label for _, _, label in rows)
    start = math.log((ones + 0.5) / (len(rows) - ones + 0.5)) if rows else 0.0
    machine = FactorisationMachine(start, np.zeros(size), random.normal(0, 0.01, (size, FACTORS)))
    if not 0 < ones < len(rows):
        machine.vectors[:] = 0
        return machine
    weight_steps, vector_steps, bias_steps = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2), 1e-2
    for _ in range(rounds):
        for nth in random.permutation(len(rows)):
            at, values, label = rows[nth]
            error = machine.score(at, values) - label
            near = machine.vectors[at]
            slope = error * values + 1e-5 * machine.weights[at]
            pulls = error * (values[:, None] * (values @ near) - near * (values**2)[:, None]) + 1e-4 * near
            weight_steps[at] += slope**2
            vector_steps[at] += pulls**2
            bias_steps += error**2
            machine.weights[at] -= 0.1 * slope / np.sqrt(weight_steps[at])
            machine.vectors[at] -= 0.05 * pulls / np.sqrt(vector_steps[at])
            machine.bias -= 0.1 * error / math.sqrt(bias_steps)
    return machine


def train(texts: DataFrame, labelled: DataFrame, metadata: int, sample: int = SAMPLE_DOCUMENTS) -> FactorisationMachine:
    """A machine fitted on at most ``sample`` of the rows ``labelled`` (_row, label).

    The sample is drawn before the texts (_row, text, numbers) are read, so they are never shuffled.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py(), numbers) for text, numbers in zip(batch.column(0), batch.column(1).to_pylist())]
            at = pa.array([at.astype(np.int32) for at, _ in found], pa.list_(pa.int32()))
            values = pa.array([values.astype(np.float32) for _, values in found], pa.list_(pa.float32()))
            yield pa.record_batch([at, values, batch.column(2)], names=["at", "values", "label"])

    chosen = labelled.select(KEY, F.col("label").cast("int").alias("label")).orderBy(F.xxhash64(KEY), KEY).limit(sample)
    rows = texts.join(F.broadcast(chosen), KEY).select("text", "numbers", "label", KEY)
    found = rows.mapInArrow(
        lambda batches: (
            pa.record_batch([*part.columns, batch.column(3)], names=["at", "values", "label", KEY])
            for batch in batches
            for part in extract(iter([batch]))
        ),
        f"at array<int>, values array<float>, label int, {KEY} long",
    ).toArrow().sort_by(KEY)
    examples = [
        (at.values.to_numpy().astype(np.int64), values.values.to_numpy().astype(np.float64), label)
        for at, values, label in zip(found["at"], found["values"], found["label"].to_pylist())
    ]
    return fit(examples, STRUCTURE + metadata + (1 << WORD_BITS))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column | None = None,
    metadata: Sequence[str] = (),
    label_column: str = "quality",
    sample: int = SAMPLE_DOCUMENTS,
    limit: float = LIMIT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each input row with a struct ``quality``: held_out, score and predicted.

    ``score`` is the probability of label 1 (0 to 1) and ``predicted`` is 1
    from ``limit`` on.  The machine learns from ``labels`` (the id column and
    ``label_column``, 0 or 1) of rows that aren't ``held_out``, at most
    ``sample`` of them.  Inputs of a score are the whole text and the numeric
    ``metadata`` columns only.

    Null texts count as empty and get a score as well.  Null labels are
    passed over; of several labels for an id the largest counts.  Without
    labels every score is 0.5.  An input column named ``quality`` is replaced.
    """
    out = F.coalesce(held_out, F.lit(False)) if held_out is not None else F.lit(False)
    numbers = F.array(*[F.col(RECORD).getField(c).cast("double") for c in metadata]).cast("array<double>")
    texts = keyed(docs.withColumn("_held_out", out), id_column, text_column).withColumn("numbers", numbers)
    known = labels.where(name(id_column).isNotNull() & name(label_column).isin(0, 1))
    known = known.groupBy(name(id_column).alias("_id")).agg(F.max(name(label_column)).alias("label"))
    ids = texts.where(~F.col(RECORD).getField("_held_out")).select(KEY, F.col(RECORD).getField(id_column).alias("_id"))
    learned = ids.join(known, "_id")
    machine = docs.sparkSession.sparkContext.broadcast(train(texts, learned, len(metadata), sample))

    def score(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        rate = machine.value.score
        rates = [rate(*features(text.as_py(), x)) for text, x in zip(texts, numbers.to_pylist())]
        give_back()
        return pa.array(rates, pa.float64())

    scored = texts.withColumn("score", F.arrow_udf(score, "double")("text", "numbers"))
    held = F.col(RECORD).getField("_held_out").alias("held_out")
    verdict = F.struct(held, "score", (F.col("score") >= limit).cast("int").alias("predicted")).alias("quality")
    return scored.select(*columns_of(docs, without="quality"), verdict)
