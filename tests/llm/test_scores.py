"""Near-duplicates, source mixes, language-model and quality scores."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpora import babble, frame
from tastemap.llm import components, language_model, mixing, quality, simhash


def test_near_duplicates_match_all_pairs(spark):
    texts = babble(1)
    base = " ".join(f"w{n}" for n in range(400))
    texts |= {200 + n: base.replace(f"w{n * 7} ", "changed ") for n in range(20)}
    prints = {key: simhash.fingerprint((text or "").encode()) for key, text in texts.items()}
    groups = {key: key for key in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 3 and groups[a] != groups[b]:
                low, high = sorted((groups[a], groups[b]))
                groups = {key: low if group == high else group for key, group in groups.items()}
    got = simhash.near_duplicates(frame(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == groups
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in got} == {key: value % 2**64 for key, value in prints.items()}
    kept = simhash.first_of_each_group(frame(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_segments_a_bit_apart_share_a_codeword():
    codes = simhash.nearest_codewords(np.arange(1 << 23))
    assert np.bincount(codes).tolist() == [2048] * 4096  # every codeword has as many words around it
    words = np.random.default_rng(1).integers(0, 1 << 23, 200)
    near = simhash.near_codewords(words)
    for bit in range(23):
        assert (near == codes[words ^ (1 << bit)][:, None]).any(axis=1).all()


def test_near_duplicates_of_odd_tables(spark):
    assert simhash.near_duplicates(frame(spark, {})).count() == 0
    odd = simhash.near_duplicates(frame(spark, [(None, None), (7, ""), (7, " "), (3, "a b")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in odd) == [(0, 7), (3, 3), (7, 7), (7, 7)]


def test_components_of_long_chains(spark):
    links = [(n + 1, n) for n in range(100)] + [(200 + n, 200) for n in range(1, 50)]
    random.Random(1).shuffle(links)
    got = components.components(spark.createDataFrame(links, "node long, low long")).collect()
    assert {r["node"]: r["low"] for r in got} == {n: 0 for n in range(1, 101)} | {n: 200 for n in range(201, 250)}


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(2)
    texts = {key: "w " * rng.randint(1, 60) for key in range(900)} | {900: None, 901: ""}
    mixed = mixing.mix_sources(frame(spark, texts).repartition(5)).select("doc_id", "source", "mix.*")
    rows = mixed.collect()
    assert len(rows) == len(texts)
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and r["taken"] == r["copies"] * r["size"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, words in target.items():
        assert words <= 2 * sizes[source] + 1e-6
        assert abs(taken[source] - words) <= max(0.02 * words, 60)
    assert sorted(map(tuple, mixed.collect()), key=repr) == sorted(map(tuple, rows), key=repr)


def test_targets_above_the_limit_are_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 50), (None, 40), ("d", 0)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2).collect()}
    # weights a 3, b 1, c 2, d 3, null 1: a is capped at 20 and d at 0, then c at 100, then null at 80
    assert got == pytest.approx({"a": 20, "b": 100, "c": 100, "d": 0, None: 80})
    assert mixing.mix_sources(frame(spark, {})).count() == 0


def test_language_model_counts_and_base_score(spark):
    texts = babble(3)
    scores = language_model.score_texts(frame(spark, texts), F.col("doc_id") % 5 == 2).collect()
    tokens = {key: language_model.tokens((text or "").encode()) for key, text in texts.items()}
    counts = Counter(word for key, words in tokens.items() if key % 5 != 2 for word in words)
    total = sum(counts.values())
    for r in scores:
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(word in counts for word in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words))
    held = [r for r in scores if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def brute_force_model(texts: list[list[bytes]]):
    """P(word, context) from plain counts of all n-grams; None is any unknown word."""
    counts = Counter(tuple(words[at : at + size]) for words in texts for size in (1, 2, 3) for at in range(len(words) - size + 1))
    singles = [count for gram, count in counts.items() if len(gram) == 1]
    total, unknown = sum(singles), (singles.count(1) + 1) / (sum(singles) + 2)

    def probability(word, context):
        if not context:
            return counts[word,] / total * (1 - unknown) if counts[word,] else unknown
        weight = language_model.WEIGHTS[len(context) - 1]
        return (counts[*context, word] + weight * probability(word, context[1:])) / (counts[context] + weight)

    return counts, probability


def test_scores_match_a_model_of_all_ngrams(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_AT_ONCE", 500)  # several ranges of hashes
    texts = babble(4, vocabulary=30)
    tokens = {key: language_model.tokens((text or "").encode()) for key, text in texts.items()}
    counts, probability = brute_force_model([words for key, words in tokens.items() if key % 5 != 2])
    scores = language_model.score_texts(frame(spark, texts).repartition(3), F.col("doc_id") % 5 == 2).collect()
    assert sorted(r["doc_id"] for r in scores) == sorted(texts)
    for r in scores:
        words = tokens[r["doc_id"]]
        want = sum(math.log10(probability(word, tuple(words[max(0, at - 2) : at]))) for at, word in enumerate(words))
        assert r["score"] == pytest.approx(want)
    vocabulary = [gram[0] for gram in counts if len(gram) == 1] + [None]
    for context in [(), *(gram for gram in counts if len(gram) < 3 and gram[-1] != language_model.END)]:
        assert sum(probability(word, context) for word in vocabulary) == pytest.approx(1, abs=1e-6)


def test_a_phrase_counts_in_a_corpus_of_any_size(spark):
    # 300,000 filler words make two occurrences of the phrase a tiny share of the corpus.
    filler = {10 + n: " ".join(f"f{n * 1000 + at}" for at in range(1000)) for n in range(300)}
    phrase = {n: "amber birds circle" for n in range(2)}
    texts = phrase | filler | {1000: "amber birds circle", 1001: "circle birds amber"}
    scores = language_model.score_texts(frame(spark, texts), F.col("doc_id") >= 1000).where("held_out").collect()
    score = {r["doc_id"]: r["score"] for r in scores}
    assert score[1000] > score[1001] + 3


def test_language_model_without_training_texts(spark):
    rows = language_model.score_texts(frame(spark, {1: "a b", 2: None}), F.lit(True)).collect()
    assert {r["doc_id"]: (r["n_tokens"], r["n_known"], r["train_tokens"]) for r in rows} == {1: (3, 0, 0), 2: (1, 0, 0)}
    assert all(math.isfinite(r["score"]) for r in rows)


def test_pairs_in_linear_time():
    rng = np.random.default_rng(1)
    machine = quality.FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    at, values = np.array([1, 4, 5, 8]), rng.normal(size=4)
    pairs = sum(machine.vectors[at[i]] @ machine.vectors[at[j]] * values[i] * values[j] for i in range(4) for j in range(i))
    assert machine.raw(at, values) == pytest.approx(0.3 + machine.weights[at] @ values + pairs)


def test_quality_on_held_out_labels(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(200)]
    texts = {n: " ".join(rng.choice(words) + ("###" if n % 4 == 0 else "") for _ in range(80)) for n in range(400)}
    docs = frame(spark, texts | {400: None, 401: ""})
    labels = spark.createDataFrame([(n, int(n % 4 != 0)) for n in range(400)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, labels, F.col("doc_id") % 5 == 0, ["n_chars"]).select("doc_id", "quality.*").collect()
    assert len(scored) == 402 and all(0 <= r["score"] <= 1 for r in scored)
    held = [r for r in scored if r["held_out"] and r["doc_id"] < 400]
    assert sum(r["predicted"] == (r["doc_id"] % 4 != 0) for r in held) >= 0.95 * len(held)
    blank = quality.score_quality(docs, labels.limit(0)).select("quality.score").distinct().collect()
    assert [r["score"] for r in blank] == [0.5]
    assert quality.score_quality(frame(spark, {}), labels).count() == 0
