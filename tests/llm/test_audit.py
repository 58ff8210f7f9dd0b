"""Words that set sources apart, against counting with dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tastemap.llm import source_audit

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
PARTS = ["a", "B", "é", "É", "abcdefgh", "abcdefghi", "x" * 16, "x" * 17, " ", ", ", "1", "\n"]


def words(text: str | None) -> list[str]:
    return [word.translate({c: c + 32 for c in range(65, 91)}) for word in WORD.findall(text or "")]


def brute(docs, least: int, top: int) -> set[tuple]:
    uses, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        sources[lang].add(source)
        uses[lang, source].update(words(text))
        held[lang].update(set(words(text)))
    rows = set()
    for lang, names in sources.items():
        kept = [word for word, docs_with in held[lang].items() if docs_with >= least]
        uses[lang, None] = sum((uses[lang, name] for name in names), Counter())
        share = {}
        for name in [*names, None]:
            total = sum(uses[lang, name][word] for word in kept) + 5 * len(kept)
            share[name] = {word: 1 + 10**9 * (uses[lang, name][word] + 5) // total for word in kept}
        for name in names:
            pairs = [(-sum(abs(share[name][w] - share[other][w]) for w in kept), other.encode()) for other in names - {name}]
            above = [(share[None][w] - share[name][w], w.encode()) for w in kept if uses[lang, name][w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(x for x in above if x[0] < 0)[:top])):
                rows |= {(lang, name, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return rows


def test_words_of_a_slice():
    rng = random.Random(2)
    for _ in range(200):
        texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(1, 12))]
        groups = np.array([rng.randint(0, 2) for _ in texts])
        found, group, uses, docs = source_audit.count_words(pa.array([text.encode() for text in texts]), groups)
        got = sorted(zip(found.to_pylist(), group.tolist(), uses.tolist(), docs.tolist()))
        count, held = Counter(), Counter()
        for text, number in zip(texts, groups.tolist()):
            count.update((word, number) for word in words(text))
            held.update((word, number) for word in set(words(text)))
        assert got == sorted((*key, count[key], held[key]) for key in count)


@pytest.mark.parametrize("block_words", [3, 4096])
def test_differences_match_counting(spark, monkeypatch, block_words):
    monkeypatch.setattr(source_audit, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(source_audit, "SLICE_BYTES", 200)
    rng = random.Random(3)
    docs = [
        (rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", None, "a"]), "".join(rng.choice(PARTS) for _ in range(30)))
        for _ in range(150)
    ]
    # a language without any frequent word, a source without words, null and empty texts, repeated rows
    docs += [("de", "a", "only once"), ("de", "b", None), ("en", "silent", ""), ("en", "silent", "1 2 3"), *docs[:5]]
    frame = spark.createDataFrame([(*row, 1) for row in docs], "lang string, source string, text string, word int").repartition(3)
    got = source_audit.divergence(frame, least_docs=4, top_words=5).collect()
    assert len(got) == len(set(got))
    assert {tuple(row) for row in got} == brute(docs, 4, 5)


def test_an_empty_table(spark):
    none = spark.createDataFrame([], "lang string, source string, text string")
    assert source_audit.divergence(none).count() == 0
