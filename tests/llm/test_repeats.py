"""Repeated passages and strings against a look-up of every window."""

from __future__ import annotations

import numpy as np
import pytest

from corpora import babble, frame, without_repeats
from tastemap.llm import phrase_dedup, suffix_dedup, windows


@pytest.mark.parametrize("seed,window", [(1, 20), (2, 5)])
def test_passages_match_brute_force(spark, seed, window):
    texts = babble(seed)
    cut = phrase_dedup.remove_repeated_passages(frame(spark, texts).repartition(3), min_words=window)
    got = {r["doc_id"]: (r["passages"]["n_removed"], r["passages"]["kept"].encode()) for r in cut.collect()}
    assert got == without_repeats(texts, window, words=True)
    assert cut.columns[-4:] == ["start", "_row", "score", "passages"]


@pytest.mark.parametrize("seed,window", [(3, 100), (4, 24)])
def test_strings_match_brute_force(spark, seed, window):
    texts = babble(seed)
    cut = suffix_dedup.remove_repeated_strings(frame(spark, texts).repartition(3), min_bytes=window)
    got = {r["doc_id"]: (r["strings"]["n_removed"], bytes(r["strings"]["kept"])) for r in cut.collect()}
    assert got == without_repeats(texts, window, words=False)


def test_texts_longer_than_a_round_of_array_work(spark, monkeypatch):
    monkeypatch.setattr(windows, "SYMBOLS_AT_ONCE", 64)
    texts = babble(5, documents=12, words=300)
    from tastemap.llm.phrase_dedup import word_hashes

    held = windows._scan(word_hashes, 1, 8, 20)
    import pyarrow as pa

    batch = pa.record_batch(
        [pa.array(list(texts)), pa.array([0] * len(texts)), pa.array([(t or "").encode() for t in texts.values()])],
        names=["doc", "start", "text"],
    )
    covered = {key: set() for key in texts}
    for part in held(iter([batch])):
        for row in part.to_pylist():
            covered[row["doc"]] |= set(range(row["start"], row["start"] + row["windows"]))
    assert covered == {key: set(range(max(0, len((text or "").split()) - 19))) for key, text in texts.items()}


def test_factors_point_to_equal_earlier_text(spark):
    texts = babble(6)
    found = phrase_dedup.factors(frame(spark, texts)).collect()
    assert found
    words = {key: (text or "").split() for key, text in texts.items()}
    for r in found:
        here = words[r["doc"]][r["start"] : r["start"] + r["words"]]
        assert here == words[r["ref_doc"]][r["ref_start"] : r["ref_start"] + r["words"]] and len(here) >= 20
        assert (r["ref_doc"], r["ref_start"]) < (r["doc"], r["start"])


def test_null_and_repeated_ids_are_documents_of_their_own(spark):
    long = " ".join(f"w{n}" for n in range(30))
    texts = [(None, long), (5, long), (5, long), (5, "short"), (None, None)]
    cut = phrase_dedup.remove_repeated_passages(frame(spark, texts)).collect()
    assert sorted((r["doc_id"] or 0, r["passages"]["n_removed"]) for r in cut) == [(0, 0), (0, 30), (5, 0), (5, 0), (5, 30)]


def test_empty_tables(spark):
    assert phrase_dedup.remove_repeated_passages(frame(spark, {})).count() == 0
    assert suffix_dedup.remove_repeated_strings(frame(spark, {})).count() == 0


def test_cut_documents_keeps_columns_and_untouched_texts(spark):
    long = " ".join(f"w{n}" for n in range(30))
    docs = frame(spark, {1: long, 2: long, 3: "  as  it was ", 4: ""})
    cut = phrase_dedup.cut_documents(docs)
    assert cut.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {1: long, 3: "  as  it was ", 4: ""}


def test_suffixes_come_out_in_order():
    rng = np.random.default_rng(1)
    text = b"".join([b"abcab" * 40, bytes(rng.integers(97, 99, 600).tolist()), b"abcab" * 40])
    starts = np.arange(len(text) - 60)
    order = suffix_dedup.sorted_suffixes(suffix_dedup.byte_grams(text + bytes(13)), starts, 60)
    strings = [text[at : at + 60] for at in order.tolist()]
    pairs = zip(strings, strings[1:])
    assert sorted(order.tolist()) == starts.tolist()
    assert all(a <= b for a, b in pairs if a[:13] != b[:13])
    assert len({s for s in strings}) == 1 + sum(a != b for a, b in zip(strings, strings[1:]))


def test_a_copy_found_in_another_task_is_one_factor(spark):
    passage = [f"w{n}" for n in range(300)]
    texts = {1: " ".join(["one", *passage]), 2: " ".join(["two", "more", *passage, "end"]), 3: "three"}
    docs = frame(spark, texts).repartitionByRange(3, "doc_id")
    assert [tuple(r) for r in phrase_dedup.factors(docs).collect()] == [(2, 2, 300, 1, 1)]
