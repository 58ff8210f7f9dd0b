"""Token ids, token files and packed sequences against the tokenizers library."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpora import babble, frame
from tastemap.llm import encode, packing, token_files
from tastemap.llm.encode import Encoder, encoder

WORD, BYTE = (os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json") for name in ("word_bpe_49k", "byte_bpe_50k"))

# made-up texts with white space, marks and special tokens in odd places
ODD = [
    "", " ", "a", " a  b\n\n c\t\td ", "it's  we'LL  x \n y", "  a　 b \x1c c\x1f", "Á e ́x",
    "end<|endoftext|> <|endoftext|>more <|ENDOFTEXT|>", "ΣΑΣ ΟΔΟΣ İI", "\U0001F600 \U0001F600\n\n\n", "\r\n a\x0b\x0cb \x85 c",
    "it's. that's, 12.5, 7. a.b. x... y?! é. É, 's. don'., '. ...", "<|endoftext|>. a<|b, Word, word. WORD",
]


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_pieces_encode_like_whole_texts(path):
    texts = ODD + [text or "" for text in babble(1).values()]
    whole = Tokenizer.from_file(path)
    for _ in range(2):
        got = encoder(path).encode([text.encode() for text in texts])
        for text, ids in zip(texts, got):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_long_pieces_are_not_remembered(monkeypatch):
    # made-up French with no-break spaces, which the byte tokenizer encodes as one piece
    texts = [f"Qui{chr(0xA0)}? Mot{n}, oui." + " long" * 400 for n in range(50)]
    encoding, whole = Encoder(BYTE), Tokenizer.from_file(BYTE)
    got = encoding.encode([text.encode() for text in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [whole.encode(text, add_special_tokens=False).ids for text in texts]
    assert all(len(piece) <= encode.LONGEST for piece in encoding._known)
    monkeypatch.setattr(encode, "REMEMBERED", 100)
    for n in range(30):
        encoding.encode([f"new{n}.{k} words{k}{n}!".encode() for k in range(20)])
    assert len(encoding._known) < 200


def test_the_byte_tokenizer_is_encoded_by_ranks():
    assert encode.by_ranks(Tokenizer.from_file(BYTE)) and not encode.by_ranks(Tokenizer.from_file(WORD))


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(spark, scratch_dir, bits, monkeypatch):
    texts = babble(2)
    token_files.write_token_files(frame(spark, texts).repartition(4), f"{scratch_dir}/t", WORD, 1, bits)
    got = {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in token_files.read_token_files(spark, f"{scratch_dir}/t").collect()}
    whole, at = Tokenizer.from_file(WORD), 0
    for key in sorted(texts):
        ids = whole.encode(texts[key] or "", add_special_tokens=False).ids + [1]
        assert got[key] == (at, ids)
        at += len(ids)


def test_planes_of_any_length():
    for count in (1, 7, 8, 1000):
        ids = np.random.default_rng(count).integers(0, 1 << 32, count, dtype=np.uint64).astype("<u4")
        for bits in (False, True):
            planes = [plane.tobytes() for plane in token_files.to_planes(ids, bits)]
            assert token_files.from_planes(planes, count).tolist() == ids.tolist()


def test_empty_token_files(spark, scratch_dir):
    token_files.write_token_files(frame(spark, {}), f"{scratch_dir}/t", WORD, 1)
    assert token_files.read_token_files(spark, f"{scratch_dir}/t").count() == 0


@pytest.mark.parametrize("capacity", [16, 1024])
def test_packed_sequences_hold_every_piece_once(spark, capacity):
    texts = [*babble(3).items(), (5, "twice"), (5, "twice"), (None, "no id")]
    rows = packing.pack_documents(frame(spark, texts), BYTE, 2, capacity).collect()
    whole, want = Tokenizer.from_file(BYTE), Counter()
    for key, text in texts:
        ids, at, piece = np.array(whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4"), 0, 0
        while at < len(ids):
            size = (len(ids) - 1) % capacity + 1 if at == 0 else capacity
            want[key, piece, at, size, zlib.crc32(ids[at : at + size].tobytes())] += 1
            at, piece = at + size, piece + 1
    assert want == Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in sequences.values():
        ends = 0
        for offset, length in sorted(held):
            assert offset == ends
            ends += length
        assert ends <= capacity
    tokens = sum(r["length"] for r in rows)
    assert len(sequences) <= 1.05 * tokens / capacity + 1


def test_plan_fills_gaps_exactly_and_counts_copies():
    assert packing.plan({600: 2, 424: 1, 200: 1, 224: 1}, 1024) == [(1, [(600, 1), (424, 1)]), (1, [(600, 1), (224, 1), (200, 1)])]
    many = packing.plan({5: 10**9}, 1024)
    assert sum(alike for alike, _ in many) == -(-(10**9) // 204)
    assert packing.plan({}, 1024) == []


def test_packing_an_empty_table(spark):
    assert packing.pack_documents(frame(spark, {}), BYTE, 2).count() == 0
