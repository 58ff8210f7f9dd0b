"""Byte-level BPE against the tiktoken library, and decoding against the texts."""

from __future__ import annotations

import os
import random

import tiktoken
from pyspark.sql import functions as F

from corpora import babble
from tastemap.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# made-up texts: white space of all kinds, contractions, split characters and names of special tokens
PARTS = [" ", "  ", "\n", "\t", "\xa0", "\u3000", "\x85", "\x1c", "a", "é", "'s", "'ll", "12", "\U0001F600", "漢字", "!?", "<|endoftext|>", "the", "ing", "\u200b"]


def texts() -> list[str | None]:
    rng = random.Random(5)
    odd = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    return [*odd, *babble(4).values(), "x" * 5000, "né " * 20_000, None, ""]


def test_ids_are_those_of_tiktoken_and_decode_to_the_text(spark):
    want = tiktoken.Encoding("own", pat_str=byte_bpe.BYTE_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    bpe = byte_bpe.ByteTokenizer(RANKS)
    given = texts()
    rows = [(f"d{number}", text, 1) for number, text in enumerate(given)]
    frame = spark.createDataFrame([*rows, (None, "no id", 1)], "`the.id` string, text string, ids int").repartition(3)
    coded = bpe.encode(frame, "the.id").select("*", bpe.decode("ids").alias("bytes")).collect()
    assert len(coded) == len(given) + 1
    for row in coded:
        text = (given[int(row["the.id"][1:])] if row["the.id"] else "no id") or ""
        assert row["ids"] == want.encode_ordinary(text)
        assert bytes(row["bytes"]) == text.encode()
        assert row["starts"] == want.decode_with_offsets(row["ids"])[1]


def test_an_empty_table(spark):
    bpe = byte_bpe.ByteTokenizer(RANKS)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(none).withColumn("text", bpe.decode("ids")).count() == 0


def test_forgotten_pieces_are_learned_again(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 20)
    monkeypatch.setattr(byte_bpe, "LONGEST", 5)
    codec = byte_bpe.PieceEncoder(byte_bpe.ByteTokenizer(RANKS).model)
    whole = [text or "" for text in texts()]
    assert codec.ids(whole) == [ids for text in whole for ids in codec.ids([text])]
    assert all(len(piece) <= 5 for piece in codec._known)


def test_half_a_character_is_marked(spark):
    bpe = byte_bpe.ByteTokenizer(RANKS)
    ids = bpe.encode(spark.createDataFrame([(1, "a\U0001F980")], "doc_id int, text string"))
    cut = ids.select(F.make_valid_utf8(bpe.decode(F.expr("slice(ids, 1, size(ids) - 1)")).cast("string")).alias("text"))
    assert cut.first()["text"] == "a\ufffd"
    assert spark.createDataFrame([(None,)], "ids array<int>").select(bpe.decode("ids").alias("text")).first()["text"] == b""
