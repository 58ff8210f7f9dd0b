r"""Byte-level BPE: texts to token ids with character offsets, and back to the same bytes.

The vocabulary is a rank file: a token's bytes in base64 and its rank on each
line.  It becomes a model of the ``tokenizers`` library, in which every byte is
written as a printable character.  Tokens don't respect characters: one token
may hold half of an emoji, the next one the rest.

    bpe = ByteTokenizer("/data/tokenizers/ranks.tiktoken")
    tokens = bpe.encode(docs)
    same = tokens.select("doc_id", bpe.decode("ids").cast("string"))

Corpora repeat their words, so each process remembers the ids of short pieces
of text.  A null text counts as empty; bytes that aren't UTF-8 become U+FFFD
before they are encoded.  There are no special tokens: their names are text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tastemap.llm.encode import BYTE_PATTERN, batches, byte_characters
from tastemap.llm.rows import give_back, name

#: Pieces that a process learns before it forgets those it has not met since it last forgot any.
REMEMBERED = 100_000
#: Characters of the longest piece that is remembered.
LONGEST = 48

#: White space as Unicode defines it.  ``\s`` in Python means a few characters more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No match of the pattern reaches from another character into the white space behind it.
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file and their ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def from_ranks(ranks: dict[bytes, int], pattern: str = BYTE_PATTERN) -> Tokenizer:
    """A tokenizer that joins, within each match of the pattern, the pair whose token ranks lowest first."""
    characters = byte_characters()
    shown = {token: "".join(characters[byte] for byte in token) for token in ranks}
    merges = [
        (shown[token[:at]], shown[token[at:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for at in range(1, len(token))
        if token[:at] in ranks and token[at:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE({shown[token]: rank for token, rank in ranks.items()}, merges))
    matches = pre_tokenizers.Split(Regex(pattern), "isolated")
    to_characters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([matches, to_characters])
    return tokenizer


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each token by its id, read back from the characters that stand for them."""
    byte_of = {character: byte for byte, character in enumerate(byte_characters())}
    table = [b""] * (1 + max(tokenizer.get_vocab().values(), default=-1))
    for token, number in tokenizer.get_vocab().items():
        table[number] = bytes(byte_of[character] for character in token)
    return table


class PieceEncoder:
    """A process's tokenizer and the ids of the pieces that it remembers."""

    def __init__(self, model: str):
        self._tokenizer = Tokenizer.from_str(model)
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of pieces, all encoded in one call."""
        found = self._tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))).tolist()
        return {piece: ids[4 * start : 4 * end] for piece, start, end in zip(pieces, [0, *ends], ends)}

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self._known) > REMEMBERED:
            self._known, self._older = {}, self._known
        cut = [_PIECE.findall(text) for text in texts]
        new = set().union(*cut).difference(self._known)
        self._known.update((piece, self._older[piece]) for piece in new.intersection(self._older))
        new.difference_update(self._known)
        learned = self._learn(list(new)) if new else {}
        long = {piece: ids for piece, ids in learned.items() if len(piece) > LONGEST}
        self._known.update((piece, ids) for piece, ids in learned.items() if len(piece) <= LONGEST)
        known = self._known.__getitem__
        if not long:
            return [b"".join(map(known, pieces)) for pieces in cut]
        return [b"".join([long[piece] if piece in long else known(piece) for piece in pieces]) for pieces in cut]


@lru_cache(maxsize=2)
def _encoder(model: str) -> PieceEncoder:
    return PieceEncoder(model)


def _starts(ids: np.ndarray, sizes: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """For each token of the texts in turn, the character of its text that its first byte belongs to."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    first = np.cumsum([0, *map(len, texts)])
    at = np.cumsum(sizes[ids]) - sizes[ids]
    text = np.searchsorted(first, at, "right") - 1
    return (character[at] - character[first[text]]).astype(np.int32)


class ByteTokenizer:
    """Encodes and decodes by a rank file, which only the driver reads."""

    def __init__(self, ranks_path: str, pattern: str = BYTE_PATTERN):
        tokenizer = from_ranks(read_ranks(ranks_path), pattern)
        self.model = tokenizer.to_str()
        self.table = pa.array(token_bytes(tokenizer), pa.large_binary())

    def encode(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """A row for each document: its id, ``ids`` of its tokens and ``starts``, the character in which each begins."""
        model, sizes = self.model, np.diff(np.frombuffer(self.table.buffers()[1], np.int64))

        def tokens(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                for part in batches(batch.column(1)):
                    texts = [text.decode(errors="replace") for _, text in part]
                    each = _encoder(model).ids(texts)
                    ids = np.frombuffer(b"".join(each), "<u4").astype(np.int32)
                    ends = pa.array(np.cumsum([0, *(len(one) // 4 for one in each)]), pa.int32())
                    starts = _starts(ids, sizes, [text.encode() for text in texts])
                    lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (ids, starts)]
                    yield pa.record_batch([batch.column(0).slice(part[0][0], len(part)), *lists], [id_column, "ids", "starts"])
                give_back()

        text = F.coalesce(name(text_column).cast("binary"), F.lit(b""))
        fields = [StructField(column, ArrayType(IntegerType())) for column in ("ids", "starts")]
        return docs.select(name(id_column).alias("id"), text.alias("text")).mapInArrow(tokens, StructType([docs.schema[id_column], *fields]))

    def decode(self, ids: Column | str) -> Column:
        """The bytes of all tokens in turn; null ids give none.

        Characters that are split between tokens come together again.  Where the
        ids are only a part of a text, half a character may stand at either end;
        ``make_valid_utf8`` marks it with U+FFFD.
        """
        table = self.table

        def texts(lists: pa.Array) -> pa.Array:
            parts = [pa.array([], pa.large_binary())]
            for at in range(0, len(lists), 256):
                part = lists.slice(at, 256)
                found = table.take(part.flatten())
                ends = np.cumsum([0, *part.value_lengths().to_pylist()])
                bounds = np.frombuffer(found.buffers()[1], np.int64)[ends] if len(found) else ends
                parts.append(pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(bounds), found.buffers()[2]]))
            whole = pa.concat_arrays(parts).cast(pa.binary())
            del parts
            give_back()
            return whole

        column = F.col(ids) if isinstance(ids, str) else ids
        return F.arrow_udf(texts, BinaryType())(F.coalesce(column, F.array().cast("array<int>")))
