"""Token ids of whole texts, each distinct word encoded once.

No token of the supported tokenizers reaches from a word into the white space
behind it.  A text can therefore be cut before every run of white space, its
pieces encoded by themselves and the ids joined, which gives the same ids as
encoding it whole.  Corpora repeat their words, so most pieces come from memory.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tastemap.llm.rows import give_back

#: Pieces that a process learns before it forgets those it has not met since it last forgot any.
REMEMBERED = 500_000
#: Bytes of the longest piece that is remembered.
LONGEST = 64

#: Contractions, letters, digits and other signs, each with a space before it, and white space.
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Marks that are tokens of their own behind a letter or a digit.
_MARKS = b".,;:!?"

_PIECE = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
#: White space beyond ASCII, and separators that some tokenizers count as white space.
_OTHER_SPACE = tuple("\x1c\x1d\x1e\x1f\x85\xa0     　") + tuple(map(chr, range(0x2000, 0x200B)))


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it has one, else the next from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in shown else next(others)) for byte in range(256)]


def by_ranks(tokenizer: Tokenizer) -> Callable[[str], list[int]] | None:
    """A faster encoder with the same ids, for byte-level tokenizers whose merges are in the order of their ids.

    Both join the pair that ranks lowest first.  One may join any two parts that
    make up a token, the other only those listed; that makes no difference if
    every token comes out of its own bytes, which is checked.
    """
    config = json.loads(tokenizer.to_str())
    model, cut = config["model"], config["pre_tokenizer"] or {}
    usual = cut.get("type") == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]
    if config["normalizer"] or not usual or model["type"] != "BPE" or model["end_of_word_suffix"]:
        return None
    special, byte_of = {token["content"] for token in config["added_tokens"]}, {c: b for b, c in enumerate(byte_characters())}
    ranks = {token: number for token, number in model["vocab"].items() if token not in special}
    joined = [ranks["".join(pair)] for pair in model["merges"]]
    bare = Tokenizer.from_str(json.dumps(config | {"pre_tokenizer": None, "added_tokens": []}))
    alone = bare.encode_batch_fast(list(ranks), add_special_tokens=False)
    if joined != sorted(joined) or any(found.ids != [number] for found, number in zip(alone, ranks.values())):
        return None
    of_bytes = {bytes(byte_of[c] for c in token): number for token, number in ranks.items()}
    return tiktoken.Encoding("ranks", pat_str=BYTE_PATTERN, mergeable_ranks=of_bytes, special_tokens={}).encode_ordinary


class Encoder:
    """Encodes texts (UTF-8 bytes) to ids, given as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, remembered: int | None = None):
        self._remembered = remembered
        with open(path, encoding="utf-8") as file:
            self._tokenizer = Tokenizer.from_str(file.read())
        special = self._tokenizer.get_added_tokens_decoder()
        self._end_id, self._end = max((number, token.content) for number, token in special.items())
        if not all(token.content.startswith("<|") for token in special.values()):
            raise ValueError(f"the special tokens of {path} don't start with <|")
        #: Whether white space and case leave no trace in the ids.
        self._drops_space = self._ids(" A  b\n") == self._ids("a b")
        self._by_ranks = by_ranks(self._tokenizer)
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        give_back()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _pieces(self, text: bytes) -> list[bytes]:
        if self._drops_space:
            # These tokenizers ignore case as well, but not in the names of special tokens.
            return (text if b"<|" in text else text.lower()).split()
        plain = text.decode()
        if any(space in plain for space in (_OTHER_SPACE[:4] if plain.isascii() else _OTHER_SPACE)):
            return [text]
        return _PIECE.findall(text)

    def _learn(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """The ids of new pieces, of which those with the name of a special token are encoded one by one."""
        marked = [piece for piece in pieces if b"<|" in piece]
        learned = {piece: np.array(self._ids(piece.decode()), "<u4").tobytes() for piece in marked}
        plain = [piece for piece in pieces if piece not in learned] if marked else pieces
        if self._by_ranks:
            encode = self._by_ranks
            return learned | {piece: array("I", encode(piece.decode())).tobytes() for piece in plain}
        # All in one call, with a special token between them.
        ids = np.array(self._ids(self._end.join(piece.decode() for piece in plain)), "<u4")
        ends = np.append(np.flatnonzero(ids == self._end_id), len(ids)).tolist()
        ids, at = ids.tobytes(), 0
        for piece, end in zip(plain, ends):
            learned[piece] = ids[4 * at : 4 * end]
            at = end + 1
        return learned

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, without special tokens at its ends."""
        if len(self._known) > (self._remembered or REMEMBERED):
            self._known, self._older = {}, self._known
        known = self._known
        cut = [self._pieces(text) for text in texts]
        new = set().union(*cut).difference(known)
        known.update({piece: self._older[piece] for piece in new.intersection(self._older)})
        new.difference_update(known)
        long = [piece for piece in new if len(piece) > LONGEST]
        # Marks at the end of a word are encoded by themselves, so the word is the same with and without them.
        stems = {piece: stem for piece in new if (stem := piece.rstrip(_MARKS)) != piece and stem[-1:].isalnum()}
        stems = {piece: stem for piece, stem in stems.items() if len(piece) <= LONGEST}
        parts = new.difference(stems).union(stems.values(), {piece[len(stem) :] for piece, stem in stems.items()})
        parts.difference_update(known)
        if parts:
            known.update(self._learn(list(parts)))
        known.update({piece: known[stem] + known[piece[len(stem) :]] for piece, stem in stems.items()})
        ids = [b"".join(map(known.__getitem__, pieces)) for pieces in cut]
        for piece in long:
            del known[piece]
        return ids


@lru_cache(maxsize=2)
def encoder(path: str, remembered: int | None = None) -> Encoder:
    """The process's encoder for a tokenizer file, which must be readable on every executor."""
    return Encoder(path, remembered)


def batches(texts, most: int = 1 << 21):
    """Lists of consecutive (position, text) with about ``most`` bytes in all."""
    held, total = [], 0
    for position, text in enumerate(texts):
        held.append((position, text.as_py()))
        total += len(held[-1][1])
        if total >= most:
            yield held
            held, total = [], 0
    if held:
        yield held
