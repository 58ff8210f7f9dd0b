"""Small made-up corpora and brute-force versions of what the operators compute."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start long, _row string, score string"


def rows(texts: dict[int | None, str | None] | list[tuple[int | None, str | None]]):
    """Rows of SCHEMA, whose last three columns have names that operators use as well."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return [(key, text, None, f"s{(key or 0) % 3}" if key != 4 else None, None, 7, "x", None) for key, text in pairs]


def frame(spark, texts):
    return spark.createDataFrame(rows(texts), SCHEMA)


def babble(seed: int, documents: int = 60, words: int = 60, vocabulary: int = 400) -> dict[int, str | None]:
    """Random texts with passages copied between and within them, and odd ones at the end."""
    rng = random.Random(seed)
    known = ["".join(rng.choice("abcdefgéß") for _ in range(rng.randint(1, 7))) for _ in range(vocabulary)]
    texts: dict[int, str | None] = {}
    for key in range(documents):
        text = [rng.choice(known) for _ in range(rng.randint(0, words))]
        for _ in range(rng.randint(0, 2)):
            other = (texts[rng.randrange(key)] or "").split() if key else []
            at, size = rng.randint(0, max(0, len(other) - 1)), rng.randint(5, 40)
            place = rng.randint(0, len(text))
            text[place:place] = other[at : at + size]
        texts[key] = rng.choice([" ", " ", "\n"]).join(text)
    texts |= {documents: None, documents + 1: "", documents + 2: " \t\n", documents + 3: "la " * 3000, documents + 4: texts[3]}
    return texts


def without_repeats(texts: dict[int, str | None], window: int, words: bool) -> dict[int, tuple[int, bytes]]:
    """(symbols removed, what is left) by looking every window up in a set."""
    seen, out = set(), {}
    for key in sorted(texts):
        text = (texts[key] or "").encode()
        parts = text.split() if words else [text[at : at + 1] for at in range(len(text))]
        gone = [False] * len(parts)
        for at in range(len(parts) - window + 1):
            part = tuple(parts[at : at + window])
            if part in seen:
                gone[at : at + window] = [True] * window
            seen.add(part)
        kept = [part for part, drop in zip(parts, gone) if not drop]
        out[key] = (sum(gone), (b" " if words else b"").join(kept))
    return out
