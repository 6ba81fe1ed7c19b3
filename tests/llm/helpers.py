"""Frames for tests, built from plain rows."""

from __future__ import annotations

import random
import re

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra: str = "", values: tuple = ()):
    """A documents table of (doc_id, text) pairs or of texts numbered from 0."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    rows = [(i, t, "en", "made-up", None if t is None else len(t), *values) for i, t in pairs]
    return spark.createDataFrame(rows, DOCUMENTS + extra)


def random_text(rng: random.Random, words: int, vocabulary: int = 500) -> str:
    return "".join(f"w{rng.randrange(vocabulary)}{rng.choice([' ', ' ', ' ', ', ', chr(10)])}" for _ in range(words))
