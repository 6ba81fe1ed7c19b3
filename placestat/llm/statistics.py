"""Statistics of texts that tell prose from junk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from placestat.llm.words import covered, hash_runs, runs, split_words, text_function, whole_windows, window_hashes

SYMBOLS = "#*$%&|<>"
#: Words in the windows that count as repeated.
REPEAT_WINDOW = 5

#: What is counted in each text, in this order:
#: words, code points in words, symbols, lines with a word, such lines that
#: equal an earlier one, words in repeated windows, distinct words, capitals
#: A-Z, digits, exclamation marks, and words that end in a symbol or one.
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
    "n_distinct", "n_capitals", "n_digits", "n_exclamations", "n_marked_words",
)


def _repeats(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether its text has it before, and has it elsewhere at all."""
    order = np.lexsort((value, text))
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (text[order][1:] == text[order][:-1]) & (value[order][1:] == value[order][:-1])
    again, shared = np.empty(len(order), bool), np.empty(len(order), bool)
    again[order], shared[order] = same[:-1], same[:-1] | same[1:]
    return again, shared


def count_texts(texts: pa.Array) -> pa.Array:
    found = split_words(texts)
    data, edges, number = found.data, found.text_start, len(texts)
    word_text = found.text_of()

    def of_bytes(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[edges[1:]] - total[edges[:-1]]

    def listed(characters: str) -> np.ndarray:
        return np.isin(np.arange(256), list(characters.encode()))

    symbols = listed(SYMBOLS)
    points = (data & 0xC0) != 0x80
    blanks = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))

    line_start, line_end = runs(data != 0x0A, edges)
    with_word = np.searchsorted(found.start, line_end) > np.searchsorted(found.start, line_start)
    line_start, line_end = line_start[with_word], line_end[with_word]
    line_text = np.searchsorted(edges, line_start, "right") - 1
    again, _ = _repeats(line_text, hash_runs(data, line_start, line_end))

    start = whole_windows(found.first, REPEAT_WINDOW)
    _, shared = _repeats(word_text[start], window_hashes(found.hash, REPEAT_WINDOW)[start])
    repeated = covered(start[shared], start[shared] + REPEAT_WINDOW, len(found.hash))
    known, _ = _repeats(word_text, found.hash)
    marked = (symbols | listed("!"))[data[found.end - 1]]

    def of_words(flags: np.ndarray) -> np.ndarray:
        return np.bincount(word_text[flags], minlength=number)

    counts = (
        np.diff(found.first),
        of_bytes(points & ~blanks),
        of_bytes(symbols[data]),
        np.bincount(line_text, minlength=number),
        np.bincount(line_text[again], minlength=number),
        of_words(repeated),
        of_words(~known),
        of_bytes((data >= 0x41) & (data <= 0x5A)),
        of_bytes((data >= 0x30) & (data <= 0x39)),
        of_bytes(data == 0x21),
        of_words(marked),
    )
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in counts], COUNTS)


def statistics(text: str) -> Column:
    """A struct of all ``COUNTS`` of a text column; a null text has zeros."""
    return text_function(count_texts, f"struct<{','.join(f'{name}:long' for name in COUNTS)}>")(F.col(text))


def shares(counts: Column) -> dict[str, Column]:
    """Sizes and proportions that don't depend on a text's length."""

    def share(part: str, whole: str) -> Column:
        return counts[part] / F.greatest(counts[whole], F.lit(1))

    return {
        "symbols": share("n_symbols", "word_chars"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "capitals": share("n_capitals", "word_chars"),
        "digits": share("n_digits", "word_chars"),
        "exclamations": share("n_exclamations", "n_words"),
        "marked_words": share("n_marked_words", "n_words"),
        "word_length": share("word_chars", "n_words"),
        "distinct_words": share("n_distinct", "n_words"),
    }
