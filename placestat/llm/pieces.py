"""Encoding text as SentencePiece vocabulary ids, and decoding it.

The different words of a batch are laid end to end and indexed by a suffix array.
A binary search for every piece of the vocabulary gives the places where it
occurs; these edges, ordered by position, are then relaxed: round by round, each
word has the piece of the best rank joined whose two parts are complete, until
none is left.  That gives the segmentation of a byte-pair vocabulary.

Characters that no piece has are encoded as bytes.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placestat.llm.tables import table
from placestat.llm.words import lists, ranges, text_bytes, text_function

#: Stands for a blank in pieces.
BLANK = "▁"
#: Texts encoded at once, in bytes.
BATCH_BYTES = 4 << 20
#: After so many rounds, long words have more than one join made at a time.
MANY_ROUNDS = 20
#: Characters of different words that are indexed at once.
INDEXED_CHARACTERS = 1 << 19


@dataclass
class Vocabulary:
    """A byte-pair vocabulary; pieces of two characters or more come in order."""

    pieces: list[bytes]  # text of each id
    byte_ids: np.ndarray  # id of each byte value
    alphabet: np.ndarray  # sorted code points of all pieces
    letter_ids: np.ndarray  # id of each of them as a piece, or -1
    codes: np.ndarray  # characters of the longer pieces, as places in the alphabet from 1
    lengths: np.ndarray
    ids: np.ndarray
    rank: np.ndarray  # lower ranks are joined first
    between_words: bool  # whether a piece may reach over the begin of a word


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file of the byte-pair kind."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    texts, byte_ids, own = [], np.full(256, model.unk_id()), []
    for number in range(size):
        piece = model.id_to_piece(number)
        if model.is_byte(number):
            value = int(piece[3:5], 16)
            byte_ids[value] = number
            texts.append(bytes([value]))
        elif model.is_control(number) or model.is_unknown(number) or model.is_unused(number):
            texts.append(b"")
        else:
            texts.append(piece.replace(BLANK, " ").encode())
            own.append((piece, number, -model.get_score(number)))
    alphabet = np.unique([ord(c) for piece, _, _ in own for c in piece])
    letter_ids = np.full(len(alphabet), -1)
    for piece, number, _ in own:
        if len(piece) == 1:
            letter_ids[np.searchsorted(alphabet, ord(piece))] = number
    longer = [entry for entry in own if len(entry[0]) > 1]
    codes = np.zeros((len(longer), max((len(piece) for piece, _, _ in longer), default=1)), np.int32)
    for row, (piece, _, _) in zip(codes, longer, strict=True):
        row[: len(piece)] = np.searchsorted(alphabet, [ord(c) for c in piece]) + 1
    lengths, ids = (np.array([v[n] for v in ((len(p), i) for p, i, _ in longer)], np.int64) for n in (0, 1))
    rank = np.unique([r for _, _, r in longer], return_inverse=True)[1].astype(np.int64)
    between = any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece, _, _ in own)
    return Vocabulary(texts, byte_ids, alphabet, letter_ids, codes, lengths, ids, rank, between)


def packed(codes: np.ndarray, bits: int) -> np.ndarray:
    """Codes of the last axis, so many bits each, as one number that sorts like them."""
    out = np.zeros(codes.shape[:-1], np.uint64)
    for place in range(codes.shape[-1]):
        out = (out << np.uint64(bits)) | codes[..., place]
    return out


def occurrences(codes: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Where each longer piece occurs: positions and piece numbers, by position.

    Characters are numbered anew among those that occur, so that a key holds many
    of them.  Suffixes are sorted by their first key, and by the others only where
    they tie.
    """
    used = np.zeros(len(vocabulary.alphabet) + 1, bool)
    used[codes] = True
    used[0] = True
    new = np.where(used, np.cumsum(used) - 1, 0).astype(np.uint64)
    pieces = np.flatnonzero(used[vocabulary.codes].all(1))
    lengths = vocabulary.lengths[pieces]
    bits = max(1, int(new.max()).bit_length())
    step = 64 // bits
    columns = -(-int(lengths.max(initial=1)) // step)
    padded = np.concatenate((new[codes], np.zeros(columns * step, np.uint64)))
    key = packed(np.lib.stride_tricks.sliding_window_view(padded, step), bits)
    suffix = [key[column * step :][: len(codes)] for column in range(columns)]
    order = np.argsort(suffix[0])
    first = suffix[0][order]
    if columns > 1:
        same = first[1:] == first[:-1]
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
        at = order[tied]
        order[tied] = at[np.lexsort([column[at] for column in reversed(suffix)])]

    # The least and the greatest suffix that a piece can begin.
    wanted = np.zeros((len(pieces), columns * step), np.uint64)
    width = min(wanted.shape[1], vocabulary.codes.shape[1])
    wanted[:, :width] = new[vocabulary.codes[pieces, :width]]
    least = packed(wanted.reshape(-1, columns, step), bits)
    wanted[np.arange(columns * step) >= lengths[:, None]] = (1 << bits) - 1
    most = packed(wanted.reshape(-1, columns, step), bits)

    def place(key: np.ndarray, after: bool) -> np.ndarray:
        low, high = np.searchsorted(first, key[:, 0], "left"), np.searchsorted(first, key[:, 0], "right")
        short = lengths <= step
        low[short] = high[short] = (high if after else low)[short]
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            at = order[middle]
            smaller = np.full(len(open_), after)
            for column in reversed(range(1, columns)):
                mine, other = suffix[column][at], key[open_, column]
                smaller = (mine < other) | ((mine == other) & smaller)
            low[open_[smaller]] = middle[smaller] + 1
            high[open_[~smaller]] = middle[~smaller]
        return low

    begin = place(least, False)
    counts = place(most, True) - begin
    position = order[ranges(begin, counts)]
    piece = np.repeat(pieces, counts)
    by_position = np.argsort(position, kind="stable")
    return position[by_position], piece[by_position]


def segment(codes: np.ndarray, letters: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ids of the final pieces.

    ``letters`` has the ids of single characters, ``ends`` the places after each
    word.  In each round every word has its best join made: that of the least
    rank, and the leftmost of these.
    """
    start, piece = occurrences(codes, vocabulary)
    end, order = start + vocabulary.lengths[piece], vocabulary.rank[piece] * len(codes) + start
    begins, token, turn = np.ones(len(codes) + 1, bool), letters.copy(), 0
    while len(start):
        places = np.flatnonzero(begins)
        number = np.cumsum(begins) - 1
        parts = number[end] - number[start]
        ready = np.flatnonzero(parts == 2)
        if not len(ready):
            break
        word = np.searchsorted(ends, start[ready])
        first = np.flatnonzero(np.diff(word, prepend=-1))
        best = np.repeat(np.minimum.reduceat(order[ready], first), np.diff(np.append(first, len(ready)))) == order[ready]
        turn += 1
        if turn > MANY_ROUNDS:
            best |= unrivalled(start, end, order, len(codes))[ready]
        joined = ready[best]
        begins[places[number[start[joined]] + 1]] = False
        token[start[joined]] = vocabulary.ids[piece[joined]]
        left = begins[start] & begins[end]
        left[joined] = False
        start, end, order, piece = start[left], end[left], order[left], piece[left]
    found = np.flatnonzero(begins[:-1])
    return found, token[found]


def unrivalled(start: np.ndarray, end: np.ndarray, order: np.ndarray, count: int) -> np.ndarray:
    """Edges that come before all others they overlap with; they need not wait."""
    least = np.full(count + 1, np.iinfo(np.int64).max)
    length = end - start
    for place in range(int(length.max())):
        longer = length > place
        np.minimum.at(least, start[longer] + place, order[longer])
    out = np.ones(len(start), bool)
    for place in range(int(length.max())):
        longer = length > place
        out[longer] &= least[start[longer] + place] == order[longer]
    return out


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after another, and where each word's begin and the last end."""
    ends = np.cumsum([0, *map(len, words)])
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], INDEXED_CHARACTERS)), len(words)))
    ids, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        found, first = _encode_portion(words[a:b], vocabulary)
        ids.append(found)
        sizes.append(np.diff(first))
    return np.concatenate(ids), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))


def _encode_portion(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    place = np.minimum(np.searchsorted(vocabulary.alphabet, points), len(vocabulary.alphabet) - 1)
    known = vocabulary.alphabet[place] == points
    known[ends] = False
    start, ids = segment(np.where(known, place + 1, 0), np.where(known, vocabulary.letter_ids[place], -1), ends, vocabulary)
    word = np.searchsorted(ends, start)
    real = start != ends[word]
    start, ids, word = start[real], ids[real], word[real]
    # A character without a piece becomes its bytes.
    unknown = ids < 0
    point = points[start]
    size = np.where(unknown, 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000), 1)
    ids, word = np.repeat(ids, size), np.repeat(word, size)
    raw = point[unknown].tobytes().decode("utf-32-le").encode()
    ids[np.repeat(unknown, size)] = vocabulary.byte_ids[np.frombuffer(raw, np.uint8)]
    return ids, np.searchsorted(word, np.arange(len(words) + 1))


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The ids of each text, null for null; each different word is encoded once."""
    spaced = pc.replace_substring(texts, BLANK, " ")
    spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), spaced, pc.binary_join_element_wise(" ", spaced, ""))
    data, text_start = text_bytes(spaced)
    begins = np.zeros(len(data) + 1, bool)
    if not vocabulary.between_words:
        begins[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
    begins[text_start] = True
    begin = np.flatnonzero(begins)
    words = pa.LargeStringArray.from_buffers(len(begin) - 1, pa.py_buffer(begin), pa.py_buffer(data)).dictionary_encode()
    ids, first = encode_words([word.replace(" ", BLANK) for word in words.dictionary.to_pylist()], vocabulary)
    found = lists(pa.array(ids, pa.int32()), first).take(words.indices)
    ends = found.offsets.to_numpy()[np.searchsorted(begin, text_start)]
    missing = texts.is_null()
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32(), mask=np.append(missing.to_numpy(zero_copy_only=False), False)), found.flatten())


def decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The text of each list of ids, null for null."""
    parts = pa.array(vocabulary.pieces, pa.large_binary()).take(ids.flatten())
    size = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    first = np.concatenate(([0], np.cumsum(size)))
    joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(first), parts), pa.scalar(b"", pa.large_binary()))
    joined = pc.if_else(pc.starts_with(joined, " "), pc.binary_replace_slice(joined, 0, 1, b""), joined)
    joined = pc.if_else(ids.is_null(), pa.scalar(None, joined.type), joined)
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:  # lists that end within a character
        return pa.array([None if t is None else t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(documents: DataFrame, vocabulary: Vocabulary, text: str = "text", result: str = "piece_ids") -> DataFrame:
    """Add ``result`` (replaced if it exists): the ids of a text.

    An empty text has none; a null text has null.  Decoding gives the text back,
    but for the character that stands for blanks in pieces, which becomes one.
    """
    return documents.withColumn(result, text_function(lambda texts: encode_texts(texts, vocabulary), "array<int>", BATCH_BYTES)(F.col(text)))


def decode_documents(documents: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids", result: str = "decoded") -> DataFrame:
    """Add ``result`` (replaced if it exists): the text of a list of ids."""
    return documents.withColumn(result, F.arrow_udf(lambda lists: decode_ids(lists, vocabulary), "string", F.ArrowUDFType.SCALAR)(F.col(ids)))


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Per document: its piece ids, their number, and whether they decode to its text."""
    vocabulary = read_vocabulary(model or default_model())

    def encode(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, vocabulary)
        same = pc.equal(decode_ids(ids, vocabulary), texts.cast(pa.string()))
        return pa.StructArray.from_arrays([ids, pc.fill_null(same, True)], ["piece_ids", "decodes_to_text"])

    # One function gives both, so that no text is encoded twice.
    found = text_function(encode, "struct<piece_ids:array<int>,decodes_to_text:boolean>", BATCH_BYTES)("text").alias("found")
    found = table(spark, data_dir, "documents").select("doc_id", found)
    return found.select("doc_id", "found.piece_ids", F.coalesce(F.size("found.piece_ids"), F.lit(0)).cast("long").alias("n_pieces"), "found.decodes_to_text")
