"""Token ids of a corpus in compact files, written and read back.

Documents are sorted by id over all tasks and encoded; each document's ids end
with one of their own.  A file is a table of segments.  A segment holds the ids of
whole documents, cut into blocks of a fixed number of ids.  The bytes of a block are
shuffled into planes, the lowest byte of all ids first, then the next one, and each
plane is compressed with zstandard; high bytes, which vary little, shrink most.  Bits
can be shuffled in the same way.

Beside its data a segment keeps the index of its blocks (how many ids and how many
bytes in each plane), so that any range of ids is read without the blocks around it.

Only parts of a text that the tokenizer handles on their own are encoded, and each
different one once: see ``safe_cuts``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placestat.llm.tables import table
from placestat.llm.words import pieces, text_bytes
from placestat.session import new_work_dir

#: Ids in a block.
BLOCK_IDS = 1 << 16
#: A segment is closed by the document that fills it.
SEGMENT_IDS = 1 << 19
#: Texts encoded at once, in bytes.
BATCH_BYTES = 8 << 20
#: Different parts of texts that a task remembers.
KNOWN_PARTS = 1 << 20
#: Words encoded as one text.
JOINED_WORDS = 512
#: Follows the ids of every document.
END_ID = 0
LEVEL = 3

SEGMENT = "part int, start long, n_ids long, doc_ids array<long>, n_tokens array<int>, blocks array<struct<n_ids:int,planes:array<int>>>, data binary"


# -- blocks ----------------------------------------------------------------
def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The planes of a block from the lowest on; planes of zeros at the end are left out."""
    raw = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    planes = np.unpackbits(raw, axis=1, bitorder="little").T if bits else raw.T
    used = int(ids.max(initial=0)).bit_length()
    planes = planes[: used if bits else -(-used // 8)]
    return [(np.packbits(plane) if bits else plane).tobytes() for plane in planes]


def from_planes(planes: list[bytes], count: int, bits: bool = False) -> np.ndarray:
    if bits:
        rows = np.zeros((32, count), np.uint8)
        for row, plane in zip(rows, planes, strict=False):
            row[:] = np.unpackbits(np.frombuffer(plane, np.uint8), count=count)
        raw = np.packbits(rows.T, axis=1, bitorder="little")
    else:
        raw = np.zeros((count, 4), np.uint8)
        for column, plane in enumerate(planes):
            raw[:, column] = np.frombuffer(plane, np.uint8)
    return raw.reshape(-1).view("<u4")


def pack(ids: np.ndarray, bits: bool = False) -> tuple[list[dict], bytes]:
    """Compress ids in blocks; returns the index of the blocks and their data."""
    from zstandard import ZstdCompressor

    zstd, index, data = ZstdCompressor(level=LEVEL), [], []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at : at + BLOCK_IDS]
        done = [zstd.compress(plane) for plane in to_planes(block, bits)]
        index.append({"n_ids": len(block), "planes": [len(plane) for plane in done]})
        data += done
    return index, b"".join(data)


def unpack(index: list[dict], data: bytes, start: int = 0, stop: int | None = None, bits: bool = False) -> np.ndarray:
    """The ids ``start:stop`` of a segment; only blocks that hold some are read."""
    from zstandard import ZstdDecompressor

    zstd, out, first, at = ZstdDecompressor(), [np.zeros(0, "<u4")], 0, 0
    stop = sum(block["n_ids"] for block in index) if stop is None else stop
    for block in index:
        ends = np.cumsum([at, *block["planes"]])
        if first < stop and first + block["n_ids"] > start:
            planes = [zstd.decompress(data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            ids = from_planes(planes, block["n_ids"], bits)
            out.append(ids[max(0, start - first) : max(0, stop - first)])
        first, at = first + block["n_ids"], int(ends[-1])
    return np.concatenate(out)


# -- encoding --------------------------------------------------------------
def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 text at which byte-level tokenizers always begin a new word.

    These are: a blank before a visible character, punctuation after a letter, and a
    line break after either.
    """
    value = np.arange(256)
    letter = ((value | 0x20) >= 0x61) & ((value | 0x20) <= 0x7A)
    mark, line = np.isin(value, list(b'.,;:!?)"-')), np.isin(value, list(b"\n\r\t"))
    visible = ((value > 0x20) & (value < 0x7F)) | (value == 0xC3)
    # A bit for each rule; it holds where both sides have it.
    before = (value == 0x20) + 2 * letter + 4 * mark
    after = visible + 2 * (mark | line) + 4 * line
    rules = before.astype(np.uint8)[data[:-1]] & after.astype(np.uint8)[data[1:]]
    cut = np.zeros(len(data), bool)
    cut[1:] = rules > 1
    cut[:-1] |= (rules & 1).astype(bool)
    return cut


def cuts_words(definition: dict) -> bool:
    """Whether ``safe_cuts`` holds for a tokenizer: none of its own tokens is cut."""
    before = definition.get("pre_tokenizer") or {}
    own = [token["content"] for token in definition.get("added_tokens", [])]
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    return plain and not definition.get("normalizer") and not any(safe_cuts(np.frombuffer(text.encode(), np.uint8)).any() for text in own)


class Encoder:
    """Encodes Arrow texts; remembers the ids of parts it has seen."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        described = json.loads(definition)
        self.cut = cuts_words(described)
        # Bytes that each id stands for; byte-level vocabularies write one as a character.
        vocabulary = self.tokenizer.get_vocab()
        self.size = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.size[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in described.get("added_tokens", []):
            self.size[token["id"]] = len(token["content"].encode())
        self.forget()

    def forget(self) -> None:
        self.known, self.ids, self.first = pa.array([], pa.large_string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's begin and the last end."""
        data, text_start = text_bytes(texts)
        begins = np.zeros(len(data) + 1, bool)
        if self.cut and len(data):
            begins[:-1] = safe_cuts(data)
        begins[text_start] = True
        begin = np.flatnonzero(begins)
        parts = pa.LargeStringArray.from_buffers(len(begin) - 1, pa.py_buffer(begin), pa.py_buffer(data)).dictionary_encode()
        self.learn(parts.dictionary)
        number = pc.index_in(parts.dictionary, self.known).take(parts.indices)
        found = pa.LargeListArray.from_arrays(pa.array(self.first), pa.array(self.ids)).take(number)
        return found.flatten().to_numpy(), found.offsets.to_numpy()[np.searchsorted(begin, text_start)]

    def learn(self, parts: pa.Array) -> None:
        """Encode the parts that aren't known yet."""
        if len(self.known) > KNOWN_PARTS:
            self.forget()
        new = parts.filter(pc.invert(pc.is_in(parts, self.known)))
        # Words that begin with a blank are encoded many at once, as one text.
        alone = pc.invert(pc.match_substring_regex(new, "^ [!-~\u00c0-\u00ff]")) if self.cut else pa.array([True] * len(new), pa.bool_())
        words, others = new.filter(pc.invert(alone)), new.filter(alone)
        ends = np.cumsum(pc.binary_length(words).to_numpy())
        texts = words.to_pylist()
        joined = self.encode(["".join(texts[at : at + JOINED_WORDS]) for at in range(0, len(texts), JOINED_WORDS)])
        ids = np.fromiter(chain.from_iterable(joined), np.uint32)
        last = np.searchsorted(np.cumsum(self.size[ids]), ends) + 1
        single = self.encode(others.to_pylist())
        last = np.concatenate((last, len(ids) + np.cumsum(np.fromiter(map(len, single), np.int64, len(single)))))
        self.first = np.concatenate((self.first, self.first[-1] + last))
        self.ids = np.concatenate((self.ids, ids, np.fromiter(chain.from_iterable(single), np.uint32)))
        self.known = pa.concat_arrays([self.known, words, others])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


# -- Spark -----------------------------------------------------------------
def write_token_files(documents: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text", bits: bool = False) -> None:
    """Encode all documents and write them to a new folder in ascending order of id.

    ``tokenizer`` is a definition as the tokenizers library stores it (JSON text).
    A null or empty text has only the end id.  A missing id comes first; rows that
    share an id are ordered by a hash of their text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = Encoder(tokenizer), TaskContext.get()
        part, start, held, owners, sizes = task.partitionId() if task else 0, 0, [], [], []

        def segment() -> pa.RecordBatch:
            nonlocal start, held, owners, sizes
            ids = np.concatenate(held)
            index, data = pack(ids, bits)
            row = {"part": part, "start": start, "n_ids": len(ids), "doc_ids": owners, "n_tokens": sizes, "blocks": index, "data": data}
            start, held, owners, sizes = start + len(ids), [], [], []
            return pa.RecordBatch.from_pylist([row], kind)

        for batch in batches:
            for piece in pieces(batch.column(1), BATCH_BYTES):
                ids, first = encode(batch.column(1)[piece])
                size = np.diff(first) + 1
                ids = np.insert(ids, first[1:], END_ID)
                # Segments end with the documents that fill them.
                done = np.cumsum(size)
                names, at, begin = batch.column(0)[piece].to_pylist(), 0, 0
                while at < len(size):
                    room = SEGMENT_IDS - sum(map(len, held))
                    to = min(len(size), int(np.searchsorted(done, begin + room)) + 1)
                    held.append(ids[begin : done[to - 1]])
                    owners += names[at:to]
                    sizes += size[at:to].tolist()
                    at, begin = to, int(done[to - 1])
                    if sum(map(len, held)) >= SEGMENT_IDS:
                        yield segment()
        if owners:
            yield segment()

    block = pa.struct([("n_ids", pa.int32()), ("planes", pa.list_(pa.int32()))])
    types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(block), pa.binary()]
    kind = pa.schema(list(zip(("part", "start", "n_ids", "doc_ids", "n_tokens", "blocks", "data"), types, strict=True)))
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.orderBy("doc_id", F.xxhash64("text"))
    rows.mapInArrow(run, SEGMENT).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, bits: bool = False) -> DataFrame:
    """Per document: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it.  ``ids`` are little-endian
    unsigned 32-bit integers, as ``numpy.frombuffer`` reads them.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    # One row for each task that wrote.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = unpack(row["blocks"], row["data"], bits=bits)
                ends = np.cumsum([0, *row["n_tokens"]])
                buffers = [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)]
                values = pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, buffers)
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["first"]), values], ["doc_id", "start", "ids"])

    segments = segments.join(parts, "part").select((F.col("before") + F.col("start")).alias("first"), "doc_ids", "n_tokens", "blocks", "data")
    return segments.mapInArrow(run, "doc_id long, start long, ids binary")


def token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token ids, and tell from the files where each one lies."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = new_work_dir(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), path, definition)
    found = read_token_files(spark, path)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
