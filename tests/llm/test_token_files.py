import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from placestat.llm import token_files as files

from .helpers import documents, random_text

TRICKY = ["a", "B", "é", "ß", "٣", "7", " ", "  ", "\n", "\t", "\r\n", " ", " ", "́", ".", ",", "'s", "'", "ll", "-", '"', ")", "(", "中", "\U0001f600", "<|endoftext|>", "\x00"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def sample():
    rng = random.Random(8)
    texts = ["".join(rng.choice(TRICKY) for _ in range(rng.randrange(60))) for _ in range(400)]
    return [None, "", " ", *texts, random_text(rng, 30_000), None]


@pytest.mark.parametrize("bits", [False, True])
def test_files_give_the_ids_of_the_library_in_order(spark, workdir, definition, monkeypatch, bits):
    monkeypatch.setattr(files, "SEGMENT_IDS", 1000)
    monkeypatch.setattr(files, "BLOCK_IDS", 300)
    texts = sample()
    rows = [(None, "no id"), *enumerate(texts), (len(texts), "twice"), (len(texts), "twice")]
    files.write_token_files(documents(spark, rows, ", ids int", (1,)).repartition(4), f"{workdir}/t", definition, bits=bits)
    got = files.read_token_files(spark, f"{workdir}/t", bits).orderBy("start").collect()
    library, start = Tokenizer.from_str(definition), 0
    for (doc_id, text), row in zip(rows, got, strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.doc_id, row.start) == (doc_id, start)
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0], repr(text)
        start += len(ids)


def test_no_documents(spark, workdir, definition):
    files.write_token_files(documents(spark, []), f"{workdir}/t", definition)
    assert files.read_token_files(spark, f"{workdir}/t").count() == 0


@pytest.mark.parametrize("bits", [False, True])
def test_ranges_of_ids_come_from_their_blocks(bits):
    ids = np.random.default_rng(1).integers(0, 50_000, 200_001).astype(np.uint32)
    ids[70_000:140_000] = 0
    index, data = files.pack(ids, bits)
    assert [block["n_ids"] for block in index] == [65_536] * 3 + [3393]
    for start, stop in ((0, None), (5, 9), (65_000, 140_000), (200_000, 200_001), (7, 7)):
        assert (files.unpack(index, data, start, stop, bits) == ids[start:stop]).all()
    # The blocks before a range aren't touched.
    first = sum(index[0]["planes"])
    assert (files.unpack(index, bytes(first) + data[first:], 70_000, 80_000, bits) == 0).all()


def test_texts_are_cut_only_for_tokenizers_that_allow_it(definition):
    own = json.loads(definition)
    assert files.cuts_words(own)
    assert not files.cuts_words(own | {"added_tokens": [{"content": "a b"}]})
    assert not files.cuts_words(own | {"normalizer": {"type": "NFC"}})
    assert not files.cuts_words(own | {"pre_tokenizer": None})
