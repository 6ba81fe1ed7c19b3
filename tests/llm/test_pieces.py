import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from placestat.llm.pieces import decode_documents, decode_ids, default_model, document_pieces, encode_documents, encode_texts, encode_words, read_vocabulary

from .helpers import documents

LETTERS = "eeeetttaaooinn shrdlu   \n\tEA.,'0123456789-éüßñ 中文字\U0001f600𐍈\x00<s>"


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(default_model())


def sample():
    rng = random.Random(2)
    texts = ["".join(rng.choice(LETTERS) for _ in range(rng.randrange(200))) for _ in range(300)]
    texts += ["".join(rng.choice("ab ") for _ in range(40)) for _ in range(100)]
    texts += ["The quick brown fox jumps over the lazy dog.", "aaaaaaaaaaaaaaaaaaaaa", " " * 50, " lead", "trail  ", "</s><unk>", "x" * 5000]
    texts += ["Internationalisation of straightforward misunderstandings, naturellement", "", None, "é", "Ein Fußgängerübergang"]
    return texts


def test_ids_equal_the_library_and_decode_to_the_text(spark, vocabulary):
    texts = sample()
    frame = encode_documents(documents(spark, texts, ", decoded int", (1,)), vocabulary)
    rows = decode_documents(frame, vocabulary).orderBy("doc_id").collect()
    library = SentencePieceProcessor(model_file=default_model())
    for text, row in zip(texts, rows, strict=True):
        assert row.decoded == text
        assert row.piece_ids == (None if text is None else library.encode(text)), repr(text)


def test_no_texts(spark, vocabulary):
    assert encode_documents(documents(spark, []), vocabulary).count() == 0
    assert encode_documents(documents(spark, [None, None]), vocabulary).filter("piece_ids is null").count() == 2


def test_words_are_encoded_one_by_one(vocabulary):
    ids, first = encode_words(["▁the", "▁", "▁of"], vocabulary)
    assert [vocabulary.pieces[i] for i in ids] == [b" the", b" ", b" of"] and first.tolist() == [0, 1, 2, 3]


@pytest.mark.parametrize("texts", [["one two"], ["", "a"], [" two  blanks", None, "é"], ["a line of text"] * 2000, [""] * 3, [None]])
def test_texts_of_any_number_and_length_decode(vocabulary, texts):
    assert decode_ids(encode_texts(pa.array(texts, pa.string()), vocabulary), vocabulary).to_pylist() == texts


def test_the_query_has_every_document(spark, workdir):
    texts = ["short", "", None, " a blank before", *["a line of text"] * 500]
    documents(spark, texts).coalesce(1).write.parquet(f"{workdir}/documents.parquet")
    library = SentencePieceProcessor(model_file=default_model())
    rows = document_pieces(spark, workdir).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        ids = None if text is None else library.encode(text)
        assert (row.piece_ids, row.n_pieces, row.decodes_to_text) == (ids, len(ids or []), True)
