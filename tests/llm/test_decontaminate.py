import random

import pytest
from pyspark.sql import functions as F

from placestat.llm.decontaminate import find_leaks, without_leaks

from .helpers import LOWER, PLAIN, documents, random_text


def plain_words(text):
    return PLAIN.findall((text or "").translate(LOWER))


def expected(texts, items, window=10):
    out = []
    for text in texts:
        words, hit, found = plain_words(text), set(), set()
        for item_id, item in items:
            own = plain_words(item)
            size = min(window, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item_id)
        out.append((len(words), sorted(hit), sorted(str(i) for i in found if i is not None)))
    return out


@pytest.fixture(scope="module")
def case():
    rng = random.Random(5)
    items = [(i, random_text(rng, n)) for i, n in enumerate([3, 9, 10, 11, 30, 60, 1, 25])]
    items += [(7, "A second text under one id, with words of its own, long enough to fill a window"), (None, random_text(rng, 12)), (11, None), (12, ""), (13, items[4][1])]
    texts = [random_text(rng, n, 5000) for n in (0, 5, 50, 400, 3000)]
    for _, item in items:
        cut = rng.randrange(3)
        texts.append(f"{random_text(rng, 8)}{(item or '')[cut:].upper()} --- {random_text(rng, 8)}")
    texts += [items[5][1] * 3, items[5][1] * 3, None, "", "é–ü Ünï"]
    return items, texts


@pytest.mark.parametrize("block_bytes", [8 << 20, 200])
def test_leaks_equal_a_word_by_word_search(spark, case, block_bytes):
    items, texts = case
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_leaks(documents(spark, texts, ", Leaks int", (1,)), benchmark, block_bytes=block_bytes)
    got = []
    for row in found.orderBy("doc_id").collect():
        hit = [i for span in row.leaks["spans"] for i in range(span["start"], span["stop"])]
        got.append((row.leaks["n_words"], hit, row.leaks["items"]))
        if hit:
            kept = [w for i, w in enumerate(plain_words(row.text)) if i not in set(hit)]
            assert plain_words(row.leaks["rest"]) == kept
        else:
            assert row.leaks["rest"] is None
    assert got == expected(texts, items)


def test_empty_tables(spark, case):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(documents(spark, ["a b"]), none).first().leaks["items"] == []
    assert find_leaks(documents(spark, []), spark.createDataFrame(case[0], none.schema)).count() == 0


def test_passages_are_cut_and_columns_kept(spark):
    item = " ".join(f"question{i}" for i in range(12))
    clean = "nothing to see here"
    before = documents(spark, [f"Start. {item}! End", clean])
    after = without_leaks(before, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert after.columns == before.columns
    assert [r.text for r in after.orderBy("doc_id").collect()] == ["Start. ! End", clean]
    assert after.filter(F.length("text") != F.col("n_chars")).count() == 1
