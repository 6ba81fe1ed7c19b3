import random

from placestat.llm.passages import remove_copied_passages

from .helpers import SPACED, documents, random_text


def expected(pairs, size=13):
    last = max(i for i, _ in pairs if i is not None) + 1
    first, out = {}, []
    split = [(last if i is None else i, SPACED.findall(t or "")) for i, t in pairs]
    for doc_id, words in split:
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            first[window] = min(doc_id, first.get(window, doc_id))
    for doc_id, words in split:
        gone = {j for i in range(len(words) - size + 1) if first[tuple(words[i : i + size])] < doc_id for j in range(i, i + size)}
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def sample():
    rng = random.Random(11)
    passages = [random_text(rng, n) for n in (12, 13, 14, 20, 40, 60, 200)]
    texts = [None, "", "few words", " ".join(["again"] * 60), " ".join(["again"] * 20)]
    for number in range(120):
        parts = [random_text(rng, rng.randrange(30), 10_000)]
        for _ in range(rng.randrange(4)):
            words = rng.choice(passages).split()
            cut = rng.randrange(len(words))
            parts += [" ".join(words[cut // 3 : len(words) - cut // 3]), random_text(rng, rng.randrange(9), 10_000)]
        texts.append(" \t".join(parts))
    rng.shuffle(texts)
    pairs = [(i // 2 * 2 if i % 10 == 0 else i, t) for i, t in enumerate(texts)]
    return [*pairs, (None, texts[4]), (None, passages[5]), (40, pairs[41][1]), (40, pairs[41][1])]


def test_removed_words_equal_a_window_by_window_search(spark):
    pairs = sample()
    frame = documents(spark, pairs, ", `Row` int, starts string, passages int", (1, "x", 2)).repartition(5)
    got = remove_copied_passages(frame)
    assert [c.lower() for c in got.columns if c != "passages"] == [c.lower() for c in frame.columns if c != "passages"]
    rows = [(r.passages["n_words"], r.passages["n_removed"], " ".join(SPACED.findall(r.text or ""))) for r in got.collect()]
    assert sorted(rows) == sorted(expected(pairs))


def test_batches_of_one_block_are_joined(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        test_removed_words_equal_a_window_by_window_search(spark)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert remove_copied_passages(documents(spark, [])).count() == 0
