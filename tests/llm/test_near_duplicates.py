import random

import numpy as np
import pytest

from placestat.llm import near_duplicates as near

from .helpers import LOWER, SPACED, documents, random_text


def shingles(text):
    words = SPACED.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(pairs):
    """Component by comparing all pairs of documents."""
    sets = [shingles(t) for _, t in pairs]
    group = list(range(len(pairs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(pairs, group, strict=True):
        least[g] = min(doc_id, least.get(g, doc_id))
    return sorted((d, len(s), least[g]) for (d, _), s, g in zip(pairs, sets, group, strict=True))


def edited(rng, text, share):
    return " ".join(f"x{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split(" "))


def sample():
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "One", "two words", "a b c d e"]
    line = random_text(rng, 30)
    for size in (4, 6, 8, 9, 10, 12, 14, 16, 18, 22, 40, 150):
        base = random_text(rng, size)
        texts += [base, base, base.upper(), f"{base} more", f"{base} and more", f"before {base}", f"{base}\n{line}"]
        texts += [edited(rng, base, share) for share in (0.01, 0.02, 0.03, 0.05) for _ in range(4)]
        texts += [base[: int(len(base) * cut)] for cut in (0.7, 0.8, 0.9)]
    chain = random_text(rng, 300).split()
    texts += [" ".join(chain[i * 12 : i * 12 + 120]) for i in range(15)]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("boundary", [None, 9])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, boundary):
    if boundary is not None:
        monkeypatch.setattr(near, "light_boundary", lambda counts: boundary)
    monkeypatch.setattr(near, "LIST_ROWS", 5)
    pairs = sample()
    got = near.near_duplicates(documents(spark, pairs, ", `set` int, key string", (1, "k")).repartition(3)).collect()
    assert sorted(map(tuple, got)) == expected(pairs)


def test_repeated_and_missing_ids_and_no_rows(spark):
    rows = [(None, "a b c"), (5, "a b c"), (7, "a b c"), (7, "other words"), (None, None), (None, "lonely")]
    got = near.near_duplicates(documents(spark, rows)).collect()
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(map(key, got)) == sorted(map(key, [(None, 1, 5), (5, 1, 5), (7, 1, 5), (7, 1, 7), (None, 0, None), (None, 1, None)]))
    assert near.near_duplicates(documents(spark, [])).count() == 0


def test_boundary_follows_the_length_of_lists():
    counts = np.zeros(1 << near.COUNTER_BITS, np.int64)
    counts[:1000] = 1
    short = near.light_boundary(counts)
    counts[:1000] = 500
    assert short < near.light_boundary(counts) <= near.MOST_LIGHT


def test_sets_with_only_a_common_passage_do_not_meet(spark):
    # Made-up lists: all 200 sets stand on 5 long ones, and each two neighbours on 20 of their own.
    rows = [(key, s, 146, 109, s, 200) for s in range(200) for key in range(5)]
    rows += [(1000 + s // 2 * 20 + i, s, 146, 109, s, 2) for s in range(200) for i in range(20)]
    placed = near.by_length(spark.createDataFrame(rows, "key long, set long, size long, rest long, root long, length long"))
    met = near.meetings(placed)
    assert met.count() <= 100 * 20
    assert sorted(map(tuple, near.sharing_enough(placed, met).collect())) == [(s + 1, s) for s in range(0, 200, 2)]
