import math
import random

import numpy as np
import pytest

from placestat.llm import vector_codes as codes

# ``rows`` is a column more than needed, named like one used inside.
COLUMNS = "vec_id long, embedding array<float>, label int, rows string"


def fitted(points, book, rounds):
    """Entries, errors and codebook by comparing every point with every entry."""
    for turn in range(rounds + 1):
        distance = ((points[:, None] - book) ** 2).sum(-1)
        entry = distance.argmin(1)
        if turn < rounds:
            book = np.array([points[entry == k].sum(0) // max(1, (entry == k).sum()) if (entry == k).any() else old for k, old in enumerate(book)])
    return entry, distance.min(1), book


@pytest.mark.parametrize(("rows", "spread"), [(1, 9), (5, 9), (300, 2), (3000, 40), (2000, 1e6)])
def test_trees_assign_like_a_full_comparison(rows, spread):
    rng = np.random.default_rng(rows)
    points = rng.normal(0, spread, (rows, 4)).astype(np.int64)
    points[: rows // 3] = points[0]  # a third are copies
    tree, book = codes.build_tree(points), points[:64]
    assert sorted(tree.order.tolist()) == list(range(rows))
    entry, error, final = fitted(points, book, 2)
    for _ in range(2):
        sums = codes.totals(tree, book)
        book = np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), book)
    assert (book == final).all()
    for got, want in zip(codes.codes(tree, book), (entry, error), strict=True):
        assert (got == want).all()


def vectors(spark, rows):
    return spark.createDataFrame([(*row, "k") for row in rows], COLUMNS)


def test_codes_of_a_table_equal_a_full_comparison(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)], i % 3) for i in range(400)]
    rows += [(i, rows[7][1], None) for i in range(400, 600)]  # copies without a label
    rng.shuffle(rows)
    odd = [(900, None, 1), (901, [None] * 8, 1), (902, [math.nan] * 8, 1), (903, [math.inf] + [0.0] * 7, 1), (904, [0.5, 0.5], 1)]
    frame, books = codes.compress(vectors(spark, rows + odd).repartition(3), parts=4, entries=16)
    got = {row.vec_id: (row.code, row.error) for row in frame.collect()}
    assert frame.columns == ["vec_id", "label", "rows", "code", "error"]
    assert got.pop(904) == (None, None)
    rows.sort()
    points = np.floor(np.array([row[1] for row in rows], np.float32) * 256).astype(np.int64).reshape(len(rows), 4, 2)
    parts = [fitted(points[:, part], points[:16, part], 2) for part in range(4)]
    assert (books == np.array([book for _, _, book in parts])).all()
    want = {row[0]: ("".join(f"{entry[i]:02x}" for entry, _, _ in parts), sum(int(error[i]) for _, error, _ in parts)) for i, row in enumerate(rows)}
    assert got == want


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [0.5] * 4, 1), (1, [0.5] * 4, 1), (None, [1.5] * 4, None)]
    frame, books = codes.compress(vectors(spark, rows), parts=2)
    assert books.shape == (2, 3, 2)
    assert sorted(row.code for row in frame.collect()) == ["0000", "0000", "0202"]
    frame, books = codes.compress(vectors(spark, []), parts=2)
    assert frame.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        codes.compress(vectors(spark, rows), parts=3)
