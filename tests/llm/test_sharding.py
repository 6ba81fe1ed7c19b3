from collections import Counter, defaultdict

from placestat.llm.sharding import bounded_loads, place, ring


def test_counts_are_equal_and_slots_gapless(spark):
    rows = [(i, "x" * (i % 7), 0) for i in range(1003)] + [(None, None, 1), (None, None, 1), (5, "same id", 2), (5, "same id", 2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = place(frame.repartition(3), 24, ["doc_id", "text"]).collect()
    slots = defaultdict(list)
    for row in got:
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(rows) // 24, len(rows) // 24 + 1}
    assert Counter((r.doc_id, r.text) for r in got) == Counter((i, t) for i, t, _ in rows)
    assert place(frame.limit(0), 24, ["doc_id"]).count() == 0


def test_most_documents_stay_with_the_owner_of_their_arc():
    owners, counts = ring(10), [5] * (1 << 14)
    dealt = bounded_loads(counts, owners, 10)
    assert sum(stop - start for _, start, stop, _, _ in dealt) == sum(counts)
    moved = sum(stop - start for arc, start, stop, shard, _ in dealt if shard != owners[arc])
    assert moved < 0.15 * sum(counts)


def test_one_more_shard_moves_few_documents():
    before, after = ring(10), ring(11)
    changed = [(a, b) for a, b in zip(before, after, strict=True) if a != b]
    assert {b for _, b in changed} == {10} and len(changed) < 0.2 * len(before)
