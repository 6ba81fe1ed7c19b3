import hashlib
import random

from pyspark.sql import functions as F

from placestat.llm.manifest import FANOUT, fold, leaf_digest, manifest


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grown(leaves):
    """The last digest of a tree, and the siblings left and right of each leaf's way up."""
    ways, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for way, place in zip(ways, at, strict=True):
            run = place - place % FANOUT
            way.extend(("".join(level[run:place]), "".join(level[place + 1 : run + FANOUT])))
        at = [place // FANOUT for place in at]
        level = [digest(*level[run : run + FANOUT]) for run in range(0, len(level), FANOUT)]
    return level[0], ways


def expected(rows):
    groups = {}
    for key, group, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(*r))):
        groups.setdefault(group, []).append(leaf(key, group, text))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [grown(groups[name]) for name in names]
    root, tops = grown([top for top, _ in trees])
    return root, sorted((own, top, way + above) for name, (top, ways), above in zip(names, trees, tops, strict=True) for own, way in zip(groups[name], ways, strict=True))


def found(spark, rows, parts=5):
    frame = spark.createDataFrame([(*row, "x", "y") for row in rows], "key long, name string, text string, tree string, siblings string").repartition(parts)
    out, root = manifest(frame.withColumn("leaf", leaf_digest("key", "name", "text")), "leaf", "name", "key")
    out = out.withColumn("folded", fold(F.col("leaf"), F.col("siblings"))).withColumn("changed", fold(F.lit("0" * 64), F.col("siblings")))
    return root, out.collect()


def check(spark, rows):
    root, got = found(spark, rows)
    want = expected(rows)
    assert (root, sorted((r.leaf, r.subroot, r.siblings) for r in got)) == want
    assert all(r.folded == root != r.changed and r.tree == "x" for r in got)


def test_large_small_and_lone_groups(spark):
    rng = random.Random(4)
    rows = [(i, "large", f"text {i}") for i in range(300)] + [(i, f"é{i % 20}", None) for i in range(70)]
    rows += [(1, None, ""), (2, None, "b"), (7, "lone", "c"), (8, "", "empty name")]
    rng.shuffle(rows)
    check(spark, rows)


def test_repeated_rows_and_keys(spark):
    check(spark, [(1, "a", "same")] * 20 + [(1, "a", "other"), (None, "a", "no key"), (2, "a", "end")])


def test_one_row_and_none(spark):
    check(spark, [(1, "a", "b")])
    assert found(spark, []) == (None, [])
