"""The corpus pipeline, stage by stage and as a whole, on made-up texts."""

from __future__ import annotations

import random

import pytest


import corpus_pipeline as pipeline

from .helpers import documents, random_text

EXTRA = ", piece_ids string, row int"


@pytest.fixture(scope="module")
def rng():
    return random.Random(11)


def good(rng, words=60):
    return " ".join(f"{rng.choice('bdfglmnprst')}{rng.choice('aeiou')}{rng.randrange(10**6)}" for _ in range(words))


def write_tables(spark, folder, texts):
    documents(spark, texts, EXTRA, ("x", 1)).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i, t in enumerate(texts) if not isinstance(t, tuple) and t and len(t) > 100]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", PASSAGE)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


PASSAGE = "which of these twelve words belong to the question that nobody should see before"


def test_all_stages_take_effect(spark, workdir, rng):
    base = good(rng)
    texts = [None, "", "too short", base, base, f"{base} end", f"{good(rng)} {PASSAGE} {good(rng)}", f"{good(rng)} mail ann@mail.example.com"]
    texts += [good(rng) for _ in range(12)] + ["spam " * 80]
    write_tables(spark, workdir, texts)
    rows = {r.doc_id: r for r in pipeline.run(spark, workdir).collect()}
    assert sorted(rows) == [3, 6, 7, *range(8, 20)]
    assert rows[3].text == base and PASSAGE not in rows[6].text and "ann@" not in rows[7].text and "@mail.example.com" in rows[7].text
    for row in rows.values():
        assert row.piece_ids and row.n_chars == len(row.text) and (row.lang, row.row) == ("en", 1)


def test_rows_that_share_an_id_stay_if_their_texts_differ(spark, rng):
    one, other, third = (good(rng) for _ in range(3))
    rows = [(1, one), (1, other), (1, other), (2, f"{one} more"), (None, third), (None, third), (None, other), (3, None), (3, None), (4, "")]
    kept = pipeline.keep_one_of_each_group(spark, documents(spark, rows, EXTRA, ("x", 1)), "")
    assert kept.columns == documents(spark, [], EXTRA).columns
    want = [(1, one), (1, other), (None, third), (3, None), (4, "")]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES], ids=[name for name, _ in pipeline.STAGES])
def test_each_stage_takes_empty_tables_and_odd_texts(spark, tmp_path_factory, rng, stage):
    folder = str(tmp_path_factory.mktemp("stage"))
    write_tables(spark, folder, [good(rng) for _ in range(5)])
    for rows in ([], [None, None, "", "", " \n", random_text(rng, 20_000)]):
        docs = documents(spark, rows, EXTRA, ("x", 1))
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns and found.count() <= len(rows)
        assert stage in (pipeline.keep_good, pipeline.keep_one_of_each_group) or found.count() == len(rows)
