"""Name resolution: overrides, gazetteer matching and the guarded update."""

from __future__ import annotations

import random

import pytest

from placestat.functions.text import fold_name
from placestat.operators.resolve import (
    containments,
    fuzzy_name_match,
    registry_code_changes,
    resolve_codes,
    shared_codes,
    unmatched_names,
)
from placestat.plans.resolution import DIM_LOCATION, UNMATCHED, run_code_resolution
from placestat.sources.warehouse import Warehouse
from placestat.sources.tables import read_table

ALIAS_SCHEMA = "code string, alias string, alias_kind string, priority int"
OVERRIDE_SCHEMA = "name string, code string"
REGISTRY_SCHEMA = "location_id bigint, location_name string, region string, iso3_code string"


def _names(spark, names):
    return spark.createDataFrame([(n,) for n in names], "location_name string")


def _match(spark, names, aliases):
    gaz = spark.createDataFrame(aliases, ALIAS_SCHEMA)
    rows = fuzzy_name_match(_names(spark, names), gaz).collect()
    return {r["location_name"]: (r["code"], r["method"], r["alias"]) for r in rows}


def test_exact_beats_partial(spark):
    got = _match(
        spark,
        ["Niger", "Nigeria", "Republic of Niger"],
        [("NGA", "Nigeria", "official", 1), ("NER", "Niger", "official", 1)],
    )
    assert got["Niger"] == ("NER", "exact", "Niger")
    assert got["Nigeria"] == ("NGA", "exact", "Nigeria")
    # Only 'Niger' is inside the longer name.
    assert got["Republic of Niger"] == ("NER", "contains", "Niger")


def test_case_accents_blanks_and_empty(spark):
    got = _match(
        spark,
        ["  CÔTE D'IVOIRE ", "", "   ", "Atlantis"],
        [("CIV", "Côte d'Ivoire", "official", 1), ("XXX", "", "formal", 2)],
    )
    assert got["  CÔTE D'IVOIRE "][:2] == ("CIV", "exact")
    assert got[""] == (None, None, None)
    assert got["   "] == (None, None, None)
    assert got["Atlantis"] == (None, None, None)


def test_ranking_priority_position_length_code(spark):
    got = _match(
        spark,
        ["Greater Tajikeca Region"],
        [
            ("AAA", "Tajikeca", "subdivision", 3),
            ("BBB", "Tajikeca", "official", 1),
            ("CCC", "Greater", "official", 1),
        ],
    )
    # Priority 1 candidates: 'Tajikeca' (position 8) and 'Greater' (position 0).
    assert got["Greater Tajikeca Region"] == ("CCC", "contains", "Greater")
    got = _match(spark, ["Zona"], [("ZZB", "Zona", "official", 1), ("ZZA", "zona", "official", 1)])
    assert got["Zona"] == ("ZZA", "exact", "zona")


def test_containments_match_brute_force(spark):
    rng = random.Random(3)
    alphabet = "abn"

    def word(lo, hi):
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(lo, hi)))

    shorts = [(i, word(1, 4)) for i in range(40)]
    longs = [(i, word(2, 12)) for i in range(40)]
    got = {
        (r["short_id"], r["long_id"]): r["position"]
        for r in containments(
            spark.createDataFrame(shorts, "short_id int, t string"),
            spark.createDataFrame(longs, "long_id int, s string"),
        ).collect()
    }
    want = {}
    for si, t in shorts:
        for li, s in longs:
            if len(t) < len(s) and t in s:
                want[(si, li)] = s.index(t)
    assert got == want


def _brute_force_best(names, aliases):
    """Best (code, method, alias) per name by comparing every pair."""
    folded_aliases = [(code, alias, prio, fold_name(alias)) for code, alias, _, prio in aliases]
    out = {}
    for n in names:
        nn = fold_name(n)
        best = None
        for code, alias, prio, na in folded_aliases:
            if not nn or not na:
                continue
            if nn == na:
                key = (0, prio, 0, len(na), code, alias)
            elif na in nn and len(na) < len(nn):
                key = (1, prio, nn.index(na), len(na), code, alias)
            elif nn in na and len(nn) < len(na):
                key = (1, prio, na.index(nn), len(na), code, alias)
            else:
                continue
            best = key if best is None or key < best else best
        out[n] = (None, None, None) if best is None else (
            best[4], "exact" if best[0] == 0 else "contains", best[5]
        )
    return out


def test_fuzzy_match_matches_brute_force(spark):
    rng = random.Random(11)
    syllables = ["ra", "to", "ni", "ger", "ia", "land", "mar", "vo"]

    def name():
        return "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))

    names = sorted({name().title() for _ in range(60)}) + ["  " + name().upper() + " "]
    aliases = [(f"C{i:02d}", name(), "official", rng.randint(1, 3)) for i in range(30)]
    got = _match(spark, names, aliases)
    want = _brute_force_best(names, aliases)
    for n in names:
        assert got[n] == want[n], n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fuzzy_match_on_tables_matches_brute_force(spark, request, folder):
    from placestat.plans import resolution

    data_dir = request.getfixturevalue(folder)
    names = [
        r[0]
        for r in read_table(spark, data_dir, "burden_rows").select("location_name").distinct().collect()
    ]
    aliases = [
        tuple(r)
        for r in read_table(spark, data_dir, "place_aliases")
        .select("code", "alias", "alias_kind", "priority")
        .collect()
    ]
    got = {
        r["location_name"]: (r["code"], r["method"], r["alias"])
        for r in resolution.fuzzy_name_match(spark, data_dir).collect()
    }
    assert set(got) == set(names)
    want = _brute_force_best([n for n in names if n is not None], aliases)
    for n, w in want.items():
        assert got[n] == w, n


def _resolution_inputs(spark, names):
    registry = spark.createDataFrame(
        [(i + 1, n, None, "old") for i, n in enumerate(names)], REGISTRY_SCHEMA
    )
    # Made-up override and gazetteer entries for the test.
    overrides = spark.createDataFrame(
        [("CÃ´te d'Ivoire", "CIV"), ("Côte d'Ivoire", "CIV")], OVERRIDE_SCHEMA
    )
    aliases = spark.createDataFrame(
        [("NER", "Niger", "official", 1), ("NGA", "Nigeria", "official", 1)], ALIAS_SCHEMA
    )
    return registry, overrides, aliases


def test_resolve_codes_override_first(spark):
    registry, overrides, aliases = _resolution_inputs(
        spark, ["Côte d'Ivoire", "CÃ´te d'Ivoire", "Niger", "Atlantis"]
    )
    got = {r["location_name"]: (r["iso3_code"], r["method"]) for r in resolve_codes(registry, overrides, aliases).collect()}
    assert got["Côte d'Ivoire"] == ("CIV", "override")
    assert got["CÃ´te d'Ivoire"] == ("CIV", "override")
    assert got["Niger"] == ("NER", "exact")
    assert got["Atlantis"] == (None, None)
    resolved = resolve_codes(registry, overrides, aliases)
    assert [r["location_name"] for r in unmatched_names(resolved).collect()] == ["Atlantis"]
    shared = shared_codes(resolved).collect()
    assert [(r["iso3_code"], r["location_ids"]) for r in shared] == [("CIV", [1, 2])]
    changes = registry_code_changes(registry, resolved).collect()
    assert len(changes) == 4


def test_one_unmatched_name_blocks_the_update(spark, workdir):
    registry, overrides, aliases = _resolution_inputs(spark, ["Niger", "Atlantis"])
    store = Warehouse(spark, workdir)
    store.replace(DIM_LOCATION, registry)
    res = run_code_resolution(store, overrides, aliases)
    assert not res.updated
    assert [r["location_name"] for r in store.read(UNMATCHED).collect()] == ["Atlantis"]
    assert sorted(r["iso3_code"] for r in store.read(DIM_LOCATION).collect()) == ["old", "old"]


def test_update_overwrites_every_code(spark, workdir):
    registry, overrides, aliases = _resolution_inputs(spark, ["Niger", "Côte d'Ivoire"])
    store = Warehouse(spark, workdir)
    store.replace(DIM_LOCATION, registry)
    res = run_code_resolution(store, overrides, aliases)
    assert res.updated
    rows = {r["location_name"]: r["iso3_code"] for r in store.read(DIM_LOCATION).collect()}
    assert rows == {"Niger": "NER", "Côte d'Ivoire": "CIV"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_resolve_codes_on_tables_matches_brute_force(spark, request, folder):
    from placestat.plans import resolution

    data_dir = request.getfixturevalue(folder)
    registry = read_table(spark, data_dir, "location_registry").collect()
    overrides = {
        r["name"]: r["code"] for r in read_table(spark, data_dir, "name_overrides").collect()
    }
    aliases = [
        tuple(r)
        for r in read_table(spark, data_dir, "place_aliases")
        .select("code", "alias", "alias_kind", "priority")
        .collect()
    ]
    fuzzy = _brute_force_best([r["location_name"] for r in registry], aliases)
    want = sorted(
        (
            r["location_id"],
            r["location_name"],
            *(
                (overrides[r["location_name"]], "override")
                if r["location_name"] in overrides
                else fuzzy[r["location_name"]][:2]
            ),
        )
        for r in registry
    )
    got = sorted(tuple(r) for r in resolution.resolve_codes(spark, data_dir).collect())
    assert got == want
