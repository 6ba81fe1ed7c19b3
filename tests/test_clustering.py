"""Clustering against small NumPy computations."""

from __future__ import annotations

import numpy as np
import pytest
from placestat.operators import profiles as P
from placestat.plans import clustering as CL


def _points(spark, rows):
    return spark.createDataFrame(
        [(int(i), [float(x) for x in f]) for i, f in rows], "location_id bigint, features array<double>"
    )


def _numpy_lloyd(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    centres = x[:k].copy()
    prev = None
    labels = None
    for r in range(rounds):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        labels = d.argmin(axis=1)
        if prev is not None and (labels == prev).all():
            break
        prev = labels
        if r == rounds - 1:
            break
        for j in range(k):
            if (labels == j).any():
                centres[j] = x[labels == j].mean(axis=0)
    firsts = {}
    for i, lab in enumerate(labels):
        firsts.setdefault(lab, i)
    order = sorted(firsts, key=lambda lab: firsts[lab])
    remap = {lab: n for n, lab in enumerate(order)}
    return np.array([remap[lab] for lab in labels])


def _numpy_silhouette(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = np.zeros(len(x))
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    return out


def test_standardize_example(spark):
    cells = spark.createDataFrame(
        [(i + 1, 1, v, 1) for i, v in enumerate([0.0, 1.0, 4.0, 6.0])]
        + [(i + 1, 2, 5.0, 1) for i in range(4)],
        "location_id bigint, cause_id int, val double, n_rows bigint",
    )
    z = {(r["location_id"], r["cause_id"]): r["z"] for r in P.standardize(cells).collect()}
    assert [round(z[(i, 1)], 6) for i in range(1, 5)] == [-1.153113, -0.733799, 0.524142, 1.36277]
    assert all(z[(i, 2)] == 0.0 for i in range(1, 5))


def test_complete_cases_drop_incomplete(spark):
    cells = spark.createDataFrame(
        [(1, 10, 1.0, 1), (1, 20, 2.0, 1), (3, 10, 1.0, 1)],
        "location_id bigint, cause_id int, val double, n_rows bigint",
    )
    got = {r["location_id"]: (r["n_causes"], r["complete"]) for r in P.complete_cases(cells).collect()}
    assert got == {1: (2, True), 3: (1, False)}


def test_cluster_profile_rounds_half_even(spark):
    cells = spark.createDataFrame(
        [(1, 7, 0.0, 1), (2, 7, 1.0, 1), (3, 7, 1.0, 1), (4, 7, 2.0, 1), (5, 7, 2.0, 1), (6, 7, 3.0, 1)],
        "location_id bigint, cause_id int, val double, n_rows bigint",
    )
    assignment = spark.createDataFrame(
        [(1, 0), (2, 0), (3, 1), (4, 1), (5, 2), (6, 2)], "location_id bigint, cluster_id int"
    )
    got = {r["cluster_id"]: r["mean_val"] for r in CL.cluster_profile(cells, assignment).collect()}
    assert got == {0: 0.0, 1: 2.0, 2: 2.0}


def test_cluster_members_lists_ten(spark):
    assignment = spark.createDataFrame(
        [(i, 0 if i <= 10 else 1) for i in range(1, 22)], "location_id bigint, cluster_id int"
    )
    registry = spark.createDataFrame(
        [(i, f"P{i:02d} ") for i in range(1, 22)], "location_id bigint, location_name string"
    )
    got = {r["cluster_id"]: (r["n_members"], r["members"]) for r in CL.cluster_members(assignment, registry).collect()}
    assert got[0] == (10, ", ".join(f"P{i:02d} " for i in range(1, 11)))
    assert got[1] == (11, ", ".join(f"P{i:02d} " for i in range(11, 21)) + " ...")


def test_k_sweep_on_tables_matches_numpy(spark, sf001):
    sweep = {r["k"]: (r["inertia"], r["silhouette"]) for r in CL.k_sweep(spark, sf001).collect()}
    prof = CL.profiles(spark, sf001)
    rows = sorted(prof.points.collect(), key=lambda r: r["location_id"])
    x = np.array([r["features"] for r in rows])
    assert sorted(sweep) == [k for k in range(2, 11) if k < len(x)]
    for k, (inertia, sil) in sweep.items():
        labels = _numpy_lloyd(x, k)
        want_inertia = sum(((x[labels == c] - x[labels == c].mean(axis=0)) ** 2).sum() for c in set(labels))
        assert inertia == pytest.approx(want_inertia, rel=1e-9)
        assert sil == pytest.approx(_numpy_silhouette(x, labels).mean(), abs=1e-9)


def test_sampled_silhouette_is_exact_when_small(spark, sf001):
    row = CL.silhouette_sampled(spark, sf001).collect()[0]
    exact = [r["silhouette"] for r in CL.silhouette(spark, sf001).collect()]
    assert not row["sampled"] and row["n_scored"] == row["n_points"] == len(exact)
    assert row["mean_silhouette"] == pytest.approx(float(np.mean(exact)), abs=1e-12)
