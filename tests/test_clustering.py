"""Similarity, encoders and clustering invariants."""

import itertools

import numpy as np
import pytest

from placeweave.operators import cluster_models

POI_SCHEMA = "poi_id long, categories array<string>"


def centred(d):
    """Doubly centred squared and plain distances, in a basis without the constant vector."""
    n = len(d)
    basis = np.linalg.qr(np.hstack([np.ones((n, 1)), np.eye(n)[:, 1:]]))[0][:, 1:]
    return -0.5 * basis.T @ d**2 @ basis, -0.5 * basis.T @ d @ basis


def test_poi_lookup_join_with_and_without_broadcast(spark):
    from placeweave.operators import pois

    coords = spark.createDataFrame([(1, 16.0, 48.0), (2, 16.1, 48.1), (3, 16.2, 48.2)], "poi_id long, lon double, lat double")
    enriched = spark.createDataFrame([(1, ["a"], 4.0), (3, ["b"], 2.0), (9, ["c"], 1.0)], "poi_id long, categories array<string>, review double")
    want = [(1, 16.0, 48.0, ["a"], 4.0), (3, 16.2, 48.2, ["b"], 2.0)]
    for bound in (None, 1, 10):
        got = sorted(tuple(r) for r in pois.poi_lookup_join(coords, enriched, bound).collect())
        assert got == want
    plan = pois.poi_lookup_join(coords, enriched, 10)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def brute_classical_mds(d, dim=2):
    """Classical MDS with Cailliez's constant, written out directly."""
    n = len(d)
    j = np.eye(n) - np.ones((n, n)) / n
    b1 = -0.5 * j @ (d**2) @ j
    b2 = -0.5 * j @ d @ j
    block = np.block([[np.zeros((n, n)), 2 * b1], [-np.eye(n), -4 * b2]])
    eig = np.linalg.eigvals(block)
    c = max(0.0, max(e.real for e in eig if abs(e.imag) < 1e-9))
    dc = d + c * (1 - np.eye(n))
    vals, vecs = np.linalg.eigh(-0.5 * j @ (dc**2) @ j)
    top = np.argsort(vals)[::-1][:dim]
    return vecs[:, top] * np.sqrt(np.maximum(vals[top], 0))


def test_cluster_counts_equal_brute_force(spark):
    """Cost and silhouette from all pairs of POIs; one best number."""
    rand = np.random.default_rng(3)
    kinds = [["a", "b"], ["c"], ["d", "e", "f"], []]
    sets = [sorted({*kinds[i % 4], *(["x"] if rand.random() < 0.3 else [])}) for i in range(40)]
    pois = spark.createDataFrame([(i, s) for i, s in enumerate(sets)], POI_SCHEMA)
    scores, assigned = cluster_models.compare_cluster_counts(pois)
    scores = {r.k: r for r in scores.collect()}
    groups = {}
    for r in assigned.collect():
        groups.setdefault(r.k, {})[r.poi_id] = r.cluster_id
    distinct = len(set(map(tuple, sets)))
    assert sorted(scores) == sorted(groups) == list(range(2, distinct + 1)) and sum(r.best for r in scores.values()) == 1
    names = sorted({n for s in sets for n in s})
    x = np.array([[float(n in s) for n in names] for s in sets])
    square = ((x[:, None] - x[None]) ** 2).sum(-1)
    for k, r in scores.items():
        own = np.array([groups[k][i] for i in range(40)])
        widths = []
        for i in range(40):
            means = {c: square[i, (own == c) & (np.arange(40) != i)].mean() if ((own == c) & (np.arange(40) != i)).any() else None for c in set(own)}
            a, b = means.pop(own[i]), min(v for v in means.values())
            widths.append(0.0 if a is None or a == b == 0 else (b - a) / max(a, b))
        assert r.silhouette == pytest.approx(np.mean(widths), abs=1e-9)
        assert r.cost == pytest.approx(sum(((x[own == c] - x[own == c].mean(0)) ** 2).sum() for c in set(own)), abs=1e-9)
        assert r.n_clusters == len(set(own))
    assert max(scores.values(), key=lambda r: (r.silhouette, -r.k)).best
