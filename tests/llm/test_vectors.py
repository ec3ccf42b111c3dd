"""Clusters and whitening of vectors against plain numpy."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from trapline.llm.centroids import NearestCentroid, first_centroids, fit_clusters, with_cluster
from trapline.llm.whitening import bidiagonalise, fit_whitening, with_components

ROW = "vec_id long, embedding array<double>, cluster string, component string"


def table(spark, rows, extra=()):
    """Vectors with columns named like the results, and rows that must go."""
    odd = [None, [], [1.0], [None] * len(rows[0]), [nan] * len(rows[0]), [inf] * len(rows[0])]
    return spark.createDataFrame([(i, [float(x) for x in r], "x", "y") for i, r in enumerate(rows)]
                                 + [(1000 + i, v, "x", "y") for i, v in enumerate(odd)] + list(extra), ROW)


@pytest.mark.parametrize("spread", [2, 1000])
def test_search_finds_the_nearest_centroid_and_the_first_of_ties(spread):
    random = np.random.default_rng(1)
    centroids, rows = random.integers(-spread, spread, (30, 3)), random.integers(-spread, spread, (500, 3))
    gaps = ((rows[:, None] - centroids) ** 2).sum(axis=2)
    cluster, distance = NearestCentroid(centroids).search(rows)
    assert (cluster == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


def test_clusters_match_plain_rounds(spark):
    random = np.random.default_rng(2)
    rows = random.normal(size=(300, 4)).round(3)
    rows[:40] = rows[0]
    df = table(spark, rows)
    start = first_centroids(df, 9, F.col("vec_id") % 50, dims=4, scale=10)
    x = np.floor(10 * rows).astype(int)
    centroids = x[sorted(range(300), key=lambda i: (i % 50, rows[i].tolist()))[:9]]
    assert (start == centroids).all()
    for _ in range(3):
        near = ((x[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([x[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else centroids[c]
                              for c in range(9)])
    gaps = ((x[:, None] - centroids) ** 2).sum(axis=2)
    fitted = fit_clusters(df, start, rounds=3, scale=10)
    assert (fitted.centroids == centroids).all() and sum(fitted.sizes) == 300
    assert sum(fitted.inertia) == gaps.min(axis=1).sum()
    out = sorted(with_cluster(df, fitted).collect())
    assert [tuple(r) for r in out] == list(zip(range(300), gaps.argmin(axis=1), gaps.min(axis=1)))


def test_no_usable_vectors(spark):
    df = table(spark, [[1.0, 2.0]]).where("vec_id >= 1000")
    start = first_centroids(df, 5, F.col("vec_id"), dims=2)
    assert start.shape == (0, 2)
    assert with_cluster(df, fit_clusters(df, start)).count() == 0
    assert fit_whitening(df.where("size(embedding) != 1")) == (None, 0.0)


@pytest.mark.parametrize("case", ["plain", "equal variances", "few directions", "far from zero"])
def test_bidiagonal_values_are_those_of_the_rows(case):
    random = np.random.default_rng(3)
    x = random.normal(size=(200, 7))
    if case == "equal variances":
        x = np.linalg.qr(x)[0]
    if case == "few directions":
        x[:, 3:] = x[:, :1]
    if case == "far from zero":
        x[:, 0] *= 1e5
    b, v = bidiagonalise(lambda w: np.append(x.T @ (x @ w), (x @ w) @ (x @ w)), 7, 7)
    assert np.allclose(v.T @ v, np.eye(7), atol=1e-12) and np.allclose(b, np.triu(np.tril(b, 1)))
    want = np.linalg.svd(x, compute_uv=False)
    assert np.allclose(np.linalg.svd(b, compute_uv=False), want, atol=1e-9 * want[0])


def test_whitened_rows_are_uncorrelated(spark):
    random = np.random.default_rng(4)
    x = 1_000_000 + np.floor(random.normal(size=(250, 6)) * [90, 70, 50, 30, 20, 0])
    x[:60] = x[0]
    df = table(spark, x)
    model, error = fit_whitening(df, components=4)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert error < 1e-9 and model.n == 250 and model.sums == x.sum(axis=0).tolist()
    assert np.allclose(model.eigenvalues, values[::-1][:4], rtol=1e-9) and np.isclose(model.trace, values.sum())
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    out = with_components(df, model).orderBy("vec_id", "component").toPandas()
    got = out["whitened"].to_numpy().reshape(250, 4)
    assert out["component"].tolist() == [1, 2, 3, 4] * 250
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-8)
    assert len(fit_whitening(df, components=9)[0].eigenvalues) == 5  # one dimension is constant
