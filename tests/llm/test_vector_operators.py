"""Top products and whitening against numpy, on made-up vectors that include odd ones."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm.top_products import top_products
from blotter.llm.vectors import whole_vectors
from blotter.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x int, n string, row int, block int, length int"


@pytest.fixture(scope="module")
def arrays() -> list[tuple]:
    rng = np.random.default_rng(3)
    spread = rng.normal(size=(12, 12)) * np.linspace(1.5, 0.2, 12)
    vectors = [(v / 4).tolist() for v in rng.normal(size=(900, 12)) @ spread]
    vectors += [[c * f for c in vectors[k]] for k in range(30) for f in (1, 1, 1.01, 0.2, 5, 5.02)]  # copies, close ones, and lengths far apart
    vectors += [[0.0] * 12, [0.5, -0.25], []]
    odd = [None, [None] * 12, [math.nan, *[0.0] * 11], [math.inf, *[1.0] * 11]]
    return [(int(i), v, None, None, None, None, None, None) for i, v in enumerate(vectors + odd)]


def _whole(arrays: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    sound = [(i, v) for i, v, *_ in arrays if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    x = np.zeros((len(sound), 12), np.int64)
    for row, (_, v) in zip(x, sound):
        row[: len(v)] = np.floor(256 * np.array(v, np.float32).astype(float))
    return np.array([i for i, _ in sound]), x


def test_top_products_match_brute_force(spark, arrays):
    ids, x = _whole(arrays)
    expected = set()
    for q in np.flatnonzero(ids % 7 == 0):
        scores = x @ x[q]
        order = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        expected |= {(ids[q], rank + 1, ids[j], scores[j]) for rank, j in enumerate(order)}
    vectors = whole_vectors(spark.createDataFrame(arrays, SCHEMA).repartition(3), "embedding")
    found = [tuple(r) for r in top_products(vectors, F.col("vec_id") % 7 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_top_products_of_few_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, [3]), (1, [3]), (2, [1]), (3, [-1]), (None, [9])], "vec_id long, x array<long>")
    found = sorted(tuple(r) for r in top_products(rows, F.col("vec_id") == 1).collect())
    assert found == sorted(2 * [(1, 1, 2, 3), (1, 2, 3, -3)])
    assert top_products(rows.where("vec_id = 2"), F.lit(True)).isEmpty()
    assert top_products(rows.limit(0), F.lit(True)).isEmpty()


def test_whitening_matches_full_eigenvectors(spark, arrays):
    ids, x = _whole(arrays)
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(0)
    centred = different - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    whitened = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    rows = whiten(whole_vectors(spark.createDataFrame(arrays, SCHEMA).repartition(3), "embedding")).orderBy("vec_id", "component").toPandas()
    assert rows["vec_id"].tolist() == np.repeat(ids, 4).tolist() and set(rows["n"]) == {n}
    found = rows["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(found * np.sign((found * whitened).sum(0)), whitened, atol=1e-9)
    assert rows["deviation"].tolist() == np.repeat(((n * x - sums) ** 2).sum(1), 4).tolist()
    assert np.allclose(rows["explained"][:4], values[::-1][:4] / values.sum()) and rows["identity_error"].max() < 1e-9


def test_whitening_without_variance_has_no_rows(spark):
    rows = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, x array<long>")
    assert whiten(rows).isEmpty() and whiten(rows.limit(0)).isEmpty()
    one_direction = spark.createDataFrame([(1, [3, 4]), (None, [5, 4])], "vec_id long, x array<long>")
    assert [(r["vec_id"], abs(r["whitened"])) for r in whiten(one_direction).collect()] == [(1, 1.0), (None, 1.0)]


@pytest.mark.parametrize("spectrum", [np.linspace(1, 1.1, 80), np.geomspace(1e-9, 1e6, 80), np.r_[np.zeros(70), np.ones(6), 2, 3, 4, 5], np.r_[np.ones(79), 1e8]])
def test_filtered_iteration_converges_on_hard_spectra(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(80, 80)))[0]
    matrix = turn * spectrum @ turn.T
    vectors, values, _ = leading_eigenvectors(lambda q: matrix @ q, 80, 4, guard=12)
    assert np.allclose(values, np.sort(spectrum)[::-1][:4], rtol=1e-9, atol=1e-9 * spectrum.max())
    assert np.linalg.norm(matrix @ vectors - vectors * values) <= 1e-9 * spectrum.max()
