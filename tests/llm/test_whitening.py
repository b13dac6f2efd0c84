import random

import numpy as np
from pyspark.sql import functions as F

from linkstash.llm.whitening import (ROOT_BITS, characteristic_residues, fit, in_steps, largest_roots, roots_above,
                                     whiten)

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_polynomial_modulo_a_prime():
    prime = 2 ** 31 - 1
    # (x - 2)(x - 3)(x + 1) for a matrix similar to the diagonal of 2, 3 and -1
    matrix = np.array([[2, 5, 1], [0, 3, 4], [0, 0, -1]], object)
    turn = np.array([[1, 0, 0], [2, 1, 0], [3, 4, 1]], object)
    back = np.array([[1, 0, 0], [-2, 1, 0], [5, -4, 1]], object)
    assert characteristic_residues(turn @ matrix @ back, prime) == [6, 1, prime - 4, 1]


def test_roots_are_counted_and_found():
    polynomial = [-36, 72, -47, 12, -1]  # -(x - 2)(x - 3)(x - 6)(x - 1)
    assert [roots_above(polynomial, p) for p in (0, 1, 2, 5, 6)] == [4, 3, 2, 1, 0]
    assert largest_roots(polynomial, 3, 12) == [r << ROOT_BITS for r in (6, 3, 2)]
    assert largest_roots([0, 0, 9, -6, 1], 4, 6) == [3 << ROOT_BITS] * 2  # x x (x - 3)(x - 3)


def test_whitened_vectors_equal_those_of_floating_point(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(300, 6)) * [3, 2, 1, 1, .5, .1]) @ draw.normal(size=(6, 6))
    vectors = np.vstack([vectors, vectors[:200]]).astype(np.float32)
    rows = [(i, v.tolist(), "old") for i, v in enumerate(vectors)]
    found = {r.vec_id: r for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    x = np.floor(vectors.astype(float) * 256)
    distinct = np.unique(x, axis=0)
    mean = distinct.mean(axis=0)
    values, axes = np.linalg.eigh((distinct - mean).T @ (distinct - mean) / len(distinct))
    expected = (x - mean) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[i].whitened for i in range(len(rows))])
    signs = np.sign((got * expected).sum(axis=0))
    assert np.abs(got - expected * signs).max() < 1e-9
    assert np.allclose(found[0].explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    assert found[0].n == len(distinct) and found[0].identity_error < 1e-9
    sums = distinct.sum(axis=0).astype(int).tolist()
    for i in (0, 7, 499):
        assert found[i].deviation == sum((len(distinct) * int(a) - s) ** 2 for a, s in zip(x[i], sums))


def test_equal_eigenvalues_and_wide_numbers(spark):
    far = 2 ** 40
    corners = [[a * far, b * far, c * 3] for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    model = fit(spark.createDataFrame([(c,) for c in corners], "x array<long>"), 3)
    assert model.eigenvalues == [16 * far ** 2, 16 * far ** 2, 16 * 9]
    axes = np.array(model.components)
    assert np.abs(axes @ axes.T - np.eye(3)).max() < 1e-15 and np.abs(axes[:2, 2]).max() < 1e-15


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, "a"), (2, [1.0, None], "a"), (3, [nan, 1.0], "a"), (4, [1.0, -inf], "a"), (5, [1.0], "a"),
            (None, [0.5, -0.0], None), (6, [0.5, 0.0], "b"), (6, [1e30, 0.0], "b"), (7, [], "b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = whiten(docs.filter("NOT vec_id <=> 6 OR embedding[0] = 0.5")).collect()
    assert sorted((r.vec_id or 0, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in found) == [
        (0, 1, 0, [], [], None), (6, 1, 0, [], [], None)]
    assert [len(r.whitened) for r in whiten(docs).collect()] == [1, 1, 1]
    assert whiten(docs.limit(0)).count() == 0
    assert docs.select(in_steps(F.col("embedding"))).filter("vec_id = 1").first()[0] is None
