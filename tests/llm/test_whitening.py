import numpy as np
import pytest
from pyspark.sql import functions as F

from sitestream.llm import whitening

SCHEMA = "vec_id long, embedding array<long>"


def symmetric(values, seed=1):
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize("values", [
    np.linspace(1, 40, 40), 10.0 ** -np.arange(14), [5, 5, 5, 5], [3, 3, 3, 1, 1], [7, 0, 0, 0, 0, 0], [0, 0, 0], [2], [1 + 1e-9, 1, 0.5], -np.arange(6.0), [1e12, 1, 1e-3, 1],
])
def test_axes_are_eigenvectors(values):
    values = np.sort(np.array(values, dtype=float))[::-1]
    matrix = symmetric(values)
    found, axes = whitening.strongest_axes(matrix, len(values))
    scale = max(1e-300, np.abs(values).max())
    assert np.abs(found - np.linalg.eigvalsh(matrix)[::-1]).max() < 1e-13 * scale * len(values)
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ axes - axes * found).max() < 1e-13 * scale * len(values)


def test_axes_of_a_diagonal_matrix_and_of_a_part():
    found, axes = whitening.strongest_axes(np.diag([1.0, 9, 4]), 2)
    assert found.tolist() == [9, 4] and np.abs(axes).tolist() == [[0, 0], [1, 0], [0, 1]]
    matrix = symmetric(np.arange(1.0, 31))
    found, axes = whitening.strongest_axes(matrix, 3)
    assert np.allclose(found, [30, 29, 28]) and axes.shape == (30, 3)


def vectors(spark, n=700, size=12):
    draw = np.random.default_rng(3)
    rows = np.floor(draw.standard_normal((n, size)) @ np.diag(np.linspace(900, 40, size)) @ symmetric(np.ones(size), 5)).astype(int) + 100_000
    return rows, spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], SCHEMA).repartition(5)


def test_equals_numpy(spark):
    rows, table = vectors(spark)
    out = whitening.component_rows(table, 8).toPandas().sort_values(["component", "vec_id"])
    spread = np.cov(rows.T.astype(float), bias=True)
    values, axes = np.linalg.eigh(spread)
    assert len(out) == 8 * len(rows) and set(out.n) == {len(rows)} and out.identity_error.max() < 1e-9
    exact = [sum((len(rows) * int(x) - int(s)) ** 2 for x, s in zip(r, rows.sum(axis=0))) for r in rows]
    for k in range(1, 9):
        part = out[out.component == k]
        want = (rows - rows.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        assert np.allclose(part.whitened, want, atol=1e-8) or np.allclose(part.whitened, -want, atol=1e-8)
        assert np.allclose(part.explained, values[-k] / np.trace(spread)) and part.deviation.tolist() == exact


def test_odd_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [-inf, 1.0]), (6, [3.0]), (7, []), (8, [5.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    kept = whitening.usable_vectors(table)
    assert sorted(r.vec_id for r in kept.collect()) == [1, 1, 8]
    white = whitening.whiten(kept.withColumn("whitened", F.lit("x")), whitening.fit(kept, 2)).collect()
    assert np.allclose(sorted(abs(r.whitened[0]) for r in white), [0.5**0.5, 0.5**0.5, 2**0.5]) and {len(r.whitened) for r in white} == {1}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [4, 5])], [(1, [4, 5]), (2, [4, 5])]])
def test_tables_without_variance(spark, rows):
    out = whitening.component_rows(spark.createDataFrame(rows, SCHEMA)).collect()
    vectors_left = [r for r in rows if r[1]]
    assert len(out) == 2 * len(vectors_left)
    assert all((r.whitened, r.explained, r.identity_error, r.deviation) == (None, 0, None, 0) for r in out)


def test_deviation_beyond_a_long_is_null(spark):
    table = spark.createDataFrame([(1, [0]), (2, [4 * 10**9])], SCHEMA)
    assert {r.deviation for r in whitening.component_rows(table).collect()} == {None}
    small = spark.createDataFrame([(1, [0]), (2, [10**9])], SCHEMA)
    assert {r.deviation for r in whitening.component_rows(small).collect()} == {10**18}
