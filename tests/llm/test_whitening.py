"""Whitened coordinates against NumPy on small made-up vectors."""

import numpy as np

from payscope.llm import whitening

VECTORS = "vec_id long, embedding array<float>, row string"


def test_coordinates_equal_a_local_computation(spark):
    rng = np.random.default_rng(8)
    points = np.round(1000 * rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 6))) + 50_000
    points[5:9] = points[4]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [None, [float("nan")] * 6, [None] + [1.0] * 5, [float("inf")] + [0.0] * 5]
    table = spark.createDataFrame(rows + [(9000 + i, v, "x") for i, v in enumerate(odd)] + [(9100, points[0, :2].tolist(), "x")], VECTORS)
    points = np.r_[points, [[*points[0, :2], 0, 0, 0, 0]]]
    got = whitening.whiten(table, 4).collect()
    n = len(points)
    apart = points - points.mean(0)
    values, directions = np.linalg.eigh(apart.T @ apart / n)
    want = apart @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found, place = np.zeros_like(want), {i: i for i in range(3000)} | {9100: 3000}
    for r in got:
        found[place[r.vec_id], r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-9 and abs(r.explained - values[-r.component] / values.sum()) < 1e-9
    assert len(got) == 4 * n
    assert np.allclose(found * np.sign(found[0] * want[0]), want, atol=1e-8)
    whole = [[int(x) for x in p] for p in points]
    sums = [sum(c) for c in zip(*whole)]
    exact = {i: sum((n * x - s) ** 2 for x, s in zip(whole[place[i]], sums)) for i in place}
    assert {r.vec_id: r.deviation for r in got} == exact


def test_tables_without_variance_have_no_components(spark):
    equal = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], ""), (3, None, "")], VECTORS)
    assert whitening.whiten(equal).isEmpty() and whitening.whiten(equal.limit(0)).isEmpty()
    assert whitening.whiten(equal.where("vec_id = 3")).isEmpty()
    line = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [2.0, 4.0], "")], VECTORS)
    assert {(r.vec_id, r.component, round(abs(r.whitened), 9)) for r in whitening.whiten(line).collect()} == {(1, 1, 1.0), (2, 1, 1.0)}
