from fractions import Fraction

import numpy as np
import pytest

from sparecast.llm import queries, whitening

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, steps string, whitened string, n int"


def write(spark, folder, vectors):
    rows = [(n if n else None, v, 0, "s", "w", 1) for n, v in enumerate(vectors)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")


def test_eigenvectors_of_close_and_equal_eigenvalues():
    rng = np.random.default_rng(3)
    for values in ([9, 4, 1], [10, 10 + 1e-9, 10 + 3e-9, *range(11, 40)], [5, 5, 5, 1, 0, 0], [1e6, *(1 + 1e-3 * np.arange(60))], [0, 0], [7]):
        size = len(values)
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0].astype(np.longdouble)
        for _ in range(2):
            turn = turn + turn @ (np.eye(size) - turn.T @ turn) / 2
        matrix = turn * np.array(values, np.longdouble) @ turn.T
        found, vectors = whitening.refined_eigenvectors((matrix + matrix.T) / 2)
        top = max(map(abs, values)) or 1
        assert np.abs(found - np.sort(values)[::-1]).max() < 1e-15 * top
        assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-16
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-15 * top
        for n, value in enumerate(found):
            others = np.delete(np.array(values, float), np.argsort(-np.array(values), kind="stable")[n])
            if len(others) and (gap := np.abs(others - float(value)).min() / top) > 1e-11:
                right = turn[:, np.argsort(-np.array(values), kind="stable")[n]]
                assert abs(abs(right @ vectors[:, n]) - 1) < 1e-15 / gap


def test_job_matches_numpy(spark, scratch):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40)) / 9).astype(np.float32).tolist()
    good += [good[0]] * 100
    write(spark, scratch, [*good, None, [NAN] * 40, [None] * 40, [INF] * 40, good[0][:39] + [-INF]])
    rows = queries.whitened_embeddings(spark, scratch).toPandas()
    steps = np.floor(64 * np.array(good, np.float32).astype(float)).astype(int) + 1_000_000
    n, sums = len(steps), steps.sum(0)
    centred = (n * steps - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ vectors[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    assert len(rows) == n * 32 and set(rows.n) == {n} and rows.component.max() == 32
    assert rows.identity_error.nunique() == 1 and rows.identity_error[0] < 1e-9
    for component, part in rows.groupby("component"):
        got = part.set_index(part.vec_id.fillna(0)).whitened.sort_index().to_numpy()
        sign = np.sign(got @ want[:, component - 1])
        assert np.allclose(got * sign, want[:, component - 1], atol=1e-8)
        assert np.allclose(part.explained, values[::-1][component - 1] / values.sum(), rtol=1e-9)
    deviation = rows.groupby(rows.vec_id.fillna(0)).deviation.first().sort_index()
    assert deviation.tolist() == [int(sum((Fraction(n * int(x) - int(s))) ** 2 for x, s in zip(v, sums))) for v in steps]


@pytest.mark.parametrize("vectors, components", [([], 0), ([None], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0], [2.0, 4.0]], 1), ([[0.5, 1.0]] * 5, 0)])
def test_directions_without_variance_have_no_component(spark, scratch, vectors, components):
    write(spark, scratch, vectors)
    rows = queries.whitened_embeddings(spark, scratch).collect()
    assert len(rows) == components * len(vectors)


def test_vectors_of_different_length_are_refused(spark):
    rows = spark.createDataFrame([([1.0, 2.0],), ([1.0],)], "v array<double>")
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whitening.fit(rows, "v")
