import numpy as np
import pytest
from pyspark.sql import functions as F

from moodlake.llm import hard_negatives as mining
from moodlake.llm.eigen import leading_eigenpairs
from moodlake.llm.whitening import whiten

SCHEMA = "vec_id long, label int, embedding array<float>, score int"


def clustered(n, size, labels, seed):
    """Invented vectors around one centre per label; some vectors occur often, some rows have the label of others."""
    rng = np.random.default_rng(seed)
    label = rng.integers(0, labels, n)
    x = rng.normal(size=(labels, size))[label] + 0.7 * rng.normal(size=(n, size))
    x[: n // 3] = x[0]
    wrong = rng.random(n) < 0.2
    label[wrong] = (label[wrong] + 1) % labels
    return [(i, int(g), [float(c) for c in row], 1) for i, (g, row) in enumerate(zip(label, (x / size).astype(np.float32)))]


def brute_force_negatives(rows, is_anchor):
    ids = np.array([r[0] for r in rows])
    label = np.array([r[1] for r in rows])
    x = np.floor(256 * np.array([r[2] for r in rows])).astype(int)
    out = set()
    for a in np.flatnonzero([is_anchor(i) for i in ids]):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        order = order[order != a]
        other = order[label[order] != label[a]]
        for p in order[label[order] == label[a]][:5]:
            fits = other[(30 * score[p] <= 100 * score[other]) & (100 * score[other] <= 90 * score[p])][:10]
            out |= {(ids[a], ids[p], k + 1, ids[q], score[p], score[q]) for k, q in enumerate(fits)}
    return out


@pytest.mark.parametrize("size", [3, 20])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(mining, "BLOCK_ROWS", 100)
    monkeypatch.setattr(mining, "ANCHOR_BLOCK_VALUES", 400)
    rows = clustered(700, size, 4, size)
    got = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute_force_negatives(rows, lambda i: i % 10 == 0)


def test_pairs_above_a_threshold_are_complete():
    rng = np.random.default_rng(1)
    for magnitude in (3, 300, 10**8):
        a, r = (rng.integers(-magnitude, magnitude, (n, 30)) * (np.arange(30) < 12 + 18 * (rng.random((n, 1)) < 0.3)) for n in (20, 300))
        score = a @ r.T
        for least in (np.full(20, -magnitude), np.quantile(score, 0.9, axis=1).astype(int), score.max(1)):
            i, j, found = mining.above(a, r, least)
            assert set(zip(i, j, found)) == {(p, q, score[p, q]) for p, q in zip(*np.nonzero(score >= least[:, None]))}


def test_hard_negatives_of_odd_rows(spark):
    rows = [(0, 1, [1.0, 0.0], 1), (1, 1, [1.0, 0.1], 1), (1, 1, [1.0, 0.1], 1), (2, 2, [0.5], 1), (3, 2, [0.5, float("nan")], 1),
            (4, None, [0.5, 0.0], 1), (5, 2, None, 1), (6, 2, [0.5, None], 1), (None, 2, [0.5, 0.0], 1), (7, 2, [], 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in mining.hard_negatives(vectors, F.col("vec_id") == 0).collect()}
    assert got == {(0, 1, 1, 2, 65536, 32768)}
    assert mining.hard_negatives(vectors.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("size, equal", [(1, False), (5, False), (40, False), (40, True)])
def test_leading_eigenpairs(size, equal):
    rng = np.random.default_rng(size)
    x = rng.normal(size=(2000, size)) * (1 if equal else np.linspace(1, 2, size))
    matrix = np.eye(size) if equal else x.T @ x / 2000
    values, vectors = leading_eigenpairs(lambda block: matrix @ block, size, 8)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_whitening_equals_a_full_decomposition(spark):
    rows = clustered(600, 12, 5, 3)
    odd = [(900, 1, None, 1), (901, 1, [1.0] * 11 + [None], 1), (902, 1, [float("inf")] * 12, 1), (903, 1, [1.0] * 3, 1)]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA)).toPandas()
    x = np.floor(1024 * np.array([r[2] for r in rows])).astype(int) + 100_000
    n = len(x)
    apart = n * x - x.sum(0)
    values, axes = np.linalg.eigh((apart / n).T @ (apart / n) / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = apart / n @ axes[:, :8] / np.sqrt(values[:8])
    white = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert white.shape == want.shape
    assert np.allclose(white * np.sign((white * want).sum(0)), want, atol=1e-9)
    first = got[got.component == 1].sort_values("vec_id")
    assert first.deviation.tolist() == (apart**2).sum(1).tolist() and set(got.n) == {n}
    assert np.allclose(got.drop_duplicates("component").sort_values("component").explained, values[:8] / values.sum())
    assert got.identity_error.max() < 1e-12


def test_whitening_without_variance_gives_no_rows(spark):
    same = [(i, 0, [1.0, 2.0], 1) for i in range(5)]
    assert whiten(spark.createDataFrame(same, SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    flat = [(i, 0, [float(i), 2.0, 3.0], 1) for i in range(5)]
    assert {r.component for r in whiten(spark.createDataFrame(flat, SCHEMA)).collect()} == {1}
