"""Whitened embeddings against plain numpy, with nulls, repeats, short vectors and flat directions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from auditflow.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def store(spark, folder, rows):
    spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


@pytest.mark.parametrize("values", [[9, 4, 1, 0.5, 0.1], [5, 5, 5, 1, 1], [3, 0, 0, 0, 0], [0] * 5, [1e12, 1, 1e-3, 1e-3, 0]])
def test_eigenvectors(values):
    basis, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))
    matrix = basis * np.array(values, dtype=float) @ basis.T
    found, vectors = whitening.eigen((matrix + matrix.T) / 2)
    scale = max(values) or 1
    assert found == pytest.approx(sorted(values, reverse=True), abs=1e-13 * scale)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(5), atol=1e-13)


def test_components_equal_a_plain_computation(spark, tmp_path):
    random = np.random.default_rng(2)
    mixed = random.normal(size=(300, 12)) @ random.normal(size=(12, 12)) / 5
    rows = [(k, [float(c) for c in v]) for k, v in enumerate(mixed.astype(np.float32))]
    rows += [rows[3], rows[3], (None, rows[4][1])]
    odd = [(900, None), (901, []), (902, [None, *rows[0][1][1:]]), (903, [math.nan] * 12), (904, [math.inf, *rows[0][1][1:]]), (905, [1.0, 2.0])]
    found = queries.whitened_embeddings(spark, store(spark, tmp_path, rows + odd)).toPandas()
    assert len(found) == 8 * len(rows) and set(found.component) == set(range(1, 9))

    x = np.array([[math.floor(1024 * c) + 100_000 for c in vector] for _, vector in rows], dtype=np.int64)
    apart = len(x) * x - x.sum(axis=0)
    centred = apart / len(x)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = centred @ vectors[:, :8] / np.sqrt(values[:8])
    for component, part in found[found.vec_id.notna() & (found.vec_id != 3)].groupby("component"):
        at = part.vec_id.astype(int).to_numpy()
        sign = np.sign((part.whitened * want[at, component - 1]).sum())
        assert np.allclose(part.whitened, sign * want[at, component - 1], atol=1e-9)
        assert np.allclose(part.explained, values[component - 1] / values.sum(), rtol=1e-9)
        assert list(part.deviation) == [int((apart[k] ** 2).sum()) for k in at]
    assert set(found.n) == {len(rows)} and found.identity_error.max() < 1e-9


def test_flat_and_missing_vectors(spark, tmp_path):
    flat = queries.whitened_embeddings(spark, store(spark, tmp_path / "flat", [(1, [0.5, 0.5]), (2, [0.5, 0.5])])).collect()
    assert len(flat) == 4 and {(r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in flat} == {(0, None, 0.0, 0.0)}
    one_way = queries.whitened_embeddings(spark, store(spark, tmp_path / "line", [(1, [0.0, 0.5]), (2, [1.0, 0.5])])).collect()
    assert sorted((r["component"], r["whitened"] and abs(r["whitened"]), r["explained"]) for r in one_way) == [(1, 1.0, 1.0)] * 2 + [(2, None, 0.0)] * 2
    assert queries.whitened_embeddings(spark, store(spark, tmp_path / "none", [(1, None)])).collect() == []


def test_large_numbers_stay_exact():
    model = whitening.Whitening(3, [2**40, 5], np.ones(2), np.eye(2))
    assert model.deviations(np.array([[2**20, 7]])) == [None]
    assert whitening.Whitening(3, [2**31, 5], np.ones(2), np.eye(2)).deviations(np.array([[1, 7]])) == [(3 - 2**31) ** 2 + 16**2]
