"""Embedding whitening against a direct eigendecomposition."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from marketgraph.llm import whitening
from marketgraph.llm.whitening import rank_one_update, whiten


def test_rank_one_updates_build_the_spectrum():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(40, 12)) * np.linspace(0, 9, 12)
    rows[:, 4] = rows[:, 7]  # a direction without variance
    rows[20:] = rows[:20]  # repeated vectors
    values, vectors = np.zeros(12), np.eye(12)
    for row in rows:
        values, vectors = rank_one_update(values, vectors, row)
    scatter = rows.T @ rows
    assert np.allclose(values, np.linalg.eigvalsh(scatter), atol=1e-9 * values[-1])
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)
    assert np.allclose(vectors * values @ vectors.T, scatter, atol=1e-9 * values[-1])


def test_whitened_coordinates(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(90, 6)) * [5, 4, 3, 2, 1, 0.5]).tolist()
    rows = list(enumerate(good)) + [(200 + i, good[0]) for i in range(30)]
    odd = [(300, None), (301, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (302, [float("nan")] * 6), (303, [float("inf")] * 6),
           (304, []), (305, [1.0, 2.0]), (306, [1e30] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("x", F.lit(1))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # several partitions, whose spectra have to be combined
    try:
        found = whiten(table, components=4).collect()
    finally:
        spark.conf.set(coalesce, "true")
    assert len(found) == 4 * len(rows)

    x = {i: np.floor(np.array(v) * 64).astype(int) + 1_000_000 for i, v in rows}
    fit = np.unique(list(x.values()), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    signs = {}
    for r in found:
        k = r["component"] - 1
        expected = (x[r["vec_id"]] - sums / n) @ vectors[:, k] / np.sqrt(values[k])
        sign = signs.setdefault(k, np.sign(expected * r["whitened"]))
        assert abs(r["whitened"] - sign * expected) < 1e-8
        assert abs(r["explained"] - values[k] / values.sum()) < 1e-9
        assert (r["n"], r["deviation"]) == (n, int(((n * x[r["vec_id"]] - sums) ** 2).sum()))
        assert r["identity_error"] < 1e-9


def test_too_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten(table).collect() == []
    assert whiten(table.limit(0)).collect() == []
