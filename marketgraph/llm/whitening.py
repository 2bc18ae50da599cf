"""Whitening embeddings by an incremental eigendecomposition.

Vectors are scaled to integers, so counts, sums and deviations are exact. Every
partition builds the spectrum of its centred vectors by rank-one updates: each
update solves a secular equation for the new eigenvalues, after deflating
directions that it leaves alone. A block of vectors first shrinks to its
triangular factor, which has the same scatter in as many rows as there are
dimensions. The spectra of partitions are combined in a tree, again by rank-one
updates. A last pass over all vectors projects their covariance onto the
combined eigenvectors and solves that small problem (Rayleigh-Ritz), which
brings the result to double precision.

Only sums, spectra and projections reach the driver: their size depends on the
number of dimensions, not on the number of vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.session import scratch_dir

SCALE = 64
OFFSET = 1_000_000
FAN_IN = 32
_EPS = np.finfo(float).eps


def _secular_roots(values: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(squares / (values - x))``, one right of each value, as (nearest value, distance from it).

    ``values`` ascend strictly and ``squares`` are positive. Distances from the
    nearest value keep full relative precision where a root lies close to it.
    """
    gaps = np.append(np.diff(values), squares.sum())
    middle = values + gaps / 2
    at_middle = 1 + (squares / (values - middle[:, None])).sum(axis=1)
    right = (at_middle < 0) & (np.arange(len(values)) < len(values) - 1)
    origin = np.arange(len(values)) + right
    apart = values - values[origin][:, None]
    low, high = np.where(right, -gaps / 2, 0.0), np.where(right, 0.0, np.where(at_middle < 0, gaps, gaps / 2))
    for _ in range(80):
        half = (low + high) / 2
        with np.errstate(divide="ignore"):
            above = 1 + (squares / (apart - half[:, None])).sum(axis=1) > 0
        low, high = np.where(above, low, half), np.where(above, half, high)
    return origin, np.where(right, low, high)


def rank_one_update(values: np.ndarray, vectors: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) after adding ``new new'`` to the matrix they describe."""
    z = vectors.T @ new
    size = max(abs(values[-1]), z @ z)
    if not size:
        return values, vectors
    vectors = vectors.copy()
    # Deflation: of two equal eigenvalues, a rotation leaves the update in the second one only.
    for i in np.flatnonzero(np.diff(values) <= 8 * _EPS * size):
        length = np.hypot(z[i], z[i + 1])
        if length:
            c, s = z[i + 1] / length, z[i] / length
            z[i], z[i + 1] = 0.0, length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
    # Deflation: an eigenvector that the update hardly touches stays as it is.
    touched = np.flatnonzero(np.abs(z) > _EPS * np.sqrt(size))
    if not len(touched):
        return values, vectors
    old, part = values[touched], z[touched]
    origin, distance = _secular_roots(old, part * part)
    # Distances of every old value (rows) to every root (columns), without cancellation.
    gap = (old[:, None] - old[origin]) - distance
    # The update that has exactly these roots, so that the eigenvectors are orthogonal to working precision.
    apart = old[:, None] - old
    np.fill_diagonal(apart, -1.0)
    exact = np.sqrt(np.abs(np.prod(gap / apart, axis=1)))
    turn = np.copysign(exact, part)[:, None] / gap
    turn /= np.linalg.norm(turn, axis=0)
    values = values.copy()
    values[touched] = old[origin] + distance
    vectors[:, touched] = vectors[:, touched] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _add_rows(spectrum: tuple[np.ndarray, np.ndarray] | None, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum after a rank-one update with each row; None stands for the zero matrix."""
    size = rows.shape[1]
    values, vectors = spectrum or (np.zeros(size), np.eye(size))
    for row in rows:
        values, vectors = rank_one_update(values, vectors, row)
    return values, vectors


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


class _Centre:
    """Exact centring: ``count * x - sums`` in integers, divided by ``count`` at the end."""

    def __init__(self, count: int, sums: list[int]):
        self.count, self.sums = count, np.array(sums, np.int64)

    def exact(self, column: pa.ListArray) -> np.ndarray:
        return self.count * _matrix(column, len(self.sums)) - self.sums

    def __call__(self, column: pa.ListArray) -> np.ndarray:
        return self.exact(column) / self.count


def _spectra(fit: DataFrame, centre: _Centre, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of the centred vectors: one per partition, then combined ``FAN_IN`` at a time."""
    schema = "part long, vals array<double>, vecs array<double>"
    size = len(centre.sums)

    def row(part: int, spectrum) -> pa.Table:
        return pa.table({"part": [part], "vals": [spectrum[0]], "vecs": [spectrum[1].ravel()]})

    def start(batches):
        spectrum, part = None, 0
        for batch in batches:
            part = batch["part"][0].as_py() if len(batch) else part
            spectrum = _add_rows(spectrum, np.linalg.qr(centre(batch["x"]), mode="r")) if len(batch) else spectrum
        if spectrum is not None:
            yield from row(part, spectrum).to_batches()

    def combine(key, table):
        spectrum = None
        for values, vectors in zip(table["vals"].to_pylist(), table["vecs"].to_pylist()):
            scaled = np.sqrt(np.maximum(values, 0))[:, None] * np.array(vectors).reshape(size, size).T
            spectrum = _add_rows(spectrum, scaled) if spectrum else (np.array(values), np.array(vectors).reshape(size, size))
        return row(key[0].as_py(), spectrum)

    spark = fit.sparkSession
    fit.select(F.spark_partition_id().cast("long").alias("part"), "x").mapInArrow(start, schema).write.parquet(f"{path}/0")
    level = 0
    while (left := spark.read.parquet(f"{path}/{level}")).count() > 1:
        ranked = left.groupBy(F.floor(F.col("part") / FAN_IN).alias("branch")).applyInArrow(combine, schema)
        level += 1
        ranked.write.parquet(f"{path}/{level}")
    last = left.first()
    return np.array(last["vals"]), np.array(last["vecs"]).reshape(size, size)


def _projected_covariance(fit: DataFrame, centre: _Centre, basis: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors in the coordinates of ``basis``, summed over all partitions."""
    size = basis.shape[1]

    def project(batches):
        total = np.zeros((size, size))
        for batch in batches:
            inside = centre(batch["x"]) @ basis
            total += inside.T @ inside
        yield pa.RecordBatch.from_pydict({"place": np.arange(size * size), "value": total.ravel() / centre.count})

    rows = fit.select("x").mapInArrow(project, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    found = np.zeros(size * size)
    found[[r[0] for r in rows]] = [r[1] for r in rows]
    return found.reshape(size, size)


def scaled_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, x``: each whole, finite vector as integers ``floor(64 c) + 1000000``; other rows are left out.

    So are vectors with an entry of 10^12 or more, and vectors of another
    length than most have.
    """
    vector = F.col(vector_col)
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < 1e12)) & (F.size(vector) > 0)
    whole = embeddings.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).alias("id"),
        F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET).alias("x"))
    lengths = whole.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("x") == (lengths["length"] if lengths else 0))


def whiten(embeddings: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Coordinates of every vector along the first principal components, scaled to unit variance.

    One row per usable vector (see :func:`scaled_vectors`) and component:
    ``id_col, component, n, deviation, whitened, explained, identity_error``.
    The components are fitted on the distinct scaled vectors, ``n`` of them;
    ``deviation`` is the exact squared distance of ``n x`` from their sum (null
    beyond a long's range), ``explained`` the component's share of the variance,
    and ``identity_error`` the largest deviation of the fitted vectors' whitened
    covariance from the identity. Components without variance are left out, so
    fewer than two distinct vectors give no rows.
    """
    spark = embeddings.sparkSession
    folder = scratch_dir(spark, "whitening")
    schema = (f"{id_col} {embeddings.schema[id_col].dataType.simpleString()}, n long, deviation long, "
              "whitened array<double>")
    rows = scaled_vectors(embeddings, id_col, vector_col)
    rows.select("x").distinct().write.parquet(f"{folder}/fit")
    fit = spark.read.parquet(f"{folder}/fit")
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col"), F.count("col")).orderBy("pos").collect()
    shares, identity_error, basis = np.zeros(0), 0.0, np.zeros((len(sums), 0))
    centre = _Centre(sums[0][2] if sums else 0, [r[1] for r in sums])
    if centre.count > 1:
        _, basis = _spectra(fit, centre, f"{folder}/spectra")
        values, turn = np.linalg.eigh(_projected_covariance(fit, centre, basis))
        order = np.argsort(-values, kind="stable")
        order = order[values[order] > len(values) * _EPS * values.max()][:components]
        shares, basis = values[order] / values.sum(), basis @ turn[:, order] / np.sqrt(values[order])
        identity_error = float(np.abs(_projected_covariance(fit, centre, basis) - np.eye(len(order))).max())

    def project(batches):
        for batch in batches:
            exact = centre.exact(batch["x"])
            within = (exact.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array(np.full(len(batch), centre.count)),
                pa.array((exact * exact).sum(axis=1), mask=~within),
                pa.array(list(exact / centre.count @ basis), pa.list_(pa.float64())),
            ], names=[id_col, "n", "deviation", "whitened"])

    explained = F.array(*[F.lit(float(s)) for s in shares])
    return rows.mapInArrow(project, schema).select(
        id_col, "n", "deviation", F.posexplode("whitened").alias("_place", "whitened"),
    ).select(
        id_col, (F.col("_place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(explained, F.col("_place")).cast("double").alias("explained"), F.lit(identity_error).alias("identity_error"))
