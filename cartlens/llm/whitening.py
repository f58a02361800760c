"""Whiten embeddings: rotate them to their principal components and scale these to variance 1.

Every partition keeps the eigendecomposition of its scatter matrix and updates it with
one vector after another.  Such a centred rank-one update moves the eigenvalues to the
roots of a secular equation.  The partitions' spectra are then joined by further rank-one
updates, a few at a time.  One more pass over all vectors refines the components: the exact
covariance, seen from the joined components, is nearly diagonal and is solved once more
(Rayleigh-Ritz), which takes away the rounding errors of all updates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text import bound_batches
from cartlens.session import materialize, staging

#: Spectra that one task joins to one.
FAN_IN = 8
#: Differences up to this share of the largest eigenvalue are rounding errors.
ROUNDING = 8 * np.finfo(float).eps
#: Directions with less than this share of the largest variance have no spread to scale.
FLAT = 1e-12
STEPS = 60

SPECTRUM = "part long, n long, mean array<double>, values array<double>, vectors array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Differences pole - root for the roots of 1 + sum(weights / (poles - x)), a row per root.

    ``poles`` rise and ``weights`` are above 0, so one root lies behind each pole.  It is
    sought from the nearer of the two poles around it, which keeps small differences exact.
    Each step solves the equation with the two nearest poles exact and the others smooth.
    """
    n = len(poles)
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    behind = np.tri(n, dtype=bool)  # poles up to the root's own
    middle = (poles + ends) / 2
    upper = 1 + (weights / (poles - middle[:, None])).sum(axis=1) < 0  # root in the upper half
    origin = np.where(upper, ends, poles)
    gaps = poles - origin[:, None]
    left, right = poles - origin, ends - origin
    low, high = np.where(upper, left / 2 + right / 2, left), np.where(upper, right, left / 2 + right / 2)
    x = (low + high) / 2
    for _ in range(STEPS):
        apart = gaps - x[:, None]
        terms = weights / apart
        slopes = terms / apart
        value = 1 + terms.sum(axis=1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        below = np.where(behind, slopes, 0).sum(axis=1)
        above = slopes.sum(axis=1) - below
        a, b = left - x, right - x
        c = value - a * below - b * above
        p = (a + b) * value - a * b * (below + above)
        q = a * b * value
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        step = np.where(p <= 0, (p - root) / (2 * np.where(c == 0, 1, c)), 2 * q / np.where(p + root == 0, 1, p + root))
        settled = (value == 0) | (np.abs(step) <= ROUNDING * np.abs(x)) | (high - low <= ROUNDING * np.abs(x))
        if settled.all():
            break
        inside = (x + step > low) & (x + step < high)
        x = np.where(settled, x, np.where(inside, x + step, (low + high) / 2))
    return gaps - x[:, None]


@dataclass
class Spectrum:
    """Number and mean of some vectors, and the eigenvalues and eigenvectors of their scatter matrix."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def empty(dimensions: int) -> Spectrum:
        return Spectrum(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def update(self, weight: float, vector: np.ndarray) -> None:
        """Add ``weight`` times the outer product of ``vector`` to the scatter matrix."""
        z = (self.vectors.T @ vector) * np.sqrt(weight)
        size = float(z @ z)
        if size == 0 or not np.isfinite(size):
            return
        tolerance = ROUNDING * max(self.values[-1], size)
        self.merge_equal(z, tolerance)
        moved = np.flatnonzero(np.abs(z) * np.sqrt(size) > tolerance)  # the others keep their place
        if not len(moved):
            return
        poles, z = self.values[moved], z[moved]
        apart = secular_roots(poles, z * z)
        between = poles - poles[:, None]
        np.fill_diagonal(between, 1)
        # The update that has exactly these roots; its eigenvectors are orthogonal.
        z = np.copysign(np.sqrt(np.abs(np.prod(apart / between, axis=0))), z)
        turned = (z / apart).T
        turned /= np.linalg.norm(turned, axis=0)
        self.vectors[:, moved] = self.vectors[:, moved] @ turned
        self.values[moved] = poles - np.diagonal(apart)
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def merge_equal(self, z: np.ndarray, tolerance: float) -> None:
        """Turn the eigenvectors of each equal eigenvalue so that one of them takes all of ``z``."""
        cuts = np.flatnonzero(np.diff(self.values) > tolerance) + 1
        if len(cuts) + 1 == len(z):
            return
        for start, end in zip([0, *cuts], [*cuts, len(z)]):
            own = z[start:end]
            length = np.linalg.norm(own)
            if end - start < 2 or length == 0:
                continue
            mirror = own.copy()
            mirror[-1] += np.copysign(length, own[-1])
            mirror /= np.linalg.norm(mirror)
            part = self.vectors[:, start:end]
            part -= 2 * np.outer(part @ mirror, mirror)
            z[end - 1] = -np.copysign(length, own[-1])
            z[start:end - 1] = 0
            self.values[start:end] = self.values[end - 1]

    def add(self, vector: np.ndarray) -> None:
        """Take in one vector."""
        away = vector - self.mean
        self.update(self.n / (self.n + 1), away)
        self.n += 1
        self.mean = self.mean + away / self.n

    def join(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum."""
        n, away = self.n + other.n, other.mean - self.mean
        if not other.n:
            return
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.update(value, vector)
        self.update(self.n * other.n / n, away)
        self.n, self.mean = n, self.mean + away * (other.n / n)

    def row(self, part: int) -> pd.DataFrame:
        return pd.DataFrame({"part": [part], "n": [self.n], "mean": [self.mean], "values": [self.values],
                             "vectors": [self.vectors.ravel()]})

    @staticmethod
    def of(row: pd.Series) -> Spectrum:
        return Spectrum(int(row["n"]), np.array(row["mean"]), np.array(row["values"]),
                        np.array(row["vectors"]).reshape(len(row["mean"]), -1))


def matrix_of(batch: pa.RecordBatch) -> np.ndarray:
    """Vectors of a batch, a row each; none of their entries are null."""
    return np.asarray(batch["x"].flatten()).reshape(len(batch), -1) if len(batch) else np.zeros((0, 0), np.int64)


def joined_spectrum(vectors: DataFrame, dimensions: int) -> Spectrum:
    """Spectrum of all ``vectors`` (x), partition by partition and then joined in rounds."""
    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(dimensions)
        for batch in batches:
            for vector in matrix_of(batch).astype(float):
                found.add(vector)
        yield pa.RecordBatch.from_pandas(found.row(0), preserve_index=False)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = [Spectrum.of(row) for _, row in rows.sort_values("part").iterrows()]
        for other in others:
            first.join(other)
        return first.row(int(rows["part"].iloc[0]) // FAN_IN)

    spectra = materialize(vectors.mapInArrow(decompose, SPECTRUM).withColumn("part", F.spark_partition_id().cast("long")))
    last = spectra.agg(F.max("part")).first()[0] or 0
    while last > 0:
        spectra = materialize(spectra.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(join, SPECTRUM))
        last //= FAN_IN
    return Spectrum.of(spectra.toPandas().iloc[0])


def covariance(vectors: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of all ``vectors`` (x), centred exactly and then seen from the columns of ``basis``."""
    width = basis.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                seen = ((n * matrix_of(batch) - sums) / n) @ basis
                found += seen.T @ seen
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(width), pa.int32()), "products": found.tolist()})

    rows = vectors.mapInArrow(multiply, "row int, products array<double>").groupBy("row").agg(
        *(F.sum(F.get("products", F.lit(k))).alias(str(k)) for k in range(width))).toPandas()
    return rows.sort_values("row").drop(columns="row").to_numpy() / n


def fixed_point(embedding: Column, scale: int, shift: int) -> Column:
    """Entries as whole numbers: floor(scale * entry) + shift."""
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("long"))


def usable(embedding: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    return F.coalesce((F.size(embedding) > 0) & F.forall(embedding, lambda c: F.coalesce(
        F.abs(c.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def whiten(embeddings: DataFrame, components: int = 32, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Whitened coordinates of all vectors (vec_id, embedding): one row per vector and component.

    Columns: vec_id, component (from 1, by falling variance), n (vectors), deviation (squared
    distance from the mean, times n squared; null beyond 64 bits), whitened, explained (share of
    the total variance) and identity_error (how far the covariance of the result is from the identity).

    Vectors are compared as whole numbers, so that their sums are exact.  Null and empty
    vectors and those with null or non-finite entries are left out, and so are those of another
    length than most.  Directions without spread have no component: a single vector, or
    copies of one, give no rows.  Rows that share a vec_id all count.
    """
    bound_batches()
    good = embeddings.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), fixed_point(F.col("embedding"), scale, shift).alias("x"))
    lengths = good.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    dimensions = lengths["length"] if lengths else 1
    vectors = good.where(F.size("x") == dimensions)
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not lengths:
        return embeddings.sparkSession.createDataFrame([], result)
    totals = vectors.agg(F.count("*").alias("n"), *(F.sum(F.get("x", F.lit(k))).alias(str(k)) for k in range(dimensions)))
    n, *sums = totals.first()
    sums = np.array(sums, np.int64)
    vectors_only = vectors.select("x")
    with staging(embeddings.sparkSession):
        basis = joined_spectrum(vectors_only, dimensions).vectors
    seen = covariance(vectors_only, n, sums, basis)
    variances, turn = np.linalg.eigh((seen + seen.T) / 2)
    order = np.argsort(-variances, kind="stable")
    kept = order[variances[order] > FLAT * max(variances.max(), FLAT)][:components]
    if not len(kept):
        return embeddings.sparkSession.createDataFrame([], result)
    whitening = basis @ turn[:, kept] / np.sqrt(variances[kept])
    error = float(np.abs(covariance(vectors_only, n, sums, whitening) - np.eye(len(kept))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                away = n * matrix_of(batch) - sums
                fits = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"], "deviation": pa.array((away * away).sum(axis=1), mask=~fits),
                    "whitened": ((away / n) @ whitening).tolist()})

    shares = F.array(*(F.lit(float(share)) for share in variances[kept] / np.trace(seen)))
    return (vectors.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")
            .select("vec_id", F.lit(n).alias("n"), "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.col("n").cast("long"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
