"""Whitening embeddings: projecting them on the leading components of their covariance.

Every number c of a vector becomes the integer floor(1024 * c) + 100000, so sums are
exact. Spark adds up the sums of the dimensions first and then, with each vector
centred on the mean before it is multiplied, the covariance. Each task hands on one
sum, so only tables of the size dimensions x dimensions reach the driver.

There Householder reflections bring the covariance to tridiagonal form. Sturm counts,
which tell how many eigenvalues lie below a number, find the leading ones by bisection.
Inverse iteration gives their vectors; those of eigenvalues that lie close together are
kept orthogonal to each other. The components are then broadcast and all vectors
projected on them.

A vector is left out if it is null, holds a null, NaN or infinite entry or one whose
integer exceeds 2**53, or if it has another length than most (of equally frequent
lengths the greatest counts). Equal rows count as often as they occur. Directions in
which the vectors don't vary have no component, so there may be fewer than asked for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm.common import read_table

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
#: Eigenvalues closer than this share of the greatest form a cluster.
CLUSTER = 1e-3
EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors, their exact sums by dimension, and the components as columns of ``axes`` with their eigenvalues."""

    n: int
    sums: list[int]
    axes: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def integers(vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be used, and their integers row by row."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), dimensions), False)
    entries = vectors.filter(fits).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.floor(SCALE * entries)
        usable = (np.abs(scaled) < 2.0**53).all(axis=1)
    fits = fits.to_numpy(zero_copy_only=False).copy()
    fits[fits] = usable
    return fits, scaled[usable].astype(np.int64) + OFFSET


def exact_sums(x: np.ndarray) -> np.ndarray:
    """Sums by column as Python integers, taken in two halves that can't overflow."""
    return (x >> 27).sum(axis=0).astype(object) * (1 << 27) + (x & ((1 << 27) - 1)).sum(axis=0).astype(object)


def column_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of usable vectors and the exact sum of each dimension."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for d in pc.unique(pc.list_value_length(batch.column(0))).to_pylist():
                if d:
                    _, x = integers(batch.column(0), d)
                    sums[d] = sums.get(d, 0) + np.array([len(x), *exact_sums(x)], object)
        if sums:
            text = [",".join(map(str, s)) for s in sums.values()]
            yield pa.RecordBatch.from_pydict({"dimensions": pa.array(list(sums), pa.int32()), "sums": text})

    parts = vectors.mapInArrow(add, "dimensions int, sums string")
    places = parts.select("dimensions", F.posexplode(F.split("sums", ",")).alias("place", "sum"))
    totals = places.groupBy("dimensions", "place").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"))
    sizes = totals.where("place = 0 AND sum > 0").sort(F.desc("sum"), F.desc("dimensions")).first()
    if sizes is None:
        return 0, []
    rows = totals.where(F.col("dimensions") == sizes["dimensions"]).sort("place").collect()
    return int(rows[0]["sum"]), [int(r["sum"]) for r in rows[1:]]


def centred_products(vectors: DataFrame, mean: np.ndarray, axes: np.ndarray | None = None) -> np.ndarray:
    """The sum over all vectors of the products of their centred entries, or of their projections on ``axes``."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            centred = integers(batch.column(0), len(mean))[1] - mean
            if axes is not None:
                centred = centred @ axes
            total = total + centred.T @ centred
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "row": list(total)})

    parts = vectors.mapInArrow(add, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "value"))
    found = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    size = len(mean) if axes is None else axes.shape[1]
    total = np.zeros((size, size))
    total[found["i"].to_numpy(), found["j"].to_numpy()] = found["value"].to_numpy()
    return total


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and the orthogonal Q with matrix = Q T Q', by Householder reflections."""
    t, q = matrix.copy(), np.eye(len(matrix))
    for k in range(len(t) - 2):
        v = t[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        t[k + 1 :] -= 2 * np.outer(v, v @ t[k + 1 :])
        t[:, k + 1 :] -= 2 * np.outer(t[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(t).copy(), np.diag(t, -1).copy(), q


def sturm_counts(diagonal: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each number of ``at``."""
    tiny = np.finfo(float).tiny / EPS
    counts, pivot = np.zeros(len(at), int), np.ones(len(at))
    for d, squared in zip(diagonal, np.concatenate([[0.0], side**2])):
        pivot = d - at - squared / pivot
        pivot[np.abs(pivot) < tiny] = -tiny
        counts += pivot < 0
    return counts


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` greatest eigenvalues, falling, by bisection."""
    reach = np.abs(diagonal) + np.abs(np.append(side, 0)) + np.abs(np.insert(side, 0, 0))
    low, high = np.full(k, -reach.max()), np.full(k, reach.max() * (1 + EPS))
    rank = len(diagonal) - np.arange(k)  # so many eigenvalues lie at or below the wanted one
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = sturm_counts(diagonal, side, middle) < rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def eigenvectors(diagonal: np.ndarray, side: np.ndarray, eigenvalues: np.ndarray) -> np.ndarray:
    """Unit eigenvectors as columns, by inverse iteration."""
    t = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    size, random = np.abs(eigenvalues).max(), np.random.default_rng(0)
    found = np.zeros((len(t), len(eigenvalues)))
    for k, value in enumerate(eigenvalues):
        cluster = found[:, :k][:, np.abs(eigenvalues[:k] - value) <= CLUSTER * size]
        v = random.standard_normal(len(t))
        # A little beside the eigenvalue, as the matrix would be singular there.
        shifted = t - (value + 4 * EPS * size * (1 + cluster.shape[1])) * np.eye(len(t))
        for _ in range(5):
            v = np.linalg.solve(shifted, v)
            for _ in range(2):  # once more, for what rounding left
                v /= np.linalg.norm(v)
                v -= cluster @ (cluster.T @ v)
            v /= np.linalg.norm(v)
        found[:, k] = v
    return found


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` eigenvalues above rounding error, falling, and their unit eigenvectors as columns."""
    diagonal, side, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, side, min(k, len(covariance)))
    values = values[values > len(covariance) * EPS * max(values[0], 0)]
    return (values, q @ eigenvectors(diagonal, side, values)) if len(values) else (values, np.zeros((len(covariance), 0)))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the only column of ``vectors``; None if no vector can be used."""
    n, sums = column_sums(vectors)
    if not n:
        return None
    mean = np.array([s / n for s in sums])
    covariance = centred_products(vectors, mean) / n
    values, axes = leading_components(covariance, components)
    return Whitening(n, sums, axes, values, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    if not len(fitted.eigenvalues):
        return 0.0
    products = centred_products(vectors, fitted.mean, fitted.axes / np.sqrt(fitted.eigenvalues))
    return float(np.abs(products / fitted.n - np.eye(len(products))).max())


def whiten(df: DataFrame, fitted: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(key, deviation, whitened) for each row with a usable vector.

    ``deviation`` is the exact sum over the dimensions of (n * x - sum)^2 as a decimal,
    null from 10**38 on. ``whitened`` holds a number for each component.
    """
    model = df.sparkSession.sparkContext.broadcast((fitted.n, fitted.sums, fitted.mean, fitted.axes / np.sqrt(fitted.eigenvalues)))

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, mean, axes = model.value
        for batch in batches:
            fits, x = integers(batch.column(1), len(mean))
            # Exact in long where even the greatest possible sum fits, and in Python's integers elsewhere.
            widest = max((abs(n * int(edge) - s) for edges in (x.min(axis=0), x.max(axis=0)) for edge, s in zip(edges, sums)), default=0) if len(x) else 0
            kind = np.int64 if len(mean) * widest**2 < 1 << 63 and n * int(np.abs(x).max(initial=0)) < 1 << 63 else object
            far = x.astype(kind) * n - np.array(sums, kind)
            deviation = [str(d) if d < 10**38 else None for d in (far * far).sum(axis=1).tolist()]
            yield pa.RecordBatch.from_pydict({
                key: batch.column(0).filter(pa.array(fits)), "deviation": pa.array(deviation, pa.string()),
                "whitened": pa.array(list((x - mean) @ axes), pa.list_(pa.float64())),
            })

    kind = df.schema[key].dataType.simpleString()
    found = df.select(key, column).mapInArrow(project, f"`{key}` {kind}, deviation string, whitened array<double>")
    return found.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


REPORT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector and component: the whitened value, with the fit's figures beside it.

    A deviation that no longer fits a long is null.
    """
    table = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    vectors = table.select("embedding")
    fitted = fit_whitening(vectors)
    if fitted is None:
        return spark.createDataFrame([], REPORT)
    explained = F.array(*[F.lit(float(e / fitted.trace)) for e in fitted.eigenvalues]).cast("array<double>")
    rows = whiten(table, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", F.get(explained, "place").alias("explained"),
        F.lit(identity_error(vectors, fitted)).alias("identity_error"),
    )
