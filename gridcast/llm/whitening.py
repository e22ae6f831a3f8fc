"""PCA whitening of embeddings, with covariances from exact sums of squares.

Vectors are quantised to integers and each distinct one counts once.  For
every dimension and every sum of two dimensions the squares of the centred
values are added up, exactly; the variance of a sum less the variances of its
parts is twice their covariance.  Tasks hand on one total per pair, so the
driver sees numbers of dimensions only, never of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import run_dir, ship_package, write_and_reload

SCALE, SHIFT = 64, 1_000_000
#: Larger entries have no place in a 64-bit integer.
LARGEST_ENTRY = 2.0**56
#: Integers up to this size can be squared in pairs and added up over a part without overflow.
SMALL = 2**25
ROWS_AT_ONCE = 1024
WHITENED_SCHEMA = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


@dataclass
class Whitening:
    """What whitens vectors of one length: their count, centre and axes with their variances."""

    n: int
    near_mean: np.ndarray  # whole numbers next to the mean
    rest: np.ndarray  # n times the distance of the mean from them, exact
    axes: np.ndarray  # one column for each component
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened rows of ``x``; NaN on components without variance."""
        centred = (x - self.near_mean).astype(float) - np.array(self.rest / self.n, dtype=float)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, centred @ self.axes / np.sqrt(self.variances), np.nan)

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """Per row, the exact sum of squares of n times its distance from the mean."""
        y = x - self.near_mean
        if len(y) and (self.n * (int(np.abs(y).max()) + 1)) ** 2 * y.shape[1] >= 2**62:
            y = y.astype(object)
        away = self.n * y - self.rest.astype(y.dtype)
        return (away * away).sum(axis=1)


def _parts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and integer matrix of up to ``ROWS_AT_ONCE`` vectors of one length at a time."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for at in range(0, len(rows), ROWS_AT_ONCE):
            part = rows[at : at + ROWS_AT_ONCE]
            yield part, column.take(pa.array(part)).flatten().to_numpy(zero_copy_only=False).reshape(len(part), length)


def _totals(fit: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """Per vector length, the totals over all rows of what ``measure`` gives for a matrix of them."""
    arrow = pa.decimal128(38, 0) if kind == "decimal(38,0)" else pa.float64()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _parts(batch.column(0)):
                found = measure(x)
                found = found if kind == "double" else found.astype(object)
                sums[x.shape[1]] = sums[x.shape[1]] + found if x.shape[1] in sums else found
        for length, found in sums.items():
            yield pa.record_batch([pa.array([length] * len(found), pa.int32()), pa.array(range(len(found)), pa.int32()), pa.array(found.tolist(), arrow)], ["length", "place", "total"])

    rows = fit.select("x").mapInArrow(add, f"length int, place int, total {kind}").groupBy("length", "place").agg(F.sum("total").alias("total")).collect()
    number = int if kind != "double" else float
    grouped: dict[int, dict[int, float]] = {}
    for row in rows:
        grouped.setdefault(row.length, {})[row.place] = number(row.total)
    return {length: np.array([found[i] for i in range(len(found))], dtype=object if number is int else float) for length, found in grouped.items()}


def _pair_squares(y: np.ndarray) -> np.ndarray:
    """Sums of squares of each dimension, then of the sum of each two dimensions, in the order of ``triu_indices``."""
    if len(y) and np.abs(y).max() >= SMALL:
        y = y.astype(object)
    found = [(y * y).sum(axis=0)]
    for i in range(y.shape[1] - 1):
        both = y[:, i : i + 1] + y[:, i + 1 :]
        found.append((both * both).sum(axis=0))
    return np.concatenate(found)


def covariance(n: int, rest: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Covariances from sums of squares of pairs; whole numbers until the last division."""
    size = len(rest)
    own = n * squares[:size] - rest * rest
    first, second = np.triu_indices(size, 1)
    both = n * squares[size:] - (rest[first] + rest[second]) ** 2
    out = np.diag(own)
    out[first, second] = out[second, first] = (both - own[first] - own[second]) // 2
    return (out / (n * n)).astype(float)


def fit_whitening(fit: DataFrame, components: int) -> dict[int, Whitening]:
    """The whitening of each vector length in ``fit``, whose column ``x`` holds distinct integer vectors."""
    sums = _totals(fit, lambda x: np.append(x.astype(object).sum(axis=0) if np.abs(x).max() >= 2**50 else x.sum(axis=0), len(x)), "decimal(38,0)")
    near_means = {length: np.array([round(s / found[-1]) for s in found[:-1]], dtype=np.int64) for length, found in sums.items()}
    squares = _totals(fit, lambda x: _pair_squares(x - near_means[x.shape[1]]), "decimal(38,0)")
    models = {}
    for length, found in sums.items():
        n, near = found[-1], near_means[length]
        rest = found[:-1] - n * near.astype(object)
        matrix = covariance(n, rest, squares[length])
        variances, axes = np.linalg.eigh(matrix)
        variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
        variances = np.where(variances > length * np.finfo(float).eps * variances[0], variances, 0.0)
        models[length] = Whitening(n, near, rest, axes, variances, float(np.trace(matrix)))

    def moments(x: np.ndarray) -> np.ndarray:
        z = np.nan_to_num(models[x.shape[1]].project(x))
        return np.concatenate([z.sum(axis=0), (z.T @ z).ravel()])

    for length, found in _totals(fit, moments, "double").items():
        model = models[length]
        size = len(model.variances)
        mean = found[:size] / model.n
        off = found[size:].reshape(size, size) / model.n - np.outer(mean, mean) - np.diag((model.variances > 0).astype(float))
        model.identity_error = float(np.abs(off).max())
    return models


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitened components of each row of ``vectors`` (vec_id, embedding), one row per component.

    An entry c counts as floor(64 c) + 1,000,000.  Means and covariances are
    over the distinct vectors, ``n`` of them.  ``deviation`` is the sum over
    dimensions of the squared distance from the mean times n, exact;
    ``explained`` the component's share of the variance; ``identity_error`` how
    far the covariance of the whitened vectors is from the identity.

    NULL and empty vectors, and those with NULL, non-finite or enormous (2^56 or
    more) entries, give no rows.  Vectors of each length are whitened by
    themselves.  Components without variance are NULL.  Repeated rows and NULL
    or repeated ids keep their own rows; other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sound = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST_ENTRY, F.lit(False)))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    rows = vectors.where(F.coalesce(sound & (F.size("embedding") > 0), F.lit(False))).select(F.col("vec_id").cast("long"), whole.alias("x"))
    models = fit_whitening(write_and_reload(rows.select("x").distinct(), f"{run_dir(spark, 'whitening')}/distinct"), components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _parts(batch.column(1)):
                model = models[x.shape[1]]
                size, z = len(model.variances), model.project(x)
                each = np.repeat(np.arange(len(part)), size)
                explained = model.variances / model.total_variance if model.total_variance > 0 else np.full(size, np.nan)
                columns = [
                    batch.column(0).take(pa.array(part[each])),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(part))),
                    pa.array(np.full(len(each), model.n)),
                    pa.array(model.deviations(x).tolist(), pa.decimal128(38, 0)).take(pa.array(each)),
                    pa.array(z.ravel(), from_pandas=True),
                    pa.array(np.tile(explained, len(part)), from_pandas=True),
                    pa.array(np.full(len(each), model.identity_error)),
                ]
                yield pa.record_batch(columns, [c.split()[0] for c in WHITENED_SCHEMA.split(", ")])

    return rows.mapInArrow(project, WHITENED_SCHEMA)
