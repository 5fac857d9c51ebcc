"""Whitening of whole-number vectors on their principal components.

Equal vectors are grouped first. Each distinct vector then counts once, weighted by its copies, in the
covariance and is turned only once; the result is joined back to every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.llm.shared import stored

_RESULT = "whitened array<double>, deviation decimal(38,0)"


@dataclass
class Components:
    """Principal components of weighted vectors: columns of ``axes`` by falling ``variances``."""

    n: int
    sums: np.ndarray  # per dimension, exact
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        return matrix - self.sums / self.n

    def whitened(self, matrix: np.ndarray) -> np.ndarray:
        """Centred rows on the components, each divided by its standard deviation."""
        return self.centred(matrix) @ (self.axes / np.sqrt(self.variances))


def matrix_of(column: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow list column, all of ``width`` entries."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _weighted_sum(rows: DataFrame, column: str, width: int, cells: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str):
    """Sum over all tasks of what ``cells`` makes of their vectors and weights; its length must not depend on the rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = cells(matrix_of(batch.column(0), width), batch.column(1).to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    parts = rows.select(column, "weight").mapInArrow(partial, f"cell long, value {kind}")
    found = parts.groupBy("cell").agg(F.sum("value")).orderBy("cell").collect()  # width or width * width numbers
    return np.array([value for _, value in found])


def _covariance(rows: DataFrame, column: str, width: int, centre: np.ndarray, n: int) -> np.ndarray:
    """Covariance with divisor ``n``; entries are centred before they are multiplied."""

    def products(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
        away = matrix - centre
        return (away * weights[:, None]).T @ away

    return _weighted_sum(rows, column, width, products, "double").reshape(width, width) / n


def fit_components(groups: DataFrame, most: int, vector: str = "vector") -> Components | None:
    """The first ``most`` principal components of ``groups``, rows of a ``vector`` and its ``weight``.

    Components without variance are left out. All vectors must have the same length; no rows give None.
    """
    n, width = groups.agg(F.sum("weight"), F.max(F.size(vector))).first()
    if not width:
        return None
    sums = _weighted_sum(groups, vector, width, lambda m, w: w @ m, "long")
    variances, axes = np.linalg.eigh(_covariance(groups, vector, width, sums / n, n))
    variances, axes = variances[::-1], axes[:, ::-1]
    kept = int(np.sum(variances[:most] > 8 * width * np.finfo(float).eps * max(variances[0], 0)))
    return Components(n, sums, axes[:, :kept], variances[:kept], float(variances.sum()))


def _squared_lengths(matrix: np.ndarray) -> list[Decimal]:
    """Sum of squares of each row, in Python's unbounded integers, as 64 bits don't hold it for many rows."""
    return [Decimal(total) for total in (matrix.astype(object) ** 2).sum(axis=1)]


def whiten_groups(groups: DataFrame, fitted: Components, vector: str = "vector") -> DataFrame:
    """``groups`` with ``whitened`` and ``deviation``, the exact sum over dimensions of (n * x - sum of x) squared."""
    width, names = len(fitted.sums), groups.columns
    place = names.index(vector)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = matrix_of(batch.column(place), width)
            turned = pa.array(list(fitted.whitened(matrix)), pa.list_(pa.float64()))
            far = pa.array(_squared_lengths(matrix * fitted.n - fitted.sums), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, turned, far], names=[*names, "whitened", "deviation"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in groups.schema)
    return groups.mapInArrow(turn, f"{kinds}, {_RESULT}")


def identity_error(groups: DataFrame, fitted: Components) -> float:
    """Largest difference between the covariance of ``whitened`` and the identity."""
    width = len(fitted.variances)
    centre = _weighted_sum(groups, "whitened", width, lambda m, w: w @ m, "double") / fitted.n
    return float(np.abs(_covariance(groups, "whitened", width, centre, fitted.n) - np.eye(width)).max())


def whiten(vectors: DataFrame, most: int, vector: str = "vector") -> DataFrame:
    """``vectors`` on their first ``most`` principal components, scaled so that each has variance 1.

    ``vector`` holds whole numbers. Adds ``whitened`` (one entry per component, by falling variance, the
    sign of each free but alike for all rows), ``deviation`` (see ``whiten_groups``), ``n``,
    ``explained`` (the components' shares of all variance) and ``identity_error`` (how far the covariance
    of the result is from the identity); columns of these names are replaced. Repeated rows stay and count
    as often as they occur. Rows whose vector is null or empty, holds nulls, or has another length than most
    vectors (of equally frequent lengths: than the longer ones) take no part. Components without variance are
    left out, so equal vectors give empty arrays and a null error.
    """
    added = ["whitened", "deviation", "n", "explained", "identity_error"]
    rows = vectors.drop(*added).where(F.forall(vector, lambda x: x.isNotNull()) & (F.size(vector) > 0))
    common = rows.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = rows.where(F.size(vector) == (common["width"] if common else 0))
    # 128 bits stand for the vector where rows are shuffled.
    keys = {"_vector_hash": F.xxhash64(vector), "_vector_hash2": F.xxhash64(F.lit(1), vector)}
    groups = rows.withColumns(keys).groupBy(*keys).agg(F.first(vector).alias("vector"), F.count("*").alias("weight"))
    groups = stored(groups, "distinct-vectors")
    fitted = fit_components(groups, most)
    if fitted is None:
        return rows.select("*", *[F.lit(None).cast(t).alias(c) for c, t in zip(
            added, ("array<double>", "decimal(38,0)", "long", "array<double>", "double"))])
    turned = stored(whiten_groups(groups, fitted).drop("vector"), "whitened-vectors")
    error = identity_error(turned, fitted) if len(fitted.variances) else None
    shares = F.array(*map(F.lit, (fitted.variances / fitted.total_variance).tolist())).cast("array<double>")
    return (
        rows.withColumns(keys)
        .join(turned.drop("weight"), [*keys])
        .drop(*keys)
        .withColumns(
            {"n": F.lit(fitted.n).cast("long"), "explained": shares, "identity_error": F.lit(error).cast("double")}
        )
    )
