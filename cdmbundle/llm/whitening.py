"""Whitening of vectors by shifted CholeskyQR.

The components are the right singular vectors of the centred rows. Their covariance
could be decomposed at once, but that squares the condition number. Instead the
rows A are orthogonalised: a distributed pass sums the Gram matrix, whose Cholesky
factor R turns the rows into A / R by triangular solves. The first factor is taken
of a slightly shifted matrix, which always exists; two more passes make the
rows orthogonal to double precision. A equals orthogonal rows times the product
of the factors, so the small product has A's singular values and vectors.

Vectors are fixed-point numbers, so that their sums and deviations are exact and
do not depend on how rows are spread. Only matrices of dimension by dimension
numbers reach the driver; each pass sums them row by row in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmbundle.llm.vectors import matrix

#: Entries beyond this count as not finite.
LARGEST = 2.0**40
#: Directions with a smaller deviation than this, as a share of the largest one, hold rounding errors only.
LEAST = 1e-11


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """A vector of whole numbers, floor(scale * x) + offset; NULL if it is NULL, empty or has a NULL or non-finite entry."""
    fit = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))) & (F.size(vector) > 0)
    return F.when(fit, F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + offset))


@dataclass(frozen=True)
class Whitening:
    """``rows`` fitted vectors, their exact ``sums``, and per component: axis, variance, share of the whole variance."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    #: Largest entry of the whitened vectors' covariance less the identity.
    identity_error: float


def _solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """rows / factor, for an upper triangular factor."""
    out = np.empty_like(rows)
    for j in range(factor.shape[0]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _gram(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum the products of all changed rows with themselves."""

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = change(matrix(batch["x"], np.int64))
            total += rows.T @ rows if len(rows) else 0
        yield pd.DataFrame({"i": range(size), "sums": list(total)})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, sums in zip(batch["i"], batch["sums"], strict=True):
                totals[i] = totals.get(i, 0) + sums
        if totals:
            yield pd.DataFrame({"i": list(totals), "sums": list(totals.values())})

    schema = "i int, sums array<double>"
    found = vectors.mapInPandas(part, schema).repartition("i").mapInPandas(add, schema).collect()
    return np.array([r["sums"] for r in sorted(found, key=lambda r: r["i"])])


def _factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """Upper Cholesky factor, of the shifted matrix if asked or if rows of lower rank leave no other."""
    size = len(gram)
    shift = 11 * size * (size + 1) * np.finfo(float).eps * np.linalg.norm(gram, 2)
    try:
        return np.linalg.cholesky(gram + shift * shifted * np.eye(size)).T
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(gram + shift * np.eye(size)).T


def fit_whitening(vectors: DataFrame, x: str = "x", components: int = 8) -> Whitening | None:
    """Fit on all fixed-point vectors in the column ``x``: up to ``components``, by falling variance.

    NULL vectors and vectors of another length than most take no part. A direction in
    which the vectors do not vary gives no component, and without any the result is None.
    """
    all_rows = vectors.select(F.col(x).alias("x")).where("x IS NOT NULL")
    widths = all_rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if widths is None:
        return None
    size, n = widths["size"], widths["count"]
    rows = all_rows.where(F.size("x") == size)
    totals = rows.select(F.posexplode("x").alias("i", "value")).groupBy("i").agg(F.sum("value").alias("total")).collect()
    sums = np.array([r["total"] for r in sorted(totals, key=lambda r: r["i"])], np.int64)
    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        out = (n * x - sums) / n
        for factor in factors:
            out = _solve(out, factor)
        return out

    for number in range(3):
        gram = _gram(rows, orthogonal, size)
        if not gram.any():
            return None
        factors.append(_factor(gram, shifted=number == 0))
    _, values, axes = np.linalg.svd(factors[2] @ factors[1] @ factors[0])
    some = np.flatnonzero(values > LEAST * values[0])[:components]
    variances, shares, axes = values[some] ** 2 / n, values[some] ** 2 / np.sum(values**2), axes[some].T
    found = Whitening(n, sums, axes, variances, shares, 0.0)
    covariance = _gram(rows, lambda x: whiten(x, found), len(variances)) / n
    varied = np.diag(covariance) > 0.5  # the shift lends a variance to directions that have none
    if not varied.any():
        return None
    error = float(np.abs(covariance[varied][:, varied] - np.eye(varied.sum())).max())
    return Whitening(n, sums, axes[:, varied], variances[varied], shares[varied], error)


def whiten(x: np.ndarray, model: Whitening) -> np.ndarray:
    """Project centred rows on the components, at unit variance."""
    return (model.rows * x - model.sums) / model.rows @ model.axes / np.sqrt(model.variances) if len(x) else np.zeros((0, len(model.variances)))


def whitened(x: Column, model: Whitening) -> Column:
    """The whitened vector of a fixed-point vector; NULL if it is NULL or has another length than the fitted ones."""
    change = F.pandas_udf(lambda rows: pd.Series(list(whiten(matrix(rows, np.int64), model)), index=rows.index, dtype=object), "array<double>")
    size = len(model.sums)
    # vectors that do not fit are replaced, so that the rest of their batch can be stacked
    fit = F.size(x) == size
    return F.when(fit, change(F.when(fit, x).otherwise(F.array_repeat(F.lit(0).cast("long"), size))))
