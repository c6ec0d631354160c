"""Vectors as numpy matrices, with the rows that no vector operator can use left out."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column, zero: bool = False) -> Column:
    """Whether a vector takes part in a search: not NULL, not empty, all components finite, not zero unless ``zero`` is set."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    filled = F.size(vector) > 0 if zero else F.exists(vector, lambda x: x != 0)
    return F.coalesce(vector.isNotNull() & ~bad & filled, F.lit(False))


def matrix(vectors: pd.Series, kind: type = np.float64) -> np.ndarray:
    """Stack equally long vectors."""
    return np.stack(vectors.to_numpy()).astype(kind) if len(vectors) else np.zeros((0, 0), kind)


def rotation(size: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix, the same for the same size and seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))
