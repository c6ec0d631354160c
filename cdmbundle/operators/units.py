"""Lab values per test and unit: quartiles, implausible values, and the unit that a group most resembles.

Each group of values becomes a mergeable quantile sketch, so a test with billions of
values costs one small sketch per task. Two units of a test are compared by the largest
difference between their distributions, which needs the sketches only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketch size. Ranks are within 0.003 of the true ones.
SKETCH = 2000
#: Points of each distribution at which two are compared.
STEPS = 250


def _shares(points: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The share of values up to each x, from a distribution's points."""
    passed = np.searchsorted(points, x, side="right")
    return np.where(passed == len(points), 1, np.maximum(passed - 0.5, 0) / (len(points) - 1))


def _distance(one: pd.Series, other: pd.Series) -> pd.Series:
    """The largest difference between two distributions' shares of values up to any x."""
    return pd.Series([np.abs(_shares(a, x) - _shares(b, x)).max() for a, b in zip(one, other, strict=True) for x in [np.concatenate([a, b])]], dtype=float)


def unit_profile(measurements: DataFrame) -> DataFrame:
    """One row per ``measurement_concept_id`` and ``unit_concept_id``, with NULL as a unit of its own.

    ``value_count``, ``q25``, ``q50`` and ``q75`` describe the group. ``implausible_rows`` lie more
    than three interquartile ranges outside the quartiles. ``nearest_unit`` is the test's
    other unit with the most similar values, and ``distance`` the largest difference
    between both groups' shares of values up to any x: near 0 for a missing unit, near 1
    for a wrong one. Rows without a test or a value, and NaN, are left out.
    """
    keys = ["concept", "unit"]
    rows = measurements.select(F.col("measurement_concept_id").alias("concept"), F.col("unit_concept_id").alias("unit"), F.col("value_as_number").cast("double").alias("value"))
    rows = rows.where("concept IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)")
    sketched = rows.groupBy(*keys).agg(F.count("*").alias("value_count"), F.kll_sketch_agg_double("value", F.lit(SKETCH)).alias("sketch"))
    at = lambda *shares: F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(s) for s in shares]))
    groups = sketched.select(*keys, "value_count", "sketch", at(0.25, 0.5, 0.75).alias("q")).checkpoint()

    span = F.col("q")[2] - F.col("q")[0]
    bounds = groups.select(F.col("concept").alias("c"), F.col("unit").alias("u"), (F.col("q")[0] - 3 * span).alias("least"), (F.col("q")[2] + 3 * span).alias("most"))
    # counted per value first, so that a very common test is small before it meets its bounds
    values = rows.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    same = (F.col("concept") == F.col("c")) & F.col("unit").eqNullSafe(F.col("u"))
    outside = values.join(bounds, same).where("value < least OR value > most").groupBy(*keys).agg(F.sum("n").alias("implausible_rows"))

    points = groups.select(*keys, at(*[i / STEPS for i in range(STEPS + 1)]).alias("points"))
    other = points.where("unit IS NOT NULL").select(F.col("concept").alias("c"), F.col("unit").alias("other"), F.col("points").alias("other_points"))
    pairs = points.join(other, (F.col("concept") == F.col("c")) & ~F.col("unit").eqNullSafe(F.col("other")))
    gap = F.pandas_udf(_distance, "double")("points", "other_points")
    nearest = pairs.select(*keys, F.struct(gap.alias("distance"), "other").alias("near")).groupBy(*keys).agg(F.min("near").alias("near"))

    def named(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed({"concept": "c", "unit": "u"})

    found = groups.join(named(outside), same, "left").drop("c", "u").join(named(nearest), same, "left")
    return found.select(
        F.col("concept").alias("measurement_concept_id"), F.col("unit").alias("unit_concept_id"), "value_count",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))],
        F.coalesce("implausible_rows", F.lit(0)).alias("implausible_rows"), F.col("near.other").alias("nearest_unit"), "near.distance",
    )
