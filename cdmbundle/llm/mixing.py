"""Mix sources to target weights by pivotal dependent rounding.

Each source gets a target size: its weight's share of the whole mix, capped at a
multiple of what the source has, with the excess shared out again. Every document
of a source should then appear target / size times on average. The whole part of
that number is taken as copies; the fraction is a probability that has to become
zero or one.

Rounding each on its own would leave a source's total to chance. Instead two
documents at a time trade mass: one's probability rises and the other's falls,
weighted by size so that the expected words stay exactly the same, until one of
them is settled. A group of documents ends with at most one unsettled document,
and the groups' rest is combined in a tree until one is left per source. A
source's total thus misses its target by less than one document.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import zlib
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmbundle.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
GROUP = 2_000
FAN_IN = 64
#: At most so many copies of one row share a group.
SPREAD = 1024


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (3, 1, 2), growth: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Target size per source: ``growth`` times all sizes by weight, none above ``most`` times its own size.

    Sources take the weights in turn, in code point order with NULL last.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = growth * sum(sizes.values()), list(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ = [s for s in open_ if s not in full]
    return out


def settle(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Pivotal rounding in order: all but at most one probability become 0 or 1, and sum(chance * size) is kept."""
    p, held = chance.tolist(), -1
    for i, draw in enumerate(random.random(len(p))):
        if not 0 < p[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b = held, i
        up, down = min((1 - p[a]) * size[a], p[b] * size[b]), min(p[a] * size[a], (1 - p[b]) * size[b])
        if draw * (up + down) < down:  # a rises
            full = (1 - p[a]) * size[a] <= p[b] * size[b]
            p[a], p[b] = (1.0, p[b] - up / size[b]) if full else (p[a] + up / size[a], 0.0)
            held = b if full else a
        else:
            empty = p[a] * size[a] <= (1 - p[b]) * size[b]
            p[a], p[b] = (0.0, p[b] + down / size[b]) if empty else (p[a] - down / size[a], 1.0)
            held = b if empty else a
        if not 1e-12 < p[held] < 1 - 1e-12:
            p[held], held = float(round(p[held])), -1
    return np.array(p)


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), growth: float = 1.5, most: float = 2.0, text: str = "text", source: str = "source", doc_id: str = "doc_id", seed: int = 11, row: str | None = None) -> DataFrame:
    """Decide how often each document appears in the mix.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words of the
    whole text, 0 for NULL), ``source_size``, ``target``, ``copies`` and ``taken``
    (size times copies). A document without words has no copies. The
    choice depends on the rows and ``seed`` alone. Repeated rows are rounded one
    by one, spread over many groups. One row per source passes through the driver.
    ``row``, a column that tells rows apart, is returned as well if it is named.
    """
    work_dir(docs.sparkSession)
    number = F.monotonically_increasing_id() if row is None else F.col(row)
    # as text, since a NULL would turn the ids of its group into fractions
    given = [F.col(doc_id).cast("string").alias("doc_id"), F.col(source).alias("source"), number.cast("long").alias("row")]
    sized = docs.select(*given, F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    nth = F.row_number().over(Window.partitionBy("doc_id", "size", F.pmod("row", F.lit(SPREAD))).orderBy("row"))
    sized = sized.withColumn("nth", nth).checkpoint()
    totals = {r["source"]: (r["size"], r["n"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    goal = targets({s: n for s, (n, _) in totals.items()}, weights, growth, most)
    plan = docs.sparkSession.createDataFrame([(s, n, float(goal[s]), goal[s] / n if n else 0.0) for s, (n, _) in totals.items()], "name string, source_size long, target double, rate double")
    groups = max(1, math.ceil(max((n for _, n in totals.values()), default=0) / GROUP))
    planned = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rows = planned.select("*", F.floor("rate").cast("int").alias("copies"), F.when(F.col("size") > 0, F.col("rate") - F.floor("rate")).otherwise(0.0).alias("chance"), F.pmod(F.xxhash64("doc_id", "size", "nth"), F.lit(groups)).alias("part")).drop("rate")

    def trade(level: int):
        def one(group: pd.DataFrame) -> pd.DataFrame:
            # the largest first, so that the one left over is small
            group = group.sort_values(["size", "doc_id", "nth", "row"], ascending=False, kind="stable")
            name = group["source"].iloc[0]
            key = zlib.crc32(name.encode()) if isinstance(name, str) else 0
            random = np.random.default_rng([seed, level, key, int(group["part"].iloc[0])])
            return group.assign(chance=settle(group["chance"].to_numpy(), group["size"].to_numpy(), random), part=group["part"] // FAN_IN)

        return one

    done, level = [], 0
    while True:
        rows = rows.groupBy("source", "part").applyInPandas(trade(level), rows.schema).checkpoint()
        if groups == 1:
            break
        unsettled = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(rows.where(~unsettled))
        rows, groups, level = rows.where(unsettled), math.ceil(groups / FAN_IN), level + 1
    for part in done:
        rows = rows.union(part)
    # the one document left per source is rounded by a hash of its id
    draw = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    copies = F.when(F.col("size") > 0, F.col("copies") + (draw < F.col("chance")).cast("int")).otherwise(0)
    named = [F.col("doc_id").cast(docs.schema[doc_id].dataType).alias("doc_id"), *([F.col("row").alias(row)] if row is not None else [])]
    return rows.select(*named, "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))
