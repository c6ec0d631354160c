"""Approximate nearest neighbours with a permutation index.

Some vectors serve as pivots. Every vector is represented by its nearest pivots
in order, and near vectors see the pivots in nearly the same order. Per slice of the
collection an inverted file lists, for each pivot, the vectors that have it among
their nearest, with its place. A query walks the lists of its own nearest pivots;
summing what the shared ones contribute ranks the slice by Spearman's footrule
between the two orders. The best-ranked part is then ranked by exact inner
product.

Slices of the collection meet blocks of the queries in separate tasks, so neither
side has to fit in one.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmbundle.llm.vectors import matrix, usable


def first(near: np.ndarray, prefix: int) -> np.ndarray:
    """The columns of the ``prefix`` largest values of each row, in order."""
    return np.argsort(-near, axis=1, kind="stable")[:, :prefix]


def places(rows: np.ndarray, longest: float, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The numbers of each stored vector's nearest pivots, in order.

    The largest inner product with a query is the smallest distance from it once
    each stored vector is given one more coordinate that brings it to the length
    ``longest``. The query's own such coordinate is 0, so its nearest pivots are
    those with the largest inner products.
    """
    rows, pivots = rows / longest, pivots / longest
    with np.errstate(divide="ignore"):
        own, rest = (np.log1p(-np.minimum(np.einsum("ij,ij->i", v, v), 1)) / 2 for v in (rows, pivots))
    # the product of the added coordinates less 1, exact also if one vector is far longer than the others
    return first(rows @ pivots.T + np.expm1(own[:, None] + rest), prefix)


def search_slice(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, pivots: np.ndarray, longest: float, k: int, prefix: int, part: float) -> pd.DataFrame:
    """The best ``k`` of one slice for each query, after reranking ``part`` of the slice (``10 * k`` at least)."""
    prefix = min(prefix, len(pivots))
    # a row per pivot: how many places each vector has left after it, 0 where it is not among the vector's nearest
    lists = np.zeros((len(pivots), len(ids)), np.uint16 if prefix * (prefix + 1) < 2**17 else np.uint32)
    left = np.arange(prefix, 0, -1).astype(lists.dtype)
    lists[places(vectors, longest, pivots, prefix), np.arange(len(ids))[:, None]] = left
    take, found = min(len(ids), max(10 * k, math.ceil(part * len(ids)))), []
    for number, query, near in zip(query_ids, queries, first(queries @ pivots.T, prefix), strict=True):
        # a shared pivot shortens the footrule by twice the smaller of the two places left
        shared = np.minimum(lists[near], left[:, None]).sum(0, dtype=lists.dtype)
        some = np.argpartition(shared, len(ids) - take)[len(ids) - take :]
        other = ids[some] != number
        other[~other] = (vectors[some[~other]] != query).any(1)
        some = some[other]
        score = np.einsum("ij,j->i", vectors[some], query)
        if len(some) > k:
            good = score >= np.partition(score, len(some) - k)[len(some) - k]
            some, score = some[good], score[good]
        best = np.lexsort((ids[some], -score))[:k]
        found.append((np.full(len(best), number), np.full(len(best), zlib.crc32(query.tobytes())), ids[some[best]], score[best]))
    columns = [np.concatenate(each) for each in zip(*found, strict=True)] or [[]] * 4
    return pd.DataFrame(dict(zip(("query_id", "asked", "vec_id", "score"), columns, strict=True)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vector: str = "embedding", vec_id: str = "vec_id", pivots: int = 256, prefix: int = 64, part: float = 0.3, slice_rows: int = 4096, query_rows: int = 8192) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, among all ``vectors`` but its own id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id. Both tables have the
    columns ``vec_id`` and ``vector``. Rows with a NULL id, and vectors that are
    NULL, zero or hold a NULL or non-finite component, take no part; nor do
    vectors of another length than most. Repeated rows count once; different vectors
    with one id are rows of their own, and each of them that is asked for has its own ranks.

    ``pivots`` vectors, picked by a hash of their id, form the index; ``part`` of
    each slice is reranked. Larger values find more of the true neighbours.
    """
    columns = [F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")]
    kept = F.col("id").isNotNull() & usable(F.col("vector"))
    rows, asked = vectors.select(*columns).where(kept), queries.select(*columns).where(kept)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    about = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max(length).alias("longest")).orderBy(F.desc("n"), "width").first()
    schema = "query_id long, asked long, vec_id long, score double"
    if about is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (t.where(F.size("vector") == about["width"]).dropDuplicates(["id", "vector"]) for t in (rows, asked))
    chosen = matrix(rows.orderBy(F.xxhash64("id"), "id").limit(pivots).toPandas()["vector"])
    slices, blocks = math.ceil(about["n"] / slice_rows), math.ceil(max(asked.count(), 1) / query_rows)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = rows.select("*", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int").alias("slice"), each(blocks).alias("block"))
    sent = asked.select("*", each(slices).alias("slice"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))

    def search(some: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(some) or not len(wanted):
            return pd.DataFrame({"query_id": [], "asked": [], "vec_id": [], "score": []})
        return search_slice(matrix(some["vector"]), some["id"].to_numpy(), matrix(wanted["vector"]), wanted["id"].to_numpy(), chosen, about["longest"], k, prefix, part)

    found = stored.groupBy("slice", "block").cogroup(sent.groupBy("slice", "block")).applyInPandas(search, schema)
    best = F.expr("row_number() OVER (PARTITION BY query_id, asked ORDER BY score DESC, vec_id)").cast("int")
    return found.select("query_id", best.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
