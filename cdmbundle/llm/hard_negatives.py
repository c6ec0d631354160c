"""Hard negatives for contrastive training, by a secondary sort.

An anchor's positives are the most similar rows with its label. A hard negative has
another label and scores a given share of the positive's score: similar enough to
teach something, not so similar that its label is in doubt.

Anchors meet all rows in blocks. Each block reports only what can still count: its
best rows with the anchor's label at first, then its best rows within the score
window of each positive. What is left is shuffled by anchor and sorted by falling
score. One pass over that order opens a window at each positive and fills
it with the negatives that follow, holding a few open windows and never an anchor's rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmbundle.llm.vectors import matrix, usable
from cdmbundle.session import work_dir

FOUND = "anchor long, anchor_id long, score double, negative boolean, id long, row long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"


def _best(score: np.ndarray, some: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``some`` with the largest scores, the earlier ones among equals."""
    if len(some) > k:
        some = some[score[some] >= np.partition(score[some], -k)[-k]]
    return some[np.argsort(-score[some], kind="stable")[:k]]


def _search(positives: int, negatives: int, low: int, high: int, first: bool):
    """Report a block's best rows for each anchor: of its own label at ``first``, later of other labels within its windows."""

    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(anchors):
            rows = rows.sort_values(["id", "row"])
            ids, keys, codes, vectors = rows["id"].to_numpy(), rows["row"].to_numpy(), rows["code"].to_numpy(), matrix(rows["vector"])
            for anchor in anchors.itertuples():
                score, same = vectors @ np.asarray(anchor.vector, float), codes == anchor.code
                if first:
                    picked = _best(score, np.flatnonzero(same & (keys != anchor.row)), positives)
                else:
                    windows = [~same & (low * p <= 100 * score) & (100 * score <= high * p) for p in set(anchor.scores)]
                    picked = np.unique(np.concatenate([_best(score, np.flatnonzero(w), negatives) for w in windows]))
                found.append(pd.DataFrame({"anchor": anchor.row, "anchor_id": anchor.id, "score": score[picked], "negative": not first, "id": ids[picked], "row": keys[picked]}))
        return pd.concat(found) if found else pd.DataFrame({c.split()[0]: [] for c in FOUND.split(", ")})

    return search


def _stream(positives: int, negatives: int, low: int, high: int):
    """Read rows by anchor and falling score; every positive opens a window for the negatives after it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, opened, windows = None, 0, []
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if row.anchor != anchor:
                    anchor, opened, windows = row.anchor, 0, []
                if not row.negative:
                    if opened < positives:
                        opened += 1
                        windows.append([row.id, row.score, 0])
                    continue
                for window in windows:
                    if low * window[1] <= 100 * row.score <= high * window[1]:
                        window[2] += 1
                        out.append((row.anchor_id, window[0], window[2], row.id, window[1], row.score))
                windows = [w for w in windows if w[2] < negatives and low * w[1] <= 100 * row.score]
            yield pd.DataFrame(out, columns=[c.split()[0] for c in MINED.split(", ")])

    return run


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, vector: str = "embedding", label: str = "label", vec_id: str = "vec_id", slice_rows: int = 8192, anchor_rows: int = 4096) -> DataFrame:
    """For every row that ``anchor`` names and each of its positives, the best-scoring hard negatives.

    Scores are inner products in double precision; equal ones go by the smaller id.
    Positives are the first ``positives`` other rows with the anchor's label, hard
    negatives the first ``negatives`` rows with another label that score between
    ``low`` and ``high`` percent of the positive. Returns ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id or label, vectors that are NULL, empty or hold a NULL or non-finite
    component, and vectors of another length than most take no part. Rows that
    repeat an id are rows of their own.
    """
    work_dir(vectors.sparkSession)
    columns = [F.col(vec_id).cast("long").alias("id"), F.xxhash64(F.col(label)).alias("code"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")]
    fit = F.col(vec_id).isNotNull() & F.col(label).isNotNull() & usable(F.col(vector), zero=True)
    rows = vectors.where(fit).select(*columns).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    about = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.count_if("anchor").alias("anchors")).orderBy(F.desc("n"), "width").first()
    if about is None or not about["anchors"]:
        return vectors.sparkSession.createDataFrame([], MINED)
    rows = rows.where(F.size("vector") == about["width"])
    slices, blocks = math.ceil(about["n"] / slice_rows), math.ceil(about["anchors"] / anchor_rows)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    stored = rows.drop("anchor").select("*", deal(slices).alias("slice"), each(blocks).alias("block"))

    def meet(anchors: DataFrame, first: bool) -> DataFrame:
        sent = anchors.select("*", each(slices).alias("slice"), deal(blocks).alias("block"))
        by = ["slice", "block", *["code"] * first]
        return stored.groupBy(*by).cogroup(sent.groupBy(*by)).applyInPandas(_search(positives, negatives, low, high, first), FOUND)

    asked = rows.where("anchor").select(*[F.col(c).alias(c) for c in ("id", "code", "vector", "row")])
    near = F.expr("row_number() OVER (PARTITION BY anchor ORDER BY score DESC, id, row)")
    same = meet(asked, True).withColumn("nth", near).where(F.col("nth") <= positives).drop("nth").checkpoint()
    scores = same.groupBy(F.col("anchor").alias("row")).agg(F.collect_list("score").alias("scores"))
    pairs = same.union(meet(asked.join(scores, "row"), False))
    # a negative may score as much as its positive only at zero, and then has to follow it
    ordered = pairs.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id", "row")
    return ordered.mapInPandas(_stream(positives, negatives, low, high), MINED)
