"""Near-duplicate vectors by a subspace pigeonhole join.

Two unit vectors with cosine c lie 2 - 2c apart, squared. Rotated at random and
cut into blocks, their squared distance is the sum over the blocks, so at least
one block holds no more than its proportional share. Each block is range-joined
under that share: a vector is stored in the grid cell of the block's first
coordinates and looks into every cell that its range reaches. Vectors that meet
are verified with their exact cosine, and a pair that meets in several blocks
counts in the first one that admits it.

Pairs are never written out. A task returns how many links each vector has and
one link that keeps it with its group, so thousands of mutual near copies cost
as many rows. Equal vectors are one vector with a count. A crowded cell is cut
into tiles, each holding a slice of the vectors at home and a slice of those
that look in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmbundle.llm.components import connected_components
from cdmbundle.llm.vectors import matrix, rotation, usable
from cdmbundle.session import work_dir

#: Rounding allowance on distances in the candidate search; the verification is exact.
SLACK = 1e-6
ROWS_AT_ONCE = 256
PAIRS_AT_ONCE = 1 << 16


def _blocks(width: int, most: int) -> list[slice]:
    edges = np.linspace(0, width, min(most, width) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges, edges[1:], strict=False)]


def _shares(width: int, most: int, cosine: float) -> np.ndarray:
    """Each block's part of the squared distance that the cosine allows."""
    return np.array([(2 - 2 * cosine) * (b.stop - b.start) / width for b in _blocks(width, most)]) + SLACK


def _unit(rows: np.ndarray) -> np.ndarray:
    # scaled first, so that squares neither overflow nor vanish
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _post(cosine: float, most_blocks: int, axes: int, whole: bool):
    """Post each vector in its own cell (home) and in the cells within its range, for every block."""

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for width, same in rows.groupby(rows["vector"].map(len)):
                turned = _unit(matrix(same["vector"])) @ rotation(width)
                for k, (block, share) in enumerate(zip(_blocks(width, most_blocks), _shares(width, most_blocks, cosine), strict=True)):
                    spot = turned[:, block][:, :axes] / (2 * (np.sqrt(share) + SLACK))
                    own = np.floor(spot).astype(int)
                    other = own + np.where(spot - own < 0.5, -1, 1)
                    for pick in range(1 << spot.shape[1]):
                        cell = np.where([pick >> axis & 1 for axis in range(spot.shape[1])], other, own)
                        names = [f"{width}:{k}:" + ":".join(map(str, c)) for c in cell.tolist()]
                        posted = pd.DataFrame({"label": same["label"].to_numpy(), "cell": names})
                        yield posted if not whole else posted.assign(home=pick == 0, id=same["id"].to_numpy(), copies=same["copies"].to_numpy(), vector=same["vector"].to_numpy())

    return post


def _gather(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of a[i] and b[i]; every entry of ``root`` names the first member of its group."""
    while (apart := root[a] != root[b]).any():
        x, y = root[a[apart]], root[b[apart]]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root


def _admitted(one: np.ndarray, other: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose squared distance in a block is at most its share, give or take rounding."""
    square = lambda v: np.einsum("ij,ij->i", v, v)
    return np.nonzero(square(one)[:, None] + square(other) - 2 * one @ other.T <= share + SLACK)


def _meet(cosine: float, most_blocks: int):
    """Verify the guests of a tile against the vectors at home there."""

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        width, k = map(int, group["cell"].iloc[0].split(":")[:2])
        blocks, shares = _blocks(width, most_blocks), _shares(width, most_blocks, cosine)
        group = group.sort_values("id", kind="stable")
        ids, copies, rows = group["id"].to_numpy(), group["copies"].to_numpy(), _unit(matrix(group["vector"]))
        turned, root = rows @ rotation(width), np.arange(len(group))
        guests, hosts = np.flatnonzero(group["guest"]), np.flatnonzero(group["home"])
        links = np.zeros(len(group), np.int64)
        for at in range(0, len(guests), ROWS_AT_ONCE):
            some = guests[at : at + ROWS_AT_ONCE]
            a, b = _admitted(turned[some, blocks[k]], turned[hosts, blocks[k]], shares[k])
            a, b = some[a], hosts[b]
            # cosines are computed for pairs within the block's share only
            near = np.concatenate([np.einsum("ij,ij->i", rows[a[i : i + PAIRS_AT_ONCE]], rows[b[i : i + PAIRS_AT_ONCE]]) for i in range(0, len(a) or 1, PAIRS_AT_ONCE)]) >= cosine
            a, b = a[near], b[near]
            new = a != b
            for j in range(k):  # pairs that an earlier block admits count there
                gap = turned[a, blocks[j]] - turned[b, blocks[j]]
                new &= np.einsum("ij,ij->i", gap, gap) > shares[j]
            gap = turned[a, blocks[k]] - turned[b, blocks[k]]
            new &= np.einsum("ij,ij->i", gap, gap) <= shares[k]
            a, b = a[new], b[new]
            links += np.bincount(a, copies[b], len(group)).astype(np.int64)
            root = _gather(root, a, b)
        found = (links > 0) | (root != np.arange(len(group)))
        return pd.DataFrame({"id": ids[found], "links": links[found], "other": ids[root[found]]})

    return verify


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, vector: str = "embedding", label: str = "label", vec_id: str = "vec_id", blocks: int = 8, axes: int = 2, crowd: int = 4096) -> DataFrame:
    """Link vectors of the same label whose cosine, in double precision, is at least ``cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable, itself included) and
    ``kept`` (it is that id). Rows with a NULL id or label, and vectors that are
    NULL, zero or hold a NULL or non-finite component, link with nothing. Repeated
    rows are linked like equal vectors.
    """
    work_dir(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    fit = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"))
    marked = rows.select("vec_id", "label", F.when(fit, F.sha2(F.to_json(F.struct("vector")), 256)).alias("print"), F.when(fit, F.col("vector")).alias("vector"))
    same = marked.where("print IS NOT NULL").groupBy("label", "print").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = same.checkpoint()
    firsts = marked.join(classes, ["label", "print"]).where("vec_id = id").dropDuplicates(["id", "label", "print"]).select("label", "id", "copies", "vector")
    kind = firsts.schema["label"].dataType.simpleString(), firsts.schema["vector"].dataType.simpleString()

    cells = firsts.mapInPandas(_post(cosine, blocks, axes, False), f"label {kind[0]}, cell string")
    crowded = cells.groupBy("label", "cell").count().where(F.col("count") > crowd).select("label", "cell", F.ceil(F.col("count") / crowd).cast("int").alias("slices"))
    posts = firsts.mapInPandas(_post(cosine, blocks, axes, True), f"label {kind[0]}, cell string, home boolean, id long, copies long, vector {kind[1]}")
    tiles = F.expr("""explode(concat(
        transform(sequence(0, slices - 1), i -> struct(own AS a, i AS b, true AS guest, home AND i = own AS home)),
        if(home, transform(filter(sequence(0, slices - 1), i -> i != own), i -> struct(i AS a, own AS b, false AS guest, true AS home)), array())))""")
    dealt = posts.join(crowded, ["label", "cell"], "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")).select("label", "cell", "id", "copies", "vector", tiles.alias("tile")).select("*", "tile.*").drop("tile")
    found = dealt.groupBy("label", "cell", "a", "b").applyInPandas(_meet(cosine, blocks), "id long, links long, other long").checkpoint()

    groups = connected_components(found.select("id", "other"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    known = known.select("label", "print", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = marked.select("vec_id", "label", "print").join(known, ["label", "print"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
