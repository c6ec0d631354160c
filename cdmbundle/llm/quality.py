"""Document quality from supervised subword embeddings.

Every word, pair of words and run of three or four bytes inside a word is hashed
to a row of a table of learned vectors. A document is the mean of its vectors; a
softmax over it gives the probability of the good class. Vectors and output
weights are learned together by stochastic gradient descent on a bounded,
class-balanced sample of labelled documents.

The output is linear in the mean, so for scoring each table row is folded into
one number: the mean of those numbers over a text is its log-odds, and whole
texts are scored at the speed of a table lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
#: Texts are hashed in blocks of this many bytes, cut at white space where there is any.
BLOCK = 1 << 20
_ODD = np.uint32(2654435761)
_BREAK = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def _blocks(text: bytes):
    """Cut a text into blocks no word crosses (a word longer than a block is cut)."""
    at = 0
    while at < len(text):
        end = min(at + BLOCK, len(text))
        if end < len(text):
            end = max(text.rfind(b" ", at, end), text.rfind(b"\n", at, end), at - 1) + 1 or end
            end = end if end > at else min(at + BLOCK, len(text))
        yield text[at:end]
        at = end


def features(block: bytes) -> np.ndarray:
    """Table rows of a block's words, word pairs, and three- and four-byte runs inside words, a blank marking word ends.

    A pair is hashed by the difference of its words, so any word that follows
    itself falls on the same row, and repetition can be learned as such.
    """
    raw = np.frombuffer(b" " + block + b"  ", np.uint8)
    gap, c = _BREAK[raw], raw.astype(np.uint32)
    c[gap] = 32
    three = (c[:-3] * np.uint32(961) + c[1:-2] * np.uint32(31) + c[2:-1]) * _ODD
    four = (three ^ c[3:]) * _ODD
    inside = ~gap[1:-2]
    starts = np.flatnonzero(inside & gap[:-3])
    # a word's hash is the sum over its runs; those centred on a gap count nothing
    words = np.add.reduceat(np.where(inside, three ^ (three >> np.uint32(15)), np.uint32(0)), starts, dtype=np.uint32) if len(starts) else three[:0]
    pairs = words[1:] - words[:-1]
    return np.concatenate([three[inside], four[inside & ~gap[2:-1]], words * _ODD, (pairs + np.uint32(1)) * _ODD]) >> np.uint32(16)


@dataclass(frozen=True)
class QualityModel:
    """``odds``: what each table row adds to the log-odds of the good class; ``bias``: the log-odds of a text without words."""

    odds: np.ndarray
    bias: float

    def score(self, text: bytes | None) -> float:
        total, n = 0.0, 0
        for block in _blocks(text or b""):
            rows = features(block)
            total, n = total + float(self.odds[rows].sum(dtype=np.float64)), n + len(rows)
        return float(1 / (1 + np.exp(-np.clip(total / max(n, 1) + self.bias, -30, 30))))


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], width: int = 8, epochs: int = 8, rate: float = 4.0, seed: int = 7) -> QualityModel:
    """Fit vectors and softmax weights to (table rows, shares, label) samples; without both labels, score their share."""
    labels = np.array([y for _, _, y in samples])
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / width, 1 / width, (BUCKETS, width)).astype(np.float32)
    output, bias = np.zeros((width, 2), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(samples), 0
    for _ in range(epochs):
        for i in random.permutation(len(samples)):
            rows, shares, y = samples[i]
            pace, step = rate * (1 - step / steps), step + 1
            near = vectors[rows]
            mean = shares @ near
            z = np.exp((logits := mean @ output + bias) - logits.max())
            error = (z / z.sum()).astype(np.float32)
            error[y] -= 1
            back = output @ error
            output -= 0.1 * pace * np.outer(mean, error)
            bias -= 0.01 * pace * error
            vectors[rows] = near - pace * shares[:, None] * back * 10
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def _counts(texts: pd.Series) -> pd.Series:
    """The table rows of each text and their shares, packed as one array; row numbers are exact in single precision."""
    packed = []
    for text in texts:
        total = np.zeros(BUCKETS)
        for block in _blocks(text or b""):
            total += np.bincount(features(block), minlength=BUCKETS)
        rows = np.flatnonzero(total)
        packed.append(np.concatenate([rows, total[rows] / max(total.sum(), 1)]).astype(np.float32))
    return pd.Series(packed)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1500, text: str = "text", doc_id: str = "doc_id", label: str = "label") -> QualityModel:
    """Learn from up to ``per_class`` labelled documents of each class (0 and 1), picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``label``; other labels and NULLs are passed over.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("y")).distinct()
    picked = None
    for y in (0, 1):
        some = known.where(F.col("y") == y).orderBy(F.xxhash64("id"), "id").limit(per_class)
        picked = some if picked is None else picked.union(some)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("t")).where("t IS NOT NULL")
    # at most 2 * per_class ids
    sample = texts.join(F.broadcast(picked), "id").select("id", "y", F.pandas_udf(_counts, "array<float>")("t").alias("f"))
    # of documents that share an id, one counts
    sample = sample.groupBy("id", "y").agg(F.min("f").alias("f"))
    # one task fits the bounded sample, so that only the model reaches the driver
    model = sample.repartition(1).mapInPandas(_fit, "odds array<float>, bias double").toPandas()
    return QualityModel(np.asarray(model["odds"][0], np.float32), float(model["bias"][0]))


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = sorted((row for batch in batches for row in zip(batch["id"], batch["y"], batch["f"], strict=True)), key=lambda row: (row[0], row[1], len(row[2])))
    model = train([(f[: len(f) // 2].astype(np.int64), f[len(f) // 2 :], int(y)) for _, y, f in rows])
    yield pd.DataFrame({"odds": [model.odds], "bias": [model.bias]})


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that a whole text is of the good class. NULL, empty and blank texts get the model's bias."""
    return F.pandas_udf(lambda texts: texts.map(model.score).astype("float64"), "double")(text.cast("binary"))
