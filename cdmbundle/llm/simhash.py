"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint is the bitwise majority of the XXH64 hashes of a document's word
shingles. To find fingerprints within two bits of each other without comparing
all pairs, its 64 bits are cut into three segments. Two differing bits leave at
least one segment untouched; the segment after it differs in at most two bits.
The perfect binary Golay code [23, 12, 7] absorbs those: two 23-bit words within
two bits of each other always have a codeword within distance four of both. So a
fingerprint gets, per segment, one key for each codeword near the next segment
(one or six of them), and close fingerprints share a key.

Fingerprints that share a key are joined and verified. A key shared by many
fingerprints (thousands of near copies) is resolved without pairs: fingerprints
within two bits of each other have a common value one bit away from both, so
each is posted under its 65 values and linked to the smallest one there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmbundle.llm.components import connected_components
from cdmbundle.session import work_dir

#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY = 0b101011100011
#: First bit and length of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed integer; 0 without words.

    Words are split at ASCII white space and A-Z is lower-cased. Repeated
    shingles count each time; a text shorter than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = list(zip([0, *ends[: len(words) - size]], ends[size - 1 :], strict=True))
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    for at in range(0, len(spans), HASHES_AT_ONCE):
        hashes = b"".join([digest(joined[a : b - 1], seed) for a, b in spans[at : at + HASHES_AT_ONCE]])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        # sums of up to 255 bits fit a byte, which numpy adds fastest
        ones += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans)).view(">i8")[0])


@cache
def _code() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of the 23 single bits, and per syndrome the error patterns of weight four or less (-1: none)."""
    single = []
    for bit in range(23):
        rest = 1 << bit
        for top in range(22, 10, -1):
            if rest >> top & 1:
                rest ^= GOLAY << (top - 11)
        single.append(rest)
    patterns: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= single[bit]
            patterns[syndrome].append(sum(1 << bit for bit in bits))
    table = np.full((2048, 6), -1, np.int64)
    for row, found in zip(table, patterns, strict=True):
        row[: len(found)] = found
    return np.array(single), table


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of all codewords within distance four of each 23-bit word, -1 where there are fewer than six."""
    single, table = _code()
    syndromes = np.zeros(len(words), np.int64)
    for bit, value in enumerate(single):
        syndromes ^= (words >> bit & 1) * value
    errors = table[syndromes]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def fuzzy_keys(fingerprints: np.ndarray) -> np.ndarray:
    """The keys of each fingerprint, one row each, -1 where there is none."""
    parts = [(fingerprints >> first) & ((1 << length) - 1) for first, length in SEGMENTS]
    keys = []
    for i, exact in enumerate(parts):
        near = near_codewords(parts[(i + 1) % 3])
        keys.append(np.where(near < 0, -1, (i << 34) | (exact[:, None] << 12) | near))
    return np.hstack(keys)


def _post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        keys = fuzzy_keys(rows["print"].to_numpy(np.int64))
        row, column = np.nonzero(keys >= 0)
        yield pd.DataFrame({"key": keys[row, column], "print": rows["print"].to_numpy()[row], "id": rows["id"].to_numpy()[row]})


def fingerprint_links(prints: DataFrame, crowd: int = 32) -> DataFrame:
    """Links (a, b) that connect all fingerprints within two bits of each other.

    ``prints`` has one row per fingerprint: ``print`` (long) and ``id`` (long).
    Under keys with up to ``crowd`` fingerprints every close pair is a link. In
    larger ones a pair may be linked through a third that is close to both.
    """
    posts = prints.mapInPandas(_post, "key long, print long, id long").checkpoint()
    crowded = posts.groupBy("key").count().where(F.col("count") > crowd).select("key")
    left = posts.join(crowded, "key", "left_anti")
    right = left.select("key", F.col("print").alias("other"), F.col("id").alias("b"))
    pairs = left.join(right, "key").where("id < b AND bit_count(print ^ other) <= 2").select(F.col("id").alias("a"), "b")

    flipped = F.expr("transform(sequence(0, 64), i -> if(i = 64, print, print ^ shiftleft(1L, i)))")
    around = posts.join(crowded, "key", "left_semi").select("print", "id").distinct().select("id", F.explode(flipped).alias("value"))
    # at most 65 fingerprints meet at a value
    stars = around.selectExpr("id AS b", "min(id) OVER (PARTITION BY value) AS a").where("a < b").select("a", "b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3) -> DataFrame:
    """Fingerprint every whole text and group documents whose fingerprints chain within two bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group. NULL, empty and blank texts
    have fingerprint zero and group like any other. Repeated rows stay repeated.
    A NULL id never names a group: its group takes the smallest other id, or NULL.
    Fingerprints are linked, not ids, so documents without an id hold groups together too.
    """
    work_dir(docs.sparkSession)
    digest = F.pandas_udf(lambda texts: texts.map(lambda t: simhash(t, shingle)).astype("int64"), "long")
    marked = docs.select(F.col(doc_id).alias("doc_id"), digest(F.col(text).cast("binary")).alias("print")).checkpoint()
    classes = marked.groupBy("print").agg(F.min("doc_id").alias("id")).checkpoint()
    groups = connected_components(fingerprint_links(classes.select("print", F.col("print").alias("id"))))
    rooted = classes.join(groups, F.col("print") == F.col("node"), "left").select("print", "id", F.coalesce("component", "print").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("print", "component_id")
    return marked.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
