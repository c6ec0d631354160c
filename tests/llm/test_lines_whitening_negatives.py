"""Line dedup, whitening and hard negatives against brute force. All rows are made up for the tests."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdmbundle.llm import hard_negatives, repeated_lines, whitening

LONG = "This line is quite long and stands in many of the documents é"


def slow_drop(rows, least_length=40, least_documents=5):
    """Per row: lines, dropped lines and what stays. A row without an id is a document of its own."""
    documents = [(i is not None, i if i is not None else repeated_lines_print(t)) for i, t in rows]
    keys = [[line.strip(" \t\n\x0b\f\r") for line in (t or "").split("\n")] for _, t in rows]
    keys = [[re.sub("[A-Z]+", lambda m: m[0].lower(), k) for k in some] for some in keys]
    holders = {}
    for doc, some in zip(documents, keys, strict=True):
        for key in some:
            holders.setdefault(key, set()).add(doc)
    out = []
    for (i, t), doc, some in zip(rows, documents, keys, strict=True):
        lines = (t or "").split("\n")
        kept = [line for line, key in zip(lines, some, strict=True) if len(key) < least_length or len(holders[key]) < least_documents or max(holders[key]) == doc]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def repeated_lines_print(text):
    import hashlib

    return hashlib.md5((text or "").encode()).digest()


def test_repeated_lines_match_brute_force(spark):
    rows = [(i, f"own {i}\n  {LONG.upper() if i % 2 else LONG}\t\nlast\n{LONG}") for i in range(6)]
    rows += [(i, "\n".join([LONG[:39], "É" * 45, LONG[:40]] * 3)) for i in range(10, 14)]
    rows += [(14, "é" * 45), (15, "É" * 45), (16, f"{LONG[:40]}\n" * 2), (20, None), (21, ""), (22, "\n"), (23, f"{LONG}\n" * 5000)]
    rows += [rows[0], (1, "another text with the id of document 1\n" + LONG), (23, LONG), (None, LONG), (None, LONG + "\nx"), (None, LONG)]
    docs = spark.createDataFrame([(*r, 7, True) for r in rows], "doc_id long, text string, place int, keep boolean")
    for length, documents in ((40, 5), (1, 2)):
        found = repeated_lines.drop_repeated_lines(docs, least_length=length, least_documents=documents).collect()
        assert sorted(map(tuple, found), key=repr) == slow_drop(rows, length, documents)
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_shared_by_rows_without_an_id_only(spark):
    rows = [(None, f"{n}\n{LONG}") for n in range(7)]
    found = repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=repr) == slow_drop(rows)
    assert sum(r.n_dropped for r in found) == 6


def test_no_line_dedup_step_leaves_the_jvm(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = repeated_lines.drop_repeated_lines(docs)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def fitted(spark, rows, **more):
    data = spark.createDataFrame([(i, None if v is None else [float(x) if x is not None else None for x in v], 1.5) for i, v in enumerate(rows)], "vec_id long, v array<double>, x double")
    data = data.select("vec_id", whitening.fixed_point(F.col("v"), 1024, 100_000).alias("x"))
    return data, whitening.fit_whitening(data, **more)


def test_whitening_matches_a_decomposed_covariance(spark):
    random = np.random.default_rng(3)
    rows = random.standard_normal((500, 12)) @ np.diag(10.0 ** -np.linspace(0, 2, 12)) + 3
    odd = [None, [None] + [1.0] * 11, [float("nan")] + [1.0] * 11, [float("inf")] + [1.0] * 11, [1e300] + [1.0] * 11, [1.0, 2.0], []]
    data, model = fitted(spark, [*rows, *odd, rows[0]])
    x = np.floor(np.vstack([rows, rows[:1]]) * 1024) + 100_000
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    assert model.rows == 501 and model.sums.tolist() == x.sum(0).astype(int).tolist()
    assert np.allclose(model.variances, values, rtol=1e-10) and model.identity_error < 1e-10
    assert np.allclose(model.explained, values / np.trace(covariance), rtol=1e-10)
    assert np.allclose(np.abs(np.sum(model.axes * axes, axis=0)), 1)
    got = data.select("vec_id", whitening.whitened(F.col("x"), model).alias("w")).orderBy("vec_id").collect()
    assert [r.w is None for r in got] == [False] * 500 + [True] * 7 + [False]
    want = (x - x.mean(0)) @ axes / np.sqrt(values)
    assert np.allclose(np.abs([r.w for r in got if r.w is not None]), np.abs(want), atol=1e-9)


@pytest.mark.parametrize("rank", [0, 1, 3])
def test_whitening_of_rows_that_vary_in_few_directions(spark, rank):
    random = np.random.default_rng(4)
    rows = random.integers(-9, 9, (60, rank)) @ random.integers(-9, 9, (rank, 10)) + 5
    _, model = fitted(spark, rows)
    assert (0 if model is None else len(model.variances)) == rank
    assert model is None or model.identity_error < 1e-9


def test_whitening_of_an_empty_table(spark):
    assert fitted(spark, [None, [None]])[1] is None


def slow_negatives(rows, positives=5, negatives=10):
    out = []
    ok = [(n, i, np.array(v), label) for n, (i, v, label) in enumerate(rows) if i is not None and label is not None and v and len(v) == 8 and None not in v and np.isfinite(v).all()]
    for n, i, v, label in ok:
        if i % 10:
            continue
        ranked = sorted((-float(w @ v), j, m, other) for m, j, w, other in ok if m != n)
        for p, j, _, _ in [r for r in ranked if r[3] == label][:positives]:
            found = [(k, -s) for s, k, _, other in ranked if other != label and 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            out += [(i, j, rank + 1, k, -p, s) for rank, (k, s) in enumerate(found)]
    return sorted(out)


def test_hard_negatives_match_brute_force(spark):
    random = np.random.default_rng(5)
    rows = [(i, random.integers(-4, 9, 8).astype(float).tolist(), int(i * 7 % 3)) for i in range(300)]
    rows += [(400, None, 1), (410, [0.0] * 8, 1), (420, [float("nan")] * 8, 1), (430, [None] * 8, 1), (440, rows[0][1], None), (None, rows[1][1], 1), (450, [1.0], 1), (460, [], 1)]
    rows += [rows[10], (20, rows[30][1], rows[20][2]), (470, (-np.array(rows[0][1])).tolist(), 9), (480, rows[7][1], 8)]
    data = spark.createDataFrame([(*r, 3, "clash") for r in rows], "vec_id long, embedding array<double>, label int, row int, anchor string")
    want = slow_negatives(rows)
    for blocks in ({}, {"slice_rows": 50, "anchor_rows": 7}):
        found = hard_negatives.hard_negatives(data, F.col("vec_id") % 10 == 0, **blocks)
        assert sorted(map(tuple, found.collect())) == want
    assert hard_negatives.hard_negatives(data.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.hard_negatives(data, F.col("vec_id") == 1).where("anchor_id <> 1").count() == 0
