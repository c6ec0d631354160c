"""Page and vector operators against brute force and exact round trips."""

import hashlib
import io
import zipfile

import numpy as np
import pyarrow as pa

from cdmbundle.llm import near_vectors, neighbours, url_filter, web_archive


def test_archives_restore_every_page(spark, scratch):
    big, nan = "<p>" + "x" * 200, float("nan")
    rows = [(5, "http://a/ü?q=1\r\n", big), (3, None, big), (7, "u", "small"), (8, "u", "small"), (9, "u", None), (10, "u", "é" * 60), (5, "http://a/ü?q=1\r\n", big)]
    pages = spark.createDataFrame([(*r, "clash", nan) for r in rows], "page_id long, url string, html string, digest string, first double")
    found = web_archive.read_archives(web_archive.write_archives(pages, scratch)).collect()
    want = sorted((i, u or "", len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), 3 if h == big and i != 3 else None) for i, u, h in rows)
    assert sorted((r.record_id, r.url or "", r.payload_bytes, r.payload_digest, r.refers_to) for r in found) == want
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in found)
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0), scratch)).count() == 0


def test_directory_with_zip64_fields(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    raw = io.BytesIO()
    web_archive.write_package(raw, [b"first record", b"second"])
    places = web_archive.members(pa.BufferReader(raw.getvalue()))
    with zipfile.ZipFile(raw) as package:
        assert {name: raw.getvalue()[at : at + n] for name, (at, n) in places.items()} == {name: package.read(name) for name in package.namelist()}


def test_rules_and_learned_verdicts(spark):
    urls = ["http://x.NET/a", "https://w.example.net/en/1?q#f", "https://example.com/de/9", "http://sub.org/fr/", "http://net", "nothing", None, "http://example.com/en/1#a/b", "http://notnet/x"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls * 3)], "page_id long, url string, rule string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(rows) == 27 and {r.verdict for r in rows.values()} <= {"allow", "block"}
    assert [rows[i].rule for i in range(9)] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", None, None, None, None, None]
    assert [(rows[i].host, rows[i].path) for i in (0, 1, 4, 5, 6, 7)] == [("x.net", "/a"), ("w.example.net", "/en/1"), ("net", ""), ("", ""), ("", ""), ("example.com", "/en/1")]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_given_examples_teach_what_rules_do_not_say(spark):
    url = lambda i, bad: f"http://site{i}.example/{'9' * 12 if bad else 'about'}/{i}"
    known = [(url(i, i % 2), "block" if i % 2 else "allow") for i in range(200)]
    examples = spark.createDataFrame([*known, (None, "allow"), (url(1, True), None), (url(3, True), "maybe")], "url string, verdict string")
    pages = spark.createDataFrame([(i, url(i, i % 3 == 0)) for i in range(200, 300)], "page_id long, url string")
    rows = url_filter.judge_urls(pages, rules={}, examples=examples).collect()
    assert len(rows) == 100 and all(r.rule is None and (r.verdict == "block") == (r.page_id % 3 == 0) for r in rows)


def vectors(spark, seed=1):
    random = np.random.default_rng(seed)
    base = random.standard_normal((150, 16))
    near = base[:40] + 0.04 * random.standard_normal((40, 16))
    hot = base[0] + 0.05 * random.standard_normal((120, 16))
    rows = [(i, v.tolist(), int(i % 2) if i < 150 else 0) for i, v in enumerate(np.vstack([base, near, hot]))]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] + [1.0] * 15, 0), (903, [None] + [1.0] * 15, 0), (904, base[0].tolist(), None), (905, base[2].tolist(), 0), (5, rows[5][1], rows[5][2])]
    return spark.createDataFrame([(*r, "clash", 1) for r in rows + odd], "vec_id long, embedding array<double>, label int, cell string, copies int")


def test_near_vectors_match_brute_force(spark):
    data = vectors(spark)
    rows = data.collect()
    ok = [r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding) and r.label is not None for r in rows]
    unit = np.array([np.array(r.embedding) / np.linalg.norm(r.embedding) if good else np.zeros(16) for r, good in zip(rows, ok)])
    near = [[j for j in range(len(rows)) if j != i and ok[i] and ok[j] and rows[i].label == rows[j].label and unit[i] @ unit[j] >= 0.98] for i in range(len(rows))]
    name = [r.vec_id for r in rows]
    while (new := [min([name[i], *(name[j] for j in near[i])]) for i in range(len(rows))]) != name:
        name = new
    want = sorted((r.vec_id, len(n), c, c == r.vec_id) for r, n, c in zip(rows, near, name))
    for crowd in (4096, 16):
        assert sorted(map(tuple, near_vectors.near_duplicate_vectors(data, crowd=crowd).collect())) == want
    assert near_vectors.near_duplicate_vectors(data.limit(0)).count() == 0


def recall(data):
    """Share of the rows found for every twentieth vector that are among its true 20 nearest."""
    rows = neighbours.nearest(data, data.where("vec_id % 20 = 0")).collect()
    ids, matrix = zip(*((r.vec_id, r.embedding) for r in data.select("vec_id", "embedding").collect()))
    matrix, place, hits = np.array(matrix), {v: i for i, v in enumerate(ids)}, 0
    assert len(rows) == 20 * sum(i % 20 == 0 for i in ids)
    for r in rows:
        scores = matrix @ matrix[place[r.query_id]]
        least = np.sort(np.delete(scores, place[r.query_id]))[-20]
        hits += r.score >= least - 1e-12 * max(1, abs(least))
    return hits / len(rows)


def test_nearest_vectors_of_unequal_lengths(spark, data_dir):
    data = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    for length in ("0.5 + pmod(hash(vec_id), 100) / 100D", "if(vec_id = 7, 1e9, 1D)"):
        scaled = data.selectExpr("vec_id", f"transform(embedding, x -> x * ({length})) AS embedding")
        assert recall(scaled) >= 0.9


def test_nearest_vectors_recall_and_order(spark, data_dir):
    assert recall(spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")) >= 0.9
    few = vectors(spark)
    found = neighbours.nearest(few, few.where("vec_id IN (5, 900, 901)"), k=400).collect()
    assert {r.query_id for r in found} == {5} and len(found) == len({r.vec_id for r in found}) == 311
    assert [r.rank for r in sorted(found, key=lambda r: (-r.score, r.vec_id))] == list(range(1, 312))
    assert neighbours.nearest(few.limit(0), few).count() == 0
