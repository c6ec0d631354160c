"""Rows with missing, repeated and very large ids, and languages in many scripts. All rows are made up for the tests."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cdmbundle.llm import langid, mixing, near_vectors, neighbours, simhash

BIG = 2**60


def test_documents_without_an_id_hold_groups_together(spark, monkeypatch):
    prints = {"a": 0, "b": 0b11, "c": 0b1111, "d": 0xFF0000}
    monkeypatch.setattr(simhash, "simhash", lambda text, shingle: prints[text.decode()])
    docs = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c"), (None, "d")], "doc_id long, text string")
    rows = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(rows, key=repr) == [(1, 1), (3, 1), (None, 1), (None, None)]


def test_mix_keeps_ids_and_spreads_copies(spark):
    rows = [(BIG + 1, "one two", "a"), (BIG + 3, "three", "a"), (None, "four five", "a")] + [(7, "a copy of seven", "b")] * 5000
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = mixed.groupBy("doc_id").agg(F.count("*").alias("n"), F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert {r.doc_id: r.n for r in found} == {BIG + 1: 1, BIG + 3: 1, None: 1, 7: 5000}
    assert all(abs(r.taken - r.target) <= 4 for r in found if r.doc_id == 7)


def test_languages_in_seven_scripts_are_told_apart():
    random = np.random.default_rng(1)
    alphabets = {"latin": (0x61, 26), "greek": (0x3B1, 24), "cyrillic": (0x430, 32), "armenian": (0x561, 38), "hebrew": (0x5D0, 27), "chinese": (0x4E00, 3000), "korean": (0xAC00, 2000)}

    def text(name, words):
        first, size = alphabets[name]
        return " ".join("".join(chr(first + int(size * random.random() ** 2)) for _ in range(5)) for _ in range(words))

    model = langid.learn({name: text(name, 1000) for name in alphabets})
    for name in alphabets:
        assert (model.predict(pd.Series([text(name, 30) for _ in range(20)]))["lang"] == name).mean() >= 0.95


def test_a_repeated_training_row_counts_once(spark):
    rows = [(1, "hello there", "en")] * 500 + [(2, "guten tag", "de"), (3, "good day", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    once = langid.fit_languages(docs.distinct())
    assert [a.tolist() for a in langid.fit_languages(docs).automata] == [a.tolist() for a in once.automata]


def test_different_vectors_with_one_id_are_all_found(spark):
    rows = [(20, [1.0, 0.0]), (20, [3.0, 0.0]), (1, [2.0, 1.0]), (1, [9.0, 0.0]), (1, [9.0, 0.0])]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(data, data.where("vec_id = 20 AND embedding[0] = 1")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 9.0), (2, 20, 3.0), (3, 1, 2.0)]


def test_few_cosines_are_computed(spark, data_dir):
    """Pairs that a block admits, over all blocks, against all pairs of a label."""
    rows = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").where("label IS NOT NULL AND embedding IS NOT NULL").toPandas()
    compared = pairs = 0
    for _, group in rows.groupby("label"):
        unit = near_vectors._unit(near_vectors.matrix(group["embedding"]))
        turned, width = unit @ near_vectors.rotation(unit.shape[1]), unit.shape[1]
        for block, share in zip(near_vectors._blocks(width, 8), near_vectors._shares(width, 8, 0.98), strict=True):
            a, b = near_vectors._admitted(turned[:, block], turned[:, block], share)
            compared += int((a < b).sum())
        pairs += len(group) * (len(group) - 1) // 2
    assert compared < pairs / 10


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Different documents with one id, a near copy, a missing id, and columns named like those of the stages."""
    words = [f"word{i} of document" for i in range(40)]
    text = lambda first: " ".join(words[first : first + 20])
    rows = [(1, text(0)), (1, text(20)), (2, text(0)), (None, text(5)), (None, text(5)), (3, None)]
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame([(*r, "x", "s", n, 9, [1]) for n, r in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long, row int, ids array<int>").coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def test_pipeline_stages_lose_no_row_by_its_id(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.n_chars for r in kept.collect()) == [0, 1, 3, 5]
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.where("row <> 9 OR text IS NULL").count() == 0
    # one source takes one and a half times its words
    size = docs.selectExpr("sum(regexp_count(text, '[^ ]+')) AS n").first().n
    assert abs(mixed.selectExpr("sum(regexp_count(text, '[^ ]+')) AS n").first().n - 1.5 * size) <= 60
    encoded = corpus_pipeline.encode_texts(spark, docs, "")
    assert encoded.columns == [*docs.columns, "piece_ids"] and encoded.where("ids[0] = 1").count() == 6


def test_pipeline_drops_unknown_languages(spark, docs):
    more = docs.limit(1).selectExpr("explode(array('это совсем другой язык', 'word document из of', 'Word OF Document', '12 !')) AS text", "doc_id", "lang", "source", "n_chars", "row", "ids")
    kept = corpus_pipeline.drop_unknown_language(spark, docs.where("doc_id < 3").unionByName(more), "")
    assert {r.text for r in kept.where("text NOT LIKE 'word%of document'").collect()} == {"word document из of", "Word OF Document"}
