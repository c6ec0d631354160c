"""Text operators against brute force, exact round trips and held-out rows. All texts are made up for the tests."""

import os

import pytest
import xxhash
from pyspark.sql import functions as F

from cdmbundle.llm import jobs, langid, licences, mixing, pieces, quality, simhash
from cdmbundle.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, score double, id long, size int"


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs, an empty, a blank and a very long text, copies, a repeated row, and columns named like the operators' own."""
    long = "one two three four five six " * 4000
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "The cat sat on the mat"), (5, "the CAT sat on the mat"), (6, long), (7, "###"), (4, "The cat sat on the mat"), (None, "A dog ran home"), (9, "ß▁ 中文  x")]
    return spark.createDataFrame([(i, t, "en" if t else None, "a" if i and i % 2 else None, 0.5, 1, 2) for i, t in rows], DOCS)


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    names = {i: i for i in prints}
    while True:
        new = {i: min(names[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == names:
            return names
        names = new


def test_simhash_groups_match_brute_force(spark, sf001, odd):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {r.doc_id: slow_fingerprint(r.text) for r in docs.collect()}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == slow_groups(prints)
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == 10
    assert {r.component_id for r in rows if r.doc_id in (1, 2, 3)} == {1} and {r.component_id for r in rows if r.doc_id in (4, 5)} == {4}
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_crowded_keys_keep_every_group(spark):
    centre = 0x0123456789ABCDEF
    values = sorted({centre ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a, 40)})
    links = simhash.fingerprint_links(spark.createDataFrame([(v, i) for i, v in enumerate(values)], "print long, id long"), crowd=4)
    assert all((values[r.a] ^ values[r.b]).bit_count() <= 2 for r in links.collect())
    groups = connected_components(links).collect()
    assert len(groups) == len(values) and {r.component for r in groups} == {0}


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(51)} | {100: 100, 101: 100}


def test_languages_of_held_out_documents(spark, data_dir, odd):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows) and all(0 <= r.score <= 1 for r in rows)
    for docs in (odd, odd.limit(0)):
        model = langid.fit_languages(docs)
        read = odd.select("text", langid.language(F.col("text"), model).alias("r")).collect()
        assert len(read) == 10 and all(r.r.lang == "und" and r.r.score == 0 for r in read if r.text in (None, "", " \n\t", "###"))


def test_suffix_automaton_finds_longest_matches():
    model = langid.learn({"a": "abcabd", "b": "xyz"})
    # "abcabd" is one phrase of the first text and none of its letters occur in the second
    assert model.phrases(["abcabd", "abdab"]).tolist() == [[1, 7], [2, 6]]


def test_quality_of_held_out_documents(spark, data_dir, odd):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/labels.parquet").where("quality IS NOT NULL")
    rows = jobs.document_quality(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.quality == r.predicted for r in rows) > 0.95 * len(rows)
    model = quality.fit_quality(odd, spark.createDataFrame([], "doc_id long, label int"))
    assert [r.s for r in odd.select(quality.quality_score(F.col("text"), model).alias("s")).collect()] == [0.5] * 10


def test_mix_meets_targets_and_reruns_agree(spark, data_dir, odd):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    mixed = mixing.mix(docs)
    rows = mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("size").alias("most"), F.max("copies").alias("copies")).collect()
    assert all(abs(r.taken - r.target) <= r.most and r.copies <= 2 for r in rows)
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mixing.mix(docs.repartition(7)).collect()))
    assert mixing.mix(odd).count() == 10 and mixing.mix(odd.limit(0)).count() == 0


def test_targets_are_capped_and_shared_again():
    assert mixing.targets({"a": 10, "b": 100, None: 100}) == {"a": 20.0, "b": pytest.approx(295 / 3), None: pytest.approx(590 / 3)}


def test_pieces_match_the_model_and_restore_texts(spark, sf001, odd):
    from sentencepiece import SentencePieceProcessor

    own = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs, model = spark.read.parquet(f"{sf001}/documents.parquet").select("text").union(odd.select("text")), pieces.load_model()
    rows = docs.select("text", pieces.encode_all(docs, model).alias("c")).select("text", "c.*", pieces.decode(F.col("c.ids"), model).alias("back")).collect()
    assert all(r.ids == (None if r.text is None else own.encode(r.text)) for r in rows)
    assert all(r.restored == (r.back == r.text) for r in rows) and sum(not r.restored for r in rows) == 1  # the one with a literal ▁


def test_lattice_fold_and_both_cuts_agree(spark):
    model, units = pieces.load_model(), ["▁international", "▁aaaaaaa", "▁▁▁▁▁x", "ing", "▁thereonnd"]
    paths = {r.unit: [r.unit[a:b] for a, b in zip(r.cuts, r.cuts[1:])] for r in pieces.lattice_paths(spark.createDataFrame([(u,) for u in units], "unit string"), model).collect()}
    assert paths == {u: model.segment(u) for u in units} == {u: model._segment_long(u) for u in units}


def test_licences_come_from_notices_and_directories(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", "print(1)"), (3, "a/b/y.py", "intro\nLicensed under the Apache License, Version 2.0.\nmore"),
        (4, "z.py", None), (5, None, ""), (6, "a/b/c/LICENSE.txt", "This work is licensed under the GNU General Public License, version 3."), (7, "a/z.py", "the licence of the public version is general"),
    ]
    files = spark.createDataFrame([(*r, "clash") for r in rows], "file_id long, path string, text string, licence string")
    found = {r.file_id: (r.own_licence, r.licence, r.given_by) for r in licences.scan_licences(files).collect()}
    assert found == {
        1: ("MIT", "MIT", None), 2: (None, "GPL-3.0", "a/b/c/LICENSE.txt"), 3: ("Apache-2.0", "Apache-2.0", None), 4: (None, None, None),
        5: (None, None, None), 6: ("GPL-3.0", "GPL-3.0", None), 7: (None, "MIT", "a/LICENSE"),
    }
    assert licences.scan_licences(files.limit(0)).count() == 0


def test_licence_headers_versions_and_variants(spark):
    gpl = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version."
    texts = {
        "Licensed under the MIT License.": "MIT", gpl.format(3): "GPL-3.0", gpl.format(2): "GPL-2.0", gpl.format("2.1").replace("General", "Lesser General"): "LGPL-2.1",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "# SPDX-License-Identifier: MIT": "MIT", "GNU General Public License, version 2.": "GPL-2.0", "CC BY-SA 4.0": "CC-BY-SA-4.0", "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "This module came out of a longer piece of work and is released under the MIT License. since the authors wanted others to use it": "MIT",
        "Copyright Example. All rights reserved.": "All-rights-reserved", "All rights reserved. Released under the MIT License.": "MIT", "we commit to the version 2 of the plan": None,
    }
    files = spark.createDataFrame([(0, "a/LICENSE", "Released under the ISC License.")] + [(i, f"a/{i}.py", t) for i, t in enumerate(texts, 1)], "file_id long, path string, text string")
    found = {r.file_id: r for r in licences.scan_licences(files).collect()}
    assert {t: found[i].own_licence for i, t in enumerate(texts, 1)} == texts
    assert [(r.licence, r.given_by) for r in found.values() if r.own_licence is None] == [("ISC", "a/LICENSE")]
