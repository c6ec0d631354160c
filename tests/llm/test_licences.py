"""The licence scan against whole licence openings, denials, and a plain comparison of all word windows."""

import math
from collections import Counter

from pyspark.sql import functions as F

from cdmbundle.llm import licences

EPL = '''Eclipse Public License - v 2.0

THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE ("AGREEMENT"). ANY USE, REPRODUCTION OR DISTRIBUTION
OF THE PROGRAM CONSTITUTES RECIPIENT'S ACCEPTANCE OF THIS AGREEMENT.

"Secondary License" means either the GNU General Public License, Version 2.0, or any later versions of that license.'''
EPL_HEADER = '''/* This program and the accompanying materials are made available under the
 * terms of the Eclipse Public License 2.0 which is available at http://www.eclipse.org/legal/epl-2.0.
 * This Source Code may also be made available under the following Secondary Licenses:
 * GNU General Public License, version 2 with the GNU Classpath Exception. */'''
TEXTS = {
    EPL: "EPL-2.0", EPL_HEADER: "EPL-2.0", EPL.replace("v 2.0", "v 1.0"): "EPL-1.0",
    "This is not licensed under the MIT License.": None, "It isn't available under the terms of the GNU General Public License, version 3.": None,
    "This file is no longer licensed under the Apache License, Version 2.0, but released under the MIT License.": "MIT",
    "Do not sell it. MIT License": "MIT",
    "not " * 30: None, "MIT License": "MIT", "": None,
}


def slow_licence(words, notices, weight, least):
    """The licence of the window that accounts for most words, of all windows as long as a notice."""
    best = (2, 0, "", None)
    for licence, terms, required, others in notices:
        if not required <= set(words):
            continue
        wanted, size = Counter(terms), len(terms)
        for at in range(len(words)):
            window = words[at : at + size]
            before = [w for w in reversed(words[max(0, at - licences.LEAD) : at]) if w not in licences.LINKING]
            if not required <= set(window) or others & set(window) or before[:1] and before[0] in licences.DENIALS:
                continue
            found = Counter(window)
            dot = sum(n * wanted[w] * weight(w) ** 2 for w, n in found.items())
            score = dot / math.prod(math.sqrt(sum((n * weight(w)) ** 2 for w, n in c.items())) for c in (found, wanted))
            if score >= least:
                best = min(best, (licence == licences.RESERVED, round(-score * size, 9), licence, score))
    return best[2] or None


def test_licences_match_a_comparison_of_all_windows(spark, sf001):
    own = spark.createDataFrame([(-i, text) for i, text in enumerate(TEXTS, 1)], "key long, text string")
    files = own.union(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text"))
    found = {r.key: r.licence for r in licences.notice_matches(files).collect()}
    assert {text: found.get(-i) for i, text in enumerate(TEXTS, 1)} == TEXTS

    cut = lambda df: {r.key: r.words or [] for r in df.select("key", licences._words(F.col("text")).alias("words")).collect()}
    texts = cut(files)
    terms = cut(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(licences.NOTICES)], "key long, text string"))
    marked = cut(spark.createDataFrame([(i, " ".join(text.split("*")[1::2]) or text) for i, (_, text) in enumerate(licences.NOTICES)], "key long, text string"))
    known = {w for words in terms.values() for w in words}
    held = Counter(w for words in texts.values() for w in set(words) & known)
    weight = lambda w: math.log((1 + len(texts)) / (1 + (held[w] if w in known else 0))) + 1
    versions = {w for w in known if w.replace(".", "", 1).isdigit() and len(w) in (1, 3) and (len(w) == 1 or w[1] == ".")}
    notices = [(licence, terms[i], set(marked[i]), (licences.VARIANTS | (versions if versions & set(marked[i]) else set())) - set(terms[i])) for i, (licence, _) in enumerate(licences.NOTICES)]
    slow = {key: slow_licence(words, notices, weight, 0.75) for key, words in texts.items()}
    assert {k: v for k, v in slow.items() if v} == found and len(found) > len(TEXTS) - 5
