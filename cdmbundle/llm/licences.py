"""Find the licence of every file, from its own notices or its directory's.

Passages of a file are compared with licence notices (headers, the wording of
licence files, names of licences) by the cosine of their TF-IDF vectors. A passage
has as many words as the notice and may cross line ends. Since a licence differs
from its other versions and variants in single words, such words have to agree,
whatever the cosine. A notice that is denied ("not licensed under ...") does not count. Files without a notice take the licence of the nearest
directory above them that has a licence file.

A notice is compared only where a file has its rarest required word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Given only to files that name no other licence, since many open ones begin with these words too.
RESERVED = "All-rights-reserved"
#: Licence and a passage of its header or text. Words between asterisks are required.
PASSAGES = (
    ("Apache-2.0", 'Licensed under the *Apache* License, Version *2.0* (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("Apache-2.0", "*Apache* License Version *2.0*, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MIT", 'Permission is hereby granted, free of *charge*, to any *person* obtaining a copy of this software and associated documentation files (the "Software"), to *deal* in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software'),
    ("MIT", "Permission is hereby granted, free of *charge*, to any *person* obtaining a copy of this software"),
    ("BSD-2-Clause", "*Redistribution* and use in source and *binary* forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to *endorse* or promote products derived from this software without specific prior written permission"),
    ("BSD-3-Clause", "The names of its contributors may not be used to *endorse* or promote products derived from this software without specific prior written permission"),
    ("BSD-4-Clause", "All *advertising* materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization. 4. Neither the name of the copyright holder nor the names of its contributors may be used to *endorse* or promote products derived from this software without specific prior written permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without *fee* is hereby granted, provided that the above copyright notice and this permission notice *appear* in all copies"),
    ("HPND", "Permission to use, copy, modify, and distribute this software and its *documentation* for any purpose and without *fee* is hereby granted, provided that the above copyright notice *appear* in all copies and that both that copyright notice and this permission notice appear in supporting documentation"),
    ("0BSD", 'Permission to use, copy, modify, and/or distribute this software for any purpose with or without *fee* is hereby granted. THE *SOFTWARE* IS *PROVIDED* "AS IS"'),
    ("Zlib", "Permission is granted to *anyone* to use this software for any purpose, including *commercial* applications, and to *alter* it and redistribute it freely"),
    ("BSL-1.0", "Permission is hereby granted, free of *charge*, to any person or *organization* obtaining a copy of the software and *accompanying* documentation covered by this license"),
    ("Unlicense", "This is free and *unencumbered* software released into the public *domain*"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the *Mozilla* Public License, v. *2.0*. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("MPL-1.1", "The contents of this file are subject to the *Mozilla* Public License Version *1.1* (the \"License\"); you may not use this file except in compliance with the License"),
    *((f"EPL-{version}", text.format(version)) for version in ("1.0", "2.0") for text in (
        "*Eclipse* Public License v *{}* THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
        "This program and the accompanying materials are made available under the terms of the *Eclipse* Public License v *{}*")),
    ("Artistic-1.0", 'The "*Artistic* License" Preamble The intent of this document is to state the conditions under which a *Package* may be copied'),
    ("PSF-2.0", 'PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2 1. This LICENSE *AGREEMENT* is between the *Python* Software Foundation ("PSF"), and the Individual or Organization ("*Licensee*") accessing and otherwise using this software ("Python") in source or binary form and its associated documentation. 2. Subject to the terms and conditions of this License Agreement, PSF hereby grants Licensee a nonexclusive, royalty-free, world-wide license'),
    (RESERVED, "*All* *rights* *reserved*"),
)
_GNU = (("GPL", "", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser", ("2.1", "3.0")), ("LGPL", "Library", ("2.0",)), ("AGPL", "Affero", ("3.0",)))
#: Licence, its versions, and names that declare it. Every word of a name is required.
NAMES = (
    ("Apache", ("1.0", "1.1", "2.0"), ("Apache License {}", "Apache Software License {}", "Apache {} License", "under Apache {}", "License: Apache {}", "License-Identifier: Apache-{}")),
    *((short, versions, (f"GNU {kind} General Public License {{}}", f"{short} {{}}", f"{{}} of the GNU {kind} General Public License", f"{{}} of the {short}")) for short, kind, versions in _GNU),
    ("GFDL", ("1.1", "1.2", "1.3"), ("GNU Free Documentation License {}", "GFDL {}")),
    ("MPL", ("1.0", "1.1", "2.0"), ("Mozilla Public License {}", "MPL {}")),
    ("EPL", ("1.0", "2.0"), ("Eclipse Public License {}", "EPL {}")),
    *((f"CC-BY{part}", ("1.0", "2.0", "2.5", "3.0", "4.0"), (f"CC BY{part} {{}}", f"Creative Commons Attribution {words} {{}}", f"creativecommons.org/licenses/by{part}/{{}}"))
      for part, words in (("", ""), ("-SA", "ShareAlike"), ("-ND", "NoDerivatives"), ("-NC", "NonCommercial"), ("-NC-SA", "NonCommercial ShareAlike"), ("-NC-ND", "NonCommercial NoDerivatives"))),
    ("CC0-1.0", (), ("CC0 1.0", "License-Identifier: CC0", "under CC0")),
    ("MIT", (), ("MIT License", "under MIT", "License: MIT", "License-Identifier: MIT", "licenses/MIT")),
    ("ISC", (), ("ISC License", "License: ISC", "License-Identifier: ISC")),
    ("BSD", (), ("BSD License", "License: BSD")),
    ("BSD-2-Clause", (), ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License")),
    ("BSD-3-Clause", (), ("BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License")),
    ("0BSD", (), ("License-Identifier: 0BSD",)),
    ("Zlib", (), ("zlib License", "License-Identifier: Zlib")),
    ("BSL-1.0", (), ("Boost Software License 1.0", "License-Identifier: BSL-1.0")),
    ("Unlicense", (), ("License-Identifier: Unlicense", "under the Unlicense")),
)


def _notices() -> Iterator[tuple[str, str]]:
    yield from PASSAGES
    for short, kind, versions in _GNU:
        for version in versions:
            yield f"{short}-{version}", f"under the terms of the *GNU* {kind and f'*{kind}*'} General Public License as published by the Free Software Foundation, either version *{version}* of the License"
            yield f"{short}-{version}", f"*GNU* {kind and f'*{kind}*'} General Public License Version *{version}*, June 2007 Copyright (C) Free Software Foundation, Inc."
    for licence, versions, names in NAMES:
        for name in names:
            yield from ((f"{licence}-{version}", name.format(version)) for version in versions)
            if not versions:
                yield licence, name
            elif name.endswith(" {}") and len(name.split()) > 2 and not name.startswith("under"):
                # for a version that is not said, or not known here
                yield licence, name.removesuffix(" {}")


#: Licence and one passage or name by which files declare it.
NOTICES = tuple(_notices())
#: Words that make another licence of a passage in which they are not expected, as version numbers do.
VARIANTS = frozenset({"lesser", "library", "affero"})
#: A notice is denied if one of the first words stands before it, with none but linking words between.
#: Ends of sentences are not seen, so "Why not? Licensed under ..." counts as denied.
DENIALS = ("not", "never", "no", "neither", "nor", "isn", "aren", "wasn", "cannot")
LINKING = ("t", "be", "been", "longer", "licensed", "released", "distributed", "published", "offered", "provided", "covered", "made", "available", "governed", "subject", "to", "under", "by", "the", "a", "an", "any", "terms", "conditions", "and", "of")
#: Words before a notice that are looked at for a denial.
LEAD = 10
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"


def _words(text: Column) -> Column:
    """Lower-case words in order; ``Version 2.0``, ``v2`` and ``2`` are the same, as are both spellings of license."""
    plain = F.regexp_replace(F.lower(text), r"(?:\bversion|\bv|(?<=gpl)v?)[^\p{L}\p{N}]*(?=\d)|(?<=\d)\.0(?![\p{L}\p{N}]|\.\d)", " ")
    return F.filter(F.split(F.replace(plain, F.lit("licence"), F.lit("license")), r"[^\p{L}\p{N}.]+|\.(?!\d)|(?<!\d)\."), lambda word: word != "")


def notice_matches(files: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, least: float = 0.75) -> DataFrame:
    """Best notice of each file that has one: ``key``, ``licence``, ``score``.

    ``files`` has a unique ``key`` and ``text``. Terms are weighted by how few
    files hold them; a term that no notice has counts as if one file held it. Words
    of a notice between asterisks are required, all of them if none is marked. Of
    several notices in a file the one that accounts for most words counts, so a
    whole header outweighs a licence named in passing; ties go to the first licence
    by name. Denied notices are left out. A file under several licences thus gets one of them.
    """
    spark = files.sparkSession
    marked = [(number, text, " ".join(re.findall(r"\*(.+?)\*", text)) or text) for number, (_, text) in enumerate(notices)]
    read = spark.createDataFrame(marked, "notice int, text string, required string").select("notice", _words(F.col("text")), _words(F.col("required"))).collect()
    vocabulary = sorted({word for _, words, _ in read for word in words})
    versions = {word for word in vocabulary if re.fullmatch(r"\d(\.\d)?", word)}
    texts = files.select("key", _words(F.col("text")).alias("words"))
    # a row per term of the notices
    held = {r["term"]: r["count"] for r in texts.select(F.explode(F.array_intersect("words", F.lit(vocabulary))).alias("term")).groupBy("term").count().collect()}
    total = files.count()
    weight = lambda n: math.log((1 + total) / (1 + n)) + 1

    table, shares = [], []
    for number, words, required in read:
        rarest = min(required, key=lambda word: (held.get(word, 0), -len(word), word))
        others = (VARIANTS | (versions if versions & set(required) else set())) - set(words)
        table.append((number, notices[number][0], rarest, words.index(rarest), len(words), sorted(set(required)), sorted(others)))
        values = {word: n * weight(held.get(word, 0)) for word, n in Counter(words).items()}
        norm = math.sqrt(sum(value * value for value in values.values()))
        shares += [(number, word, value / norm) for word, value in values.items()]
    table_rows = spark.createDataFrame(table, "notice int, licence string, rarest string, place int, size int, required array<string>, others array<string>")
    share_rows = spark.createDataFrame(shares, "notice int, term string, share double")
    weights = spark.createDataFrame([(word, weight(held.get(word, 0))) for word in vocabulary], "term string, weight double")

    reach, anchors = max(row[4] for row in table), sorted({row[2] for row in table})
    spots = F.filter(F.transform("words", lambda word, i: F.when(word.isin(anchors), i)), lambda i: i.isNotNull())
    first = lambda i: F.greatest(i - reach - LEAD, F.lit(0))
    around = F.transform(spots, lambda i: F.struct(F.element_at("words", i + 1).alias("rarest"), (i - first(i)).alias("at"), F.slice("words", first(i) + 1, i - first(i) + reach).alias("near")))
    start = F.col("at") - F.col("place")
    passage = F.slice("near", F.greatest(start, F.lit(0)) + 1, F.col("size") + F.least(start, F.lit(0)))
    before = F.reverse(F.slice("near", F.greatest(start - LEAD, F.lit(0)) + 1, F.greatest(F.least(start, F.lit(LEAD)), F.lit(0))))
    denied = F.coalesce(F.get(F.filter(before, lambda word: ~word.isin(*LINKING)), F.lit(0)).isin(*DENIALS), F.lit(False))
    passages = texts.select("key", F.inline(around)).join(F.broadcast(table_rows), "rarest").withColumn("passage", passage).where(~denied)
    agreed = passages.where((F.size(F.array_except("required", "passage")) == 0) & ~F.arrays_overlap("others", "passage"))
    one = ["key", "notice", "licence", "size", "passage"]
    terms = agreed.select(one).distinct().select("*", F.explode(F.array_distinct("passage")).alias("term"))
    terms = terms.join(F.broadcast(weights), "term", "left").join(F.broadcast(share_rows), ["notice", "term"], "left")
    value = (F.size("passage") - F.size(F.array_remove("passage", F.col("term")))) * F.coalesce("weight", F.lit(weight(1)))
    sums = terms.groupBy(one).agg(F.sum(value * F.coalesce("share", F.lit(0.0))).alias("dot"), F.sqrt(F.sum(value * value)).alias("norm"))
    matched = sums.withColumn("score", F.round(F.least(F.col("dot") / F.col("norm"), F.lit(1.0)), 12)).where(F.col("score") >= least)
    rank = F.struct((F.col("licence") == RESERVED).alias("last"), (-F.col("score") * F.col("size")).alias("explained"), "licence", "score")
    return matched.groupBy("key").agg(F.min(rank).alias("best")).select("key", "best.licence", "best.score")


def directory_licences(files: DataFrame) -> DataFrame:
    """The licence of every directory in ``files`` (``path``, ``licence``): ``directory``, ``licence``, ``given_by``.

    It is that of the nearest directory, itself included, with a licence file
    whose licence is known. Of several such files the first path by name counts.
    """
    placed = files.where("path IS NOT NULL").select("path", "licence", F.regexp_replace("path", "/?[^/]*$", "").alias("directory"))
    own = placed.where(F.col("licence").isNotNull() & F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE))
    own = own.groupBy("directory").agg(F.min(F.struct("path", "licence")).alias("given")).select(F.col("directory").alias("above"), "given")
    steps = "explode(transform(sequence(0, size(split(directory, '/'))), i -> struct(i AS depth, concat_ws('/', slice(split(directory, '/'), 1, i)) AS above)))"
    above = placed.select("directory").distinct().selectExpr("directory", f"{steps} AS step").select("directory", "step.*").distinct()
    nearest = above.join(own, "above").groupBy("directory").agg(F.max(F.struct("depth", "given")).alias("best"))
    return nearest.select("directory", F.col("best.given.licence").alias("licence"), F.col("best.given.path").alias("given_by"))


def scan_licences(files: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, least: float = 0.75, path: str = "path", text: str = "text", file_id: str = "file_id") -> DataFrame:
    """Return ``file_id``, ``path``, ``own_licence``, ``score``, ``licence`` and ``given_by`` for every file.

    ``licence`` is the file's own or else its directory's, NULL if neither is
    known; ``given_by`` is the licence file it comes from, NULL for its own. Files
    with a NULL path have no directory; NULL and empty texts have no notice.
    ``file_id`` identifies a row; repeated rows stay repeated.
    """
    rows = files.select(F.col(file_id).alias("file_id"), F.col(path).alias("path"), F.col(text).alias("text"))
    found = notice_matches(rows.select(F.col("file_id").alias("key"), "text"), notices, least).withColumnsRenamed({"licence": "own_licence", "key": "file_id"})
    marked = rows.select("file_id", "path").join(found, "file_id", "left")
    folders = directory_licences(marked.select("path", F.col("own_licence").alias("licence"))).withColumnRenamed("licence", "inherited")
    joined = marked.withColumn("directory", F.regexp_replace("path", "/?[^/]*$", "")).join(folders, "directory", "left")
    inherited = F.when(F.col("own_licence").isNull(), F.col("given_by"))
    return joined.select("file_id", "path", "own_licence", "score", F.coalesce("own_licence", "inherited").alias("licence"), inherited.alias("given_by"))
