"""Allow or block URLs: by rules, else by gradient-boosted trees on lexical features.

A rule names a host and the beginning of a path; it holds for the host and all
its subdomains, and the longest rule that fits wins. URLs that a rule judges are
the labelled examples from which the trees learn to judge the rest, along with
any labelled URLs that the caller has.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdmbundle.operators.lookups import stored

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Parts of the examples, each described by what the other parts say of its host suffixes.
FOLDS = 5


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and where there is no ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring_index(F.substring(url, F.instr(url, "://") + 3, F.length(url)), "?", 1)).otherwise("")
    rest = F.coalesce(F.substring_index(rest, "#", 1), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.substring(rest, F.length(host) + 1, F.length(rest))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule (``host/path``) that fits, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, start = rule.split("/", 1)
        found = F.when((host.eqNullSafe(name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + start)), rule).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how a URL is written."""
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    share = lambda c: 1 - F.length(F.translate(host, c, "")) / F.length(host)
    counts = [F.when(F.contains(host, F.lit(c)), -share(c) * F.log2(share(c))).otherwise(0.0) for c in string.ascii_lowercase + string.digits + "-."]
    entropy = sum(counts[1:], counts[0])
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return {
        "length": F.length(url).cast("double"),
        "depth": count(path, "/[^/]"),
        "digits": count(url, "[0-9]") / size,
        "entropy": entropy,
        "parameters": count(url, "[?&][^=&]+="),
        "labels": count(host, "[^.]+"),
        "hyphens": count(host, "-"),
        "first_part": F.length(F.regexp_extract(path, "^/([^/]*)", 1)).cast("double"),
    }


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, url: str = "url", page_id: str = "page_id", sample: int = 20_000, trees: int = 10, depth: int = 3, prior: float = 20.0, examples: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` (or NULL) and ``verdict`` (allow or block) for every row.

    The trees learn from at most ``sample`` URLs, picked by a hash of the URL, out of those
    that a rule judges and of ``examples`` (``url`` and ``verdict``; other verdicts than allow and block are left out). They also know how often each host suffix (the last two
    labels) is blocked in that sample, drawn towards the overall share as if by
    ``prior`` more URLs. If the sample holds one verdict only, the rest gets it;
    without a sample the rest is allowed.
    """
    host, path = split_url(F.col(url))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("suffix", F.substring_index("host", ".", -2))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, verdict).otherwise(ruled)
    rows = rows.withColumn("ruled", ruled)

    labelled = rows.where("ruled IS NOT NULL").select("url", "host", "path", "suffix", (F.col("ruled") == "block").cast("double").alias("label"))
    if examples is not None:
        host, path = split_url(F.col("url"))
        parts = examples.where("verdict IN ('allow', 'block')").select("url", host.alias("host"), path.alias("path"), "verdict")
        labelled = labelled.union(parts.select("url", "host", "path", F.substring_index("host", ".", -2), (F.col("verdict") == "block").cast("double")))
    # about three times the sample passes the bound on the hash, so the sort stays small however many URLs there are
    share = min(1.0, 3 * sample / max(labelled.count(), 1))
    low = labelled.where(F.xxhash64("url") <= min(int(share * 2**64) - 2**63, 2**63 - 1))
    labelled = stored(low.orderBy(F.xxhash64("url"), "url").limit(sample), "labelled-urls")
    shares = labelled.agg(F.count("*").alias("n"), F.avg("label").alias("blocked")).first()
    if not shares["n"] or shares["blocked"] in (0.0, 1.0):
        learned = F.lit("block" if shares["blocked"] == 1.0 else "allow")
        return rows.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"))
    suffixes = labelled.groupBy("suffix").agg(((F.sum("label") + prior * shares["blocked"]) / (F.count("*") + prior)).alias("suffix_blocked"))

    # an example's own label must not show in its suffix's share, so that comes from the other folds
    suffix, fold = Window.partitionBy("suffix"), Window.partitionBy("suffix", F.pmod(F.xxhash64("url"), F.lit(FOLDS)))
    others = lambda total: total.over(suffix) - total.over(fold)
    taught = labelled.withColumn("suffix_blocked", (others(F.sum("label")) + prior * shares["blocked"]) / (others(F.count("*")) + prior))
    known = rows.join(F.broadcast(suffixes), "suffix", "left").fillna(shares["blocked"], ["suffix_blocked"])  # at most `sample` suffixes

    def described(known: DataFrame) -> DataFrame:
        features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
        return VectorAssembler(inputCols=[*features, "suffix_blocked"], outputCol="features").transform(known.withColumns(features))

    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=3).fit(described(taught).select("features", "label"))
    judged = model.transform(described(known))
    learned = F.when(vector_to_array("probability")[1] > 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"))
