"""Drop lines that many documents share, by keep bitmaps.

Every long line becomes a hash. The hashes are range-partitioned together with
their documents, so that one line held by a third of all documents spreads over
many partitions, and are sorted there by document and position. A pass over the
sorted rows marks the first occurrence of a line in each document; these are counted
per hash, combined before they are shuffled. Lines that too many documents hold
stay in the last of them only.

The result is not text but one keep bitmap per document, compressed to the runs of
lines that stay. Texts are read a second time, to apply it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdmbundle.session import work_dir

BLANKS = " \t\n\x0b\f\r"


def same_case(line: Column) -> Column:
    """A-Z in lower case, and nothing else."""
    # lower() changes only A-Z in ASCII text, and is much faster there
    return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


def _whole(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def _print(text: str) -> Column:
    return F.unhex(F.md5(_whole(text)))


def keep_bitmaps(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least_length: int = 40, least_documents: int = 5) -> DataFrame:
    """The lines to keep of every document that loses some.

    Lines are equal if they are so without outer ASCII white space and with A-Z in lower
    case. A line of at least ``least_length`` characters that at least ``least_documents``
    documents hold loses all its occurrences except those in the document with the
    largest id. Returns ``doc_id``, ``print`` (MD5 of the text) and ``keep``, the runs
    of kept lines (``first`` from 0, ``lines``), which is empty if nothing is kept.

    Rows with the same id are one document, and a row without an id is a document
    of its own that comes before all others; repeated rows count once.
    """
    work_dir(docs.sparkSession)
    lines = docs.select(F.col(doc_id).alias("doc_id"), _print(text).alias("print"), F.posexplode(F.split(_whole(text), "\n", -1)).alias("place", "line"))
    cut = lines.where(F.length("line") >= least_length).select("doc_id", "print", "place", F.btrim("line", F.lit(BLANKS)).alias("line"))
    owner = F.when(F.col("doc_id").isNull(), F.col("print")).alias("owner")
    keys = cut.where(F.length("line") >= least_length).select("doc_id", "print", owner, "place", same_case(F.col("line")).alias("key"))
    hashes = keys.select(F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("more"), "doc_id", "owner", "print", "place")
    dealt = hashes.repartitionByRange("hash", "more", "doc_id", "owner").sortWithinPartitions("hash", "more", "doc_id", "owner", "place")
    nth = F.row_number().over(Window.partitionBy("hash", "more", "doc_id", "owner").orderBy("place"))
    held = dealt.select("hash", "more", F.struct("doc_id", "owner").alias("doc"), "print", "place", (nth == 1).alias("opens")).checkpoint()
    shared = held.groupBy("hash", "more").agg(F.count_if("opens").alias("holders"), F.max("doc").alias("last")).where(F.col("holders") >= least_documents)
    # written first, so that the join has shuffles of its own and can split a line that very many documents hold
    dropped = held.join(shared.checkpoint(), ["hash", "more"]).where("doc < last")
    gone = dropped.groupBy("doc.doc_id", "print").agg(F.sort_array(F.collect_set("place")).alias("gone"))
    # what lies between two dropped lines is a run of kept ones; the last run is open
    edges = gone.select("doc_id", "print", F.concat(F.array(F.lit(-1)), "gone", F.array(F.lit(2**31 - 1))).alias("edges"))
    runs = F.expr("transform(sequence(0, size(edges) - 2), i -> struct(edges[i] + 1 AS first, edges[i + 1] - edges[i] - 1 AS lines))")
    return edges.select("doc_id", "print", F.filter(runs, lambda run: run["lines"] > 0).alias("keep"))


def drop_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least_length: int = 40, least_documents: int = 5) -> DataFrame:
    """Drop the lines that ``keep_bitmaps`` gives up, from whole texts.

    Returns one row per input row: ``doc_id``, ``n_lines`` before, ``n_dropped`` and
    the remaining ``text``. A NULL text is one empty line, like an empty one.
    """
    bitmaps = keep_bitmaps(docs, text, doc_id, least_length, least_documents)
    bitmaps = bitmaps.select(F.col("doc_id").alias("_id"), F.col("print").alias("_print"), "keep")
    rows = docs.select(F.col(doc_id).alias("doc_id"), _whole(text).alias("text"), _print(text).alias("print"))
    both = rows.join(bitmaps, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print")), "left")
    split = both.select("doc_id", "text", "keep", F.split("text", "\n", -1).alias("all"))
    kept = F.flatten(F.transform("keep", lambda run: F.slice("all", run["first"] + 1, run["lines"])))
    left = split.select("doc_id", "text", F.size("all").cast("long").alias("n_lines"), F.when(F.col("keep").isNotNull(), kept).alias("kept"))
    dropped = F.when(F.col("kept").isNotNull(), F.col("n_lines") - F.size("kept")).otherwise(0).alias("n_dropped")
    return left.select("doc_id", "n_lines", dropped, F.coalesce(F.array_join("kept", "\n"), "text").alias("text"))
