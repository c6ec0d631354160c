"""Ready-made jobs of (spark, folder) over a folder with one Parquet table per name.

Each applies one operator of this subpackage to a whole table: ``documents``
(doc_id, text, lang, source), ``labels`` (doc_id, quality), ``pages`` (page_id, url,
html) or ``embeddings`` (vec_id, embedding, label).

Classifiers hold out the documents whose CRC-32 of the id, as text, leaves 2 when
divided by 4, so that their results can be judged on rows they never saw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmbundle.llm import (
    langid,
    mixing,
    near_vectors,
    neighbours,
    pieces,
    quality,
    repeated_lines,
    simhash,
    url_filter,
    web_archive,
    whitening,
)
from cdmbundle.session import fresh_path

GOOD = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _table(spark, folder, "documents")
    model = langid.fit_languages(docs.where(~held_out()))
    read = docs.select("doc_id", held_out().alias("held_out"), langid.language(F.col("text"), model).alias("read"))
    return read.select("doc_id", "held_out", F.col("read.lang").alias("lang_pred"), "read.score")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mixing.mix(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    docs, model = _table(spark, folder, "documents"), pieces.load_model()
    coded = docs.select("doc_id", pieces.encode_all(docs, model).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").alias("n_pieces"), "coded.ids", "coded.restored")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels.where(~held_out()), label="quality")
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archive packages and read the records back."""
    archives = web_archive.write_archives(_table(spark, folder, "pages"), fresh_path(spark, "archives"))
    return web_archive.read_archives(archives).select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and duplicate group of every embedding."""
    return near_vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines in every document, how many of them other documents repeat, and a digest of what stays."""
    kept = repeated_lines.drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", F.col("n_dropped").cast("long").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight directions in which embeddings vary most, at unit variance.

    Embeddings are taken as positive fixed-point numbers of 1/1024 each.
    ``deviation`` is the exact squared distance from the mean, times the squared number of rows; NULL if no long holds it.
    """
    vectors = _table(spark, folder, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding"), 1024, 100_000).alias("x"))
    model = whitening.fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    n, sums = F.lit(model.rows).cast("long"), F.lit([int(s) for s in model.sums]).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: F.try_multiply(n * x - s, n * x - s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, d))
    rows = vectors.where(F.size("x") == len(model.sums)).select("vec_id", deviation.alias("deviation"), F.posexplode(whitening.whitened(F.col("x"), model)).alias("at", "whitened"))
    explained = F.element_at(F.lit([float(e) for e in model.explained]), F.col("at") + 1)
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))
