"""Turn raw documents into encoded training data, stage by stage.

STAGES lists the stages in order. Each takes (spark, docs, folder) and returns the
documents it keeps, with their columns; the last one adds the piece ids. The
output of a stage is written as Parquet and read again as the next one's input.
``folder`` holds the tables that a stage learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmbundle.llm import langid, mixing, pieces, quality, simhash
from cdmbundle.session import fresh_path

#: Documents below this probability of being good are dropped.
LEAST_QUALITY = 0.5


def _with_row(docs: DataFrame) -> tuple[DataFrame, str]:
    """Give every row a number of its own, since ids may repeat or be missing, under a name that is free.

    A stage's input is a written table, which falls into the same rows each time it is read.
    """
    name = "row"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier takes for good ones."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), label="quality")
    return docs.where(quality.quality_score(F.col("text"), model) >= LEAST_QUALITY)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a known language: with letters, at most half of them unknown to every learned language."""
    model = langid.fit_languages(docs)
    known = langid.unfamiliar(F.col("text"), model) <= 0.5
    return docs.where(known & (langid.language(F.col("text"), model)["lang"] != "und"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first row of each group of near duplicates."""
    rows, row = _with_row(docs)
    groups = simhash.near_duplicates(rows, doc_id=row)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(row))
    return rows.join(others, row, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    rows, row = _with_row(docs)
    copies = mixing.mix(rows, row=row).where("copies > 0").select(row, F.sequence(F.lit(1), "copies").alias(f"{row}_copies"))
    chosen = rows.join(copies, row)
    return chosen.select(*docs.columns, F.explode(f"{row}_copies").alias(f"{row}_copy")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids of every text as ``ids``, or ``piece_ids`` if the documents have such a column."""
    return docs.select("*", pieces.encode_all(docs, pieces.load_model())["ids"].alias("ids" if "ids" not in docs.columns else "piece_ids"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("language ID", drop_unknown_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the encoded training data."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
