"""Running row counts of tables that arrive as streams.

Each table's folder is a file stream; the streams are unioned as
``(table_name)`` rows (the scan reads no columns, only row counts). Every
micro-batch adds its own rows per table to the totals of the batch before and
writes the sums to a folder named after the batch id, overwriting it. A batch
replayed after a restart starts from the same totals again, so no row is counted
twice; the checkpoint keeps the stream offsets, so a restart continues where the
last committed batch ended. The current counts are those of the latest whole
folder. A run removes its own older folders, so a read costs the same however
long the stream runs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cdmbundle.sinks.fs import HadoopFS

TOTALS = "table_name string, row_count bigint"
#: Totals of this many batches stay, for readers that are still at an older one.
KEPT = 10


def _latest_totals(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """The folder of the last batch (below ``before``) whose totals were written whole, if any."""
    fs = HadoopFS(spark, folder)
    if not fs.exists(folder):
        return None
    batches = [int(e.name) for e in fs.list(folder) if e.is_dir and e.name.isdigit()]
    for batch in sorted(batches, reverse=True):
        if (before is None or batch < before) and fs.exists(f"{folder}/{batch}/_SUCCESS"):
            return f"{folder}/{batch}"
    return None


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("table_name").agg(F.sum("row_count").cast("bigint").alias("row_count"))


def start_stream_counts(
    spark: SparkSession,
    sources: Mapping[str, tuple[str, T.StructType]],
    out: str,
    *,
    source_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) counting the rows of each named stream into ``out``.

    ``sources`` maps a table name to its folder and schema.
    """
    streams = []
    for name, (folder, schema) in sources.items():
        reader = spark.readStream.format(source_format).schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        streams.append(reader.load(folder).select(F.lit(name.upper()).alias("table_name")))
    rows = streams[0]
    for s in streams[1:]:
        rows = rows.unionByName(s)

    folder, made = f"{out.rstrip('/')}/totals", []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        totals = batch.groupBy("table_name").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        if before := _latest_totals(session, folder, batch_id):
            totals = _summed(totals.unionByName(session.read.schema(TOTALS).parquet(before)))
        path = f"{folder}/{batch_id}"
        # the success file marks totals as whole, whatever the cluster's default
        marked = totals.coalesce(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        marked.mode("overwrite").parquet(path)
        made.append(path)
        if len(made) > KEPT:
            HadoopFS(session, folder).delete(made.pop(0))

    writer = (
        rows.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out.rstrip('/')}/state")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_counts(spark: SparkSession, out: str, tables: list[str] | None = None) -> DataFrame:
    """Current counts per table (0 for a listed table not yet seen)."""
    latest = _latest_totals(spark, f"{out.rstrip('/')}/totals")
    totals = spark.read.schema(TOTALS).parquet(latest) if latest else spark.createDataFrame([], TOTALS)
    if not tables:
        return totals
    names = spark.createDataFrame([(t.upper(),) for t in tables], "table_name string")
    return names.join(totals, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )
