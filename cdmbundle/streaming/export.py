"""Continuous export of a table as its files arrive.

The source folder is read as a Structured Streaming file source; each
micro-batch goes through the table's contract and is appended in the table
dialect by Spark's file sink. The sink's commit log (``_spark_metadata`` in
the output folder) and the query's checkpoint (kept beside the output) make
the export exactly-once: after a stop, a restart with the same folders
resumes from the last committed batch, neither losing nor repeating rows.

There is no watermark and no aggregation, so no row is ever dropped for
arriving late: a row dated weeks before its neighbours is exported like any
other. Reading the output folder back goes through the commit log, so files
of an interrupted batch are never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cdmbundle.operators.contracts import TableContract
from cdmbundle.session import pin_utc
from cdmbundle.sinks.dialects import TABLE
from cdmbundle.sinks.records import read_table_parts


def restart_state_path(out: str) -> str:
    """Where the export keeps its restart state: a folder beside the output."""
    return out.rstrip("/") + ".state"


def start_stream_export(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    contract: TableContract,
    out: str,
    *,
    source_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    lenient: bool = False,
) -> StreamingQuery:
    """Start (or resume) exporting every file that lands in ``source_dir``.

    ``available_now`` processes what is there and stops; otherwise the query
    keeps running and picks up new files as they arrive.
    """
    pin_utc(spark)
    reader = spark.readStream.format(source_format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = contract.apply(reader.load(source_dir), lenient)
    writer = (
        rows.writeStream.format("csv")
        .options(**TABLE.writer_options())
        .option("header", "false")
        .option("checkpointLocation", restart_state_path(out))
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out)


def read_stream_export(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a streamed export, read with the extract's schema."""
    return read_table_parts(spark, out, schema)
