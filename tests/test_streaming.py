"""Streaming export and running counts survive restarts without losing or doubling rows."""

import os

from pyspark.sql import functions as F
from cdmbundle.operators.omop import CONTRACTS
from cdmbundle.streaming.counts import KEPT, read_stream_counts, start_stream_counts
from cdmbundle.streaming.export import read_stream_export, start_stream_export
from tests.conftest import local


def _split(spark, df, folder, pieces):
    """Write ``df`` as ``pieces`` parquet files into ``folder`` and return their paths."""
    df.withColumn("_pos", F.monotonically_increasing_id()).repartitionByRange(pieces, "_pos").drop("_pos").write.parquet(folder)
    return sorted(os.path.join(local(folder), f) for f in os.listdir(local(folder)) if f.startswith("part-"))


def _arrive(files, landing):
    os.makedirs(local(landing), exist_ok=True)
    for f in files:
        os.rename(f, os.path.join(local(landing), os.path.basename(f)))


def test_stream_counts_continue_after_restart(spark, sf001, scratch):
    sources, pending = {}, {}
    for table in ("death", "observation"):
        df = spark.read.parquet(os.path.join(sf001, f"{table}.parquet"))
        pending[table] = _split(spark, df, f"{scratch}/{table}-staged", 3)
        sources[table] = (f"{scratch}/{table}-landing", df.schema)
        _arrive(pending[table][:1], sources[table][0])
    out = scratch + "/counts"
    start_stream_counts(spark, sources, out).awaitTermination()
    for table in sources:
        _arrive(pending[table][1:], sources[table][0])
    start_stream_counts(spark, sources, out).awaitTermination()
    start_stream_counts(spark, sources, out).awaitTermination()
    got = {r.table_name: r.row_count for r in read_stream_counts(spark, out, list(sources)).collect()}
    assert got == {
        "DEATH": spark.read.parquet(os.path.join(sf001, "death.parquet")).count(),
        "OBSERVATION": spark.read.parquet(os.path.join(sf001, "observation.parquet")).count(),
    }


def test_stream_counts_keep_a_set_number_of_folders(spark, scratch):
    batches = KEPT + 3
    rows = spark.range(4 * batches)
    _arrive(_split(spark, rows, scratch + "/staged", batches), scratch + "/landing")
    sources, out = {"visit": (scratch + "/landing", rows.schema)}, scratch + "/counts"
    start_stream_counts(spark, sources, out, max_files_per_trigger=1).awaitTermination()
    assert [r.row_count for r in read_stream_counts(spark, out).collect()] == [4 * batches]
    assert len(os.listdir(local(out) + "/totals")) == KEPT


def test_a_batch_that_stopped_while_writing_is_counted_once(spark, scratch):
    rows = spark.range(10)
    files = _split(spark, rows, scratch + "/staged", 2)
    sources, out = {"visit": (scratch + "/landing", rows.schema)}, scratch + "/counts"
    for file in files:
        _arrive([file], scratch + "/landing")
        start_stream_counts(spark, sources, out).awaitTermination()
    # As after a stop between writing the totals and committing the batch: the second batch is replayed.
    for file in ("state/commits/1", "state/commits/.1.crc", "totals/1/_SUCCESS"):
        os.remove(f"{local(out)}/{file}")
    assert read_stream_counts(spark, out).first().row_count < 10
    start_stream_counts(spark, sources, out).awaitTermination()
    assert [r.row_count for r in read_stream_counts(spark, out).collect()] == [10]


def test_late_rows_are_exported_not_dropped(spark, sf001, scratch):
    src = spark.read.parquet(os.path.join(sf001, "measurement.parquet"))
    contract = CONTRACTS["measurement"]
    landing, out = scratch + "/landing", scratch + "/out"
    recent = src.where(F.col("measurement_date") >= "2022-01-01")
    # Older rows arriving after newer ones, as late records do.
    late = src.where((F.col("measurement_date") < "2022-01-01") | F.col("measurement_date").isNull())
    _arrive(_split(spark, recent, scratch + "/recent", 1), landing)
    start_stream_export(spark, landing, src.schema, contract, out).awaitTermination()
    _arrive(_split(spark, late, scratch + "/late", 1), landing)
    start_stream_export(spark, landing, src.schema, contract, out).awaitTermination()
    back = read_stream_export(spark, out, contract.output_schema(src.schema))
    assert back.count() == src.count()
    assert back.where(F.col("measurement_date") < "2022-01-01").count() == late.where(F.col("measurement_date").isNotNull()).count()


def test_counts_before_any_batch_are_zero(spark, scratch):
    got = {r.table_name: r.row_count for r in read_stream_counts(spark, scratch + "/none", ["death"]).collect()}
    assert got == {"DEATH": 0}
