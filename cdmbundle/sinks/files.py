"""Writing and reading the bundle's delimited files.

* ``write_delimited`` encodes a DataFrame as headerless part files, one task
  per partition, and counts the rows while writing (an ``Observation``), so
  the count costs no second scan.
* ``write_single_file`` delivers one file with one header line without a
  single-task write: the parts are encoded in parallel, then joined. On HDFS
  the join is the metadata-only ``concat``; on a local or shared POSIX mount
  every part is copied by its own Spark task to its offset in a
  pre-sized target file (positional writes, so a retried task rewrites the
  same bytes). Other stores use their connector's ``concat`` where it has
  one, and are otherwise refused before anything is written.
* ``write_report`` writes a small report (a manifest, the counts) as one file
  with a header, in the report dialect.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdmbundle.sinks.dialects import REPORT, TABLE, Dialect
from cdmbundle.sinks.fs import HadoopFS, local_path


class OutputExistsError(FileExistsError):
    """The output path already exists; an export never writes over one."""


def _refuse_existing(fs: HadoopFS, path: str) -> None:
    if fs.exists(path):
        raise OutputExistsError(path)


def _sibling(path: str, label: str) -> str:
    head, _, tail = path.rstrip("/").rpartition("/")
    return f"{head}/_{tail}.{label}-{uuid.uuid4().hex[:12]}"


def write_delimited(df: DataFrame, path: str, dialect: Dialect = TABLE, header: bool = False) -> int:
    """Write headerless (or headed) part files in parallel; return the rows written.

    The folder must not exist. No shuffle is added: the parts follow the
    DataFrame's partitions.
    """
    fs = HadoopFS(df.sparkSession, path)
    _refuse_existing(fs, path)
    observed = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    counted.write.options(**dialect.writer_options()).option("header", str(header).lower()).csv(path)
    return int(observed.get["rows"])


def part_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """The data part files of a written folder, in name order, with their sizes."""
    fs = HadoopFS(spark, folder)
    return [(e.path, e.size) for e in fs.list(folder) if e.name.startswith("part-") and not e.is_dir]


def clean_part_folder(spark: SparkSession, folder: str) -> None:
    """Remove the commit marker and checksum files Spark left in a folder it just wrote."""
    fs = HadoopFS(spark, folder)
    for e in fs.list(folder):
        if e.name == "_SUCCESS" or e.name.endswith(".crc"):
            fs.delete(e.path)


def _copy_into(target: str, skip: int):
    """Task body: copy each listed part, less its first ``skip`` bytes, to its offset in the pre-sized target file."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fd = os.open(target, os.O_WRONLY)
        try:
            for batch in batches:
                copied = []
                for src, offset, length in zip(batch["src"], batch["offset"], batch["length"]):
                    done = 0
                    with open(src, "rb") as f:
                        f.seek(skip)
                        while chunk := f.read(8 << 20):
                            view = memoryview(chunk)
                            while view:
                                n = os.pwrite(fd, view, int(offset) + done)
                                done += n
                                view = view[n:]
                    if done != int(length):
                        raise OSError(f"{src}: copied {done} bytes, expected {length}")
                    copied.append(done)
                yield pd.DataFrame({"src": batch["src"], "bytes": copied})
            os.fsync(fd)
        finally:
            os.close(fd)

    return run


def _join_by_concat(fs: HadoopFS, parts: list[tuple[str, int]], target: str, header: bytes) -> None:
    """Join headerless parts by metadata alone; the target appears when it is whole.

    Only non-empty sources in the target's own folder can be joined, so they are moved there first.
    """
    head, _, tail = target.rpartition("/")
    joined = f"{head}/.{tail}.joined"
    moved = []
    try:
        fs.write_bytes(joined, header)
        for i, (src, size) in enumerate(parts):
            if size:
                moved.append(f"{head}/.{tail}.piece-{i:07d}")
                fs.rename(src, moved[-1])
        if moved:
            fs.concat(joined, moved)
        fs.rename(joined, target)
    except BaseException:
        for path in [joined, *moved]:
            fs.delete(path)
        raise


def _join_by_copy(spark: SparkSession, parts: list[tuple[str, int]], target: str, header: bytes, skip: int) -> None:
    """Join parts, less the first ``skip`` bytes of each, below one header, copying all of them at once."""
    path = local_path(target)
    offsets, total = [], len(header)
    for src, size in parts:
        offsets.append((local_path(src), total, size - skip))
        total += size - skip
    with open(path, "xb") as f:
        f.write(header)
        f.truncate(total)
    if offsets:
        plan = spark.createDataFrame(offsets, "src string, offset bigint, length bigint")
        slices = min(len(offsets), spark.sparkContext.defaultParallelism)
        copies = plan.repartition(slices).mapInPandas(_copy_into(path, skip), "src string, bytes bigint")
        copied = copies.agg(F.sum("bytes").alias("bytes")).first()["bytes"]
        if int(copied) != total - len(header):
            raise OSError(f"joined {copied} bytes into {target}, expected {total - len(header)}")
    if os.path.getsize(path) != total:
        raise OSError(f"{target} has {os.path.getsize(path)} bytes, expected {total}")


def require_joinable(fs: HadoopFS) -> None:
    """Refuse, before anything is written, a store that cannot join files."""
    if not fs.can_join():
        raise NotImplementedError(
            f"'{fs.scheme}' storage cannot join files: use layout=\"parts\", or deliver the bundle with deliver_objects"
        )


def write_single_file(df: DataFrame, path: str, dialect: Dialect = TABLE) -> int:
    """Deliver ``df`` as exactly one file: a quoted header line, then every row.

    Rows are encoded in parallel into a private folder next to ``path``,
    joined without a single-task write, and the folder (made by this call) is
    removed. The DataFrame runs once. Returns the rows written. An empty
    DataFrame gives the header alone.
    """
    spark = df.sparkSession
    fs = HadoopFS(spark, path)
    _refuse_existing(fs, path)
    require_joinable(fs)
    # Where parts are copied each may carry the header: one part is then the whole file.
    copied = fs.scheme == "file"
    header = (dialect.header_line(df.columns) + "\n").encode("utf-8")
    staging = _sibling(path, "parts")
    try:
        rows = write_delimited(df, staging, dialect, header=copied)
        parts = part_files(spark, staging)
        if copied and len(parts) == 1:
            fs.rename(parts[0][0], path)
        elif copied:
            _join_by_copy(spark, parts, fs.qualify(path), header, len(header))
        else:
            _join_by_concat(fs, parts, fs.qualify(path), header)
    finally:
        fs.delete(staging)
    return rows


def write_record_file(records: DataFrame, path: str, header: str) -> None:
    """Deliver encoded records, one text column, as one file below a header line; like ``write_single_file``."""
    spark = records.sparkSession
    fs = HadoopFS(spark, path)
    _refuse_existing(fs, path)
    require_joinable(fs)
    staging, top = _sibling(path, "parts"), (header + "\n").encode("utf-8")
    try:
        records.write.option("lineSep", "\n").text(staging)
        parts = part_files(spark, staging)
        if fs.scheme == "file":
            _join_by_copy(spark, parts, fs.qualify(path), top, 0)
        else:
            _join_by_concat(fs, parts, fs.qualify(path), top)
    finally:
        fs.delete(staging)


def write_parts(df: DataFrame, folder: str, header_path: str, dialect: Dialect = TABLE) -> int:
    """Leave ``df`` as a folder of headerless parts plus a separate header file."""
    spark = df.sparkSession
    rows = write_delimited(df, folder, dialect)
    clean_part_folder(spark, folder)
    HadoopFS(spark, header_path).write_bytes(
        header_path, (dialect.header_line(df.columns) + "\n").encode("utf-8")
    )
    return rows


def write_report(df: DataFrame, path: str, dialect: Dialect = REPORT, order_by: str | None = None) -> int:
    """Write a small report as one file with a header; return its data rows.

    Reports hold one row per table at most, so a single partition is right
    here; the table files never take this path.
    """
    spark = df.sparkSession
    fs = HadoopFS(spark, path)
    _refuse_existing(fs, path)
    staging = _sibling(path, "report")
    one = df.coalesce(1)
    if order_by:
        one = one.sortWithinPartitions(order_by)
    try:
        rows = write_delimited(one, staging, dialect, header=True)
        parts = part_files(spark, staging)
        if len(parts) != 1:
            raise OSError(f"expected one report part, found {len(parts)}")
        fs.rename(parts[0][0], path)
    finally:
        fs.delete(staging)
    return rows


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, dialect: Dialect = TABLE, header: bool = False
) -> DataFrame:
    """Read dialect files back with a given schema; quoted line breaks stay inside one record."""
    return (
        spark.read.options(**dialect.reader_options())
        .option("header", str(header).lower())
        .schema(schema)
        .csv(path)
    )


def as_text_schema(schema: T.StructType) -> T.StructType:
    """The same column names with every column as text."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A small text file's lines with 1-based line numbers, line breaks excluded."""
    whole = spark.read.text(path, wholetext=True)
    parts = F.split(F.col("value"), "\n")
    # A final line break leaves one empty trailing element.
    lines = F.when(
        F.col("value").endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)
    return whole.select(F.posexplode(lines).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )
