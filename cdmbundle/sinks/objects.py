"""Delivering a bundle to a store that only takes whole objects.

Such a store can neither join nor rename what it holds, but it takes one object in
numbered parts that many clients send, and shows it once the upload is finished
(S3 and its relatives call this a multipart upload). Every Spark task sends
the parts of its own records. Stores demand a least size of all parts but the last, so
tasks with fewer bytes pass their records on to the last parts. The driver sees part
numbers and tags only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Protocol

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmbundle.session import work_dir
from cdmbundle.sinks.fs import HadoopFS
from cdmbundle.sinks.records import read_records

SENT = "number int, tag string, lines long, rest string"


class ObjectStore(Protocol):
    """Takes objects in parts. It is sent to Spark tasks, so it has to be picklable."""

    def begin(self, name: str) -> str:
        """Start an upload and return its id. The object shows only once the upload is finished."""

    def send(self, name: str, upload: str, number: int, data: bytes) -> str:
        """Send one part and return its tag. A part sent again, by a retried task, replaces the first."""

    def finish(self, name: str, upload: str, parts: list[tuple[int, str]]) -> None:
        """Make the parts, in order of their numbers, the object. It replaces an earlier one."""

    def drop(self, name: str, upload: str) -> None:
        """Give up an upload with all its parts."""


def cut(chunks: Iterable[bytes], size: int, most: int | None = None) -> Iterator[bytes]:
    """Cut a stream of bytes into parts of ``size``; the last, at the latest the ``most``-th, takes the rest."""
    held, done = bytearray(), 0
    for chunk in chunks:
        held += chunk
        while len(held) > size and (most is None or done < most - 1):
            yield bytes(held[:size])
            del held[:size]
            done += 1
    yield bytes(held)


def _encoded(lines: pd.Series) -> bytes:
    return "".join(lines + "\n").encode()


def put_lines(lines: DataFrame, name: str, store: ObjectStore, header: str | None = None, part_bytes: int = 64 << 20, least_bytes: int = 5 << 20, most_parts: int = 10_000) -> int:
    """Upload the text column ``line`` as one object from all tasks; return the number of lines, less the header.

    ``lines`` is read twice and has to fall into the same partitions both times, as
    files do; if it does not, the upload fails. ``least_bytes`` and ``most_parts`` are
    the store's limits. A failed upload is dropped and leaves no object.
    """
    work_dir(lines.sparkSession)
    lines = lines.where("line IS NOT NULL")
    by_task = lines.select(F.spark_partition_id().alias("task"), F.octet_length("line").alias("size"))
    held = {r["task"]: r["bytes"] for r in by_task.groupBy("task").agg(F.sum(F.col("size") + 1).alias("bytes")).collect()}
    size, numbers, free = max(part_bytes, least_bytes, 2 * sum(held.values()) // most_parts), {}, 1
    for task in sorted(t for t, n in held.items() if n >= least_bytes):
        numbers[task] = range(free, free := free + max(1, held[task] // size))
    top = (header + "\n").encode() if header is not None else b""
    upload = store.begin(name)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen, count = TaskContext.get().partitionId(), 0, 0
        mine = numbers.get(task)

        def chunks() -> Iterator[bytes]:
            nonlocal seen, count
            if mine and mine[0] == 1:
                yield top
            for batch in batches:
                chunk = _encoded(batch["line"])
                seen, count = seen + len(chunk), count + len(batch)
                yield chunk

        if mine:
            sent = [(n, store.send(name, upload, n, part)) for n, part in zip(mine, cut(chunks(), size, len(mine)), strict=True)]
            found = pd.DataFrame({"number": [n for n, _ in sent], "tag": [t for _, t in sent], "lines": 0, "rest": None})
            found.loc[0, "lines"] = count
        else:
            rest = b"".join(chunks())
            found = pd.DataFrame({"number": [None], "tag": [None], "lines": [count], "rest": [rest.decode()]})
        if seen != held.get(task, 0):
            raise OSError(f"{name}: task {task} read {seen} bytes, expected {held.get(task, 0)}")
        yield found

    def send_rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks = (text.encode() for batch in batches for text in batch["rest"])
        for n, part in enumerate(cut(chunks, size), free):
            yield pd.DataFrame({"number": [n], "tag": [store.send(name, upload, n, (top if n == 1 else b"") + part)], "lines": [0], "rest": [None]})

    try:
        done = lines.select("line").mapInPandas(send, SENT).checkpoint()
        parts = done.where("number IS NOT NULL").select("number", "tag").collect()
        rests = done.where("rest <> ''").select("rest")
        if not parts or not rests.isEmpty():
            # under the least size each, so these are few bytes even from thousands of tasks
            parts += rests.coalesce(1).mapInPandas(send_rest, SENT).select("number", "tag").collect() or [(1, store.send(name, upload, 1, top))]
        store.finish(name, upload, sorted(tuple(p) for p in parts))
    except BaseException:
        store.drop(name, upload)
        raise
    return done.agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]


def deliver_objects(spark: SparkSession, bundle: str, store: ObjectStore, threads: int = 8) -> DataFrame:
    """Upload a bundle in the parts layout: one object per table, then the counts, and the manifest last.

    Objects are named as the files of the single-file layout. A failed upload
    ends the delivery before the manifest. Returns one row per object with its data records.
    """
    fs, root = HadoopFS(spark, bundle), bundle.rstrip("/")
    headers = [e for e in fs.list(f"{root}/DATAFILES") if e.name.endswith(".header")]

    def table(name: str) -> tuple[str, int]:
        folder = f"{root}/DATAFILES/{name}"
        header = fs.read_first_line(f"{folder}.header")
        records = read_records(spark, folder).select(F.concat(F.lit('"'), "record", F.lit('"')).alias("line"))
        return f"DATAFILES/{name}.csv", put_lines(records, f"DATAFILES/{name}.csv", store, header)

    with ThreadPoolExecutor(max_workers=threads) as pool:
        sent = list(pool.map(table, [e.name.removesuffix(".header") for e in headers]))
    for name in ("DATA_COUNTS.csv", "MANIFEST.csv"):
        lines = spark.read.option("lineSep", "\n").text(f"{root}/{name}").select(F.col("value").alias("line"))
        # a few lines, in their order
        sent.append((name, put_lines(lines.coalesce(1), name, store) - 1))
    return spark.createDataFrame(sent, "file string, row_count bigint")
