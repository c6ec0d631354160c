"""WARC records in ZIP packages, written and read by range.

A package is a ZIP file with stored (uncompressed) members, as web archive
collections use it: ``archive/data.warc.gz`` holds one gzip member per record and
``indexes/index.cdxj`` says where each record lies. Because members are stored, a
record can be read straight from its place in the package: the reader parses the
ZIP directory (with ZIP64 fields for large packages), finds the members' data,
and fetches single records without extracting anything.

Packages are read and written by the tasks through Arrow's file systems, so
``folder`` may be any location that executors share. A task names its package
afresh on each attempt; only packages in the returned list belong to the result.
"""

from __future__ import annotations

import gzip
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from hashlib import sha256
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmbundle.session import work_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Payloads below this size are always kept in full.
REVISIT_BYTES = 100
_END, _END64, _LOCATOR, _ENTRY = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02"
RECORDS = "record_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def record(record_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` it is a revisit, which keeps the HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = lambda number: f"<urn:page:{'' if number is None else number}>"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(record_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''':/?#[]@!$&'()*+,;=~''')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple:
    """The columns of RECORDS for one record. A response's digest and size are those of the payload read; a revisit's are as recorded."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda field: int(text) if (text := fields.get(field, "").removeprefix("<urn:page:").removesuffix(">")) else None
    url = unquote(fields["WARC-Target-URI"]) if "WARC-Target-URI" in fields else None
    if fields["WARC-Type"] == "revisit":
        size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
        return number("WARC-Record-ID"), url, "revisit", number("WARC-Refers-To"), fields["WARC-Payload-Digest"].removeprefix("sha256:"), size, None
    return number("WARC-Record-ID"), url, "response", None, sha256(payload).hexdigest(), len(payload), payload


def write_package(out: NativeFile, records: Iterable[bytes]) -> int:
    """Write records as one package to a stream and return their number."""
    index, at = io.StringIO(), 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED, allowZip64=True) as package:
        with package.open(DATA, "w", force_zip64=True) as data:
            for number, raw in enumerate(records):
                packed = gzip.compress(raw, 1, mtime=0)
                data.write(packed)
                index.write(f"{number} - {json.dumps({'filename': DATA, 'offset': at, 'length': len(packed)})}\n")
                at += len(packed)
        package.writestr(INDEX, index.getvalue())
    return index.getvalue().count("\n")


def members(file: NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of each stored member of a ZIP file, from its central directory."""
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 22 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if tail[max(end - 20, 0) : end].startswith(_LOCATOR):
        (where,) = struct.unpack_from("<Q", tail, end - 12)
        end64 = file.read_at(56, where)
        if not end64.startswith(_END64):
            raise ValueError("the ZIP64 end record is not where its locator says")
        length, start = struct.unpack_from("<QQ", end64, 40)
    directory, at, found = file.read_at(length, start), 0, {}
    while directory[at : at + 4] == _ENTRY:
        method, packed, plain = struct.unpack_from("<H8xII", directory, at + 10)[:1] + struct.unpack_from("<II", directory, at + 20)
        names, extras, notes = struct.unpack_from("<HHH", directory, at + 28)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + names].decode()
        extra, k = directory[at + 46 + names : at + 46 + names + extras], 0
        while k + 4 <= len(extra):
            kind, room = struct.unpack_from("<HH", extra, k)
            if kind == 1:  # ZIP64: 8 bytes for each field that is full, in this order
                wide = iter(struct.unpack_from(f"<{room // 8}Q", extra, k + 4))
                plain, packed, header = (next(wide) if value == 0xFFFFFFFF else value for value in (plain, packed, header))
            k += 4 + room
        if method == 0:
            local = file.read_at(30, header)
            found[name] = header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed
        at += 46 + names + extras + notes
    return found


def _open(path: str) -> NativeFile:
    system, inner = FileSystem.from_uri(path)
    return system.open_input_file(inner)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page into packages under ``folder`` and return (path, records) of each package.

    The payload is the page in UTF-8, empty for NULL. Of pages with equal
    payloads of REVISIT_BYTES or more, the one with the smallest id is a response
    and the others are revisits of it. Rows that repeat that id are responses, too.
    """
    work_dir(pages.sparkSession)
    payload = F.coalesce(F.col(html).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.octet_length("payload") >= REVISIT_BYTES).select("id", "digest")
    first = large.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL").select("digest", "first")
    marked = rows.join(first, "digest", "left").withColumn("refers_to", F.expr("CASE WHEN id <> first OR (id IS NULL AND first IS NOT NULL) THEN first END"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for i, u, p, d, r in zip(batch["id"], batch["url"], batch["payload"], batch["digest"], batch["refers_to"], strict=True):
                    yield record(None if pd.isna(i) else int(i), u, bytes(p), d, None if pd.isna(r) else int(r), date)

        path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.wacz"
        system, inner = FileSystem.from_uri(path)
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        with system.open_output_stream(inner) as out:
            count = write_package(out, records())
        yield pd.DataFrame({"path": [path], "records": [count]})

    columns = marked.select(F.col("id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))
    return columns.mapInPandas(write, "path string, records long").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of the packages in the column ``path``: the columns of RECORDS.

    The directories and indexes are read first; then the records are dealt out
    evenly, whatever the size of their package, and fetched by range.
    """

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with _open(path) as file:
                    found = members(file)
                    for name in sorted(n for n in found if n.startswith("indexes/")):
                        entries = [json.loads(line.split(b" ", 2)[2]) for line in file.read_at(found[name][1], found[name][0]).splitlines()]
                        yield pd.DataFrame({"path": path, "at": [found[e["filename"]][0] + e["offset"] for e in entries], "length": [e["length"] for e in entries]})

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in RECORDS.split(", ")]
        for batch in batches:
            for path, some in batch.groupby("path"):
                with _open(path) as file:
                    for k in range(0, len(some), 256):
                        part = some.iloc[k : k + 256]
                        rows = [parse_record(gzip.decompress(file.read_at(n, at))) for n, at in zip(part["length"], part["at"], strict=True)]
                        yield pd.DataFrame(rows, columns=names).astype({"record_id": "Int64", "refers_to": "Int64"})

    places = archives.select("path").repartition(F.col("path")).mapInPandas(locate, "path string, at long, length long")
    # a set number of tasks: the places are small, what is read from them isn't
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartition(tasks, "path", F.floor(F.col("at") / (8 << 20))).mapInPandas(fetch, RECORDS)
