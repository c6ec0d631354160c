"""Small file-system operations through Hadoop's ``FileSystem`` API.

Spark already talks to HDFS, object stores and local disks through Hadoop, so
the bundle uses the same API for the few metadata steps a DataFrame write does
not cover: existence checks, listing part files, renames and removing the
staging folders a run made itself. On a local disk the raw file system is
used, so renames do not drag hidden ``.crc`` checksum files along.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import SparkSession


# File systems by URI scheme and authority, with the Spark context they belong to;
# looking one up costs several JVM calls.
_CACHE: dict[tuple[str, str], tuple[object, object]] = {}


@dataclass(frozen=True)
class FileEntry:
    path: str
    name: str
    size: int
    is_dir: bool


class HadoopFS:
    """Hadoop file system operations for one path's file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark._jvm
        uri = urlparse(path)
        key = (uri.scheme or "file", uri.netloc)
        jsc = spark._jsc
        cached = _CACHE.get(key)
        if cached is not None and cached[0] is jsc:
            fs = cached[1]
        else:
            fs = self._path(path).getFileSystem(jsc.hadoopConfiguration())
            if "ChecksumFileSystem" in _class_names(fs):
                fs = fs.getRawFileSystem()
            _CACHE[key] = (jsc, fs)
        self._fs = fs

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    @property
    def scheme(self) -> str:
        return self._fs.getUri().getScheme()

    def qualify(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def delete(self, path: str) -> None:
        """Remove a path this run created (recursively)."""
        self._fs.delete(self._path(path), True)

    def size(self, path: str) -> int:
        return int(self._fs.getFileStatus(self._path(path)).getLen())

    def list(self, path: str) -> list[FileEntry]:
        entries = [
            FileEntry(
                path=s.getPath().toString(),
                name=s.getPath().getName(),
                size=int(s.getLen()),
                is_dir=bool(s.isDirectory()),
            )
            for s in self._fs.listStatus(self._path(path))
        ]
        return sorted(entries, key=lambda e: e.name)

    def list_recursive(self, path: str) -> list[FileEntry]:
        """Every file under ``path``, hidden ones included."""
        out: list[FileEntry] = []
        for entry in self.list(path):
            if entry.is_dir:
                out.extend(self.list_recursive(entry.path))
            else:
                out.append(entry)
        return out

    def write_bytes(self, path: str, data: bytes) -> None:
        """Create a small file (a header line) with the given bytes."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(data))
        finally:
            stream.close()

    def read_first_line(self, path: str) -> str | None:
        """The first line of a file without its line break, or None if empty."""
        jio = self._jvm.java.io
        reader = jio.BufferedReader(jio.InputStreamReader(self._fs.open(self._path(path)), "UTF-8"))
        try:
            return reader.readLine()
        finally:
            reader.close()

    def can_join(self) -> bool:
        """Whether files can be joined here: local and shared disks by copying, others by their own ``concat``."""
        root = self._path(self._fs.getUri().toString() + "/")
        return self.scheme == "file" or bool(self._fs.hasPathCapability(root, "fs.capability.paths.concat"))

    def concat(self, target: str, sources: list[str]) -> None:
        """Metadata-only concatenation, where the file system supports it (HDFS)."""
        gateway = self._spark.sparkContext._gateway
        arr = gateway.new_array(self._jvm.org.apache.hadoop.fs.Path, len(sources))
        for i, src in enumerate(sources):
            arr[i] = self._path(src)
        self._fs.concat(self._path(target), arr)


def local_path(uri: str) -> str:
    """The POSIX path of a ``file:`` URI."""
    return urlparse(uri).path


def _class_names(obj) -> set[str]:
    names = set()
    cls = obj.getClass()
    while cls is not None:
        names.add(cls.getSimpleName())
        cls = cls.getSuperclass()
    return names
