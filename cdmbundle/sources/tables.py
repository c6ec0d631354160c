"""Where source tables come from.

A ``Source`` names a namespace and a storage format. With a file format the
namespace is a folder and each table a path inside it (one Parquet file or
folder per table by default); with ``format="catalog"`` the namespace is a
database in the session catalog. A connector that addresses tables by an
option instead of a path (BigQuery's ``table``, JDBC's ``dbtable``) is named by
``table_option``, which then holds ``<namespace>.<name>``. Either way the load is lazy: nothing is read
until an extract runs, and the scan then reads only the columns and row
groups the extract needs.

Some connectors (JDBC among them) read a table through one task. ``ranges`` has them
read it in key ranges of about equally many rows, estimated from a sample, each as a
task of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableNotFoundError(LookupError):
    """The source holds no table of that name."""


@dataclass(frozen=True)
class KeyRanges:
    """Read a table as about ``count`` ranges of its key.

    ``columns`` are whole numbers, decimals, dates or times. A value of the first that
    makes up more than a range is cut by the second, and so on: end with a column
    that tells rows apart. ``sample`` names what to read keys from in place of the whole
    table, for example a subquery with the database's own TABLESAMPLE.
    """

    columns: tuple[str, ...]
    count: int = 64
    sample: str | None = None


#: Keys sampled for each range.
SAMPLED = 100


@dataclass(frozen=True)
class Source:
    namespace: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    # How a file table's path is formed from the namespace and name.
    path_template: str = "{namespace}/{name}.{format}"
    # The connector's option that names a table; no path is given then.
    table_option: str | None = None
    # Tables to read in key ranges, where ``table_option`` names them.
    ranges: Mapping[str, KeyRanges] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.path_template.format(
            namespace=self.namespace.rstrip("/"), name=name, format=self.format
        )


def key_conditions(keys: list[tuple], columns: tuple[str, ...], count: int) -> list[Column]:
    """Conditions of which every row, NULL keys included, meets exactly one, and about equally many of ``keys`` each.

    Each is a conjunction of plain comparisons, which connectors can evaluate at the source.
    """
    if count <= 1 or not columns:
        return [F.lit(True)]
    key, size = F.col(columns[0]), max(1, len(keys) / count)

    def within(some: list[tuple], condition: Column) -> list[Column]:
        return [condition & more for more in key_conditions([k[1:] for k in some], columns[1:], round(len(some) / size))]

    found = within([k for k in keys if k[0] is None], key.isNull())
    above, held = key.isNotNull(), 0
    for value, same in groupby(sorted((k for k in keys if k[0] is not None), key=lambda k: k[0]), key=lambda k: k[0]):
        same = list(same)
        if len(same) > size:
            found += [above & (key < value), *within(same, key == value)]
            above, held = key > value, 0
        elif held + len(same) > size:
            found.append(above & (key < value))
            above, held = key >= value, len(same)
        else:
            held += len(same)
    return [*found, above]


def _in_ranges(table: DataFrame, sample: DataFrame, ranges: KeyRanges) -> DataFrame:
    kinds = {c: table.schema[c].dataType for c in ranges.columns}
    if bad := [c for c, kind in kinds.items() if not isinstance(kind, (T.IntegralType, T.DecimalType, T.DateType, T.TimestampType, T.TimestampNTZType))]:
        raise TypeError(f"key ranges need numbers, dates or times, not {', '.join(bad)}")
    keys = sample.select(*ranges.columns).orderBy(F.rand(1)).limit(SAMPLED * ranges.count).collect()
    return reduce(DataFrame.union, [table.where(c) for c in key_conditions([tuple(k) for k in keys], ranges.columns, ranges.count)])


def scan_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Load one whole table as stored: every row, the source's own columns and types.

    Nothing is filtered, renamed or converted. A table that does not exist is
    a ``TableNotFoundError``, or the connector's own error where one is used.
    """
    if source.table_option is not None:
        qualified = f"{source.namespace}.{name}" if source.namespace else name
        reader = spark.read.format(source.format).options(**dict(source.options))
        table, ranges = reader.option(source.table_option, qualified).load(), source.ranges.get(name)
        if ranges is None:
            return table
        sample = reader.option(source.table_option, ranges.sample).load() if ranges.sample else table
        return _in_ranges(table, sample, ranges)
    if source.format == "catalog":
        qualified = f"{source.namespace}.{name}" if source.namespace else name
        if not spark.catalog.tableExists(qualified):
            raise TableNotFoundError(qualified)
        return spark.table(qualified)
    path = source.path(name)
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath):
        raise TableNotFoundError(path)
    return spark.read.format(source.format).options(**dict(source.options)).load(path)


def scan_tables(
    spark: SparkSession, source: Source, names: Iterable[str], missing_ok: bool = False
) -> dict[str, DataFrame]:
    """Load several tables by name; absent ones are skipped when ``missing_ok``."""
    out: dict[str, DataFrame] = {}
    for name in names:
        try:
            out[name] = scan_table(spark, source, name)
        except TableNotFoundError:
            if not missing_ok:
                raise
    return out
