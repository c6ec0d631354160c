"""Reading table files back record by record, as text.

In the table dialect a quote, a line feed and a quote follow each other only
between two records: quotes inside a value are escaped, and no value begins or
ends with a line feed. Spark's text source splits files at that separator, so one
large file is read by many tasks. Records come without their outer quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdmbundle.functions.columns import ident
from cdmbundle.sinks.dialects import TABLE
from cdmbundle.sinks.fs import HadoopFS


def _lines(spark: SparkSession, paths: tuple[str, ...]) -> DataFrame:
    return spark.read.option("lineSep", '"\n"').text(list(paths))


def count_records(spark: SparkSession, *paths: str) -> DataFrame:
    """Records of each table-dialect file, header lines included: ``path``, ``records``. Empty files have no row."""
    return _lines(spark, paths).groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("records"))


def read_records(spark: SparkSession, *paths: str) -> DataFrame:
    """Every record of table-dialect files or folders, header lines included, in one column ``record``."""
    text = F.regexp_replace("value", r'"\n\z', "")
    # The separator takes the opening quote of all but a file's first record. A record
    # that still begins with one has an empty first field if a separator follows.
    first = F.startswith(text, F.lit('"')) & ~F.startswith(text, F.lit('"|'))
    return _lines(spark, paths).select(F.when(first, F.substring(text, 2, 2**31 - 1)).otherwise(text).alias("record"))


def as_records(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as ``read_records`` gives them once they are written."""
    line: Column = F.to_csv(F.struct(*[F.col(ident(c)) for c in df.columns]), TABLE.writer_options())
    return df.select(F.substring(line, 2, F.length(line) - 2).alias("record"))


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """The column names in a table file's header line."""
    line = HadoopFS(spark, path).read_first_line(path) or ""
    return [name.strip('"') for name in line.split("|")] if line else []


def header_record(columns: list[str]) -> str:
    return TABLE.header_line(columns)[1:-1]


def _fields(records: DataFrame, schema: str) -> DataFrame:
    line = F.concat(F.lit('"'), "record", F.lit('"'))
    return records.select(F.from_csv(line, schema, TABLE.reader_options()).alias("fields")).select("fields.*")


def read_table_file(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The fields of one table file as text, empty ones NULL, without its header line."""
    rows = read_records(spark, path).where(F.col("record") != header_record(columns))
    return _fields(rows, ", ".join(f"{ident(c)} STRING" for c in columns))


def read_table_parts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of headerless table-dialect files with the given schema; many tasks share a large file."""
    return _fields(read_records(spark, path), ", ".join(f"{ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields))
