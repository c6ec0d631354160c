"""Column-level building blocks of every table extract.

Each function returns a DataFrame built with one ``select`` of built-in
expressions, so a whole extract stays a single scan-and-project stage inside
whole-stage code generation, and Catalyst prunes unread source columns from
the Parquet ``ReadSchema``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingColumnError(ValueError):
    """A column an extract must keep is absent from its source."""


def resolve(df: DataFrame, name: str) -> str | None:
    """The source column matching ``name`` ignoring case, or None."""
    lowered = name.lower()
    for field in df.schema.fields:
        if field.name.lower() == lowered:
            return field.name
    return None


def require_columns(df: DataFrame, names: Sequence[str], table: str = "source") -> list[str]:
    """Resolve every name or raise, listing all missing ones at once."""
    resolved = [resolve(df, n) for n in names]
    missing = [n for n, r in zip(names, resolved) if r is None]
    if missing:
        raise MissingColumnError(f"{table} lacks required column(s): {', '.join(missing)}")
    return [r for r in resolved if r is not None]


def project_allowlist(df: DataFrame, columns: Sequence[str], table: str = "source") -> DataFrame:
    """Keep exactly ``columns``, in that order and spelling; other columns are dropped.

    Source names match ignoring case. A listed column with no source column is
    an error raised before anything runs.
    """
    resolved = require_columns(df, columns, table)
    return df.select([F.col(src).alias(out) for src, out in zip(resolved, columns)])


ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATETIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$"


def timestamp_sql(expr: str, dtype: T.DataType, lenient: bool = False, with_time: bool = False) -> str:
    """A date, naive datetime or text value as a timestamp, as a SQL expression over ``expr``.

    A date becomes midnight and a naive datetime keeps its wall-clock value
    (in the session zone, which exports pin to UTC). Text must be a real date
    written ``yyyy-MM-dd``, or, ``with_time``, may also have a time of day;
    surrounding spaces are ignored. Any other text fails the query in strict
    mode and is NULL in lenient mode.
    """
    if isinstance(dtype, (T.DateType, T.TimestampNTZType, T.TimestampType)):
        return f"CAST({expr} AS TIMESTAMP)"
    if not isinstance(dtype, T.StringType):
        raise TypeError(f"cannot convert {dtype.simpleString()} to a timestamp")
    text = f"trim({expr})"
    timed = f" WHEN {text} RLIKE '{ISO_DATETIME}' THEN try_to_timestamp({text})" if with_time else ""
    parsed = f"CASE WHEN {text} RLIKE '{ISO_DATE}' THEN try_to_timestamp({text}, 'yyyy-MM-dd'){timed} END"
    if lenient:
        return parsed
    # Raise whatever the session's ANSI setting: a silently blanked date is data loss.
    failed = f"raise_error(concat('unconvertible timestamp: ', {expr}))"
    return f"CASE WHEN {expr} IS NOT NULL AND ({parsed}) IS NULL THEN {failed} ELSE {parsed} END"


def has_time(column: str) -> bool:
    """Whether a column holds times of day by its name, as ``visit_start_datetime`` does."""
    return column.lower().endswith("time")


def normalize_timestamps(
    df: DataFrame, columns: Sequence[str], lenient: bool = False
) -> DataFrame:
    """Replace each listed column by its timestamp under the same name, keeping column order."""
    require_columns(df, columns)
    wanted = {c.lower() for c in columns}
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.selectExpr(
        *[
            f"{timestamp_sql(ident(name), types[name], lenient, has_time(name))} AS {ident(name)}"
            if name.lower() in wanted
            else ident(name)
            for name in df.columns
        ]
    )


def typed_null(type_name: str) -> Column:
    """A NULL of the given type; the CSV writer rejects the untyped NULL."""
    return F.lit(None).cast(type_name)


def redact_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Put a typed NULL in place of each listed column, without reading it.

    A listed column that exists is replaced where it stands; one that does not
    exist is appended. The source values never enter the plan, so they are
    pruned from the scan.
    """
    by_lower = {k.lower(): (k, v) for k, v in types.items()}
    out = []
    seen = set()
    for name in df.columns:
        hit = by_lower.get(name.lower())
        if hit:
            out.append(typed_null(hit[1]).alias(hit[0]))
            seen.add(name.lower())
        else:
            out.append(F.col(name))
    out.extend(typed_null(t).alias(n) for k, (n, t) in by_lower.items() if k not in seen)
    return df.select(out)


def text_date(col: Column) -> Column:
    """Lenient conversion of a text date to a midnight timestamp.

    Only a real calendar date written ``yyyy-MM-dd`` (after trimming spaces)
    converts; anything else, blank text included, is NULL.
    """
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(ISO_DATE), F.try_to_timestamp(trimmed, F.lit("yyyy-MM-dd")))


def text_date_rejected(col: Column) -> Column:
    """True where a stored text date is present but does not convert."""
    return col.isNotNull() & text_date(col).isNull()


def strict_text_date(col: Column, label: str) -> Column:
    """Strict conversion: a present but unconvertible date fails the query."""
    return F.when(
        text_date_rejected(col),
        F.raise_error(F.concat(F.lit(f"unconvertible date in {label}: "), col)),
    ).otherwise(text_date(col))


def ident(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
