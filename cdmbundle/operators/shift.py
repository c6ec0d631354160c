"""Date shifting: every date of a person moved by that person's own number of days.

The number follows from a keyed hash of the person id. It is the same in all
tables without a lookup table or a join, and cannot be told from the delivered
data by anyone without the key. Use the same key for every submission of a site,
and keep it out of the bundle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdmbundle.functions.columns import ident, resolve, sql_string


#: A text that is a date as a whole, in one of the usual ways to write one, with or without a time of day.
WHOLE_DATE = r"^\s*(\d{4}([-/.])\d{1,2}\2\d{1,2}|\d{1,2}([-/.])\d{1,2}\3(\d{2}|\d{4}))([ T,].*)?$"


#: Column types that are shifted.
MOVED = (T.DateType, T.TimestampType, T.TimestampNTZType)


class UnshiftableError(ValueError):
    """A table holds dates that cannot be shifted, so that they would give the offset away."""


@dataclass(frozen=True)
class DateShift:
    """``key``: the site's secret; ``most_days``: the largest shift in either direction."""

    key: str = field(repr=False)
    most_days: int = 30


def check_shiftable(df: DataFrame, table: str) -> None:
    """Refuse a table with dates that ``shift_dates`` would leave as they are.

    These are dates without a person id to take the offset from, text columns named
    as dates, and text columns in which any value is a date as a whole. Dates inside
    longer text are not looked for.
    """
    dated = [f.name for f in df.schema.fields if isinstance(f.dataType, MOVED)]
    if dated and resolve(df, "person_id") is None:
        raise UnshiftableError(f"{table} has dates but no person_id to shift them by: {', '.join(dated)}")
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    named = [c for c in texts if c.lower().endswith(("date", "datetime"))]
    others = [c for c in texts if c not in named]
    if not named and others:
        found = df.select(*[F.coalesce(F.bool_or(F.col(ident(c)).rlike(WHOLE_DATE)), F.lit(False)) for c in others]).first()
        named = [c for c, dates in zip(others, found, strict=True) if dates]
    if named:
        raise UnshiftableError(f"{table} has dates as text, which cannot be shifted: {', '.join(named)}; convert them to dates or leave them out")


def shift_dates(df: DataFrame, shift: DateShift) -> DataFrame:
    """Move every date and timestamp column; times of day, NULLs and all other columns stay.

    A table without a person id is returned as it is.
    """
    person = resolve(df, "person_id")
    moved = {f.name: f.dataType for f in df.schema.fields if isinstance(f.dataType, MOVED)}
    if person is None or not moved:
        return df
    digest = f"sha2(concat({sql_string(shift.key)}, ':', coalesce(CAST({ident(person)} AS STRING), '')), 256)"
    # 15 hexadecimal digits fit a bigint
    days = f"CAST(CAST(conv(left({digest}, 15), 16, 10) AS BIGINT) % {2 * shift.most_days + 1} - {shift.most_days} AS INT)"
    offset = "_days"
    while resolve(df, offset):
        offset += "_"
    columns = [
        f"CAST({ident(c)} + make_dt_interval({offset}) AS {moved[c].simpleString()}) AS {ident(c)}" if c in moved else ident(c)
        for c in df.columns
    ]
    return df.select("*", F.expr(days).alias(offset)).selectExpr(*columns)
