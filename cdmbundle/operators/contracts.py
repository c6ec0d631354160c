"""Table contracts: which columns an extract keeps, converts and blanks.

A contract is data. It lists the output columns in order, each with one of
three treatments:

* ``keep``: the source value unchanged (the source name matches ignoring case,
  the output takes the contract's spelling);
* ``timestamp``: a date or naive datetime turned into a timestamp under the
  same name (a date becomes midnight, NULL stays NULL);
* ``blank``: a typed NULL; the source column is never read and need not exist.

``TableContract.apply`` compiles the contract into a single ``select`` of
built-in expressions: one output row per input row, no filter, no
de-duplication and no ordering, so an extract never shuffles.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cdmbundle.functions.columns import has_time, ident, require_columns, resolve, timestamp_sql

KEEP = "keep"
TIMESTAMP = "timestamp"
BLANK = "blank"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    treatment: str = KEEP
    blank_type: str | None = None


_SPEC = re.compile(r"^(?P<name>[A-Za-z0-9_]+)(?::(?P<kind>ts|null\((?P<type>\w+)\)))?$")


def parse_column(text: str) -> ColumnSpec:
    """``name`` keeps, ``name:ts`` converts and ``name:null(type)`` blanks."""
    m = _SPEC.match(text.strip())
    if not m:
        raise ValueError(f"bad column spec: {text!r}")
    if m["kind"] is None:
        return ColumnSpec(m["name"])
    if m["kind"] == "ts":
        return ColumnSpec(m["name"], TIMESTAMP)
    return ColumnSpec(m["name"], BLANK, m["type"])


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[ColumnSpec, ...]

    @classmethod
    def of(cls, name: str, specs: str) -> "TableContract":
        """Build from a comma-separated list of column specs."""
        return cls(name, tuple(parse_column(s) for s in specs.split(",") if s.strip()))

    @property
    def output_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def read_names(self) -> list[str]:
        """Columns read from the source (kept or converted)."""
        return [c.name for c in self.columns if c.treatment != BLANK]

    @property
    def blanked(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.treatment == BLANK]

    def check(self, df: DataFrame) -> None:
        """Raise before any work if a kept or converted column is missing."""
        require_columns(df, self.read_names, self.name)

    def apply(self, df: DataFrame, lenient: bool = False) -> DataFrame:
        """The extract as one projection, written as SQL expressions (one call to build)."""
        resolved = dict(zip(self.read_names, require_columns(df, self.read_names, self.name)))
        types = {f.name: f.dataType for f in df.schema.fields}
        exprs = []
        for spec in self.columns:
            out = ident(spec.name)
            if spec.treatment == BLANK:
                exprs.append(f"CAST(NULL AS {spec.blank_type or 'string'}) AS {out}")
                continue
            src = resolved[spec.name]
            if spec.treatment == TIMESTAMP:
                exprs.append(f"{timestamp_sql(ident(src), types[src], lenient, has_time(spec.name))} AS {out}")
            else:
                exprs.append(f"{ident(src)} AS {out}")
        return df.selectExpr(*exprs)

    def lost_dates(self, df: DataFrame) -> DataFrame:
        """One row, ``dates_blanked``: how many text dates the lenient conversion turns into NULL."""
        types = {f.name: f.dataType for f in df.schema.fields}
        stamped = {c.name: resolve(df, c.name) for c in self.columns if c.treatment == TIMESTAMP}
        lost = [
            f"count_if({ident(src)} IS NOT NULL AND ({timestamp_sql(ident(src), types[src], True, has_time(name))}) IS NULL)"
            for name, src in stamped.items()
            if isinstance(types[src], T.StringType)
        ]
        if not lost:
            return df.sparkSession.range(1).selectExpr("0L AS dates_blanked")
        return df.selectExpr(f"{' + '.join(lost)} AS dates_blanked")

    def output_schema(self, source_schema: T.StructType) -> T.StructType:
        """The extract's schema for a source schema, without running anything."""
        by_lower = {f.name.lower(): f for f in source_schema.fields}
        fields = []
        for spec in self.columns:
            if spec.treatment == BLANK:
                dtype = T._parse_datatype_string(spec.blank_type or "string")
            elif spec.treatment == TIMESTAMP:
                dtype = T.TimestampType()
            else:
                dtype = by_lower[spec.name.lower()].dataType
            fields.append(T.StructField(spec.name, dtype, True))
        return T.StructType(fields)


def contract_sql(contract: TableContract, source: str | None = None) -> str:
    """The contract as a plain SQL SELECT over its source table (ANSI casts).

    Used as an independent statement of what an extract returns, to check
    the compiled projection against another engine.
    """
    types = {"string": "VARCHAR", "bigint": "BIGINT", "timestamp": "TIMESTAMP", "double": "DOUBLE"}
    cols = []
    for spec in contract.columns:
        if spec.treatment == BLANK:
            cols.append(f'CAST(NULL AS {types[spec.blank_type or "string"]}) AS "{spec.name}"')
        elif spec.treatment == TIMESTAMP:
            cols.append(f'CAST({spec.name.lower()} AS TIMESTAMP) AS "{spec.name}"')
        else:
            cols.append(f'{spec.name.lower()} AS "{spec.name}"')
    return f"SELECT {', '.join(cols)} FROM {source or contract.name}"
