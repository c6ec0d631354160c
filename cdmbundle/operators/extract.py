"""Table extracts: built-in contracts and a site's own SQL.

Every built-in extract is its contract applied in one projection. A site can
add tables of its own as SQL over bare table names: each supplied table is
registered as a temporary view under its name, and the SQL runs through
``spark.sql``, so Catalyst plans it like any other query (filters are pushed
to the scan, joins get the planner's strategy).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cdmbundle.functions.columns import sql_string
from cdmbundle.operators.omop import BUILTIN_TABLES, CONTRACTS


class CustomTableError(ValueError):
    """A site-defined table is misnamed, duplicated or has no SQL."""


def extract(df: DataFrame, table: str, lenient: bool = False) -> DataFrame:
    """Apply the built-in contract of ``table`` to its source DataFrame."""
    return CONTRACTS[table].apply(df, lenient)


def extract_person(df: DataFrame) -> DataFrame:
    """Demographics; the day and exact time of birth are dropped."""
    return extract(df, "person")


def extract_observation_period(df: DataFrame) -> DataFrame:
    return extract(df, "observation_period")


def extract_visit_occurrence(df: DataFrame) -> DataFrame:
    return extract(df, "visit_occurrence")


def extract_condition_occurrence(df: DataFrame) -> DataFrame:
    return extract(df, "condition_occurrence")


def extract_drug_exposure(df: DataFrame) -> DataFrame:
    return extract(df, "drug_exposure")


def extract_device_exposure(df: DataFrame) -> DataFrame:
    """Device records under upper-case column names, whatever the source's case."""
    return extract(df, "device_exposure")


def extract_procedure_occurrence(df: DataFrame) -> DataFrame:
    return extract(df, "procedure_occurrence")


def extract_measurement(df: DataFrame) -> DataFrame:
    return extract(df, "measurement")


def extract_observation(df: DataFrame) -> DataFrame:
    return extract(df, "observation")


def extract_death(df: DataFrame) -> DataFrame:
    return extract(df, "death")


def extract_location(df: DataFrame) -> DataFrame:
    return extract(df, "location")


def extract_care_site(df: DataFrame) -> DataFrame:
    return extract(df, "care_site")


def extract_provider(df: DataFrame) -> DataFrame:
    return extract(df, "provider")


def extract_drug_era(df: DataFrame) -> DataFrame:
    """Drug eras as supplied; eras are copied, not recomputed."""
    return extract(df, "drug_era")


def extract_condition_era(df: DataFrame) -> DataFrame:
    """Condition eras as supplied; eras are copied, not recomputed."""
    return extract(df, "condition_era")


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Make each table visible to SQL under its bare name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def extract_custom_sql(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Run a site's SQL with the supplied tables visible by bare name.

    The result has whatever columns and types the SQL gives: custom SQL
    converts nothing.
    """
    register_views(tables)
    return spark.sql(sql)


def check_custom_tables(custom: Mapping[str, str | None]) -> dict[str, str]:
    """Trim names and reject built-in clashes, duplicates and missing SQL, before any write."""
    out: dict[str, str] = {}
    for raw_name, sql in custom.items():
        name = raw_name.strip()
        if not name:
            raise CustomTableError("a custom table has an empty name")
        if name.lower() in BUILTIN_TABLES:
            raise CustomTableError(f"custom table {name!r} has the name of a built-in table")
        if name.lower() in (n.lower() for n in out):
            raise CustomTableError(f"custom table {name!r} is listed twice")
        if sql is None or not str(sql).strip():
            raise CustomTableError(f"custom table {name!r} has no SQL")
        out[name] = str(sql)
    return out


def check_writable(extracts: Mapping[str, DataFrame]) -> None:
    """Every extract has only flat columns the delimited files can hold.

    Arrays, maps, structs and binary values cannot be written as text fields;
    a site's SQL must flatten them or turn them into text (``to_json``).
    """
    bad = [
        f"{name}.{f.name} ({f.dataType.simpleString()})"
        for name, df in extracts.items()
        for f in df.schema.fields
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))
    ]
    if bad:
        raise CustomTableError("columns that a delimited file cannot hold: " + ", ".join(bad))


def check_sources(tables: Mapping[str, DataFrame]) -> None:
    """Every built-in table is supplied and has every column its contract keeps."""
    missing = [t for t in BUILTIN_TABLES if t not in tables]
    if missing:
        raise KeyError(f"source tables missing: {', '.join(missing)}")
    for name in BUILTIN_TABLES:
        CONTRACTS[name].check(tables[name])


def extract_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    custom: Mapping[str, str | None] | None = None,
    lenient: bool = False,
) -> dict[str, DataFrame]:
    """Plan every extract of an export: the 15 built-ins, then the site's tables in order.

    All contracts are checked against their sources first, so a missing
    column fails the export before anything is written. Built-in SQL wins
    over a custom table of the same name, which is rejected.
    """
    checked = check_custom_tables(custom or {})
    check_sources(tables)
    out = {name: extract(tables[name], name, lenient) for name in BUILTIN_TABLES}
    if checked:
        register_views(tables)
        for name, sql in checked.items():
            out[name] = spark.sql(sql)
        check_writable({name: out[name] for name in checked})
    return out


def tables_plan(extracts: Mapping[str, DataFrame], sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per output column of each extract, with the source table's row count.

    Column layouts come from the extracts' schemas; each table's count is one
    aggregate over its source, with the layout attached by ``inline`` so no
    join is needed.
    """
    parts = []
    for name, ext in extracts.items():
        layout = ", ".join(
            f"struct(CAST({i} AS INT) AS ordinal, {sql_string(f.name)} AS column_name, "
            f"{sql_string(f.dataType.simpleString())} AS data_type)"
            for i, f in enumerate(ext.schema.fields, start=1)
        )
        source = sources.get(name, ext)
        parts.append(
            source.selectExpr("CAST(count(1) AS BIGINT) AS row_count").selectExpr(
                f"{sql_string(name.lower())} AS table_name", f"inline(array({layout}))", "row_count"
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select("table_name", "ordinal", "column_name", "data_type", "row_count")
