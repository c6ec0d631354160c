"""Pre-submission data-quality reports over the supplied tables.

The export copies keys through unchecked: repeated ids, repeated rows and
references to missing persons, visits or providers all reach the delivered
files. These reports measure them beforehand. All are aggregates:

* single-pass global aggregates (NULL profile, date order, approximate
  persons) read each table once and merge one small buffer per partition;
* key repeats group on the key with partial aggregation before the
  shuffle, so a hot key costs one row per partition; row repeats shuffle
  row hashes and group whole rows only where a hash repeats;
* dangling references scan each referring table once, reduce its reference
  columns to distinct values with their row counts, then anti-join those
  against the distinct target keys in one join, so the join never sees the
  skew of the raw rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdmbundle.functions.columns import ident, sql_string
from cdmbundle.operators.eras import merge_spans
from cdmbundle.session import fresh_path


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# The identifying column of each supplied table.
KEY_COLUMNS: dict[str, str] = {
    "person": "person_id",
    "observation_period": "observation_period_id",
    "visit_occurrence": "visit_occurrence_id",
    "condition_occurrence": "condition_occurrence_id",
    "drug_exposure": "drug_exposure_id",
    "measurement": "measurement_id",
    "observation": "observation_id",
    "death": "person_id",
    "provider": "provider_id",
    "note": "note_id",
    "pre_cohort": "person_id",
}


def duplicate_key_report(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = KEY_COLUMNS) -> DataFrame:
    """Per table: rows, distinct keys (NULL counts as one), keys held by several rows, extra rows."""
    parts = []
    for name, df in tables.items():
        key = keys[name]
        per_key = df.groupBy(F.col(key)).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
                F.count(F.when(F.col("n") > 1, F.lit(1))).cast("bigint").alias("repeated_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                "rows",
                "distinct_keys",
                "repeated_keys",
                (F.col("rows") - F.col("distinct_keys")).alias("extra_rows"),
            )
        )
    return _union(parts)


def _row_hash_args(df: DataFrame) -> str:
    """Hash arguments for whole-row equality as grouping sees it.

    Every field comes with a NULL flag; -0.0 is folded into 0.0, and NaN
    hashes as one value, so rows that group together hash together.
    """
    args = []
    for f in df.schema.fields:
        c = ident(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = f"IF({c} = 0, CAST(0 AS {f.dataType.simpleString()}), {c})"
        args.append(f"{c}, {ident(f.name)} IS NULL")
    return ", ".join(args)


def distinct_row_count(df: DataFrame) -> tuple[int, int]:
    """Exact (rows, distinct rows) of ``df``, shuffling row hashes instead of whole rows.

    Rows are counted per 96-bit row hash first. A row whose hash no other
    row shares is distinct from every other row, so only rows with a
    repeated hash (true repeats, or a rare collision) are grouped on their
    whole content, found by a semi join against the repeated hashes. Those are
    written to the shared work folder, so Spark knows their size when it plans
    the join, and counted on the way.
    """
    spark = df.sparkSession
    args = _row_hash_args(df)
    hashed = df.selectExpr("*", f"xxhash64({args}) AS _h64", f"hash({args}) AS _h32")
    per_hash = hashed.groupBy("_h64", "_h32").agg(F.count(F.lit(1)).alias("n"))
    # One job: write the repeated hashes and count rows, hashes and repeats on the way.
    seen = Observation(f"row_hashes_{uuid.uuid4().hex[:8]}")
    repeated_path = fresh_path(spark, "repeated-row-hashes")
    (
        per_hash.observe(
            seen,
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("hashes"),
            F.count(F.when(F.col("n") > 1, F.lit(1))).cast("bigint").alias("shared"),
        )
        .where(F.col("n") > 1)
        .select("_h64", "_h32")
        .write.parquet(repeated_path)
    )
    stats = seen.get
    rows, hashes, shared = int(stats["rows"]), int(stats["hashes"]), int(stats["shared"])
    if shared == 0:
        return rows, hashes
    repeated = spark.read.parquet(repeated_path)
    candidates = hashed.join(repeated, ["_h64", "_h32"], "left_semi").drop("_h64", "_h32")
    exact = candidates.groupBy(*candidates.columns).count().count()
    return rows, hashes - shared + exact


def duplicate_row_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows over every column, and the repeats.

    Equality is grouping equality: NULL equals NULL, NaN equals NaN, and
    text compares exactly. The counts are exact (see ``distinct_row_count``)
    and are computed when this is called.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(tables)))) as pool:
        counts = {name: pool.submit(distinct_row_count, df) for name, df in tables.items()}
        rows = [(name, *f.result()) for name, f in counts.items()]
    rows = [(name, total, distinct, total - distinct) for name, total, distinct in rows]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, "table_name string, rows bigint, distinct_rows bigint, repeated_rows bigint")


# Reference targets: (target table, target key).
TARGETS: dict[str, tuple[str, str]] = {
    "person": ("person", "person_id"),
    "visit": ("visit_occurrence", "visit_occurrence_id"),
    "provider": ("provider", "provider_id"),
}
TARGETS_BY_TABLE = {t: k for t, k in TARGETS.values()}


def reference_columns(tables: Mapping[str, DataFrame]) -> list[tuple[str, str, str]]:
    """Every (table, column, target table) reference among the supplied tables.

    Person, visit and provider id columns point at their tables, as do the
    control map's two person columns and a visit's preceding visit; a target
    key column itself is not a reference.
    """
    refs = []
    for name, df in tables.items():
        for col in df.columns:
            c = col.lower()
            if c in ("person_id", "case_person_id", "control_person_id"):
                target = "person"
            elif c in ("visit_occurrence_id", "preceding_visit_occurrence_id"):
                target = "visit"
            elif c == "provider_id":
                target = "provider"
            else:
                continue
            t_table, t_key = TARGETS[target]
            if name == t_table and c == t_key:
                continue
            refs.append((name, col, t_table))
    return refs


def dangling_reference_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference: rows whose non-NULL value matches no target row, and how many such values.

    Each referring table is scanned once: its reference columns are stacked
    as (column, target, value) rows and reduced to distinct values with their
    row counts before any shuffle. All targets' distinct keys are stacked the
    same way, and one anti join on (target, value) finds what dangles.
    """
    refs = reference_columns(tables)
    by_table: dict[str, list[tuple[str, str]]] = {}
    for name, col, target in refs:
        by_table.setdefault(name, []).append((col, target))
    referenced = _union(
        [
            tables[name]
            .select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(col).alias("column_name"),
                                F.lit(target).alias("target_table"),
                                F.col(col).cast("bigint").alias("value"),
                            )
                            for col, target in cols
                        ]
                    )
                )
            )
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "target_table", "value")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(name).alias("table_name"), "column_name", "target_table", "value", "n")
            for name, cols in by_table.items()
        ]
    )
    present = _union(
        [
            tables[target]
            .select(F.lit(target).alias("target_table"), F.col(key).cast("bigint").alias("value"))
            .where(F.col("value").isNotNull())
            .distinct()
            for target, key in TARGETS_BY_TABLE.items()
            if target in tables
        ]
    )
    dangling = referenced.join(present, ["target_table", "value"], "left_anti").groupBy(
        "table_name", "column_name", "target_table"
    ).agg(
        F.sum("n").cast("bigint").alias("dangling_rows"),
        F.count(F.lit(1)).cast("bigint").alias("dangling_values"),
    )
    # Every reference gets a row, with zeros when nothing dangles.
    spark = tables[refs[0][0]].sparkSession
    frame = spark.createDataFrame(refs, "table_name string, column_name string, target_table string")
    return frame.join(dangling, ["table_name", "column_name", "target_table"], "left").select(
        "table_name",
        "column_name",
        "target_table",
        F.coalesce("dangling_rows", F.lit(0)).cast("bigint").alias("dangling_rows"),
        F.coalesce("dangling_values", F.lit(0)).cast("bigint").alias("dangling_values"),
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: the table's rows and the column's NULLs.

    NaN, empty and blank text are values, not NULLs. Each table is read once
    by a single global aggregate, then unpivoted.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counted = df.selectExpr(
            "CAST(count(1) AS BIGINT) AS `rows`",
            *[f"CAST(count_if({ident(c)} IS NULL) AS BIGINT) AS n{i}" for i, c in enumerate(cols)],
        )
        stacked = ", ".join(f"struct({sql_string(c)} AS column_name, n{i} AS nulls)" for i, c in enumerate(cols))
        parts.append(
            counted.selectExpr(
                f"{sql_string(name)} AS table_name", "`rows`", f"inline(array({stacked}))"
            ).select("table_name", "column_name", "rows", "nulls")
        )
    return _union(parts)


# Start and end date of each table with date spans.
DATE_SPANS: dict[str, tuple[str, str]] = {
    "observation_period": ("observation_period_start_date", "observation_period_end_date"),
    "visit_occurrence": ("visit_start_date", "visit_end_date"),
    "condition_occurrence": ("condition_start_date", "condition_end_date"),
    "drug_exposure": ("drug_exposure_start_date", "drug_exposure_end_date"),
}


def date_order_violations(tables: Mapping[str, DataFrame], spans: Mapping[str, tuple[str, str]] = DATE_SPANS) -> DataFrame:
    """Per table: rows with both dates, and those ending before they start (same day is fine)."""
    parts = []
    for name, df in tables.items():
        start, end = spans[name]
        both = F.col(start).isNotNull() & F.col(end).isNotNull()
        parts.append(
            df.agg(
                F.count(F.when(both, F.lit(1))).cast("bigint").alias("checked_rows"),
                F.count(F.when(both & (F.col(end) < F.col(start)), F.lit(1))).cast("bigint").alias("end_before_start"),
            ).select(F.lit(name).alias("table_name"), "checked_rows", "end_before_start")
        )
    return _union(parts)


def approx_distinct_persons(
    tables: Mapping[str, DataFrame], lg_config_k: int = 14, fan_in: int = 256
) -> DataFrame:
    """Per table: an HLL sketch estimate of distinct non-NULL ``person_id`` values.

    Each task builds one mergeable sketch (``hll_sketch_agg``, about 0.8 %
    relative standard error at ``lg_config_k`` 14). Sketches are merged in two
    levels: first within ``fan_in`` buckets of task partitions, then across
    buckets, so no single task has to merge one sketch per input task. The
    cost does not grow with the number of persons.
    """
    parts = []
    for name, df in tables.items():
        bucket = (F.spark_partition_id() % fan_in).alias("bucket")
        sketches = (
            df.where(F.col("person_id").isNotNull())
            .groupBy(bucket)
            .agg(F.hll_sketch_agg("person_id", lg_config_k).alias("sketch"))
        )
        parts.append(
            sketches.agg(F.hll_union_agg("sketch").alias("sketch")).select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("persons_estimate"),
            )
        )
    return _union(parts)


# The event date checked against observation periods, per table.
EVENT_DATES: dict[str, str] = {
    "visit_occurrence": "visit_start_date",
    "condition_occurrence": "condition_start_date",
    "drug_exposure": "drug_exposure_start_date",
    "measurement": "measurement_date",
    "observation": "observation_date",
}


def events_outside_observation(
    tables: Mapping[str, DataFrame], periods: DataFrame, dates: Mapping[str, str] = EVENT_DATES
) -> DataFrame:
    """Per table: dated rows, rows dated outside every observation period of their person, and those persons.

    A row counts when its person and date are both present; it is outside
    when no period of that person contains the date (start and end
    inclusive). A period with a missing end or an end before its start
    contains nothing. Each table is first reduced to distinct (person, date)
    pairs with row counts, so a patient with millions of rows joins as at most
    a few thousand dates. Overlapping periods are merged, so each pair then
    matches at most one of them in a single join.
    """
    pairs = _union(
        [
            tables[name]
            .where(F.col("person_id").isNotNull() & F.col(col).isNotNull())
            .groupBy(F.col("person_id"), F.col(col).alias("event_date"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(name).alias("table_name"), "person_id", "event_date", "n")
            for name, col in dates.items()
        ]
    )
    start, end = F.col("observation_period_start_date"), F.col("observation_period_end_date")
    spans = merge_spans(periods.where(end >= start).select("person_id", start.alias("start_date"), end.alias("end_date")), ["person_id"], 0)
    spans = spans.select(F.col("person_id").alias("observed"), "start_date", "end_date")
    inside = (F.col("person_id") == F.col("observed")) & F.col("event_date").between(F.col("start_date"), F.col("end_date"))
    marked = pairs.join(spans, inside, "left").select("table_name", "person_id", "n", F.col("observed").isNull().alias("outside"))
    # A zero row per table, so that empty tables are listed.
    zeros = periods.sparkSession.createDataFrame(
        [(name, None, 0, False) for name in dates], "table_name string, person_id bigint, n bigint, outside boolean"
    )
    outside = F.col("outside")
    return marked.unionByName(zeros).groupBy("table_name").agg(
        F.sum("n").cast("bigint").alias("checked_rows"),
        F.coalesce(F.sum(F.when(outside, F.col("n"))), F.lit(0)).cast("bigint").alias("outside_rows"),
        F.countDistinct(F.when(outside, F.col("person_id"))).cast("bigint").alias("outside_persons"),
    )
