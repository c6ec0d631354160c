"""Study cohorts and cohort restriction.

A cohort is a set of ``person_id`` values formed from the control map: the
cases alone, or the cases with their matched controls. Restricting a person
table keeps the rows of cohort members with a left semi join, so each row is
kept at most once however often its person appears in the control map.

Scale: the cohort is small next to the event tables. ``materialize_cohort``
writes it once to the shared work folder and counts it, which gives a proven
size: under ``broadcast_rows`` it is broadcast, and every person table is then
restricted inside its own scan stage with no shuffle of the large side. Above
that bound the planner's shuffle join is used, with adaptive execution
splitting a skewed partition (one patient may hold a large share of rows).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmbundle.operators.omop import DIMENSION_TABLES
from cdmbundle.session import fresh_path

# Above this many persons the cohort is joined by shuffle rather than broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def cohort_cases(control_map: DataFrame) -> DataFrame:
    """The distinct case persons, as ``person_id``. A NULL case gives one NULL row."""
    return control_map.select(F.col("case_person_id").alias("person_id")).distinct()


def cohort_with_controls(control_map: DataFrame) -> DataFrame:
    """Distinct union of every case and every non-NULL matched control."""
    cases = control_map.select(F.col("case_person_id").alias("person_id"))
    controls = control_map.where(F.col("control_person_id").isNotNull()).select(
        F.col("control_person_id").alias("person_id")
    )
    return cases.unionByName(controls).distinct()


@dataclass(frozen=True)
class Cohort:
    """A cohort with a known number of persons."""

    persons: DataFrame
    size: int
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS

    @property
    def broadcastable(self) -> bool:
        return self.size <= self.broadcast_rows

    def join_side(self) -> DataFrame:
        keys = self.persons.where(F.col("person_id").isNotNull())
        return F.broadcast(keys) if self.broadcastable else keys


def materialize_cohort(
    spark: SparkSession, cohort: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> Cohort:
    """Write the cohort once to the shared work folder and measure it.

    Every restricted table then reads the small written set instead of
    recomputing the distinct over the control map, and the count proves the
    bound that allows a broadcast.
    """
    path = fresh_path(spark, "cohort")
    cohort.select(F.col("person_id").cast("bigint").alias("person_id")).write.parquet(path)
    persons = spark.read.parquet(path)
    return Cohort(persons, persons.count(), broadcast_rows)


def cohort_subset(df: DataFrame, cohort: DataFrame | Cohort, person_column: str = "person_id") -> DataFrame:
    """Rows of ``df`` whose person is in the cohort; NULL never matches, repeats stay."""
    side = cohort.join_side() if isinstance(cohort, Cohort) else cohort.where(
        F.col("person_id").isNotNull()
    )
    side = side.withColumnRenamed("person_id", "_cohort_person_id")
    return df.join(side, df[person_column] == side["_cohort_person_id"], "left_semi")


def restrict_tables(tables: Mapping[str, DataFrame], cohort: DataFrame | Cohort) -> dict[str, DataFrame]:
    """Restrict every table with ``person_id`` to the cohort; dimension tables pass whole."""
    out: dict[str, DataFrame] = {}
    for name, df in tables.items():
        has_person = any(f.name.lower() == "person_id" for f in df.schema.fields)
        if name.lower() in DIMENSION_TABLES or not has_person:
            out[name] = df
        else:
            out[name] = cohort_subset(df, cohort)
    return out


def cohort_coverage(tables: Mapping[str, DataFrame], cohort: DataFrame) -> DataFrame:
    """Per table: all rows, rows of cohort members and distinct cohort persons among them.

    Each table is first reduced to one row per person with its row count
    (partial aggregation before the shuffle, so a patient with millions of
    rows costs one row per partition). The per-person counts of all tables are
    stacked and matched to the cohort in a single join on distinct keys. An
    empty table has a row of zeros.
    """
    per_person = None
    for name, df in tables.items():
        counted = df.groupBy(F.col("person_id")).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name.lower()).alias("table_name"), "person_id", "n"
        )
        per_person = counted if per_person is None else per_person.unionByName(counted)
    members = (
        cohort.where(F.col("person_id").isNotNull())
        .select(F.col("person_id").alias("member_id"))
        .distinct()
        .withColumn("in_cohort", F.lit(True))
    )
    flagged = per_person.join(members, per_person["person_id"] == members["member_id"], "left")
    inside = F.coalesce(F.col("in_cohort"), F.lit(False))
    found = flagged.groupBy("table_name").agg(
        F.sum("n").cast("bigint").alias("source_rows"),
        F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0)).cast("bigint").alias("cohort_rows"),
        F.count(F.when(inside, F.lit(1))).cast("bigint").alias("cohort_persons"),
    )
    names = cohort.sparkSession.createDataFrame([(name.lower(),) for name in tables], "table_name string")
    return names.join(found, "table_name", "left").fillna(0)
