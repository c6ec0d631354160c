"""Eras: single exposures and diagnoses of a person merged into continuous spans.

Rows are first reduced to one per start date, so a person with millions of
repeated records sorts as a few thousand days, and the spans are then found with
one window per person and concept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A row that starts at most this many days after an era's latest end still belongs to it.
ERA_GAP_DAYS = 30

DRUG_ERA_COLUMNS = {
    "concept_id": "drug_concept_id",
    "start_date": "drug_era_start_date",
    "end_date": "drug_era_end_date",
    "occurrence_count": "drug_exposure_count",
    "gap_days": "gap_days",
}
CONDITION_ERA_COLUMNS = {
    "concept_id": "condition_concept_id",
    "start_date": "condition_era_start_date",
    "end_date": "condition_era_end_date",
    "occurrence_count": "condition_occurrence_count",
}

DRUG_AND_CONDITION_ERAS_SQL = """
WITH lasting AS (
  SELECT 'drug' AS era_type, person_id, drug_concept_id AS concept_id, CAST(drug_exposure_start_date AS DATE) AS s,
         greatest(CAST(drug_exposure_start_date AS DATE), coalesce(CAST(drug_exposure_end_date AS DATE), CAST(drug_exposure_start_date AS DATE))) AS e
  FROM drug_exposure WHERE drug_concept_id IS NOT NULL AND drug_exposure_start_date IS NOT NULL
  UNION ALL
  SELECT 'condition', person_id, condition_concept_id, CAST(condition_start_date AS DATE),
         greatest(CAST(condition_start_date AS DATE), coalesce(CAST(condition_end_date AS DATE), CAST(condition_start_date AS DATE)))
  FROM condition_occurrence WHERE condition_concept_id IS NOT NULL AND condition_start_date IS NOT NULL
), reached AS (
  SELECT *, max(e) OVER (PARTITION BY era_type, person_id, concept_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM lasting
), numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR s - before > 30)
            OVER (PARTITION BY era_type, person_id, concept_id ORDER BY s, e, before NULLS FIRST ROWS UNBOUNDED PRECEDING) AS era
  FROM reached
)
SELECT era_type, person_id, concept_id, min(s) AS start_date, max(e) AS end_date, CAST(count(*) AS BIGINT) AS occurrence_count,
       CASE WHEN era_type = 'drug' THEN CAST(sum(CASE WHEN s - before BETWEEN 2 AND 30 THEN s - before - 1 ELSE 0 END) AS BIGINT) END AS gap_days
FROM numbered GROUP BY era_type, person_id, concept_id, era
"""


def merge_spans(spans: DataFrame, keys: list[str], gap_days: int) -> DataFrame:
    """Merge the spans of each key that overlap or lie at most ``gap_days`` apart.

    ``spans`` has the columns ``start_date`` and ``end_date`` (both days
    included) beside the keys; a missing or earlier end means the start date
    alone, and a span without a start is left out. Returns the keys,
    ``start_date``, ``end_date``, ``occurrence_count`` (spans merged, repeats
    included) and ``gap_days`` (days inside that no span covers).
    """
    start, before = F.col("start_date"), F.col("_before")
    days = (
        spans.where(start.isNotNull())
        .groupBy(*keys, "start_date")
        .agg(F.max(F.greatest("start_date", "end_date")).alias("end_date"), F.count(F.lit(1)).alias("_n"))
    )
    in_order = Window.partitionBy(*keys).orderBy("start_date")
    reached = days.withColumn("_before", F.max("end_date").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    opens = before.isNull() | (F.datediff(start, before) > gap_days)
    marked = reached.withColumn("_opens", opens).withColumn(
        "_era", F.sum(F.col("_opens").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    bare = F.when(~F.col("_opens"), F.greatest(F.datediff(start, before) - 1, F.lit(0))).otherwise(0)
    return (
        marked.groupBy(*keys, "_era")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("_n").alias("occurrence_count"),
            F.sum(bare).cast("bigint").alias("gap_days"),
        )
        .drop("_era")
    )


def _eras(rows: DataFrame, concept: str, start: str, end: str, era_id: str, names: dict[str, str]) -> DataFrame:
    spans = rows.where(F.col(concept).isNotNull()).select(
        "person_id",
        F.col(concept).alias("concept_id"),
        F.col(start).cast("date").alias("start_date"),
        F.col(end).cast("date").alias("end_date"),
    )
    merged = merge_spans(spans, ["person_id", "concept_id"], ERA_GAP_DAYS)
    # unique, but not the same on every run: write the table before using its ids
    ids = F.monotonically_increasing_id().alias(era_id)
    return merged.select(ids, "person_id", *[F.col(c).alias(name) for c, name in names.items()])


def build_drug_eras(drug_exposure: DataFrame) -> DataFrame:
    """The ``drug_era`` table: exposures to one drug at most 30 days apart, with a fresh id per era."""
    return _eras(
        drug_exposure, "drug_concept_id", "drug_exposure_start_date", "drug_exposure_end_date", "drug_era_id", DRUG_ERA_COLUMNS
    )


def build_condition_eras(condition_occurrence: DataFrame) -> DataFrame:
    """The ``condition_era`` table: diagnoses of one condition at most 30 days apart, with a fresh id per era."""
    return _eras(
        condition_occurrence, "condition_concept_id", "condition_start_date", "condition_end_date", "condition_era_id",
        CONDITION_ERA_COLUMNS,
    )
