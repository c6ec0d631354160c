"""The persons who meet a study phenotype by their diagnoses and lab tests, and how cases compare with controls."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The concept column of each table whose concepts are compared.
CONCEPTS = {
    "condition_occurrence": "condition_concept_id",
    "drug_exposure": "drug_concept_id",
    "procedure_occurrence": "procedure_concept_id",
    "measurement": "measurement_concept_id",
}
FLAGS = ("inc_dx_strong", "inc_dx_weak", "inc_lab_any", "inc_lab_pos")


@dataclass(frozen=True)
class Phenotype:
    """SQL conditions: on diagnoses for ``strong`` and ``weak``, on measurements for ``test`` and, of these, ``positive``."""

    strong: str
    weak: str
    test: str
    positive: str


def phenotype_flags(conditions: DataFrame, measurements: DataFrame, phenotype: Phenotype) -> DataFrame:
    """``person_id`` and a flag of 1 or 0 per criterion, for every person who meets any.

    A strong diagnosis or a test counts at any date; weak diagnoses count if two
    different ones were made on one day. Rows are combined per person and day before
    any shuffle, so neither repeats nor long histories matter.
    """
    met = lambda condition: F.coalesce(F.expr(condition), F.lit(False))
    weak = F.when(met(phenotype.weak) & F.col("condition_start_date").isNotNull(), F.col("condition_concept_id"))
    days = conditions.groupBy("person_id", "condition_start_date").agg(F.bool_or(met(phenotype.strong)).alias("strong"), F.coalesce(F.min(weak) < F.max(weak), F.lit(False)).alias("weak"))
    no = F.lit(False)
    diagnosed = days.select("person_id", "strong", "weak", no, no)
    tested = measurements.where(met(phenotype.test)).select("person_id", no, no, F.lit(True), met(phenotype.positive))
    flags = diagnosed.union(tested).toDF("person_id", *FLAGS).groupBy("person_id").agg(*[F.max(F.col(f).cast("long")).alias(f) for f in FLAGS])
    return flags.where("person_id IS NOT NULL").where(reduce(Column.__or__, [F.col(f) == 1 for f in FLAGS]))


def case_control_balance(control_map: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """How many cases and controls have each concept, and the standardised difference of their shares.

    A person who is both a case and a control counts as a case. Returns ``table_name``, ``concept_id``,
    ``cases_with``, ``controls_with`` and ``difference``, which is NULL without controls or where
    neither share varies. Each person counts once per concept, however many rows there are.
    """
    sides = control_map.selectExpr("stack(2, case_person_id, true, control_person_id, false) AS (person_id, is_case)")
    people = sides.where("person_id IS NOT NULL").groupBy("person_id").agg(F.bool_or("is_case").alias("is_case"))
    cases, controls = people.agg(F.count_if("is_case"), F.count_if(~F.col("is_case"))).first()
    rows = [tables[name].select("person_id", F.lit(name).alias("table_name"), F.col(concept).alias("concept_id")) for name, concept in CONCEPTS.items()]
    held = reduce(DataFrame.union, rows).where("concept_id IS NOT NULL").distinct().join(people, "person_id")
    counts = held.groupBy("table_name", "concept_id").agg(F.count_if("is_case").alias("cases_with"), F.count_if(~F.col("is_case")).alias("controls_with"))
    p, q = F.try_divide("cases_with", F.lit(cases)), F.try_divide("controls_with", F.lit(controls))
    spread = F.sqrt((p * (1 - p) + q * (1 - q)) / 2)
    return counts.withColumn("difference", F.try_divide(p - q, spread))
