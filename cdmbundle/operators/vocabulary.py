"""Bringing concept ids up to date with a newer vocabulary version.

Replacements form chains, as a new id may have been replaced itself. Each pass lets
every id skip to where its successor already points, so chains of any length
end after as many passes as the logarithm of their length.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmbundle.operators.lookups import lookup, stored

#: The concept column of each event table.
CONCEPT_COLUMNS = {
    "condition_occurrence": "condition_concept_id",
    "drug_exposure": "drug_concept_id",
    "procedure_occurrence": "procedure_concept_id",
    "measurement": "measurement_concept_id",
    "observation": "observation_concept_id",
}


class ReplacementError(ValueError):
    """The list of replacements names two successors for one id, or leads in a circle."""


def current_concepts(replacements: DataFrame) -> DataFrame:
    """The id at the end of each chain: ``old_id`` and ``new_id`` for every outdated id.

    ``replacements`` has ``old_id`` and ``new_id`` in any order. Repeated rows, rows with a
    NULL and ids replaced by themselves change nothing.
    """
    steps = replacements.select(F.col("old_id").cast("long"), F.col("new_id").cast("long")).where("old_id <> new_id").distinct()
    steps = stored(steps, "replacements")
    if not (twice := steps.groupBy("old_id").count().where("count > 1")).isEmpty():
        raise ReplacementError(f"concept {twice.first()['old_id']} has more than one successor")
    for _ in range(steps.count().bit_length() + 1):
        after = steps.select(F.col("old_id").alias("new_id"), F.col("new_id").alias("later_id"))
        if steps.join(after, "new_id", "left_semi").isEmpty():
            return steps
        steps = stored(steps.join(after, "new_id", "left").select("old_id", F.coalesce("later_id", "new_id").alias("new_id")), "replacements")
    raise ReplacementError("some concepts replace each other in a circle")


def update_concepts(tables: Mapping[str, DataFrame], replacements: DataFrame, columns: Mapping[str, str] = CONCEPT_COLUMNS) -> tuple[dict[str, DataFrame], DataFrame]:
    """The tables with current concept ids, all else unchanged, and a report of the ids found.

    The report has ``table_name``, ``old_concept_id``, ``new_concept_id`` (equal if the id
    is current) and ``row_count`` for each distinct id that is not NULL.
    """
    current = lookup(current_concepts(replacements), "current-concepts")
    updated, found = {}, []
    for name, rows in tables.items():
        column = columns[name]
        joined = rows.join(current, rows[column] == current["old_id"], "left")
        newest = F.coalesce(current["new_id"], rows[column]).cast(rows.schema[column].dataType).alias(column)
        updated[name] = joined.select(*[newest if c == column else rows[c] for c in rows.columns])
        counted = rows.where(rows[column].isNotNull()).groupBy(F.col(column).cast("long").alias("old_id")).agg(F.count("*").alias("row_count"))
        found.append(counted.select(F.lit(name).alias("table_name"), "old_id", "row_count"))
    report = reduce(DataFrame.union, found).join(current, "old_id", "left")
    return updated, report.select("table_name", F.col("old_id").alias("old_concept_id"), F.coalesce("new_id", "old_id").alias("new_concept_id"), "row_count")
