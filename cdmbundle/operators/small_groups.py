"""Small groups that can single a person out, and the mildest coarsening that hides everyone.

Persons are counted once in groups as fine as the fields allow. Every coarser
version only adds those counts up, so all combinations of levels together cost one
pass over the persons.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Birth, zip and race of a person, each from its finest level to nothing at all.
PERSON_COLUMNS = ("year_of_birth", "month_of_birth", "zip", "race_concept_id")
PERSON_LEVELS: dict[str, list[str]] = {
    "birth": ["struct(year_of_birth, month_of_birth)", "struct(year_of_birth, CAST(NULL AS BIGINT))", "struct(year_of_birth - pmod(year_of_birth, 10), CAST(NULL AS BIGINT))", "NULL"],
    "zip": ["zip", "left(zip, 3)", "NULL"],
    "race": ["race_concept_id", "NULL"],
}


def _no_higher(other: Column, names: Sequence[str]) -> Column:
    """Whether another combination differs and has no level above this one's."""
    same, lower = F.lit(True), F.lit(True)
    for name in names:
        same, lower = same & (other[name] == F.col(name)), lower & (other[name] <= F.col(name))
    return lower & ~same


def coarsenings(persons: DataFrame, levels: Mapping[str, Sequence[str]] = PERSON_LEVELS, least: int = 11) -> DataFrame:
    """One row per combination of levels, with its groups of under ``least`` persons.

    ``persons`` has only the columns that ``levels`` use: they are counted by all of
    them at first. ``levels`` maps a field to SQL expressions from fine to coarse; each must
    follow from the one before, and NULL agrees with NULL. Returns ``<field>_level``
    for each field, ``small_groups``, ``small_group_persons`` and ``mildest``: nobody is in a small
    group, and every combination with no level above these leaves somebody in one.
    """
    counted = persons.groupBy(*persons.columns).agg(F.count("*").alias("persons"))
    names = [f"{name}_level" for name in levels]
    choices = []
    for chosen in product(*[range(len(expressions)) for expressions in levels.values()]):
        numbers = ", ".join(f"{n} AS {name}" for n, name in zip(chosen, names, strict=True))
        group = ", ".join(f"({expressions[n]})" for n, expressions in zip(chosen, levels.values(), strict=True))
        # a text tells groups apart at all levels alike
        choices.append(f"struct({numbers}, to_json(struct({group}), map('ignoreNullFields', 'false')) AS group)")
    grouped = counted.select("persons", F.expr(f"inline(array({', '.join(choices)}))")).groupBy(*names, "group").agg(F.sum("persons").alias("persons"))
    small = F.col("persons") < least
    report = grouped.groupBy(*names).agg(F.count_if(small).alias("small_groups"), F.coalesce(F.sum(F.when(small, F.col("persons"))), F.lit(0)).alias("small_group_persons"))
    # one row per combination meets here
    hiding = F.collect_list(F.when(F.col("small_groups") == 0, F.struct(*names))).over(Window.partitionBy(F.lit(1)))
    milder = F.exists("hiding", lambda other: _no_higher(other, names))
    return report.withColumn("hiding", hiding).select(*names, "small_groups", "small_group_persons", ((F.col("small_groups") == 0) & ~milder).alias("mildest"))
