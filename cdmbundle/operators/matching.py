"""Matching study cases with controls of the same sex and the nearest age.

People of one sex and birth year are interchangeable, so the match is settled on the
numbers of cases and candidates per sex and year: the smallest age gaps are served
first, until cases or candidates run out. The people then take numbers within their
year and meet by number. Only the table of numbers, a row per sex and year, is
settled on the driver; nobody is compared with anybody.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The people of a year are numbered in so many parts at once.
PARTS = 256


def share_out(cases: dict[int, int], candidates: dict[int, int]) -> list[tuple[int, int, int, int, int]]:
    """Serve open places of cases with candidates by growing gap of their years.

    Both map a year to a number of people. Returns (case year, first place, candidate
    year, first candidate, how many). No case and candidate are left that both would
    be nearer to each other than what they got.
    """
    used, free, out = dict.fromkeys(cases, 0), dict.fromkeys(candidates, 0), []
    for _, a, b in sorted((abs(a - b), a, b) for a in cases for b in candidates):
        count = min(cases[a] - used[a], candidates[b] - free[b])
        if count:
            out.append((a, used[a], b, free[b], count))
            used[a], free[b] = used[a] + count, free[b] + count
    return out


def _numbered(people: DataFrame) -> DataFrame:
    """Number the people of each sex, year and side from 0; a year with very many of them is no single task."""
    group = ["sex", "year", "is_case"]
    dealt = people.withColumn("part", F.pmod(F.xxhash64("person_id"), F.lit(PARTS)))
    sizes = dealt.groupBy(*group, "part").agg(F.count("*").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    nth = F.row_number().over(Window.partitionBy(*group, "part").orderBy("person_id"))
    return dealt.join(sizes.select(*group, "part", before.alias("before")), [*group, "part"]).select("person_id", *group, (F.col("before") + nth - 1).alias("number"))


def match_controls(cases: DataFrame, persons: DataFrame, per_case: int = 2) -> DataFrame:
    """Give every case ``per_case`` controls of its sex, nearest in birth year, using nobody twice.

    ``cases`` has ``person_id``; everyone else in ``persons`` is a candidate. Returns
    ``case_person_id``, ``buddy_num`` from 1, ``control_person_id`` and ``year_gap``, both
    NULL where nobody is left or the case's sex or birth year is not known. Of
    repeated persons the smallest sex and year count.
    """
    wanted = cases.select("person_id").where("person_id IS NOT NULL").distinct()
    about = persons.groupBy("person_id").agg(F.min(F.struct(F.col("gender_concept_id").alias("sex"), F.col("year_of_birth").cast("long").alias("year"))).alias("about"))
    sides = about.join(wanted.withColumn("is_case", F.lit(True)), "person_id", "left").select("person_id", "about.*", F.coalesce("is_case", F.lit(False)).alias("is_case"))
    people = _numbered(sides.where("person_id IS NOT NULL AND sex IS NOT NULL AND year IS NOT NULL")).checkpoint()

    held: dict[int, tuple[dict[int, int], dict[int, int]]] = {}
    for r in people.groupBy("sex", "year", "is_case").count().collect():
        held.setdefault(r["sex"], ({}, {}))[not r["is_case"]][r["year"]] = r["count"] * (per_case if r["is_case"] else 1)
    plan: Iterable[tuple] = [(sex, *row) for sex, (open_, free) in held.items() for row in share_out(open_, free)]
    ranges = people.sparkSession.createDataFrame(plan, "sex long, year long, first_place long, control_year long, first_control long, places long")

    found, rest = people.where("is_case"), people.where("NOT is_case")
    sizes = found.groupBy("sex", "year").agg(F.count("*").alias("size"))
    buddies = F.explode(F.sequence(F.lit(1), F.lit(per_case))).alias("buddy_num")
    # all first controls of a year come before its second ones
    places = found.join(sizes, ["sex", "year"]).select("person_id", "sex", "year", buddies, "number", "size").withColumn("place", (F.col("buddy_num") - 1) * F.col("size") + F.col("number"))
    served = places.join(ranges, ["sex", "year"]).where("place >= first_place AND place < first_place + places")
    served = served.select("sex", F.col("control_year").alias("at"), (F.col("first_control") + F.col("place") - F.col("first_place")).alias("number"), F.col("person_id").alias("case_person_id"), "buddy_num", F.abs(F.col("year") - F.col("control_year")).alias("year_gap"))
    controls = rest.select("sex", F.col("year").alias("at"), "number", F.col("person_id").alias("control_person_id"))
    pairs = served.join(controls, ["sex", "at", "number"]).select("case_person_id", "buddy_num", "control_person_id", "year_gap")
    every = wanted.select(F.col("person_id").alias("case_person_id"), buddies)
    return every.join(pairs, ["case_person_id", "buddy_num"], "left").select("case_person_id", F.col("buddy_num").cast("long").alias("buddy_num"), "control_person_id", "year_gap")
