"""Linking events without a valid visit to the visit their patient was on that day.

Comparing all events of a patient with all of their visits would grow with the square of a
busy patient's history. Instead each visit is cut into blocks of 1, 2, 4, ... days that
begin at multiples of their length, and only the best visit of each block is kept. A day
lies in one block of each length, so it meets at most one visit per length.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmbundle.operators.lookups import lookup

#: The column with the day of each event table.
EVENT_DAYS = {
    "condition_occurrence": "condition_start_date",
    "drug_exposure": "drug_exposure_start_date",
    "procedure_occurrence": "procedure_date",
    "measurement": "measurement_date",
    "observation": "observation_date",
}


def visits_on(days: DataFrame, visits: DataFrame) -> DataFrame:
    """``person_id``, ``day`` and ``visit_id`` for each distinct person and day on which the person had a visit.

    Visits last from their start to their end date, or only their first day if the end is
    NULL or earlier. Of several, the one that started last is taken, then the smallest id.
    """
    start, end = F.col("visit_start_date").cast("date"), F.col("visit_end_date").cast("date")
    spans = visits.where(start.isNotNull()).select(
        "person_id",
        F.struct(F.unix_date(start).alias("start"), (-F.col("visit_occurrence_id")).alias("minus_id")).alias("visit"),
        F.unix_date(start).alias("first"),
        F.unix_date(F.greatest(start, end)).alias("last"),
    )
    longest = spans.agg(F.max(F.col("last") - F.col("first") + 1)).first()[0] or 1
    levels = F.explode(F.sequence(F.lit(0), F.lit(int(longest).bit_length() - 1))).alias("level")
    # the whole blocks of each length within the visit; a larger block takes all but an odd one at either end
    low, high = "shiftright(first + shiftleft(1, level) - 1, level)", "shiftright(last + 1, level)"
    edges = f"array(if({low} & 1 = 1, {low}, null), if({high} & 1 = 1, {high} - 1, null))"
    blocks = spans.select("*", levels).where(f"{low} < {high}").select("person_id", "visit", "level", F.explode(F.expr(f"array_distinct(array_compact({edges}))")).alias("block"))
    best = blocks.groupBy("person_id", "level", "block").agg(F.max("visit").alias("visit"))
    asked = days.select("person_id", "day").where("day IS NOT NULL").distinct().select("*", levels)
    met = asked.withColumn("block", F.expr("shiftright(unix_date(day), level)")).join(best, ["person_id", "level", "block"])
    return met.groupBy("person_id", "day").agg((-F.max("visit")["minus_id"]).alias("visit_id"))


def repair_visit_links(events: Mapping[str, DataFrame], visits: DataFrame, days: Mapping[str, str] = EVENT_DAYS) -> tuple[dict[str, DataFrame], DataFrame]:
    """The event tables with repaired visit links, all else unchanged, and a report of the repairs.

    A link is broken if it is NULL or names no visit. It becomes the person's visit of
    that day, or NULL without one. Other links stay, even to another person's visit.
    The report has a row per broken event: ``table_name``, ``event_id`` (the table's first
    column), ``person_id``, ``event_date`` and ``visit_occurrence_id``, the visit found.
    """
    links = reduce(DataFrame.union, [df.select(F.col("visit_occurrence_id").alias("lost_id")).distinct() for df in events.values()]).where("lost_id IS NOT NULL").distinct()
    lost = lookup(links.join(visits.select(F.col("visit_occurrence_id").alias("lost_id")), "lost_id", "left_anti"), "lost-visits")

    def checked(name: str) -> tuple[DataFrame, DataFrame]:
        rows = events[name]
        return rows, rows.join(lost, rows["visit_occurrence_id"] == lost["lost_id"], "left")

    asked = []
    for name in events:
        rows, all_rows = checked(name)
        broken = all_rows.where(rows["visit_occurrence_id"].isNull() | lost["lost_id"].isNotNull())
        asked.append(broken.select(rows["person_id"], rows[days[name]].cast("date").alias("day")).distinct())
    found = lookup(visits_on(reduce(DataFrame.union, asked), visits).withColumnRenamed("person_id", "visitor_id"), "found-visits")
    repaired, reports = {}, []
    for name in events:
        rows, all_rows = checked(name)
        link, day = rows["visit_occurrence_id"], rows[days[name]].cast("date")
        broken = link.isNull() | lost["lost_id"].isNotNull()
        joined = all_rows.join(found, broken & (rows["person_id"] == found["visitor_id"]) & (day == found["day"]), "left")
        mended = F.when(broken, found["visit_id"]).otherwise(link).alias("visit_occurrence_id")
        repaired[name] = joined.select(*[mended if c == "visit_occurrence_id" else rows[c] for c in rows.columns])
        reports.append(joined.where(broken).select(F.lit(name).alias("table_name"), rows[rows.columns[0]].alias("event_id"), rows["person_id"], day.alias("event_date"), mended))
    return repaired, reduce(DataFrame.union, reports)


#: What ``repair_visit_links`` reports, by comparing every event with every visit of its person.
REPAIRED_VISIT_LINKS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, e.{name}_id AS event_id, e.person_id, CAST(e.{day} AS DATE) AS event_date,
  (SELECT v.visit_occurrence_id FROM visit_occurrence v
   WHERE v.person_id = e.person_id AND e.{day} >= v.visit_start_date
     AND e.{day} <= greatest(v.visit_start_date, coalesce(v.visit_end_date, v.visit_start_date))
   ORDER BY v.visit_start_date DESC, v.visit_occurrence_id LIMIT 1) AS visit_occurrence_id
FROM {name} e
WHERE e.visit_occurrence_id IS NULL OR e.visit_occurrence_id NOT IN (SELECT visit_occurrence_id FROM visit_occurrence)"""
    for name, day in EVENT_DAYS.items()
)
