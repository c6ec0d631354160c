"""Patients recorded under two ids, found by their nearly equal histories.

A history is the set of a person's distinct events. MinHash signatures, taken as grouped
minima so that the longest history is combined before any shuffle, bring together
persons whose sets overlap well. Their events are then joined and counted exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmbundle.session import work_dir

#: Concept and day of the events that make up a history.
EVENTS = {
    "condition_occurrence": ("condition_concept_id", "condition_start_date"),
    "drug_exposure": ("drug_concept_id", "drug_exposure_start_date"),
    "procedure_occurrence": ("procedure_concept_id", "procedure_date"),
    "measurement": ("measurement_concept_id", "measurement_date"),
}
#: Two histories meet if three minima agree in any of 32 bands: 98.6 % of those with similarity 0.5 do.
BANDS, ROWS = 32, 3
EVENT = ["kind", "concept", "day"]


def histories(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each person's distinct events: ``person_id``, ``kind``, ``concept``, ``day``. Rows without a concept or day are left out."""
    parts = []
    for number, (name, (concept, day)) in enumerate(EVENTS.items()):
        parts.append(tables[name].select("person_id", F.lit(number).alias("kind"), F.col(concept).alias("concept"), F.to_date(day).alias("day")))
    return reduce(DataFrame.union, parts).where("person_id IS NOT NULL AND concept IS NOT NULL AND day IS NOT NULL").distinct()


def duplicate_patients(tables: Mapping[str, DataFrame], similarity: float = 0.5, least_events: int = 5) -> DataFrame:
    """Pairs of persons with at least ``least_events`` events each whose histories overlap.

    Similarity is the number of shared events divided by that of all distinct events of
    both. Returns ``person_id_a`` (the smaller), ``person_id_b``, ``shared_events`` and
    ``similarity``, both exact. A pair at the limit is missed with a chance of 1.4 %, more similar ones less.
    """
    events = histories(tables)
    work_dir(events.sparkSession)
    events = events.checkpoint()
    hashed = events.select("person_id", F.xxhash64(*EVENT).alias("event"))
    minima = [F.min(F.xxhash64("event", F.lit(i))).alias(f"m{i}") for i in range(BANDS * ROWS)]
    signed = hashed.groupBy("person_id").agg(F.count("*").alias("events"), *minima).where(F.col("events") >= least_events)
    bands = F.array(*[F.xxhash64(F.lit(b), *[f"m{b * ROWS + i}" for i in range(ROWS)]) for b in range(BANDS)])
    posts = signed.select("person_id", "events", F.explode(bands).alias("band")).checkpoint()
    a, b = (posts.select("band", F.col("person_id").alias(f"person_id_{s}"), F.col("events").alias(f"events_{s}")) for s in "ab")
    # sets of very unequal size cannot overlap enough
    close = F.least("events_a", "events_b") >= similarity * F.greatest("events_a", "events_b")
    pairs = a.join(b, "band").where((F.col("person_id_a") < F.col("person_id_b")) & close).drop("band").distinct()

    of_a = pairs.join(events.withColumnRenamed("person_id", "person_id_a"), "person_id_a")
    both = of_a.join(events.withColumnRenamed("person_id", "person_id_b"), ["person_id_b", *EVENT])
    shared = both.groupBy("person_id_a", "person_id_b", "events_a", "events_b").agg(F.count("*").alias("shared_events"))
    found = shared.withColumn("similarity", F.col("shared_events") / (F.col("events_a") + F.col("events_b") - F.col("shared_events")))
    return found.where(F.col("similarity") >= similarity).select("person_id_a", "person_id_b", "shared_events", "similarity")
