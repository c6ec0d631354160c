"""Visit links, concept ids, drug mentions and merged sites. All rows are made up for the tests."""

import datetime as dt
import re

import numpy as np
import pytest

from cdmbundle.operators.drug_mentions import drug_mentions
from cdmbundle.operators.visit_links import repair_visit_links, visits_on
from cdmbundle.operators.vocabulary import ReplacementError, update_concepts

VISITS = "visit_occurrence_id long, person_id long, visit_start_date date, visit_end_date date"
DAY0 = dt.date(1969, 11, 20)


def day(n):
    return None if n is None else DAY0 + dt.timedelta(int(n))


def test_visits_of_a_day_match_brute_force(spark):
    random = np.random.default_rng(3)
    visits = []
    for i in range(300):
        start = int(random.integers(0, 200))
        end = [None, start - 3, start, start + int(random.integers(0, 9)), start + int(random.integers(0, 150))][random.integers(5)]
        visits.append((int(i * 7 % 300), int(random.integers(4)), start, end))
    visits.append((900, 1, None, 5))
    days = [(p, d) for p in range(5) for d in range(-5, 360)]
    table = spark.createDataFrame([(v, p, day(s), day(e)) for v, p, s, e in visits], VISITS)
    asked = spark.createDataFrame([(p, day(d)) for p, d in days] + [(1, None)], "person_id long, day date")
    got = {(r.person_id, (r.day - DAY0).days): r.visit_id for r in visits_on(asked, table).collect()}
    want = {}
    for p, d in days:
        on = [(-s, v) for v, q, s, e in visits if q == p and s is not None and s <= d <= max(s, s if e is None else e)]
        if on:
            want[p, d] = min(on)[1]
    assert got == want


def test_only_broken_links_change_and_only_once(spark):
    visits = spark.createDataFrame([(1, 10, day(5), day(8)), (2, 20, day(5), None)], VISITS)
    rows = [(1, 10, day(6), None, "a"), (1, 10, day(6), None, "a"), (2, 10, day(6), 77, "b"), (3, 10, day(6), 2, "c"), (4, 10, day(9), 77, "d"), (5, 10, None, None, "e"), (6, 20, day(5), None, None)]
    events = spark.createDataFrame(rows, "measurement_id long, person_id long, measurement_date date, visit_occurrence_id long, day string")
    repaired, report = repair_visit_links({"measurement": events}, visits)
    links = [1, 1, 1, 2, None, None, 2]
    key = lambda r: str(tuple(r))
    assert sorted(map(tuple, repaired["measurement"].collect()), key=key) == sorted([(*r[:3], link, r[4]) for r, link in zip(rows, links)], key=key)
    assert sorted((r.event_id, r.visit_occurrence_id or 0) for r in report.collect()) == [(1, 1), (1, 1), (2, 1), (4, 0), (5, 0), (6, 2)]
    again, _ = repair_visit_links(repaired, visits)
    assert again["measurement"].exceptAll(repaired["measurement"]).isEmpty()


def test_concepts_follow_chains_to_their_end(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 5), (7, 8), (50, 50), (None, 3), (60, None)]
    listed = lambda pairs: spark.createDataFrame(pairs, "old_id long, new_id long")
    rows = [(1, 1, "x"), (2, 39, "x"), (3, 40, None), (4, 100, "x"), (5, None, "x"), (6, 0, "x"), (7, 60, "x"), (8, 1, "x")]
    table = {"drug_exposure": spark.createDataFrame(rows, "drug_exposure_id long, drug_concept_id int, new_id string")}
    updated, report = update_concepts(table, listed(chain[::-1]))
    now = {1: 40, 39: 40, 100: 40}
    assert sorted(map(tuple, updated["drug_exposure"].collect())) == [(i, now.get(c, c), t) for i, c, t in rows]
    assert updated["drug_exposure"].schema == table["drug_exposure"].schema
    assert sorted(tuple(r)[1:] for r in report.collect()) == [(0, 0, 1), (1, 40, 2), (39, 40, 1), (40, 40, 1), (60, 60, 1), (100, 40, 1)]
    for wrong in ([(1, 2), (2, 1)], [(1, 2), (2, 3), (3, 1)], [(1, 2), (1, 3)]):
        with pytest.raises(ReplacementError):
            update_concepts(table, listed(wrong))


def test_drug_mentions_match_brute_force(spark):
    drugs = [("Ordel 10 ML", 7), ("ordel tab", 5), ("(ßan) x", None), ("  ", 3), (None, 4), ("x9", 2), ("x9", 2)]
    texts = ["Ordel, ordelmi ORDEL\n x9", "", None, "𝒳😀 ordel_ordel éordel ßan", "none here", "ordel " * 30000, "x9"]
    notes = spark.createDataFrame(list(enumerate(texts)), "note_id long, note_text string")
    got = drug_mentions(notes, spark.createDataFrame(drugs, "drug_source_value string, drug_concept_id long")).collect()
    known = {"ordel": 5, "ßan": None, "x9": 2}
    want = {(i, m.start(), m[0], known[m[0].lower()]) for i, t in enumerate(texts) for m in re.finditer(r"[^\W_]+", t or "") if m[0].lower() in known}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
