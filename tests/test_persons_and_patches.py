"""Matched controls, patients under two ids, and patches between bundles. All rows are made up for the tests."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from cdmbundle.jobs import EXAMPLE_PHENOTYPE
from cdmbundle.operators.matching import match_controls
from cdmbundle.operators.phenotype import case_control_balance, phenotype_flags
from cdmbundle.operators.same_patient import EVENTS, duplicate_patients


@pytest.mark.parametrize("people, cases", [(400, 60), (90, 50), (5, 5), (0, 2)])
def test_controls_are_near_and_used_once(spark, people, cases):
    random = np.random.default_rng(people)
    persons = {i: (None if random.random() < 0.05 else int(random.integers(1, 4)), None if random.random() < 0.05 else int(1950 + random.normal(0, 8))) for i in range(people)}
    chosen = {int(i) for i in random.choice(max(people, 1), min(cases, people), replace=False)} | {9999}
    table = spark.createDataFrame([(i, *v) for i, v in persons.items()], "person_id long, gender_concept_id long, year_of_birth long")
    found = match_controls(spark.createDataFrame([(i,) for i in [*chosen, *chosen]], "person_id long"), table).collect()
    assert sorted((r.case_person_id, r.buddy_num) for r in found) == sorted((c, b) for c in chosen for b in (1, 2))
    got = Counter(r.control_person_id for r in found if r.control_person_id is not None)
    assert not got or max(got.values()) == 1
    gap_of = {r.control_person_id: r.year_gap for r in found}
    for r in found:
        sex, year = persons.get(r.case_person_id, (None, None))
        if r.control_person_id is not None:
            other = persons[r.control_person_id]
            assert r.control_person_id not in chosen and other[0] == sex and r.year_gap == abs(other[1] - year)
        if sex is None or year is None:
            assert r.control_person_id is None
            continue
        mine = float("inf") if r.year_gap is None else r.year_gap
        for c, (s, y) in persons.items():
            if c not in chosen and s == sex and y is not None and abs(y - year) < mine:
                assert c in got and gap_of[c] <= abs(y - year)


def test_duplicate_patients_match_brute_force(spark):
    random = np.random.default_rng(8)
    days = [dt.date(2020, 1, 1) + dt.timedelta(int(d)) for d in range(300)]
    sets = {i: {(int(random.integers(4)), int(random.integers(20)), days[random.integers(300)]) for _ in range(int(random.integers(3, 40)))} for i in range(1, 120)}
    sets[500] = {(3, c, d) for c in range(40) for d in days[:100]}
    for i in [*range(1, 60), 500]:
        kept = [e for e in sorted(sets[i]) if random.random() < 0.4 + i / 100]
        sets[-i] = set(kept) | {(0, 77, days[j]) for j in range(int(random.integers(3)))}
    tables = {}
    for kind, (name, (concept, day)) in enumerate(EVENTS.items()):
        rows = [(p, c, d) for p, events in sets.items() for k, c, d in events if k == kind]
        tables[name] = spark.createDataFrame(rows + rows[:20] + [(1, None, days[0]), (1, 5, None), (None, 5, days[0])], f"person_id long, {concept} long, {day} date")
    want = {}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and min(len(sets[a]), len(sets[b])) >= 5 and shared / len(sets[a] | sets[b]) >= 0.5:
                want[a, b] = shared, shared / len(sets[a] | sets[b])
    found = {(r.person_id_a, r.person_id_b): (r.shared_events, r.similarity) for r in duplicate_patients(tables).collect()}
    assert found.items() <= want.items() and len(found) >= 0.95 * len(want) > 30


def test_phenotype_and_balance_match_brute_force(spark):
    random, days = np.random.default_rng(9), [None, dt.date(2020, 1, 1), dt.date(2020, 1, 2)]
    pick = lambda *values: values[random.integers(len(values))]
    dx = [(pick(None, *range(1, 30)), pick(None, 0, 20, 22, 23, 25), pick(*days)) for _ in range(120)]
    labs = [(pick(None, *range(1, 40)), pick(None, 0, 21, 25), pick(None, 9961, 1)) for _ in range(60)]
    want = {}
    for p in range(1, 40):
        mine = [(c, d) for q, c, d in dx if q == p]
        tests = [v for q, c, v in labs if q == p and c == 21]
        flags = any(c == 20 for c, _ in mine), any({(22, d), (23, d)} <= set(mine) for d in days[1:]), bool(tests), 9961 in tests
        if any(flags):
            want[p] = tuple(map(int, flags))
    conditions = spark.createDataFrame(dx, "person_id long, condition_concept_id long, condition_start_date date")
    measurements = spark.createDataFrame(labs, "person_id long, measurement_concept_id long, value_as_concept_id long")
    assert {r[0]: tuple(r)[1:] for r in phenotype_flags(conditions, measurements, EXAMPLE_PHENOTYPE).collect()} == want and want

    pairs = [(i, pick(None, 3, *range(10, 35))) for i in range(1, 12) for _ in range(2)]
    empty = spark.createDataFrame([], "person_id long, drug_concept_id long, procedure_concept_id long")
    tables = {"condition_occurrence": conditions, "measurement": measurements, "drug_exposure": empty, "procedure_occurrence": empty}
    cases = {a for a, _ in pairs}
    controls = {b for _, b in pairs} - cases - {None}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in case_control_balance(spark.createDataFrame(pairs, "case_person_id long, control_person_id long"), tables).collect()}
    for name, rows in (("condition_occurrence", dx), ("measurement", labs)):
        for concept in {c for _, c, _ in rows} - {None}:
            having = {p for p, c, _ in rows if c == concept}
            a, b = len(having & cases), len(having & controls)
            p, q = a / len(cases), b / len(controls)
            spread = ((p * (1 - p) + q * (1 - q)) / 2) ** 0.5
            if a or b:
                assert found.pop((name, concept)) == (a, b, pytest.approx((p - q) / spread) if spread else None)
    assert not found
