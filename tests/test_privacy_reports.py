"""Blanked values in texts, small groups and lab units against brute force. All texts and values are made up for the tests."""

import re
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from cdmbundle.operators.mentions import blanked_values_in_texts
from cdmbundle.operators.small_groups import PERSON_COLUMNS, coarsenings
from cdmbundle.operators.units import unit_profile

PROVIDERS = [(1, "Dr. Ada  Long", "100200", None), (2, "Ada", "", " "), (2, "Ada", "77", "--"), (3, r"O'Neil\E (x)", "1002", "ÄRZTE 5"), (4, "ada", None, "long"), (4, "LONG", "x", "b.c")]
TEXTS = ["seen by dr. ADA\n long, id 100200.", "Adam 1002003", None, "", "a --- b", r"(o'neil\e (X))", "ärzte\t5", "ärzte 55 b.c", "ada ada, b.cd", "no one", "seen by dr. ADA\n long, id 100200.", "x77 77"]


def test_blanked_values_match_brute_force(spark):
    providers = spark.createDataFrame(PROVIDERS, "provider_id long, provider_name string, npi string, code string")
    notes = [(i % 11, t) for i, t in enumerate(TEXTS)]
    plain = lambda v: " ".join((v or "").lower().split())
    want = Counter()
    for table, rows in (("note", notes), ("observation", notes[:3])):
        for key, text in rows:
            held = {(table, key, column, p[0]) for p in PROVIDERS for column, value in zip(("provider_name", "npi", "code"), p[1:], strict=True)
                    if plain(value) and re.search(rf"(?<![^\W_]){re.escape(plain(value))}(?![^\W_])", plain(text))}
            want.update(held)
    tables = {name: (spark.createDataFrame(rows, "id long, text string"), "id", "text") for name, rows in (("note", notes), ("observation", notes[:3]))}
    found = blanked_values_in_texts(providers, tables, ("provider_name", "npi", "code")).collect()
    assert {tuple(r)[:4]: r.matching_rows for r in found} == want and len(found) == len(want) > 10
    assert blanked_values_in_texts(providers.limit(0), tables, ("npi",)).count() == 0


def test_coarsenings_match_every_combination(spark):
    random = np.random.default_rng(2)
    persons = [(1950 + int(random.integers(0, 25)), int(random.integers(1, 4)), f"{random.integers(0, 3):03d}{random.integers(0, 3):02d}", int(random.integers(0, 3))) for _ in range(400)]
    persons = [tuple(None if random.random() < 0.03 else v for v in p) for p in persons]
    birth = [lambda y, m: (y, m), lambda y, m: y, lambda y, m: y and y // 10, lambda y, m: 0]
    place, race = [lambda z: z, lambda z: z and z[:3], lambda z: 0], [lambda r: r, lambda r: 0]
    want = {}
    for b, z, r in product(range(4), range(3), range(2)):
        groups = Counter((birth[b](y, m), place[z](code), race[r](kind)) for y, m, code, kind in persons)
        small = [n for n in groups.values() if n < 11]
        want[b, z, r] = len(small), sum(small)
    hiding = [k for k, v in want.items() if v == (0, 0)]
    mild = {k for k in hiding if not any(o != k and all(x <= y for x, y in zip(o, k, strict=True)) for o in hiding)}
    found = coarsenings(spark.createDataFrame(persons, "year_of_birth long, month_of_birth long, zip string, race_concept_id long")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:5] for r in found} == want and {tuple(r)[:3] for r in found if r.mildest} == mild and mild
    assert list(PERSON_COLUMNS) == ["year_of_birth", "month_of_birth", "zip", "race_concept_id"]


def test_unit_profile_finds_wrong_and_missing_units(spark):
    random = np.random.default_rng(6)
    groups = {(1, 10): random.normal(50, 5, 30_000), (1, 11): random.normal(500, 50, 3000), (1, None): random.normal(50, 5, 2000), (1, 12): random.integers(45, 56, 5000).astype(float), (2, 10): np.array([1.0, 2, 4]), (3, None): np.array([7.0])}
    groups[1, 10][:40] *= 10  # recorded in the other unit
    rows = [(c, u, float(v)) for (c, u), values in groups.items() for v in values] + [(None, 1, 1.0), (1, 10, None), (1, 10, float("nan"))]
    found = {(r.measurement_concept_id, r.unit_concept_id): r for r in unit_profile(spark.createDataFrame(rows, "measurement_concept_id long, unit_concept_id long, value_as_number double")).collect()}
    assert found.keys() == groups.keys()

    def gap(a, b):
        x = np.concatenate([a, b])
        return max(abs(np.searchsorted(np.sort(a), x, "right") / len(a) - np.searchsorted(np.sort(b), x, "right") / len(b)))

    for key, values in groups.items():
        r, others = found[key], {u: gap(values, v) for (c, u), v in groups.items() if c == key[0] and u not in (None, key[1])}
        for q, share in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            assert q in values and np.mean(values <= q) >= share - 0.01 and np.mean(values >= q) >= 0.99 - share
        span = 3 * (r.q75 - r.q25)
        assert r.value_count == len(values) and r.implausible_rows == np.sum((values < r.q25 - span) | (values > r.q75 + span))
        assert (r.nearest_unit is None) == (not others)
        if others:
            assert abs(r.distance - others[r.nearest_unit]) <= 0.02 and others[r.nearest_unit] <= min(others.values()) + 0.04
    assert found[1, None].nearest_unit == 10 and found[1, 10].implausible_rows >= 40
    assert unit_profile(spark.createDataFrame([], "measurement_concept_id long, unit_concept_id long, value_as_number double")).select(F.count("*")).first()[0] == 0
