"""Counts, manifest, cohorts and the quality reports, on rows built here and on the test tables."""

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from cdmbundle import jobs
from cdmbundle.operators import cohort as C
from cdmbundle.operators import quality as Q
from cdmbundle.operators.reports import Site, data_counts, manifest, row_count, version_lookup


def test_row_count_of_empty_table_is_zero(spark):
    empty = spark.createDataFrame([], "a long")
    assert [tuple(r) for r in row_count(empty, "note").collect()] == [("NOTE", 0)]


def test_data_counts_stack(spark):
    a = spark.range(3)
    b = spark.createDataFrame([], "id long")
    got = {r.table_name: r.row_count for r in data_counts({"person": a, "death": b}).collect()}
    assert got == {"PERSON": 3, "DEATH": 0}


def test_version_lookup_takes_smallest_pair_from_one_row(spark):
    meta = spark.createDataFrame([("v5", "4.1"), ("v6", "4.0"), (None, "1.0"), ("v5", None)], "vocabulary_version string, phenotype_version string")
    assert tuple(version_lookup(meta).first()) == ("v5", "4.1")


def test_version_lookup_of_empty_table_is_one_null_row(spark):
    meta = spark.createDataFrame([], "vocabulary_version string, phenotype_version string")
    assert [tuple(r) for r in version_lookup(meta).collect()] == [(None, None)]


def test_manifest_keeps_apostrophe_and_handles_negative_offsets(spark):
    meta = spark.createDataFrame([("v5.0", "4.0")], "vocabulary_version string, phenotype_version string")
    site = Site("DEMO", "St. Mary's", "Pat Doe", "pat@example.org", data_latency_num_days=-3, days_between_submissions=0)
    row = manifest(meta, site, dt.date(2024, 3, 1)).first()
    assert row.SITE_NAME == "St. Mary's" and row.PHENOTYPE_YN == "Y"
    assert row.UPDATE_DATE == dt.datetime(2024, 3, 4) and row.NEXT_SUBMISSION_DATE == dt.datetime(2024, 3, 1)


def test_cohorts_from_a_small_control_map(spark):
    cm = spark.createDataFrame([(1, 2), (1, None), (2, 3), (2, 3)], "case_person_id long, control_person_id long")
    assert sorted(r.person_id for r in C.cohort_cases(cm).collect()) == [1, 2]
    assert sorted(r.person_id for r in C.cohort_with_controls(cm).collect()) == [1, 2, 3]


def test_cohort_subset_keeps_repeats_and_never_matches_null(spark):
    cm = spark.createDataFrame([(1, 2), (1, 2), (None, 5)], "case_person_id long, control_person_id long")
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")], "person_id long, v string")
    cohort = C.materialize_cohort(spark, C.cohort_with_controls(cm))
    out = C.cohort_subset(rows, cohort)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (1, "a"), (2, "b")]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_cohort_subset_above_broadcast_bound_uses_shuffle_join(spark):
    cm = spark.createDataFrame([(i, None) for i in range(10)], "case_person_id long, control_person_id long")
    rows = spark.range(20).select(F.col("id").alias("person_id"))
    cohort = C.materialize_cohort(spark, C.cohort_cases(cm), broadcast_rows=5)
    assert not cohort.broadcastable
    assert C.cohort_subset(rows, cohort).count() == 10


def _duck(sf, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_null_profile_matches_a_brute_force_count(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    got = {(r.table_name, r.column_name): (r.rows, r.nulls) for r in jobs.null_profile(spark, sf).collect()}
    for table in ("measurement", "note", "control_map"):
        pdf = spark.read.parquet(f"{sf}/{table}.parquet").toPandas()
        for col in pdf.columns:
            nulls = int(pdf[col].isna().sum()) if pdf[col].dtype == object else None
            rows, got_nulls = got[(table, col)]
            assert rows == len(pdf)
            if nulls is not None:
                assert got_nulls == nulls, (table, col)
    # NaN is a value, not a NULL.
    null_rows = _duck(sf, "SELECT count(*) FROM measurement WHERE value_as_number IS NULL", ["measurement"])[0][0]
    assert got[("measurement", "value_as_number")][1] == null_rows


def test_null_profile_counts_nan_and_blank_as_values(spark):
    df = spark.createDataFrame([(float("nan"), ""), (None, " "), (1.0, None)], "x double, s string")
    got = {r.column_name: r.nulls for r in Q.null_profile({"t": df}).collect()}
    assert got == {"x": 1, "s": 1}


def test_duplicate_reports_on_odd_rows(spark):
    # Made-up rows: an exact repeat, a shared key with different values, NaN and NULL repeats.
    df = spark.createDataFrame(
        [(1, float("nan"), None), (1, float("nan"), None), (1, 2.0, "x"), (None, 1.0, "y"), (None, 1.0, "y"), (3, 1.0, "Y")],
        "k long, v double, s string",
    )
    keys = Q.duplicate_key_report({"t": df}, {"t": "k"}).first()
    assert (keys.rows, keys.distinct_keys, keys.repeated_keys, keys.extra_rows) == (6, 3, 2, 3)
    rows = Q.duplicate_row_report({"t": df}).first()
    assert (rows.rows, rows.distinct_rows, rows.repeated_rows) == (6, 4, 2)
    assert Q.distinct_row_count(df) == (6, 4)


def test_distinct_rows_fold_negative_zero_and_count_empty_tables(spark):
    df = spark.createDataFrame([(0.0, "a"), (-0.0, "a"), (1.0, None), (1.0, None), (1.0, "")], "x double, s string")
    assert Q.distinct_row_count(df) == (5, 3) == (5, df.groupBy("x", "s").count().count())
    empty = spark.createDataFrame([], "x double")
    assert Q.distinct_row_count(empty) == (0, 0)


def test_distinct_rows_match_whole_row_grouping_on_the_test_tables(spark, data_dir):
    sf = os.path.join(data_dir, "odd")
    for table in ("measurement", "observation", "control_map", "drug_exposure"):
        df = spark.read.parquet(f"{sf}/{table}.parquet")
        assert Q.distinct_row_count(df) == (df.count(), df.distinct().count()), table


def test_dangling_references_count_rows_and_values(spark):
    person = spark.createDataFrame([(1,), (2,), (2,)], "person_id long")
    visits = spark.createDataFrame([(10, 1, None), (11, 9, 10), (12, 9, 99)], "visit_occurrence_id long, person_id long, preceding_visit_occurrence_id long")
    provider = spark.createDataFrame([(5,)], "provider_id long")
    got = {
        (r.table_name, r.column_name): (r.dangling_rows, r.dangling_values)
        for r in Q.dangling_reference_report({"person": person, "visit_occurrence": visits, "provider": provider}).collect()
    }
    assert got == {
        ("visit_occurrence", "person_id"): (2, 1),
        ("visit_occurrence", "preceding_visit_occurrence_id"): (1, 1),
    }


def test_date_order_violations_on_small_rows(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 1, 2), dt.date(2020, 1, 1)), (dt.date(2020, 1, 1), dt.date(2020, 1, 1)), (None, dt.date(2020, 1, 1))],
        "visit_start_date date, visit_end_date date",
    )
    r = Q.date_order_violations({"visit_occurrence": df}).first()
    assert (r.checked_rows, r.end_before_start) == (2, 1)


@pytest.mark.parametrize("sf_name", ["sf0.01", "sf0.1"])
def test_approx_distinct_persons_within_three_percent(spark, data_dir, sf_name):
    sf = os.path.join(data_dir, sf_name)
    got = {r.table_name: r.persons_estimate for r in jobs.approx_persons(spark, sf).collect()}
    for table, estimate in got.items():
        exact = _duck(sf, f"SELECT count(DISTINCT person_id) FROM {table}", [table])[0][0]
        assert math.isclose(estimate, exact, rel_tol=0.03), (table, estimate, exact)


def test_cohort_coverage_matches_semi_join(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    got = {r.table_name: (r.source_rows, r.cohort_rows, r.cohort_persons) for r in jobs.cohort_coverage(spark, sf).collect()}
    cohort = jobs.cases_and_controls(spark, sf)
    m = spark.read.parquet(f"{sf}/measurement.parquet")
    kept = m.join(cohort, "person_id", "left_semi")
    assert got["measurement"] == (m.count(), kept.count(), kept.select("person_id").distinct().count())


def test_events_outside_observation_on_edge_rows(spark):
    d = dt.date
    # Made-up periods: person 1 has two spans, person 2 a reversed span, person 3 no end, person 4 none.
    periods = spark.createDataFrame(
        [(1, d(2020, 1, 1), d(2020, 1, 31)), (1, d(2021, 1, 1), d(2021, 12, 31)), (2, d(2020, 5, 1), d(2020, 4, 1)), (3, d(2020, 1, 1), None)],
        "person_id long, observation_period_start_date date, observation_period_end_date date",
    )
    events = spark.createDataFrame(
        [(1, d(2020, 1, 1)), (1, d(2020, 1, 31)), (1, d(2020, 6, 1)), (1, d(2020, 6, 1)), (1, d(2021, 3, 3)),
         (2, d(2020, 4, 15)), (3, d(2020, 2, 1)), (4, d(2020, 2, 1)), (None, d(2020, 2, 1)), (1, None)],
        "person_id long, measurement_date date",
    )
    r = Q.events_outside_observation({"measurement": events}, periods, {"measurement": "measurement_date"}).first()
    assert (r.checked_rows, r.outside_rows, r.outside_persons) == (8, 5, 4)
    out = Q.events_outside_observation({"measurement": events}, periods, {"measurement": "measurement_date"})
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
