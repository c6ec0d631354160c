"""Eras against a day-by-day count, shifted dates, and text dates in extracts."""

import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from cdmbundle import jobs
from cdmbundle.functions.columns import normalize_timestamps
from cdmbundle.operators.eras import DRUG_AND_CONDITION_ERAS_SQL, build_drug_eras
from cdmbundle.operators.shift import DateShift, shift_dates

DAY = dt.date(2021, 1, 1)


def _expected(rows):
    """Eras by marking days, one row at a time."""
    out = {}
    for person, concept, start, end in sorted((r for r in rows if r[1] is not None and r[2]), key=lambda r: r[2]):
        last = max(start, end or start)
        eras = out.setdefault((person, concept), [])
        if not eras or (start - max(eras[-1]["days"])).days > 30:
            eras.append({"n": 0, "days": set()})
        eras[-1]["n"] += 1
        eras[-1]["days"] |= {start + dt.timedelta(i) for i in range((last - start).days + 1)}
    spans = []
    for (person, concept), eras in out.items():
        for era in eras:
            first, last = min(era["days"]), max(era["days"])
            spans.append((person, concept, first, last, era["n"], (last - first).days + 1 - len(era["days"])))
    return sorted(spans)


def test_eras_match_a_count_by_days(spark):
    draw = random.Random(3)
    rows = [(1, None, DAY, None), (1, 0, None, DAY), (2, 0, DAY, DAY - dt.timedelta(5)), (2, 0, DAY, None)]
    for _ in range(400):
        start = DAY + dt.timedelta(draw.randrange(900))
        end = draw.choice([None, start + dt.timedelta(draw.randrange(-3, 60))])
        rows.append((draw.randrange(4), draw.randrange(5), start, end))
    schema = "person_id long, drug_concept_id long, drug_exposure_start_date date, drug_exposure_end_date date"
    eras = build_drug_eras(spark.createDataFrame(rows, schema)).collect()
    assert sorted(tuple(e)[1:] for e in eras) == _expected(rows)
    assert len({e.drug_era_id for e in eras}) == len(eras)


def test_era_tables_match_sql(spark, sf001):
    with duckdb.connect() as db:
        for name in ("drug_exposure", "condition_occurrence"):
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(sf001, name)}.parquet'")
        want = db.execute(DRUG_AND_CONDITION_ERAS_SQL).fetchall()
    assert sorted(map(str, map(tuple, jobs.era_tables(spark, sf001).collect()))) == sorted(map(str, want))


def test_shifted_dates_move_together_and_keep_times(spark):
    rows = [(i % 50, DAY, dt.datetime(2021, 1, 2, 8, 30, 15), None, i) for i in range(100)] + [(None, DAY, None, None, 0)]
    df = spark.createDataFrame(rows, "PERSON_ID long, d date, t timestamp, empty date, n int")
    moved = shift_dates(df, DateShift("made-up key for the test"))
    assert moved.schema == df.schema
    days = {}
    for r in moved.where("PERSON_ID IS NOT NULL").collect():
        offset = (r.d - DAY).days
        assert r.t == dt.datetime(2021, 1, 2, 8, 30, 15) + dt.timedelta(offset) and r.empty is None
        assert days.setdefault(r.PERSON_ID, offset) == offset and -30 <= offset <= 30
    assert len(set(days.values())) > 10
    other = shift_dates(df, DateShift("another made-up key")).collect()
    assert other != moved.collect() and "made-up" not in repr(DateShift("made-up"))


@pytest.mark.parametrize("text", ["", " ", "03/07/2021", "2021-3-7", "2021", "2021-02-30", "soon", "2021-03-07 10:00:00"])
def test_only_whole_iso_dates_convert(spark, text):
    df = spark.createDataFrame([(text,), (" 2021-03-07 ",), (None,)], "visit_date string")
    lenient = normalize_timestamps(df, ["visit_date"], lenient=True).collect()
    assert [r[0] for r in lenient] == [None, dt.datetime(2021, 3, 7), None]
    with pytest.raises(Exception, match="unconvertible timestamp"):
        normalize_timestamps(df, ["visit_date"]).collect()


def test_text_with_a_time_converts_in_a_datetime_column(spark):
    df = spark.createDataFrame([("2021-03-07 10:00:00",), ("2021-03-07",)], "visit_datetime string")
    stamps = normalize_timestamps(df, ["visit_datetime"]).where(F.col("visit_datetime").isNotNull()).collect()
    assert [r[0] for r in stamps] == [dt.datetime(2021, 3, 7, 10), dt.datetime(2021, 3, 7)]
