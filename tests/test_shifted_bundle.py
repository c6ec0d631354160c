"""Bundles with shifted dates: one offset per person in every table, and no table that gives it away."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cdmbundle.operators.omop import CONTRACTS
from cdmbundle.operators.shift import DateShift, UnshiftableError, shift_dates
from cdmbundle.plans.bundle import export_bundle
from cdmbundle.sinks.records import header_columns, read_table_file
from tests.conftest import local
from tests.test_bundle import SITE, meta, tables  # noqa: F401

SHIFT = DateShift("made up for the test")


@pytest.mark.parametrize("sql, reason", [
    ("SELECT person_id, note_date FROM note", "note_date"),
    ("SELECT person_id, concat(' ', note_date) AS written FROM note", "written"),
    ("SELECT person_id, date_format(note_datetime, 'd.M.yy HH:mm') AS written FROM note", "written"),
    ("SELECT note_id, note_datetime FROM note", "person_id"),
])
def test_a_custom_table_that_gives_the_offset_away_is_refused(spark, tables, meta, scratch, sql, reason):
    with pytest.raises(UnshiftableError, match=reason):
        export_bundle(spark, tables, meta, SITE, scratch, custom={"note": sql}, shift=SHIFT)
    beside = os.path.dirname(local(scratch))
    assert not [name for name in os.listdir(beside) if os.path.basename(scratch) in name]


def test_one_offset_explains_all_dates_of_a_person(spark, tables, meta, scratch):
    sql = "SELECT note_id, person_id, note_datetime, 5 AS _days, '12-34' AS code FROM note"
    export_bundle(spark, tables, meta, SITE, scratch, custom={"note": sql}, shift=SHIFT)
    offsets = []
    for name, key, column in (("note", "note_id", "note_datetime"), ("visit_occurrence", "visit_occurrence_id", "visit_start_date"), ("condition_occurrence", "condition_occurrence_id", "condition_end_date")):
        path = f"{scratch}/DATAFILES/{name.upper()}.csv"
        columns = header_columns(spark, path)
        assert name == "note" or columns == CONTRACTS[name].output_names
        written = read_table_file(spark, path, columns).select(F.col(key).cast("long").alias("key"), F.to_date(F.col(column).substr(1, 10)).alias("to"))
        source = tables[name].select(F.col(key).alias("key"), "person_id", F.to_date(F.col(column)).alias("from"))
        offsets.append(source.join(written, "key").where("`from` IS NOT NULL").select("person_id", F.date_diff("to", "from").alias("days")))
    by_person = offsets[0].union(offsets[1]).union(offsets[2]).groupBy("person_id").agg(F.min("days").alias("least"), F.max("days").alias("most")).collect()
    assert all(r.least == r.most and abs(r.least) <= 30 for r in by_person) and len({r.least for r in by_person}) > 10
    with open(local(f"{scratch}/MANIFEST.csv")) as f:
        names, values = (line.strip().split("|") for line in f)
    manifest = dict(zip(names, values, strict=True))
    assert (manifest['"SHIFT_DATE_YN"'], manifest['"MAX_NUM_SHIFT_DAYS"']) == ('"Y"', '"30"')


def test_a_column_named_as_the_offset_stays(spark):
    rows = spark.createDataFrame([(1, dt.date(2020, 2, 28), "a", 2)], "person_id long, day date, _days string, _days_ int")
    found = shift_dates(rows, SHIFT).first()
    assert (found._days, found._days_) == ("a", 2) and found.day != dt.date(2020, 2, 28)
