"""Both file dialects, byte for byte, and the parallel single-file join."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from cdmbundle.sinks.dialects import TABLE
from cdmbundle.sinks.files import (
    OutputExistsError,
    read_delimited,
    read_lines,
    write_delimited,
    write_report,
    write_single_file,
)
from tests.conftest import local


def _text(folder):
    parts = sorted(p for p in os.listdir(local(folder)) if p.startswith("part-"))
    return "".join(open(os.path.join(local(folder), p), encoding="utf-8").read() for p in parts)


def test_table_dialect_golden_bytes(spark, scratch):
    rows = [
        (1, None, "", "a|b", 'say "hi"', "c:\\x", "l1\nl2", "  pad  ", 1e7, dt.datetime(2024, 2, 29, 1, 2, 3, 999999)),
    ]
    df = spark.createDataFrame(
        rows, "id long, n string, e string, p string, q string, b string, nl string, sp string, d double, ts timestamp"
    ).withColumn("dec", F.lit("1.5").cast("decimal(38,9)"))
    assert write_delimited(df, scratch, TABLE) == 1
    assert _text(scratch) == (
        '"1"|""|""|"a|b"|"say \\"hi\\""|"c:\\\\x"|"l1\nl2"|"pad"|"1.0E7"|"2024-02-29 01:02:03"|"1.500000000"\n'
    )


def test_existing_output_is_refused(spark, scratch):
    df = spark.range(3)
    write_delimited(df, scratch)
    with pytest.raises(OutputExistsError):
        write_delimited(df, scratch)


def test_report_dialect_golden_bytes(spark, scratch):
    df = spark.createDataFrame(
        [("DEMO", "St. Mary's", 'a "q"', "c:\\x", " kept ", None, dt.datetime(2024, 3, 1))],
        "a string, b string, c string, d string, e string, f string, g timestamp",
    )
    path = scratch + "/R.csv"
    assert write_report(df, path) == 1
    assert open(local(path), encoding="utf-8").read() == (
        '"a"|"b"|"c"|"d"|"e"|"f"|"g"\n'
        '"DEMO"|"St. Mary\'s"|"a ""q"""|"c:\\x"|" kept "|""|"2024-03-01"\n'
    )
    assert [tuple(r) for r in read_lines(spark, path).orderBy("line_no").collect()] == [
        (1, '"a"|"b"|"c"|"d"|"e"|"f"|"g"'),
        (2, '"DEMO"|"St. Mary\'s"|"a ""q"""|"c:\\x"|" kept "|""|"2024-03-01"'),
    ]


def test_single_file_joins_forty_parts(spark, scratch):
    # Made-up text rows with quotes, pipes and line breaks, spread over 40 partitions.
    df = spark.range(0, 4000, numPartitions=40).select(
        F.col("id"), F.concat(F.lit('v "'), F.col("id").cast("string"), F.lit("|\nx")).alias("t")
    )
    path = scratch + "/T.csv"
    assert write_single_file(df, path) == 4000
    listing = os.listdir(local(scratch))
    assert listing == ["T.csv"]
    body = open(local(path), encoding="utf-8").read()
    assert body.startswith('"id"|"t"\n') and body.count('"id"|"t"') == 1
    back = read_delimited(spark, path, df.schema, TABLE, header=True)
    assert back.count() == 4000
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_single_file_of_empty_table_is_header_only(spark, scratch):
    df = spark.createDataFrame([], "a long, b string")
    path = scratch + "/E.csv"
    assert write_single_file(df, path) == 0
    assert open(local(path), encoding="utf-8").read() == '"a"|"b"\n'


def test_naive_time_in_daylight_gap_is_written_unchanged(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "t timestamp_ntz")
    write_delimited(df.select(F.col("t").cast("timestamp").alias("t")), scratch)
    assert _text(scratch) == '"2024-03-10 02:30:00"\n'


text_values = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab |"\\\n\t\r,;é漢\u00a0 ')), max_size=12),
)


def test_records_of_free_text_match_the_extract(spark, data_dir, scratch):
    from cdmbundle.operators.extract import extract
    from cdmbundle.sinks.records import as_records, read_records, read_table_file

    ext = extract(spark.read.parquet(os.path.join(data_dir, "sf0.01", "observation.parquet")), "observation")
    path = scratch + "/OBSERVATION.csv"
    write_single_file(ext.repartition(7), path)
    found, wanted = read_records(spark, path), as_records(ext)
    assert found.exceptAll(wanted).count() == 1 and wanted.exceptAll(found).count() == 0  # the header line
    fields = read_table_file(spark, path, ext.columns).select("value_as_string")
    assert fields.exceptAll(read_delimited(spark, path, ext.schema, TABLE, header=True).select("value_as_string")).count() == 0


tricky_text = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('a"\\\n|\r ')), max_size=10),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(tricky_text, min_size=1, max_size=12))
def test_records_are_cut_only_at_their_ends(spark, values):
    from cdmbundle.session import fresh_path
    from cdmbundle.sinks.records import as_records, header_record, read_records

    df = spark.createDataFrame([(v, i, v) for i, v in enumerate(values)], "v string, id long, w string")
    path = fresh_path(spark, "records") + "/T.csv"
    write_single_file(df.repartition(3), path)
    expected = sorted([header_record(df.columns), *(r.record for r in as_records(df).collect())])
    assert sorted(r.record for r in read_records(spark, path).collect()) == expected


def test_written_measurement_fields_match_the_source(spark, data_dir):
    from cdmbundle import jobs

    sf = os.path.join(data_dir, "sf0.01")
    lines = jobs.write_measurement_parts(spark, sf)
    src = spark.read.parquet(os.path.join(sf, "measurement.parquet"))
    assert lines.count() == src.count()
    assert set(lines.dtypes) == {(c, "string") for c in lines.columns}
    blanked = ["measurement_time", "visit_detail_id", "unit_source_value", "value_source_value"]
    assert lines.where(F.coalesce(*[F.col(c) for c in blanked]).isNotNull()).count() == 0
    # Ids, numbers and timestamps read back equal to the source, as a multiset.
    back = lines.select(
        F.col("measurement_id").cast("bigint").alias("id"),
        F.col("value_as_number").cast("double").alias("v"),
        F.to_timestamp("measurement_datetime", "yyyy-MM-dd HH:mm:ss").alias("ts"),
    )
    want = src.select(
        F.col("measurement_id").alias("id"),
        F.col("value_as_number").alias("v"),
        F.date_trunc("second", F.col("measurement_datetime").cast("timestamp")).alias("ts"),
    )
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert lines.where(~F.col("measurement_datetime").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")).count() == 0


def test_one_partition_and_many_partitions_give_the_same_file(spark, scratch):
    df = spark.createDataFrame([(1, 'x "y"', "p|q"), (2, None, "  z ")], ["a", 'b"q', "é|d"])
    one, many = scratch + "/one.csv", scratch + "/many.csv"
    write_single_file(df.coalesce(1), one)
    write_single_file(df.repartition(2), many)
    text_one = open(local(one), encoding="utf-8").read()
    text_many = open(local(many), encoding="utf-8").read()
    header = TABLE.header_line(df.columns) + "\n"
    assert text_one.startswith(header) and text_many.startswith(header)
    assert sorted(text_one.splitlines()) == sorted(text_many.splitlines())
    assert sorted(os.listdir(local(scratch))) == ["many.csv", "one.csv"]
