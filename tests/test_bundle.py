"""The whole export: layout, refusal, staging, rerun after a stop, verification and leaks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cdmbundle.operators.contracts import BLANK, TIMESTAMP
from cdmbundle.operators.extract import CustomTableError
from cdmbundle.operators.omop import BUILTIN_TABLES, CONTRACTS
from cdmbundle.operators.reports import Site
from cdmbundle.plans.bundle import bundle_files, export_bundle
from cdmbundle.sinks.files import OutputExistsError
from tests.conftest import local

SUPPLIED = ["person", "observation_period", "visit_occurrence", "condition_occurrence", "drug_exposure",
            "measurement", "observation", "death", "provider"]
TEXT_HINTS = ("_source_value", "city", "state", "zip", "county", "care_site_name")
SITE = Site("DEMO", "St. Mary's", "Pat Doe", "pat@example.org")


def _made_up_table(spark, name, rows=5):
    """A small table shaped like the contract's source, with secrets in the blanked columns (made up for the test)."""
    fields, values = [], []
    for spec in CONTRACTS[name].columns:
        col = spec.name.lower()
        if spec.treatment == BLANK:
            typ = "bigint" if spec.blank_type == "bigint" else "string"
        elif spec.treatment == TIMESTAMP:
            typ = "timestamp_ntz" if col.endswith("datetime") else "date"
        elif col.endswith(TEXT_HINTS):
            typ = "string"
        else:
            typ = "bigint"
        fields.append(f"{col} {typ}")
    for i in range(rows):
        row = []
        for spec, field in zip(CONTRACTS[name].columns, fields):
            typ = field.split()[1]
            if spec.treatment == BLANK:
                row.append(987000000000 + i if typ == "bigint" else f"SECRET-{i}")
            elif typ == "date":
                row.append(dt.date(2021, 1, 1 + i))
            elif typ == "timestamp_ntz":
                row.append(dt.datetime(2021, 1, 1 + i, 8, 30, 15, 123456))
            elif typ == "string":
                row.append(f"  v{i} |\"q\"\n" if i % 2 else None)
            else:
                row.append(i if spec.name.lower() != "person_id" else i % 3)
        values.append(tuple(row))
    return spark.createDataFrame(values, ", ".join(fields))


@pytest.fixture(scope="module")
def tables(spark, sf001):
    out = {}
    for name in BUILTIN_TABLES:
        if name in SUPPLIED:
            out[name] = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        else:
            out[name] = _made_up_table(spark, name)
    out["note"] = spark.read.parquet(os.path.join(sf001, "note.parquet"))
    return out


@pytest.fixture(scope="module")
def meta(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "pre_cohort.parquet"))


def test_existing_output_and_bad_custom_tables_fail_before_writing(spark, tables, meta, scratch):
    os.makedirs(local(scratch))
    with pytest.raises(OutputExistsError):
        export_bundle(spark, tables, meta, SITE, scratch)
    fresh = scratch + "-b"
    for custom in ({"person": "SELECT 1"}, {"note": None}, {" note": "SELECT 1 AS x", "NOTE": "SELECT 2 AS x"}):
        with pytest.raises(CustomTableError):
            export_bundle(spark, tables, meta, SITE, fresh, custom=custom)
    with pytest.raises(CustomTableError, match="note.ids"):
        export_bundle(spark, tables, meta, SITE, fresh, custom={"note": "SELECT note_id, array(note_id) AS ids FROM note"})
    broken = dict(tables, death=tables["death"].drop("death_type_concept_id"))
    with pytest.raises(Exception, match="death_type_concept_id"):
        export_bundle(spark, broken, meta, SITE, fresh)
    assert not os.path.exists(local(fresh))
    parent = os.path.dirname(local(fresh))
    assert not [p for p in os.listdir(parent) if p.startswith("_" + os.path.basename(local(fresh)))]


class Stop(RuntimeError):
    pass


def test_rerun_after_a_stop_leaves_a_clean_bundle(spark, tables, meta, scratch):
    def stop_after_two(name, rows, seen=[]):
        seen.append(name)
        if len(seen) == 2:
            raise Stop()

    with pytest.raises(Stop):
        export_bundle(spark, tables, meta, SITE, scratch, threads=1, on_table_written=stop_after_two)
    assert not os.path.exists(local(scratch))
    export_bundle(spark, tables, meta, SITE, scratch)
    files = sorted(r.file for r in bundle_files(spark, scratch).collect())
    assert len(files) == 17 and not [f for f in files if "/." in f or f.startswith(".")]
    before = {f: os.path.getmtime(os.path.join(local(scratch), f)) for f in files}
    with pytest.raises(OutputExistsError):
        export_bundle(spark, tables, meta, SITE, scratch)
    assert before == {f: os.path.getmtime(os.path.join(local(scratch), f)) for f in files}
    assert os.path.getmtime(local(scratch) + "/MANIFEST.csv") >= max(before.values()) - 1e-6


def test_custom_table_counts_on_either_basis(spark, tables, meta, scratch):
    custom = {"note": "SELECT note_id, person_id, note_datetime, note_title, note_text FROM note WHERE note_id % 4 = 0"}
    kept = tables["note"].where(F.col("note_id") % 4 == 0).count()
    files = export_bundle(spark, tables, meta, SITE, scratch, custom=custom)
    assert {r.file: r.row_count for r in files.collect()}["DATAFILES/NOTE.csv"] == kept
    counts = open(local(scratch) + "/DATA_COUNTS.csv").read()
    assert f'"NOTE"|"{tables["note"].count()}"' in counts
    export_bundle(spark, tables, meta, SITE, scratch + "-w", custom=custom, count_basis="written")
    assert f'"NOTE"|"{kept}"' in open(local(scratch) + "-w/DATA_COUNTS.csv").read()


def test_cohort_bundle_restricts_person_tables_only(spark, tables, meta, scratch, sf001):
    cm = spark.read.parquet(os.path.join(sf001, "control_map.parquet"))
    from cdmbundle.operators.cohort import cohort_cases

    files = {r.file: r.row_count for r in export_bundle(spark, tables, meta, SITE, scratch, cohort=cohort_cases(cm)).collect()}
    cases = cohort_cases(cm)
    assert files["DATAFILES/MEASUREMENT.csv"] == tables["measurement"].join(cases, "person_id", "left_semi").count()
    assert files["DATAFILES/PROVIDER.csv"] == tables["provider"].count()
    assert files["DATAFILES/LOCATION.csv"] == tables["location"].count()


def test_manifest_from_empty_metadata_has_blank_versions(spark, tables, scratch):
    empty = spark.createDataFrame([], "vocabulary_version string, phenotype_version string")
    export_bundle(spark, tables, empty, SITE, scratch, run_date=dt.date(2024, 3, 1))
    lines = open(local(scratch) + "/MANIFEST.csv", encoding="utf-8").read().splitlines()
    assert len(lines) == 2
    assert lines[1] == (
        '"DEMO"|"St. Mary\'s"|"Pat Doe"|"pat@example.org"|"OMOP"|"5.3.1"|""|"Y"|""|"N"|"NA"'
        '|"2024-03-01"|"2024-02-16"|"2024-03-08"'
    )
    assert lines[0].split("|")[7:9] == ['"N3C_PHENOTYPE_YN"', '"N3C_PHENOTYPE_VERSION"']


def test_tables_plan_lists_every_output_column_with_source_counts(spark, tables):
    from cdmbundle.operators.extract import extract_tables, tables_plan

    note_sql = "SELECT note_id, person_id, note_datetime, note_title, note_text FROM note"
    plan = tables_plan(extract_tables(spark, tables, {"note": note_sql}), tables).collect()
    assert len(plan) == 188 + 5
    by_table = {}
    for r in plan:
        by_table.setdefault(r.table_name, []).append(r)
    assert list(by_table)[-1] == "note"
    device = sorted(by_table["device_exposure"], key=lambda r: r.ordinal)
    assert [r.ordinal for r in device] == list(range(1, 16)) and device[0].column_name == "DEVICE_EXPOSURE_ID"
    assert {r.data_type for r in by_table["measurement"] if r.column_name == "measurement_time"} == {"timestamp"}
    assert {r.data_type for r in by_table["note"] if r.column_name == "note_datetime"} == {"timestamp_ntz"}
    for name, rows in by_table.items():
        assert {r.row_count for r in rows} == {tables[name].count()}


def test_object_store_publish_moves_the_manifest_last(spark, scratch):
    from cdmbundle.plans.bundle import _publish
    from cdmbundle.sinks.fs import HadoopFS

    class ObjectStoreLike(HadoopFS):
        moves = []

        @property
        def scheme(self):
            return "s3a"

        def rename(self, src, dst):
            self.moves.append(dst.rsplit("/", 1)[-1])
            super().rename(src, dst)

    staging = local(scratch) + "-staging"
    os.makedirs(staging + "/DATAFILES")
    for name in ("MANIFEST.csv", "DATA_COUNTS.csv", "DATAFILES/PERSON.csv", "DATAFILES/DEATH.csv"):
        open(os.path.join(staging, name), "w").write("x\n")
    fs = ObjectStoreLike(spark, scratch)
    _publish(fs, "file:" + staging, scratch)
    assert fs.moves[-1] == "MANIFEST.csv" and len(fs.moves) == 4
    assert sorted(os.listdir(local(scratch))) == ["DATAFILES", "DATA_COUNTS.csv", "MANIFEST.csv"]
    assert sorted(os.listdir(local(scratch) + "/DATAFILES")) == ["DEATH.csv", "PERSON.csv"]
    assert not os.path.exists(staging)
