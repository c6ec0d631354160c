"""The 15 table contracts: names, order, case, types, blanking and plan shape."""

import os

import pytest
from pyspark.sql import functions as F

from cdmbundle.functions.columns import MissingColumnError, project_allowlist, redact_columns
from cdmbundle.operators.extract import extract
from cdmbundle.operators.omop import BUILTIN_TABLES, CONTRACTS

# The submission format, column by column: ":ts" is a converted timestamp and
# ":<type>" a blanked column of that type.
EXPECTED = {
    "person": "person_id gender_concept_id year_of_birth month_of_birth race_concept_id ethnicity_concept_id "
    "location_id provider_id care_site_id person_source_value gender_source_value race_source_value "
    "race_source_concept_id ethnicity_source_value ethnicity_source_concept_id",
    "observation_period": "observation_period_id person_id observation_period_start_date:ts "
    "observation_period_end_date:ts period_type_concept_id",
    "visit_occurrence": "visit_occurrence_id person_id visit_concept_id visit_start_date:ts visit_start_datetime:ts "
    "visit_end_date:ts visit_end_datetime:ts visit_type_concept_id provider_id care_site_id visit_source_value "
    "visit_source_concept_id admitting_source_concept_id admitting_source_value discharge_to_concept_id "
    "discharge_to_source_value preceding_visit_occurrence_id",
    "condition_occurrence": "condition_occurrence_id person_id condition_concept_id condition_start_date:ts "
    "condition_start_datetime:ts condition_end_date:ts condition_end_datetime:ts condition_type_concept_id "
    "condition_status_concept_id stop_reason:string visit_occurrence_id visit_detail_id:bigint "
    "condition_source_value condition_source_concept_id condition_status_source_value:string",
    "drug_exposure": "drug_exposure_id person_id drug_concept_id drug_exposure_start_date:ts "
    "drug_exposure_start_datetime:ts drug_exposure_end_date:ts drug_exposure_end_datetime:ts drug_type_concept_id "
    "stop_reason:string refills quantity days_supply sig:string route_concept_id lot_number provider_id "
    "visit_occurrence_id visit_detail_id:bigint drug_source_value drug_source_concept_id route_source_value "
    "dose_unit_source_value",
    "device_exposure": "DEVICE_EXPOSURE_ID PERSON_ID DEVICE_CONCEPT_ID DEVICE_EXPOSURE_START_DATE:ts "
    "DEVICE_EXPOSURE_START_DATETIME:ts DEVICE_EXPOSURE_END_DATE:ts DEVICE_EXPOSURE_END_DATETIME:ts "
    "DEVICE_TYPE_CONCEPT_ID UNIQUE_DEVICE_ID:string QUANTITY PROVIDER_ID VISIT_OCCURRENCE_ID "
    "VISIT_DETAIL_ID:bigint DEVICE_SOURCE_VALUE DEVICE_SOURCE_CONCEPT_ID",
    "procedure_occurrence": "procedure_occurrence_id person_id procedure_concept_id procedure_date:ts "
    "procedure_datetime:ts procedure_type_concept_id modifier_concept_id quantity provider_id visit_occurrence_id "
    "visit_detail_id:bigint procedure_source_value procedure_source_concept_id modifier_source_value:string",
    "measurement": "measurement_id person_id measurement_concept_id measurement_date:ts measurement_datetime:ts "
    "measurement_time:timestamp measurement_type_concept_id operator_concept_id value_as_number "
    "value_as_concept_id unit_concept_id range_low range_high provider_id visit_occurrence_id "
    "visit_detail_id:bigint measurement_source_value measurement_source_concept_id unit_source_value:string "
    "value_source_value:string",
    "observation": "observation_id person_id observation_concept_id observation_date:ts observation_datetime:ts "
    "observation_type_concept_id value_as_number value_as_string value_as_concept_id qualifier_concept_id "
    "unit_concept_id provider_id visit_occurrence_id visit_detail_id:bigint observation_source_value "
    "observation_source_concept_id unit_source_value:string qualifier_source_value:string",
    "death": "person_id death_date:ts death_datetime:ts death_type_concept_id cause_concept_id "
    "cause_source_value:string cause_source_concept_id",
    "location": "location_id address_1:string address_2:string city state zip county location_source_value:string",
    "care_site": "care_site_id care_site_name place_of_service_concept_id location_id:bigint "
    "care_site_source_value:string place_of_service_source_value:string",
    "provider": "provider_id provider_name:bigint npi:bigint dea:bigint specialty_concept_id care_site_id "
    "year_of_birth:bigint gender_concept_id provider_source_value:bigint specialty_source_value "
    "specialty_source_concept_id gender_source_value gender_source_concept_id",
    "drug_era": "drug_era_id person_id drug_concept_id drug_era_start_date:ts drug_era_end_date:ts "
    "drug_exposure_count gap_days",
    "condition_era": "condition_era_id person_id condition_concept_id condition_era_start_date:ts "
    "condition_era_end_date:ts condition_occurrence_count",
}

SUPPLIED = ["person", "observation_period", "visit_occurrence", "condition_occurrence", "drug_exposure",
            "measurement", "observation", "death", "provider"]


def _parse(spec):
    out = []
    for item in spec.split():
        name, _, kind = item.partition(":")
        out.append((name, kind))
    return out


def test_all_fifteen_tables_in_order():
    assert list(BUILTIN_TABLES) == list(EXPECTED)
    assert sum(len(_parse(s)) for s in EXPECTED.values()) == 188


@pytest.mark.parametrize("table", list(EXPECTED))
def test_contract_columns(table):
    contract = CONTRACTS[table]
    expected = _parse(EXPECTED[table])
    assert contract.output_names == [n for n, _ in expected]
    for spec, (name, kind) in zip(contract.columns, expected):
        if kind == "ts":
            assert spec.treatment == "timestamp", name
        elif kind:
            assert (spec.treatment, spec.blank_type) == ("blank", kind), name
        else:
            assert spec.treatment == "keep", name


@pytest.mark.parametrize("table", SUPPLIED)
def test_extract_types_and_rows(spark, sf001, table):
    src = spark.read.parquet(os.path.join(sf001, f"{table}.parquet"))
    ext = extract(src, table)
    source_types = {f.name.lower(): f.dataType.simpleString() for f in src.schema.fields}
    for field, (name, kind) in zip(ext.schema.fields, _parse(EXPECTED[table])):
        assert field.name == name
        if kind == "ts":
            assert field.dataType.simpleString() == "timestamp"
        elif kind:
            assert field.dataType.simpleString() == kind
        else:
            assert field.dataType.simpleString() == source_types[name.lower()]
    assert ext.count() == src.count()
    blanked = [c.name for c in CONTRACTS[table].blanked]
    if blanked:
        assert ext.where(F.coalesce(*[F.col(c).cast("string") for c in blanked]).isNotNull()).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", SUPPLIED)
def test_extract_plan_is_one_stage_without_blanked_columns(spark, sf001, table):
    src = spark.read.parquet(os.path.join(sf001, f"{table}.parquet"))
    plan = _plan(extract(src, table))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for spec in CONTRACTS[table].blanked:
        assert f"{spec.name.lower()}:" not in read_schema
    if table == "person":
        assert "day_of_birth" not in read_schema and "birth_datetime" not in read_schema


def test_lower_case_device_source_gets_upper_case_header(spark):
    # Made-up device rows for the test.
    src = spark.createDataFrame(
        [(1, 7, 3, "2020-01-01", "2020-01-01 10:00:00", None, None, 5, "UDI-1", 2, 9, 11, 12, "dev", 4)],
        "device_exposure_id long, person_id long, device_concept_id long, device_exposure_start_date string, "
        "device_exposure_start_datetime string, device_exposure_end_date date, device_exposure_end_datetime timestamp, "
        "device_type_concept_id long, unique_device_id string, quantity long, provider_id long, "
        "visit_occurrence_id long, visit_detail_id long, device_source_value string, device_source_concept_id long",
    )
    out = extract(src, "device_exposure")
    assert out.columns[0] == "DEVICE_EXPOSURE_ID"
    row = out.first()
    assert row["UNIQUE_DEVICE_ID"] is None and row["VISIT_DETAIL_ID"] is None
    assert str(row["DEVICE_EXPOSURE_START_DATETIME"]) == "2020-01-01 10:00:00"


def test_missing_kept_column_fails_before_running(spark):
    src = spark.createDataFrame([(None, 2)], "death_date date, person_id long")
    with pytest.raises(MissingColumnError) as err:
        extract(src, "death")
    assert "death_type_concept_id" in str(err.value)


def test_blanked_column_may_be_absent(spark):
    src = spark.createDataFrame(
        [(1, None, None, 5, 6, 7)],
        "person_id long, death_date date, death_datetime timestamp_ntz, death_type_concept_id long, "
        "cause_concept_id long, cause_source_concept_id long",
    )
    assert extract(src, "death").columns[5] == "cause_source_value"


def test_strict_and_lenient_text_dates(spark):
    src = spark.createDataFrame(
        [(1, 2, "junk", None, 4)],
        "observation_period_id long, person_id long, observation_period_start_date string, "
        "observation_period_end_date date, period_type_concept_id long",
    )
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(Exception, match="unconvertible timestamp"):
                extract(src, "observation_period").collect()
            assert extract(src, "observation_period", lenient=True).first()[2] is None
        finally:
            spark.conf.set("spark.sql.ansi.enabled", "true")


def test_project_allowlist_matches_case_and_keeps_spelling(spark):
    src = spark.createDataFrame([(1, 2, "t", "x")], "note_id long, person_id long, note_title string, other string")
    out = project_allowlist(src, ["NOTE_ID", "person_id", "Note_Title"])
    assert out.columns == ["NOTE_ID", "person_id", "Note_Title"]
    with pytest.raises(MissingColumnError):
        project_allowlist(src, ["note_id", "nope"])


def test_redact_columns_reads_nothing(spark, sf001):
    src = spark.read.parquet(os.path.join(sf001, "measurement.parquet")).select("measurement_id", "unit_source_value")
    out = redact_columns(src, {"unit_source_value": "string", "measurement_time": "timestamp"})
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "string", "timestamp"]
    assert "unit_source_value" not in _plan(out).split("ReadSchema: ")[1].split("\n")[0]
    assert out.where(F.col("unit_source_value").isNotNull()).count() == 0


def test_strict_text_dates_fail_and_lenient_ones_become_null(spark):
    from cdmbundle.functions.columns import strict_text_date, text_date

    # Made-up note dates, some unconvertible.
    notes = spark.createDataFrame(
        [(1, " 2021-03-07 "), (2, "03/07/2021"), (3, "2021-02-30"), (4, None), (5, "")], "note_id long, note_date string"
    )
    lenient = {r.note_id: r.d for r in notes.select("note_id", text_date(F.col("note_date")).alias("d")).collect()}
    assert str(lenient[1]) == "2021-03-07 00:00:00" and lenient[2] is None and lenient[3] is None and lenient[5] is None
    with pytest.raises(Exception, match="unconvertible date"):
        notes.select(strict_text_date(F.col("note_date"), "note.note_date")).collect()
    clean = notes.where("note_id IN (1, 4)")
    assert clean.select(strict_text_date(F.col("note_date"), "note.note_date")).count() == 2
