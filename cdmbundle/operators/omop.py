"""The fifteen built-in table contracts of a submission.

These column lists, their order, spelling and treatments are the submission
format itself and must not change: ``name`` keeps the source value,
``name:ts`` converts a date or naive datetime to a timestamp, and
``name:null(type)`` writes a typed NULL in place of a sensitive column.
``device_exposure`` is spelled in upper case, and the blanked ``provider``
text columns are long NULLs, because the receiving format expects exactly that.
"""

from __future__ import annotations

from cdmbundle.operators.contracts import TableContract

PERSON = TableContract.of(
    "person",
    """person_id, gender_concept_id, year_of_birth, month_of_birth, race_concept_id,
    ethnicity_concept_id, location_id, provider_id, care_site_id, person_source_value,
    gender_source_value, race_source_value, race_source_concept_id, ethnicity_source_value,
    ethnicity_source_concept_id""",
)

OBSERVATION_PERIOD = TableContract.of(
    "observation_period",
    """observation_period_id, person_id, observation_period_start_date:ts,
    observation_period_end_date:ts, period_type_concept_id""",
)

VISIT_OCCURRENCE = TableContract.of(
    "visit_occurrence",
    """visit_occurrence_id, person_id, visit_concept_id, visit_start_date:ts,
    visit_start_datetime:ts, visit_end_date:ts, visit_end_datetime:ts, visit_type_concept_id,
    provider_id, care_site_id, visit_source_value, visit_source_concept_id,
    admitting_source_concept_id, admitting_source_value, discharge_to_concept_id,
    discharge_to_source_value, preceding_visit_occurrence_id""",
)

CONDITION_OCCURRENCE = TableContract.of(
    "condition_occurrence",
    """condition_occurrence_id, person_id, condition_concept_id, condition_start_date:ts,
    condition_start_datetime:ts, condition_end_date:ts, condition_end_datetime:ts,
    condition_type_concept_id, condition_status_concept_id, stop_reason:null(string),
    visit_occurrence_id, visit_detail_id:null(bigint), condition_source_value,
    condition_source_concept_id, condition_status_source_value:null(string)""",
)

DRUG_EXPOSURE = TableContract.of(
    "drug_exposure",
    """drug_exposure_id, person_id, drug_concept_id, drug_exposure_start_date:ts,
    drug_exposure_start_datetime:ts, drug_exposure_end_date:ts, drug_exposure_end_datetime:ts,
    drug_type_concept_id, stop_reason:null(string), refills, quantity, days_supply,
    sig:null(string), route_concept_id, lot_number, provider_id, visit_occurrence_id,
    visit_detail_id:null(bigint), drug_source_value, drug_source_concept_id,
    route_source_value, dose_unit_source_value""",
)

DEVICE_EXPOSURE = TableContract.of(
    "device_exposure",
    """DEVICE_EXPOSURE_ID, PERSON_ID, DEVICE_CONCEPT_ID, DEVICE_EXPOSURE_START_DATE:ts,
    DEVICE_EXPOSURE_START_DATETIME:ts, DEVICE_EXPOSURE_END_DATE:ts,
    DEVICE_EXPOSURE_END_DATETIME:ts, DEVICE_TYPE_CONCEPT_ID, UNIQUE_DEVICE_ID:null(string),
    QUANTITY, PROVIDER_ID, VISIT_OCCURRENCE_ID, VISIT_DETAIL_ID:null(bigint),
    DEVICE_SOURCE_VALUE, DEVICE_SOURCE_CONCEPT_ID""",
)

PROCEDURE_OCCURRENCE = TableContract.of(
    "procedure_occurrence",
    """procedure_occurrence_id, person_id, procedure_concept_id, procedure_date:ts,
    procedure_datetime:ts, procedure_type_concept_id, modifier_concept_id, quantity,
    provider_id, visit_occurrence_id, visit_detail_id:null(bigint), procedure_source_value,
    procedure_source_concept_id, modifier_source_value:null(string)""",
)

MEASUREMENT = TableContract.of(
    "measurement",
    """measurement_id, person_id, measurement_concept_id, measurement_date:ts,
    measurement_datetime:ts, measurement_time:null(timestamp), measurement_type_concept_id,
    operator_concept_id, value_as_number, value_as_concept_id, unit_concept_id, range_low,
    range_high, provider_id, visit_occurrence_id, visit_detail_id:null(bigint),
    measurement_source_value, measurement_source_concept_id, unit_source_value:null(string),
    value_source_value:null(string)""",
)

OBSERVATION = TableContract.of(
    "observation",
    """observation_id, person_id, observation_concept_id, observation_date:ts,
    observation_datetime:ts, observation_type_concept_id, value_as_number, value_as_string,
    value_as_concept_id, qualifier_concept_id, unit_concept_id, provider_id,
    visit_occurrence_id, visit_detail_id:null(bigint), observation_source_value,
    observation_source_concept_id, unit_source_value:null(string),
    qualifier_source_value:null(string)""",
)

DEATH = TableContract.of(
    "death",
    """person_id, death_date:ts, death_datetime:ts, death_type_concept_id, cause_concept_id,
    cause_source_value:null(string), cause_source_concept_id""",
)

LOCATION = TableContract.of(
    "location",
    """location_id, address_1:null(string), address_2:null(string), city, state, zip, county,
    location_source_value:null(string)""",
)

CARE_SITE = TableContract.of(
    "care_site",
    """care_site_id, care_site_name, place_of_service_concept_id, location_id:null(bigint),
    care_site_source_value:null(string), place_of_service_source_value:null(string)""",
)

PROVIDER = TableContract.of(
    "provider",
    """provider_id, provider_name:null(bigint), npi:null(bigint), dea:null(bigint),
    specialty_concept_id, care_site_id, year_of_birth:null(bigint), gender_concept_id,
    provider_source_value:null(bigint), specialty_source_value, specialty_source_concept_id,
    gender_source_value, gender_source_concept_id""",
)

DRUG_ERA = TableContract.of(
    "drug_era",
    """drug_era_id, person_id, drug_concept_id, drug_era_start_date:ts, drug_era_end_date:ts,
    drug_exposure_count, gap_days""",
)

CONDITION_ERA = TableContract.of(
    "condition_era",
    """condition_era_id, person_id, condition_concept_id, condition_era_start_date:ts,
    condition_era_end_date:ts, condition_occurrence_count""",
)

# The built-in tables in export order.
CONTRACTS: dict[str, TableContract] = {
    c.name: c
    for c in (
        PERSON,
        OBSERVATION_PERIOD,
        VISIT_OCCURRENCE,
        CONDITION_OCCURRENCE,
        DRUG_EXPOSURE,
        DEVICE_EXPOSURE,
        PROCEDURE_OCCURRENCE,
        MEASUREMENT,
        OBSERVATION,
        DEATH,
        LOCATION,
        CARE_SITE,
        PROVIDER,
        DRUG_ERA,
        CONDITION_ERA,
    )
}

BUILTIN_TABLES: tuple[str, ...] = tuple(CONTRACTS)

# Tables without person_id: a cohort restriction passes them whole.
DIMENSION_TABLES: frozenset[str] = frozenset({"location", "care_site", "provider"})

PERSON_TABLES: tuple[str, ...] = tuple(t for t in BUILTIN_TABLES if t not in DIMENSION_TABLES)
