"""Export an OMOP CDM data set as a verified, pipe-delimited submission bundle with Spark.

The public API, by step:

* sources: ``Source``, ``scan_table``, ``scan_tables``
* column operations: ``project_allowlist``, ``normalize_timestamps``, ``redact_columns``
* extracts: ``extract``, ``extract_<table>`` for the 15 built-in tables,
  ``extract_custom_sql``, ``extract_tables``, ``tables_plan``
* cohorts: ``cohort_cases``, ``cohort_with_controls``, ``cohort_subset``, ``materialize_cohort``
* reports: ``row_count``, ``data_counts``, ``version_lookup``, ``submission_dates``, ``manifest``
* sinks: ``write_delimited``, ``write_single_file``, ``write_report``
* bundle: ``export_bundle`` (also ``write_bundle``), ``verify_bundle`` (also ``verify_export``)
"""

from cdmbundle.functions.columns import normalize_timestamps, project_allowlist, redact_columns
from cdmbundle.operators.cohort import cohort_cases, cohort_subset, cohort_with_controls, materialize_cohort
from cdmbundle.operators.extract import (
    extract,
    extract_care_site,
    extract_condition_era,
    extract_condition_occurrence,
    extract_custom_sql,
    extract_death,
    extract_device_exposure,
    extract_drug_era,
    extract_drug_exposure,
    extract_location,
    extract_measurement,
    extract_observation,
    extract_observation_period,
    extract_person,
    extract_procedure_occurrence,
    extract_provider,
    extract_tables,
    extract_visit_occurrence,
    tables_plan,
)
from cdmbundle.operators.reports import Site, data_counts, manifest, row_count, submission_dates, version_lookup
from cdmbundle.plans.bundle import export_bundle
from cdmbundle.sinks.dialects import REPORT, TABLE, Dialect
from cdmbundle.sinks.files import write_delimited, write_report, write_single_file
from cdmbundle.sources.tables import Source, scan_table, scan_tables

write_bundle = export_bundle

__all__ = [
    "Dialect",
    "REPORT",
    "Site",
    "Source",
    "TABLE",
    "cohort_cases",
    "cohort_subset",
    "cohort_with_controls",
    "data_counts",
    "export_bundle",
    "extract",
    "extract_care_site",
    "extract_condition_era",
    "extract_condition_occurrence",
    "extract_custom_sql",
    "extract_death",
    "extract_device_exposure",
    "extract_drug_era",
    "extract_drug_exposure",
    "extract_location",
    "extract_measurement",
    "extract_observation",
    "extract_observation_period",
    "extract_person",
    "extract_procedure_occurrence",
    "extract_provider",
    "extract_tables",
    "extract_visit_occurrence",
    "manifest",
    "materialize_cohort",
    "normalize_timestamps",
    "project_allowlist",
    "redact_columns",
    "row_count",
    "scan_table",
    "scan_tables",
    "submission_dates",
    "tables_plan",
    "version_lookup",
    "write_bundle",
    "write_delimited",
    "write_report",
    "write_single_file",
]
