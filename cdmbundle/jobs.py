"""Ready-made jobs over a folder holding one Parquet file per table.

Each job takes ``(spark, root)``, loads what it needs from ``root`` with
``Source(root)``, and returns a DataFrame. Jobs that write (the sinks and the
bundle) write under the session's shared work folder (``spark.checkpoint.dir``)
and return what they wrote, read back. ``tables`` lets a caller supply or
replace source tables, for example tables kept elsewhere. The worked example's
site settings and run date are the defaults of the manifest jobs.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmbundle.functions.columns import (
    normalize_timestamps,
    project_allowlist,
    redact_columns,
    text_date,
    text_date_rejected,
)
from cdmbundle.operators import cohort as cohort_ops
from cdmbundle.operators import quality
from cdmbundle.operators.contracts import TIMESTAMP, contract_sql
from cdmbundle.operators.drug_mentions import drug_mentions
from cdmbundle.operators.eras import CONDITION_ERA_COLUMNS, DRUG_ERA_COLUMNS, build_condition_eras, build_drug_eras
from cdmbundle.operators.extract import extract, extract_custom_sql, extract_tables, tables_plan
from cdmbundle.operators.matching import match_controls
from cdmbundle.operators.omop import BUILTIN_TABLES, CONTRACTS
from cdmbundle.operators.phenotype import CONCEPTS, Phenotype, case_control_balance, phenotype_flags
from cdmbundle.operators.reports import Site, data_counts, manifest, manifest_for_file, row_count, version_lookup
from cdmbundle.operators.shift import DateShift
from cdmbundle.operators.visit_links import EVENT_DAYS, repair_visit_links
from cdmbundle.plans.bundle import PARTS, SINGLE, bundle_files, export_bundle, table_file
from cdmbundle.plans.verify import bundle_inventory, leak_scan, table_digests, verify_bundle
from cdmbundle.session import fresh_path, pin_utc
from cdmbundle.sinks.dialects import REPORT, TABLE
from cdmbundle.sinks.files import (
    as_text_schema,
    read_lines,
    write_delimited,
    write_report,
    write_single_file,
)
from cdmbundle.sinks.fs import HadoopFS
from cdmbundle.sinks.records import header_columns, read_table_file, read_table_parts
from cdmbundle.sources.tables import Source, scan_table, scan_tables

# The worked example: a site whose name carries an apostrophe, exporting on 2024-03-01.
EXAMPLE_SITE = Site(
    site_abbrev="DEMO",
    site_name="St. Mary's",
    contact_name="Pat Doe",
    contact_email="pat@example.org",
    cdm_name="OMOP",
    cdm_version="5.3.1",
    shift_date_yn="N",
    max_num_shift_days="NA",
    data_latency_num_days=14,
    days_between_submissions=7,
)
EXAMPLE_RUN_DATE = dt.date(2024, 3, 1)

# Example site SQL for an extra NOTE table: every note, five columns.
NOTE_SQL = "SELECT note_id, person_id, note_datetime, note_title, note_text FROM note"
# The same, keeping only notes with text.
NOTE_WITH_TEXT_SQL = NOTE_SQL + " WHERE note_text IS NOT NULL AND note_text <> ''"
# Example site SQL joining notes to their visits by bare table names.
NOTE_VISIT_SQL = """
SELECT n.note_id, n.person_id, v.visit_occurrence_id, v.visit_concept_id, v.visit_start_date, n.note_title
FROM note n JOIN visit_occurrence v ON n.visit_occurrence_id = v.visit_occurrence_id
"""

SUPPLIED_PERSON_TABLES = (
    "person",
    "observation_period",
    "visit_occurrence",
    "condition_occurrence",
    "drug_exposure",
    "measurement",
    "observation",
    "death",
)
QUALITY_TABLES = SUPPLIED_PERSON_TABLES + ("provider", "note", "pre_cohort")


def _source(root: str) -> Source:
    return Source(root)


def load(spark: SparkSession, root: str, names, tables: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Tables by name: those given in ``tables`` first, the rest read from ``root``."""
    given = dict(tables or {})
    out = {}
    for name in names:
        out[name] = given[name] if name in given else scan_table(spark, _source(root), name)
    return out


def builtin_sources(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The 15 built-in source tables, in export order."""
    return load(spark, root, BUILTIN_TABLES, tables)


# --- sources and column operators -------------------------------------------------


def scan_measurement(spark: SparkSession, root: str) -> DataFrame:
    """The whole measurement table as stored."""
    return scan_table(spark, _source(root), "measurement")


def allowlist_note(spark: SparkSession, root: str) -> DataFrame:
    """Notes cut to three columns matched ignoring case and spelled as listed."""
    return project_allowlist(scan_table(spark, _source(root), "note"), ["NOTE_ID", "person_id", "Note_Title"], "note")


def visit_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Visit dates and naive datetimes as timestamps under the same names."""
    pin_utc(spark)
    visits = scan_table(spark, _source(root), "visit_occurrence")
    cols = ["visit_start_date", "visit_start_datetime", "visit_end_date", "visit_end_datetime"]
    return normalize_timestamps(visits.select("visit_occurrence_id", *cols), cols)


def note_dates_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Notes' text dates as midnight timestamps; unconvertible dates become NULL."""
    pin_utc(spark)
    notes = scan_table(spark, _source(root), "note")
    return notes.select("note_id", text_date(F.col("note_date")).alias("note_date"))


def note_date_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Notes whose stored text date cannot be converted, which makes a strict conversion fail."""
    notes = scan_table(spark, _source(root), "note")
    return notes.where(text_date_rejected(F.col("note_date"))).select("note_id", "note_date")


def redact_measurement(spark: SparkSession, root: str) -> DataFrame:
    """measurement_id with the four sensitive columns as typed NULLs, never read."""
    m = scan_table(spark, _source(root), "measurement").select("measurement_id")
    return redact_columns(
        m,
        {
            "measurement_time": "timestamp",
            "visit_detail_id": "bigint",
            "unit_source_value": "string",
            "value_source_value": "string",
        },
    )


# --- extracts ---------------------------------------------------------------------


def _extract_job(table: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        pin_utc(spark)
        return extract(scan_table(spark, _source(root), table), table)

    job.__name__ = f"extract_{table}"
    job.__doc__ = f"The {table} table through its built-in contract."
    return job


extract_person = _extract_job("person")
extract_observation_period = _extract_job("observation_period")
extract_visit_occurrence = _extract_job("visit_occurrence")
extract_condition_occurrence = _extract_job("condition_occurrence")
extract_drug_exposure = _extract_job("drug_exposure")
extract_measurement = _extract_job("measurement")
extract_observation = _extract_job("observation")
extract_death = _extract_job("death")
extract_provider = _extract_job("provider")


def custom_sql_note(spark: SparkSession, root: str) -> DataFrame:
    """Site SQL over the bare name ``note``: five note columns, every row."""
    return extract_custom_sql(spark, load(spark, root, ["note"]), NOTE_SQL)


def custom_sql_note_visits(spark: SparkSession, root: str) -> DataFrame:
    """Site SQL joining notes to their visits by bare table names."""
    return extract_custom_sql(spark, load(spark, root, ["note", "visit_occurrence"]), NOTE_VISIT_SQL)


def tables_plan_job(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Every table the export writes, column by column, with its source row count."""
    pin_utc(spark)
    sources = builtin_sources(spark, root, tables)
    sources["note"] = load(spark, root, ["note"], tables)["note"]
    return tables_plan(extract_tables(spark, sources, {"note": NOTE_SQL}), sources)


# --- quality reports --------------------------------------------------------------


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_key_report(load(spark, root, QUALITY_TABLES))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_row_report(load(spark, root, QUALITY_TABLES + ("control_map",)))


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.dangling_reference_report(load(spark, root, QUALITY_TABLES + ("control_map",)))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(load(spark, root, QUALITY_TABLES + ("control_map",)))


def date_order(spark: SparkSession, root: str) -> DataFrame:
    return quality.date_order_violations(load(spark, root, list(quality.DATE_SPANS)))


def outside_observation(spark: SparkSession, root: str) -> DataFrame:
    """Events dated outside every observation period of their person, per table."""
    tables = load(spark, root, list(quality.EVENT_DATES) + ["observation_period"])
    periods = tables.pop("observation_period")
    return quality.events_outside_observation(tables, periods)


def approx_persons(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_distinct_persons(load(spark, root, SUPPLIED_PERSON_TABLES + ("note",)))


# --- counts and manifest ----------------------------------------------------------


def measurement_row_count(spark: SparkSession, root: str) -> DataFrame:
    return row_count(scan_table(spark, _source(root), "measurement"), "measurement")


def builtin_counts(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Row counts of the 15 built-in source tables."""
    return data_counts(builtin_sources(spark, root, tables))


def written_counts(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Counts on the written basis: built-ins plus a NOTE table that keeps only notes with text."""
    pin_utc(spark)
    sources = builtin_sources(spark, root, tables)
    sources["note"] = load(spark, root, ["note"], tables)["note"]
    return data_counts(extract_tables(spark, sources, {"note": NOTE_WITH_TEXT_SQL}))


def versions(spark: SparkSession, root: str) -> DataFrame:
    return version_lookup(scan_table(spark, _source(root), "pre_cohort"))


def build_manifest(
    spark: SparkSession, root: str, site: Site = EXAMPLE_SITE, run_date: dt.date | None = EXAMPLE_RUN_DATE
) -> DataFrame:
    pin_utc(spark)
    return manifest(scan_table(spark, _source(root), "pre_cohort"), site, run_date)


def write_manifest_lines(
    spark: SparkSession, root: str, site: Site = EXAMPLE_SITE, run_date: dt.date | None = EXAMPLE_RUN_DATE
) -> DataFrame:
    """Write MANIFEST.csv in the report dialect and return its lines."""
    path = fresh_path(spark, "manifest") + "/MANIFEST.csv"
    write_report(manifest_for_file(build_manifest(spark, root, site, run_date)), path, REPORT)
    return read_lines(spark, path)


def write_counts_lines(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Write DATA_COUNTS.csv for the built-in tables and return its lines."""
    path = fresh_path(spark, "counts") + "/DATA_COUNTS.csv"
    write_report(builtin_counts(spark, root, tables), path, REPORT, order_by="table_name")
    return read_lines(spark, path)


# --- cohorts ----------------------------------------------------------------------


def cases(spark: SparkSession, root: str) -> DataFrame:
    return cohort_ops.cohort_cases(scan_table(spark, _source(root), "control_map"))


def cases_and_controls(spark: SparkSession, root: str) -> DataFrame:
    return cohort_ops.cohort_with_controls(scan_table(spark, _source(root), "control_map"))


def cohort_measurement(spark: SparkSession, root: str) -> DataFrame:
    """Measurement rows of cases and their controls, columns unchanged."""
    cohort = cohort_ops.materialize_cohort(spark, cases_and_controls(spark, root))
    return cohort_ops.cohort_subset(scan_table(spark, _source(root), "measurement"), cohort)


def cohort_coverage(spark: SparkSession, root: str) -> DataFrame:
    tables = load(spark, root, SUPPLIED_PERSON_TABLES + ("note",))
    return cohort_ops.cohort_coverage(tables, cases_and_controls(spark, root))


# --- sinks ------------------------------------------------------------------------


def write_measurement_parts(spark: SparkSession, root: str) -> DataFrame:
    """Write the measurement extract as headerless parts; return the written fields as text."""
    ext = extract_measurement(spark, root)
    path = fresh_path(spark, "measurement-parts")
    write_delimited(ext, path, TABLE)
    return read_table_parts(spark, path, as_text_schema(ext.schema))


def write_observation_file(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the observation extract as one OBSERVATION.csv and describe the result."""
    ext = extract_observation(spark, root)
    folder = fresh_path(spark, "observation-file")
    path = f"{folder}/OBSERVATION.csv"
    write_single_file(ext, path, TABLE)
    fs = HadoopFS(spark, folder)
    files = len(fs.list_recursive(folder))
    header = fs.read_first_line(path)
    records = read_table_file(spark, path, ext.columns)
    return records.agg(F.count(F.lit(1)).cast("bigint").alias("data_rows")).select(
        F.lit("OBSERVATION").alias("table_name"),
        F.lit(files).cast("int").alias("file_count"),
        F.lit(header).cast("string").alias("header"),
        "data_rows",
    )


def observation_text_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Observation text written in the table dialect and read back."""
    ext = extract_observation(spark, root)
    path = fresh_path(spark, "observation-roundtrip")
    write_delimited(ext, path, TABLE)
    return read_table_parts(spark, path, ext.schema).select("observation_id", "value_as_string")


def measurement_slice(spark: SparkSession, root: str) -> DataFrame:
    """Export measurement through its contract to delimited parts and read it back typed."""
    ext = extract_measurement(spark, root)
    path = fresh_path(spark, "measurement-slice")
    write_delimited(ext, path, TABLE)
    return read_table_parts(spark, path, ext.schema)


# --- bundles ----------------------------------------------------------------------


def bundle(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, DataFrame] | None = None,
    *,
    cohort: str | None = None,
    custom: Mapping[str, str] | None = None,
    layout: str = SINGLE,
    out: str | None = None,
    site: Site = EXAMPLE_SITE,
    run_date: dt.date | None = EXAMPLE_RUN_DATE,
    **options,
) -> tuple[DataFrame, str, dict[str, DataFrame]]:
    """Export a bundle from ``root``; returns (files written, bundle path, source tables).

    ``cohort`` is None, ``"cases"`` or ``"cases_and_controls"``.
    """
    sources = builtin_sources(spark, root, tables)
    if custom:
        extra = [n for n in ("note",) if n not in sources]
        sources.update(load(spark, root, extra, tables))
    meta = load(spark, root, ["pre_cohort"], tables)["pre_cohort"]
    members = None
    if cohort is not None:
        control_map = load(spark, root, ["control_map"], tables)["control_map"]
        members = (
            cohort_ops.cohort_cases(control_map)
            if cohort == "cases"
            else cohort_ops.cohort_with_controls(control_map)
        )
    out = out or fresh_path(spark, "bundle")
    files = export_bundle(
        spark, sources, meta, site, out, custom=custom, cohort=members, layout=layout, run_date=run_date, **options
    )
    return files, out, sources


def submission_bundle(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    return bundle(spark, root, tables)[0]


def bundle_cases_and_controls(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    return bundle(spark, root, tables, cohort="cases_and_controls")[0]


def bundle_cases_only(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    return bundle(spark, root, tables, cohort="cases")[0]


def bundle_with_note(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    return bundle(spark, root, tables, custom={"note": NOTE_SQL})[0]


def bundle_parts(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    return bundle(spark, root, tables, layout=PARTS)[0]


def verify_written_bundle(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Export a bundle, then check every table file against its extract."""
    _, out, sources = bundle(spark, root, tables)
    extracts = {name: extract(sources[name], name) for name in BUILTIN_TABLES}
    return verify_bundle(spark, out, extracts)


def digests_of_bundle(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Export a bundle, then digest each extract and its delivered file."""
    _, out, sources = bundle(spark, root, tables)
    extracts = {name: extract(sources[name], name) for name in BUILTIN_TABLES}
    return table_digests(spark, out, extracts)


def leak_scan_of_bundle(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Export a bundle, then look for values in blanked columns and for dropped columns."""
    _, out, sources = bundle(spark, root, tables)
    supplied = {name: sources[name] for name in SUPPLIED_PERSON_TABLES + ("provider",)}
    return leak_scan(spark, out, supplied, CONTRACTS)


def verify_parts_bundle(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Export a bundle in the parts layout, then check every table folder against its extract."""
    _, out, sources = bundle(spark, root, tables, layout=PARTS)
    extracts = {name: extract(sources[name], name) for name in BUILTIN_TABLES}
    return verify_bundle(spark, out, extracts, layout=PARTS)


def bundle_overwritten(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Export a bundle, export again onto it with overwrite asked for, and list what is published."""
    _, out, _ = bundle(spark, root, tables)
    bundle(spark, root, tables, out=out, overwrite=True)
    return bundle_inventory(spark, out)


def bundle_sizes(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Export a bundle and list every published file with its size in bytes."""
    _, out, _ = bundle(spark, root, tables)
    return bundle_files(spark, out)


def bundle_lenient_dates(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Export a source with text dates leniently, counting the dates lost; a strict export of it must fail if there are any."""
    files, _, sources = bundle(spark, root, tables, lenient=True)
    lost = {table_file(name): CONTRACTS[name].lost_dates(sources[name]).first()[0] for name in BUILTIN_TABLES}
    strict = fresh_path(spark, "strict-bundle")
    try:
        bundle(spark, root, tables, out=strict)
    except PySparkException as failed:
        if not any(lost.values()) or "unconvertible timestamp" not in str(failed):
            raise
    published = HadoopFS(spark, strict).exists(strict)
    if published and any(lost.values()):
        raise RuntimeError(f"a strict export accepted unconvertible dates: {lost}")
    blanked = spark.createDataFrame(list(lost.items()), "file string, dates_blanked long")
    return files.join(blanked, "file", "left").fillna(0, ["dates_blanked"])


def bundle_shifted_dates(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None, key: str | None = None
) -> DataFrame:
    """Export with shifted dates; return each person's rows, first and last date in every delivered table.

    Without a site ``key`` the offsets are drawn anew for this bundle.
    """
    shift = DateShift(key or secrets.token_hex(32))
    _, out, _ = bundle(spark, root, tables, lenient=True, shift=shift)
    dated = []
    for name in BUILTIN_TABLES:
        columns = CONTRACTS[name].columns
        dates = [c.name for c in columns if c.treatment == TIMESTAMP]
        if dates and any(c.name.lower() == "person_id" for c in columns):
            rows = read_table_file(spark, f"{out}/{table_file(name)}", CONTRACTS[name].output_names)
            day = F.col(dates[0]).substr(1, 10).cast("date").alias("day")
            dated.append(rows.select(F.lit(name.upper()).alias("table_name"), F.col("person_id").cast("long").alias("person_id"), day))
    return reduce(DataFrame.union, dated).groupBy("table_name", "person_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("day").alias("first_date"), F.max("day").alias("last_date")
    )


def bundle_with_site_tables(spark: SparkSession, clinical: Source, cohort: Source, site_tables: Sequence[str]) -> DataFrame:
    """Export the built-in tables and whole ``site_tables`` from two data sets; list each file's rows and persons."""
    pin_utc(spark)
    tables = scan_tables(spark, clinical, [*BUILTIN_TABLES, *site_tables])
    meta = scan_table(spark, cohort, "pre_cohort")
    custom = {name: f"SELECT * FROM {name}" for name in site_tables}
    out = fresh_path(spark, "site-bundle")
    files = export_bundle(spark, tables, meta, EXAMPLE_SITE, out, custom=custom, run_date=EXAMPLE_RUN_DATE, lenient=True)
    counted = []
    for name in tables:
        path = f"{out}/{table_file(name)}"
        columns = header_columns(spark, path)
        if any(c.lower() == "person_id" for c in columns):
            persons = read_table_file(spark, path, columns).agg(F.countDistinct("person_id").alias("persons"))
            counted.append(persons.select(F.lit(table_file(name)).alias("file"), "persons"))
    return files.join(reduce(DataFrame.union, counted), "file", "left")


def era_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the drug_era and condition_era tables, and return all their eras."""
    drugs, conditions = fresh_path(spark, "drug-era"), fresh_path(spark, "condition-era")
    build_drug_eras(scan_table(spark, _source(root), "drug_exposure")).write.parquet(drugs)
    build_condition_eras(scan_table(spark, _source(root), "condition_occurrence")).write.parquet(conditions)

    def written(path: str, kind: str, names: Mapping[str, str]) -> DataFrame:
        columns = [F.col(c).alias(name) for name, c in names.items()]
        return spark.read.parquet(path).select(F.lit(kind).alias("era_type"), "person_id", *columns)

    without_gaps = written(conditions, "condition", CONDITION_ERA_COLUMNS).withColumn("gap_days", F.lit(None).cast("long"))
    return written(drugs, "drug", DRUG_ERA_COLUMNS).unionByName(without_gaps)


#: Example code lists: what a study would give as lists of concept ids.
EXAMPLE_PHENOTYPE = Phenotype(
    strong="condition_concept_id <> 0 AND condition_concept_id % 20 = 0",
    weak="condition_concept_id % 10 IN (2, 3, 4)",
    test="measurement_concept_id % 10 = 1",
    positive="value_as_concept_id = 9961",
)


def phenotype_persons(spark: SparkSession, root: str) -> DataFrame:
    """Persons who meet the example phenotype, with the criteria they meet."""
    tables = load(spark, root, ["condition_occurrence", "measurement"])
    return phenotype_flags(tables["condition_occurrence"], tables["measurement"], EXAMPLE_PHENOTYPE)


def cohort_balance(spark: SparkSession, root: str) -> DataFrame:
    """How common each diagnosis, drug, procedure and lab test is among cases and controls."""
    return case_control_balance(load(spark, root, ["control_map"])["control_map"], load(spark, root, CONCEPTS))


def matched_controls(spark: SparkSession, root: str) -> DataFrame:
    """Two controls of the same sex and nearest age for every person who met the study phenotype."""
    tables = load(spark, root, ["pre_cohort", "person"])
    return match_controls(tables["pre_cohort"], tables["person"])


def note_nlp(spark: SparkSession, root: str) -> DataFrame:
    """Deliver every drug that the notes name as the site table NOTE_NLP, and read its mentions back."""
    tables = load(spark, root, ["note", "drug_exposure"])
    found = drug_mentions(tables["note"], tables["drug_exposure"])
    folder = fresh_path(spark, "note-nlp")
    path = f"{folder}/{table_file('note_nlp')}"
    HadoopFS(spark, folder).mkdirs(f"{folder}/DATAFILES")
    write_single_file(found.select((F.monotonically_increasing_id() + 1).alias("note_nlp_id"), "*"), path)
    rows = read_table_file(spark, path, ["note_nlp_id", *found.columns])
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in found.schema])


def visit_links(spark: SparkSession, root: str) -> DataFrame:
    """Write the five event tables with repaired visit links, and report every repair."""
    repaired, report = repair_visit_links(load(spark, root, EVENT_DAYS), load(spark, root, ["visit_occurrence"])["visit_occurrence"])
    folder = fresh_path(spark, "repaired-links")
    for name, rows in repaired.items():
        rows.write.parquet(f"{folder}/{name}")
    return report


def inventory(spark: SparkSession, bundle_path: str) -> DataFrame:
    return bundle_inventory(spark, bundle_path)


# --- independent SQL statements of what the jobs return -------------------------
# Plain SQL over the same tables, registered under their names, used to check
# the jobs against another engine (DuckDB in the tests).


def _union_all(blocks: list[str]) -> str:
    return "\nUNION ALL\n".join(blocks)


MEASUREMENT_SCAN_SQL = "SELECT * FROM measurement"

MEASUREMENT_ROW_COUNT_SQL = "SELECT 'MEASUREMENT' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM measurement"

NOTE_ALLOWLIST_SQL = 'SELECT note_id AS "NOTE_ID", person_id, note_title AS "Note_Title" FROM note'

VISIT_TIMESTAMPS_SQL = """
SELECT visit_occurrence_id,
       CAST(visit_start_date AS TIMESTAMP) AS visit_start_date,
       CAST(visit_start_datetime AS TIMESTAMP) AS visit_start_datetime,
       CAST(visit_end_date AS TIMESTAMP) AS visit_end_date,
       CAST(visit_end_datetime AS TIMESTAMP) AS visit_end_datetime
FROM visit_occurrence
"""

_LENIENT_NOTE_DATE = (
    "CASE WHEN regexp_full_match(trim(note_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(trim(note_date), '%Y-%m-%d') AS TIMESTAMP) END"
)
NOTE_DATES_LENIENT_SQL = f"SELECT note_id, {_LENIENT_NOTE_DATE} AS note_date FROM note"
NOTE_DATE_REJECTS_SQL = (
    f"SELECT note_id, note_date FROM note WHERE note_date IS NOT NULL AND ({_LENIENT_NOTE_DATE}) IS NULL"
)

MEASUREMENT_REDACTED_SQL = """
SELECT measurement_id,
       CAST(NULL AS TIMESTAMP) AS measurement_time,
       CAST(NULL AS BIGINT) AS visit_detail_id,
       CAST(NULL AS VARCHAR) AS unit_source_value,
       CAST(NULL AS VARCHAR) AS value_source_value
FROM measurement
"""

DUPLICATE_KEYS_SQL = f"""
WITH per_key AS (
  SELECT table_name, key_column, key, count(*) AS n FROM (
{_union_all([f"    SELECT '{t}' AS table_name, '{k}' AS key_column, {k} AS key FROM {t}" for t, k in quality.KEY_COLUMNS.items()])}
  ) keys GROUP BY table_name, key_column, key
)
SELECT table_name, key_column,
       CAST(sum(n) AS BIGINT) AS "rows",
       CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_rows
FROM per_key GROUP BY table_name, key_column
"""

DUPLICATE_ROWS_SQL = _union_all(
    [
        f"""SELECT '{t}' AS table_name,
       CAST((SELECT count(*) FROM {t}) AS BIGINT) AS "rows",
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS BIGINT) AS repeated_rows"""
        for t in QUALITY_TABLES + ("control_map",)
    ]
)

# The 23 references checked before a submission: (table, column, target table, target key).
REFERENCES = (
    [(t, "person_id", "person", "person_id") for t in SUPPLIED_PERSON_TABLES[1:] + ("note", "pre_cohort")]
    + [("control_map", "case_person_id", "person", "person_id"), ("control_map", "control_person_id", "person", "person_id")]
    + [("visit_occurrence", "preceding_visit_occurrence_id", "visit_occurrence", "visit_occurrence_id")]
    + [
        (t, "visit_occurrence_id", "visit_occurrence", "visit_occurrence_id")
        for t in ("condition_occurrence", "drug_exposure", "measurement", "observation", "note")
    ]
    + [
        (t, "provider_id", "provider", "provider_id")
        for t in ("person", "visit_occurrence", "drug_exposure", "measurement", "observation", "note")
    ]
)

DANGLING_REFERENCES_SQL = _union_all(
    [
        f"""SELECT '{t}' AS table_name, '{c}' AS column_name, '{tt}' AS target_table,
       CAST(count(*) AS BIGINT) AS dangling_rows, CAST(count(DISTINCT r.{c}) AS BIGINT) AS dangling_values
FROM {t} r
WHERE r.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {tt} x WHERE x.{tk} = r.{c})"""
        for t, c, tt, tk in REFERENCES
    ]
)

DATE_ORDER_SQL = _union_all(
    [
        f"""SELECT '{t}' AS table_name,
       CAST(count(*) FILTER (WHERE {s} IS NOT NULL AND {e} IS NOT NULL) AS BIGINT) AS checked_rows,
       CAST(count(*) FILTER (WHERE {e} < {s}) AS BIGINT) AS end_before_start
FROM {t}"""
        for t, (s, e) in quality.DATE_SPANS.items()
    ]
)

VERSIONS_SQL = """
SELECT v.vocabulary_version, v.phenotype_version
FROM (SELECT 1 AS one) o
LEFT JOIN (
  SELECT vocabulary_version, phenotype_version FROM pre_cohort
  ORDER BY vocabulary_version ASC NULLS LAST, phenotype_version ASC NULLS LAST
  LIMIT 1
) v ON TRUE
"""

EXAMPLE_MANIFEST_SQL = f"""
SELECT 'DEMO' AS "SITE_ABBREV", 'St. Mary''s' AS "SITE_NAME", 'Pat Doe' AS "CONTACT_NAME",
       'pat@example.org' AS "CONTACT_EMAIL", 'OMOP' AS "CDM_NAME", '5.3.1' AS "CDM_VERSION",
       vocabulary_version AS "VOCABULARY_VERSION", 'Y' AS "PHENOTYPE_YN",
       phenotype_version AS "PHENOTYPE_VERSION", 'N' AS "SHIFT_DATE_YN", 'NA' AS "MAX_NUM_SHIFT_DAYS",
       CAST(DATE '2024-03-01' AS TIMESTAMP) AS "RUN_DATE",
       CAST(DATE '2024-03-01' - INTERVAL 14 DAY AS TIMESTAMP) AS "UPDATE_DATE",
       CAST(DATE '2024-03-01' + INTERVAL 7 DAY AS TIMESTAMP) AS "NEXT_SUBMISSION_DATE"
FROM ({VERSIONS_SQL}) versions
"""

EXAMPLE_MANIFEST_LINES_SQL = f"""
SELECT 1 AS line_no,
       '"SITE_ABBREV"|"SITE_NAME"|"CONTACT_NAME"|"CONTACT_EMAIL"|"CDM_NAME"|"CDM_VERSION"|"VOCABULARY_VERSION"|"N3C_PHENOTYPE_YN"|"N3C_PHENOTYPE_VERSION"|"SHIFT_DATE_YN"|"MAX_NUM_SHIFT_DAYS"|"RUN_DATE"|"UPDATE_DATE"|"NEXT_SUBMISSION_DATE"' AS line
UNION ALL
SELECT 2, '"DEMO"|"St. Mary''s"|"Pat Doe"|"pat@example.org"|"OMOP"|"5.3.1"|"'
  || coalesce(replace(vocabulary_version, '"', '""'), '') || '"|"Y"|"'
  || coalesce(replace(phenotype_version, '"', '""'), '') || '"|"N"|"NA"|"2024-03-01"|"2024-02-16"|"2024-03-08"'
FROM ({VERSIONS_SQL}) versions
"""

CASES_SQL = "SELECT DISTINCT case_person_id AS person_id FROM control_map"

CASES_AND_CONTROLS_SQL = """
SELECT case_person_id AS person_id FROM control_map
UNION
SELECT control_person_id FROM control_map WHERE control_person_id IS NOT NULL
"""

COHORT_MEASUREMENT_SQL = f"SELECT * FROM measurement WHERE person_id IN ({CASES_AND_CONTROLS_SQL})"

COHORT_COVERAGE_SQL = f"""
WITH cohort AS ({CASES_AND_CONTROLS_SQL})
""" + _union_all(
    [
        f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS source_rows,
       CAST(count(*) FILTER (WHERE person_id IN (SELECT person_id FROM cohort)) AS BIGINT) AS cohort_rows,
       CAST(count(DISTINCT person_id) FILTER (WHERE person_id IN (SELECT person_id FROM cohort)) AS BIGINT) AS cohort_persons
FROM {t}"""
        for t in SUPPLIED_PERSON_TABLES + ("note",)
    ]
)

# Each supplied table's extract as SQL, stated from its contract.
EXTRACT_SQL = {
    t: contract_sql(CONTRACTS[t])
    for t in ("person", "observation_period", "visit_occurrence", "condition_occurrence", "drug_exposure",
              "measurement", "observation", "death", "provider")
}

# Text after a write and read-back in the table dialect: outer characters up
# to U+0020 trimmed, empty text read as NULL.
def _dialect_text_sql(col: str) -> str:
    return f"nullif(regexp_replace({col}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"


OBSERVATION_TEXT_ROUNDTRIP_SQL = (
    f"SELECT observation_id, {_dialect_text_sql('value_as_string')} AS value_as_string FROM observation"
)

MEASUREMENT_SLICE_SQL = f"""
SELECT measurement_id, person_id, measurement_concept_id,
       CAST(measurement_date AS TIMESTAMP) AS measurement_date,
       date_trunc('second', CAST(measurement_datetime AS TIMESTAMP)) AS measurement_datetime,
       CAST(NULL AS TIMESTAMP) AS measurement_time, measurement_type_concept_id, operator_concept_id,
       value_as_number, value_as_concept_id, unit_concept_id, range_low, range_high, provider_id,
       visit_occurrence_id, CAST(NULL AS BIGINT) AS visit_detail_id,
       {_dialect_text_sql('measurement_source_value')} AS measurement_source_value,
       measurement_source_concept_id, CAST(NULL AS VARCHAR) AS unit_source_value,
       CAST(NULL AS VARCHAR) AS value_source_value
FROM measurement
"""

OUTSIDE_OBSERVATION_SQL = _union_all(
    [
        f"""SELECT '{t}' AS table_name,
       CAST(count(*) AS BIGINT) AS checked_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM observation_period op
           WHERE op.person_id = e.person_id
             AND e.{c} BETWEEN op.observation_period_start_date AND op.observation_period_end_date)) AS BIGINT) AS outside_rows,
       CAST(count(DISTINCT e.person_id) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM observation_period op
           WHERE op.person_id = e.person_id
             AND e.{c} BETWEEN op.observation_period_start_date AND op.observation_period_end_date)) AS BIGINT) AS outside_persons
FROM {t} e WHERE e.person_id IS NOT NULL AND e.{c} IS NOT NULL"""
        for t, c in quality.EVENT_DATES.items()
    ]
)
