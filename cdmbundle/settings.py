"""An export described by a settings file, so that a site can run one without writing code.

The file is YAML or JSON and may lie wherever Spark can read. These settings are needed:

* ``persist_database_schema``, ``results_database_schema``: where the clinical tables and
  the cohort's tables are (folders, databases of the catalog, or data sets of a connector)
* ``output_dir``: the new bundle's folder
* ``site_abbrev``, ``site_name``, ``contact_name``, ``contact_email``; all other fields of ``Site`` may follow

and these may be given:

* ``source_format`` (``parquet``), ``source_options``, ``table_option``: as in ``Source``
* ``additional_cdm_tables``: names of site tables, separated by commas; each name is a setting of its own with the SQL
* ``source_tables``: further tables that this SQL reads, separated by commas
* ``cohort``: ``cases`` or ``cases_and_controls``, from the table ``control_map``; everybody if left out
* ``cohort_metadata`` (``pre_cohort``): the table with the versions for the manifest
* ``shift_key_file``, ``shift_days`` (30): shift dates by the secret key in that file
* ``layout`` (``single``), ``lenient_dates`` (no), ``verify`` (yes)
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping
from dataclasses import MISSING, fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cdmbundle.operators.cohort import cohort_cases, cohort_with_controls, materialize_cohort, restrict_tables
from cdmbundle.operators.extract import check_custom_tables, extract_tables
from cdmbundle.operators.omop import BUILTIN_TABLES
from cdmbundle.operators.reports import Site
from cdmbundle.operators.shift import DateShift, shift_dates
from cdmbundle.plans.bundle import SINGLE, export_bundle
from cdmbundle.plans.verify import verify_bundle
from cdmbundle.sources.tables import Source, scan_table, scan_tables

COHORTS = {"cases": cohort_cases, "cases_and_controls": cohort_with_controls}
NEEDED = ("persist_database_schema", "results_database_schema", "output_dir", *[f.name for f in fields(Site) if f.default is MISSING])
OPTIONAL = (
    "source_format", "source_options", "table_option", "additional_cdm_tables", "source_tables", "cohort", "cohort_metadata",
    "shift_key_file", "shift_days", "layout", "lenient_dates", "verify", *[f.name for f in fields(Site) if f.default is not MISSING],
)
ANSWERS = {"yes": True, "y": True, "true": True, "1": True, "no": False, "n": False, "false": False, "0": False}


class SettingsError(ValueError):
    """A setting is missing or has no meaning."""


class DeliveryError(RuntimeError):
    """A delivered file differs from the extract that it was written from."""


def _text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def read_settings(spark: SparkSession, path: str) -> dict[str, Any]:
    """The settings in a JSON file, or in a YAML file, whose values stay as written: 5.10 and NO are texts."""
    if path.endswith(".json"):
        found = json.loads(_text(spark, path))
    else:
        import yaml

        found = yaml.load(_text(spark, path), Loader=yaml.BaseLoader)
    if not isinstance(found, dict):
        raise SettingsError(f"{path} holds no settings")
    return found


def _names(value: str | None) -> list[str]:
    return [name.strip() for name in (value or "").split(",") if name.strip()]


def _answer(settings: Mapping[str, Any], name: str, default: bool) -> bool:
    given = str(settings.get(name, default)).strip().lower()
    if given not in ANSWERS:
        raise SettingsError(f"{name} is yes or no, not {given!r}")
    return ANSWERS[given]


def unused_settings(settings: Mapping[str, Any]) -> list[str]:
    """Settings that an export does not look at: misspelt ones, or those of other tools."""
    return sorted(set(settings) - {*NEEDED, *OPTIONAL, *_names(settings.get("additional_cdm_tables"))})


def export_from_settings(spark: SparkSession, settings: Mapping[str, Any], run_date: dt.date | None = None) -> DataFrame:
    """Export the bundle that ``settings`` describe, check it, and return its files with their rows.

    All settings are checked before anything is read. A delivered file that differs from
    its extract is a ``DeliveryError``; the bundle then stays for inspection.
    """
    if missing := [name for name in NEEDED if not settings.get(name)]:
        raise SettingsError(f"missing settings: {', '.join(missing)}")
    chosen = settings.get("cohort")
    if chosen and chosen not in COHORTS:
        raise SettingsError(f"cohort is one of {', '.join(COHORTS)}, not {chosen!r}")
    lenient, verify = _answer(settings, "lenient_dates", False), _answer(settings, "verify", True)
    whole = ("data_latency_num_days", "days_between_submissions")
    try:
        site = Site(**{f.name: int(settings[f.name]) if f.name in whole else str(settings[f.name]) for f in fields(Site) if f.name in settings})
        most_days = int(settings.get("shift_days", 30))
    except ValueError as wrong:
        raise SettingsError(f"a number of days is not a whole number: {wrong}") from wrong
    custom = check_custom_tables({name: settings.get(name) for name in _names(settings.get("additional_cdm_tables"))})
    layout, out = settings.get("layout", SINGLE), settings["output_dir"]

    place = {"format": settings.get("source_format", "parquet"), "options": settings.get("source_options") or {}, "table_option": settings.get("table_option")}
    clinical, study = (Source(settings[name], **place) for name in ("persist_database_schema", "results_database_schema"))
    tables = scan_tables(spark, clinical, [*BUILTIN_TABLES, *_names(settings.get("source_tables"))])
    # a site table may be a table of the source, or come from its SQL alone
    tables |= scan_tables(spark, clinical, [name for name in custom if name not in tables], missing_ok=True)
    if chosen:
        tables = restrict_tables(tables, materialize_cohort(spark, COHORTS[chosen](scan_table(spark, study, "control_map"))))
    shift = DateShift(_text(spark, settings["shift_key_file"]).strip(), most_days) if settings.get("shift_key_file") else None
    meta = scan_table(spark, study, settings.get("cohort_metadata", "pre_cohort"))
    files = export_bundle(spark, tables, meta, site, out, custom=custom, layout=layout, run_date=run_date, lenient=lenient, shift=shift)
    if verify:
        extracts = extract_tables(spark, tables, custom, lenient)
        if shift:
            extracts = {name: shift_dates(df, shift) for name, df in extracts.items()}
        if wrong := verify_bundle(spark, out, extracts, layout).where("NOT ok").collect():
            raise DeliveryError(f"delivered files differ from their extracts: {', '.join(sorted(r['table_name'] for r in wrong))}")
    return files
