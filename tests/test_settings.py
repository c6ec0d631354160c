"""Exports run from a settings file."""

import json

import pytest
from pyspark.sql import functions as F

from cdmbundle.__main__ import main
from cdmbundle.operators.omop import BUILTIN_TABLES
from cdmbundle.plans import bundle
from cdmbundle.settings import DeliveryError, SettingsError, export_from_settings, read_settings, unused_settings
from cdmbundle.sinks.records import read_table_file
from tests.test_bundle import _made_up_table

pytest.importorskip("yaml")

YAML = """
persist_database_schema: {root}
results_database_schema: {root}
output_dir: {root}/bundle
site_abbrev: NO
site_name: St. Mary's
contact_name: Pat Doe
contact_email: pat@example.org
cdm_version: 5.10
days_between_submissions: 0
cohort: cases_and_controls
region: north
additional_cdm_tables: visitors, greeting
visitors: |
  SELECT person_id, count(*) AS visits FROM visit_occurrence GROUP BY person_id;
greeting: SELECT 'hello' AS word
"""


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A source folder with small made-up tables. Persons are 0, 1 and 2; only 1 and 2 are in the study."""
    folder = str(tmp_path_factory.mktemp("site"))
    for name in BUILTIN_TABLES:
        _made_up_table(spark, name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([(1, 2), (1, None)], "case_person_id long, control_person_id long").write.parquet(f"{folder}/control_map.parquet")
    spark.createDataFrame([("v5", "p3")], "vocabulary_version string, phenotype_version string").write.parquet(f"{folder}/pre_cohort.parquet")
    with open(f"{folder}/site.yaml", "w") as file:
        file.write(YAML.format(root=folder))
    return folder


def test_command_exports_what_the_file_describes(spark, root, capsys):
    main([f"{root}/site.yaml", "--run-date", "2024-03-01"])
    told = capsys.readouterr().out
    assert "Settings not used: region\n" in told and "DATAFILES/VISITORS.csv" in told
    manifest = spark.read.text(f"{root}/bundle/MANIFEST.csv").collect()[1][0]
    assert manifest.startswith('"NO"|"St. Mary\'s"') and '"5.10"' in manifest and manifest.endswith('"2024-03-01"|"2024-02-16"|"2024-03-01"')
    visitors = read_table_file(spark, f"{root}/bundle/DATAFILES/VISITORS.csv", ["person_id", "visits"]).collect()
    assert sorted(map(tuple, visitors)) == [("1", "2"), ("2", "1")]


def test_shifted_parts_are_checked_and_a_changed_file_is_reported(spark, root, monkeypatch):
    with open(f"{root}/key", "w") as file:
        file.write("a key made up for this test\n")
    settings = {k: v for k, v in read_settings(spark, f"{root}/site.yaml").items() if k not in ("additional_cdm_tables", "cohort")}
    settings |= {"shift_key_file": f"{root}/key", "layout": "parts", "output_dir": f"{root}/shifted"}
    with open(f"{root}/site.json", "w") as file:
        json.dump(settings, file)
    files = export_from_settings(spark, read_settings(spark, f"{root}/site.json"))
    assert files.where("file LIKE 'DATAFILES/%'").agg(F.sum("row_count")).first()[0] == 5 * len(BUILTIN_TABLES)

    written = bundle.write_parts
    monkeypatch.setattr(bundle, "write_parts", lambda df, path, *rest: written(df.limit(4) if path.endswith("DEATH") else df, path, *rest))
    with pytest.raises(DeliveryError, match="extracts: DEATH$"):
        export_from_settings(spark, settings | {"output_dir": f"{root}/damaged"})


@pytest.mark.parametrize("change, reason", [
    ({"site_name": "", "output_dir": None}, "output_dir, site_name"), ({"cohort": "controls"}, "cohort is one of"),
    ({"verify": "perhaps"}, "verify is yes or no"), ({"data_latency_num_days": "two"}, "whole number"),
])
def test_wrong_settings_are_refused(spark, root, change, reason):
    with pytest.raises(SettingsError, match=reason):
        export_from_settings(spark, read_settings(spark, f"{root}/site.yaml") | change)


def test_misspelt_settings_are_listed():
    assert unused_settings({"lenient_date": "yes", "layout": "parts", "additional_cdm_tables": "note", "note": "SELECT 1"}) == ["lenient_date"]
