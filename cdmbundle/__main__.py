"""Run an export from its settings file: ``python -m cdmbundle site.yaml``, or give this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from cdmbundle.settings import export_from_settings, read_settings, unused_settings


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cdmbundle", description="Export clinical tables as a submission bundle.")
    parser.add_argument("settings", help="YAML or JSON file; cdmbundle.settings lists what it may hold")
    parser.add_argument("--output-dir", help="in place of the file's output_dir")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, help="the manifest's run date, today if left out")
    given = parser.parse_args(args)

    spark = SparkSession.builder.appName("cdmbundle").getOrCreate()
    settings = read_settings(spark, given.settings)
    if given.output_dir:
        settings["output_dir"] = given.output_dir
    if unused := unused_settings(settings):
        print("Settings not used:", ", ".join(unused))
    for row in export_from_settings(spark, settings, given.run_date).collect():
        print(f"{row['row_count']:>15,}  {row['file']}")


if __name__ == "__main__":
    main()
