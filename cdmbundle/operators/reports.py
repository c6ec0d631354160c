"""The submission's two reports: the row counts and the manifest.

Counts are global aggregates (partial counts per partition, one small final
merge). The manifest is one row built from site settings as typed literals,
so a name with an apostrophe or a negative offset cannot break a query, plus
the two versions read from the cohort metadata.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Site:
    """Site settings written into the manifest."""

    site_abbrev: str
    site_name: str
    contact_name: str
    contact_email: str
    cdm_name: str = "OMOP"
    cdm_version: str = "5.3.1"
    shift_date_yn: str = "N"
    # A number of days, UNKNOWN when shifting by an unknown amount, or NA.
    max_num_shift_days: str = "NA"
    data_latency_num_days: int = 14
    days_between_submissions: int = 7


# The manifest's columns in order. The written file prefixes the two phenotype
# columns with the consortium's tag, as the receiving format requires.
MANIFEST_COLUMNS = (
    "SITE_ABBREV",
    "SITE_NAME",
    "CONTACT_NAME",
    "CONTACT_EMAIL",
    "CDM_NAME",
    "CDM_VERSION",
    "VOCABULARY_VERSION",
    "PHENOTYPE_YN",
    "PHENOTYPE_VERSION",
    "SHIFT_DATE_YN",
    "MAX_NUM_SHIFT_DAYS",
    "RUN_DATE",
    "UPDATE_DATE",
    "NEXT_SUBMISSION_DATE",
)
MANIFEST_FILE_PREFIX = "N3C_"
PREFIXED_MANIFEST_COLUMNS = ("PHENOTYPE_YN", "PHENOTYPE_VERSION")


def row_count(df: DataFrame, name: str) -> DataFrame:
    """One row: the upper-cased table name and the table's row count (0 when empty)."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name.upper()).alias("table_name"), "row_count"
    )


def data_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stack one ``row_count`` row per table; a written report orders them by name."""
    parts = [row_count(df, name) for name, df in tables.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def counts_frame(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """A counts report from counts already measured (for example while writing)."""
    rows = [(name.upper(), int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def version_lookup(meta: DataFrame) -> DataFrame:
    """The vocabulary and phenotype versions, deterministically and from one row.

    The row with the smallest (vocabulary_version, phenotype_version) pair
    wins, text compared by code point and NULL after any text. A global
    aggregate always yields one row, so an empty table gives two NULLs.
    """
    key = F.struct(
        F.col("vocabulary_version").isNull().alias("v_null"),
        F.col("vocabulary_version").alias("v"),
        F.col("phenotype_version").isNull().alias("p_null"),
        F.col("phenotype_version").alias("p"),
    )
    return meta.agg(F.min(key).alias("k")).select(
        F.col("k.v").cast("string").alias("vocabulary_version"),
        F.col("k.p").cast("string").alias("phenotype_version"),
    )


def _date_column(run_date: dt.date | None) -> Column:
    return F.current_date() if run_date is None else F.lit(run_date).cast("date")


def submission_dates(
    df: DataFrame, run_date: dt.date | None, latency_days: int, gap_days: int
) -> DataFrame:
    """Add RUN_DATE, UPDATE_DATE (run date minus latency) and NEXT_SUBMISSION_DATE (plus gap)."""
    d = _date_column(run_date)
    return df.select(
        "*",
        F.to_timestamp(d).alias("RUN_DATE"),
        F.to_timestamp(F.date_add(d, -int(latency_days))).alias("UPDATE_DATE"),
        F.to_timestamp(F.date_add(d, int(gap_days))).alias("NEXT_SUBMISSION_DATE"),
    )


def text(value: object) -> Column:
    """A string literal from a setting value."""
    return F.lit(str(value)).cast("string")


def manifest(meta: DataFrame, site: Site, run_date: dt.date | None = None) -> DataFrame:
    """The one-row submission manifest. The phenotype flag is always ``Y``."""
    versions = submission_dates(
        version_lookup(meta), run_date, site.data_latency_num_days, site.days_between_submissions
    )
    return versions.select(
        text(site.site_abbrev).alias("SITE_ABBREV"),
        text(site.site_name).alias("SITE_NAME"),
        text(site.contact_name).alias("CONTACT_NAME"),
        text(site.contact_email).alias("CONTACT_EMAIL"),
        text(site.cdm_name).alias("CDM_NAME"),
        text(site.cdm_version).alias("CDM_VERSION"),
        F.col("vocabulary_version").alias("VOCABULARY_VERSION"),
        text("Y").alias("PHENOTYPE_YN"),
        F.col("phenotype_version").alias("PHENOTYPE_VERSION"),
        text(site.shift_date_yn).alias("SHIFT_DATE_YN"),
        text(site.max_num_shift_days).alias("MAX_NUM_SHIFT_DAYS"),
        "RUN_DATE",
        "UPDATE_DATE",
        "NEXT_SUBMISSION_DATE",
    )


def manifest_for_file(manifest_df: DataFrame) -> DataFrame:
    """The manifest with the column names the written file carries."""
    return manifest_df.select(
        [
            F.col(c).alias(MANIFEST_FILE_PREFIX + c if c in PREFIXED_MANIFEST_COLUMNS else c)
            for c in manifest_df.columns
        ]
    )
