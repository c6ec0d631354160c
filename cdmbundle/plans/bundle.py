"""The whole export: tables, counts and manifest as one submission bundle.

Layout of a bundle folder::

    MANIFEST.csv            one row, report dialect
    DATA_COUNTS.csv         one row per table, ordered by name, report dialect
    DATAFILES/<TABLE>.csv   one file per table, header first, table dialect
                            (layout="parts": DATAFILES/<TABLE>/ holds headerless
                            parts and DATAFILES/<TABLE>.header the header line)

How a run proceeds:

1. Everything is checked before any write: the output folder must not exist,
   custom table names are trimmed and may not repeat or shadow a built-in,
   every custom table needs SQL, and every kept column must exist.
2. With a cohort, it is written once and measured; person tables are
   restricted by a semi join against it (broadcast when its size allows).
3. The run stages into a fresh folder beside the output. Tables are written
   concurrently from a small thread pool (each one its own Spark job, with no
   shuffle in any built-in extract), then the counts, and the manifest last.
4. Only a complete staging folder is published: by one rename on HDFS and
   POSIX disks, file by file with the manifest last on object stores. A
   stopped run leaves its staging folder unpublished, so a rerun starts clean
   and readers never see a manifest before every table is done.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmbundle.operators.cohort import Cohort, materialize_cohort, restrict_tables
from cdmbundle.operators.extract import check_custom_tables, check_sources, extract_tables
from cdmbundle.operators.reports import Site, counts_frame, manifest, manifest_for_file
from cdmbundle.operators.shift import DateShift, check_shiftable, shift_dates
from cdmbundle.session import pin_utc
from cdmbundle.sinks.dialects import REPORT, TABLE
from cdmbundle.sinks.files import OutputExistsError, require_joinable, write_parts, write_report, write_single_file
from cdmbundle.sinks.fs import HadoopFS

SINGLE = "single"
PARTS = "parts"


def table_file(name: str, layout: str = SINGLE) -> str:
    """A table's path inside a bundle: upper-case name, lower-case extension."""
    return f"DATAFILES/{name.upper()}.csv" if layout == SINGLE else f"DATAFILES/{name.upper()}/"


def _staging_path(out: str, run_id: str) -> str:
    head, _, tail = out.rstrip("/").rpartition("/")
    return f"{head}/_{tail}.staging-{run_id}"


def export_bundle(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    meta: DataFrame,
    site: Site,
    out: str,
    *,
    custom: Mapping[str, str | None] | None = None,
    cohort: DataFrame | Cohort | None = None,
    layout: str = SINGLE,
    count_basis: str = "source",
    run_date: dt.date | None = None,
    lenient: bool = False,
    overwrite: bool = False,
    shift: DateShift | None = None,
    threads: int = 8,
    on_table_written: Callable[[str, int], None] | None = None,
) -> DataFrame:
    """Export every table, the counts report and the manifest as one bundle at ``out``.

    ``tables`` maps names to source DataFrames: the 15 built-ins plus any
    table a custom query reads. ``custom`` maps extra table names to site SQL
    over bare table names. ``count_basis="source"`` reports each table's
    source rows (after any cohort restriction); ``"written"`` reports the rows
    each file received, which differs only for a custom query that filters.
    ``shift`` moves each person's dates by an offset of their own, and the
    manifest says so. A custom table with dates that cannot be moved is refused before any write.
    ``on_table_written`` is called with each table's name and rows as it
    completes. Returns one row per file written with its data rows.
    """
    if layout not in (SINGLE, PARTS):
        raise ValueError(f"unknown layout {layout!r}")
    if count_basis not in ("source", "written"):
        raise ValueError(f"unknown count basis {count_basis!r}")
    pin_utc(spark)
    fs = HadoopFS(spark, out)
    out = fs.qualify(out)
    if fs.exists(out) and not overwrite:
        raise OutputExistsError(out)
    if layout == SINGLE:
        require_joinable(fs)
    checked = check_custom_tables(custom or {})
    check_sources(tables)

    sources = dict(tables)
    if cohort is not None:
        if not isinstance(cohort, Cohort):
            cohort = materialize_cohort(spark, cohort)
        sources = restrict_tables(sources, cohort)
    extracts = extract_tables(spark, sources, checked, lenient)
    if shift is not None:
        for name in checked:
            check_shiftable(extracts[name], name)
        extracts = {name: shift_dates(ext, shift) for name, ext in extracts.items()}
        site = replace(site, shift_date_yn="Y", max_num_shift_days=str(shift.most_days))

    run_id = uuid.uuid4().hex[:12]
    staging = _staging_path(out, run_id)
    fs.mkdirs(f"{staging}/DATAFILES")

    group = f"cdmbundle-export-{run_id}"

    def write_one(name: str) -> int:
        # Tag this thread's jobs so a failed run can cancel the writes still in flight.
        spark.sparkContext.setJobGroup(group, f"export {name}", interruptOnCancel=True)
        ext = extracts[name]
        if layout == SINGLE:
            rows = write_single_file(ext, f"{staging}/{table_file(name)}", TABLE)
        else:
            rows = write_parts(
                ext,
                f"{staging}/DATAFILES/{name.upper()}",
                f"{staging}/DATAFILES/{name.upper()}.header",
                TABLE,
            )
        if on_table_written is not None:
            on_table_written(name, rows)
        return rows

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        futures = {name: pool.submit(write_one, name) for name in extracts}
        try:
            # A failed table ends the run at once, whichever is still being written.
            for future in wait(futures.values(), return_when=FIRST_EXCEPTION).done:
                future.result()
            written = {name: future.result() for name, future in futures.items()}
        except BaseException:
            for f in futures.values():
                f.cancel()
            spark.sparkContext.cancelJobGroup(group)
            wait(futures.values())
            fs.delete(staging)
            raise

    counts = dict(written)
    if count_basis == "source":
        for name in checked:
            if name in sources:
                counts[name] = sources[name].count()
    counts_rows = write_report(
        counts_frame(spark, counts), f"{staging}/DATA_COUNTS.csv", REPORT, order_by="table_name"
    )
    manifest_rows = write_report(
        manifest_for_file(manifest(meta, site, run_date)), f"{staging}/MANIFEST.csv", REPORT
    )

    if fs.exists(out):
        # overwrite=True: keep the previous bundle aside rather than deleting it.
        fs.rename(out, _staging_path(out, run_id).replace(".staging-", ".replaced-"))
    _publish(fs, staging, out)

    files = [("MANIFEST.csv", manifest_rows), ("DATA_COUNTS.csv", counts_rows)]
    files += [(table_file(name, layout), rows) for name, rows in written.items()]
    return spark.createDataFrame(files, "file string, row_count bigint")


def _publish(fs: HadoopFS, staging: str, out: str) -> None:
    """Make a complete staged bundle visible at ``out``.

    On HDFS and POSIX disks one folder rename does it atomically. Object
    stores rename by copying, so there each file is moved on its own and the
    manifest last: a reader who waits for MANIFEST.csv never sees a partial
    bundle. The emptied staging folder, made by this run, is removed.
    """
    if fs.scheme in ("file", "hdfs"):
        fs.rename(staging, out)
        return
    root = staging.rstrip("/") + "/"
    files = [e.path for e in fs.list_recursive(staging)]
    manifest_last = sorted(files, key=lambda p: p.endswith("/MANIFEST.csv"))
    fs.mkdirs(out)
    for path in manifest_last:
        target = f"{out.rstrip('/')}/{path[len(root):]}"
        fs.mkdirs(target.rpartition("/")[0])
        fs.rename(path, target)
    fs.delete(staging)


def bundle_files(spark: SparkSession, out: str) -> DataFrame:
    """Every file in a bundle folder, hidden ones included, with its size in bytes."""
    fs = HadoopFS(spark, out)
    root = fs.qualify(out).rstrip("/") + "/"
    rows = [(e.path[len(root):] if e.path.startswith(root) else e.path, e.size) for e in fs.list_recursive(out)]
    return spark.createDataFrame(rows, "file string, bytes bigint").orderBy(F.col("file"))
