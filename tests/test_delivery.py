"""Single files from one run of the query, stores that cannot join, whole-object delivery and comparing bundles."""

import os

import pytest

from cdmbundle.plans.bundle import PARTS, export_bundle
from cdmbundle.sinks.files import write_delimited, write_single_file
from cdmbundle.sinks.fs import HadoopFS
from cdmbundle.sinks.objects import deliver_objects, put_lines
from cdmbundle.sources.tables import Source, scan_table
from tests.conftest import local
from tests.test_bundle import SITE, meta, tables  # noqa: F401


def _folder_store(folder):
    """Parts wait in a folder beside the store; a part's tag names the task that sent it."""
    waiting = f"{folder}-waiting"
    os.makedirs(folder, exist_ok=True)

    class Store:
        def begin(self, name):
            os.makedirs(f"{waiting}/{name}")
            return "upload"

        def send(self, name, upload, number, data):
            from pyspark import TaskContext

            with open(f"{waiting}/{name}/{number}", "wb") as f:
                f.write(data)
            task = TaskContext.get()
            return f"{task.stageId()}.{task.partitionId()}" if task else "driver"

        def finish(self, name, upload, parts):
            self.parts = parts
            os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
            with open(f"{folder}/{name}", "wb") as f:
                for number, _ in parts:
                    with open(f"{waiting}/{name}/{number}", "rb") as part:
                        f.write(part.read())

        def drop(self, name, upload):
            self.dropped = name

    return Store()


def _stages(spark, group, work):
    spark.sparkContext.setJobGroup(group, group)
    work()
    tracker = spark.sparkContext.statusTracker()
    return len({s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds})


def test_single_file_runs_a_shuffle_once(spark, scratch):
    def joined():
        left, right = spark.range(1000), spark.range(500).selectExpr("id", "id * 2 AS twice")
        return left.repartition(3).join(right.hint("merge"), "id")

    parts = _stages(spark, f"{scratch}-a", lambda: write_delimited(joined(), f"{scratch}-parts"))
    single = _stages(spark, f"{scratch}-b", lambda: write_single_file(joined(), f"{scratch}.csv"))
    # joining the parts takes a copy job of its own, but the shuffles of the query run once
    assert single <= parts + 4
    with open(local(f"{scratch}.csv")) as f:
        assert len(f.readlines()) == 501


def test_a_store_that_cannot_join_is_refused_before_any_write(spark, tables, meta, scratch, monkeypatch):
    monkeypatch.setattr(HadoopFS, "can_join", lambda self: False)
    with pytest.raises(NotImplementedError, match="parts"):
        export_bundle(spark, tables, meta, SITE, scratch)
    with pytest.raises(NotImplementedError):
        write_single_file(spark.range(3), f"{scratch}.csv")
    beside = os.path.dirname(local(scratch))
    assert not [name for name in os.listdir(beside) if os.path.basename(scratch) in name]


def test_delivered_objects_equal_the_single_files(spark, tables, meta, scratch, tmp_path):
    export_bundle(spark, tables, meta, SITE, f"{scratch}-single")
    export_bundle(spark, tables, meta, SITE, f"{scratch}-parts", layout=PARTS)
    counts = {r.file: r.row_count for r in deliver_objects(spark, f"{scratch}-parts", _folder_store(str(tmp_path / "store"))).collect()}
    stored = {os.path.relpath(os.path.join(d, f), tmp_path / "store") for d, _, files in os.walk(tmp_path / "store") for f in files}
    assert stored == set(counts) and len(stored) == 17 and counts["MANIFEST.csv"] == 1
    for name in stored:
        with open(tmp_path / "store" / name, "rb") as got, open(f"{local(scratch)}-single/{name}", "rb") as want:
            got, want = got.read(), want.read()
        assert got.split(b"\n", 1)[0] == want.split(b"\n", 1)[0]
        # records in any order; the outer quotes of the first and last one aside
        records = [sorted(r.strip(b'"\n') for r in text.split(b"\n", 1)[1].split(b'"\n"')) for text in (got, want)]
        assert records[0] == records[1]


def test_many_tasks_upload_one_object(spark, scratch, tmp_path):
    rows = spark.range(0, 4000, 1, 6).selectExpr("concat(id, '|é', repeat('x', cast(id % 50 as int))) AS line", "id")
    rows.where("id > 100 AND id NOT BETWEEN 700 AND 1300").select("line").write.text(scratch)
    lines = spark.read.text(scratch).selectExpr("value AS line").repartition(6, "line")
    want = sorted(r.line for r in lines.collect())
    store = _folder_store(str(tmp_path / "store"))
    for number, (part, least) in enumerate([(5000, 1000), (1 << 20, 1000), (5000, 15_000), (1 << 20, 1 << 20)]):
        assert put_lines(lines, f"{number}.csv", store, '"a"', part, least) == len(want)
        got = (tmp_path / "store" / f"{number}.csv").read_text().splitlines()
        assert got[0] == '"a"' and sorted(got[1:]) == want
        sizes = [os.path.getsize(f"{tmp_path}/store-waiting/{number}.csv/{n}") for n, _ in store.parts]
        assert all(size >= least for size in sizes[:-1]) and max(sizes) < 2 * max(part, least) + 10
        assert len({tag for _, tag in store.parts}) >= (6 if least == 1000 else 1)


def test_a_failed_upload_leaves_no_object_and_an_empty_table_its_header(spark, tmp_path):
    store = _folder_store(str(tmp_path / "store"))
    broken = spark.range(5).selectExpr("IF(id = 3, raise_error('lost'), 'x') AS line")
    with pytest.raises(Exception, match="lost"):
        put_lines(broken, "T.csv", store, '"a"')
    moving = spark.range(9).selectExpr("repeat('x', cast(reflect('java.lang.System', 'nanoTime') % 1000000 as int)) AS line")
    with pytest.raises(Exception, match="expected"):
        put_lines(moving, "U.csv", store, '"a"')
    assert not os.listdir(tmp_path / "store") and store.dropped == "U.csv"
    assert put_lines(spark.createDataFrame([], "line string"), "E.csv", store, '"a"') == 0
    assert (tmp_path / "store" / "E.csv").read_text() == '"a"\n'


def test_tables_are_read_through_a_connector_option(spark):
    from pyspark.sql.datasource import DataSource, DataSourceReader

    class Rows(DataSourceReader):
        def read(self, partition):
            yield from [(1, "a"), (2, None)]

    class Warehouse(DataSource):
        @classmethod
        def name(cls):
            return "test_warehouse"

        def schema(self):
            if self.options["table"] != "clinical.person":
                raise LookupError("unknown table " + self.options["table"])
            return "person_id long, city string"

        def reader(self, schema):
            return Rows()

    spark.dataSource.register(Warehouse)
    source = Source("clinical", "test_warehouse", table_option="table")
    assert scan_table(spark, source, "person").count() == 2
    with pytest.raises(Exception, match="unknown table clinical.visit"):
        scan_table(spark, source, "visit")
