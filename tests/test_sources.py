"""Loading tables by namespace and name."""

import os

import pytest

from pyspark.sql import functions as F

from cdmbundle.sources.tables import KeyRanges, Source, TableNotFoundError, _in_ranges, key_conditions, scan_table, scan_tables


def test_parquet_table_is_loaded_as_stored(spark, sf001):
    df = scan_table(spark, Source(sf001), "measurement")
    raw = spark.read.parquet(os.path.join(sf001, "measurement.parquet"))
    assert df.schema == raw.schema and df.count() == raw.count()
    assert dict(df.dtypes)["measurement_datetime"] == "timestamp_ntz"


def test_missing_table_is_an_error(spark, sf001):
    with pytest.raises(TableNotFoundError):
        scan_table(spark, Source(sf001), "no_such_table")
    assert list(scan_tables(spark, Source(sf001), ["person", "no_such_table"], missing_ok=True)) == ["person"]


def test_catalog_and_other_formats(spark, scratch):
    spark.range(3).createOrReplaceTempView("catalog_probe")
    assert scan_table(spark, Source("", format="catalog"), "catalog_probe").count() == 3
    with pytest.raises(TableNotFoundError):
        scan_table(spark, Source("", format="catalog"), "catalog_probe_missing")
    spark.range(4).write.json(f"{scratch}/events_json")
    src = Source(scratch, format="json", path_template="{namespace}/{name}_json")
    assert scan_table(spark, src, "events").count() == 4


def test_connector_tables_are_read_in_even_key_ranges(spark):
    """A skewed first key, a value with a third of all rows, and NULL keys."""
    from pyspark.sql.datasource import DataSource, DataSourceReader

    class Rows(DataSourceReader):
        def read(self, partition):
            for i in range(12_000):
                yield (7 if i % 3 == 0 else None if i % 10 == 1 else int(1.001**i), i if i % 100 else None)

    class OneTask(DataSource):
        @classmethod
        def name(cls):
            return "one_task"

        def schema(self):
            return "person_id long, event_id long"

        def reader(self, schema):
            return Rows()

    spark.dataSource.register(OneTask)
    plain = scan_table(spark, Source("db", "one_task", table_option="table"), "events")
    assert plain.rdd.getNumPartitions() == 1
    source = Source("db", "one_task", table_option="table", ranges={"events": KeyRanges(("person_id", "event_id"), 12)})
    events = scan_table(spark, source, "events")
    assert sorted(map(repr, events.collect())) == sorted(map(repr, plain.collect()))
    sizes = [r["count"] for r in events.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 2 * 12_000 / 12 and len(sizes) >= 12
    with pytest.raises(TypeError, match="name"):
        _in_ranges(spark.createDataFrame([("a",)], "name string"), None, KeyRanges(("name",)))


@pytest.mark.parametrize("keys", [[], [(None, 1)], [(3, None)] * 50, [(i % 4, i) for i in range(40)]])
def test_every_row_meets_one_key_condition(spark, keys):
    rows = spark.createDataFrame([(a, b) for a in (None, *range(-1, 6)) for b in (None, *range(-1, 42, 3))], "a long, b long")
    conditions = key_conditions(keys, ("a", "b"), 7)
    met = rows.select(sum((F.coalesce(c, F.lit(False)).cast("int") for c in conditions), F.lit(0)).alias("met"))
    assert met.where("met <> 1").count() == 0
