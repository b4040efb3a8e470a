"""Check suites with broken checks, and histories built snapshot by snapshot or at once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from stratalake.operators.sampling import number_repeats
from stratalake.plans import customer_history, rental_checks, sales_reports
from stratalake.sources.tables import read_table
from stratalake.streaming.history import SnapshotHistory
from stratalake.streaming.versioned import VersionedTable
from tests.compare import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rental_suite_and_customer_history_equal_sql(spark, duck_views, scale):
    from tests.conftest import data_dir
    folder = data_dir(scale)
    con = duck_views(folder)
    assert_same(rental_checks.rental_quality_suite_from_raw(spark, folder), con, rental_checks.RENTAL_QUALITY_SUITE_SQL)
    assert_same(customer_history.customer_history_versions_from_raw(spark, folder), con,
                customer_history.CUSTOMER_HISTORY_VERSIONS_SQL)


def test_history_is_the_same_one_by_one_or_at_once(spark, tmp_path):
    day = lambda n: dt.date(2024, 1, n)
    snapshots = {  # made up: records that change, vanish, return, and hold nulls; one snapshot is empty
        1: [(1, "a", None), (2, "b", "x")], 3: [(1, "a", None), (2, "b", None)], 4: [(2, "b", None), (3, None, None)],
        7: [], 9: [(1, "a", None), (3, None, None)]}
    rows = spark.createDataFrame([(day(d), *r) for d, rs in snapshots.items() for r in rs], "snapshot date, id int, a string, b string")
    dates = spark.createDataFrame([(day(d),) for d in snapshots], "snapshot date")
    make = lambda name: SnapshotHistory(spark, str(tmp_path / name), ["id"], ["a", "b"])
    once, single = make("once"), make("single")
    assert once.read() is None
    once.load(rows, dates)
    for d in snapshots:
        assert single.add(rows.where(F.col("snapshot") == day(d)), day(d))
    want = sorted([(1, "a", None, day(1), day(4), False), (1, "a", None, day(9), None, True), (2, "b", "x", day(1), day(3), False),
                   (2, "b", None, day(3), day(7), False), (3, None, None, day(4), day(7), False), (3, None, None, day(9), None, True)], key=repr)
    for history in (once, single):
        assert sorted(map(tuple, history.read().collect()), key=repr) == want
        assert not history.add(rows.where(F.col("snapshot") == day(9)), day(9))
        assert history.read().count() == len(want)
        with pytest.raises(ValueError):
            history.add(rows, day(2))


def test_history_works_each_snapshot_out_once(spark, tmp_path):
    worked_out = spark.sparkContext.accumulator(0)

    def counted(day, records):
        def one(r):
            worked_out.add(1)
            return (dt.date(2024, 1, day), *r)
        return spark.createDataFrame(spark.sparkContext.parallelize(records, 1).map(one), "snapshot date, id int, a string")

    history = SnapshotHistory(spark, str(tmp_path), ["id"], ["a"])  # made up, with a record that lacks its id
    history.load(counted(1, [(1, "x"), (2, None), (None, "y")]), spark.createDataFrame([(dt.date(2024, 1, 1),)], "snapshot date"))
    assert worked_out.value == 3
    assert history.add(counted(2, [(1, "z"), (2, None), (None, "y"), (4, "w")]), dt.date(2024, 1, 2))
    assert worked_out.value == 7
    got = {(r.id, r.a, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.read().collect()}
    assert got == {(1, "x", 1, 2), (1, "z", 2, None), (2, None, 1, None), (None, "y", 1, None), (4, "w", 2, None)}


def test_keyed_table_keeps_its_rows_under_another_bucket_count(spark, tmp_path):
    rows = spark.range(100).select("id", F.lit(0).alias("v"))
    VersionedTable(spark, str(tmp_path), ["id"], buckets=4).commit(rows, 0)
    table = VersionedTable(spark, str(tmp_path), ["id"], buckets=7)
    new = rows.where("id < 10").withColumn("v", F.lit(1))
    table.rewrite(1, new, lambda old: old.join(new, "id", "left_anti").unionByName(new))
    assert table.read().groupBy("v").count().orderBy("v").collect() == [(0, 90), (1, 10)]


def test_samples_do_not_depend_on_files(spark, tmp_path):
    from tests.conftest import data_dir
    raw = read_table(spark, data_dir("sf0.001"), "sales_raw")
    raw.repartition(5).write.parquet(str(tmp_path / "sales_raw.parquet"))
    for sample in (sales_reports.sales_sample_fraction_from_raw, sales_reports.sales_stratified_sample_from_raw):
        first, second = sample(spark, data_dir("sf0.001")), sample(spark, str(tmp_path))
        assert first.count() > 0 and first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
    repeats = spark.createDataFrame([(1, None)] * 7 + [(2, "x")], "k int, `a.b` string")
    assert sorted(r["_repeat"] for r in number_repeats(repeats, block=3).where("k = 1").collect()) == list(range(1, 8))
