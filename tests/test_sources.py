"""Readers and writers on small files the tests write into fresh folders."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stratalake.sources import delimited, files, lake


def _tmp():
    return tempfile.mkdtemp(prefix="sources-")


def test_json_array_files(spark):
    d = _tmp()
    with open(f"{d}/a.json", "w") as fh:
        json.dump([{"client": "1", "price": 5}, {"client": "2", "price": 7}], fh)
    with open(f"{d}/b.json", "w") as fh:
        json.dump({"client": "3", "price": 9}, fh)  # an object, not an array: skipped
    with open(f"{d}/c.json", "w") as fh:
        fh.write('[{"client": "4", ')  # a broken file: skipped
    with open(f"{d}/d.txt", "w") as fh:
        fh.write("[]")
    got = files.scan_json_array_dir(spark, d, "client string, price long").collect()
    assert sorted((r.client, r.price) for r in got) == [("1", 5), ("2", 7)]
    with pytest.raises(AnalysisException):
        files.scan_json_array_dir(spark, f"{d}/missing", "client string").collect()


def test_csv_readers(spark):
    d = _tmp()
    with open(f"{d}/x.csv", "w") as fh:
        fh.write("id,when,name\n1,2024-01-02, Ann \n x2 ,2024-13-01,\n")
    inferred = files.scan_csv_infer(spark, d)
    assert inferred.count() == 2
    typed = files.scan_csv_typed(spark, d, "id bigint, when date, name string").collect()
    assert [tuple(r) for r in typed] == [(1, dt.date(2024, 1, 2), " Ann "),
                                         (None, None, None)]
    declared = files.scan_csv_schema(spark, d, "n bigint, w date, s string").collect()
    assert declared[0].n == 1 and declared[1].n is None


def test_partitioned_json_and_avro(spark):
    d = _tmp()
    rows = spark.createDataFrame([("2024-01-01", "a"), ("2024-01-02", "b")], "day string, v string")
    files.sink_json_partition(rows, f"{d}/raw", "day")
    files.sink_json_partition(spark.createDataFrame([("2024-01-02", "c")], rows.schema), f"{d}/raw", "day")
    files.sink_json_partition(spark.createDataFrame([], rows.schema), f"{d}/raw", "day")
    back = spark.read.schema("v string, day string").json(f"{d}/raw")
    assert sorted((r.day, r.v) for r in back.collect()) == [("2024-01-01", "a"), ("2024-01-02", "c")]
    avro = files.json_to_avro(spark, f"{d}/raw/day=2024-01-01", f"{d}/stg", "v string")
    assert [r.v for r in avro.collect()] == ["a"]
    with pytest.raises((FileNotFoundError, ValueError)):
        files.json_to_avro(spark, f"{d}/raw/day=2030-01-01", f"{d}/stg", "v string")
    assert [r.v for r in spark.read.format(files.AVRO_FORMAT).load(f"{d}/stg").collect()] == ["a"]


def test_export_and_materialize(spark):
    d = _tmp()
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    out = files.table_to_parquet(df, f"{d}/export", 4)
    assert len([f for f in os.listdir(f"{d}/export") if f.endswith(".parquet")]) == 4
    assert out.count() == 100
    view = files.materialize(df, "numbers_view", "view")
    assert spark.sql("select count(*) from numbers_view").first()[0] == 100
    assert view.count() == 100


def test_delimited_short_and_long_lines(spark):
    d = _tmp()
    with open(f"{d}/f.txt", "w") as fh:
        fh.write("a|b|c\n1|2|3\n4|5\n6|7|8|9\n||\n")
    loaded = delimited.load_delimited(spark, f"{d}/f.txt", ["a", "b", "c"], f"{d}/t", f"{d}/r",
                                      max_errors=1)
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(
        [("1", "2", "3"), ("4", "5", None), (None, None, None)], key=repr)
    assert spark.read.parquet(f"{d}/r").count() == 1
    with pytest.raises(ValueError):
        delimited.load_delimited(spark, f"{d}/f.txt", ["a", "b", "c"], f"{d}/t2", f"{d}/r2",
                                 max_errors=0)


def test_layer_and_shards(spark):
    d = _tmp()
    a = spark.createDataFrame([(1, "2024-01-01")], "v long, day string")
    b = spark.createDataFrame([(2, "2024-01-02", "web")], "v long, day string, channel string")
    a.write.partitionBy("day").parquet(f"{d}/layer")
    b.write.mode("append").partitionBy("day").parquet(f"{d}/layer")
    a.write.parquet(f"{d}/layer/_staging")
    got = lake.read_layer(spark, f"{d}/layer").select("v", "channel").collect()
    assert sorted((r.v, r.channel) for r in got) == [(1, None), (2, "web")]
    spark.range(2).createOrReplaceTempView("events_2024_a")
    spark.range(3).createOrReplaceTempView("EVENTS_2024_b")
    spark.range(5).createOrReplaceTempView("events_2023_a")
    u = lake.union_by_pattern(spark, "events_2024%", exclude="%_b")
    assert u.count() == 2 and set(r.source_table for r in u.collect()) == {"events_2024_a"}
    assert lake.union_by_pattern(spark, "EVENTS_2024_%").count() == 5


class _Flaky:
    """A made-up API for the test: pages of two records, one date answers 500."""

    def fetch(self, date, page):
        if date == "bad":
            return 500, None
        if page > 2:
            return 404, None
        return 200, [{"client": f"{date}-{page}-{i}", "purchase_date": date, "product": "TV",
                      "price": 10} for i in range(2)]


class _BrokenSecondPage:
    """Made-up API: date d2 fails at its second page once ``broken``."""

    def __init__(self, price: str, broken: bool):
        self.price, self.broken = price, broken

    def fetch(self, date, page):
        if self.broken and date == "d2" and page == 2:
            return 500, None
        return (200, [{"client": "1", "price": self.price}]) if page <= 2 else (404, None)


def test_a_sales_folder_counts_once(spark, tmp_path):
    from stratalake.streaming.sales_folders import run_sales_folder_stream

    def deliver(names):  # made-up sales, one to a file
        for day in ("2022-09-01", "2022-09-02"):
            folder = tmp_path / "raw" / f"folder_date={day}"
            folder.mkdir(parents=True, exist_ok=True)
            for client, name in enumerate(names, 1):
                (folder / name).write_text(f"CustomerId,PurchaseDate,Product,Price\n{client},{day},TV,10$\n")

    def clients(checkpoint, files):
        sink = run_sales_folder_stream(spark, str(tmp_path / "raw"), str(tmp_path / "lake"),
                                       str(tmp_path / checkpoint), max_files_per_trigger=files)
        assert sink.rejects().count() == 0
        return sorted((str(r.purchase_date), r.client_id) for r in sink.silver().collect())

    deliver(["a.csv", "b.csv"])
    want = [(day, client) for day in ("2022-09-01", "2022-09-02") for client in (1, 2)]
    assert clients("first", 1) == want  # a folder spread over several batches
    deliver(["c.csv", "d.csv"])
    assert clients("first", 3) == want
    assert clients("lost", 8) == want


def test_command_line_job(spark):
    from stratalake.__main__ import main
    from tests.conftest import data_dir
    out = _tmp() + "/films"
    main(["plans.rentals.films_per_category_from_raw", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["category", "film_count"]


class _SlowSecondDate:
    def fetch(self, date, page):
        if date == "d2":
            raise TimeoutError("no answer")
        return (200, [{"client": date}]) if page == 1 else (404, None)
