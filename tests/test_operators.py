"""Golden vectors and edge cases of the general operators, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from stratalake.functions import scalar
from stratalake.functions.dates import whole_years_between
from stratalake.operators import reshape, udfs
from stratalake.operators.relational import deduplicate, latest_per_key, union_relations, upsert_by_key


def test_scalar_golden(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None), (3, 2, 1)], "a int, b int, c int")
    got = df.select(scalar.safe_add("a", "b", "c"), scalar.safe_subtract("a", "b", "c")).collect()
    assert [tuple(r) for r in got] == [(4, -2), (0, 0), (6, 0)]
    div = spark.createDataFrame([(6, 0), (10, 5)], "n int, d int").select(scalar.safe_divide("n", "d")).collect()
    assert [r[0] for r in div] == [None, 2.0]
    wb = spark.createDataFrame([(190000.0,), (399999.99,), (400000.0,), (610000.0,)], "x double")
    assert [r[0] for r in wb.select(scalar.width_bucket("x", 200000, 600000, 4)).collect()] == [0, 2, 3, 5]
    key = spark.createDataFrame([("a", "b", "c")], "x string, y string, z string")
    assert key.select(scalar.surrogate_key("x", "y", "z")).first()[0] == "7b193b3d33184464106f41ddf733783b"
    geo = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    km, mi = geo.select(scalar.haversine_distance("a", "b", "c", "d", "km"),
                        scalar.haversine_distance("a", "b", "c", "d", "mi")).first()
    assert round(km) == 430 and round(mi) == 267


def test_age_in_completed_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2021, 2, 28)),
                                (dt.date(2000, 2, 29), dt.date(2021, 3, 1)),
                                (dt.date(2001, 9, 10), dt.date(2022, 9, 9)),
                                (dt.date(2001, 9, 10), dt.date(2022, 9, 10))], "b date, p date")
    assert [r[0] for r in df.select(whole_years_between("b", "p")).collect()] == [20, 21, 20, 21]


def test_reshape_golden(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("S", "blue's"), ("M", "red")], "size string, color string")
    got = {r.size: (r.red, r.blue) for r in reshape.pivot(df, "size", "color", ["red", "blue"]).collect()}
    assert got == {"S": (1, 1), "M": (1, 0)}
    wide = spark.createDataFrame([(1, True, None, 2.5)], "id int, a boolean, b string, c double")
    long = reshape.unpivot(wide, exclude=["id"]).collect()
    assert [(r.field_name, r.value) for r in long] == [("a", "true"), ("b", None), ("c", "2.5")]
    assert reshape.date_spine(spark, "day", "2018-01-01", "2018-01-10").count() == 9
    assert [r[0] for r in reshape.generate_series(spark, 3).collect()] == [1, 2, 3]


def test_dedup_and_union(spark):
    df = spark.createDataFrame([(1, "play", 1), (1, "play", 2), (None, "x", 1)], "user_id int, event string, version int")
    got = sorted(tuple(r) for r in deduplicate(df, "user_id", [F.col("version").desc()]).collect()
                 if r.user_id is not None)
    assert got == [(1, "play", 2)]
    assert deduplicate(df, "user_id", [F.col("version").desc()]).where("user_id is null").count() == 1
    latest = latest_per_key(df, "user_id", ["version"])
    assert sorted(tuple(r) for r in latest.collect() if r[0] == 1) == [(1, 2, "play")]
    a = spark.createDataFrame([(1, "x", "pi")], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(2, "red", 7)], "id int, favorite_color string, favorite_number int")
    u = union_relations([a, b], ["a", "b"], "_src")
    assert u.columns == ["_src", "id", "name", "favorite_number", "favorite_color"]
    assert [r.favorite_number for r in u.orderBy("id").collect()] == ["pi", "7"]
    up = upsert_by_key(df.where("user_id = 1"), spark.createDataFrame([(1, "stop", 3)], df.schema), "user_id", ["version"])
    assert [tuple(r) for r in up.collect()] == [(1, 3, "stop")]


def test_udf_helpers(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), (None, 4)], "k string, v long")
    doubled = udfs.map_rows(df, lambda s: s * 2, "v", "w", "long")
    assert sorted(r.w for r in doubled.collect()) == [2, 4, 6, 8]
    assert udfs.filter_rows(df, lambda s: s > 2, "v").count() == 2
    words = spark.createDataFrame([("a b",), ("c",)], "line string")
    flat = udfs.flat_map(words, lambda pdf: pdf.assign(word=pdf.line.str.split(" ")).explode("word")[["word"]],
                         "word string")
    assert sorted(r.word for r in flat.collect()) == ["a", "b", "c"]
    sums = udfs.reduce_by_key(df.repartition(3), ["k"], "v", lambda a, b: a + b, "long")
    assert sorted((r.k or "", r.v) for r in sums.collect()) == [("", 4), ("a", 4), ("b", 2)]
    total = udfs.reduce_by_key(df, [], "v", max, "long").first()[0]
    assert total == 4
    assert udfs.transform_chain(df, lambda d: d.where("v > 1"), lambda d: d.select("v")).count() == 3
    assert udfs.sql_over_frames(spark, "select count(*) from t where k = 'a'", t=df).first()[0] == 2


def test_stream_upsert_generic(spark):
    from stratalake.streaming.upsert import stream_upsert
    base = tempfile.mkdtemp(prefix="upsert-")
    rows = spark.createDataFrame([("r1", 1, 5.0), ("r2", 2, 1.0), ("r1", 3, 7.0), ("r1", 2, 9.0)],
                                 "id string, seq int, value double")
    for i, part in enumerate(rows.randomSplit([1.0, 1.0], seed=3)):
        part.coalesce(1).write.mode("overwrite").parquet(f"{base}/in/p{i}")
    stream = (spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(f"{base}/in"))
    table = stream_upsert(stream, f"{base}/t", f"{base}/ck", ["id"], ["seq"])
    got = sorted((r.id, r.seq, r.value) for r in table.read().collect())
    assert got == [("r1", 3, 7.0), ("r2", 2, 1.0)]


def test_unpartitioned_neighbours_match_window(spark):
    from pyspark.sql import Window

    from stratalake.operators.ordering import neighbours
    rows = [(i, (i * 37) % 101, None if i % 13 == 0 else i % 7) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, lo long, x long")
    got = neighbours(df, [F.col("lo").asc(), F.col("id").asc()], "lo", rows_per_partition=40)
    w = Window.orderBy("lo", "id")
    want = df.withColumn("_prev", F.lag("lo").over(w)).withColumn("_next", F.lead("lo").over(w))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.select(*got.columns).collect()))


def test_global_index_with_a_hot_value(spark):
    from stratalake.operators.ordering import global_index
    # A third of the rows share one value; positions must still be a permutation that
    # follows the value order.
    rows = [(i, 7 if i % 3 == 0 else i % 50) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = global_index(df, [F.col("v").asc()], "pos", rows_per_partition=60).collect()
    assert sorted(r.pos for r in got) == list(range(900))
    by_pos = sorted(got, key=lambda r: r.pos)
    assert [r.v for r in by_pos] == sorted(v for _, v in rows)


def test_exact_quantiles_in_one_or_many_ranges(spark):
    import numpy as np
    from stratalake.operators.stats import quantiles_exact
    rng = np.random.default_rng(1)
    rows = [(k, float(v)) for k in ("a", "b", None) for v in rng.normal(size=37).round(1)]
    rows += [("one", 4.0), ("none", None), ("a", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs, names = [0.0, 0.25, 0.5, 0.9, 1.0], ["p0", "p25", "p50", "p90", "p100"]
    for rows_per_partition in (2_000_000, 20):
        got = {r.k: r[1:] for r in quantiles_exact(df, "v", probs, names, "k", rows_per_partition).collect()}
        assert got["none"] == (None,) * 5 and len(got) == 5
        for k in ("a", "b", None, "one"):
            want = np.quantile([v for g, v in rows if g == k and v is not None], probs)
            assert np.allclose(got[k], want)
    assert quantiles_exact(df.limit(0), "v", [0.5], ["m"]).collect()[0].m is None


def test_quantile_bins_of_many_columns_equal_ntile(spark):
    import random
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from stratalake.operators.features import bins_quantile_many
    rng = random.Random(3)
    rows = [(i, rng.choice([1.0, 1.0, 2.5, 3.0, None]), rng.random(), 7.0, None, float(i) if i < 3 else None) for i in range(103)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double, e double")
    names = ["a", "b", "c", "d", "e"]
    for k, rows_per_partition in ((5, 2_000_000), (4, 25)):
        got = bins_quantile_many(df, names, k, "id", [f"{x}_bin" for x in names], rows_per_partition).orderBy("id").collect()
        for x in names:
            want = df.where(F.col(x).isNotNull()).withColumn("bin", F.ntile(k).over(Window.orderBy(x, "id"))).collect()
            assert {r.id: r[f"{x}_bin"] for r in got if r[f"{x}_bin"] is not None} == {r.id: r.bin for r in want}
