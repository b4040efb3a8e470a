"""Flower feature mart, imputers, transforms and training: reference SQL and laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stratalake.operators import features as FE
from stratalake.plans import flowers as P
from stratalake.sources.tables import read_table
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "impute_numerical": (P.flower_impute_numerical_from_raw, P.FLOWER_IMPUTE_NUMERICAL_SQL),
    "impute_categorical": (P.flower_impute_categorical_from_raw, P.FLOWER_IMPUTE_CATEGORICAL_SQL),
    "power": (P.flower_power_features_from_raw, P.FLOWER_POWER_FEATURES_SQL),
    "long": (P.flower_measures_long_from_raw, P.FLOWER_MEASURES_LONG_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_against_reference_sql(spark, duck_views, scale, name):
    fn, sql = CASES[name]
    folder = data_dir(scale)
    assert_same(fn(spark, folder), duck_views(folder), sql)


@pytest.mark.parametrize("rows_per_partition", [50_000, 700])
def test_feature_mart_matches_reference(spark, duck_views, rows_per_partition):
    folder = data_dir("odd")
    df = read_table(spark, folder, "flower_measures")
    mart = P.feature_mart(df, rows_per_partition=rows_per_partition)
    assert len(mart.columns) == 55
    assert_same(mart, duck_views(folder), P.FLOWER_FEATURE_MART_SQL)


def test_golden_bins_and_scalers(spark):
    vals = [1, 1, 1, 2, 2, 2, 2, 3, 4, 4, 5, 7, 8, 9, 9, 9, 9, 9]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "id long, x double")
    binned = FE.bins_quantile(df, "x", 5, "id", "qb", rows_per_partition=4)
    sizes = sorted(binned.groupBy("qb").count().collect())
    assert [r["count"] for r in sizes] == [4, 4, 4, 3, 3]
    stats = FE.collect_stats(FE.fit_numeric_stats(df, ["x"]))
    uni = {r.x: r.b for r in df.select("x", FE.bins_uniform("x", stats, "x", 5).alias("b")).collect()}
    assert uni == {1: 1, 2: 1, 3: 2, 4: 2, 5: 3, 7: 4, 8: 4, 9: 5}
    std = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 3, 3, 4, 5, 7]], "x double")
    s2 = FE.collect_stats(FE.fit_numeric_stats(std, ["x"]))
    z = [round(r[0], 2) for r in std.select(FE.standardize("x", s2, "x")).collect()]
    assert z == [-1.35, -0.81, -0.27, -0.27, -0.27, 0.27, 0.81, 1.89]
    robust = spark.createDataFrame([(float(v),) for v in
                                    [-2, -1, 0, 1, 2, 3, 4, 4, 5, 5, 5, 6, 6, 7, 8, 9, 10, 11, 12]], "x double")
    s3 = FE.collect_stats(FE.fit_numeric_stats(robust, ["x"]))
    got = [r[0] for r in robust.select(FE.scale_robust("x", s3, "x"), "x").collect()]
    want = [(v - 5) / 5 for v in [-2, -1, 0, 1, 2, 3, 4, 4, 5, 5, 5, 6, 6, 7, 8, 9, 10, 11, 12]]
    assert all(abs(a - b) < 1e-9 for a, b in zip(got, want))


def test_golden_binarize(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 3, 4, 4, 5, 6, 7, 7, 8, 9]], "x double")
    zeros = df.where(FE.binarize("x", FE.binarize_cutoff(df, "x", 5, "value"), ">=") == 0).count()
    assert zeros == 4
    cut = FE.binarize_cutoff(df, "x", 0.2, "percentile")
    assert df.where(FE.binarize("x", cut, ">") == 0).count() == 2


def test_golden_encoders(spark):
    df = spark.createDataFrame([("cat",), ("dog",), ("cat",), (None,), ("bear",), ("frog",)], "v string")
    codes = {r.v: r.c for r in FE.encode_label(df, "v", "c").collect()}
    assert codes == {"bear": 0, "cat": 1, "dog": 2, "frog": 3, None: 4}
    rare = spark.createDataFrame([("cat",)] + [("dog",)] * 5 + [("bear",)] * 4, "v string")
    enc = sorted({(r.v, r.e) for r in FE.encode_rare(rare, "v", 0.2, "e").collect()})
    assert enc == [("bear", "bear"), ("cat", "Other"), ("dog", "dog")]
    oh = FE.encode_one_hot(spark.createDataFrame([("cat",), ("dog",), (None,)], "input string"), "input")
    assert oh.columns == ["input", "is_input__cat", "is_input__dog", "is_input__"]


def test_random_impute_laws(spark):
    folder = data_dir("odd")
    df = read_table(spark, folder, "flower_measures")
    a = P.flower_impute_random(df, seed=7)
    b = P.flower_impute_random(df, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == df.count()
    assert a.where(F.col("species_filled").isNull() | F.col("sepal_length_filled").isNull()).count() == 0
    species = {r[0] for r in df.select("species").distinct().collect() if r[0] is not None}
    assert {r[0] for r in a.select("species_filled").distinct().collect()} <= species
    lengths = {r[0] for r in df.select("sepal_length").distinct().collect() if r[0] is not None}
    assert {r[0] for r in a.select("sepal_length_filled").distinct().collect()} <= lengths
    kept = a.join(df, "id").where(F.col("species").isNotNull() & (F.col("species") != F.col("species_filled")))
    assert kept.count() == 0


def test_split_and_describe_laws(spark):
    folder = data_dir("sf0.01")
    df = read_table(spark, folder, "flower_measures")
    n = df.count()
    s1 = P.flower_train_test_split(df)
    assert s1.count() == n and s1.select("id").distinct().count() == n
    train = s1.where("split = 'train'").count()
    assert abs(train - 0.7 * n) <= 5 * math.sqrt(0.21 * n)
    assert sorted(s1.collect()) == sorted(P.flower_train_test_split(df).collect())
    desc = {r.summary: r for r in P.flower_describe_from_raw(spark, folder).collect()}
    vals = sorted(r[0] for r in df.select("sepal_length").collect() if r[0] is not None)
    m = len(vals)
    assert desc["count"].sepal_length == m
    assert abs(desc["mean"].sepal_length - sum(vals) / m) < 1e-9
    for q, key in ((0.25, "25%"), (0.5, "50%"), (0.75, "75%")):
        v = desc[key].sepal_length
        ranks = [i + 1 for i, x in enumerate(vals) if x == v]
        assert ranks and min(abs(r - math.ceil(q * m)) for r in ranks) <= 0.01 * m + 1


def test_forest_laws(spark):
    folder = data_dir("sf0.001")
    mart = P.feature_mart(read_table(spark, folder, "flower_measures"))
    metrics, imp = P.forest_train_evaluate(spark, mart, trees=20, top_k=5)
    rows = {r.model_type: r for r in metrics.collect()}
    assert set(rows) == {"full_model", "top5_features_model"}
    assert rows["full_model"].features_count == 48 and rows["top5_features_model"].features_count == 5
    test = P._model_rows(mart, 42).where("_split = 'test'")
    counts = [r["count"] for r in test.groupBy("label").count().collect()]
    majority = max(counts) / sum(counts)
    for r in rows.values():
        assert 0 <= r.train_accuracy <= 1 and majority < r.test_accuracy <= 1
    vals = [r.importance for r in imp.collect()]
    assert len(vals) == 48 and min(vals) >= 0 and abs(sum(vals) - 1) < 1e-6


def test_training_rows_are_dealt_over_tasks(spark, tmp_path):
    P.feature_mart(read_table(spark, data_dir("sf0.001"), "flower_measures")).coalesce(1).write.parquet(f"{tmp_path}/mart")
    mart = spark.read.parquet(f"{tmp_path}/mart")
    rows = P._model_rows(mart, 42, rows_per_partition=50)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1 and max(sizes) <= 100


def test_similar_flowers_follow_one_another_in_training(spark):
    flowers = spark.range(600).selectExpr("id", *[f"pmod(id * {7 + 2 * i}, 10) + 1.5 AS {x}" for i, x in enumerate(P.MEASURES)],
                                          "'marsh' AS species")
    rows = P._model_rows(P.feature_mart(flowers), 42)
    bins = [f"{x}_quantile_bin" for x in P.MEASURES]
    stored = [(r.task, *[r[b] for b in bins]) for r in rows.select(F.spark_partition_id().alias("task"), *bins).collect()]
    groups = 1 + sum(a != b for a, b in zip(stored, stored[1:]))
    assert len(stored) == 600 and groups == len(set(stored)) < 300


def test_golden_imputers_and_transforms(spark):
    vals = [0, 1, 2, 2, 2, 3, 3, 4, 4, 5, 6, 7, 13, None, None]
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(vals)],
                               "id long, x double")
    means = {r.id: r.x_m for r in FE.impute_numerical(df, ["x"], "mean", suffix="_m").collect()}
    medians = {r.id: r.x_p for r in FE.impute_numerical(df, ["x"], "median", suffix="_p").collect()}
    assert means[13] == 4.0 and medians[14] == 3.0 and means[0] == 0.0
    cats = spark.createDataFrame([(c,) for c in ["cat"] * 3 + ["dog"] * 2 + ["bear", None, None]], "v string")
    assert {r.f for r in FE.impute_categorical(cats, "v", "f").collect()} == {"cat", "dog", "bear"}
    assert FE.mode_value(cats, "v") == "cat"
    mm = spark.createDataFrame([(float(v),) for v in [-5, 0, 1, 5]], "x double")
    s = FE.collect_stats(FE.fit_numeric_stats(mm, ["x"]))
    assert [round(r[0], 6) for r in mm.select(FE.scale_min_max("x", s, "x")).collect()] == [0, 0.5, 0.6, 1]
    ma = spark.createDataFrame([(float(v),) for v in [-2, 0, 2, 4, 10]], "x double")
    s2 = FE.collect_stats(FE.fit_numeric_stats(ma, ["x"]))
    assert [r[0] for r in ma.select(FE.scale_max_abs("x", s2, "x")).collect()] == [-0.2, 0, 0.2, 0.4, 1]
    lg = spark.createDataFrame([(float(v),) for v in [-1, 0, 1, 10, 100]], "x double")
    assert [r[0] for r in lg.select(FE.log_transform("x")).collect()] == [None, None, 0, 1, 2]
    ex = spark.createDataFrame([(-1.0,), (0.0,), (1.0,)], "x double")
    assert [round(r[0], 7) for r in ex.select(FE.exponentiate("x")).collect()] == [0.3678794, 1, 2.7182818]
    p = spark.createDataFrame([(4.0, 3.0, 5.0), (4.0, 6.0, 0.0)], "x double, a double, b double")
    assert [tuple(r) for r in p.select(FE.poly_transform("x", 2), FE.poly_transform("x", 0.5)).collect()] == [(16, 2)] * 2
    got = [tuple(r) for r in p.select(FE.interact("a", "b"), FE.interact("a", "b", "additive"),
                                       FE.interact("a", "b", "exponential")).collect()]
    assert got == [(15, 8, 243), (0, 6, 1)]
