"""Flower measurements: the 54-column feature mart, imputation, simple transforms,
summaries, reshaping, a reproducible split and random-forest training with MLlib."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.operators import features as FE
from stratalake.operators.reshape import unpivot
from stratalake.operators.sampling import random_split_label
from stratalake.operators.stats import describe_summary
from stratalake.sources.tables import read_table

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
LABEL = "species"
SPECIES = ["alpine", "marsh", "meadow"]
BINS = 5

# Per-measure derived features, in mart column order.
DERIVED = ["quantile_bin", "uniform_bin", "robust_scaled", "max_absolute_scaled",
           "max_min_max_scaled", "logged", "binarized", "standardized"]


def mart_feature_columns() -> list[str]:
    """The 48 numeric model features of the mart, in column order."""
    cols = list(MEASURES)
    cols += [f"{x}_{d}" for x in MEASURES for d in DERIVED]
    for a, b in combinations(MEASURES, 2):
        cols += [f"{a}_x_{b}_interaction", f"{a}_plus_{b}_interaction"]
    return cols


def fit_mart_stats(df: DataFrame) -> DataFrame:
    """The mart's fitted statistics: one row, all measures, one aggregate pass."""
    return FE.fit_numeric_stats(df, MEASURES, (0.25, 0.5, 0.75))


def feature_mart(df: DataFrame, stats: dict | None = None, categories=None,
                 rows_per_partition: int = 2_000_000) -> DataFrame:
    """Bins, scalings, log, binarization, pairwise interactions and species encodings
    with statistics fitted on the whole table (non-NULL values)."""
    stats = stats or FE.collect_stats(fit_mart_stats(df))
    base = df.select("id", *MEASURES, LABEL)
    base = FE.bins_quantile_many(base, MEASURES, BINS, "id",
                                 [f"{x}_quantile_bin" for x in MEASURES], rows_per_partition)
    base = FE.encode_label(base, LABEL, f"{LABEL}_label_encoded")
    cats = list(SPECIES if categories is None else categories)
    cols = [F.col("id"), *[F.col(x) for x in MEASURES], F.col(LABEL)]
    for x in MEASURES:
        cols += [
            F.col(f"{x}_quantile_bin").cast("int").alias(f"{x}_quantile_bin"),
            FE.bins_uniform(x, stats, x, BINS).alias(f"{x}_uniform_bin"),
            FE.scale_robust(x, stats, x).alias(f"{x}_robust_scaled"),
            FE.scale_max_abs(x, stats, x).alias(f"{x}_max_absolute_scaled"),
            FE.scale_min_max(x, stats, x).alias(f"{x}_max_min_max_scaled"),
            FE.log_transform(x).alias(f"{x}_logged"),
            FE.binarize(x, stats[f"{x}__p50"], ">=").alias(f"{x}_binarized"),
            FE.standardize(x, stats, x).alias(f"{x}_standardized"),
        ]
    for a, b in combinations(MEASURES, 2):
        cols += [FE.interact(a, b, "multiplicative").alias(f"{a}_x_{b}_interaction"),
                 FE.interact(a, b, "additive").alias(f"{a}_plus_{b}_interaction")]
    cols.append(F.col(f"{LABEL}_label_encoded"))
    cols += FE.one_hot_columns(LABEL, cats)
    return base.select(*cols)


def feature_mart_job(spark: SparkSession, df: DataFrame, mart_path: str, stats_path: str
                     ) -> DataFrame:
    """Write the fitted statistics (one row) and the mart, each replacing its previous
    version; returns the written mart."""
    stats_df = fit_mart_stats(df)
    stats_df.write.mode("overwrite").parquet(stats_path)
    stats = FE.collect_stats(spark.read.parquet(stats_path))
    feature_mart(df, stats).write.mode("overwrite").parquet(mart_path)
    return spark.read.parquet(mart_path)


def flower_feature_mart_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    from stratalake.session import run_folder
    root = run_folder(spark, "flower_mart")
    return feature_mart_job(spark, read_table(spark, folder, "flower_measures"),
                            f"{root}/mart", f"{root}/stats")


# ------------------------------------------------------------------- imputation

def flower_impute_numerical(df: DataFrame) -> DataFrame:
    means = FE.impute_numerical(df, MEASURES, "mean", suffix="_mean_filled")
    both = FE.impute_numerical(means, MEASURES, "median", suffix="_median_filled")
    cols = ["id"]
    for x in MEASURES:
        cols += [f"{x}_mean_filled", f"{x}_median_filled"]
    return both.select(*cols)


def flower_impute_numerical_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return flower_impute_numerical(read_table(spark, folder, "flower_measures"))


def flower_impute_categorical_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "flower_measures")
    return FE.impute_categorical(df, LABEL, "species_filled").select("id", "species_filled")


def flower_impute_random(df: DataFrame, seed: int = 42, consider_distribution: bool = True) -> DataFrame:
    out = FE.impute_random(df, LABEL, "id", seed, "species_filled", consider_distribution)
    out = FE.impute_random(out, "sepal_length", "id", seed + 1, "sepal_length_filled",
                           consider_distribution)
    return out.select("id", "species_filled", "sepal_length_filled")


def flower_impute_random_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return flower_impute_random(read_table(spark, folder, "flower_measures"))


# ---------------------------------------------------------- transforms, summaries

def flower_power_features(df: DataFrame) -> DataFrame:
    return df.select("id", FE.exponentiate("sepal_length").alias("sepal_length_exp"),
                     FE.poly_transform("petal_width", 2).alias("petal_width_squared"),
                     FE.poly_transform("petal_width", 0.5).alias("petal_width_sqrt"))


def flower_power_features_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return flower_power_features(read_table(spark, folder, "flower_measures"))


def flower_train_test_split(df: DataFrame, weights=(0.7, 0.3), seed: int = 42) -> DataFrame:
    """Each id in 'train' or 'test', drawn from a hash of the seed and the id."""
    return df.select("id", random_split_label(list(weights), seed, "id").alias("split"))


def flower_train_test_split_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return flower_train_test_split(read_table(spark, folder, "flower_measures"))


def flower_describe_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return describe_summary(read_table(spark, folder, "flower_measures"), MEASURES)


def flower_measures_long(df: DataFrame) -> DataFrame:
    return unpivot(df.select("id", *MEASURES, LABEL), exclude=["id"], remove=[LABEL],
                   field_name="field_name", value_name="value", cast_to="string")


def flower_measures_long_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return flower_measures_long(read_table(spark, folder, "flower_measures"))


# -------------------------------------------------------------------- training

def _model_rows(mart: DataFrame, seed: int, rows_per_partition: int = 400_000) -> DataFrame:
    """The mart's complete rows with their label and split, dealt evenly over tasks, as many as the cores or
    a multiple of them. The stored mart is so small for its rows that Spark would read, and then train on,
    very many of them in one task.

    Similar flowers follow one another: they fall into the same nodes of most trees, so that the statistics
    a task updates for one are still in the processor's cache for the next."""
    features = mart_feature_columns()
    label = f"{LABEL}_label_encoded"
    complete = mart.where(F.col(LABEL).isNotNull())
    for c in features:
        complete = complete.where(F.col(c).isNotNull())
    cores = mart.sparkSession.sparkContext.defaultParallelism
    parts = cores * max(1, -(-mart.count() // (rows_per_partition * cores)))
    return complete.select("id", *features, F.col(label).cast("double").alias("label"),
                           random_split_label([0.7, 0.3], seed, "id").alias("_split")).repartition(
        parts, "id").sortWithinPartitions(*[f"{x}_quantile_bin" for x in reversed(MEASURES)], "id")


def _fit_and_score(rows: DataFrame, features: list[str], trees: int, seed: int, max_depth: int):
    from pyspark import StorageLevel
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler

    # The assembled rows are read once per tree level while fitting and again to score,
    # so they are kept for the duration of the fit.
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(rows) \
        .select("features", "label", "_split").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = assembled.where(F.col("_split") == "train")
        test = assembled.where(F.col("_split") == "test")
        forest = RandomForestClassifier(numTrees=trees, maxDepth=max_depth, seed=seed,
                                        labelCol="label", featuresCol="features")
        model = forest.fit(train)
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                               metricName="accuracy")
        return model, ev.evaluate(model.transform(train)), ev.evaluate(model.transform(test))
    finally:
        assembled.unpersist()


def forest_train_evaluate(spark: SparkSession, mart: DataFrame, trees: int = 100, seed: int = 42,
                          max_depth: int = 10, top_k: int | None = 5,
                          run_ts: dt.datetime | None = None):
    """Fit the full forest and report accuracies and importances; with ``top_k``, refit
    on the ``top_k`` most important features (ties to the first name) with the same
    split. Returns (metrics, importances) DataFrames; both are small (one row per model,
    one row per feature)."""
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    rows = _model_rows(mart, seed)
    features = mart_feature_columns()
    model, train_acc, test_acc = _fit_and_score(rows, features, trees, seed, max_depth)
    importances = [(f, float(v)) for f, v in zip(features, model.featureImportances.toArray())]
    results = [("full_model", train_acc, test_acc, len(features), run_ts)]
    if top_k:
        top = [f for f, _ in sorted(importances, key=lambda t: (-t[1], t[0]))[:top_k]]
        _, top_train, top_test = _fit_and_score(rows, top, trees, seed, max_depth)
        results.append((f"top{top_k}_features_model", top_train, top_test, len(top), run_ts))
    metrics = spark.createDataFrame(
        results,
        "model_type string, train_accuracy double, test_accuracy double, features_count int, "
        "run_timestamp timestamp_ntz")
    imp = spark.createDataFrame([(f, v, run_ts) for f, v in importances],
                                "feature string, importance double, run_timestamp timestamp_ntz")
    return metrics, imp


def forest_job(spark: SparkSession, folder: str, root: str, top_k: int | None = 5):
    """Build and write the mart, train, and append metric and importance rows to the
    model_metrics and feature_importances tables under ``root``."""
    mart = feature_mart_job(spark, read_table(spark, folder, "flower_measures"),
                            f"{root}/mart", f"{root}/stats")
    metrics, imp = forest_train_evaluate(spark, mart, top_k=top_k)
    metrics.write.mode("append").parquet(f"{root}/model_metrics")
    imp.write.mode("append").parquet(f"{root}/feature_importances")
    return metrics, imp


def flower_forest_train_evaluate_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    from stratalake.session import run_folder
    metrics, _ = forest_job(spark, folder, run_folder(spark, "flower_forest"), top_k=None)
    return metrics


def flower_feature_importance_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    from stratalake.session import run_folder
    _, imp = forest_job(spark, folder, run_folder(spark, "flower_importance"), top_k=None)
    return imp


def flower_top_k_retrain_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    from stratalake.session import run_folder
    metrics, _ = forest_job(spark, folder, run_folder(spark, "flower_top_k"))
    return metrics


# --------------------------------------------------------------------- scoring

def species_features(df: DataFrame, medians: dict) -> DataFrame:
    """``df`` with the model's input: each measurement, the median where it is missing, and
    whether it is."""
    from pyspark.ml.feature import VectorAssembler

    filled = {f"_{x}": F.coalesce(F.col(x), F.lit(medians[x])) for x in MEASURES}
    missing = {f"_no_{x}": F.col(x).isNull().cast("double") for x in MEASURES}
    return VectorAssembler(inputCols=[*filled, *missing], outputCol="features").transform(
        df.withColumns(filled | missing)).drop(*filled, *missing)


def score_species(df: DataFrame, trees: int = 30, max_depth: int = 8, seed: int = 42) -> DataFrame:
    """Each flower's id and species with ``predicted_species`` and the model's ``probability`` for
    it, from a random forest trained on all flowers that have a species. Missing measurements
    exclude no row."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import vector_to_array

    species = FE.categories_of(df, LABEL)
    if len(species) < 2:  # nothing to tell apart
        only = F.lit(species[0] if species else None).cast("string")
        return df.select("id", LABEL, only.alias("predicted_species"), F.when(only.isNotNull(), 1.0).alias("probability"))
    stats = FE.collect_stats(FE.fit_numeric_stats(df, MEASURES, [0.5]))
    names = F.array(*map(F.lit, species))
    rows = species_features(df, {x: stats[f"{x}__p50"] or 0.0 for x in MEASURES})
    known = rows.where(F.col(LABEL).isNotNull()).withColumn("label", (F.array_position(names, F.col(LABEL)) - 1).cast("double"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=max_depth, seed=seed).fit(known.select("features", "label"))
    place = F.col("prediction").cast("int")
    return forest.transform(rows).select(
        "id", LABEL, names[place].alias("predicted_species"), vector_to_array("probability")[place].alias("probability"))


def flower_species_scoring_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return score_species(read_table(spark, folder, "flower_measures"))


# --------------------------------------------------------------- reference SQL (DuckDB)

def _mart_sql() -> str:
    stats = ",\n".join(
        f"min({x}) AS {x}_min, max({x}) AS {x}_max, avg({x}) AS {x}_mean, stddev_samp({x}) AS {x}_sd, "
        f"max(abs({x})) AS {x}_maxabs, quantile_cont({x}, 0.25) AS {x}_p25, "
        f"quantile_cont({x}, 0.5) AS {x}_p50, quantile_cont({x}, 0.75) AS {x}_p75"
        for x in MEASURES)
    bins = ",\n".join(
        f"b_{x} AS (SELECT id, CAST(ntile(5) OVER (ORDER BY {x}, id) AS INTEGER) AS qb "
        f"FROM flower_measures WHERE {x} IS NOT NULL)" for x in MEASURES)
    cols = ["f.id", *[f"f.{x}" for x in MEASURES], "f.species"]
    for x in MEASURES:
        spread = f"NULLIF(s.{x}_max - s.{x}_min, 0)"
        cols += [
            f"b_{x}.qb",
            f"CAST(floor((f.{x} - s.{x}_min) / ({spread} / 4)) + 1 AS INTEGER)",
            f"(f.{x} - s.{x}_p50) / NULLIF(s.{x}_p75 - s.{x}_p25, 0)",
            f"f.{x} / NULLIF(s.{x}_maxabs, 0)",
            f"(f.{x} - s.{x}_min) / {spread}",
            f"CASE WHEN f.{x} > 0 THEN log10(f.{x}) END",
            f"CASE WHEN f.{x} >= s.{x}_p50 THEN 1 ELSE 0 END",
            f"(f.{x} - s.{x}_mean) / NULLIF(s.{x}_sd, 0)",
        ]
    for a, b in combinations(MEASURES, 2):
        cols += [f"f.{a} * f.{b}", f"f.{a} + f.{b}"]
    cols.append("CAST(l.code AS INTEGER)")
    cols += ["CASE WHEN f.species = 'alpine' THEN 1 ELSE 0 END",
             "CASE WHEN f.species = 'marsh' THEN 1 ELSE 0 END",
             "CASE WHEN f.species = 'meadow' THEN 1 ELSE 0 END",
             "CASE WHEN f.species IS NULL THEN 1 ELSE 0 END"]
    joins = " ".join(f"LEFT JOIN b_{x} ON b_{x}.id = f.id" for x in MEASURES)
    return (f"WITH s AS (SELECT {stats} FROM flower_measures),\n{bins},\n"
            "l AS (SELECT species AS sp, row_number() OVER (ORDER BY species ASC NULLS LAST) - 1 AS code "
            "FROM (SELECT DISTINCT species FROM flower_measures))\n"
            f"SELECT {', '.join(cols)} FROM flower_measures f, s {joins} "
            "LEFT JOIN l ON l.sp IS NOT DISTINCT FROM f.species")


FLOWER_FEATURE_MART_SQL = _mart_sql()

FLOWER_IMPUTE_NUMERICAL_SQL = "SELECT id, " + ", ".join(
    f"COALESCE({x}, (SELECT avg({x}) FROM flower_measures)), "
    f"COALESCE({x}, (SELECT quantile_cont({x}, 0.5) FROM flower_measures))" for x in MEASURES
) + " FROM flower_measures"

FLOWER_IMPUTE_CATEGORICAL_SQL = """
SELECT id, COALESCE(species, (SELECT species FROM flower_measures WHERE species IS NOT NULL
  GROUP BY species ORDER BY count(*) DESC, species LIMIT 1)) FROM flower_measures"""

FLOWER_POWER_FEATURES_SQL = """
SELECT id, exp(sepal_length), pow(petal_width, 2), pow(petal_width, 0.5) FROM flower_measures"""

FLOWER_MEASURES_LONG_SQL = " UNION ALL ".join(
    f"SELECT id, '{x}', CAST({x} AS VARCHAR) FROM flower_measures" for x in MEASURES)
