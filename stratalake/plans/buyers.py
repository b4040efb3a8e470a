"""Who the buyers are: sales by the state they lived in and by age, and segments of similar clients."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.functions.dates import whole_years_between
from stratalake.plans.customer_history import CUSTOMER_HISTORY_VERSIONS_SQL, customer_history_versions_from_raw
from stratalake.plans.customer_reports import client_feature_mart_from_raw
from stratalake.plans.retail import SALES_AND_GOLD_CTE, profiles_from_raw, sales_from_raw
from stratalake.session import run_folder

SEGMENT_FEATURES = ("frequency_score", "revenue_score", "recency_score")


def sales_by_state_and_age(sales: DataFrame, history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Purchases, distinct buyers and revenue by the state in which the client lived on the day of
    purchase and by age in tens of years.

    ``history`` has a row per client and period from ``valid_from``. A sale takes the last row begun
    by then, or the client's first one if it is older than all. A profile with the row's e-mail fills
    in a missing state and gives the birth date. What is not known is NULL."""
    per_day = sales.groupBy("client_id", "purchase_date").agg(F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_revenue"))
    of_client = Window.partitionBy("client_id").orderBy("valid_from")
    persons = profiles.select("email", F.col("state").alias("_profile_state"), "birth_date")
    periods = history.select(
        F.col("client_id").alias("_client"), "email", "state",
        F.when(F.row_number().over(of_client) > 1, F.col("valid_from")).alias("_from"),
        F.lead("valid_from").over(of_client).alias("_to")).join(persons, "email", "left")
    day = F.col("purchase_date")
    lived = (F.col("client_id") == F.col("_client")) & (F.col("_from").isNull() | (F.col("_from") <= day)) & (
        F.col("_to").isNull() | (day < F.col("_to")))
    age = F.when(F.col("birth_date") <= day, whole_years_between("birth_date", day))
    groups = ["state", "age_group"]
    per_client = per_day.join(periods, lived, "left").select(
        F.coalesce("state", "_profile_state").alias("state"), (F.floor(age / 10) * 10).cast("int").alias("age_group"),
        "client_id", "_n", "_revenue").groupBy(*groups, "client_id").agg(F.sum("_n").alias("_n"), F.sum("_revenue").alias("_revenue"))
    return per_client.groupBy(*groups).agg(
        F.sum("_n").alias("purchases"), F.count("client_id").alias("buyers"),
        F.sum("_revenue").cast("decimal(28,2)").alias("revenue"))


def sales_by_state_and_age_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_state_and_age(sales_from_raw(spark, folder), customer_history_versions_from_raw(spark, folder),
                                  profiles_from_raw(spark, folder))


def client_segments(features: DataFrame, k: int = 5) -> DataFrame:
    """Buying clients in ``k`` segments of similar purchases, revenue and time since the last purchase
    (k-means over logarithms in units of their deviation), numbered by falling mean revenue.

    The model is fitted on the distinct feature rows, weighted by their clients and placed by their
    values, so the same clients give the same segments in whatever order they are stored. Fewer
    different rows than ``k`` give as many segments as there are rows."""
    spark = features.sparkSession
    logs = dict(zip(SEGMENT_FEATURES, (F.log10("purchases"), F.log10(1 + F.col("revenue").cast("double")),
                                       F.log10(1 + F.col("days_since_purchase")))))
    buyers = features.where("is_buyer = 1").select("client_id", *[v.alias(n) for n, v in logs.items()])
    stats = buyers.agg(*[f(n).alias(f"{f.__name__}_{n}") for n in logs for f in (F.avg, F.stddev_samp)]).first()

    def scaled(name: str):
        mean, deviation = stats[f"avg_{name}"], stats[f"stddev_samp_{name}"]
        # Rounded, as the last digits of a mean depend on the order of summing.
        return F.round((F.col(name) - mean) / deviation, 9) if deviation else F.lit(0.0)

    path = run_folder(spark, "client-scores")
    buyers.select("client_id", *[scaled(n).alias(n) for n in logs]).write.parquet(path)
    scores = spark.read.parquet(path)
    distinct = VectorAssembler(inputCols=list(logs), outputCol="features").transform(
        scores.groupBy(*logs).agg(F.count(F.lit(1)).cast("double").alias("clients")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = distinct.repartition(parts, *logs).sortWithinPartitions(*logs).cache()
    n_rows = placed.count()
    if n_rows == 0:
        return scores.withColumn("segment", F.lit(None).cast("int"))
    # A start may leave a segment empty where there are few different rows; the next seed is tried then.
    for seed in range(20):
        if n_rows <= k:
            segmented = placed.select(*logs, F.row_number().over(Window.orderBy(*logs)).alias("_cluster"), "clients")
            break
        model = KMeans(k=k, seed=seed, maxIter=200, tol=1e-5, initSteps=5, weightCol="clients").fit(placed)
        segmented = model.transform(placed).select(*logs, F.col("prediction").alias("_cluster"), "clients")
        if segmented.select("_cluster").distinct().count() == k:
            break
    means = segmented.groupBy("_cluster").agg((F.sum(F.col("revenue_score") * F.col("clients")) / F.sum("clients")).alias("_mean"))
    order = [r["_cluster"] for r in means.orderBy(F.desc("_mean"), "_cluster").collect()]  # k rows
    number = F.array_position(F.lit(order), F.col("_cluster")).cast("int").alias("segment")
    return scores.join(segmented.select(*logs, number), list(logs)).select("client_id", *logs, "segment")


def client_segments_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return client_segments(client_feature_mart_from_raw(spark, folder))


# Sales by state and age in DuckDB SQL over the raw tables.
SALES_BY_STATE_AND_AGE_SQL = "WITH " + SALES_AND_GOLD_CTE + """,
history(client_id, first_name, last_name, email, registration_date, state, valid_from, valid_to, is_current) AS (
""" + CUSTOMER_HISTORY_VERSIONS_SQL + """),
sales AS (SELECT *, row_number() OVER () AS sale FROM silver_sales),
matched AS (
  SELECT s.*, h.email, h.state FROM sales s LEFT JOIN history h USING (client_id)
  QUALIFY row_number() OVER (PARTITION BY sale ORDER BY h.valid_from <= purchase_date DESC,
    CASE WHEN h.valid_from <= purchase_date THEN h.valid_from END DESC, h.valid_from) = 1)
SELECT coalesce(m.state, p.state) AS state,
  CASE WHEN p.birth_date <= purchase_date THEN date_part('year', age(purchase_date, p.birth_date)) // 10 * 10 END AS age_group,
  count(*), count(DISTINCT client_id), sum(price)
FROM matched m LEFT JOIN silver_profiles p USING (email) GROUP BY 1, 2"""
