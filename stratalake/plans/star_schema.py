"""The reporting star schema of the sales lake: product, client and date dimensions, and the sales
facts that fit them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.text import recode
from stratalake.plans.retail import PRODUCT_NAMES, SALES_AND_GOLD_CTE, gold_from_raw, sales_from_raw
from stratalake.session import run_folder
from stratalake.sources.table_sets import TableSet

UNKNOWN_CLIENT = -1


def product_key(name: str) -> Column:
    return F.md5(F.col(name).cast("binary"))


def star_schema(sales: DataFrame, gold: DataFrame) -> dict[str, DataFrame]:
    """The four tables. Product names that differ from a sold product by case only are recoded to
    it. Sales of clients that ``gold`` lacks go to the client -1, which has no other field."""
    sales = sales.withColumn("product_name", recode("product_name", {name: name for name in PRODUCT_NAMES}))
    known = gold.select(F.col("client_id").alias("_known"))
    facts = sales.join(known, F.col("client_id") == F.col("_known"), "left").select(
        "purchase_date", F.coalesce("_known", F.lit(UNKNOWN_CLIENT).cast("long")).alias("client_key"),
        product_key("product_name").alias("product_key"), "price")
    products = sales.select("product_name").distinct().select(product_key("product_name").alias("product_key"), "product_name")
    clients = gold.withColumnRenamed("client_id", "client_key")
    unknown = gold.sparkSession.range(1).select(F.lit(UNKNOWN_CLIENT).cast("long").alias("client_key"))
    days = sales.agg(F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    dates = days.select("day", F.year("day").alias("year"), F.quarter("day").alias("quarter"), F.month("day").alias("month"),
                        F.weekofyear("day").alias("week"))
    return {"product": products, "client": clients.unionByName(unknown, allowMissingColumns=True), "date": dates, "sales": facts}


def star_schema_job(sales: DataFrame, gold: DataFrame, root: str) -> TableSet:
    """Write the star schema under ``root``; a rerun replaces all four tables together."""
    tables = TableSet(sales.sparkSession, root)
    tables.publish(star_schema(sales, gold))
    return tables


def sales_star_schema_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    tables = star_schema_job(sales_from_raw(spark, folder), gold_from_raw(spark, folder), run_folder(spark, "star-schema"))
    return tables.read("sales")


# The facts in DuckDB SQL over the raw tables.
SALES_STAR_SCHEMA_SQL = "WITH " + SALES_AND_GOLD_CTE + f""",
names AS (SELECT unnest({list(PRODUCT_NAMES)}) AS name)
SELECT s.purchase_date, coalesce(g.client_id, -1), md5(coalesce(n.name, s.product_name)), s.price
FROM silver_sales s LEFT JOIN gold_customers g ON s.client_id = g.client_id LEFT JOIN names n ON lower(n.name) = lower(s.product_name)"""
