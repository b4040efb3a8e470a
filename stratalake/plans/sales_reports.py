"""Reports over silver sales and gold customers: encodings, rollups, quantiles, rankings,
gaps, pivots, calendars, keys and samples.

Every ``*_from_raw(spark, folder)`` function builds silver (and gold where needed) from
the raw tables in ``folder`` and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.functions.scalar import surrogate_key
from stratalake.operators.features import encode_rare
from stratalake.operators.relational import top_n_per_group
from stratalake.operators.reshape import date_spine, pivot
from stratalake.operators.sampling import number_repeats, sample_fraction, sample_stratified
from stratalake.operators.stats import column_values, quantiles_approx, quantiles_exact, rollup_totals
from stratalake.plans.retail import (SALES_AND_GOLD_CTE, SILVER_SALES_COLUMNS, SILVER_SALES_CTE,
                                     gold_from_raw, sales_from_raw)


def sales_with_buyers(sales: DataFrame, gold: DataFrame) -> DataFrame:
    """Silver sales inner-joined to gold customers on client_id (state attached)."""
    return sales.join(gold.select("client_id", "state"), "client_id")


# ----------------------------------------------------------------------- encodings

def product_rare_encode(sales: DataFrame, cutoff: float = 0.05) -> DataFrame:
    """product_name recoded to 'Other' when its share of all rows is below ``cutoff``."""
    enc = encode_rare(sales, "product_name", cutoff, out="product_name_encoded")
    return enc.select("client_id", "purchase_date", "product_name", "product_name_encoded")


def product_rare_encode_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return product_rare_encode(sales_from_raw(spark, folder))


# ------------------------------------------------------------------ aggregates

def state_product_rollup(joined: DataFrame) -> DataFrame:
    """Purchases and revenue per (state, product), per state and in total."""
    return rollup_totals(joined, ["state", "product_name"],
                         [F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue")]
                         ).select("state", "product_name", "grouping_level", "purchases", "revenue")


def sales_state_product_rollup_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return state_product_rollup(sales_with_buyers(sales_from_raw(spark, folder),
                                                  gold_from_raw(spark, folder)))


def price_quartiles_approx(sales: DataFrame) -> DataFrame:
    return quantiles_approx(sales.where(F.col("product_name").isNotNull()), "price",
                            [0.25, 0.5, 0.75], ["p25", "p50", "p75"], keys="product_name",
                            rel_err=0.01)


def sales_price_quartiles_approx_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return price_quartiles_approx(sales_from_raw(spark, folder))


def price_percentiles_exact(sales: DataFrame) -> DataFrame:
    return quantiles_exact(sales.where(F.col("product_name").isNotNull()), "price",
                           [0.25, 0.5, 0.75], ["p25", "p50", "p75"], keys="product_name")


def sales_price_percentiles_exact_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return price_percentiles_exact(sales_from_raw(spark, folder))


def product_value_frequencies_from_raw(spark: SparkSession, folder: str,
                                       max_records: int = 10) -> DataFrame:
    return column_values(sales_from_raw(spark, folder), "product_name", max_records)


def distinct_buyers_per_product(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product_name").agg(F.count_distinct("client_id").alias("buyers"))


def distinct_buyers_per_product_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_buyers_per_product(sales_from_raw(spark, folder))


# -------------------------------------------------------------------- rankings

def latest_purchases_per_client(sales: DataFrame, n: int = 3) -> DataFrame:
    """Each client's ``n`` most recent purchases (newest date, then highest price, then
    product name), numbered ``rn``."""
    order = [F.col("purchase_date").desc(), F.col("price").desc(), F.col("product_name").asc()]
    return top_n_per_group(sales, "client_id", order, n, "row_number", "rn").select(
        "client_id", F.col("rn").cast("int").alias("rn"), "purchase_date", "product_name", "price")


def latest_purchases_per_client_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return latest_purchases_per_client(sales_from_raw(spark, folder))


def top_products_per_state(joined: DataFrame, n: int = 3) -> DataFrame:
    """Products by purchases within each state, rank <= n with ties included."""
    counts = (joined.where(F.col("state").isNotNull() & F.col("product_name").isNotNull())
              .groupBy("state", "product_name").agg(F.count(F.lit(1)).alias("purchases")))
    ranked = top_n_per_group(counts, "state", [F.col("purchases").desc()], n, "rank", "rank")
    return ranked.select("state", "product_name", "purchases", F.col("rank").cast("int"))


def top_products_per_state_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_per_state(sales_with_buyers(sales_from_raw(spark, folder),
                                                    gold_from_raw(spark, folder)))


def top_price_levels_per_product(sales: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest distinct prices of each product, with the sales at each."""
    levels = (sales.where(F.col("product_name").isNotNull())
              .groupBy("product_name", "price").agg(F.count(F.lit(1)).alias("rows")))
    ranked = top_n_per_group(levels, "product_name", [F.col("price").desc()], n, "dense_rank",
                             "level")
    return ranked.select("product_name", F.col("level").cast("int"), "price", "rows")


def top_price_levels_per_product_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return top_price_levels_per_product(sales_from_raw(spark, folder))


def client_purchase_gaps(sales: DataFrame) -> DataFrame:
    """Days since the previous and until the next distinct purchase day of each client.
    Days are made distinct first, so a client's window holds at most one row per day."""
    days = sales.select("client_id", "purchase_date").distinct()
    w = Window.partitionBy("client_id").orderBy("purchase_date")
    return days.select(
        "client_id", "purchase_date",
        F.datediff("purchase_date", F.lag("purchase_date").over(w)).alias("days_since_previous"),
        F.datediff(F.lead("purchase_date").over(w), "purchase_date").alias("days_until_next"))


def client_purchase_gaps_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return client_purchase_gaps(sales_from_raw(spark, folder))


# ---------------------------------------------------------------- reshaping

def state_product_pivot(joined: DataFrame, products=("TV", "Phone", "Laptop")) -> DataFrame:
    return pivot(joined, "state", "product_name", list(products), agg="sum",
                 quote_identifiers=True).select(
        "state", *[F.col(f"`{p}`").cast("bigint").alias(p) for p in products])


def sales_state_product_pivot_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return state_product_pivot(sales_with_buyers(sales_from_raw(spark, folder),
                                                 gold_from_raw(spark, folder)))


def daily_product_sales_grid(spark: SparkSession, sales: DataFrame, start: str = "2022-08-01",
                             end: str = "2022-10-01", products=("TV", "Phone", "Laptop")
                             ) -> DataFrame:
    """Purchases per calendar day and listed product, zeros included. The grid is the
    day spine with the product list exploded onto it (no join of two tables)."""
    grid = date_spine(spark, "day", start, end, name="day").select(
        "day", F.explode(F.array(*[F.lit(p) for p in products])).alias("product_name"))
    counts = (sales.where(F.col("product_name").isin(list(products))
                          & (F.col("purchase_date") >= F.lit(start).cast("date"))
                          & (F.col("purchase_date") < F.lit(end).cast("date")))
              .groupBy(F.col("purchase_date").alias("day"), "product_name")
              .agg(F.count(F.lit(1)).alias("purchases")))
    return grid.join(counts, ["day", "product_name"], "left").select(
        "day", "product_name", F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"))


def daily_product_sales_grid_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return daily_product_sales_grid(spark, sales_from_raw(spark, folder))


# --------------------------------------------------------------- keys, samples

def sales_surrogate_keys(sales: DataFrame) -> DataFrame:
    return sales.select(surrogate_key(*SILVER_SALES_COLUMNS).alias("sale_key"),
                        *SILVER_SALES_COLUMNS)


def sales_surrogate_keys_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return sales_surrogate_keys(sales_from_raw(spark, folder))


def _identified_sales(spark: SparkSession, folder: str) -> DataFrame:
    return number_repeats(sales_from_raw(spark, folder))


def sales_sample_fraction_from_raw(spark: SparkSession, folder: str, fraction: float = 0.1,
                                   seed: int = 42) -> DataFrame:
    """Bernoulli sample of silver sales. A row's draw hashes the seed, its fields and its number
    among equal rows, so the sample depends neither on files nor on partitioning."""
    sampled = sample_fraction(_identified_sales(spark, folder), fraction, seed, [*SILVER_SALES_COLUMNS, "_repeat"])
    return sampled.select(*SILVER_SALES_COLUMNS)


def sales_stratified_sample_from_raw(spark: SparkSession, folder: str,
                                     fractions: dict | None = None, seed: int = 42) -> DataFrame:
    fractions = fractions or {"TV": 0.5, "Phone": 0.1}
    sampled = sample_stratified(_identified_sales(spark, folder), "product_name", fractions, seed,
                                [*SILVER_SALES_COLUMNS, "_repeat"])
    return sampled.select(*SILVER_SALES_COLUMNS)


# --------------------------------------------------------------- reference SQL (DuckDB)
# What each report returns, stated in DuckDB SQL over the raw tables; tests compare.

_JOINED_CTE = SALES_AND_GOLD_CTE + r""",
joined AS (SELECT s.*, g.state FROM silver_sales s JOIN gold_customers g ON s.client_id = g.client_id)"""

PRODUCT_RARE_ENCODE_SQL = "WITH " + SILVER_SALES_CTE + r""",
shares AS (SELECT product_name, count(*) / sum(count(*)) OVER () AS share
           FROM silver_sales GROUP BY product_name)
SELECT s.client_id, s.purchase_date, s.product_name,
  CASE WHEN s.product_name IS NOT NULL AND sh.share < 0.05 THEN 'Other' ELSE s.product_name END
FROM silver_sales s LEFT JOIN shares sh ON s.product_name = sh.product_name"""

SALES_STATE_PRODUCT_ROLLUP_SQL = "WITH " + _JOINED_CTE + r"""
SELECT state, product_name, CAST(GROUPING(state, product_name) AS INTEGER) AS grouping_level,
  count(*) AS purchases, sum(price) AS revenue
FROM joined GROUP BY ROLLUP (state, product_name)"""

SALES_PRICE_PERCENTILES_EXACT_SQL = "WITH " + SILVER_SALES_CTE + r"""
SELECT product_name, quantile_cont(CAST(price AS DOUBLE), 0.25), quantile_cont(CAST(price AS DOUBLE), 0.5),
  quantile_cont(CAST(price AS DOUBLE), 0.75)
FROM silver_sales WHERE product_name IS NOT NULL GROUP BY product_name"""

PRODUCT_VALUE_FREQUENCIES_SQL = "WITH " + SILVER_SALES_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, product_name) AS INTEGER) AS rank,
  product_name, count(*) AS row_count
FROM silver_sales WHERE product_name IS NOT NULL GROUP BY product_name
ORDER BY row_count DESC, product_name LIMIT 10"""

DISTINCT_BUYERS_PER_PRODUCT_SQL = "WITH " + SILVER_SALES_CTE + r"""
SELECT product_name, count(DISTINCT client_id) FROM silver_sales GROUP BY product_name"""

LATEST_PURCHASES_PER_CLIENT_SQL = "WITH " + SILVER_SALES_CTE + r"""
SELECT client_id, rn, purchase_date, product_name, price FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY client_id ORDER BY purchase_date DESC,
    price DESC, product_name ASC) AS INTEGER) AS rn FROM silver_sales) WHERE rn <= 3"""

TOP_PRODUCTS_PER_STATE_SQL = "WITH " + _JOINED_CTE + r"""
SELECT state, product_name, purchases, rk FROM (
  SELECT state, product_name, count(*) AS purchases,
    CAST(rank() OVER (PARTITION BY state ORDER BY count(*) DESC) AS INTEGER) AS rk
  FROM joined WHERE state IS NOT NULL AND product_name IS NOT NULL
  GROUP BY state, product_name) WHERE rk <= 3"""

TOP_PRICE_LEVELS_PER_PRODUCT_SQL = "WITH " + SILVER_SALES_CTE + r"""
SELECT product_name, lvl, price, n FROM (
  SELECT product_name, price, count(*) AS n,
    CAST(dense_rank() OVER (PARTITION BY product_name ORDER BY price DESC) AS INTEGER) AS lvl
  FROM silver_sales WHERE product_name IS NOT NULL GROUP BY product_name, price) WHERE lvl <= 3"""

CLIENT_PURCHASE_GAPS_SQL = "WITH " + SILVER_SALES_CTE + r""",
days AS (SELECT DISTINCT client_id, purchase_date FROM silver_sales)
SELECT client_id, purchase_date,
  CAST(purchase_date - lag(purchase_date) OVER w AS INTEGER),
  CAST(lead(purchase_date) OVER w - purchase_date AS INTEGER)
FROM days WINDOW w AS (PARTITION BY client_id ORDER BY purchase_date)"""

SALES_STATE_PRODUCT_PIVOT_SQL = "WITH " + _JOINED_CTE + r"""
SELECT state, count(*) FILTER (WHERE product_name = 'TV'), count(*) FILTER (WHERE product_name = 'Phone'),
  count(*) FILTER (WHERE product_name = 'Laptop')
FROM joined GROUP BY state"""

DAILY_PRODUCT_SALES_GRID_SQL = "WITH " + SILVER_SALES_CTE + r""",
grid AS (SELECT CAST(d AS DATE) AS day, p AS product_name
         FROM range(DATE '2022-08-01', DATE '2022-10-01', INTERVAL 1 DAY) t(d),
              (VALUES ('TV'), ('Phone'), ('Laptop')) v(p))
SELECT g.day, g.product_name, count(s.client_id)
FROM grid g LEFT JOIN silver_sales s ON s.purchase_date = g.day AND s.product_name = g.product_name
GROUP BY g.day, g.product_name"""

SALES_SURROGATE_KEYS_SQL = "WITH " + SILVER_SALES_CTE + r"""
SELECT md5(concat_ws('-', CAST(client_id AS VARCHAR), CAST(purchase_date AS VARCHAR),
  product_name, CAST(price AS VARCHAR))), client_id, purchase_date, product_name, price
FROM silver_sales"""
