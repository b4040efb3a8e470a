"""Data checks over the film-rental tables. Each check is limited to the rows it concerns, and the
run fails once the report is written if any check failed or could not be evaluated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.operators import checks as Q
from stratalake.session import run_folder
from stratalake.sources.tables import read_table

RATINGS = ("G", "PG", "PG-13", "R", "NC-17")


def copies_rented_twice(rental: DataFrame) -> DataFrame:
    """Rentals that had not ended when the next rental of the same copy began."""
    following = F.lead("rental_date").over(Window.partitionBy("inventory_id").orderBy("rental_date", "rental_id"))
    return rental.withColumn("next_rental_date", following).where(
        F.col("next_rental_date").isNotNull()
        & (F.col("return_date").isNull() | (F.col("return_date") > F.col("next_rental_date"))))


def rental_checks(film: DataFrame, inventory: DataFrame, rental: DataFrame, payment: DataFrame,
                  active_since: dt.datetime = dt.datetime(2024, 6, 24)) -> list[Q.Check]:
    """The checks; a store must have a rental since ``active_since``."""
    stocked = film.join(inventory.select("film_id", F.lit(True).alias("stocked")).distinct(), "film_id", "left")
    store_rentals = rental.join(inventory.select("inventory_id", "store_id"), "inventory_id")
    return [
        Q.Check("payment_positive", lambda rows: Q.check_expression(rows, "amount > 0"),
                on=payment, where="rental_id IS NOT NULL", warn_up_to=100),
        Q.Check("return_after_rental", lambda rows: Q.check_expression(rows, "return_date > rental_date"),
                on=rental, where="return_date IS NOT NULL"),
        Q.Check("copy_free", copies_rented_twice, "warn", on=rental),
        Q.Check("copy_exists", lambda rows: Q.check_relationships(rows, "inventory_id", inventory, "inventory_id"), on=rental),
        Q.Check("film_title_unique", lambda rows: Q.check_unique(rows, "title"), "warn", on=film),
        Q.Check("film_rating_accepted", lambda rows: Q.check_accepted_values(rows, "rating", RATINGS),
                count=lambda _: F.count_distinct("rating"), on=film),
        Q.Check("rate_not_constant", lambda rows: Q.check_not_constant(rows, "rental_rate", "category"), on=film),
        Q.Check("category_stocked", lambda rows: Q.check_at_least_one(rows, "stocked", "category"), on=stocked),
        Q.Check("store_recency", lambda rows: Q.check_recency(rows, "rental_date", active_since, interval=0, by="store_id"),
                on=store_rentals),
    ]


def rental_quality_suite_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    tables = (read_table(spark, folder, name) for name in ("film", "inventory", "rental", "payment"))
    return Q.suite_report(rental_checks(*tables), f"{run_folder(spark, 'rental-checks')}/report")


# What the report says, in DuckDB SQL over the raw tables.
RENTAL_QUALITY_SUITE_SQL = r"""
WITH counts AS (
  SELECT 'payment_positive' AS check_name, (SELECT count(*) FROM payment WHERE rental_id IS NOT NULL AND amount <= 0) AS failures,
    100 AS warned
  UNION ALL SELECT 'return_after_rental', (SELECT count(*) FROM rental WHERE return_date <= rental_date), 0
  UNION ALL SELECT 'copy_free', (SELECT count(*) FROM (SELECT return_date,
      lead(rental_date) OVER (PARTITION BY inventory_id ORDER BY rental_date, rental_id) AS following FROM rental)
    WHERE following IS NOT NULL AND (return_date IS NULL OR return_date > following)), NULL
  UNION ALL SELECT 'copy_exists', (SELECT count(*) FROM rental WHERE inventory_id NOT IN (SELECT inventory_id FROM inventory)), 0
  UNION ALL SELECT 'film_title_unique', (SELECT count(*) FROM (SELECT title FROM film GROUP BY title HAVING count(*) > 1)), NULL
  UNION ALL SELECT 'film_rating_accepted', (SELECT count(DISTINCT rating) FROM film
    WHERE rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')), 0
  UNION ALL SELECT 'rate_not_constant', (SELECT count(*) FROM (
    SELECT category FROM film GROUP BY category HAVING count(DISTINCT rental_rate) = 1)), 0
  UNION ALL SELECT 'category_stocked', (SELECT count(DISTINCT category) FROM film WHERE category NOT IN (
    SELECT category FROM film JOIN inventory USING (film_id))), 0
  UNION ALL SELECT 'store_recency', (SELECT count(*) FROM (SELECT store_id FROM rental JOIN inventory USING (inventory_id)
    GROUP BY store_id HAVING max(rental_date) < TIMESTAMP '2024-06-24')), 0)
SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' WHEN failures <= coalesce(warned, failures) THEN 'warn' ELSE 'error' END
FROM counts"""
