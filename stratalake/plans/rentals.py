"""Film-rental store questions: films per category, top actors, revenue per category
through a refreshed stored aggregate, films without stock, films that run out, orphan payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.dates import local_micros
from stratalake.functions.text import concat_names
from stratalake.operators.checks import check_relationships
from stratalake.operators.levels import running_levels
from stratalake.operators.relational import anti_join, ranked_top_k, top_k
from stratalake.sources.tables import read_table


def films_per_category(film: DataFrame) -> DataFrame:
    return (film.where(F.col("category").isNotNull()).groupBy("category")
                .agg(F.count(F.lit(1)).alias("film_count"))
                .orderBy(F.col("film_count").desc(), F.col("category")))


def films_per_category_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return films_per_category(read_table(spark, folder, "film"))


def actor_rental_counts(actor: DataFrame, film_actor: DataFrame, film: DataFrame,
                        inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Rentals per actor_id: one per (film_actor, rental) pair of the actor's films.

    Rentals are first counted per film (a partial aggregate over the largest table), so
    the actor join multiplies film counts instead of rental rows."""
    per_film = (rental.select("inventory_id")
                .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.count(F.lit(1)).alias("_rentals")))
    films = film.select("film_id")
    return (film_actor.select("actor_id", "film_id").join(films, "film_id")
            .join(per_film, "film_id")
            .groupBy("actor_id").agg(F.sum("_rentals").alias("rental_count")))


def top_actors_by_rentals(actor: DataFrame, film_actor: DataFrame, film: DataFrame,
                          inventory: DataFrame, rental: DataFrame, k: int = 10) -> DataFrame:
    counts = actor_rental_counts(actor, film_actor, film, inventory, rental)
    named = counts.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
    top = ranked_top_k(named, [F.col("rental_count").desc(), F.col("actor_id").asc()], k)
    return top.select(F.col("rank").cast("int"), F.col("actor_id").cast("int"),
                      concat_names("first_name", "last_name").alias("actor"),
                      F.col("rental_count").cast("bigint"))


def top_actors_by_rentals_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    t = {n: read_table(spark, folder, n) for n in ("actor", "film_actor", "film", "inventory", "rental")}
    return top_actors_by_rentals(t["actor"], t["film_actor"], t["film"], t["inventory"], t["rental"])


def revenue_per_category(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                         film: DataFrame) -> DataFrame:
    """Exact decimal payment total per film category, through payment -> rental ->
    inventory -> film. Payments are summed per rental first."""
    per_rental = (payment.where(F.col("rental_id").isNotNull())
                  .groupBy("rental_id").agg(F.sum("amount").alias("_amount")))
    per_film = (per_rental.join(rental.select("rental_id", "inventory_id"), "rental_id")
                .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.sum("_amount").alias("_amount")))
    return (per_film.join(film.where(F.col("category").isNotNull()).select("film_id", "category"),
                          "film_id")
            .groupBy("category").agg(F.sum("_amount").cast("decimal(18,2)").alias("revenue")))


def refresh_revenue_table(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Recompute the stored revenue-per-category aggregate from current data (replacing
    the stored version) and return the refreshed table."""
    t = {n: read_table(spark, folder, n) for n in ("payment", "rental", "inventory", "film")}
    revenue_per_category(t["payment"], t["rental"], t["inventory"], t["film"]) \
        .write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def top_category_by_revenue(revenue: DataFrame) -> DataFrame:
    return top_k(revenue, [F.col("revenue").desc(), F.col("category").asc()], 1) \
        .select("category", "revenue")


def top_category_by_revenue_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    from stratalake.session import run_folder
    stored = refresh_revenue_table(spark, folder, f"{run_folder(spark, 'category_revenue')}/table")
    return top_category_by_revenue(stored)


def films_not_stocked(film: DataFrame, inventory: DataFrame) -> DataFrame:
    return anti_join(film.select("film_id", "title"), inventory.select("film_id"), "film_id")


def films_not_stocked_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return films_not_stocked(read_table(spark, folder, "film"), read_table(spark, folder, "inventory"))


def top_actors_in_category(actor: DataFrame, film_actor: DataFrame, film: DataFrame,
                           category: str = "Children", k: int = 3) -> DataFrame:
    """Actor names (first, space, last; namesakes merged) with most appearances in
    films of ``category``."""
    films = film.where(F.col("category") == F.lit(category)).select("film_id")
    names = actor.select("actor_id", concat_names("first_name", "last_name").alias("actor")) \
        .where(F.col("actor").isNotNull())
    counts = (film_actor.select("actor_id", "film_id").join(films, "film_id")
              .join(names, "actor_id")
              .groupBy("actor").agg(F.count(F.lit(1)).alias("appearances")))
    return top_k(counts, [F.col("appearances").desc(), F.col("actor").asc()], k)


def top_actors_in_category_from_raw(spark: SparkSession, folder: str,
                                    category: str = "Children") -> DataFrame:
    return top_actors_in_category(read_table(spark, folder, "actor"),
                                  read_table(spark, folder, "film_actor"),
                                  read_table(spark, folder, "film"), category)


def payment_orphan_rentals(payment: DataFrame, rental: DataFrame) -> DataFrame:
    return check_relationships(payment, "rental_id", rental, "rental_id").select(
        "payment_id", "rental_id", "amount")


def payment_orphan_rentals_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return payment_orphan_rentals(read_table(spark, folder, "payment"),
                                  read_table(spark, folder, "rental"))


DAY = 24 * 3600 * 1_000_000  # microseconds


def film_store_shortages(inventory: DataFrame, rental: DataFrame, start: str = "2024-01-01",
                         end: str = "2024-07-01") -> DataFrame:
    """For each store and film the copies held, the most of them that were out at one moment from
    ``start`` to ``end`` (excluded), and the hours within it in which all were out.

    A copy is out from rental to return, or for good; a rental that returns before it starts does not
    count. Rentals of one copy may overlap, so they first become the times at which the copy left
    and came back; these are then counted per store and film."""
    first, last = (local_micros(F.lit(d).cast("timestamp_ntz")) for d in (start, end))
    left, back = local_micros("rental_date"), F.coalesce(local_micros("return_date"), last)
    times = rental.where("return_date IS NULL OR return_date > rental_date").select(
        "inventory_id", F.greatest(left, first).alias("_from"), F.least(back, last).alias("_to")).where("_from < _to")
    events = times.select("inventory_id", F.inline(F.array(
        F.struct(F.col("_from").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("_to").alias("moment"), F.lit(-1).alias("change")))))
    is_out, was_out = F.col("level") > 0, F.col("level") > F.col("change")
    moves = running_levels(events, ["inventory_id"], DAY).select(
        "inventory_id", "moment", (is_out.cast("int") - was_out.cast("int")).alias("change")).where("change <> 0")
    place = ["store_id", "film_id"]
    copies = inventory.groupBy(*place).agg(F.count(F.lit(1)).alias("copies"))
    levels = running_levels(moves.join(inventory.select("inventory_id", *place), "inventory_id"), place, DAY)
    lasting = F.when(F.col("level") == F.col("copies"), F.col("until") - F.col("moment"))
    short = levels.join(copies, place).groupBy(*place).agg(
        F.max("level").alias("peak_out"), (F.sum(lasting) / 3_600_000_000).alias("hours_unavailable"))
    return copies.join(short, place, "left").select(
        *place, "copies", F.coalesce("peak_out", F.lit(0)).cast("long").alias("peak_out"),
        F.coalesce("hours_unavailable", F.lit(0.0)).alias("hours_unavailable"))


def film_store_shortages_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return film_store_shortages(read_table(spark, folder, "inventory"), read_table(spark, folder, "rental"))


# --------------------------------------------------------------- reference SQL (DuckDB)

FILMS_PER_CATEGORY_SQL = """
SELECT category, count(*) FROM film WHERE category IS NOT NULL GROUP BY category"""

TOP_ACTORS_BY_RENTALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, actor_id) AS INTEGER), actor_id, nm, n FROM (
  SELECT a.actor_id, a.first_name || ' ' || a.last_name AS nm, count(*) AS n
  FROM actor a JOIN film_actor fa ON a.actor_id = fa.actor_id JOIN film f ON f.film_id = fa.film_id
  JOIN inventory i ON i.film_id = f.film_id JOIN rental r ON r.inventory_id = i.inventory_id
  GROUP BY a.actor_id, a.first_name, a.last_name)
ORDER BY n DESC, actor_id LIMIT 10"""

TOP_CATEGORY_BY_REVENUE_SQL = """
SELECT f.category, sum(p.amount) AS revenue
FROM payment p JOIN rental r ON p.rental_id = r.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id WHERE f.category IS NOT NULL
GROUP BY f.category ORDER BY revenue DESC, f.category LIMIT 1"""

FILMS_NOT_STOCKED_SQL = """
SELECT f.film_id, f.title FROM film f LEFT JOIN inventory i ON i.film_id = f.film_id
WHERE i.film_id IS NULL"""

TOP_ACTORS_IN_CATEGORY_SQL = """
SELECT a.first_name || ' ' || a.last_name AS nm, count(*) AS n
FROM actor a JOIN film_actor fa ON a.actor_id = fa.actor_id JOIN film f ON f.film_id = fa.film_id
WHERE f.category = 'Children' AND a.first_name IS NOT NULL AND a.last_name IS NOT NULL
GROUP BY nm ORDER BY n DESC, nm LIMIT 3"""

PAYMENT_ORPHAN_RENTALS_SQL = """
SELECT p.payment_id, p.rental_id, p.amount FROM payment p
WHERE p.rental_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)"""

FILM_STORE_SHORTAGES_SQL = """
WITH stock AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY ALL),
away AS (
  SELECT store_id, film_id, inventory_id, greatest(rental_date, TIMESTAMP '2024-01-01') AS s,
    least(coalesce(return_date, TIMESTAMP '2024-07-01'), TIMESTAMP '2024-07-01') AS e
  FROM rental JOIN inventory USING (inventory_id) WHERE return_date IS NULL OR return_date > rental_date),
moments AS (
  SELECT *, lead(m) OVER (PARTITION BY store_id, film_id ORDER BY m) AS following FROM (
    SELECT store_id, film_id, s AS m FROM away WHERE s < e UNION SELECT store_id, film_id, e FROM away WHERE s < e)),
levels AS (
  SELECT store_id, film_id, m, following, count(DISTINCT inventory_id) AS n_out
  FROM moments JOIN away USING (store_id, film_id) WHERE s <= m AND m < e GROUP BY ALL)
SELECT store_id, film_id, copies, coalesce(max(n_out), 0),
  coalesce(sum(epoch_us(following) - epoch_us(m)) FILTER (WHERE n_out = copies), 0) / 3600000000
FROM stock LEFT JOIN levels USING (store_id, film_id) GROUP BY ALL"""
