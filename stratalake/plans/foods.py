"""Nested food files: flatten foods and their nutrients into one row per food nutrient,
derive year, level band and per-nutrient normalized value, and build five reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.dates import parse_date
from stratalake.functions.scalar import band
from stratalake.operators.relational import latest_per_key
from stratalake.operators.stats import quantiles_approx
from stratalake.sources.files import read_json_array_files
from stratalake.sources.tables import read_table

# Declared schema of one food file: an object holding an array of foods.
FOOD_SCHEMA = (
    "fdcId: bigint, description: string, dataType: string, "
    "foodCategory: string, publishedDate: string, foodNutrients: array<struct<"
    "nutrientName: string, value: double, unitName: string>>")
FOOD_FILE_SCHEMA = f"foods array<struct<{FOOD_SCHEMA}>>"

# Value bands of a nutrient amount: above 50 High, above 10 Medium, else Low.
NUTRIENT_LEVELS = ((50, "High"), (10, "Medium"))

FLAT_COLUMNS = ["fdcId", "description", "dataType", "foodCategory", "publishedDate",
                "nutrientName", "nutrientValue", "nutrientUnit", "publicationYear",
                "nutrientLevel", "normalizedNutrientValue"]


def read_food_files(spark: SparkSession, path: str) -> DataFrame:
    """Read multi-line JSON food files under the declared nested schema."""
    return spark.read.schema(FOOD_FILE_SCHEMA).option("multiLine", True).json(path)


def load_food_catalogue(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The catalogue of all foods in a folder of JSON array files, one row per fdcId, written under
    ``root`` beside the list of skipped files and the reason for each.

    When a food occurs more than once, the file last in name order wins, and its last entry there."""
    foods, skipped = read_json_array_files(spark, folder, FOOD_SCHEMA)
    skipped.write.mode("overwrite").parquet(f"{root}/skipped_files")
    described = ["description", "dataType", "foodCategory", "publishedDate"]
    rows = foods.where("fdcId IS NOT NULL").select(
        "fdcId", "file_name", "position", *described,
        F.coalesce(F.array_size("foodNutrients"), F.lit(0)).alias("nutrients"))
    latest_per_key(rows, "fdcId", ["file_name", "position"]).select(
        "fdcId", *described, "nutrients", "file_name").write.mode("overwrite").parquet(f"{root}/catalogue")
    return spark.read.parquet(f"{root}/catalogue")


def flatten_foods(docs: DataFrame) -> DataFrame:
    """One row per nutrient of each food of each document; foods with empty or NULL
    nutrient lists yield nothing."""
    foods = docs.select(F.explode("foods").alias("f"))
    rows = foods.select(F.col("f.fdcId").alias("fdcId"), F.col("f.description").alias("description"),
                        F.col("f.dataType").alias("dataType"),
                        F.col("f.foodCategory").alias("foodCategory"),
                        F.col("f.publishedDate").alias("publishedDate"),
                        F.explode("f.foodNutrients").alias("n"))
    return rows.select("fdcId", "description", "dataType", "foodCategory", "publishedDate",
                       F.col("n.nutrientName").alias("nutrientName"),
                       F.col("n.value").alias("nutrientValue"),
                       F.col("n.unitName").alias("nutrientUnit"))


def enrich_food_rows(flat: DataFrame) -> DataFrame:
    """Add publicationYear, nutrientLevel and normalizedNutrientValue.

    The per-nutrient minimum and maximum come from a grouped aggregate joined back
    null-safely on the nutrient name, so a nutrient shared by most rows is combined on
    the map side instead of filling one window partition."""
    ranges = flat.groupBy("nutrientName").agg(F.min("nutrientValue").alias("_lo"),
                                              F.max("nutrientValue").alias("_hi"))
    ranges = ranges.withColumnRenamed("nutrientName", "_nn")
    j = flat.join(ranges, flat["nutrientName"].eqNullSafe(ranges["_nn"]), "left")
    spread = F.col("_hi") - F.col("_lo")
    normalized = F.when(spread.isNull() | (spread == 0), F.lit(0.0)).otherwise(
        (F.col("nutrientValue") - F.col("_lo")) / spread)
    return j.select(
        "fdcId", "description", "dataType", "foodCategory", "publishedDate", "nutrientName",
        "nutrientValue", "nutrientUnit",
        publication_year(),
        band("nutrientValue", NUTRIENT_LEVELS, "Low").alias("nutrientLevel"),
        normalized.alias("normalizedNutrientValue"))


def publication_year() -> Column:
    return F.year(parse_date("publishedDate", ("yyyy-MM-dd",))).alias("publicationYear")


def food_rows_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_food_rows(flatten_foods(read_table(spark, folder, "food_docs")))


def report_rows_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """What the single reports need of the flattened rows: no value normalized over the table."""
    return flatten_foods(read_table(spark, folder, "food_docs")).select("*", publication_year())


def nutrient_mean_by_unit(rows: DataFrame) -> DataFrame:
    return rows.groupBy("nutrientName", "nutrientUnit").agg(
        F.avg("nutrientValue").alias("avgNutrientValue"))


def nutrient_median_by_unit(rows: DataFrame) -> DataFrame:
    return quantiles_approx(rows, "nutrientValue", [0.5], ["medianNutrientValue"],
                            keys=["nutrientName", "nutrientUnit"], rel_err=0.01)


def foods_per_nutrient(rows: DataFrame) -> DataFrame:
    return rows.groupBy("nutrientName").agg(F.count_distinct("fdcId").alias("uniqueFoodItemCount"))


def nutrient_total_by_category(rows: DataFrame) -> DataFrame:
    return rows.groupBy("foodCategory", "nutrientName").agg(
        F.sum("nutrientValue").alias("totalNutrientValue"))


def nutrient_rows_per_year(rows: DataFrame) -> DataFrame:
    return rows.groupBy("publicationYear").agg(F.count("fdcId").alias("foodItemCount"))


REPORTS = {
    "nutrient_mean_by_unit": nutrient_mean_by_unit,
    "nutrient_median_by_unit": nutrient_median_by_unit,
    "foods_per_nutrient": foods_per_nutrient,
    "nutrient_total_by_category": nutrient_total_by_category,
    "nutrient_rows_per_year": nutrient_rows_per_year,
}


def food_reports_job(spark: SparkSession, files_path: str, reports_root: str) -> DataFrame:
    """Read the food files, flatten and enrich them once into a written table (which also
    cuts the lineage), then write each report from it as a headed CSV folder replaced on
    rerun. Returns the flattened rows."""
    rows_path = f"{reports_root}/_rows"
    enrich_food_rows(flatten_foods(read_food_files(spark, files_path))) \
        .write.mode("overwrite").parquet(rows_path)
    rows = spark.read.parquet(rows_path).select(*FLAT_COLUMNS)
    for name, build in REPORTS.items():
        build(rows).write.mode("overwrite").option("header", True).csv(f"{reports_root}/{name}")
    return rows


def nutrient_mean_by_unit_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return nutrient_mean_by_unit(report_rows_from_raw(spark, folder))


def nutrient_median_by_unit_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return nutrient_median_by_unit(report_rows_from_raw(spark, folder))


def foods_per_nutrient_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return foods_per_nutrient(report_rows_from_raw(spark, folder))


def nutrient_total_by_category_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return nutrient_total_by_category(report_rows_from_raw(spark, folder))


def nutrient_rows_per_year_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return nutrient_rows_per_year(report_rows_from_raw(spark, folder))


# --------------------------------------------------------------- reference SQL (DuckDB)

FOOD_ROWS_CTE = r"""
f AS (SELECT unnest(foods) AS f FROM food_docs),
n AS (SELECT f.fdcId AS fdcId, f.description AS description, f.dataType AS dataType,
        f.foodCategory AS foodCategory, f.publishedDate AS publishedDate,
        unnest(f.foodNutrients) AS n FROM f),
flat AS (SELECT fdcId, description, dataType, foodCategory, publishedDate,
           n.nutrientName AS nutrientName, n.value AS nutrientValue, n.unitName AS nutrientUnit FROM n),
rng AS (SELECT nutrientName AS nn, min(nutrientValue) AS lo, max(nutrientValue) AS hi FROM flat GROUP BY 1),
food_rows AS (
  SELECT fdcId, description, dataType, foodCategory, publishedDate, nutrientName, nutrientValue, nutrientUnit,
    CASE WHEN regexp_matches(publishedDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN year(CAST(try_strptime(publishedDate, '%Y-%m-%d') AS DATE)) END AS publicationYear,
    CASE WHEN nutrientValue > 50 THEN 'High' WHEN nutrientValue > 10 THEN 'Medium' ELSE 'Low' END AS nutrientLevel,
    CASE WHEN hi - lo IS NULL OR hi - lo = 0 THEN 0.0 ELSE (nutrientValue - lo) / (hi - lo) END
      AS normalizedNutrientValue
  FROM flat LEFT JOIN rng ON flat.nutrientName IS NOT DISTINCT FROM rng.nn)"""

FOOD_NUTRIENT_ROWS_SQL = "WITH " + FOOD_ROWS_CTE + " SELECT * FROM food_rows"

NUTRIENT_MEAN_BY_UNIT_SQL = "WITH " + FOOD_ROWS_CTE + """
SELECT nutrientName, nutrientUnit, avg(nutrientValue) FROM food_rows GROUP BY 1, 2"""

FOODS_PER_NUTRIENT_SQL = "WITH " + FOOD_ROWS_CTE + """
SELECT nutrientName, count(DISTINCT fdcId) FROM food_rows GROUP BY 1"""

NUTRIENT_TOTAL_BY_CATEGORY_SQL = "WITH " + FOOD_ROWS_CTE + """
SELECT foodCategory, nutrientName, sum(nutrientValue) FROM food_rows GROUP BY 1, 2"""

NUTRIENT_ROWS_PER_YEAR_SQL = "WITH " + FOOD_ROWS_CTE + """
SELECT publicationYear, count(fdcId) FROM food_rows GROUP BY 1"""
