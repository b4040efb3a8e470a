"""Ride-feed jobs: the streaming tables (decode, split, current rides, drivers, users,
driver totals) and the reports and checks over current rides.

``*_from_raw`` functions that name a stream run the file stream of the ride messages
table into a new run folder and return the published table; the reports over current
rides use the batch form of the same latest-wins rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.functions.dates import parse_local_datetime
from stratalake.functions.scalar import (haversine_distance, safe_add, safe_divide, safe_subtract,
                                         width_bucket)
from stratalake.operators.checks import check_exclusive_ranges, check_expression, check_sequential
from stratalake.operators.stats import corr_cov
from stratalake.session import run_folder
from stratalake.sources.tables import read_table
from stratalake.streaming import rides as RS

MESSAGES = "ride_messages"


# ------------------------------------------------------------------ batch forms

def parsed_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return RS.parse_envelopes(RS.decode_messages(read_table(spark, folder, MESSAGES)))


def good_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return RS.good_messages(parsed_from_raw(spark, folder))


def current_rides(good: DataFrame) -> DataFrame:
    """Latest version of every ride (batch form of the streaming upsert)."""
    return RS.latest_rides(RS.ride_versions(good)).select(*RS.RIDE_COLUMNS)


def current_rides_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return current_rides(good_from_raw(spark, folder))


def unified_users(users: DataFrame, drivers: DataFrame) -> DataFrame:
    """Riders plus drivers conformed to the user schema with is_driver = true."""
    conformed = drivers.select(F.col("driver_uuid").alias("user_uuid"), "name", "surname",
                               F.lit(True).alias("is_driver"))
    return users.select(*RS.USER_COLUMNS).unionByName(conformed)


# -------------------------------------------------------------- streaming jobs

def messages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The ride messages table of ``folder`` as a file stream, stored as one file or as a folder of files."""
    # Spark takes the path of a single file for a stream only as a pattern.
    return RS.read_message_files_stream(spark, f"{folder.rstrip('/')}/[{MESSAGES[0]}]{MESSAGES[1:]}.parquet", "*")


def run_stream_from_raw(spark: SparkSession, folder: str, name: str) -> RS.RideTables:
    """Stream the ride messages table of ``folder`` through the ride tables, in a new run
    folder with its own checkpoint, until everything present is processed."""
    root = run_folder(spark, name)
    return RS.run_ride_stream(messages_stream(spark, folder), f"{root}/tables", f"{root}/checkpoint")


def ride_message_decode_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages, written by a file stream with a checkpoint and read back."""
    root = run_folder(spark, "ride_decode")
    q = (RS.decode_messages(messages_stream(spark, folder)).writeStream.format("parquet")
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
         .start(f"{root}/decoded"))
    q.awaitTermination()
    return spark.read.parquet(f"{root}/decoded").select(
        "key_text", "value_text", "topic", "partition", "offset", "timestamp")


def ride_envelope_split_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return run_stream_from_raw(spark, folder, "ride_split").good_log()


def ride_bad_messages_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return run_stream_from_raw(spark, folder, "ride_bad").bad_log()


def rides_current_upsert_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return run_stream_from_raw(spark, folder, "rides_current").current_rides()


def drivers_current_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return run_stream_from_raw(spark, folder, "drivers_current").current_drivers()


def users_current_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return run_stream_from_raw(spark, folder, "users_current").current_users()


def driver_distance_totals_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return run_stream_from_raw(spark, folder, "driver_totals").current_totals()


def unified_users_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    good = good_from_raw(spark, folder)
    users = RS.latest_users(RS.user_versions(good))
    drivers = RS.latest_drivers(RS.driver_versions(good))
    return unified_users(users, drivers)


# --------------------------------------------------------------------- checks

def driver_validity_overlaps(good: DataFrame) -> DataFrame:
    """Per driver, distinct validity ranges ordered by (effective_from, expiry_date):
    NULL bounds, empty or reversed ranges, and ranges ending after the next one starts."""
    triples = good.select("driver_uuid", parse_local_datetime("effective_from").alias("effective_from"),
                          parse_local_datetime("expiry_date").alias("expiry_date")).distinct()
    bad = check_exclusive_ranges(triples, "effective_from", "expiry_date", "driver_uuid",
                                 gaps="allowed", next_name="next_effective_from")
    return bad.select("driver_uuid", "effective_from", "expiry_date", "next_effective_from")


def driver_validity_overlaps_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return driver_validity_overlaps(good_from_raw(spark, folder))


def ride_offset_sequence_check(messages: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """Messages whose offset is not the previous offset of their partition plus one."""
    v = check_sequential(messages.select("partition", "offset"), "offset", "partition", 1,
                         bucket_width, prev_name="previous_offset")
    return v.select("partition", "offset", "previous_offset")


def ride_offset_sequence_check_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return ride_offset_sequence_check(read_table(spark, folder, MESSAGES))


def ride_price_expression_check(rides: DataFrame) -> DataFrame:
    return check_expression(rides, F.col("price") >= F.col("distance")).select(
        "ride_uuid", "distance", "price")


def ride_price_expression_check_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return ride_price_expression_check(current_rides_from_raw(spark, folder))


# -------------------------------------------------------------------- reports

def ride_distance_price_corr_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return corr_cov(current_rides_from_raw(spark, folder), "distance", "price")


def ride_distance_histogram(rides: DataFrame, lo: float = 0.0, hi: float = 25.0,
                            buckets: int = 5) -> DataFrame:
    return (rides.select(width_bucket("distance", lo, hi, buckets).cast("bigint").alias("bucket"))
                 .groupBy("bucket").agg(F.count(F.lit(1)).alias("ride_count")))


def ride_distance_histogram_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return ride_distance_histogram(current_rides_from_raw(spark, folder))


def ride_price_per_km(rides: DataFrame) -> DataFrame:
    return rides.select("ride_uuid", safe_divide("price", "distance").alias("price_per_km"),
                        safe_add("price", "distance").cast("double").alias("fare_plus_distance"),
                        safe_subtract("price", "distance").cast("double").alias("fare_minus_distance"))


def ride_price_per_km_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return ride_price_per_km(current_rides_from_raw(spark, folder))


def ride_price_corrections(good: DataFrame) -> DataFrame:
    """A row per message that changes the price of its ride: who is charged or refunded what.

    It is read off the log of all good messages, not kept up by each batch, so a message that arrives
    after its successor gives the same ledger as one on time. NULL counts as a price of its own."""
    of_ride = Window.partitionBy("ride_uuid").orderBy("timestamp", "partition", "offset")
    told = good.select("partition", "offset", "ride_uuid", "user_uuid", F.col("timestamp").alias("corrected_at"),
                       F.lag("price").over(of_ride).alias("old_price"), F.col("price").alias("new_price"),
                       F.row_number().over(of_ride).alias("_n"))
    changed = (F.col("_n") > 1) & ~F.col("old_price").eqNullSafe(F.col("new_price"))
    return told.where(changed).drop("_n").withColumn("difference", F.col("new_price") - F.col("old_price"))


def ride_price_corrections_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return ride_price_corrections(run_stream_from_raw(spark, folder, "price_corrections").good_log())


def great_circle_distances(points: DataFrame) -> DataFrame:
    """Distance in miles and kilometres between (pickup_lat, pickup_lon) and
    (dropoff_lat, dropoff_lon) per ride."""
    args = ("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")
    return points.select("ride_uuid", haversine_distance(*args, unit="mi").alias("distance_mi"),
                         haversine_distance(*args, unit="km").alias("distance_km"))


# --------------------------------------------------------------- reference SQL (DuckDB)

_GOOD_CTE = r"""
dec AS (SELECT decode(key) AS key_text, decode(value) AS value_text, topic, "partition", "offset", "timestamp",
          CASE WHEN json_valid(decode(value)) THEN decode(value) END AS vj
        FROM ride_messages),
good AS (
  SELECT "partition", "offset", "timestamp",
    json_extract_string(vj, '$.ride.ride_uuid') AS ride_uuid,
    json_extract_string(vj, '$.ride.user_uuid') AS user_uuid,
    json_extract_string(vj, '$.ride.driver_uuid') AS driver_uuid,
    TRY_CAST(json_extract(vj, '$.ride.distance') AS DOUBLE) AS distance,
    TRY_CAST(json_extract(vj, '$.ride.price') AS DOUBLE) AS price
  FROM dec
  WHERE json_type(vj) = 'OBJECT'
    AND json_extract_string(vj, '$.ride.ride_uuid') IS NOT NULL
    AND json_extract_string(vj, '$.driver.driver_uuid') IS NOT NULL
    AND json_extract_string(vj, '$.user.user_uuid') IS NOT NULL),
rides AS (
  SELECT ride_uuid, user_uuid, driver_uuid, distance, price, "timestamp" AS updated_at FROM good
  QUALIFY row_number() OVER (PARTITION BY ride_uuid ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1)"""

RIDES_CURRENT_SQL = "WITH " + _GOOD_CTE + " SELECT * FROM rides"

DRIVER_DISTANCE_TOTALS_SQL = "WITH " + _GOOD_CTE + """
SELECT driver_uuid, sum(distance) FROM rides GROUP BY driver_uuid"""

RIDE_DISTANCE_HISTOGRAM_SQL = "WITH " + _GOOD_CTE + """
SELECT CASE WHEN distance IS NULL THEN NULL WHEN distance < 0 THEN 0 WHEN distance >= 25 THEN 6
            ELSE CAST(floor(distance / 5) AS BIGINT) + 1 END AS b, count(*)
FROM rides GROUP BY b"""

RIDE_PRICE_PER_KM_SQL = "WITH " + _GOOD_CTE + """
SELECT ride_uuid, CASE WHEN distance = 0 THEN NULL ELSE price / distance END,
  COALESCE(price, 0) + COALESCE(distance, 0), COALESCE(price, 0) - COALESCE(distance, 0)
FROM rides"""

RIDE_PRICE_EXPRESSION_CHECK_SQL = "WITH " + _GOOD_CTE + """
SELECT ride_uuid, distance, price FROM rides WHERE NOT (price >= distance)"""

RIDE_DISTANCE_PRICE_CORR_SQL = "WITH " + _GOOD_CTE + """
SELECT count(*), CASE WHEN stddev_samp(distance) > 0 AND stddev_samp(price) > 0
  THEN covar_samp(distance, price) / (stddev_samp(distance) * stddev_samp(price)) END,
  CASE WHEN count(*) >= 2 THEN covar_samp(distance, price) END
FROM rides WHERE distance IS NOT NULL AND price IS NOT NULL"""

RIDE_OFFSET_SEQUENCE_CHECK_SQL = """
SELECT "partition", "offset", prev FROM (
  SELECT "partition", "offset", lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev
  FROM ride_messages) WHERE prev IS NOT NULL AND "offset" <> prev + 1"""

_MESSAGES_CTE = r"""
dec AS (SELECT decode(key) AS key_text, decode(value) AS value_text, topic, "partition", "offset", "timestamp",
          CASE WHEN json_valid(decode(value)) THEN decode(value) END AS vj
        FROM ride_messages),
cls AS (
  SELECT *, COALESCE(json_type(vj) = 'OBJECT'
    AND json_extract_string(vj, '$.ride.ride_uuid') IS NOT NULL
    AND json_extract_string(vj, '$.driver.driver_uuid') IS NOT NULL
    AND json_extract_string(vj, '$.user.user_uuid') IS NOT NULL, false) AS is_good
  FROM dec),
split AS (
  SELECT "partition", "offset", "timestamp",
    json_extract_string(vj, '$.ride.ride_uuid') AS ride_uuid,
    json_extract_string(vj, '$.ride.user_uuid') AS user_uuid,
    json_extract_string(vj, '$.ride.driver_uuid') AS driver_uuid,
    TRY_CAST(json_extract(vj, '$.ride.distance') AS DOUBLE) AS distance,
    TRY_CAST(json_extract(vj, '$.ride.price') AS DOUBLE) AS price,
    json_extract_string(vj, '$.driver.name') AS driver_name,
    json_extract_string(vj, '$.driver.surname') AS driver_surname,
    json_extract_string(vj, '$.driver.car_uuid') AS car_uuid,
    json_extract_string(vj, '$.driver.effective_from') AS effective_from,
    json_extract_string(vj, '$.driver.expiry_date') AS expiry_date,
    json_extract_string(vj, '$.user.name') AS rider_name,
    json_extract_string(vj, '$.user.surname') AS rider_surname,
    TRY_CAST(json_extract(vj, '$.user.is_driver') AS BOOLEAN) AS is_driver
  FROM cls WHERE is_good),
drivers AS (
  SELECT driver_uuid, driver_name AS name, driver_surname AS surname, car_uuid, effective_from, expiry_date
  FROM split QUALIFY row_number() OVER (PARTITION BY driver_uuid
    ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1),
users AS (
  SELECT user_uuid, rider_name AS name, rider_surname AS surname, is_driver
  FROM split QUALIFY row_number() OVER (PARTITION BY user_uuid
    ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1)"""

RIDE_MESSAGE_DECODE_SQL = "WITH " + _MESSAGES_CTE + """
SELECT key_text, value_text, topic, "partition", "offset", "timestamp" FROM dec"""

RIDE_ENVELOPE_SPLIT_SQL = "WITH " + _MESSAGES_CTE + " SELECT * FROM split"

RIDE_BAD_MESSAGES_SQL = "WITH " + _MESSAGES_CTE + """
SELECT "partition", "offset", "timestamp", key_text, value_text FROM cls WHERE NOT is_good"""

DRIVERS_CURRENT_SQL = "WITH " + _MESSAGES_CTE + " SELECT * FROM drivers"

USERS_CURRENT_SQL = "WITH " + _MESSAGES_CTE + " SELECT * FROM users"

UNIFIED_USERS_SQL = "WITH " + _MESSAGES_CTE + """
SELECT user_uuid, name, surname, is_driver FROM users
UNION ALL SELECT driver_uuid, name, surname, true FROM drivers"""

DRIVER_VALIDITY_OVERLAPS_SQL = "WITH " + _MESSAGES_CTE + r""",
triples AS (
  SELECT DISTINCT driver_uuid,
    CASE WHEN regexp_matches(effective_from, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(effective_from, '%Y-%m-%dT%H:%M:%S') END AS ef,
    CASE WHEN regexp_matches(expiry_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(expiry_date, '%Y-%m-%dT%H:%M:%S') END AS ex
  FROM split),
nxt AS (
  SELECT driver_uuid, ef, ex, lead(ef) OVER (PARTITION BY driver_uuid
    ORDER BY ef ASC NULLS LAST, ex ASC NULLS LAST) AS next_ef FROM triples)
SELECT driver_uuid, ef, ex, next_ef FROM nxt
WHERE ef IS NULL OR ex IS NULL OR NOT (ef < ex) OR (next_ef IS NOT NULL AND ex > next_ef)"""

RIDE_PRICE_CORRECTIONS_SQL = "WITH " + _MESSAGES_CTE + """
SELECT "partition", "offset", ride_uuid, user_uuid, "timestamp", old_price, price, price - old_price FROM (
  SELECT *, lag(price) OVER w AS old_price, row_number() OVER w AS n FROM split
  WINDOW w AS (PARTITION BY ride_uuid ORDER BY "timestamp", "partition", "offset"))
WHERE n > 1 AND price IS DISTINCT FROM old_price"""
