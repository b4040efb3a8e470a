"""Ride event feed: decode topic messages, split each event into ride, driver and user
parts, and keep the keyed current tables and per-driver distance totals up to date.

The per-batch logic is plain DataFrame code shared by the batch form (over a whole
table) and the streaming form (``foreachBatch`` over a topic or a file stream). "Latest
wins" is resolved by the message order (timestamp, partition, offset), which is a max
over a key, so the result does not depend on how messages are cut into micro-batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.operators.relational import latest_per_key
from stratalake.streaming.versioned import VersionedTable

MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp_ntz")

# One polled event: a ride with its driver and rider.
EVENT_FIELDS = (
    "ride: struct<ride_uuid: string, user_uuid: string, driver_uuid: string, distance: double, "
    "price: double>, driver: struct<driver_uuid: string, name: string, surname: string, "
    "car_uuid: string, effective_from: string, expiry_date: string>, "
    "user: struct<user_uuid: string, name: string, surname: string, is_driver: boolean>")

ORDER = ["timestamp", "partition", "offset"]

GOOD_COLUMNS = ["partition", "offset", "timestamp", "ride_uuid", "user_uuid", "driver_uuid",
                "distance", "price", "driver_name", "driver_surname", "car_uuid",
                "effective_from", "expiry_date", "rider_name", "rider_surname", "is_driver"]
RIDE_COLUMNS = ["ride_uuid", "user_uuid", "driver_uuid", "distance", "price", "updated_at"]
DRIVER_COLUMNS = ["driver_uuid", "name", "surname", "car_uuid", "effective_from", "expiry_date"]
USER_COLUMNS = ["user_uuid", "name", "surname", "is_driver"]


# ------------------------------------------------------------------ sources

def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to a message topic (requires the Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets).load()
            .select("key", "value", "topic", "partition", "offset",
                    F.col("timestamp").cast("timestamp_ntz").alias("timestamp")))


def read_message_files_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of messages with the topic record shape (key, value, topic,
    partition, offset, timestamp), one Parquet file after another."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


# ----------------------------------------------------------------- transforms

def decode_messages(messages: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (invalid bytes become U+FFFD, NULL stays NULL)."""
    def text(c):
        return F.make_valid_utf8(F.col(c).cast("string"))
    return messages.select(text("key").alias("key_text"), text("value").alias("value_text"),
                           "topic", "partition", "offset", "timestamp")


def parse_envelopes(decoded: DataFrame) -> DataFrame:
    """Parsed event next to the message, with ``is_good``: the value is one JSON object, with
    nothing after it, holding ride, driver and user objects with their ids."""
    # The parser stops after the first object, so the value is set inside another one, whose
    # last field is reached only if the value ends where its object does.
    whole = F.from_json(F.concat(F.lit('{"event":'), "value_text", F.lit(',"ended":true}')),
                        f"event struct<{EVENT_FIELDS}>, ended boolean")
    parsed = decoded.withColumn("_w", whole).withColumn("_e", F.when(F.col("_w.ended"), F.col("_w.event"))).drop("_w")
    good = (F.col("_e.ride.ride_uuid").isNotNull() & F.col("_e.driver.driver_uuid").isNotNull()
            & F.col("_e.user.user_uuid").isNotNull())
    return parsed.withColumn("is_good", F.coalesce(good, F.lit(False)))


def good_messages(parsed: DataFrame) -> DataFrame:
    return parsed.where("is_good").select(
        "partition", "offset", "timestamp",
        F.col("_e.ride.ride_uuid").alias("ride_uuid"), F.col("_e.ride.user_uuid").alias("user_uuid"),
        F.col("_e.ride.driver_uuid").alias("driver_uuid"),
        F.col("_e.ride.distance").alias("distance"), F.col("_e.ride.price").alias("price"),
        F.col("_e.driver.name").alias("driver_name"), F.col("_e.driver.surname").alias("driver_surname"),
        F.col("_e.driver.car_uuid").alias("car_uuid"),
        F.col("_e.driver.effective_from").alias("effective_from"),
        F.col("_e.driver.expiry_date").alias("expiry_date"),
        F.col("_e.user.name").alias("rider_name"), F.col("_e.user.surname").alias("rider_surname"),
        F.col("_e.user.is_driver").alias("is_driver"),
        F.col("_e.driver.driver_uuid").alias("profile_driver_uuid"),
        F.col("_e.user.user_uuid").alias("profile_user_uuid"))


def bad_messages(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("is_good")).select("partition", "offset", "timestamp",
                                                   "key_text", "value_text")


def ride_versions(good: DataFrame) -> DataFrame:
    """Ride rows with their message-order columns, ready for a latest-wins merge."""
    return good.select("ride_uuid", "user_uuid", "driver_uuid", "distance", "price",
                       F.col("timestamp").alias("updated_at"), "partition", "offset")


def driver_versions(good: DataFrame) -> DataFrame:
    """Driver rows, each under the id that the driver's own record states."""
    return good.select(F.col("profile_driver_uuid").alias("driver_uuid"), F.col("driver_name").alias("name"),
                       F.col("driver_surname").alias("surname"), "car_uuid", "effective_from",
                       "expiry_date", "timestamp", "partition", "offset")


def user_versions(good: DataFrame) -> DataFrame:
    """User rows, each under the id that the user's own record states."""
    return good.select(F.col("profile_user_uuid").alias("user_uuid"), F.col("rider_name").alias("name"),
                       F.col("rider_surname").alias("surname"), "is_driver",
                       "timestamp", "partition", "offset")


def latest_rides(versions: DataFrame) -> DataFrame:
    """One row per ride: the version last in (updated_at, partition, offset)."""
    return latest_per_key(versions, "ride_uuid", ["updated_at", "partition", "offset"],
                          ["user_uuid", "driver_uuid", "distance", "price"])


def latest_drivers(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, "driver_uuid", ORDER,
                          ["name", "surname", "car_uuid", "effective_from", "expiry_date"])


def latest_users(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, "user_uuid", ORDER, ["name", "surname", "is_driver"])


def distance_totals(rides: DataFrame) -> DataFrame:
    """Total distance per driver over current rides (NULL distances ignored; NULL when
    all of a driver's rides lack a distance)."""
    return rides.groupBy("driver_uuid").agg(F.sum("distance").alias("total_distance"))


# ------------------------------------------------------------ streaming state

class RideTables:
    """The keyed ride, driver, user and driver-total tables, plus the message logs,
    kept under one root and advanced one micro-batch at a time.

    A batch counts once all its tables are written and its marker is; readers see the tables and
    logs of the newest such batch, never a mixture.

    Each table is bucketed by its key and a batch rewrites only the buckets its keys
    fall in. Rides are also kept bucketed by driver, so the totals of the drivers a batch
    touches are recomputed from those drivers' rides alone."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rides = VersionedTable(spark, f"{self.root}/rides", ["ride_uuid"], buckets)
        self.rides_by_driver = VersionedTable(spark, f"{self.root}/rides_by_driver",
                                              ["driver_uuid"], buckets)
        self.drivers = VersionedTable(spark, f"{self.root}/drivers", ["driver_uuid"], buckets)
        self.users = VersionedTable(spark, f"{self.root}/users", ["user_uuid"], buckets)
        self.totals = VersionedTable(spark, f"{self.root}/driver_totals", ["driver_uuid"], buckets)

    def apply_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of raw messages. Each output is written as that batch's
        version and published by its commit marker; outputs already committed for this
        batch are skipped, so a replayed batch changes nothing."""
        from pyspark import StorageLevel

        keep = StorageLevel.MEMORY_AND_DISK
        tables = {"rides": self.rides, "by_driver": self.rides_by_driver, "totals": self.totals,
                  "drivers": self.drivers, "users": self.users}
        state = {name: t.state_before(batch_id) for name, t in tables.items()}
        log = f"batch={int(batch_id):020d}"
        # The batch is parsed once and kept for its two logs.
        parsed = parse_envelopes(decode_messages(messages)).persist(keep)
        try:
            bad_messages(parsed).write.mode("overwrite").parquet(f"{self.root}/bad_messages/{log}")
            good_messages(parsed).write.mode("overwrite").parquet(f"{self.root}/good_messages/{log}")
        finally:
            parsed.unpersist()
        good = self.spark.read.parquet(f"{self.root}/good_messages/{log}")
        # Per-batch frames used several times are kept for the batch (they hold one row
        # per key of the batch, not the table).
        held = []

        def hold(df):
            df = df.persist(keep)
            held.append(df)
            return df

        try:
            new_rides = hold(latest_rides(ride_versions(good)))
            ride_hit = self.rides.buckets_hit(new_rides)
            changed, drivers = new_rides, new_rides.select("driver_uuid")

            # The batch's rides as they were before it, read from the buckets they live in. Only rides
            # whose message is newer change a table; one delivered again or late changes nothing.
            prev_rides_v = state["rides"][0]
            stored = None if prev_rides_v is None else self.rides.read(prev_rides_v, ride_hit)
            if stored is not None:
                version = [c for c in new_rides.columns if c != "ride_uuid"]
                old_rides = stored.join(new_rides.select("ride_uuid"), "ride_uuid", "left_semi").select(
                    "ride_uuid", F.struct(*version).alias("_old"))
                moves = hold(new_rides.join(old_rides, "ride_uuid", "left").where(
                    F.col("_old").isNull() | (F.struct(*version) > F.col("_old"))))
                changed = moves.drop("_old")
                ride_hit = self.rides.buckets_hit(changed)
                # Totals can change for each such ride's driver and for its previous driver.
                drivers = moves.select("driver_uuid").unionByName(
                    moves.where(F.col("_old").isNotNull()).select("_old.driver_uuid"))
            drivers = hold(drivers.distinct())

            self.rides.rewrite(batch_id, changed,
                               lambda cur: changed if cur is None else latest_rides(cur.unionByName(changed)),
                               state=state["rides"], hit=ride_hit)

            driver_hit = self.rides_by_driver.buckets_hit(drivers)

            def regroup(cur):
                if cur is None:
                    return changed
                return cur.join(changed.select("ride_uuid"), "ride_uuid", "left_anti").unionByName(changed)

            self.rides_by_driver.rewrite(batch_id, drivers, regroup, state=state["by_driver"],
                                         hit=driver_hit)

            if not state["totals"][1]:
                # Only the touched drivers' rides are read; a driver left without rides
                # produces no row and so disappears.
                d_rides = self.rides_by_driver.read(batch_id, driver_hit)
                if d_rides is None:
                    fresh = self.spark.createDataFrame([], "driver_uuid string, total_distance double")
                else:
                    fresh = distance_totals(d_rides.join(
                        drivers, d_rides["driver_uuid"].eqNullSafe(drivers["driver_uuid"]), "left_semi"))

                def retotal(cur):
                    if cur is None:
                        return fresh
                    kept = cur.join(drivers, cur["driver_uuid"].eqNullSafe(drivers["driver_uuid"]),
                                    "left_anti")
                    return kept.unionByName(fresh)

                self.totals.rewrite(batch_id, drivers, retotal, state=state["totals"],
                                    hit=self.totals.buckets_hit(drivers) if self.totals.buckets
                                    != self.rides_by_driver.buckets else driver_hit)

            for name, table, versions, merge in (
                    ("drivers", self.drivers, driver_versions(good), latest_drivers),
                    ("users", self.users, user_versions(good), latest_users)):
                if state[name][1]:
                    continue
                batch_latest = hold(merge(versions))
                table.rewrite(batch_id, batch_latest,
                              lambda cur, bl=batch_latest, m=merge: bl if cur is None
                              else m(cur.unionByName(bl)), state=state[name])
            self.spark.createDataFrame([(int(batch_id),)], "batch bigint").coalesce(1).write.mode("overwrite").json(
                f"{self.root}/complete/{log}")
        finally:
            for df in held:
                df.unpersist()

    # --- readers of the published state
    def newest_batch(self) -> int | None:
        """The newest batch that is complete in all tables, or None before the first."""
        try:
            return self.spark.read.schema("batch bigint").json(f"{self.root}/complete").agg(F.max("batch")).first()[0]
        except AnalysisException:
            return None

    def _published(self, table: VersionedTable, columns: list[str]) -> DataFrame | None:
        batch = self.newest_batch()
        rows = None if batch is None else table.read(batch)
        return None if rows is None else rows.select(*columns)

    def current_rides(self) -> DataFrame | None:
        return self._published(self.rides, RIDE_COLUMNS)

    def current_drivers(self) -> DataFrame | None:
        return self._published(self.drivers, DRIVER_COLUMNS)

    def current_users(self) -> DataFrame | None:
        return self._published(self.users, USER_COLUMNS)

    def current_totals(self) -> DataFrame | None:
        return self._published(self.totals, ["driver_uuid", "total_distance"])

    def _log(self, name: str, columns: list[str]) -> DataFrame:
        """Messages of all complete batches."""
        rows = self.spark.read.parquet(f"{self.root}/{name}")
        return rows.where(F.col("batch") <= F.lit(self.newest_batch())).select(*columns)

    def good_log(self) -> DataFrame:
        return self._log("good_messages", GOOD_COLUMNS)

    def bad_log(self) -> DataFrame:
        return self._log("bad_messages", ["partition", "offset", "timestamp", "key_text", "value_text"])


def run_ride_stream(stream: DataFrame, root: str, checkpoint: str,
                    available_now: bool = True, first_batch: int = 0) -> RideTables:
    """Drive :class:`RideTables` from a message stream with a checkpoint; with
    ``available_now`` it processes everything present and stops. Restarting with the
    same checkpoint resumes after the last committed batch. A second stream onto the same tables, with
    a checkpoint of its own, numbers its batches from ``first_batch``."""
    tables = RideTables(stream.sparkSession, root)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: tables.apply_batch(df, first_batch + bid))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return tables
