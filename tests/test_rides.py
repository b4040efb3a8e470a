"""Ride feed: batch results against DuckDB, and the stream against the batch result
under different batch cuts, restarts and replays."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stratalake.plans import rides as P
from stratalake.sources.tables import read_table
from stratalake.streaming import rides as RS
from tests.compare import assert_same, rows_of_spark
from tests.conftest import data_dir

CASES = {
    "current": (P.current_rides_from_raw, P.RIDES_CURRENT_SQL),
    "histogram": (P.ride_distance_histogram_from_raw, P.RIDE_DISTANCE_HISTOGRAM_SQL),
    "per_km": (P.ride_price_per_km_from_raw, P.RIDE_PRICE_PER_KM_SQL),
    "expression": (P.ride_price_expression_check_from_raw, P.RIDE_PRICE_EXPRESSION_CHECK_SQL),
    "corr": (P.ride_distance_price_corr_from_raw, P.RIDE_DISTANCE_PRICE_CORR_SQL),
    "offsets": (P.ride_offset_sequence_check_from_raw, P.RIDE_OFFSET_SEQUENCE_CHECK_SQL),
    "decode": (lambda s, f: RS.decode_messages(read_table(s, f, "ride_messages")), P.RIDE_MESSAGE_DECODE_SQL),
    "split": (lambda s, f: P.good_from_raw(s, f).select(*RS.GOOD_COLUMNS), P.RIDE_ENVELOPE_SPLIT_SQL),
    "bad": (lambda s, f: RS.bad_messages(P.parsed_from_raw(s, f)), P.RIDE_BAD_MESSAGES_SQL),
    "drivers": (lambda s, f: RS.latest_drivers(RS.driver_versions(P.good_from_raw(s, f)))
                .select(*RS.DRIVER_COLUMNS), P.DRIVERS_CURRENT_SQL),
    "users": (lambda s, f: RS.latest_users(RS.user_versions(P.good_from_raw(s, f)))
              .select(*RS.USER_COLUMNS), P.USERS_CURRENT_SQL),
    "unified": (P.unified_users_from_raw, P.UNIFIED_USERS_SQL),
    "overlaps": (P.driver_validity_overlaps_from_raw, P.DRIVER_VALIDITY_OVERLAPS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_against_reference_sql(spark, duck_views, scale, name):
    fn, sql = CASES[name]
    folder = data_dir(scale)
    assert_same(fn(spark, folder), duck_views(folder), sql)


def test_offset_check_buckets_agree(spark):
    msgs = read_table(spark, data_dir("odd"), "ride_messages")
    wide = rows_of_spark(P.ride_offset_sequence_check(msgs, bucket_width=1 << 40))
    narrow = rows_of_spark(P.ride_offset_sequence_check(msgs, bucket_width=7))
    assert wide == narrow


def _split_messages(spark, folder, parts):
    """Cut the messages table into ``parts`` files ordered by time, to arrive one by one."""
    out = tempfile.mkdtemp(prefix="ride-files-")
    msgs = read_table(spark, folder, "ride_messages").withColumn(
        "_slice", F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset")))
    for i in range(1, parts + 1):
        msgs.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{out}/f{i:03d}")
    return out


def _run(spark, files_dir, root, ckpt, max_files):
    stream = (spark.readStream.schema(RS.MESSAGE_SCHEMA).option("maxFilesPerTrigger", max_files)
              .option("recursiveFileLookup", True).parquet(files_dir))
    return RS.run_ride_stream(stream, root, ckpt)


@pytest.mark.parametrize("scale", ["odd"])
def test_stream_equals_batch_and_survives_replay(spark, scale):
    folder = data_dir(scale)
    files = _split_messages(spark, folder, 5)
    base = tempfile.mkdtemp(prefix="ride-stream-")
    tables = _run(spark, files, f"{base}/t", f"{base}/ck", 2)
    good = P.good_from_raw(spark, folder)
    want_rides = rows_of_spark(P.current_rides(good))
    assert rows_of_spark(tables.current_rides()) == want_rides
    want_totals = rows_of_spark(RS.distance_totals(P.current_rides(good)).select("driver_uuid", "total_distance"))
    assert rows_of_spark(tables.current_totals()) == want_totals
    assert rows_of_spark(tables.current_drivers()) == rows_of_spark(
        RS.latest_drivers(RS.driver_versions(good)).select(*RS.DRIVER_COLUMNS))
    assert rows_of_spark(tables.current_users()) == rows_of_spark(
        RS.latest_users(RS.user_versions(good)).select(*RS.USER_COLUMNS))
    assert tables.good_log().count() + tables.bad_log().count() == read_table(spark, folder, "ride_messages").count()
    # Replaying every batch again (as after a lost checkpoint commit) changes nothing.
    before = rows_of_spark(tables.current_totals())
    msgs = read_table(spark, folder, "ride_messages")
    tables.apply_batch(msgs, 0)
    assert rows_of_spark(tables.current_totals()) == before
    # A restart on the same checkpoint with nothing new is a no-op; one file cut gives the same.
    _run(spark, files, f"{base}/t", f"{base}/ck", 2)
    assert rows_of_spark(tables.current_rides()) == want_rides
    other = tempfile.mkdtemp(prefix="ride-stream-")
    single = _run(spark, files, f"{other}/t", f"{other}/ck", 100)
    assert rows_of_spark(single.current_totals()) == want_totals


def test_stream_with_late_batches(spark):
    """Newer messages arrive first and older ones later: the older ones must not
    replace the stored rides, drivers or totals."""
    folder = data_dir("odd")
    msgs = read_table(spark, folder, "ride_messages")
    base = tempfile.mkdtemp(prefix="ride-late-")
    median = msgs.approxQuantile("offset", [0.5], 0.0)[0]
    msgs.where(F.col("offset") > median).coalesce(1).write.parquet(f"{base}/in/a")
    msgs.where(F.col("offset") <= median).coalesce(1).write.parquet(f"{base}/in/b")
    tables = RS.RideTables(spark, f"{base}/t", buckets=8)
    tables.apply_batch(spark.read.parquet(f"{base}/in/a"), 0)
    tables.apply_batch(spark.read.parquet(f"{base}/in/b"), 1)
    good = P.good_from_raw(spark, folder)
    assert rows_of_spark(tables.current_rides()) == rows_of_spark(P.current_rides(good))
    want_totals = RS.distance_totals(P.current_rides(good)).select("driver_uuid", "total_distance")
    assert rows_of_spark(tables.current_totals()) == rows_of_spark(want_totals)
    assert rows_of_spark(tables.current_drivers()) == rows_of_spark(
        RS.latest_drivers(RS.driver_versions(good)).select(*RS.DRIVER_COLUMNS))


# What a stream over a table of several files publishes, and the reference SQL of the same.
STREAMED = {
    "totals": (lambda t: t.current_totals(), P.DRIVER_DISTANCE_TOTALS_SQL),
    "drivers": (lambda t: t.current_drivers(), P.DRIVERS_CURRENT_SQL),
    "bad": (lambda t: t.bad_log(), P.RIDE_BAD_MESSAGES_SQL),
    "split": (lambda t: t.good_log(), P.RIDE_ENVELOPE_SPLIT_SQL),
    "corrections": (lambda t: P.ride_price_corrections(t.good_log()), P.RIDE_PRICE_CORRECTIONS_SQL),
    "rides": (lambda t: t.current_rides(), P.RIDES_CURRENT_SQL),
    "users": (lambda t: t.current_users(), P.USERS_CURRENT_SQL),
}


@pytest.fixture(scope="module")
def several_files(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("several-files")
    read_table(spark, data_dir("odd"), "ride_messages").repartition(3).write.parquet(f"{folder}/ride_messages.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def streamed(spark, several_files):
    return P.run_stream_from_raw(spark, several_files, "several_files")


@pytest.mark.parametrize("name", sorted(STREAMED))
def test_stream_reads_a_table_of_several_files(duck_views, streamed, name):
    published, sql = STREAMED[name]
    assert_same(published(streamed), duck_views(data_dir("odd")), sql)


def test_decoding_reads_a_table_of_several_files(spark, duck_views, several_files):
    assert_same(P.ride_message_decode_from_raw(spark, several_files), duck_views(data_dir("odd")), P.RIDE_MESSAGE_DECODE_SQL)
