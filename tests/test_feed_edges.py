"""Micro-batches, dates and calendars at their edges. All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from stratalake.functions.dates import parse_local_datetime
from stratalake.operators.reshape import date_spine
from stratalake.streaming.rides import (RideTables, decode_messages, driver_versions, good_messages, parse_envelopes,
                                        user_versions)

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp_ntz"


def message(offset, value):
    return (b"k", value.encode(), "rides", 0, offset, dt.datetime(2024, 3, 1, 0, 0, offset))


def ride(distance, driver="d", uuid="r"):
    return json.dumps({
        "ride": {"ride_uuid": uuid, "user_uuid": "u", "driver_uuid": driver, "distance": distance, "price": 1.0},
        "driver": {"driver_uuid": "d", "name": "A", "surname": "B", "car_uuid": "c",
                   "effective_from": "2024-01-01T00:00:00", "expiry_date": "2024-02-01T00:00:00"},
        "user": {"user_uuid": "u", "name": "C", "surname": "D", "is_driver": False}})


def test_batches_without_a_good_message_change_nothing(spark, tmp_path):
    tables = RideTables(spark, str(tmp_path / "feed"), buckets=2)
    batches = [[message(0, "null")], [message(1, ride(2.0))], [message(2, "{broken")], [message(3, ride(5.0))]]
    for number, rows in enumerate(batches):
        tables.apply_batch(spark.createDataFrame(rows, SCHEMA), number)
    assert [tuple(r) for r in tables.totals.read(3).select("driver_uuid", "total_distance").collect()] == [("d", 5.0)]


def test_messages_delivered_again_rewrite_no_ride(spark, tmp_path):
    tables = RideTables(spark, str(tmp_path / "feed"), buckets=2)
    # The first ride moves to another driver, then to none; the second stays and lacks a distance.
    batches = [[message(0, ride(2.0)), message(1, ride(None, "e", "s"))], [message(2, ride(3.0, "e"))],
               [message(3, ride(4.0, None)), message(3, ride(4.0, None))]]
    want = [{("d", 2.0), ("e", None)}, {("e", 3.0)}, {("e", None), (None, 4.0)}]
    for number, rows in enumerate([*batches, *batches]):
        tables.apply_batch(spark.createDataFrame(rows, SCHEMA), number)
        assert {tuple(r) for r in tables.current_totals().collect()} == want[min(number, 2)]
    for table in (tables.rides, tables.rides_by_driver, tables.totals):
        assert table.latest_version() == 5
        assert sorted(int(f.name.split("=")[1]) for f in Path(table.root, "versions").glob("version=*")) == [0, 1, 2]


def test_only_whole_objects_are_good_and_profiles_keep_their_own_ids(spark):
    event = json.loads(ride(1.0))
    event["driver"]["driver_uuid"], event["user"]["user_uuid"] = "d2", "u2"
    values = [json.dumps(event), ride(1.0) + " tail", ride(1.0) + ride(2.0), ride(1.0) + "," + ride(2.0), "[]", "",
              " " + ride(1.0) + "\n"]
    parsed = parse_envelopes(decode_messages(spark.createDataFrame([message(*v) for v in enumerate(values)], SCHEMA)))
    good = good_messages(parsed)
    assert sorted(r.offset for r in good.collect()) == [0, 6]
    first = good.where("offset = 0")
    assert (first.first().driver_uuid, first.first().user_uuid) == ("d", "u")
    assert driver_versions(first).first().driver_uuid == "d2"
    assert user_versions(first).first().user_uuid == "u2"


def test_month_calendar_holds_the_last_started_month(spark):
    assert date_spine(spark, "month", "2018-01-15", "2018-03-01").count() == 2
    assert date_spine(spark, "month", "2018-01-01", "2018-03-01").count() == 2


def test_local_times_do_not_depend_on_the_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10T02:30:00",)], "t string")
        assert df.select(parse_local_datetime("t").cast("string")).first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
