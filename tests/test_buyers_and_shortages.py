"""Buyer analysis, film shortages, price corrections and the CSV import, on the tables and on rows
made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from stratalake.operators.levels import running_levels
from stratalake.plans import buyers, rentals, rides
from stratalake.sources.csv_import import column_profile, import_csv_exports
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_equal_their_sql(spark, duck_views, scale):
    folder = data_dir(scale)
    con = duck_views(folder)
    for job, sql in (
            (rentals.film_store_shortages_from_raw, rentals.FILM_STORE_SHORTAGES_SQL),
            (rides.ride_price_corrections_from_raw, rides.RIDE_PRICE_CORRECTIONS_SQL),
            (buyers.sales_by_state_and_age_from_raw, buyers.SALES_BY_STATE_AND_AGE_SQL)):
        assert_same(job(spark, folder), con, sql)


def test_levels_do_not_depend_on_the_span(spark):
    rng = random.Random(2)
    events = [(k, rng.randrange(-40, 40), rng.choice((-1, 1, 2))) for k in "ab" for _ in range(60)]
    want = []
    for key in "ab":
        moments = sorted({m for k, m, _ in events if k == key})
        moments = [m for m in moments if sum(c for k, n, c in events if k == key and n == m)]
        for m, until in zip(moments, [*moments[1:], None]):
            want.append((key, m, sum(c for k, n, c in events if k == key and n <= m), until))
    df = spark.createDataFrame(events, "key string, moment long, change int")
    for span in (1, 7, 1_000):
        got = running_levels(df, ["key"], span).select("key", "moment", "level", "until").collect()
        assert sorted(map(tuple, got), key=lambda r: r[:2]) == want


def test_a_film_runs_out_only_while_all_copies_are_away(spark):
    at = lambda day, hour=0: dt.datetime(2024, 2, day, hour)
    stock = [(1, 7, 1), (2, 7, 1), (3, 8, 1), (4, 9, 2)]
    away = [(1, at(1), at(5)), (1, at(3), at(6)), (2, at(5, 12), None), (3, at(4), at(4)), (3, at(9), at(8)),
            (4, dt.datetime(2023, 12, 1), dt.datetime(2024, 1, 1, 1, 30)), (99, at(1), at(2))]
    inventory = spark.createDataFrame(stock, "inventory_id long, film_id int, store_id long")
    rental = spark.createDataFrame(away, "inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz")
    got = {tuple(r) for r in rentals.film_store_shortages(inventory, rental).collect()}
    assert got == {(1, 7, 2, 2, 12.0), (1, 8, 1, 0, 0.0), (2, 9, 1, 1, 1.5)}
    assert rentals.film_store_shortages(inventory, rental.limit(0)).where("peak_out > 0").isEmpty()


def test_segments_keep_equal_clients_together(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice((1, 2, 40)), float(rng.choice((10, 900))), rng.choice((1, 50)), 1) for i in range(300)]
    schema = "client_id long, purchases long, revenue double, days_since_purchase int, is_buyer int"
    features = spark.createDataFrame([*rows, (999, 0, 0.0, None, 0)], schema)
    got = {r.client_id: r for r in buyers.client_segments(features).collect()}
    assert sorted(got) == list(range(300))
    assert {r.segment for r in got.values()} == {1, 2, 3, 4, 5}
    assert len({(r[1:4], got[r[0]].segment) for r in rows}) == len({r[1:4] for r in rows})
    means = [[r.revenue_score for r in got.values() if r.segment == s] for s in range(1, 6)]
    means = [sum(m) / len(m) for m in means]
    assert means == sorted(means, reverse=True)
    again = buyers.client_segments(features.repartition(7, "revenue")).collect()
    assert {r.client_id: r.segment for r in again} == {i: r.segment for i, r in got.items()}
    few = buyers.client_segments(spark.createDataFrame([(1, 2, 5.0, 3, 1), (2, 2, 5.0, 3, 1), (3, 9, 50.0, 3, 1)], schema))
    assert {r.client_id: (r.segment, r.recency_score) for r in few.collect()} == {1: (2, 0.0), 2: (2, 0.0), 3: (1, 0.0)}
    assert buyers.client_segments(features.limit(0)).isEmpty()


@pytest.mark.parametrize("values,kind", [
    (["1", "-2", "+3", None], "bigint"), (["1", "9223372036854775808"], "double"), (["1", "2.5e3", "NaN", "-Infinity"], "double"),
    (["2024-01-31 08:05:09.123456", None], "timestamp"), (["2024-02-31 08:05:09.123456"], "string"),
    (["1", " 2"], "string"), (["1", "2\n"], "string"), (["7", "x"], "string"), ([None, None], "string"), ([], "string"),
    (["1", "2024-01-31 08:05:09.123456"], "string"), (["1d"], "string")])
def test_one_value_decides_the_type(spark, values, kind):
    rows = spark.createDataFrame([(v,) for v in values], "`a.b` string")
    filled = [v for v in values if v is not None]
    assert [tuple(r) for r in column_profile(rows).collect()] == [("a.b", kind, len(values), len(filled), len(set(filled)))]


def test_imported_tables_are_typed(spark, tmp_path):
    export = tmp_path / "notes"
    export.mkdir()
    (export / "part.csv").write_text('id,note,at\n1,"a, ""b""\nc",2024-01-31 08:05:09.123456\n2,,\n')
    tables, report = import_csv_exports(spark, {"notes": str(export)}, str(tmp_path / "tables"))
    assert tables.read("notes").dtypes == [("id", "bigint"), ("note", "string"), ("at", "timestamp_ntz")]
    assert sorted(map(tuple, tables.read("notes").collect())) == [
        (1, 'a, "b"\nc', dt.datetime(2024, 1, 31, 8, 5, 9, 123456)), (2, None, None)]
    assert [tuple(r)[2:] for r in report.collect()] == [("bigint", 2, 2, 2), ("string", 2, 1, 1), ("timestamp", 2, 1, 1)]
