"""Ride-feed results checked against plain-Python versions computed on collected rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from stratalake.plans import rides as P
from stratalake.sources.tables import read_table
from stratalake.streaming import rides as RS
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def _messages(spark, scale):
    return read_table(spark, data_dir(scale), "ride_messages").collect()


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def _event(value_text):
    try:
        e = json.loads(value_text) if value_text is not None else None
    except ValueError:
        return None
    if not isinstance(e, dict):
        return None
    parts = [e.get("ride"), e.get("driver"), e.get("user")]
    if not all(isinstance(p, dict) for p in parts):
        return None
    if parts[0].get("ride_uuid") is None or parts[1].get("driver_uuid") is None \
            or parts[2].get("user_uuid") is None:
        return None
    return e


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_and_split(spark, scale):
    msgs = _messages(spark, scale)
    decoded = RS.decode_messages(read_table(spark, data_dir(scale), "ride_messages"))
    want = {(m.partition, m.offset): (_text(m.key), _text(m.value)) for m in msgs}
    got = {(r.partition, r.offset): (r.key_text, r.value_text) for r in decoded.collect()}
    assert got == want
    good = {(r.partition, r.offset) for r in P.good_from_raw(spark, data_dir(scale)).collect()}
    want_good = {(m.partition, m.offset) for m in msgs if _event(_text(m.value)) is not None}
    assert good == want_good


@pytest.mark.parametrize("scale", ["odd"])
def test_latest_drivers_users_and_overlaps(spark, scale):
    msgs = sorted(_messages(spark, scale), key=lambda m: (m.timestamp, m.partition, m.offset))
    drivers, users, triples = {}, {}, set()
    for m in msgs:
        e = _event(_text(m.value))
        if e is None:
            continue
        d, u = e["driver"], e["user"]
        drivers[d["driver_uuid"]] = (d.get("name"), d.get("surname"), d.get("car_uuid"),
                                     d.get("effective_from"), d.get("expiry_date"))
        users[u["user_uuid"]] = (u.get("name"), u.get("surname"), u.get("is_driver"))
        triples.add((d["driver_uuid"], d.get("effective_from"), d.get("expiry_date")))
    good = P.good_from_raw(spark, data_dir(scale))
    got_d = {r.driver_uuid: tuple(r)[1:] for r in RS.latest_drivers(RS.driver_versions(good))
             .select(*RS.DRIVER_COLUMNS).collect()}
    assert got_d == drivers
    got_u = {r.user_uuid: tuple(r)[1:] for r in RS.latest_users(RS.user_versions(good))
             .select(*RS.USER_COLUMNS).collect()}
    assert got_u == users
    unified = P.unified_users_from_raw(spark, data_dir(scale))
    assert unified.count() == len(users) + len(drivers)

    def ts(s):
        try:
            return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S") if s else None
        except ValueError:
            return None

    by_driver = {}
    for d, ef, ex in triples:
        by_driver.setdefault(d, set()).add((ts(ef), ts(ex)))
    want = set()
    for d, ranges in by_driver.items():
        ordered = sorted(ranges, key=lambda r: (r[0] is None, r[0] or dt.datetime.min,
                                                r[1] is None, r[1] or dt.datetime.min))
        for i, (ef, ex) in enumerate(ordered):
            nxt = ordered[i + 1][0] if i + 1 < len(ordered) else None
            if ef is None or ex is None or not ef < ex or (nxt is not None and ex > nxt):
                want.add((d, ef, ex, nxt))
    got = {tuple(r) for r in P.driver_validity_overlaps(good).collect()}
    assert got == want
