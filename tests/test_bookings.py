import datetime as dt

import pandas as pd
import pytest

from marquee.operators.seats import seat_fold
from marquee.plans import bookings as bk
from marquee.sources.tables import read_table
from tests import serial
from tests.conftest import data_dir


def frames(folder):
    return {n: pd.read_parquet(f"{folder}/{n}.parquet")
            for n in ("flights", "seat_reservations", "bookings", "booking_requests")}


def tables(spark, folder):
    return {n: read_table(spark, folder, n) for n in ("flights", "seat_reservations", "bookings", "booking_requests")}


def test_fold_contention_example_with_tiny_chunks(spark):
    events = spark.createDataFrame(
        [(1, 1, "a", "take", 3), (1, 2, "b", "take", 4), (1, 3, "c", "take", 2), (1, 4, "d", "add", 1),
         (1, 5, "e", "take", 1), (1, 6, "f", "observe", 0), (1, 7, "g", "add", 2), (1, 8, "h", "check", 2), (1, 9, "i", "check", 3)], "flight_id long, seq long, request_id string, op string, seats long")
    start = spark.createDataFrame([(1, 5)], "flight_id long, available long")
    for chunk in (1, 2, 100):
        rows = sorted(seat_fold(events, start, chunk_size=chunk).collect(), key=lambda r: r.seq)
        assert [(r.request_id, r.accepted, r.available_after) for r in rows] == [
            ("a", True, 2), ("b", False, 2), ("c", True, 0), ("d", None, 1), ("e", True, 0), ("f", None, 0),
            ("g", None, 2), ("h", True, 2), ("i", False, 2)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reserve_seats_equals_serial_model(spark, scale):
    folder = data_dir(scale)
    f = frames(folder)
    expected = serial.reserve(f["flights"], f["seat_reservations"], f["booking_requests"])
    t = tables(spark, folder)
    got = {r.request_id: (r.verdict, r.available_after)
           for r in bk.reserve_seats(t["flights"], t["seat_reservations"], t["booking_requests"]).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_apply_booking_requests_equals_serial_model(spark, scale):
    folder = data_dir(scale)
    f = frames(folder)
    expected, _ = serial.apply_bookings(f["flights"], f["seat_reservations"], f["bookings"], f["booking_requests"])
    t = tables(spark, folder)
    got = {r.request_id: (r.kind, r.error_code) for r in bk.apply_booking_requests(
        t["flights"], t["seat_reservations"], t["bookings"], t["booking_requests"]).collect()}
    assert got == {k: (v[0], v[1]) for k, v in expected.items()}


def test_create_and_cancel_alone_equal_serial_model(spark):
    folder = data_dir("sf0.01")
    f = frames(folder)
    creates_only = f["booking_requests"][f["booking_requests"]["kind"] == "create"]
    expected, _ = serial.apply_bookings(f["flights"], f["seat_reservations"], f["bookings"], creates_only)
    t = tables(spark, folder)
    got = {r.request_id: (r.error_code, r.total_price) for r in bk.create_bookings(
        t["flights"], t["seat_reservations"], t["booking_requests"]).collect()}
    assert got == {k: (v[1], v[2]) for k, v in expected.items()}
    cancels_only = f["booking_requests"][f["booking_requests"]["kind"] == "cancel"]
    expected, _ = serial.apply_bookings(f["flights"], f["seat_reservations"], f["bookings"], cancels_only)
    got = {r.request_id: (r.error_code, r.release_verdict) for r in bk.cancel_bookings(
        t["bookings"], t["seat_reservations"], t["booking_requests"]).collect()}
    assert got == {k: (v[1], v[2]) for k, v in expected.items()}


def test_booking_state_conserves_seats(spark):
    folder = data_dir("sf0.01")
    f = frames(folder)
    _, final_avail = serial.apply_bookings(f["flights"], f["seat_reservations"], f["bookings"], f["booking_requests"])
    t = tables(spark, folder)
    verdicts = bk.apply_booking_requests(t["flights"], t["seat_reservations"], t["bookings"], t["booking_requests"])
    state = bk.booking_state(t["flights"], t["seat_reservations"], t["bookings"], t["booking_requests"], verdicts)
    assert {r.id: r.available_seats for r in state["flights"].collect()} == final_avail
    assert state["seat_reservations"].select("booking_id").distinct().count() == state["seat_reservations"].count()
    accepted = verdicts.where("kind = 'create' AND error_code IS NULL").count()
    assert state["bookings"].count() == t["bookings"].count() + accepted


def test_a_reserved_id_takes_no_more_seats(spark):
    """Made-up case: id ``r`` holds 2 seats already; booking and cancelling it gives back just those."""
    t = tables(spark, data_dir("odd"))
    at = dt.datetime(2026, 5, 30)
    flight = t["flights"].where("available_seats > 5").limit(1).cache()
    before = flight.first()
    reservations = spark.createDataFrame([(1, before.id, "r", 2, "ACTIVE", at, at)], t["seat_reservations"].select(
        "id", "flight_id", "booking_id", "seat_count", "status", "created_at", "updated_at").schema)
    names = ["request_id", "seq", "requested_at", "kind", "booking_id", "user_id", "flight_id", "passenger_name",
             "passenger_email", "seat_count"]
    create = ("r", 1, at, "create", None, "u", before.id, "A", "a@b.cd", 3)
    cancel = ("x", 2, at, "cancel", "r", None, None, None, None, None)
    for rows, seats, status in (([create], 0, "ACTIVE"), ([create, cancel], 2, "RELEASED")):
        requests = spark.createDataFrame(rows, t["booking_requests"].select(*names).schema)
        none = t["bookings"].limit(0)
        verdicts = bk.apply_booking_requests(flight, reservations, none, requests)
        assert {r.error_code for r in verdicts.collect()} == {None}
        state = bk.booking_state(flight, reservations, none, requests, verdicts)
        assert state["flights"].first().available_seats == before.available_seats + seats
        assert [(r.booking_id, r.seat_count, r.status) for r in state["seat_reservations"].collect()] == [("r", 2, status)]
        assert state["bookings"].count() == 1
