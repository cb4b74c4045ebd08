"""Journeys with changes against SQL, and rebooking against a plain loop, on dense made-up timetables."""

import datetime as dt
import random

import pytest

from marquee.operators import flights, rebooking
from tests import oracle
from tests.conftest import data_dir

START = dt.datetime(2026, 3, 1, 20)


@pytest.fixture(scope="module")
def timetable(spark):
    draw = random.Random(8)
    rows = []
    for i in range(400):
        leaves = START + dt.timedelta(minutes=15 * draw.randrange(300))
        rows.append((i, draw.choice("AABCDEFG "), draw.choice("AABCDEFG"), leaves, leaves + dt.timedelta(minutes=15 * draw.randrange(-1, 30)),
                     draw.choice(["SCHEDULED"] * 5 + ["CANCELLED"]), draw.randrange(5), float(draw.randrange(900))))
    return spark.createDataFrame(rows, "id long, origin string, destination string, departure_time timestamp, arrival_time timestamp, "
                                       "status string, available_seats int, price double").withColumn("price", flights.F.col("price").cast("decimal(12,2)"))


@pytest.mark.parametrize("find,sql", [(flights.earliest_arrivals, flights.EARLIEST_ARRIVALS_SQL),
                                      (flights.quickest_connections, flights.QUICKEST_CONNECTIONS_SQL)])
def test_journeys_equal_their_sql(timetable, find, sql):
    con = oracle.duck(data_dir("sf0.001"))
    con.execute("DROP VIEW flights")
    table = timetable.toPandas()
    table[["departure_time", "arrival_time"]] = table[["departure_time", "arrival_time"]].apply(lambda times: times.dt.tz_localize("UTC"))
    con.register("flights", table)
    found = find(timetable)
    assert oracle.compare(found, con, sql) > 100
    assert {len(row.flight_ids) for row in found.collect()} >= {2, 3}
    assert "CartesianProduct" not in found._jdf.queryExecution().executedPlan().toString()


def rebooked_by_force(timetable, bookings):
    """Serve one booking after the other, trying each flight in turn."""
    table = {row.id: row for row in timetable}
    seats = {row.id: row.available_seats for row in timetable}
    moves = {}
    for booking, flight, count, status, _ in sorted(bookings, key=lambda row: (row[4], row[0].encode())):
        old = table.get(flight)
        if old is None or old.status != "CANCELLED" or status != "CONFIRMED" or count < 1:
            continue
        fits = [(row.departure_time, row.id) for row in timetable if row.status == "SCHEDULED" and seats[row.id] >= count
                and (row.origin, row.destination) == (old.origin, old.destination) and row.departure_time >= old.departure_time]
        moves[booking] = (flight, min(fits)[1] if fits else None, count)
        if fits:
            seats[min(fits)[1]] -= count
    return moves


@pytest.mark.parametrize("block,batch", [(256, 10_000), (2, 3)])
def test_rebooking_equals_a_plain_loop(spark, timetable, monkeypatch, block, batch):
    monkeypatch.setattr(rebooking, "BLOCK", block)
    draw = random.Random(block)
    bookings = [(f"b{i}", draw.randrange(410), draw.randrange(4), draw.choice(["CONFIRMED"] * 4 + ["CANCELLED"]),
                 START + dt.timedelta(minutes=draw.randrange(50))) for i in range(2500)]
    table = spark.createDataFrame(bookings, "id string, flight_id long, seat_count int, status string, created_at timestamp").withColumn(
        "updated_at", rebooking.F.col("created_at"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        moves = rebooking.rebook_cancelled_flights(timetable, table).cache()
        found = {row.booking_id: tuple(row)[1:] for row in moves.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == rebooked_by_force(timetable.collect(), bookings)
    moved = {booking: new for booking, (_, new, _) in found.items() if new is not None}
    assert 20 < len(moved) < len(found)

    reservations = table.selectExpr("xxhash64(id) as id", "id as booking_id", "flight_id", "seat_count", "'ACTIVE' as status", "created_at", "updated_at")
    state = rebooking.rebooked_state(timetable, reservations, table, moves, "2026-06-02 00:00:00")
    assert {row.id: row.flight_id for row in state["bookings"].collect()} == {row[0]: moved.get(row[0], row[1]) for row in bookings}
    assert {row.booking_id: row.flight_id for row in state["seat_reservations"].collect()} == {row[0]: moved.get(row[0], row[1]) for row in bookings}
    seats = {row.id: row.available_seats for row in timetable.collect()}
    for old, new, count in found.values():
        if new is not None:
            seats[old] += count
            seats[new] -= count
    assert {row.id: row.available_seats for row in state["flights"].collect()} == seats
    assert min(seats.values()) >= 0
