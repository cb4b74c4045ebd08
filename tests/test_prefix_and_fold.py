import random

import pytest
from pyspark.sql import functions as F

from marquee.operators import seats
from marquee.operators.prefix import prefix_totals
from marquee.operators.seats import seat_fold


@pytest.mark.parametrize("chunk", [1, 3, 7, 1000])
def test_prefix_totals_match_brute_force_across_chunks(spark, chunk):
    rng = random.Random(chunk)
    # One hot key holds most rows; orders repeat so ties fall back to the id.
    rows = [(rng.choice(["hot"] * 6 + ["a", "b", None]), rng.randrange(0, 40), f"r{i:03d}",
             rng.choice([None, rng.randrange(-5, 10)])) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, o long, id string, v long")
    got = {r.id: (r.s, r.m) for r in prefix_totals(
        df, ["k"], "o", [("v", "s", "sum"), ("v", "m", "max")], chunk_size=chunk, tie="id").collect()}
    for k, o, i, _ in rows:
        earlier = [v for k2, o2, i2, v in rows if k2 == k and k is not None and (o2, i2) < (o, i) and v is not None]
        if k is None:
            continue
        assert got[i] == ((sum(earlier) if earlier else None), (max(earlier) if earlier else None)), i


@pytest.mark.parametrize("chunk", [1, 4, 50])
def test_seat_fold_matches_serial_fold_across_chunks(spark, chunk):
    rng = random.Random(chunk)
    starts = {1: 5, 2: 0, 3: 12, 4: -2}
    events = []
    for i in range(200):
        flight = rng.choice([1, 1, 1, 3, 2, 4])
        op = rng.choice(["take", "take", "take", "add", "observe"])
        events.append((flight, i * rng.randrange(1, 3), f"e{i:03d}", op, rng.randrange(0, 5)))
    got = {r.request_id: (r.accepted, r.available_after) for r in seat_fold(
        spark.createDataFrame(events, "flight_id long, seq long, request_id string, op string, seats long"),
        spark.createDataFrame(list(starts.items()), "flight_id long, available long"), chunk_size=chunk).collect()}
    avail = dict(starts)
    for flight, _, rid, op, seats in sorted(events, key=lambda e: (e[1], e[2])):
        ok = None
        if op == "take":
            ok = avail[flight] >= seats
            if ok:
                avail[flight] -= seats
        elif op == "add":
            avail[flight] += seats
        assert got[rid] == (ok, avail[flight]), rid


def test_seat_fold_stays_bounded_for_huge_counters(spark):
    events = [(9, i, f"h{i:03d}", "take" if i % 3 else "add", 7) for i in range(60)]
    start = spark.createDataFrame([(9, 10**12)], "flight_id long, available long")
    got = sorted(seat_fold(spark.createDataFrame(events, "flight_id long, seq long, request_id string, op string, seats long"),
                           start, chunk_size=5).collect(), key=lambda r: r.seq)
    x = 10**12
    for r, (_, _, _, op, seats) in zip(got, events):
        x = x - seats if op == "take" else x + seats
        assert r.available_after == x


def test_running_minimum_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [("k", rng.randrange(0, 30), f"r{i:02d}", rng.randrange(-3, 4)) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, o long, id string, v long")
    got = {r.id: r.lo for r in prefix_totals(df, ["k"], "o", [("v", "lo", "min")], chunk_size=4, tie="id").collect()}
    for _, o, i, _ in rows:
        earlier = [v for _, o2, i2, v in rows if (o2, i2) < (o, i)]
        assert got[i] == (min(earlier) if earlier else None)


def test_flights_with_few_events_need_no_transfer_tables(spark, monkeypatch):
    """Only the flight with more events than a chunk holds is summarised chunk by chunk."""
    def refuse(pdf):
        assert set(pdf["flight_id"]) == {7}
        return transfer(pdf)
    transfer = seats._transfer
    monkeypatch.setattr(seats, "_transfer", refuse)
    events = [(flight, i, f"{flight}-{i}", "take", 1) for flight, n in ((7, 9), (8, 3), (9, 3)) for i in range(n)]
    got = seat_fold(spark.createDataFrame(events, "flight_id long, seq long, request_id string, op string, seats long"),
                    spark.createDataFrame([(7, 5), (8, 2), (9, 9)], "flight_id long, available long"), chunk_size=4)
    assert {row.flight_id: row.n for row in got.where("accepted").groupBy("flight_id").agg(F.count("*").alias("n")).collect()} == {
        7: 5, 8: 2, 9: 3}
