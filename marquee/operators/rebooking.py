"""Passengers of cancelled flights, moved to later flights on the same route that still have room."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUTE = ["origin", "destination"]
BLOCK = 256
_MOVES = "booking_id string, old_flight_id long, new_flight_id long, seat_count int"


class _OpenFlights:
    """The flights of one route by departure, with the most seats left in each block of them."""

    def __init__(self, flights: pd.DataFrame) -> None:
        self.leaves, self.ids = flights["at"].to_numpy(), flights["flight_id"].to_numpy()
        self.seats = np.zeros(-(-len(flights) // BLOCK) * BLOCK, dtype=np.int64)
        self.seats[:len(flights)] = flights["seats"]
        self.most = self.seats.reshape(-1, BLOCK).max(axis=1)

    def take(self, not_before: int, seats: int) -> int | None:
        """Take seats on the first flight that has enough, and return its id."""
        first = int(np.searchsorted(self.leaves, not_before))
        block = first // BLOCK
        found = np.flatnonzero(self.seats[first:(block + 1) * BLOCK] >= seats)
        if not len(found):
            blocks = np.flatnonzero(self.most[block + 1:] >= seats)
            if not len(blocks):
                return None
            block += 1 + int(blocks[0])
            first = block * BLOCK
            found = np.flatnonzero(self.seats[first:first + BLOCK] >= seats)
        place = first + int(found[0])
        self.seats[place] -= seats
        self.most[block] = self.seats[block * BLOCK:(block + 1) * BLOCK].max()
        return int(self.ids[place])


def _serve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Serve the bookings of each route in order; its flights come before them."""
    route, timetable, flights = None, [], None
    for batch in batches:
        moves = []
        for names, rows in batch.groupby(ROUTE, sort=False):
            if names != route:
                route, timetable, flights = names, [], None
            timetable.append(rows[rows["booking_id"].isna()])
            waiting = rows[rows["booking_id"].notna()]
            if len(waiting) and flights is None:
                flights, timetable = _OpenFlights(pd.concat(timetable)), []
            for row in waiting.itertuples(index=False):
                moves.append((row.booking_id, row.flight_id, flights.take(row.not_before, row.seats), row.seats))
        found = pd.DataFrame(moves, columns=["booking_id", "old_flight_id", "new_flight_id", "seat_count"])
        yield found.astype({"new_flight_id": "Int64"})


def rebook_cancelled_flights(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """The new flight of each confirmed booking on a cancelled flight, or NULL where none has room.

    Bookings are served by ``created_at``, then id.  Each moves whole to the earliest scheduled flight of its
    route that leaves no sooner than the cancelled one and still has enough seats.

    What one booking takes decides what the next one finds, so a route is served in one task.  That task
    streams the bookings and holds only three numbers for each later flight of the route.
    """
    cancelled = flights.where("status = 'CANCELLED'").select(F.col("id").alias("flight_id"), *ROUTE, F.unix_micros("departure_time").alias("not_before"))
    waiting = (bookings.where("status = 'CONFIRMED' and seat_count >= 1").join(cancelled, "flight_id")
               .select(*ROUTE, F.unix_micros("created_at").alias("at"), "flight_id", F.col("id").alias("booking_id"),
                       F.col("seat_count").alias("seats"), "not_before"))
    since = cancelled.groupBy(*ROUTE).agg(F.min("not_before").alias("since"))
    leaves = F.unix_micros("departure_time")
    timetable = (flights.where("status = 'SCHEDULED' and available_seats >= 1").join(since, ROUTE).where(leaves >= F.col("since"))
                 .select(*ROUTE, leaves.alias("at"), F.col("id").alias("flight_id"), F.lit(None).cast("string").alias("booking_id"),
                         F.col("available_seats").alias("seats"), F.lit(0).cast("long").alias("not_before")))
    order = [*ROUTE, F.col("booking_id").isNotNull(), "at", F.when(F.col("booking_id").isNull(), F.col("flight_id")), "booking_id"]
    return timetable.unionByName(waiting).repartition(*ROUTE).sortWithinPartitions(*order).mapInPandas(_serve, _MOVES)


def rebooked_state(flights: DataFrame, reservations: DataFrame, bookings: DataFrame, moves: DataFrame, moved_at: str) -> dict[str, DataFrame]:
    """The three tables after the moves: bookings and their active reservations name the new flight.

    A new flight loses the seats of the bookings that it takes in; a cancelled one gets back those
    of the active reservations that leave it.  Prices stay as charged.
    """
    moved = moves.where("new_flight_id is not null").select("booking_id", "new_flight_id", "seat_count")
    stamp = F.lit(moved_at).cast("timestamp")

    def changed(table: DataFrame, key: str) -> DataFrame:
        to = moved.select(F.col("booking_id").alias(key), "new_flight_id")
        hit = F.col("new_flight_id").isNotNull() & F.col("status").isin("ACTIVE", "CONFIRMED")
        return table.join(to, key, "left").select(*[
            F.when(hit, {"flight_id": F.col("new_flight_id"), "updated_at": stamp}[name]).otherwise(F.col(name)).alias(name)
            if name in ("flight_id", "updated_at") else name for name in table.columns])

    left = (reservations.where("status = 'ACTIVE'").join(moved.select("booking_id"), "booking_id", "left_semi")
            .select(F.col("flight_id").alias("id"), F.col("seat_count").cast("long").alias("seats")))
    taken = moved.select(F.col("new_flight_id").alias("id"), (-F.col("seat_count")).cast("long").alias("seats"))
    change = left.unionByName(taken).groupBy("id").agg(F.sum("seats").alias("_change"))
    seats = (F.col("available_seats") + F.coalesce("_change", F.lit(0))).cast("int")
    return {"flights": flights.join(change, "id", "left").withColumn("available_seats", seats).select(*flights.columns),
            "seat_reservations": changed(reservations, "booking_id"), "bookings": changed(bookings, "id")}
