"""Flight search, lookups and booking-request rules over whole request tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.checks import is_blank
from marquee.operators.prefix import prefix_totals
from marquee.schemas import FLIGHT_STATUSES
from marquee.sources.tables import stored

NOT_FOUND = "NOT_FOUND"
EMAIL_PATTERN = r"\A[^@\s]+@[^@\s]+\z"
MAX_EMAIL_LENGTH = 255
# Four weeks of a timeline, in half microseconds.
TIMELINE_CHUNK = 2 * 28 * 86400 * 10**6
LEAST_TRANSFER, MOST_TRANSFER = 45 * 60, 12 * 3600


def distinct_requests(requests: DataFrame, kinds: list[str]) -> DataFrame:
    return requests.where(F.col("kind").isin(kinds)).dropDuplicates(["request_id"])


def search_flights(flights: DataFrame, searches: DataFrame) -> DataFrame:
    """SCHEDULED flights on each search's exact route, on its UTC departure date when one is given.

    Searches with a blank airport return nothing.  Dated searches join on (route, departure
    date) and dateless ones on the route, so a busy route never pairs a dated search with
    flights of other days.  Sold-out flights are included.
    """
    s = (searches.select("origin", "destination", "search_date").distinct()
         .where(~is_blank(F.col("origin")) & ~is_blank(F.col("destination"))))
    scheduled = flights.where(F.col("status") == "SCHEDULED").select(
        F.col("id").alias("flight_id"), "origin", "destination",
        F.to_date("departure_time").alias("search_date"))
    dated = s.where(F.col("search_date").isNotNull()).join(scheduled, ["origin", "destination", "search_date"])
    undated = (s.where(F.col("search_date").isNull())
               .join(scheduled.drop("search_date"), ["origin", "destination"]))
    return dated.select("origin", "destination", "search_date", "flight_id").unionByName(
        undated.select("origin", "destination", "search_date", "flight_id"))


def searches_from_requests(flights: DataFrame, requests: DataFrame) -> DataFrame:
    """Two searches per requested flight that exists: its route on its departure date, and undated."""
    ids = requests.select("flight_id").where(F.col("flight_id").isNotNull()).distinct()
    f = flights.select(F.col("id").alias("flight_id"), "origin", "destination",
                       F.to_date("departure_time").alias("search_date"))
    routes = ids.join(f, "flight_id")
    return (routes.select("origin", "destination", "search_date")
            .unionByName(routes.select("origin", "destination", F.lit(None).cast("date").alias("search_date"))))


def _first_legs(flights: DataFrame) -> DataFrame:
    """Scheduled flights between two named airports that arrive after they depart."""
    return flights.where((F.col("status") == "SCHEDULED") & ~is_blank(F.col("origin")) & ~is_blank(F.col("destination"))
                         & (F.col("origin") != F.col("destination")) & (F.col("arrival_time") > F.col("departure_time")))


def earliest_arrivals(flights: DataFrame, changes: int = 2) -> DataFrame:
    """From each airport and departure date: how to reach every other airport soonest.

    Trips take scheduled flights with at most ``changes`` changes, each with ``LEAST_TRANSFER`` to
    ``MOST_TRANSFER`` seconds between arrival and departure, and never return to where they began.  Of equally
    early arrivals the one with fewest changes counts, then the smallest flight ids.

    Flights meet only those that leave the same airport in the same or the next block of time.  Of all trips
    that end with the same flight just the best goes on, so the number of trips doesn't multiply with each change.
    """
    legs = _first_legs(flights)
    block = lambda seconds: F.floor(seconds / MOST_TRANSFER)
    onward = legs.select(F.col("origin").alias("at"), block(F.unix_seconds("departure_time")).alias("block"),
                         F.unix_seconds("departure_time").alias("leaves"), F.unix_seconds("arrival_time").alias("lands"),
                         F.col("id").alias("flight_id"), F.col("destination").alias("next"))
    trips = legs.select("origin", F.to_date("departure_time").alias("date"), F.col("destination").alias("at"),
                        F.unix_seconds("arrival_time").alias("lands"), F.array("id").alias("flight_ids"))
    found = [trips]
    for _ in range(changes):
        ready = F.col("lands") + LEAST_TRANSFER
        waiting = trips.select("origin", "date", "at", F.col("lands").alias("landed"), "flight_ids", F.explode(
            F.array_distinct(F.array(block(ready), block(F.col("lands") + MOST_TRANSFER)))).alias("block"))
        waits = F.col("leaves") - F.col("landed")
        trips = (waiting.join(onward, ["at", "block"]).where(waits.between(LEAST_TRANSFER, MOST_TRANSFER) & (F.col("next") != F.col("origin")))
                 .groupBy("origin", "date", "flight_id", F.col("next").alias("at"), "lands").agg(F.min("flight_ids").alias("flight_ids"))
                 .select("origin", "date", "at", "lands", F.concat("flight_ids", F.array("flight_id")).alias("flight_ids")))
        found.append(trips)
    best = F.min(F.struct("lands", F.size("flight_ids").alias("flights"), "flight_ids")).alias("best")
    return reduce(DataFrame.unionByName, found).groupBy("origin", "date", F.col("at").alias("destination")).agg(best).select(
        "origin", "date", "destination", F.timestamp_seconds("best.lands").alias("arrives_at"),
        (F.col("best.flights") - 1).alias("changes"), "best.flight_ids")


def _next_flights(waiting: DataFrame, onward: DataFrame, keys: list[str]) -> DataFrame:
    """Give each row of ``waiting`` the smallest ``way`` of ``onward`` with its ``keys`` that leaves once it is ``ready``.

    Both stand in one timeline per key, read from its end, where a running minimum holds the best way
    that still leaves later.  So a row needs no pairing with all later flights.  Rows without a way on are dropped.
    """
    rows = waiting.select(*keys, (1 - 2 * F.unix_micros("ready")).alias("place"), F.struct(*waiting.columns).alias("row"))
    ways = onward.select(*keys, (-2 * F.unix_micros("leaves")).alias("place"), "way")
    found = prefix_totals(rows.unionByName(ways, allowMissingColumns=True), keys, "place", [("way", "best", "min")], TIMELINE_CHUNK)
    return found.where("row is not null and best is not null").select("row.*", "best")


def quickest_connections(flights: DataFrame, transfer_minutes: int = 60) -> DataFrame:
    """Per airport pair and departure date, the journey with one or two changes that takes least time.

    Journeys take scheduled flights, wait at least ``transfer_minutes`` at each change, however long, and see
    no airport twice.  Ties go to fewer flights, then to the smaller flight ids.

    For each flight and place to go on to, only the way that arrives there first matters.  These ways are found
    for one more flight, then from them for two.  Where the best way on leads back through the airport where
    the journey began, the stops are tried one by one.
    """
    legs = flights.where((F.col("status") == "SCHEDULED") & ~is_blank(F.col("origin")) & ~is_blank(F.col("destination"))
                         & (F.col("origin") != F.col("destination")))
    price = F.col("price").cast("decimal(12,2)")
    onward = legs.select(F.col("origin").alias("stop"), F.col("destination").alias("target"), F.col("departure_time").alias("leaves"),
                         F.struct(F.col("arrival_time").alias("lands"), F.array("id").alias("flight_ids"), price.alias("price")).alias("way"))
    first = legs.select("origin", F.col("destination").alias("stop"), "departure_time", F.col("id").alias("first_id"), price.alias("first_price"),
                        (F.col("arrival_time") + F.make_dt_interval(mins=F.lit(transfer_minutes))).alias("ready"))

    def reach(ways: DataFrame) -> DataFrame:
        targets = ways.select("stop", "target").distinct()
        return first.join(targets, "stop").where("target <> origin")

    one_change = stored(_next_flights(reach(onward), onward, ["stop", "target"]), "connections")
    # The same journeys, seen from the airport before them, are the ways on of a first flight.
    onward_twice = one_change.select(
        F.col("origin").alias("stop"), "target", F.col("stop").alias("via"), F.col("departure_time").alias("leaves"),
        F.struct("best.lands", F.concat(F.array("first_id"), "best.flight_ids").alias("flight_ids"),
                 (F.col("first_price") + F.col("best.price")).cast("decimal(12,2)").alias("price"), F.col("stop").alias("via")).alias("way"))
    two_changes = _next_flights(reach(onward_twice), onward_twice, ["stop", "target"])
    back = F.col("best.via") == F.col("origin")
    vias = onward_twice.select("stop", "target", "via").distinct()
    around = two_changes.where(back).drop("best").join(vias, ["stop", "target"]).where("via <> origin")
    around = _next_flights(around, onward_twice, ["stop", "target", "via"]).drop("via")
    plain = [df.withColumn("best", F.struct("best.lands", "best.flight_ids", "best.price"))
             for df in (one_change, two_changes.where(~back), around)]
    journeys = reduce(DataFrame.unionByName, plain)
    best = F.min(F.struct((F.unix_micros("best.lands") - F.unix_micros("departure_time")).alias("takes"), F.size("best.flight_ids").alias("changes"),
                          F.concat(F.array("first_id"), "best.flight_ids").alias("flight_ids"), "departure_time", F.col("best.lands").alias("arrival_time"),
                          (F.col("first_price") + F.col("best.price")).cast("decimal(12,2)").alias("price"))).alias("journey")
    return (journeys.groupBy("origin", F.col("target").alias("destination"), F.to_date("departure_time").alias("date")).agg(best)
            .select("origin", "destination", "date", "journey.flight_ids", "journey.departure_time", "journey.arrival_time", "journey.price"))


def display_status(status) -> F.Column:
    return F.concat(F.lit("FLIGHT_STATUS_"),
                    F.when(status.isin(FLIGHT_STATUSES), status).otherwise(F.lit("UNSPECIFIED")))


def lookup_flights(flights: DataFrame, ids: DataFrame) -> DataFrame:
    """Flights by id in display form (price as text, prefixed status); unknown ids are NOT_FOUND."""
    wanted = ids.select("flight_id").where(F.col("flight_id").isNotNull()).distinct()
    f = flights.select(F.col("id").alias("flight_id"), "flight_number", "origin", "destination", "departure_time",
                       "arrival_time", "available_seats", F.col("price").cast("string").alias("price"),
                       display_status(F.col("status")).alias("display_status"), F.lit(True).alias("_found"))
    return wanted.join(f, "flight_id", "left").select(
        "flight_id", F.when(F.col("_found").isNull(), F.lit(NOT_FOUND)).alias("error_code"),
        "flight_number", "origin", "destination", "departure_time", "arrival_time", "available_seats",
        "price", "display_status")


def booking_request_problems(requests: DataFrame) -> DataFrame:
    """One row per (create request, field) breaking a booking request rule."""
    reqs = distinct_requests(requests, ["create"])
    email = F.col("passenger_email")
    checks = [
        ("user_id", is_blank(F.col("user_id"))),
        ("flight_id", F.col("flight_id").isNull()),
        ("passenger_name", is_blank(F.col("passenger_name"))),
        ("passenger_email", email.isNull() | (F.length(email) > MAX_EMAIL_LENGTH) | ~email.rlike(EMAIL_PATTERN)),
        ("seat_count", F.col("seat_count").isNull() | (F.col("seat_count") < 1)),
    ]
    kept = F.filter(F.array(*[F.struct(F.lit(n).alias("field"), F.coalesce(c, F.lit(True)).alias("bad"))
                              for n, c in checks]), lambda x: x["bad"])
    return reqs.select("request_id", "seq", F.explode(kept).alias("_f")).select("request_id", "seq", "_f.field")


def lookup_bookings(bookings: DataFrame, ids: DataFrame) -> DataFrame:
    """Bookings by id in any status; unknown ids are NOT_FOUND with NULLs."""
    wanted = ids.select("booking_id").where(F.col("booking_id").isNotNull()).distinct()
    b = bookings.select(F.col("id").alias("booking_id"), "user_id", "flight_id", "seat_count", "total_price",
                        "status", F.lit(True).alias("_found"))
    return wanted.join(b, "booking_id", "left").select(
        "booking_id", F.when(F.col("_found").isNull(), F.lit(NOT_FOUND)).alias("error_code"),
        "user_id", "flight_id", "seat_count", "total_price", "status")


def bookings_by_user(bookings: DataFrame, users: DataFrame) -> DataFrame:
    """Every booking, in any status, of the given users."""
    wanted = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return bookings.join(wanted, "user_id", "left_semi").select(
        "user_id", "id", "flight_id", "seat_count", "total_price", "status", "created_at")


def booking_reservation_reconciliation(bookings: DataFrame, reservations: DataFrame) -> DataFrame:
    """Every inconsistency between bookings and the seat reservations kept in another database."""
    b = bookings.select(F.col("id").alias("booking_id"), F.col("status").alias("b_status"),
                        F.col("flight_id").alias("b_flight"), F.col("seat_count").alias("b_seats"),
                        F.lit(True).alias("_b"))
    r = reservations.select("booking_id", F.col("status").alias("r_status"), F.col("flight_id").alias("r_flight"),
                            F.col("seat_count").alias("r_seats"), F.lit(True).alias("_r"))
    pair = b.join(r, "booking_id", "full_outer")
    both = F.col("_b").isNotNull() & F.col("_r").isNotNull()
    issues = [
        ("no_reservation", F.col("_r").isNull()),
        ("no_booking", F.col("_b").isNull()),
        ("confirmed_not_active", both & (F.col("b_status") == "CONFIRMED") & (F.col("r_status") != "ACTIVE")),
        ("cancelled_still_active", both & (F.col("b_status") == "CANCELLED") & (F.col("r_status") == "ACTIVE")),
        ("flight_mismatch", both & ~F.col("b_flight").eqNullSafe(F.col("r_flight"))),
        ("seat_mismatch", both & ~F.col("b_seats").eqNullSafe(F.col("r_seats"))),
    ]
    kept = F.filter(F.array(*[F.struct(F.lit(n).alias("issue"), F.coalesce(c, F.lit(False)).alias("bad"))
                              for n, c in issues]), lambda x: x["bad"])
    return pair.select("booking_id", F.explode(kept).alias("_i")).select("booking_id", "_i.issue")


def active_reserved_seats(reservations: DataFrame) -> DataFrame:
    return (reservations.where(F.col("status") == "ACTIVE").groupBy("flight_id")
            .agg(F.sum("seat_count").cast("long").alias("active_reserved")))


def seat_count_drift(flights: DataFrame, reservations: DataFrame) -> DataFrame:
    """Flights whose available seats differ from total seats minus active reserved seats."""
    joined = (flights.select(F.col("id").alias("flight_id"), "total_seats", "available_seats")
              .join(active_reserved_seats(reservations), "flight_id", "left")
              .withColumn("active_reserved", F.coalesce("active_reserved", F.lit(0)).cast("long")))
    drift = F.col("available_seats") - (F.col("total_seats") - F.col("active_reserved"))
    return joined.withColumn("drift", drift.cast("long")).where(F.col("drift") != 0).select(
        "flight_id", "total_seats", "available_seats", "active_reserved", "drift")


# Reference SQL (DuckDB) over the tables registered under their own names.
SEARCH_FLIGHTS_SQL = """
WITH ids AS (SELECT DISTINCT flight_id FROM booking_requests WHERE flight_id IS NOT NULL),
routes AS (SELECT f.origin, f.destination, CAST(timezone('UTC', f.departure_time) AS DATE) AS d
           FROM ids JOIN flights f ON f.id = ids.flight_id),
s AS (SELECT DISTINCT origin, destination, d AS search_date FROM routes
      UNION SELECT DISTINCT origin, destination, NULL FROM routes)
SELECT s.origin, s.destination, s.search_date, f.id AS flight_id FROM s JOIN flights f
  ON f.origin = s.origin AND f.destination = s.destination AND f.status = 'SCHEDULED'
 AND (s.search_date IS NULL OR CAST(timezone('UTC', f.departure_time) AS DATE) = s.search_date)
WHERE NOT regexp_full_match(s.origin, '\\s*') AND NOT regexp_full_match(s.destination, '\\s*')
"""

LOOKUP_FLIGHTS_SQL = """
SELECT i.flight_id, CASE WHEN f.id IS NULL THEN 'NOT_FOUND' END AS error_code, f.flight_number, f.origin,
       f.destination, f.departure_time, f.arrival_time, f.available_seats, CAST(f.price AS VARCHAR) AS price,
       CASE WHEN f.id IS NULL THEN NULL WHEN f.status IN ('SCHEDULED','DEPARTED','CANCELLED','COMPLETED')
            THEN 'FLIGHT_STATUS_' || f.status ELSE 'FLIGHT_STATUS_UNSPECIFIED' END AS display_status
FROM (SELECT DISTINCT flight_id FROM booking_requests WHERE flight_id IS NOT NULL) i
LEFT JOIN flights f ON f.id = i.flight_id
"""

VALIDATE_BOOKING_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM booking_requests WHERE kind = 'create'),
f AS (
  SELECT request_id, seq, 'user_id' AS field, coalesce(regexp_full_match(user_id, '\\s*'), true) AS bad FROM r
  UNION ALL SELECT request_id, seq, 'flight_id', flight_id IS NULL FROM r
  UNION ALL SELECT request_id, seq, 'passenger_name', coalesce(regexp_full_match(passenger_name, '\\s*'), true) FROM r
  UNION ALL SELECT request_id, seq, 'passenger_email', coalesce(length(passenger_email) > 255
        OR NOT regexp_full_match(passenger_email, '[^@\\s]+@[^@\\s]+'), true) FROM r
  UNION ALL SELECT request_id, seq, 'seat_count', coalesce(seat_count < 1, true) FROM r)
SELECT request_id, seq, field FROM f WHERE bad
"""

LOOKUP_BOOKINGS_SQL = """
SELECT i.booking_id, CASE WHEN b.id IS NULL THEN 'NOT_FOUND' END AS error_code, b.user_id, b.flight_id,
       b.seat_count, b.total_price, b.status
FROM (SELECT DISTINCT booking_id FROM booking_requests WHERE booking_id IS NOT NULL) i
LEFT JOIN bookings b ON b.id = i.booking_id
"""

BOOKINGS_BY_USER_SQL = """
SELECT user_id, id, flight_id, seat_count, total_price, status, created_at FROM bookings
WHERE user_id IN (SELECT user_id FROM booking_requests WHERE user_id IS NOT NULL)
"""

BOOKING_RESERVATION_RECONCILIATION_SQL = """
WITH p AS (SELECT coalesce(b.id, r.booking_id) AS booking_id, b.id AS bid, r.booking_id AS rid,
                  b.status AS bs, r.status AS rs, b.flight_id AS bf, r.flight_id AS rf,
                  b.seat_count AS bc, r.seat_count AS rc
           FROM bookings b FULL OUTER JOIN seat_reservations r ON r.booking_id = b.id)
SELECT booking_id, 'no_reservation' AS issue FROM p WHERE rid IS NULL
UNION ALL SELECT booking_id, 'no_booking' FROM p WHERE bid IS NULL
UNION ALL SELECT booking_id, 'confirmed_not_active' FROM p WHERE bid IS NOT NULL AND rid IS NOT NULL
  AND bs = 'CONFIRMED' AND rs <> 'ACTIVE'
UNION ALL SELECT booking_id, 'cancelled_still_active' FROM p WHERE bid IS NOT NULL AND rid IS NOT NULL
  AND bs = 'CANCELLED' AND rs = 'ACTIVE'
UNION ALL SELECT booking_id, 'flight_mismatch' FROM p WHERE bid IS NOT NULL AND rid IS NOT NULL
  AND bf IS DISTINCT FROM rf
UNION ALL SELECT booking_id, 'seat_mismatch' FROM p WHERE bid IS NOT NULL AND rid IS NOT NULL
  AND bc IS DISTINCT FROM rc
"""

SEAT_COUNT_DRIFT_SQL = """
WITH a AS (SELECT flight_id, sum(seat_count) AS s FROM seat_reservations WHERE status = 'ACTIVE' GROUP BY flight_id),
j AS (SELECT f.id AS flight_id, f.total_seats, f.available_seats, CAST(coalesce(a.s, 0) AS BIGINT) AS active_reserved
      FROM flights f LEFT JOIN a ON a.flight_id = f.id)
SELECT flight_id, total_seats, available_seats, active_reserved,
       CAST(available_seats - (total_seats - active_reserved) AS BIGINT) AS drift
FROM j WHERE available_seats <> total_seats - active_reserved
"""

EARLIEST_ARRIVALS_SQL = f"""
WITH f AS (SELECT id, origin, destination, departure_time, arrival_time FROM flights
           WHERE status = 'SCHEDULED' AND trim(origin) <> '' AND trim(destination) <> '' AND origin <> destination
             AND arrival_time > departure_time),
a AS (SELECT origin, departure_time::DATE AS date, destination AS stop, arrival_time AS lands, [id] AS flight_ids FROM f),
b AS (SELECT a.origin, a.date, f.destination AS stop, f.arrival_time AS lands, list_append(a.flight_ids, f.id) AS flight_ids
      FROM a JOIN f ON f.origin = a.stop AND f.destination <> a.origin
       AND epoch(f.departure_time - a.lands) BETWEEN {LEAST_TRANSFER} AND {MOST_TRANSFER}),
c AS (SELECT b.origin, b.date, f.destination AS stop, f.arrival_time AS lands, list_append(b.flight_ids, f.id) AS flight_ids
      FROM b JOIN f ON f.origin = b.stop AND f.destination <> b.origin
       AND epoch(f.departure_time - b.lands) BETWEEN {LEAST_TRANSFER} AND {MOST_TRANSFER})
SELECT origin, date, stop AS destination, lands AS arrives_at, len(flight_ids) - 1 AS changes, flight_ids
FROM (FROM a UNION ALL FROM b UNION ALL FROM c)
QUALIFY row_number() OVER (PARTITION BY origin, date, stop ORDER BY lands, len(flight_ids), flight_ids) = 1
"""

QUICKEST_CONNECTIONS_SQL = """
WITH f AS (SELECT * FROM flights WHERE status = 'SCHEDULED' AND trim(origin) <> '' AND trim(destination) <> '' AND origin <> destination),
b AS (SELECT a.origin, a.destination AS via, b.destination, a.departure_time, b.arrival_time, [a.id, b.id] AS flight_ids, a.price + b.price AS price
      FROM f a JOIN f b ON b.origin = a.destination AND b.departure_time >= a.arrival_time + INTERVAL 60 MINUTES AND b.destination <> a.origin),
c AS (SELECT b.origin, f.destination, b.departure_time, f.arrival_time, list_append(flight_ids, f.id) AS flight_ids, b.price + f.price AS price
      FROM b JOIN f ON f.origin = b.destination AND f.departure_time >= b.arrival_time + INTERVAL 60 MINUTES
       AND f.destination <> b.origin AND f.destination <> b.via)
SELECT origin, destination, timezone('UTC', departure_time)::DATE AS date, flight_ids, departure_time, arrival_time, price::DECIMAL(12,2) AS price
FROM (SELECT * EXCLUDE via FROM b UNION ALL FROM c)
QUALIFY row_number() OVER (PARTITION BY origin, destination, date ORDER BY arrival_time - departure_time, len(flight_ids), flight_ids) = 1
"""
