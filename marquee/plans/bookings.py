"""Seat reservations and bookings applied from request batches in ``seq`` order.

Verdicts that depend only on the snapshots (validation, unknown flights, replays, repeated
cancels of one booking) are joins and per-key minimums.  Seat availability is the only state
shared across requests of a flight; it goes through the chunked ordered fold in
``marquee.operators.seats``.  Each job returns one verdict per request and can write the new
flights, reservations and bookings tables side by side into a new state folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.checks import is_blank
from marquee.operators.flights import booking_request_problems, distinct_requests
from marquee.operators.rebooking import rebook_cancelled_flights, rebooked_state
from marquee.operators.seats import ADD, CHECK, OBSERVE, TAKE, seat_fold
from marquee.functions.checks import same_key_sets
from marquee.plans import params as P
from marquee.session import new_work_dir
from marquee.sources.tables import read_table, stack_tables, stored, write_tables

INVALID_ARGUMENT, REPLAY, NOT_FOUND, RESOURCE_EXHAUSTED, OK = (
    "INVALID_ARGUMENT", "REPLAY", "NOT_FOUND", "RESOURCE_EXHAUSTED", "OK")
VALIDATION_ERROR, FLIGHT_NOT_FOUND, NOT_ENOUGH_SEATS, CONFLICT = (
    "VALIDATION_ERROR", "FLIGHT_NOT_FOUND", "NOT_ENOUGH_SEATS", "CONFLICT")


def _start(flights: DataFrame) -> DataFrame:
    return flights.select(F.col("id").alias("flight_id"), F.col("available_seats").alias("available"))


def _known_flight(requests: DataFrame, flights: DataFrame) -> DataFrame:
    known = flights.select(F.col("id").alias("flight_id"), F.lit(True).alias("_known"))
    return requests.join(known, "flight_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))


def reserve_seats(flights: DataFrame, reservations: DataFrame, requests: DataFrame) -> DataFrame:
    """Verdict and seats left after each create request reserving ``seat_count`` seats."""
    reqs = _known_flight(distinct_requests(requests, ["create"]), flights)
    replay = reservations.select(F.col("booking_id").alias("request_id"), F.lit(True).alias("_replay")).distinct()
    reqs = reqs.join(replay, "request_id", "left")
    static = (F.when(F.col("seat_count").isNull() | (F.col("seat_count") < 1), F.lit(INVALID_ARGUMENT))
              .when(F.col("_replay"), F.lit(REPLAY))
              .when(~F.col("_known"), F.lit(NOT_FOUND)))
    reqs = reqs.withColumn("_static", static)
    events = reqs.where(F.col("_known")).select(
        "flight_id", "seq", "request_id", F.when(F.col("_static").isNull(), F.lit(TAKE)).otherwise(F.lit(OBSERVE)).alias("op"),
        F.coalesce(F.col("seat_count"), F.lit(0)).alias("seats"))
    folded = seat_fold(events, _start(flights)).select("request_id", "accepted", "available_after")
    out = reqs.join(folded, "request_id", "left")
    verdict = F.coalesce(F.col("_static"), F.when(F.col("accepted"), F.lit(OK)).otherwise(F.lit(RESOURCE_EXHAUSTED)))
    return out.select("request_id", "seq", "flight_id", verdict.alias("verdict"),
                      F.col("available_after").cast("int").alias("available_after"))


def _first_per_key(df: DataFrame, key: str) -> DataFrame:
    """Mark the earliest (by seq, then request id) row of each key; per-key minimum, no window."""
    first = df.groupBy(key).agg(F.min(F.struct("seq", "request_id")).alias("_first"))
    return (df.join(first, key, "left")
            .withColumn("_is_first", (F.col("_first.seq") == F.col("seq")) & (F.col("_first.request_id") == F.col("request_id")))
            .drop("_first"))


def release_seats(reservations: DataFrame, requests: DataFrame) -> DataFrame:
    """OK for the first valid release of an ACTIVE reservation; later or unknown ones NOT_FOUND."""
    reqs = distinct_requests(requests, ["cancel"])
    valid = ~is_blank(F.col("booking_id"))
    active = (reservations.where(F.col("status") == "ACTIVE")
              .select("booking_id", F.lit(True).alias("_active"), F.col("flight_id").alias("_flight"),
                      F.col("seat_count").alias("_seats")))
    judged = _first_per_key(reqs.where(valid), "booking_id").join(active, "booking_id", "left")
    ok = judged.select("request_id", F.when(F.col("_active") & F.col("_is_first"), F.lit(OK))
                       .otherwise(F.lit(NOT_FOUND)).alias("verdict"), "_flight", "_seats")
    return reqs.join(ok, "request_id", "left").select(
        "request_id", "seq", "booking_id", "requested_at",
        F.coalesce("verdict", F.lit(INVALID_ARGUMENT)).alias("verdict"),
        F.col("_flight").alias("release_flight_id"), F.col("_seats").alias("release_seats"))


def create_bookings(flights: DataFrame, reservations: DataFrame, requests: DataFrame) -> DataFrame:
    """Verdict and total price per create request; accepted ones take seats in ``seq`` order.

    A request whose id already has a reservation needs free seats like any other but takes none;
    ``seat_op`` tells them apart.
    """
    reqs = distinct_requests(requests, ["create"])
    bad = booking_request_problems(requests).select("request_id").distinct().withColumn("_bad", F.lit(True))
    reqs = _known_flight(reqs.join(bad, "request_id", "left"), flights)
    static = F.when(F.col("_bad"), F.lit(VALIDATION_ERROR)).when(~F.col("_known"), F.lit(FLIGHT_NOT_FOUND))
    reserved = reservations.select(F.col("booking_id").alias("request_id"), F.lit(CHECK).alias("seat_op")).distinct()
    reqs = (reqs.withColumn("_static", static).join(reserved, "request_id", "left")
            .withColumn("seat_op", F.coalesce("seat_op", F.lit(TAKE))))
    events = reqs.where(F.col("_static").isNull()).select("flight_id", "seq", "request_id", F.col("seat_op").alias("op"),
                                                           F.col("seat_count").alias("seats"))
    folded = seat_fold(events, _start(flights)).select("request_id", "accepted")
    price = flights.select(F.col("id").alias("flight_id"), F.col("price").alias("_price"))
    out = reqs.join(folded, "request_id", "left").join(price, "flight_id", "left")
    error = F.coalesce(F.col("_static"), F.when(~F.col("accepted"), F.lit(NOT_ENOUGH_SEATS)))
    return out.select("request_id", "seq", error.alias("error_code"),
                      F.when(error.isNull(), (F.col("_price") * F.col("seat_count")).cast("decimal(12,2)"))
                      .alias("total_price"),
                      "flight_id", "seat_count", "seat_op")


def cancel_bookings(bookings: DataFrame, reservations: DataFrame, requests: DataFrame) -> DataFrame:
    """NOT_FOUND, CONFLICT (not CONFIRMED any more) or accepted; accepted ones release seats."""
    reqs = distinct_requests(requests, ["cancel"])
    known = bookings.select(F.col("id").alias("booking_id"), F.col("status").alias("_status"))
    judged = _first_per_key(reqs.where(F.col("booking_id").isNotNull()), "booking_id").join(known, "booking_id")
    judged = judged.withColumn("error_code", F.when(~((F.col("_status") == "CONFIRMED") & F.col("_is_first")),
                                                    F.lit(CONFLICT)))
    active = (reservations.where(F.col("status") == "ACTIVE")
              .select("booking_id", F.col("flight_id").alias("release_flight_id"), F.col("seat_count").alias("release_seats")))
    accepted = judged.join(active, "booking_id", "left").select(
        "request_id", "error_code", "release_flight_id", "release_seats",
        F.when(F.col("error_code").isNull(), F.when(F.col("release_flight_id").isNotNull(), F.lit(OK))
               .otherwise(F.lit(NOT_FOUND))).alias("release_verdict"))
    out = reqs.join(accepted, "request_id", "left")
    return out.select("request_id", "seq", "booking_id", "requested_at",
                      F.when(F.col("release_verdict").isNull() & F.col("error_code").isNull(), F.lit(NOT_FOUND))
                      .otherwise(F.col("error_code")).alias("error_code"),
                      "release_verdict",
                      F.when(F.col("release_verdict") == OK, F.col("release_flight_id")).alias("release_flight_id"),
                      F.when(F.col("release_verdict") == OK, F.col("release_seats")).alias("release_seats"))


def apply_booking_requests(flights: DataFrame, reservations: DataFrame, bookings: DataFrame,
                           requests: DataFrame) -> DataFrame:
    """Creates and cancels over one shared state, as if applied one at a time in ``seq`` order.

    Everything but seat availability is known up front, except whether a cancel naming a
    booking created earlier in the batch finds it, which depends on that create's verdict.  The
    job guesses the accepted creates, folds seats with the releases that guess implies, and
    repeats until the accepted set stops changing.  Since a verdict depends only on earlier
    requests, each round fixes at least the next undecided request, and the fixed point is the
    one-at-a-time result.  The first round settles every flight that no such cancel gives seats back
    to; later rounds fold the others only.  Each round's accepted set is stored.
    """
    creates = stored(create_bookings(flights, reservations, requests), "created-bookings")
    snapshot_cancels = cancel_bookings(bookings, reservations, requests)
    cancels = distinct_requests(requests, ["cancel"]).select("request_id", "seq", "booking_id", "requested_at")
    # Cancelling a booking made in this batch releases its new reservation, or the one it already had.
    held = reservations.where(F.col("status") == "ACTIVE").select(
        F.col("booking_id").alias("request_id"), F.col("flight_id").alias("_held_flight"), F.col("seat_count").alias("_held_seats"))
    took = F.col("seat_op") == TAKE
    create_ids = (creates.where(F.col("error_code").isNull() | (F.col("error_code") == NOT_ENOUGH_SEATS))
                  .join(held, "request_id", "left").select(
        F.col("request_id").alias("booking_id"), F.col("seq").alias("_create_seq"),
        F.when(took, F.col("flight_id")).otherwise(F.col("_held_flight")).alias("_create_flight"),
        F.when(took, F.col("seat_count")).otherwise(F.col("_held_seats")).alias("_create_seats")))
    in_batch = cancels.join(create_ids, "booking_id").where(F.col("_create_seq") < F.col("seq"))
    in_batch = stored(_first_per_key(in_batch, "booking_id"), "cancelled-creates")
    static_releases = snapshot_cancels.where(F.col("release_verdict") == OK).select(
        F.col("release_flight_id").alias("flight_id"), "seq", "request_id", F.lit(ADD).alias("op"),
        F.col("release_seats").alias("seats"))
    takes = creates.where(F.col("error_code").isNull() | (F.col("error_code") == NOT_ENOUGH_SEATS)).select(
        "flight_id", "seq", "request_id", F.col("seat_op").alias("op"), F.col("seat_count").alias("seats"))

    returns = in_batch.where(F.col("_is_first") & F.col("_create_flight").isNotNull()).select(
        "booking_id", F.col("_create_flight").alias("flight_id"), "seq", "request_id", F.lit(ADD).alias("op"),
        F.col("_create_seats").alias("seats"))
    known = stored(takes.unionByName(static_releases), "seat-events")

    def accept(events: DataFrame) -> DataFrame:
        folded = seat_fold(events, _start(flights)).where(F.col("accepted"))
        return stored(folded.select("flight_id", F.col("request_id").alias("booking_id")), "accepted-bookings")

    first = accept(known)
    unsettled = returns.select("flight_id").distinct()
    settled = first.join(unsettled, "flight_id", "left_anti").select("booking_id")
    open_accepted = first.join(unsettled, "flight_id", "left_semi").select("booking_id")
    known = known.join(unsettled, "flight_id", "left_semi")
    while True:
        given_back = returns.join(settled.unionByName(open_accepted), "booking_id", "left_semi").drop("booking_id")
        now_accepted = accept(known.unionByName(given_back)).select("booking_id")
        if same_key_sets(now_accepted, open_accepted, "booking_id"):
            break
        open_accepted = now_accepted
    return _booking_verdicts(creates, snapshot_cancels, in_batch, settled.unionByName(open_accepted))


def _booking_verdicts(creates, snapshot_cancels, in_batch, accepted) -> DataFrame:
    acc = accepted.withColumn("_acc", F.lit(True))
    create_v = (creates.join(acc.withColumnRenamed("booking_id", "request_id"), "request_id", "left")
                .select("request_id", "seq", F.lit("create").alias("kind"),
                        F.when(F.col("error_code").isNotNull() & (F.col("error_code") != NOT_ENOUGH_SEATS),
                               F.col("error_code"))
                        .when(F.col("_acc").isNull(), F.lit(NOT_ENOUGH_SEATS)).alias("error_code")))
    dyn = (in_batch.join(acc, "booking_id", "left")
           .select("request_id", F.when(F.col("_acc").isNull(), F.lit(NOT_FOUND))
                   .when(~F.col("_is_first"), F.lit(CONFLICT)).alias("_dyn_error"), F.lit(True).alias("_dyn")))
    cancel_v = (snapshot_cancels.join(dyn, "request_id", "left")
                .select("request_id", "seq", F.lit("cancel").alias("kind"),
                        F.when(F.col("_dyn"), F.col("_dyn_error")).otherwise(F.col("error_code")).alias("error_code")))
    return create_v.unionByName(cancel_v)


def _tables(spark: SparkSession, root: str):
    return (read_table(spark, root, "flights"), read_table(spark, root, "seat_reservations"),
            read_table(spark, root, "bookings"), read_table(spark, root, "booking_requests"))


def _apply(spark, root, verdicts, code, output, make_bookings=True) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Settle the verdicts, write the new tables they lead to and return both."""
    flights, reservations, bookings, requests = _tables(spark, root)
    verdicts = stored(verdicts, "booking-verdicts")
    state = booking_state(flights, reservations, bookings, requests,
                          verdicts.select("request_id", F.col(code).alias("error_code")), make_bookings)
    return verdicts, write_tables(state, output or new_work_dir(spark, "booking-state"))


def reserve_seats_job(spark, root, output=None):
    flights, reservations, _, requests = _tables(spark, root)
    return _apply(spark, root, reserve_seats(flights, reservations, requests), "verdict", output, make_bookings=False)[0]


def release_seats_job(spark, root, output=None):
    _, reservations, _, requests = _tables(spark, root)
    verdicts = release_seats(reservations, requests).select("request_id", "seq", "booking_id", "verdict")
    return _apply(spark, root, verdicts, "verdict", output, make_bookings=False)[0]


def create_bookings_job(spark, root, output=None):
    flights, reservations, _, requests = _tables(spark, root)
    verdicts = create_bookings(flights, reservations, requests).select("request_id", "seq", "error_code", "total_price")
    return _apply(spark, root, verdicts, "error_code", output)[0]


def cancel_bookings_job(spark, root, output=None):
    _, reservations, bookings, requests = _tables(spark, root)
    verdicts = cancel_bookings(bookings, reservations, requests).select(
        "request_id", "seq", "booking_id", "error_code", "release_verdict")
    return _apply(spark, root, verdicts, "error_code", output)[0]


def apply_booking_requests_job(spark, root, output=None):
    """Verdicts of the mixed batch; the new tables go to the new folder ``output``."""
    return _apply(spark, root, apply_booking_requests(*_tables(spark, root)), "error_code", output)[0]


def booking_state_after_requests_job(spark, root, output=None):
    """The flight, reservation and booking tables after the mixed batch, stacked into one."""
    _, state = _apply(spark, root, apply_booking_requests(*_tables(spark, root)), "error_code", output)
    shared = {c: c for c in ("flight_id", "status", "created_at", "updated_at")} | {"seats": "seat_count"}
    columns = {
        "flights": {"id": "id", "flight_id": "id", "seats": "available_seats", "status": "status"},
        "seat_reservations": shared | {"id": "booking_id"},
        "bookings": shared | {c: c for c in ("id", "user_id", "passenger_name", "passenger_email", "total_price")},
    }
    return stack_tables(state, columns, {
        "id": "string", "flight_id": "long", "seats": "int", "status": "string", "user_id": "string",
        "passenger_name": "string", "passenger_email": "string", "total_price": "decimal(12,2)",
        "created_at": "timestamp", "updated_at": "timestamp"})


def rebook_cancelled_flights_job(spark, root, output=None, moved_at=P.COMPUTED_AT):
    """Where the passengers of cancelled flights go; the new tables go to the new folder ``output``."""
    flights, reservations, bookings, _ = _tables(spark, root)
    moves = stored(rebook_cancelled_flights(flights, bookings), "rebooked")
    write_tables(rebooked_state(flights, reservations, bookings, moves, moved_at), output or new_work_dir(spark, "booking-state"))
    return moves


def booking_state(flights: DataFrame, reservations: DataFrame, bookings: DataFrame, requests: DataFrame,
                  verdicts: DataFrame, make_bookings: bool = True) -> dict[str, DataFrame]:
    """New flights, reservations and bookings after the accepted requests of ``verdicts``.

    ``verdicts`` holds request_id and error_code (NULL or OK when accepted).  Accepted creates
    add an ACTIVE reservation (and a CONFIRMED booking) unless their id has one, accepted cancels release the named
    booking's ACTIVE reservation (and cancel the booking); seat counters move by the net seats.
    """
    reqs = distinct_requests(requests, ["create", "cancel"])
    ok = verdicts.where(F.col("error_code").isNull() | (F.col("error_code") == OK)).select("request_id")
    acc = reqs.join(ok, "request_id", "left_semi")
    creates = acc.where(F.col("kind") == "create")
    cancels = acc.where(F.col("kind") == "cancel").select("booking_id", F.col("requested_at").alias("_cancel_at"))
    price = flights.select(F.col("id").alias("flight_id"), F.col("price").alias("_price"))
    new_res = creates.join(reservations, creates["request_id"] == reservations["booking_id"], "left_anti").select(F.xxhash64("request_id").alias("id"), F.col("flight_id").cast("long"),
                             F.col("request_id").alias("booking_id"), "seat_count", F.lit("ACTIVE").alias("status"),
                             F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"))
    all_res = reservations.select(*new_res.columns).unionByName(new_res)
    released = all_res.join(cancels, "booking_id", "left").withColumn(
        "_rel", F.col("_cancel_at").isNotNull() & (F.col("status") == "ACTIVE"))
    res_out = released.select(
        "id", "flight_id", "booking_id", "seat_count", F.when(F.col("_rel"), F.lit("RELEASED")).otherwise(F.col("status")).alias("status"),
        "created_at", F.when(F.col("_rel"), F.col("_cancel_at")).otherwise(F.col("updated_at")).alias("updated_at"))
    delta = (released.where(F.col("_rel")).select("flight_id", F.col("seat_count").alias("d"))
             .unionByName(new_res.select("flight_id", (-F.col("seat_count")).alias("d")))
             .groupBy("flight_id").agg(F.sum("d").alias("_delta")))
    flights_out = (flights.join(delta.withColumnRenamed("flight_id", "id"), "id", "left")
                   .withColumn("available_seats", (F.col("available_seats") + F.coalesce("_delta", F.lit(0))).cast("int"))
                   .drop("_delta"))
    state = {"flights": flights_out, "seat_reservations": res_out}
    if make_bookings:
        new_book = creates.join(bookings, creates["request_id"] == bookings["id"], "left_anti").join(price, "flight_id", "left").select(
            F.col("request_id").alias("id"), "user_id", F.col("flight_id").cast("long"), "passenger_name",
            "passenger_email", "seat_count", (F.col("_price") * F.col("seat_count")).cast("decimal(12,2)").alias("total_price"),
            F.lit("CONFIRMED").alias("status"), F.col("requested_at").alias("created_at"),
            F.col("requested_at").alias("updated_at"))
        all_book = bookings.select(*new_book.columns).unionByName(new_book)
        cancelled = all_book.join(cancels.withColumnRenamed("booking_id", "id"), "id", "left")
        hit = F.col("_cancel_at").isNotNull() & (F.col("status") == "CONFIRMED")
        state["bookings"] = cancelled.select(
            "id", "user_id", "flight_id", "passenger_name", "passenger_email", "seat_count", "total_price",
            F.when(hit, F.lit("CANCELLED")).otherwise(F.col("status")).alias("status"), "created_at",
            F.when(hit, F.col("_cancel_at")).otherwise(F.col("updated_at")).alias("updated_at"))
    return state


# Reference SQL (DuckDB) over the tables registered under their own names.
RELEASE_SEATS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM booking_requests WHERE kind = 'cancel'),
v AS (SELECT request_id, booking_id, row_number() OVER (PARTITION BY booking_id ORDER BY seq, request_id) AS rn
      FROM r WHERE NOT coalesce(regexp_full_match(booking_id, '\\s*'), true))
SELECT r.request_id, r.seq, r.booking_id,
       CASE WHEN v.request_id IS NULL THEN 'INVALID_ARGUMENT'
            WHEN v.rn = 1 AND r.booking_id IN (SELECT booking_id FROM seat_reservations WHERE status = 'ACTIVE')
            THEN 'OK' ELSE 'NOT_FOUND' END AS verdict
FROM r LEFT JOIN v USING (request_id)
"""

CANCEL_BOOKINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM booking_requests WHERE kind = 'cancel'),
k AS (SELECT r.request_id, r.booking_id, b.status,
             row_number() OVER (PARTITION BY r.booking_id ORDER BY r.seq, r.request_id) AS rn
      FROM r JOIN bookings b ON b.id = r.booking_id),
a AS (SELECT request_id, booking_id, CASE WHEN status = 'CONFIRMED' AND rn = 1 THEN NULL ELSE 'CONFLICT' END AS err
      FROM k)
SELECT r.request_id, r.seq, r.booking_id,
       CASE WHEN a.request_id IS NULL THEN 'NOT_FOUND' ELSE a.err END AS error_code,
       CASE WHEN a.request_id IS NOT NULL AND a.err IS NULL THEN
            CASE WHEN r.booking_id IN (SELECT booking_id FROM seat_reservations WHERE status = 'ACTIVE')
                 THEN 'OK' ELSE 'NOT_FOUND' END END AS release_verdict
FROM r LEFT JOIN a USING (request_id)
"""
