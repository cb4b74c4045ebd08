"""Flight and booking jobs over the flight, reservation, booking and request tables."""

from __future__ import annotations

from marquee.operators import flights as fl
from marquee.operators import quality
from marquee.sources.tables import read_table

AUDITED_TABLES = ["products", "promo_codes", "market_orders", "order_items", "user_operations", "flights",
                  "seat_reservations", "bookings"]


def search_flights_job(spark, root):
    flights = read_table(spark, root, "flights")
    return fl.search_flights(flights, fl.searches_from_requests(flights, read_table(spark, root, "booking_requests")))


def earliest_arrivals_job(spark, root):
    """The soonest way to every airport from each airport and date of the timetable, with up to two changes."""
    return fl.earliest_arrivals(read_table(spark, root, "flights"))


def quickest_connections_job(spark, root):
    """The quickest journey with changes for each airport pair and date of the timetable."""
    return fl.quickest_connections(read_table(spark, root, "flights"))


def lookup_flights_job(spark, root):
    return fl.lookup_flights(read_table(spark, root, "flights"), read_table(spark, root, "booking_requests"))


def validate_booking_requests_job(spark, root):
    return fl.booking_request_problems(read_table(spark, root, "booking_requests"))


def lookup_bookings_job(spark, root):
    return fl.lookup_bookings(read_table(spark, root, "bookings"), read_table(spark, root, "booking_requests"))


def bookings_by_user_job(spark, root):
    return fl.bookings_by_user(read_table(spark, root, "bookings"), read_table(spark, root, "booking_requests"))


def booking_reservation_reconciliation_job(spark, root):
    return fl.booking_reservation_reconciliation(read_table(spark, root, "bookings"),
                                                 read_table(spark, root, "seat_reservations"))


def seat_count_drift_job(spark, root):
    return fl.seat_count_drift(read_table(spark, root, "flights"), read_table(spark, root, "seat_reservations"))


def check_constraints_job(spark, root):
    return quality.check_constraints({name: read_table(spark, root, name) for name in AUDITED_TABLES})
