"""Small hand-made tables for lookups, request checks and reconciliations."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators import catalog, events, flights, metrics, orders
from marquee.plans import bookings, snapshots
from marquee.plans.catalog_pages import CatalogPages

NOON = dt.datetime(2026, 5, 30, 12)
DAY = dt.timedelta(days=1)
REQUEST = ("request_id string, seq long, requested_at timestamp, kind string, user_id string, order_id string, "
           "items array<struct<product_id:string,quantity:int>>, promo_code string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(
        [("a", "Lamp", Decimal("2.50"), 5, "kitchen", "ACTIVE"), ("b", "Desk", Decimal("9.99"), 0, "kitchen", "ARCHIVED"),
         ("c", "Mug", Decimal("1.00"), 9, "Kitchen", "ACTIVE"), ("d", "Pan", Decimal("3.00"), 1, "kitchen", "ACTIVE")],
        "id string, name string, price decimal(12,2), stock int, category string, status string")


@pytest.fixture(scope="module")
def creates(spark):
    def create(name, items, code=None, user="u", at=NOON):
        return name, 1, at, "create", user, None, items, code

    return spark.createDataFrame([
        create("full", [("a", 2), ("a", 3)], "SAVE"), create("full", [("a", 2), ("a", 3)], "SAVE"),
        create("short", [("a", 6), ("d", 1)], "SAVES"), create("unknown", [("0", 1), ("b", 1)]), create("lower", [("a", 1)], "save"),
        create("archived", [("x", 1), ("b", 1), ("a", 1)]), create("small", [("c", 1)], "SAVE", user="v"),
        create("late", [("a", 4)], "SAVE", at=NOON + DAY + dt.timedelta(seconds=1)), create("none", []),
        create("nobody", [("a", 1)], user=None), ("other", 1, NOON, "cancel", "u", "o", None, None)], REQUEST)


def test_products_are_found_in_any_status(spark, products):
    ids = spark.createDataFrame([("b",), ("B",), (None,), ("b",)], "product_id string")
    assert rows(catalog.lookup_products(products, ids)) == [
        ("B", "PRODUCT_NOT_FOUND", None, None, None, None), ("b", None, "Desk", Decimal("9.99"), 0, "ARCHIVED")]


def test_catalog_pages_carry_the_total(products, work_dir):
    pages = CatalogPages.write(products, f"{work_dir}/pages")

    def page(number):
        return [(r.id, r.total) for r in pages.page("ACTIVE", "kitchen", number, 1).collect()]

    assert [page(0), page(1), page(2)] == [[("a", 2)], [("d", 2)], [(None, 2)]]


def test_open_orders_stop_creates_of_their_user(spark, creates):
    held = spark.createDataFrame([("u", "PAYMENT_PENDING"), ("u", "CREATED"), ("v", "PAID")], "user_id string, status string")
    found = dict(rows(orders.active_order_check(creates, held)))
    assert found.pop("small") is None
    assert set(found) == {"full", "short", "unknown", "archived", "late", "none", "lower"}
    assert set(found.values()) == {"ORDER_HAS_ACTIVE"}


def test_lines_are_merged_checked_and_priced(products, creates):
    lines = orders.merge_order_lines(creates)
    assert rows(lines.where("request_id in ('full', 'none', 'nobody', 'other')")) == [("full", "a", 5)]
    checked = orders.product_check(lines, products)
    assert rows(checked) == [
        ("archived", "PRODUCT_INACTIVE", "b"), ("full", None, None), ("late", None, None), ("short", None, None),
        ("small", None, None), ("unknown", "PRODUCT_NOT_FOUND", "0")]
    assert rows(orders.stock_shortages(lines, products, checked)) == [("short", "a", 6, 5)]
    assert dict(rows(orders.price_order_requests(lines, products, checked))) == {
        "full": Decimal("12.50"), "short": Decimal("18.00"), "small": Decimal("1.00"), "late": Decimal("10.00")}


@pytest.mark.parametrize("uses,active,expected", [
    (None, None, {"full": ("p", None), "short": (None, "PROMO_CODE_INVALID"), "small": ("p", "PROMO_CODE_MIN_AMOUNT"),
                  "late": ("p", "PROMO_CODE_INVALID")}),
    (3, True, {"full": ("p", "PROMO_CODE_INVALID")}),
    (2, False, {"full": ("p", "PROMO_CODE_INVALID")}),
])
def test_promo_codes_match_exactly_and_run_out(spark, creates, uses, active, expected):
    promos = spark.createDataFrame(
        [("p", "SAVE", "FIXED_AMOUNT", Decimal(1), Decimal("12.50"), 3, uses, NOON, NOON + DAY, active)],
        "id string, code string, discount_type string, discount_value decimal(12,2), min_order_amount decimal(12,2), "
        "max_uses int, current_uses int, valid_from timestamp, valid_until timestamp, active boolean")
    priced = spark.createDataFrame([("full", Decimal("12.50")), ("short", Decimal(18)), ("small", Decimal(1)), ("late", Decimal(20)),
                                    ("unknown", Decimal(5))], "request_id string, subtotal decimal(18,2)")
    found = {r[0]: tuple(r[1:]) for r in orders.promo_code_check(priced, creates, promos).collect()}
    assert set(found) == {"full", "short", "small", "late"}
    assert expected.items() <= found.items()


def test_promo_counters_against_orders(spark):
    promos = spark.createDataFrame([("p", "SAVE", None), ("q", "MORE", 4)], "id string, code string, current_uses int")
    held = spark.createDataFrame([("p", "PAID"), ("p", "CANCELED"), ("p", "CREATED"), (None, "PAID")], "promo_code_id string, status string")
    assert rows(orders.promo_usage_reconciliation(promos, held)) == [("p", "SAVE", None, 2, -2), ("q", "MORE", 4, 0, 4)]


def test_flights_are_shown_as_text(spark):
    table = spark.createDataFrame([(i, "MQ1", "AAA", "BBB", NOON, NOON, 3, Decimal("5500"), status) for i, status in
                                   ((1, "DEPARTED"), (2, "departed"))],
                                  "id long, flight_number string, origin string, destination string, departure_time timestamp, "
                                  "arrival_time timestamp, available_seats int, price decimal(10,2), status string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (None,), (1,)], "flight_id long")
    found = {r.flight_id: (r.error_code, r.price, r.display_status) for r in flights.lookup_flights(table, ids).collect()}
    assert found == {1: (None, "5500.00", "FLIGHT_STATUS_DEPARTED"), 2: (None, "5500.00", "FLIGHT_STATUS_UNSPECIFIED"),
                     3: ("NOT_FOUND", None, None)}


@pytest.fixture(scope="module")
def booked(spark):
    return spark.createDataFrame(
        [("ok", "u", 1, 2, "CONFIRMED"), ("lost", "u", 1, 2, "CONFIRMED"), ("open", "v", 1, 2, "CANCELLED"),
         ("off", "v", 1, 2, "CONFIRMED"), ("moved", "w", 1, 2, "CONFIRMED")],
        "id string, user_id string, flight_id long, seat_count int, status string").withColumns({
            "total_price": F.lit(None).cast("decimal(12,2)"), "created_at": F.lit(None).cast("timestamp")})


@pytest.fixture(scope="module")
def reserved(spark):
    return spark.createDataFrame([("ok", 1, 2, "ACTIVE"), ("open", 1, 2, "ACTIVE"), ("off", 1, 2, "RELEASED"),
                                  ("moved", 2, 3, "ACTIVE"), ("stray", 9, 1, "ACTIVE")],
                                 "booking_id string, flight_id long, seat_count int, status string")


def test_bookings_by_id_and_by_user(spark, booked):
    wanted = spark.createDataFrame([("open", "v"), ("OPEN", "V"), (None, None), ("open", "v")], "booking_id string, user_id string")
    assert rows(flights.lookup_bookings(booked, wanted).select("booking_id", "error_code", "user_id", "status")) == [
        ("OPEN", "NOT_FOUND", None, None), ("open", None, "v", "CANCELLED")]
    assert rows(flights.bookings_by_user(booked, wanted).select("user_id", "id")) == [("v", "off"), ("v", "open")]


def test_every_difference_between_bookings_and_reservations(booked, reserved):
    assert rows(flights.booking_reservation_reconciliation(booked, reserved)) == [
        ("lost", "no_reservation"), ("moved", "flight_mismatch"), ("moved", "seat_mismatch"),
        ("off", "confirmed_not_active"), ("open", "cancelled_still_active"), ("stray", "no_booking")]


def test_seat_counters_against_active_reservations(spark, reserved):
    table = spark.createDataFrame([(1, 10, 6), (2, 10, 8), (3, 5, 4)], "id long, total_seats int, available_seats int")
    assert rows(flights.seat_count_drift(table, reserved)) == [(2, 10, 8, 3, 1), (3, 5, 4, 0, -1)]


def test_a_reservation_is_released_once(spark, reserved):
    asked = spark.createDataFrame([(f"r{i}", i, NOON, "cancel", b) for i, b in enumerate(["ok", "ok", "off", " ", None, "gone"])],
                                  "request_id string, seq long, requested_at timestamp, kind string, booking_id string")
    found = [r.verdict for r in bookings.release_seats(reserved, asked).orderBy("seq").collect()]
    assert found == ["OK", "NOT_FOUND", "NOT_FOUND", "INVALID_ARGUMENT", "INVALID_ARGUMENT", "NOT_FOUND"]


def test_stamps_repeat_for_the_same_request(spark):
    asked = spark.createDataFrame([("u", 1), ("u", 2), (None, 1)], "user_id string, n int")
    stamped = [events.stamp_event_requests(asked, ["user_id", "n"], F.lit(NOON)).collect() for _ in range(2)]
    assert stamped[0] == stamped[1]
    assert len({r.event_id for r in stamped[0]}) == 3
    assert {r.timestamp_ms for r in stamped[0]} == {int(NOON.replace(tzinfo=dt.UTC).timestamp() * 1000)}


def test_engagement_and_reach_count_users_once(spark):
    seen = [("u", "m", "VIEW_STARTED"), ("u", "m", "VIEW_STARTED"), ("v", "m", "VIEW_STARTED"), ("v", "m", "VIEW_FINISHED"),
            ("w", "m", "LIKED"), ("w", "n", "VIEW_FINISHED"), ("w", "search", "SEARCHED")]
    table = spark.createDataFrame(seen, "user_id string, movie_id string, event_type string").withColumn("date", F.lit(dt.date(2026, 3, 31)))
    assert rows(metrics.movie_engagement(table)) == [("m", 3, 1, 1, 2, 1 / 3), ("n", 0, 1, 0, 0, 1.0)]
    assert rows(metrics.approx_movie_reach(table)) == [(dt.date(2026, 3, 1), "m", 2)]


def test_copies_hold_every_row(spark, work_dir, products, reserved):
    copied = snapshots.copy_tables({"products": products, "nothing": reserved.limit(0)}, f"{work_dir}/copy")
    assert rows(copied) == [("nothing", 0, 0), ("products", 4, 4)]
    assert rows(spark.read.parquet(f"{work_dir}/copy/products.parquet")) == rows(products)
