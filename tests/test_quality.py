import datetime as dt
from decimal import Decimal

from marquee.operators import quality
from marquee.plans import flights as flight_jobs
from tests import oracle
from tests.conftest import data_dir

T = dt.datetime(2026, 5, 1)


def test_audit_finds_each_kind_of_violation(spark, work_dir):
    # Small invented snapshots with one broken rule of each kind.
    t = {
        "products": spark.createDataFrame(
            [("p1", "Lamp", None, Decimal("0.00"), 3, "home", "ACTIVE", None, T, T),
             ("p1", "Lamp", None, Decimal("5.00"), -1, "home", "ACTIVE", None, T, T),
             ("p2", None, None, Decimal("5.00"), None, "home", "ACTIVE", None, T, T)],
            "id string, name string, description string, price decimal(12,2), stock int, category string, "
            "status string, seller_id string, created_at timestamp, updated_at timestamp"),
        "promo_codes": spark.createDataFrame(
            [("c1", "A1B2", "FIXED_AMOUNT", Decimal("1.00"), None, 5, None, T, T, None),
             ("c2", "A1B2", "FIXED_AMOUNT", Decimal("1.00"), None, 5, None, T, T, None)],
            "id string, code string, discount_type string, discount_value decimal(12,2), "
            "min_order_amount decimal(12,2), max_uses int, current_uses int, valid_from timestamp, "
            "valid_until timestamp, active boolean"),
        "market_orders": spark.createDataFrame(
            [("o1", "u1", "CREATED", "c9", Decimal("1.00"), None, None, None)],
            "id string, user_id string, status string, promo_code_id string, total_amount decimal(12,2), "
            "discount_amount decimal(12,2), created_at timestamp, updated_at timestamp"),
        "order_items": spark.createDataFrame(
            [("i1", "o1", "p1", 1, Decimal("1.00")), ("i2", "o2", "p3", 1, Decimal("1.00"))],
            "id string, order_id string, product_id string, quantity int, price_at_order decimal(12,2)"),
        "user_operations": spark.createDataFrame([("op1", "u1", "CREATE_ORDER", None)],
                                                 "id string, user_id string, operation_type string, created_at timestamp"),
        "flights": spark.createDataFrame(
            [(1, "AB1", "Air", "SVO", "LED", T, T, 10, 11, Decimal("5.00"), "SCHEDULED")],
            "id long, flight_number string, airline string, origin string, destination string, "
            "departure_time timestamp, arrival_time timestamp, total_seats int, available_seats int, "
            "price decimal(10,2), status string"),
        "seat_reservations": spark.createDataFrame(
            [(1, 2, "b1", 0, "ACTIVE", T, T)],
            "id long, flight_id long, booking_id string, seat_count int, status string, created_at timestamp, "
            "updated_at timestamp"),
        "bookings": spark.createDataFrame(
            [("b1", "u1", 1, "Ann", "a@b.c", 1, Decimal("5.00"), "CONFIRMED", T, T)],
            "id string, user_id string, flight_id long, passenger_name string, passenger_email string, "
            "seat_count int, total_price decimal(12,2), status string, created_at timestamp, updated_at timestamp"),
    }
    got = sorted(tuple(r) for r in quality.check_constraints(t).collect())
    for name, df in t.items():
        df.write.parquet(f"{work_dir}/{name}.parquet")
    assert sorted(oracle.duck(work_dir).execute(quality.CHECK_CONSTRAINTS_SQL).fetchall()) == got
    assert got == sorted([
        ("products", "check:price_positive", "p1"), ("products", "check:stock_nonneg", "p1"),
        ("products", "not_null:name", "p2"), ("products", "not_null:stock", "p2"), ("products", "unique:id", "p1"),
        ("promo_codes", "unique:code", "A1B2"), ("market_orders", "fk:promo_code_id", "o1"),
        ("order_items", "fk:order_id", "i2"), ("order_items", "fk:product_id", "i2"),
        ("flights", "check:available_le_total", "1"), ("seat_reservations", "check:seat_count_positive", "1"),
        ("seat_reservations", "fk:flight_id", "1")])


def test_audit_runs_over_odd_tables(spark):
    rows = flight_jobs.check_constraints_job(spark, data_dir("odd")).collect()
    assert len(rows) == len({tuple(r) for r in rows})
