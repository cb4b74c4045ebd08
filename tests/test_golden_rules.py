import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators import flights as fl
from marquee.operators import orders as od
from marquee.plans import order_ledger as ol

T0 = dt.datetime(2026, 5, 30, 12, 0, 0)
PRODUCT = ("id string, name string, description string, price decimal(12,2), stock int, category string, "
           "status string, seller_id string, created_at timestamp, updated_at timestamp")
PROMO = ("id string, code string, discount_type string, discount_value decimal(12,2), min_order_amount decimal(12,2), "
         "max_uses int, current_uses int, valid_from timestamp, valid_until timestamp, active boolean")
ORDER = ("id string, user_id string, status string, promo_code_id string, total_amount decimal(12,2), "
         "discount_amount decimal(12,2), created_at timestamp, updated_at timestamp")
REQUEST = ("request_id string, seq long, requested_at timestamp, kind string, user_id string, order_id string, "
           "items array<struct<product_id:string,quantity:int>>, promo_code string")
OPS = "id string, user_id string, operation_type string, created_at timestamp"
ITEMS = "id string, order_id string, product_id string, quantity int, price_at_order decimal(12,2)"


@pytest.mark.parametrize("subtotal,kind,value,discount,total", [
    ("200.00", "PERCENTAGE", "10", "20.00", "180.00"),
    ("200.00", "PERCENTAGE", "90", "140.00", "60.00"),
    ("200.00", "FIXED_AMOUNT", "180", "180.00", "20.00"),
    ("200.00", "FIXED_AMOUNT", "500", "200.00", "0.00"),
    ("10.05", "PERCENTAGE", "10", "1.01", "9.05"),
])
def test_discount_rules_round_once(spark, subtotal, kind, value, discount, total):
    df = spark.createDataFrame([(Decimal(subtotal), kind, Decimal(value))],
                               "subtotal decimal(12,2), t string, v decimal(12,2)")
    d = od.discount_amount(F.col("subtotal"), F.col("t"), F.col("v"))
    row = df.select(F.round(d, 2).cast("decimal(12,2)").alias("d"),
                    F.round(F.col("subtotal") - d, 2).cast("decimal(12,2)").alias("t")).first()
    assert (row.d, row.t) == (Decimal(discount), Decimal(total))


def test_rate_limit_is_strictly_under_sixty_seconds(spark):
    ops = spark.createDataFrame([("op", "u1", "CREATE_ORDER", T0)], OPS)
    reqs = spark.createDataFrame(
        [("r59", 1, T0 + dt.timedelta(seconds=59), "create", "u1", None, [("p", 1)], None),
         ("r60", 2, T0 + dt.timedelta(seconds=60), "create", "u1", None, [("p", 1)], None),
         ("early", 3, T0 - dt.timedelta(seconds=1), "create", "u1", None, [("p", 1)], None)], REQUEST)
    got = {r.request_id: (r.error_code, r.last_operation_at) for r in od.order_rate_limit_check(reqs, ops).collect()}
    assert got == {"r59": ("ORDER_LIMIT_EXCEEDED", T0), "r60": (None, T0), "early": (None, None)}


def test_after_an_accepted_order_the_same_user_is_limited_then_active(spark):
    products = spark.createDataFrame([("p", "Lamp", None, Decimal("2.00"), 10, "home", "ACTIVE", None, T0, T0)], PRODUCT)
    reqs = spark.createDataFrame(
        [("a", 1, T0, "create", "u1", None, [("p", 1)], None),
         ("b", 2, T0 + dt.timedelta(seconds=59), "create", "u1", None, [("p", 1)], None),
         ("c", 3, T0 + dt.timedelta(seconds=60), "create", "u1", None, [("p", 1)], None)], REQUEST)
    empty_promos = spark.createDataFrame([], PROMO)
    result, _ = ol.place_orders(reqs, products, empty_promos, spark.createDataFrame([], ORDER),
                                spark.createDataFrame([], OPS))
    assert {r.request_id: r.error_code for r in result.collect()} == {
        "a": None, "b": "ORDER_LIMIT_EXCEEDED", "c": "ORDER_HAS_ACTIVE"}


def test_amendment_walks_unmerged_lines_and_loses_the_last_promo_use(spark):
    products = spark.createDataFrame([("p", "Lamp", None, Decimal("10.00"), 3, "home", "ACTIVE", None, T0, T0)], PRODUCT)
    promos = spark.createDataFrame([("c", "LAST", "FIXED_AMOUNT", Decimal("5.00"), None, 2, 2,
                                     T0 - dt.timedelta(days=1), T0 + dt.timedelta(days=1), True)], PROMO)
    orders = spark.createDataFrame([("o1", "u1", "CREATED", "c", Decimal("15.00"), Decimal("5.00"), T0, T0),
                                    ("o2", "u2", "CREATED", "c", Decimal("15.00"), Decimal("5.00"), T0, T0)], ORDER)
    items = spark.createDataFrame([("i1", "o1", "p", 2, Decimal("10.00")), ("i2", "o2", "p", 1, Decimal("10.00"))], ITEMS)
    reqs = spark.createDataFrame(
        [("short", 1, T0, "amend", "u1", "o1", [("p", 6), ("p", 1)], None),
         ("ok", 2, T0, "amend", "u2", "o2", [("p", 1)], None)], REQUEST)
    shortages = od.amend_stock_shortages(reqs, orders, items, products).collect()
    assert sorted((r.request_id, r.line, r.requested, r.available) for r in shortages) == [
        ("short", 0, 6, 5), ("short", 1, 1, -1)]
    result, _ = ol.amend_orders(reqs, products, promos, orders, items, spark.createDataFrame([], OPS))
    got = {r.request_id: (r.error_code, r.promo_dropped, r.discount_amount) for r in result.collect()}
    assert got == {"short": ("INSUFFICIENT_STOCK", None, None), "ok": (None, True, Decimal("0.00"))}


def test_seed_flight_search_by_route_and_date(spark):
    seeds = [(1, "SVO", "LED", "2026-04-01"), (2, "LED", "SVO", "2026-04-01"), (3, "DME", "LED", "2026-04-01"),
             (4, "VKO", "LED", "2026-04-01"), (5, "SVO", "AER", "2026-04-02"), (6, "SVO", "AER", "2026-04-02")]
    flights = spark.createDataFrame(
        [(i, f"SU{i}", "Air", o, d, dt.datetime.fromisoformat(day + " 10:00:00"), "SCHEDULED") for i, o, d, day in seeds],
        "id long, flight_number string, airline string, origin string, destination string, "
        "departure_time timestamp, status string")
    searches = spark.createDataFrame(
        [("SVO", "AER", None), ("SVO", "AER", dt.date(2026, 4, 2)), ("SVO", "AER", dt.date(2026, 4, 1)),
         (" ", "AER", None)], "origin string, destination string, search_date date")
    rows = fl.search_flights(flights, searches).collect()
    assert sorted((r.search_date, r.flight_id) for r in rows if r.search_date) == [
        (dt.date(2026, 4, 2), 5), (dt.date(2026, 4, 2), 6)]
    assert sorted(r.flight_id for r in rows if r.search_date is None) == [5, 6]
