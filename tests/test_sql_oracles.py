import pytest

from marquee.operators import catalog, flights, orders, quality
from marquee.plans import flights as flight_jobs
from marquee.plans import bookings, marketplace, order_ledger
from tests import oracle
from tests.conftest import data_dir

CASES = [
    ("validate_product_requests", marketplace.validate_product_requests_job, catalog.VALIDATE_PRODUCT_REQUESTS_SQL),
    ("lookup_products", marketplace.lookup_products_job, catalog.LOOKUP_PRODUCTS_SQL),
    ("apply_product_requests", marketplace.apply_product_requests_job, catalog.APPLY_PRODUCT_REQUESTS_SQL),
    ("product_history", marketplace.product_history_job, catalog.PRODUCT_HISTORY_SQL),
    ("list_products", marketplace.list_products_job, catalog.LIST_KITCHEN_PRODUCTS_SQL),
    ("validate_order_requests", marketplace.validate_order_requests_job, orders.VALIDATE_ORDER_REQUESTS_SQL),
    ("order_rate_limit_check", marketplace.order_rate_limit_check_job, orders.ORDER_RATE_LIMIT_CHECK_SQL),
    ("active_order_check", marketplace.active_order_check_job, orders.ACTIVE_ORDER_CHECK_SQL),
    ("merge_order_lines", marketplace.merge_order_lines_job, orders.MERGE_ORDER_LINES_SQL),
    ("order_product_check", marketplace.order_product_check_job, orders.ORDER_PRODUCT_CHECK_SQL),
    ("stock_shortages", marketplace.stock_shortages_job, orders.STOCK_SHORTAGES_SQL),
    ("price_order_requests", marketplace.price_order_requests_job, orders.PRICE_ORDER_REQUESTS_SQL),
    ("promo_code_check", marketplace.promo_code_check_job, orders.PROMO_CODE_CHECK_SQL),
    ("order_discounts", marketplace.order_discounts_job, orders.ORDER_DISCOUNTS_SQL),
    ("list_orders", marketplace.list_orders_job, orders.LIST_ORDERS_SQL),
    ("promo_usage_reconciliation", marketplace.promo_usage_reconciliation_job, orders.PROMO_USAGE_RECONCILIATION_SQL),
    ("amend_stock_shortages", marketplace.amend_stock_shortages_job, orders.AMEND_STOCK_SHORTAGES_SQL),
    ("search_flights", flight_jobs.search_flights_job, flights.SEARCH_FLIGHTS_SQL),
    ("earliest_arrivals", flight_jobs.earliest_arrivals_job, flights.EARLIEST_ARRIVALS_SQL),
    ("quickest_connections", flight_jobs.quickest_connections_job, flights.QUICKEST_CONNECTIONS_SQL),
    ("lookup_flights", flight_jobs.lookup_flights_job, flights.LOOKUP_FLIGHTS_SQL),
    ("validate_booking_requests", flight_jobs.validate_booking_requests_job, flights.VALIDATE_BOOKING_REQUESTS_SQL),
    ("lookup_bookings", flight_jobs.lookup_bookings_job, flights.LOOKUP_BOOKINGS_SQL),
    ("bookings_by_user", flight_jobs.bookings_by_user_job, flights.BOOKINGS_BY_USER_SQL),
    ("booking_reservation_reconciliation", flight_jobs.booking_reservation_reconciliation_job,
     flights.BOOKING_RESERVATION_RECONCILIATION_SQL),
    ("seat_count_drift", flight_jobs.seat_count_drift_job, flights.SEAT_COUNT_DRIFT_SQL),
    ("check_constraints", flight_jobs.check_constraints_job, quality.CHECK_CONSTRAINTS_SQL),
    ("cancel_orders", order_ledger.cancel_orders_job, order_ledger.CANCEL_ORDERS_SQL),
    ("release_seats", bookings.release_seats_job, bookings.RELEASE_SEATS_SQL),
    ("cancel_bookings", bookings.cancel_bookings_job, bookings.CANCEL_BOOKINGS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, folder, name, job, sql):
    con = oracle.duck(folder)
    oracle.compare(job(spark, folder), con, sql)
