"""Hand-made cases for sessions, resume points, event lookups, sales and rules of requests."""

import datetime as dt
import os

import pytest

from marquee.operators import catalog, events, flights, metrics, orders
from marquee.plans import metric_store, viewing
from marquee.schemas import RETENTION_COHORT
from tests.conftest import data_dir

EVENT = "event_id string, user_id string, movie_id string, event_type string, timestamp timestamp, device_type string, session_id string"


def at(text):
    return dt.datetime.fromisoformat(f"2026-03-{text}")


def test_sessions_span_midnight_and_need_a_start(spark):
    rows = [("1", "u", "m", "VIEW_STARTED", at("01 23:59:50"), "TV", "s"), ("2", "u", "m", "LIKED", at("02 00:00:10"), "TV", "s"),
            ("2", "u", "m", "LIKED", at("02 00:00:10"), "TV", "s"), ("3", "u", "m", "SEARCHED", at("01 20:00:00"), "TV", "s"),
            ("4", "u", "m", "LIKED", at("01 20:00:00"), "TV", "t"), ("5", " \t", "m", "VIEW_STARTED", at("01 20:00:00"), "TV", "s")]
    found = events.session_watch_time(spark.createDataFrame(rows, EVENT)).collect()
    assert [(row.user_id, row.session_id, row.watch_seconds) for row in found] == [("u", "s", 20)]


def test_latest_viewing_event_decides_where_to_resume(spark):
    rows = [("u", "a", "VIEW_PAUSED", 5, 50), ("u", "a", "VIEW_STARTED", 1, 0), ("u", "a", "LIKED", 9, 0),
            ("u", "b", "VIEW_FINISHED", 5, 90), ("u", "b", "VIEW_PAUSED", 5, 95), ("u", "c", "VIEW_FINISHED", 5, 90),
            ("u", "c", "VIEW_STARTED", 6, -3), ("u", "", "VIEW_STARTED", 6, 0)]
    table = spark.createDataFrame(rows, "user_id string, movie_id string, event_type string, timestamp_ms long, progress_seconds int")
    found = {row.movie_id: (row.last_event_ms, row.resume_seconds) for row in events.continue_watching(table).collect()}
    assert found == {"a": (5, 50), "c": (6, -3)}


def test_lookup_takes_the_first_row_and_counts_all(spark):
    rows = [("1", "u", "m", "LIKED", at("02 00:00:00"), "TV", "s"), ("1", "t", "n", "LIKED", at("01 00:00:00"), "TV", "s"),
            ("1", "a", "n", "LIKED", None, "TV", "s")]
    found = events.lookup_events(spark.createDataFrame(rows, EVENT), spark.createDataFrame([("1",), ("2",), ("1",)], "event_id string"))
    assert {row.event_id: (row.copies, row.user_id) for row in found.collect()} == {"1": (3, "t"), "2": (0, None)}


def test_sales_count_orders_once_and_leave_out_canceled(spark):
    placed = spark.createDataFrame([("o", "PAID", at("31 23:00:00")), ("c", "CANCELED", at("01 00:00:00")), ("n", "PAID", None)],
                                   "id string, status string, created_at timestamp")
    lines = spark.createDataFrame([("o", "p", 2, 1.5), ("o", "p", 1, 2.0), ("c", "p", 9, 1.0), ("n", "x", 1, 7.0), ("gone", "p", 1, 1.0)],
                                  "order_id string, product_id string, quantity int, price_at_order double")
    products = spark.createDataFrame([("p", "Home")], "id string, category string")
    found = {(row.month, row.category): (row.orders, row.units, float(row.revenue))
             for row in orders.monthly_category_sales(placed, lines, products).collect()}
    assert found == {(dt.date(2026, 3, 1), "home"): (1, 3, 5.0), (None, None): (1, 1, 7.0)}


def test_most_sessions_open_in_one_second(spark):
    spans = [("01 10:00:00", "01 10:00:05"), ("01 10:00:05", "01 10:00:09"), ("01 23:59:59", "02 00:00:00"), ("01 23:00:00", "02 00:00:01"),
             ("04 00:00:00", "04 00:00:00")]
    sessions = spark.createDataFrame([(at(a), at(b)) for a, b in spans], "started_at timestamp, ended_at timestamp")
    found = {row.date.day: (row.peak, row.peak_at) for row in
             events.peak_concurrent_sessions(sessions, "2026-03-01", "2026-03-04").collect()}
    assert found == {1: (2, at("01 10:00:05")), 2: (2, at("02 00:00:00")), 3: (0, None), 4: (1, at("04 00:00:00"))}


def test_peaks_equal_a_count_of_every_second(spark):
    folder = data_dir("sf0.001")
    sessions = viewing.session_watch_time_job(spark, folder).collect()
    found = {row.date: (row.peak, row.peak_at) for row in viewing.peak_concurrent_sessions_job(spark, folder).collect()}
    assert len(found) == 93
    starts = sorted({row.started_at for row in sessions})
    for date, (peak, peak_at) in list(found.items())[::7]:
        moments = [dt.datetime.combine(date, dt.time())] + [t for t in starts if t.date() == date]
        counts = [(sum(row.started_at <= t <= row.ended_at for row in sessions), t) for t in moments]
        most = max(n for n, _ in counts)
        assert (peak, peak_at) == (most, min(t for n, t in counts if n == most) if most else None)


def test_similar_audiences_equal_a_comparison_of_sets(spark):
    folder = data_dir("sf0.001")
    viewers = {}
    for row in viewing.events(spark, folder).where("event_type = 'VIEW_STARTED'").collect():
        if row.user_id.strip() and row.movie_id.strip():
            viewers.setdefault(row.movie_id, set()).add(row.user_id)
    expected = {}
    for movie, seen in viewers.items():
        ranked = sorted((-len(seen & users) / len(seen | users), other, len(seen & users))
                        for other, users in viewers.items() if other != movie and seen & users)
        expected |= {(movie, n): (other, common, -score) for n, (score, other, common) in enumerate(ranked[:10], 1)}
    rows = viewing.co_watched_movies_job(spark, folder).collect()
    assert {(r.movie_id, r.rank): (r.other_movie_id, r.common_viewers, r.similarity) for r in rows} == expected


def test_clean_events_keep_the_earliest_valid_copy(spark):
    named = "partition int, offset long, record_time timestamp, timestamp_ms long, progress_seconds int, " + EVENT.replace("timestamp timestamp, ", "")
    rows = [(0, 5, at("02 00:00:00"), 1000, 0, "1", "u", "m", "LIKED", "TV", "s"),
            (1, 9, at("01 00:00:00"), 1000, 0, "1", "u", "m", "LIKED", "TV", "s"),
            (0, 1, at("01 00:00:00"), 1000, 0, "1", " ", "m", "LIKED", "TV", "s"),
            (0, 2, at("01 00:00:00"), 1000, 0, "", "u", "m", "LIKED", "TV", "s"),
            (0, 3, at("01 00:00:00"), 1000, 0, "", "u", "m", "LIKED", "TV", "s"),
            (0, 4, at("01 00:00:00"), 1000, 0, "2", "u", "m", "6", "FRIDGE", "s")]
    checked = events.check_event_fields(spark.createDataFrame(rows, named))
    assert sorted((r.partition, r.offset) for r in events.clean_events(checked).collect()) == [(0, 2), (0, 3), (1, 9)]
    assert sorted((r.offset, r.field) for r in events.event_field_failures(checked).collect()) == [
        (1, "user_id"), (4, "device_type"), (4, "event_type")]


def test_every_record_is_kept_refused_or_a_copy(spark):
    folder = data_dir("sf0.001")
    kept = viewing.clean_event_table_job(spark, folder)
    refused = viewing.validate_event_fields_job(spark, folder).select("partition", "offset").distinct()
    assert kept.select("partition", "offset").distinct().count() == kept.count()
    assert kept.join(refused, ["partition", "offset"], "left_semi").isEmpty()
    valid = viewing.decode_event_records_job(spark, folder).join(refused, ["partition", "offset"], "left_anti")
    assert valid.where("event_id <> ''").select("event_id").distinct().count() + valid.where("event_id = ''").count() == kept.count()


def test_patterns_reach_the_end_of_the_text(spark):
    table = spark.createDataFrame([("SAVE10", "a@b.c"), ("SAVE10\n", "a@b.c\n")], "code string, mail string")
    found = table.select(table.code.rlike(orders.PROMO_CODE_PATTERN), table.mail.rlike(flights.EMAIL_PATTERN)).collect()
    assert [tuple(row) for row in found] == [(True, True), (False, False)]


def test_an_archive_changes_the_status_only(spark):
    products = spark.read.parquet(os.path.join(data_dir("sf0.001"), "products.parquet")).limit(1).cache()
    before = products.first()
    requests = spark.read.parquet(os.path.join(data_dir("sf0.001"), "product_requests.parquet"))
    row = ("r", 1, at("01 00:00:00"), "archive", before.id, "renamed", None, None, 77, None, None)
    named = ["request_id", "seq", "requested_at", "kind", "product_id", "name", "description", "price", "stock", "category", "status"]
    archive = spark.createDataFrame([dict(zip(named, row))], requests.select(*named).schema)
    after = catalog.apply_product_requests(products, archive)[0].first()
    assert (after.status, after.name, after.stock) == ("ARCHIVED", before.name, before.stock)


def test_counting_users_never_shuffles_the_raw_topic(spark, capsys):
    viewing.daily_active_users_job(spark, data_dir("sf0.001")).explain("simple")
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert exchanges and not any("value" in line or "offset" in line for line in exchanges)


@pytest.fixture()
def cohorts(spark):
    def build(day, users):
        return spark.createDataFrame([(dt.date(2026, 3, day), 0, users, users, 1.0)],
                                     "cohort_date date, day_number int, cohort_size long, retained_users long, retention_pct double")
    return build


def test_a_dead_write_does_not_lose_the_cohort_store(spark, work_dir, cohorts):
    root = f"{work_dir}/cohorts"
    metric_store.store_cohorts(spark, root, cohorts(1, 5), "2026-03-01", "2026-03-01", "2026-04-01 00:00:00")
    os.makedirs(f"{root}/v=2/_temporary")
    assert metric_store.read_cohort_store(spark, root).count() == 1
    metric_store.store_cohorts(spark, root, cohorts(2, 6), "2026-03-02", "2026-03-02", "2026-04-01 00:00:00")
    stored = metric_store.read_cohort_store(spark, root)
    assert stored.count() == 2 and len(stored.columns) == len(RETENTION_COHORT.fields if hasattr(RETENTION_COHORT, "fields") else stored.columns)


def test_a_second_export_replaces_the_first(spark, work_dir):
    for value in (1.0, 2.0):
        metrics = spark.createDataFrame([(dt.date(2026, 3, 1), "dau", value, None, at("02 00:00:00"))],
                                        "date date, metric_name string, metric_value double, metric_json string, computed_at timestamp")
        metric_store.export_metrics(spark, metrics, work_dir)
    with open(f"{work_dir}/daily/2026-03-01/aggregates.json") as file:
        assert '"metric_value":2.0' in file.read()
