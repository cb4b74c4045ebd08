import datetime as dt
import json

import pytest

from marquee.operators import metrics as mt
from marquee.operators import retention as rt
from marquee.plans import viewing
from tests import brute_force
from tests.conftest import data_dir

# Ten events over January 2024 covering a search, repeats, a return on day 1 and day 7,
# an event after midnight and an empty day.
GOLDEN = [
    ("e01", "u1", "m1", "VIEW_STARTED", "2024-01-01 10:00:00", 0),
    ("e02", "u1", "m1", "VIEW_FINISHED", "2024-01-01 11:00:00", 100),
    ("e03", "u1", "m1", "VIEW_STARTED", "2024-01-01 12:00:00", 0),
    ("e04", "u2", "m2", "VIEW_STARTED", "2024-01-01 23:59:59", 0),
    ("e05", "u3", "search", "SEARCHED", "2024-01-01 09:00:00", 0),
    ("e06", "u2", "m2", "VIEW_FINISHED", "2024-01-02 00:30:00", 200),
    ("e07", "u3", "m2", "VIEW_STARTED", "2024-01-02 08:00:00", 0),
    ("e08", "u3", "m2", "VIEW_FINISHED", "2024-01-02 09:00:00", 301),
    ("e09", "u1", "m1", "LIKED", "2024-01-08 10:00:00", 50),
    ("e10", "u2", "m1", "VIEW_FINISHED", "2024-01-09 10:00:00", 60),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(e, u, m, t, dt.datetime.fromisoformat(ts), "TV", "s", p, dt.date.fromisoformat(ts[:10]))
            for e, u, m, t, ts, p in GOLDEN]
    return spark.createDataFrame(rows, "event_id string, user_id string, movie_id string, event_type string, "
                                       "timestamp timestamp, device_type string, session_id string, "
                                       "progress_seconds int, date date")


def test_golden_daily_metrics(golden):
    out = mt.daily_metrics(golden, "2024-01-01", "2024-01-09", "2024-01-10 00:00:00").collect()
    got = {(r.date.day, r.metric_name): (r.metric_value, r.metric_json) for r in out}
    assert len(out) == 9 * 6
    expected = {
        1: (3, 100.0, 1 / 3, 0.5, 0.5), 2: (2, 250.5, 2.0, 0.0, 0.0), 3: (0, 0.0, 0.0, 0.0, 0.0),
        8: (1, 0.0, 0.0, 0.0, 0.0), 9: (1, 60.0, 1.0, 0.0, 0.0),
    }
    for day, values in expected.items():
        for name, value in zip(["dau", "avg_view_time_seconds", "view_conversion", "retention_d1",
                                "retention_d7"], values):
            assert got[(day, name)][0] == pytest.approx(value), (day, name)
            assert got[(day, name)][1] is None
    assert got[(3, "top_movies")] == (None, "[]")
    assert json.loads(got[(1, "top_movies")][1]) == [
        {"rank": 1, "movie_id": "m1", "viewers": 1, "views": 2},
        {"rank": 2, "movie_id": "m2", "viewers": 1, "views": 1}]
    assert all(r.computed_at == dt.datetime(2024, 1, 10) for r in out)


def test_golden_cohort_matrix(golden):
    rows = rt.retention_cohorts(golden, "2024-01-01", "2024-01-09").collect()
    got = sorted((r.cohort_date.day, r.day_number, r.cohort_size, r.retained_users, r.retention_pct) for r in rows)
    assert got == [(1, 0, 2, 2, 1.0), (1, 1, 2, 1, 0.5), (1, 7, 2, 1, 0.5), (2, 0, 1, 1, 1.0)]


def test_trending_counts_eight_days_without_upper_bound(golden):
    rows = mt.trending_movies(golden, "2024-01-08", days=7).collect()
    assert [(r.rank, r.movie_id, r.viewers) for r in rows] == [(1, "m2", 2), (2, "m1", 1)]
    assert mt.trending_movies(golden, "2024-01-09", days=7).count() == 1


@pytest.fixture(scope="module")
def odd_events():
    dec, _ = brute_force.decoded(brute_force.load_records(data_dir("odd")))
    return brute_force.events(dec)


def test_daily_metrics_match_brute_force(spark, odd_events):
    folder = data_dir("odd")
    exp = brute_force.daily(odd_events, "2026-03-01", "2026-06-01")
    dau = {r.date: r.dau for r in viewing.daily_active_users_job(spark, folder).collect()}
    avg = {r.date: r.avg_view_time_seconds for r in viewing.avg_view_time_job(spark, folder).collect()}
    conv = {r.date: r.view_conversion for r in viewing.view_conversion_job(spark, folder).collect()}
    approx = {r.date: r.dau_estimate for r in viewing.approx_daily_active_users_job(spark, folder).collect()}
    assert set(dau) == set(exp)
    for d, e in exp.items():
        assert dau[d] == e["dau"]
        assert avg[d] == pytest.approx(e["avg"], rel=1e-12)
        assert conv[d] == pytest.approx(e["conv"], rel=1e-12)
        assert abs(approx[d] - e["dau"]) <= 0.1 * e["dau"]
        assert (approx[d] == 0) == (e["dau"] == 0)


def test_retention_matches_brute_force(spark, odd_events):
    folder = data_dir("odd")
    sizes, cells = brute_force.cohorts(odd_events, "2026-03-01", "2026-06-01")
    rows = viewing.retention_cohorts_job(spark, folder).collect()
    assert {(r.cohort_date, r.day_number): r.retained_users for r in rows} == cells
    assert all(r.cohort_size == sizes[r.cohort_date] for r in rows)
    d17 = {r.date: r for r in viewing.retention_d1_d7_job(spark, folder).collect()}
    for d, r in d17.items():
        size = sizes.get(d, 0)
        assert r.cohort_size == size
        assert r.d1_users == cells.get((d, 1), 0) and r.d7_users == cells.get((d, 7), 0)
        assert r.retention_d1 == pytest.approx(cells.get((d, 1), 0) / max(size, 1))
    fv = {r.user_id: r.first_date for r in viewing.first_view_dates_job(spark, folder).collect()}
    assert fv == brute_force.first_views(odd_events)


def test_top_movies_match_brute_force(spark, odd_events):
    folder = data_dir("odd")
    exp = brute_force.top_movies(odd_events)
    got = {}
    for r in viewing.top_movies_daily_job(spark, folder).collect():
        got.setdefault(r.date, []).append((r.rank, r.movie_id, r.viewers, r.views))
    assert {d: sorted(v) for d, v in got.items()} == exp
    payload = {r.date: json.loads(r.payload) for r in viewing.top_movies_payload_job(spark, folder).collect()}
    for d, lst in payload.items():
        assert [(x["rank"], x["movie_id"], x["viewers"], x["views"]) for x in lst] == exp.get(d, [])
