"""Viewing funnels against a plain matcher and SQL, sketches against exact counts."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.operators import events, funnels, metrics, retention
from marquee.plans import viewing
from marquee.plans.sketches import DailySketches
from tests import oracle
from tests.conftest import data_dir

START = dt.datetime(2026, 3, 1, 20)


def depth_by_force(events, steps, limit):
    """Steps that the best match of a viewing's (millisecond, type) events gets through."""
    events = sorted({(at, steps.index(kind)) for at, kind in events if kind in steps})
    best = 0
    for first, step in events:
        if step == 0:
            reached, last = 1, first
            for at, kind in events:
                if last < at <= first + limit and kind == reached:
                    reached, last = reached + 1, at
            best = max(best, reached)
    return best


@pytest.mark.parametrize("steps", [funnels.STEPS, ("LIKED", "VIEW_STARTED"), ("VIEW_STARTED",)])
def test_depths_equal_a_plain_matcher(spark, steps):
    draw = random.Random(len(steps))
    kinds = [*funnels.STEPS, "LIKED", "SEARCHED", ""]
    rows = []
    for session in range(300):
        length, pause = draw.choice([3, 8, 40]), draw.choice([2, 30_000, 1_200_000])
        at = draw.choice([-2**63, -500_000, 1_772_000_000_000, 2**63 - 1 - 40 * 1_200_000])
        for _ in range(length):
            at += draw.randrange(pause)
            rows += [("u", f"s{session}", "m", at, draw.choice(kinds))] * draw.choice([1, 1, 2])
    rows += [("u", " ", "m", 0, steps[0]), ("", "s", "m", 0, steps[0]), ("u", "s", "\t", 0, steps[0])]
    table = spark.createDataFrame(rows, "user_id string, session_id string, movie_id string, timestamp_ms long, event_type string")
    found = {row.session_id: row.depth for row in funnels.viewing_depths(table, steps).collect()}
    viewings = defaultdict(list)
    for user, session, movie, at, kind in rows:
        if user and session.strip() and movie.strip():
            viewings[session].append((at, kind))
    expected = {name: depth_by_force(events, steps, funnels.LIMIT_MS) for name, events in viewings.items()}
    assert found == {name: depth for name, depth in expected.items() if depth}
    assert set(found.values()) == set(range(1, len(steps) + 1))


def test_funnel_equals_its_sql(spark):
    con = oracle.duck(data_dir("sf0.001"))
    decoded = events.decode_event_records(viewing.records(spark, data_dir("sf0.001")))
    con.register("decoded", decoded.drop("record_time").toPandas())
    assert oracle.compare(viewing.viewing_funnel_job(spark, data_dir("sf0.001")), con, funnels.VIEWING_FUNNEL_SQL) > 20


def test_feeds_equal_a_plain_count(spark):
    draw = random.Random(4)
    started = sorted({(f"u{draw.randrange(60)}", f"m{int(40 * draw.random() ** 2)}") for _ in range(500)} | {("all", f"m{i}") for i in range(35)})
    viewers = spark.createDataFrame(started, "user_id string, movie_id string")
    similar = metrics.co_watched_movies(viewers).cache()
    points, movies = defaultdict(Counter), defaultdict(set)
    for user, movie in started:
        movies[user].add(movie)
    for row in similar.collect():
        for user, own in movies.items():
            if row.movie_id in own and row.other_movie_id not in own:
                points[user][row.other_movie_id] += 11 - row.rank
    expected = {(user, rank, movie, n) for user, found in points.items()
                for rank, (movie, n) in enumerate(sorted(found.items(), key=lambda item: (-item[1], item[0]))[:20], 1)}
    assert {tuple(row) for row in metrics.movie_feed(viewers, similar).collect()} == expected


def test_blocks_of_movies_change_no_similarity(spark):
    draw = random.Random(5)
    started = {(f"u{draw.randrange(40)}", f"m{draw.randrange(50)}") for _ in range(400)} | {("all", f"m{i}") for i in range(50)}
    audience = defaultdict(set)
    for user, movie in started:
        audience[movie].add(user)
    expected = {}
    for movie, users in audience.items():
        others = [(-len(users & more) / len(users | more), other, len(users & more)) for other, more in audience.items() if other != movie and users & more]
        expected |= {(movie, rank): (other, common, -share) for rank, (share, other, common) in enumerate(sorted(others)[:10], 1)}
    viewers = spark.createDataFrame(sorted(started), "user_id string, movie_id string")
    for size in (7, 1000):
        rows = metrics.co_watched_movies(viewers, block_movies=size).collect()
        assert {(row.movie_id, row.rank): tuple(row)[2:] for row in rows} == expected


@pytest.fixture(scope="module")
def users_of_a_month(spark):
    """Made-up events of 60,000 users over 30 days, each of whom comes every few days."""
    user = F.col("id") % 60_000
    day = (F.pmod(F.xxhash64("id"), F.lit(30))).cast("int")
    return spark.range(400_000).select(
        user.cast("string").alias("user_id"), F.date_add(F.lit("2026-04-01").cast("date"), day).alias("date"),
        F.when(F.col("id") % 3 == 0, "VIEW_FINISHED").otherwise("VIEW_STARTED").alias("event_type"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(7200)).cast("int").alias("progress_seconds")).cache()


def test_sketches_answer_for_any_range_without_the_events(spark, work_dir, users_of_a_month):
    rows, folder = users_of_a_month, f"{work_dir}/sketches"
    views = retention.first_view_dates(rows)
    sketches = DailySketches(spark, folder)
    sketches.update(rows.where("date < '2026-04-20'"), views)
    sketches.update(rows.where("date >= '2026-04-15'"), views)
    for first, last in (("2026-04-01", "2026-04-30"), ("2026-04-07", "2026-04-07"), ("2026-04-12", "2026-04-24")):
        within = rows.where(F.col("date").between(first, last))
        estimate = sketches.active_users(first, last, "month").first().users_estimate
        assert estimate == pytest.approx(within.select("user_id").distinct().count(), rel=0.05)
        times = sketches.view_times(first, last, "month").first()
        finished = sorted(row[0] for row in within.where("event_type = 'VIEW_FINISHED'").select("progress_seconds").collect())
        assert times.views == len(finished)
        for share, found in ((0.5, times.p50), (0.95, times.p95)):
            rank = sum(value <= found for value in finished) / len(finished)
            assert abs(rank - share) < 0.02
    exact = {row.day_number: row.retained for row in retention.retention_cohorts(rows, "2026-04-01", "2026-04-20").groupBy(
        "day_number").agg(F.sum("retained_users").alias("retained")).collect()}
    for row in sketches.retention("2026-04-01", "2026-04-20").collect():
        assert row.returned_estimate == pytest.approx(exact[row.day_number], rel=0.1)


def test_rolling_windows_equal_exact_counts(spark, work_dir, users_of_a_month):
    sketches = DailySketches(spark, f"{work_dir}/sketches")
    sketches.update(users_of_a_month, retention.first_view_dates(users_of_a_month))
    rows = users_of_a_month.select("user_id", "date", "event_type", "progress_seconds").toPandas()

    def between(date, first, last):
        return rows[(rows["date"] > date - dt.timedelta(first)) & (rows["date"] <= date - dt.timedelta(last))]

    users = sketches.rolling_users("2026-03-31", "2026-05-08").collect()
    assert len(users) == 2 * 39
    for row in users[::5]:
        now = set(between(row.date, row.days, 0)["user_id"])
        before = set(between(row.date, 2 * row.days, row.days)["user_id"])
        assert abs(row.users_estimate - len(now)) <= 0.05 * len(now)
        assert abs(row.returning_estimate - len(now & before)) <= 0.05 * len(now | before)
    times = sketches.rolling_view_times("2026-03-31", "2026-05-08").collect()
    assert len(times) == 3 * 39
    for row in times[::5]:
        seconds = between(row.date, row.days, 0).query("event_type == 'VIEW_FINISHED'")["progress_seconds"]
        assert row.finished == len(seconds)
        for share, value in ((0.5, row.median_seconds), (0.95, row.p95_seconds)):
            assert value is None if not len(seconds) else (seconds < value).mean() - 0.02 <= share <= (seconds <= value).mean() + 0.02


def test_days_without_finished_views_have_no_quantiles(spark, work_dir):
    rows = spark.createDataFrame([("u", dt.date(2026, 4, 1), "LIKED", 5), ("", dt.date(2026, 4, 1), "LIKED", 5)],
                                 "user_id string, date date, event_type string, progress_seconds int")
    sketches = DailySketches(spark, f"{work_dir}/sketches")
    sketches.update(rows, retention.first_view_dates(rows))
    assert tuple(sketches.view_times("2026-04-01", "2026-04-02", "week").first())[1:] == (0, None, None)
    assert sketches.active_users("2026-04-01", "2026-04-02", "week").first().users_estimate == 2
    assert sketches.retention("2026-04-01", "2026-04-02").count() == 0
