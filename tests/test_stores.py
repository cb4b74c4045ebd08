import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from marquee.plans import metric_store as ms
from marquee.schemas import DAILY_METRIC, RETENTION_COHORT


def metric_rows(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), n, v, j, dt.datetime.fromisoformat(c)) for d, n, v, j, c in rows], DAILY_METRIC)


def table(spark, path):
    return sorted((r.date.isoformat(), r.metric_name, r.metric_value, r.metric_json, r.computed_at.isoformat())
                  for r in ms.read_metric_table(spark, path).collect())


def test_upsert_replaces_values_even_with_null_and_keeps_other_dates(spark, work_dir):
    path = os.path.join(work_dir, "metrics")
    ms.upsert_metrics(spark, path, metric_rows(spark, [
        ("2024-01-01", "dau", 3.0, None, "2024-01-02 00:00:00"),
        ("2024-01-01", "top_movies", None, "[1]", "2024-01-02 00:00:00"),
        ("2024-01-02", "dau", 5.0, None, "2024-01-02 00:00:00")]))
    ms.upsert_metrics(spark, path, metric_rows(spark, [
        ("2024-01-01", "dau", None, None, "2024-01-03 00:00:00"),
        ("2024-01-03", "dau", 7.0, None, "2024-01-03 00:00:00")]))
    assert table(spark, path) == [
        ("2024-01-01", "dau", None, None, "2024-01-03T00:00:00"),
        ("2024-01-01", "top_movies", None, "[1]", "2024-01-02T00:00:00"),
        ("2024-01-02", "dau", 5.0, None, "2024-01-02T00:00:00"),
        ("2024-01-03", "dau", 7.0, None, "2024-01-03T00:00:00")]


def test_run_daily_is_repeatable_and_exports_one_file_per_date(spark, work_dir):
    metrics = metric_rows(spark, [
        ("2024-01-01", "dau", 3.0, None, "2024-01-02 00:00:00"),
        ("2024-01-01", "top_movies", None, "[]", "2024-01-02 00:00:00"),
        ("2024-01-02", "avg_view_time_seconds", 1.5, None, "2024-01-02 00:00:00")])
    first = sorted(map(tuple, ms.run_daily(spark, metrics, work_dir, run_seq=1).collect()))
    second = sorted(map(tuple, ms.run_daily(spark, metrics, work_dir, run_seq=2).collect()))
    assert first == second and len(first) == 3
    files = sorted(glob.glob(os.path.join(work_dir, "export", "daily", "*", "aggregates.json")))
    assert [os.path.basename(os.path.dirname(f)) for f in files] == ["2024-01-01", "2024-01-02"]
    doc = json.loads(open(files[0]).read())
    assert [d["metric_name"] for d in doc] == ["dau", "top_movies"]
    assert doc[1] == {"date": "2024-01-01", "metric_name": "top_movies", "metric_value": None,
                      "computed_at": "2024-01-02T00:00:00.000000Z"}
    latest = ms.read_latest_aggregates(spark, os.path.join(work_dir, "daily_aggregates")).collect()
    assert sorted((r.date.isoformat(), r.metric_name, r.metric_json) for r in latest) == [
        ("2024-01-01", "dau", ""), ("2024-01-02", "avg_view_time_seconds", "")]


def test_latest_version_breaks_time_ties_by_later_run(spark, work_dir):
    path = os.path.join(work_dir, "log")
    same_time = "2024-01-02 00:00:00"
    ms.append_aggregates(metric_rows(spark, [("2024-01-01", "dau", 1.0, None, same_time)]), path, run_seq=1)
    ms.append_aggregates(metric_rows(spark, [("2024-01-01", "dau", 2.0, None, same_time)]), path, run_seq=2)
    ms.append_aggregates(metric_rows(spark, [("2024-01-01", "dau", 9.0, None, "2024-01-01 00:00:00")]), path, run_seq=3)
    rows = ms.read_latest_aggregates(spark, path).collect()
    assert [(r.metric_value, r.computed_at) for r in rows] == [(2.0, dt.datetime(2024, 1, 2))]
    series = ms.metric_series(ms.read_latest_aggregates(spark, path), "dau", "dau").collect()
    assert [(r.date, r.dau) for r in series] == [(dt.date(2024, 1, 1), 2.0)]


def cohort_rows(spark, rows):
    return spark.createDataFrame([(dt.date.fromisoformat(c), n, s, r, p, None) for c, n, s, r, p in rows],
                                 RETENTION_COHORT).drop("computed_at")


def test_cohort_store_replaces_dates_whole_and_skips_empty_results(spark, work_dir):
    root = os.path.join(work_dir, "cohorts")
    ms.store_cohorts(spark, root, cohort_rows(spark, [
        ("2024-01-01", 0, 2, 2, 1.0), ("2024-01-01", 1, 2, 1, 0.5), ("2024-01-05", 0, 1, 1, 1.0)]),
        "2024-01-01", "2024-01-05", "2024-01-06 00:00:00")
    ms.store_cohorts(spark, root, cohort_rows(spark, [("2024-01-01", 0, 3, 3, 1.0)]),
                     "2024-01-01", "2024-01-02", "2024-01-07 00:00:00")
    assert not ms.store_cohorts(spark, root, cohort_rows(spark, []), "2024-01-01", "2024-01-09", "2024-01-08 00:00:00")
    rows = sorted((r.cohort_date.day, r.day_number, r.cohort_size, r.computed_at.day)
                  for r in ms.read_cohort_store(spark, root).collect())
    assert rows == [(1, 0, 3, 7), (5, 0, 1, 6)]


def test_heatmap_rounds_half_to_even_newest_first(spark):
    cells = cohort_rows(spark, [("2024-01-01", 0, 16, 1, 0.0625), ("2024-01-02", 0, 3, 1, 1 / 3),
                                ("2024-01-02", 1, 8, 1, 0.125)])
    rows = ms.retention_heatmap(cells).collect()
    assert [(r.cohort_date.day, r.day_number, r.pct) for r in rows] == [(2, 0, 33.3), (2, 1, 12.5), (1, 0, 6.2)]
