"""Jobs that refresh the metric and cohort stores and read them back for dashboards.

Each job works in a fresh folder under the session's checkpoint root, starting from an empty
store, and returns what a reader of the store sees after the run.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators import events as ev
from marquee.operators import metrics as mt
from marquee.operators import retention as rt
from marquee.plans import metric_store as ms
from marquee.plans import params as P
from marquee.plans.viewing import records
from marquee.session import new_work_dir
from marquee.sources.tables import stored


def _events(spark, root, before=None):
    recs = records(spark, root)
    if before is not None:
        recs = recs.where(F.col("timestamp") < F.lit(before).cast("timestamp"))
    return stored(ev.stored_events(recs), "events")


def daily_metrics_refresh_job(spark, root, start=P.REPORT_START, end=P.REPORT_END, computed_at=P.COMPUTED_AT):
    store = new_work_dir(spark, "metric-store")
    metrics = mt.daily_metrics(_events(spark, root), start, end, computed_at)
    return ms.run_daily(spark, metrics, store)


def upsert_daily_metrics_job(spark, root):
    """Store an early refresh (records before the cutoff), then upsert a later overlapping one."""
    table = new_work_dir(spark, "metric-table")
    early = mt.daily_metrics(_events(spark, root, P.EARLY_CUTOFF), P.REPORT_START, P.EARLY_END, P.EARLY_CUTOFF)
    ms.upsert_metrics(spark, table, early)
    late = mt.daily_metrics(_events(spark, root), P.LATE_START, P.REPORT_END, P.COMPUTED_AT)
    ms.upsert_metrics(spark, table, late)
    return ms.read_metric_table(spark, table)


def export_daily_metrics_json_job(spark, root):
    store = new_work_dir(spark, "metric-store")
    table = ms.run_daily(spark, mt.daily_metrics(_events(spark, root), P.REPORT_START, P.REPORT_END,
                                                 P.COMPUTED_AT), store)
    return ms.export_documents(table)


def _two_run_log(spark, root):
    """The aggregate log after an early refresh and a full one over the same dates."""
    path = new_work_dir(spark, "aggregate-log")
    early = mt.daily_metrics(_events(spark, root, P.EARLY_CUTOFF), P.REPORT_START, P.REPORT_END, P.EARLY_CUTOFF)
    ms.append_aggregates(early, path, run_seq=1)
    full = mt.daily_metrics(_events(spark, root), P.REPORT_START, P.REPORT_END, P.COMPUTED_AT)
    ms.append_aggregates(full, path, run_seq=2)
    return ms.read_latest_aggregates(spark, path)


def latest_aggregate_versions_job(spark, root):
    return _two_run_log(spark, root)


def dau_series_job(spark, root):
    return ms.metric_series(_two_run_log(spark, root), "dau", "dau")


def conversion_series_job(spark, root):
    return ms.metric_series(_two_run_log(spark, root), "view_conversion", "conversion")


def avg_view_time_series_job(spark, root):
    return ms.metric_series(_two_run_log(spark, root), "avg_view_time_seconds", "avg_view_time")


def _refresh_cohorts(spark, root, start=P.REPORT_START, end=P.REPORT_END, computed_at=P.COMPUTED_AT):
    store = new_work_dir(spark, "cohort-store")
    ms.store_cohorts(spark, store, rt.retention_cohorts(_events(spark, root), start, end), start, end, computed_at)
    return ms.read_cohort_store(spark, store)


def retention_cohort_refresh_job(spark, root):
    return _refresh_cohorts(spark, root)


def retention_heatmap_job(spark, root):
    return ms.retention_heatmap(_refresh_cohorts(spark, root))


def refreshed_metric_tables(spark, root, start=P.REPORT_START, end=P.REPORT_END, computed_at=P.COMPUTED_AT):
    """The stored metric and cohort tables after one refresh of both, which share the decoded events."""
    store = new_work_dir(spark, "metric-store")
    events = _events(spark, root)
    ms.upsert_metrics(spark, f"{store}/metrics", mt.daily_metrics(events, start, end, computed_at))
    ms.store_cohorts(spark, f"{store}/cohorts", rt.retention_cohorts(events, start, end), start, end, computed_at)
    return {"daily_metrics": ms.read_metric_table(spark, f"{store}/metrics"),
            "retention_cohorts": ms.read_cohort_store(spark, f"{store}/cohorts")}
