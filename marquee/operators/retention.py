"""Retention cohorts: users grouped by their first viewing date and followed for seven days.

A cohort comes from a user's first VIEW_STARTED over all history, but any event counts as a
return.  Activity is reduced to distinct (user, date) pairs before it meets the first-view
table, so a very active account adds at most one row per day to the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.metrics import STARTED, as_date, date_spine

HORIZON = 7


def first_view_dates(events: DataFrame) -> DataFrame:
    """Each user's first VIEW_STARTED date over all history (late events count at event time)."""
    return (events.where((F.col("event_type") == STARTED) & F.col("date").isNotNull())
            .groupBy("user_id").agg(F.min("date").alias("first_date")))


def cohort_sizes(first_views: DataFrame, start, end) -> DataFrame:
    """Users per first-viewing date within the inclusive range; empty dates have no row."""
    return (first_views.where(F.col("first_date").between(as_date(start), as_date(end)))
            .groupBy(F.col("first_date").alias("cohort_date"))
            .agg(F.count(F.lit(1)).alias("cohort_size")))


def user_days(events: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct (user, date) pairs with any event, optionally limited to a date range."""
    if start is not None:
        events = events.where(F.col("date").between(as_date(start), as_date(end)))
    return events.select("user_id", "date").where(F.col("date").isNotNull()).distinct()


def cohort_activity(events: DataFrame, first_views: DataFrame, start, end,
                    horizon: int = HORIZON) -> DataFrame:
    """Distinct (user, cohort date, day offset) for offsets 0 to ``horizon`` with any event."""
    cohorts = first_views.where(F.col("first_date").between(as_date(start), as_date(end)))
    active = user_days(events, as_date(start), F.date_add(as_date(end), horizon))
    offset = F.datediff(F.col("date"), F.col("first_date"))
    return (active.join(cohorts, "user_id")
            .where(offset.between(0, horizon))
            .select("user_id", F.col("first_date").alias("cohort_date"),
                    offset.cast("int").alias("day_number")))


def retention_matrix(activity: DataFrame, sizes: DataFrame) -> DataFrame:
    """Retained users and fraction per (cohort date, day offset); empty cells are absent.

    ``sizes`` holds one row per cohort date, so it is small and its join is broadcast-sized.
    """
    cells = activity.groupBy("cohort_date", "day_number").agg(F.count(F.lit(1)).alias("retained_users"))
    return (cells.join(F.broadcast(sizes), "cohort_date")
            .select("cohort_date", "day_number", F.col("cohort_size").cast("long").alias("cohort_size"),
                    F.col("retained_users").cast("long").alias("retained_users"),
                    (F.col("retained_users") / F.col("cohort_size")).cast("double").alias("retention_pct")))


def retention_cohorts(events: DataFrame, start, end, first_views: DataFrame | None = None) -> DataFrame:
    """The cohort retention matrix for cohort dates ``start`` to ``end``."""
    first_views = first_view_dates(events) if first_views is None else first_views
    return retention_matrix(cohort_activity(events, first_views, start, end),
                            cohort_sizes(first_views, start, end))


def retention_d1_d7(events: DataFrame, start, end, first_views: DataFrame | None = None) -> DataFrame:
    """Day-1 and day-7 retention of each date's cohort, stored under the cohort date."""
    first_views = first_view_dates(events) if first_views is None else first_views
    activity = cohort_activity(events, first_views, start, end)
    counts = (activity.groupBy("cohort_date")
              .agg(F.count_if(F.col("day_number") == 0).alias("cohort_size"),
                   F.count_if(F.col("day_number") == 1).alias("d1_users"),
                   F.count_if(F.col("day_number") == 7).alias("d7_users"))
              .withColumnRenamed("cohort_date", "date"))
    spine = date_spine(events.sparkSession, start, end)
    out = spine.join(counts, "date", "left").select(
        "date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("cohort_size", "d1_users", "d7_users")])
    size = F.greatest(F.col("cohort_size"), F.lit(1))
    return out.select("date", "cohort_size", "d1_users", "d7_users",
                      (F.col("d1_users") / size).cast("double").alias("retention_d1"),
                      (F.col("d7_users") / size).cast("double").alias("retention_d7"))
