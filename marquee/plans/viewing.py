"""Viewing-analytics jobs over the event topic table ``event_records``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import events as ev
from marquee.operators import metrics as mt
from marquee.operators import retention as rt
from marquee.operators.funnels import viewing_funnel
from marquee.plans import params as P
from marquee.schemas import EVENT_COLUMNS
from marquee.session import new_work_dir
from marquee.sources.tables import stored, table_path
from marquee.sources.topic import publish_records, read_event_records


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_event_records(spark, table_path(root, "event_records"))


def events(spark: SparkSession, root: str, reuse: bool = False, copies: bool = False,
           columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Fact-table rows derived from the topic table, as the ingest job stores them.

    With ``reuse`` the rows are written to shared storage once, so a job that reads them in several
    branches decodes the topic once.  With ``copies`` records delivered twice may appear twice: jobs
    that only count distinct users or take first dates need no shuffle to remove them.  Others name the
    ``columns`` that they need, which are all they shuffle for it.
    """
    rows = ev.stored_events(records(spark, root), copies, columns)
    return stored(rows, "events") if reuse else rows


USER_ACTIVITY = ["date", "user_id", "event_type", "progress_seconds"]
VIEWERS = ["date", "user_id", "movie_id", "event_type"]


def decode_event_records_job(spark, root):
    return ev.decode_event_records(records(spark, root))


def event_record_rejects_job(spark, root):
    return ev.event_record_rejects(records(spark, root))


def validate_event_fields_job(spark, root):
    """Refused fields; valid and refused records are written apart, under ``valid=true`` and ``valid=false``."""
    checked = ev.check_event_fields(ev.decode_event_records(records(spark, root)))
    split = stored(checked.withColumn("valid", F.size("failures") == 0), "checked-events", ["valid"])
    return ev.event_field_failures(split.where("not valid"))


def clean_event_table_job(spark, root):
    """The table for analysis, by date, with the records that validation refuses written to a quarantine."""
    checked = ev.check_event_fields(ev.decode_event_records(records(spark, root), copies=True))
    checked = stored(checked.withColumn("valid", F.size("failures") == 0), "checked-events", ["valid"])
    stored(checked.where("not valid").drop("valid").distinct(), "quarantined-events")
    return stored(ev.clean_events(checked.where("valid")).hint("rebalance", "date"), "clean-events", ["date"])


def event_id_duplicates_job(spark, root):
    return ev.event_id_duplicates(ev.decode_event_records(records(spark, root), fields=["event_id"]))


def late_event_arrivals_job(spark, root):
    return ev.late_event_arrivals(ev.decode_event_records(records(spark, root), fields=["timestamp_ms"]))


def encode_event_records_job(spark, root):
    """Encode the events and publish them to a new record folder."""
    folder = new_work_dir(spark, "published-events")
    encoded = ev.encode_event_records(ev.decode_event_records(records(spark, root)))
    publish_records(encoded, folder)
    return spark.read.schema(encoded.schema).parquet(folder)


def stamp_event_requests_job(spark, root):
    """Treat each decoded record as an incoming request: drop its id and time, then stamp it
    with an id derived from the record position and the broker append time as receive time."""
    requests = ev.decode_event_records(records(spark, root)).drop("event_id", "timestamp_ms")
    return ev.stamp_event_requests(requests, ["partition", "offset"], F.col("record_time"))


def scan_events_job(spark, root, start=P.SCAN_START, end=P.SCAN_END, types=P.SCAN_TYPES):
    return ev.filter_events(events(spark, root), start, end, list(types))


def daily_active_users_job(spark, root, start=P.REPORT_START, end=P.REPORT_END):
    return mt.daily_active_users(events(spark, root, copies=True), start, end)


def approx_daily_active_users_job(spark, root, start=P.REPORT_START, end=P.REPORT_END):
    return mt.approx_daily_active_users(events(spark, root, copies=True), start, end)


def avg_view_time_job(spark, root, start=P.REPORT_START, end=P.REPORT_END):
    return mt.avg_view_time(events(spark, root, columns=USER_ACTIVITY), start, end)


def view_conversion_job(spark, root, start=P.REPORT_START, end=P.REPORT_END):
    return mt.view_conversion(events(spark, root, columns=USER_ACTIVITY), start, end)


def top_movies_daily_job(spark, root):
    return mt.top_movies_daily(events(spark, root, columns=VIEWERS))


def top_movies_payload_job(spark, root, start=P.REPORT_START, end=P.REPORT_END):
    top = mt.top_movies_daily(events(spark, root, columns=VIEWERS), start=start, end=end)
    return mt.top_movies_payload(top, spark, start, end)


def daily_metrics_job(spark, root, start=P.REPORT_START, end=P.REPORT_END, computed_at=P.COMPUTED_AT):
    return mt.daily_metrics(events(spark, root, reuse=True), start, end, computed_at)


def trending_movies_job(spark, root, today=P.TRENDING_TODAY):
    return mt.trending_movies(events(spark, root, copies=True), today)


def movie_engagement_job(spark, root):
    return mt.movie_engagement(events(spark, root, columns=["user_id", "movie_id", "event_type"]))


def approx_movie_reach_job(spark, root):
    return mt.approx_movie_reach(events(spark, root, copies=True))


def first_view_dates_job(spark, root):
    return rt.first_view_dates(events(spark, root, copies=True))


def cohort_sizes_job(spark, root, start=P.REPORT_START, end=P.REPORT_END):
    return rt.cohort_sizes(rt.first_view_dates(events(spark, root, copies=True)), start, end)


def cohort_activity_job(spark, root, start=P.REPORT_START, end=P.REPORT_END):
    ev_df = events(spark, root, reuse=True, copies=True)
    return rt.cohort_activity(ev_df, rt.first_view_dates(ev_df), start, end)


def retention_cohorts_job(spark, root, start=P.REPORT_START, end=P.REPORT_END):
    return rt.retention_cohorts(events(spark, root, reuse=True, copies=True), start, end)


def retention_d1_d7_job(spark, root, start=P.REPORT_START, end=P.REPORT_END):
    return rt.retention_d1_d7(events(spark, root, reuse=True, copies=True), start, end)


def session_watch_time_job(spark, root):
    return ev.session_watch_time(events(spark, root, copies=True))


def peak_concurrent_sessions_job(spark, root, start=P.REPORT_START, end=P.REPORT_END):
    sessions = stored(ev.session_watch_time(events(spark, root, copies=True)), "sessions")
    return ev.peak_concurrent_sessions(sessions, start, end)


def co_watched_movies_job(spark, root):
    return mt.co_watched_movies(stored(mt.movie_viewers(events(spark, root, copies=True)), "movie-viewers"))


def continue_watching_job(spark, root):
    return ev.continue_watching(ev.decode_event_records(records(spark, root), copies=True))


def lookup_events_job(spark, root):
    """Look up the id of every stored like, and of a twin of each that never arrived."""
    rows = events(spark, root, reuse=True)
    likes = rows.where(F.col("event_type") == "LIKED").select("event_id")
    return ev.lookup_events(rows, likes.unionByName(likes.select(F.concat("event_id", F.lit("-x")).alias("event_id"))))


def viewing_funnel_job(spark, root):
    """How many viewings of each movie get from start over pause and resume to the finish."""
    fields = ["user_id", "session_id", "movie_id", "event_type", "timestamp_ms"]
    return viewing_funnel(ev.decode_event_records(records(spark, root), copies=True, fields=fields))


def movie_feed_job(spark, root):
    """The movies that each user may like next."""
    viewers = stored(mt.movie_viewers(events(spark, root, copies=True)), "movie-viewers")
    return mt.movie_feed(viewers, stored(mt.co_watched_movies(viewers), "co-watched-movies"))
