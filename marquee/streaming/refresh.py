"""Keep the daily metric table and the cohort store current as events stream in.

One query stores the topic's records in the fact table.  A second one follows the stored events and works
out which dates they affect: their own dates (activity, views, rankings), the seven cohort dates before each
(returns), and the old cohort of every user whose first view moved earlier.  Only those dates are recomputed,
however far apart they lie, from the fact table's pruned date partitions, then upserted.

The date of each user's first view is keyed state of the second query, in RocksDB, which costs only the users
of a batch.  Dates that are new or moved are appended to a log, whose smallest date per user holds.  No
watermark is used, so a late event of any age is applied, and a replayed batch writes the same result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from marquee.operators.metrics import STARTED, daily_metrics
from marquee.operators.retention import HORIZON, retention_cohorts
from marquee.plans import metric_store as ms
from marquee.session import checkpoint_root
from marquee.sources.storage import make_folder, path_exists
from marquee.streaming.ingest import ingest_event_stream, read_fact_table

FIRST_VIEW_SCHEMA = "user_id string, first_date date"
# Per user of a batch: the dates of new events, the first view if it is new or moved, and the one before.
USER_CHANGE = "user_id string, dates array<date>, first_date date, old_date date"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, with incremental checkpoints."""
    settings = {"spark.sql.streaming.stateStore.providerClass": _ROCKS_DB,
                "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _user_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct (user, date, started) of each Arrow batch, so that a busy account sends few rows to its task."""
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def _one_row_per_user(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each user's dates and earliest start, from a task that holds all rows of its users.

    Rows reach the keyed state one by one through Python, which costs far more than this summary.
    """
    found = list(batches)
    if found:
        users = pa.Table.from_batches(found).group_by("user_id").aggregate([("date", "distinct"), ("started", "min")])
        yield from users.select(["user_id", "date_distinct", "started_min"]).rename_columns(
            ["user_id", "dates", "started"]).to_batches(max_chunksize=10_000)


class FirstViews(StatefulProcessor):
    """Keeps the date of each user's first view and reports what a batch changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first_view", "first_date date")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        (row,) = rows
        started, old = row.started, None
        if started is not None:
            stored = self.first.get()
            old = stored[0] if stored else None
            if old is not None and old <= started:
                started = old = None
            else:
                self.first.update((started,))
        yield Row(user_id=key[0], dates=sorted(row.dates), first_date=started, old_date=old)

    def close(self) -> None:
        pass


def user_changes(events: DataFrame) -> DataFrame:
    """What each batch of a stream of stored events changes per user (``USER_CHANGE``)."""
    started = F.when(F.col("event_type") == STARTED, F.col("date")).alias("started")
    days = events.where("date is not null").select("user_id", "date", started).mapInArrow(
        _user_days, "user_id string, date date, started date")
    users = days.repartition("user_id").mapInArrow(_one_row_per_user, "user_id string, dates array<date>, started date")
    return users.groupBy("user_id").transformWithState(FirstViews(), USER_CHANGE, "Update", "None")


def read_first_views(spark: SparkSession, path: str) -> DataFrame:
    """Each user's first viewing date, from the log of changes."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], FIRST_VIEW_SCHEMA)
    return spark.read.schema(FIRST_VIEW_SCHEMA).parquet(path).groupBy("user_id").agg(F.min("first_date").alias("first_date"))


def affected_dates(dates: list, old_first_dates: list, start: dt.date, end: dt.date, full: bool) -> list[dt.date]:
    """The dates within the window whose metrics and cohorts a batch can change, in order."""
    if full:
        return [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]
    days = set(old_first_dates)
    for d in dates:
        if d is not None and start <= d <= end + dt.timedelta(days=HORIZON):
            days.update(d - dt.timedelta(days=k) for k in range(HORIZON + 1))
    return sorted(d for d in days if start <= d <= end)


def refresh_batch(changes: DataFrame, store: str, start: dt.date, end: dt.date) -> None:
    """Recompute and store the dates that a batch of ``user_changes`` affects."""
    spark = changes.sparkSession
    table, cohorts, views = f"{store}/daily_metrics", f"{store}/retention_cohorts", f"{store}/first_views"
    window = f"{store}/window_stored"
    checkpoint_root(spark)
    changes = changes.checkpoint()
    dates, old_dates = ([row[0] for row in changes.select(column.alias("date")).distinct().collect() if row[0] is not None]
                        for column in (F.explode("dates"), F.col("old_date")))
    # A replay appends the same dates again, which changes no minimum.
    changes.where("first_date is not null").select("user_id", "first_date").write.mode("append").parquet(views)
    days = affected_dates(dates, old_dates, start, end, full=not path_exists(spark, f"{window}/_SUCCESS"))
    if not days:
        return
    lo, hi = days[0], days[-1]
    needed = sorted({d + dt.timedelta(days=k) for d in days for k in range(HORIZON + 1)})
    computed_at = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)).cast("timestamp")
    events = read_fact_table(spark, f"{store}/events").where(F.col("date").isin(needed))
    first_views = read_first_views(spark, views)
    metrics = daily_metrics(events, lo, hi, computed_at, first_views).where(F.col("date").isin(days))
    ms.upsert_metrics(spark, table, metrics)
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0).isoformat(sep=" ")
    fresh = retention_cohorts(events, lo, hi, first_views).where(F.col("cohort_date").isin(days))
    ms.store_cohorts(spark, cohorts, fresh, lo, hi, stamp, skip_empty=False, only=days)
    # From here on the whole window is stored, and later batches refresh only what they change.
    if not path_exists(spark, f"{window}/_SUCCESS"):
        spark.createDataFrame([(str(start), str(end))], "first string, last string").write.mode("overwrite").parquet(window)


@dataclass
class RefreshQueries:
    """The two running queries: one stores the records, the other refreshes the metrics."""

    ingest: StreamingQuery
    refresh: StreamingQuery

    def awaitTermination(self) -> None:
        self.ingest.awaitTermination()
        self.refresh.awaitTermination()

    def stop(self) -> None:
        self.ingest.stop()
        self.refresh.stop()


def metrics_refresh_stream(records: DataFrame, store: str, checkpoint: str, start, end,
                           trigger: dict | None = None) -> RefreshQueries:
    """Start the refresh; metrics cover the window ``start`` to ``end``.

    By default all available records are stored first, and then the metrics are refreshed.  Another
    ``trigger``, such as ``{"processingTime": "1 minute"}``, keeps both queries running side by side.
    """
    spark = records.sparkSession
    start, end = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    fact = f"{store}/events"
    ingest = ingest_event_stream(records, fact, f"{store}/rejects", f"{checkpoint}/ingest", trigger)
    if trigger is None:
        ingest.awaitTermination()
    make_folder(spark, fact)
    with state_on_disk(spark):
        changes = user_changes(spark.readStream.schema("user_id string, event_type string, date date").parquet(fact))
        writer = changes.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/refresh")
        refresh = (writer.foreachBatch(lambda batch, _: refresh_batch(batch, store, start, end))
                   .trigger(**(trigger or {"availableNow": True})).start())
    return RefreshQueries(ingest, refresh)
