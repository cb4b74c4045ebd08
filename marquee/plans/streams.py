"""Jobs that run the streaming queries over the topic table until it is drained.

Each job reads ``event_records`` under ``root`` as a file stream, runs the query with an
``availableNow`` trigger in a fresh folder under the checkpoint root, and returns what the
query's sink holds afterwards.
"""

from __future__ import annotations

from marquee.plans import metric_store as ms
from marquee.plans import params as P
from marquee.session import new_work_dir
from marquee.sources.tables import table_path
from marquee.sources.topic import read_event_stream
from marquee.streaming.counts import event_counts_stream, read_counts
from marquee.streaming.ingest import ingest_event_stream, read_fact_table
from marquee.streaming.refresh import metrics_refresh_stream


MAX_FILES_PER_TRIGGER = 1000


def _topic(spark, root):
    """The topic's files as a stream, in batches of bounded size.

    As a pattern the path may name one file or a folder of part files; both are read alike.
    """
    pattern = table_path(root, "event_records")[:-1] + "[t]"
    return read_event_stream(spark, pattern, options={"maxFilesPerTrigger": str(MAX_FILES_PER_TRIGGER)})


def ingest_event_stream_job(spark, root):
    work = new_work_dir(spark, "ingest")
    query = ingest_event_stream(_topic(spark, root), f"{work}/events", f"{work}/rejects", f"{work}/checkpoint")
    query.awaitTermination()
    return read_fact_table(spark, f"{work}/events")


def event_counts_stream_job(spark, root):
    work = new_work_dir(spark, "event-counts")
    query = event_counts_stream(_topic(spark, root), f"{work}/events", f"{work}/rejects", f"{work}/counts",
                                f"{work}/checkpoint")
    query.awaitTermination()
    return read_counts(spark, f"{work}/counts")


def metrics_refresh_stream_job(spark, root, start=P.REPORT_START, end=P.REPORT_END):
    work = new_work_dir(spark, "metrics-refresh")
    query = metrics_refresh_stream(_topic(spark, root), work, f"{work}/checkpoint", start, end)
    query.awaitTermination()
    return ms.read_metric_table(spark, f"{work}/daily_metrics")
