"""Decoding, validating and reading the viewing-event stream."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.protobuf import decode_movie_event, encode_movie_event
from marquee.schemas import DEVICE_TYPES, EVENT_COLUMNS, EVENT_FIELDS, EVENT_TYPES

RECORD_KEY = ["topic", "partition", "offset"]
_FIELD_NAMES = [f.name for f in EVENT_FIELDS.fields]

# Timestamps Spark can hold: 0001-01-01 to 9999-12-31 in epoch seconds.
_MIN_SECONDS, _MAX_SECONDS = -62135596800, 253402300799


def _decode(records: DataFrame) -> DataFrame:
    """Every record as delivered, copies included, with ``ok`` and its decoded fields."""
    return records.withColumn("_event", decode_movie_event(F.col("value"))).select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_time"), "key", "value",
        F.col("_event.ok").alias("ok"), *[F.col(f"_event.{n}").alias(n) for n in _FIELD_NAMES])


def decode_all(records: DataFrame) -> DataFrame:
    """Every distinct record with ``ok`` and its decoded fields (NULL fields when ``ok`` is false).

    A consumer restart can deliver a record twice.  Copies are identical rows, so a ``distinct`` over the
    decoded columns removes them.  Key and value are kept for undecodable records only; the raw bytes of
    all others never reach the shuffle.
    """
    raw = {name: F.when(~F.col("ok"), F.col(name)) for name in ("key", "value")}
    return _decode(records).withColumns(raw).distinct()


def decode_event_records(records: DataFrame, copies: bool = False, fields: Sequence[str] = _FIELD_NAMES) -> DataFrame:
    """Records whose value parses as a MovieEvent, with its typed ``fields`` (by default all eight).

    With ``copies`` a record that was delivered twice may appear twice.  That needs no shuffle and is
    enough wherever repeated events change nothing.  Otherwise only the wanted fields are shuffled, with
    the record's place in the topic: what was delivered twice from one place is the same record.
    """
    decoded = _decode(records).where("ok").select("topic", "partition", "offset", "record_time", *fields)
    return (decoded if copies else decoded.distinct()).drop("topic")


def event_record_rejects(records: DataFrame) -> DataFrame:
    """Records whose value is null or not a valid MovieEvent, kept unchanged for inspection."""
    return (decode_all(records).where(~F.col("ok"))
            .select("partition", "offset", "record_time", "key", "value"))


def event_time_seconds(timestamp_ms: str) -> Column:
    """Millisecond event time divided by 1000 toward zero, as a whole-second timestamp.

    Times outside Spark's timestamp range (years 1 to 9999) become NULL rather than failing.
    """
    seconds = F.expr(f"`{timestamp_ms}` div 1000")
    return F.when(seconds.between(_MIN_SECONDS, _MAX_SECONDS), F.timestamp_seconds(seconds))


def normalize_events(decoded: DataFrame, keep: Sequence[str] = (), columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Decoded events in fact-table form: whole-second UTC timestamp plus its calendar date.

    Nothing is trimmed, filtered or deduplicated: blanks, unknown enum texts and events of any age
    are kept, and producer retries stay separate rows.  ``keep`` names extra columns to carry, ``columns``
    those of the fact table that are wanted.
    """
    ts = event_time_seconds("timestamp_ms")
    made = {"timestamp": ts, "date": F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))}
    return decoded.select(*[made[name].alias(name) if name in made else name for name in columns], *keep)


def stored_events(records: DataFrame, copies: bool = False, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """The fact-table rows that ingesting ``records`` produces (see the streaming ingest job).

    ``copies``: see ``decode_event_records``.  Name the ``columns`` that a job needs, so that it
    doesn't shuffle the others to remove copies.
    """
    fields = {"timestamp_ms" if name in ("timestamp", "date") else name for name in columns}
    decoded = decode_event_records(records, copies, [name for name in _FIELD_NAMES if name in fields])
    return normalize_events(decoded, columns=columns)


def filter_events(events: DataFrame, start, end, types: list[str] | None = None) -> DataFrame:
    """Events dated ``start`` to ``end`` inclusive, optionally of the given types (exact text)."""
    cond = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    if types is not None:
        cond = cond & F.col("event_type").isin(list(types))
    return events.where(cond)


def scan_events(spark, path: str, start, end, types: list[str] | None = None) -> DataFrame:
    """Read the date-partitioned fact table; the date filter prunes partitions at the scan."""
    return filter_events(spark.read.parquet(path), start, end, types).select(*EVENT_COLUMNS)


def _blank(col: Column) -> Column:
    return col.isNull() | (F.trim(F.regexp_replace(col, r"\s", " ")) == "")


def check_event_fields(decoded: DataFrame) -> DataFrame:
    """Decoded records with ``failures``, the fields that the producer's request validation would refuse.

    Ids must be non-blank and both enums one of their declared names; progress is unchecked.
    """
    checks = [
        ("user_id", _blank(F.col("user_id")), "must not be blank"),
        ("movie_id", _blank(F.col("movie_id")), "must not be blank"),
        ("session_id", _blank(F.col("session_id")), "must not be blank"),
        ("event_type", ~F.coalesce(F.col("event_type").isin(EVENT_TYPES), F.lit(False)),
         "must be one of " + ", ".join(EVENT_TYPES)),
        ("device_type", ~F.coalesce(F.col("device_type").isin(DEVICE_TYPES), F.lit(False)),
         "must be one of " + ", ".join(DEVICE_TYPES)),
    ]
    found = [F.when(bad, F.struct(F.lit(name).alias("field"), F.lit(message).alias("message"))) for name, bad, message in checks]
    return decoded.withColumn("failures", F.array_compact(F.array(*found)))


def event_field_failures(checked: DataFrame) -> DataFrame:
    """One row per record and refused field of ``check_event_fields``."""
    return checked.select("partition", "offset", F.explode("failures").alias("f")).select("partition", "offset", "f.*")


def clean_events(checked: DataFrame) -> DataFrame:
    """Valid events in fact-table form, each once, with the position of the record that stays.

    Of records with the same event id the earliest by broker time stays, then by position.  A record
    without an event id is no copy of another.  Each task keeps one record per id before the shuffle.
    """
    rows = normalize_events(checked.where("size(failures) = 0"), keep=("partition", "offset", "record_time"))
    alone = F.when(F.coalesce("event_id", F.lit("")) == "", F.struct("partition", "offset"))
    order = ["record_time", "partition", "offset"]
    kept = F.min(F.struct(*order, *[c for c in EVENT_COLUMNS if c != "event_id"])).alias("kept")
    return rows.groupBy("event_id", alone.alias("alone")).agg(kept).select(
        "kept.partition", "kept.offset", "event_id", *[f"kept.{c}" for c in EVENT_COLUMNS if c != "event_id"])


def event_id_duplicates(decoded: DataFrame) -> DataFrame:
    """Event ids stored in two or more records, with the earliest record (broker time, then position)."""
    first = F.min(F.struct("record_time", "partition", "offset"))
    return (decoded.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("first"))
            .where(F.col("copies") >= 2)
            .select("event_id", "copies", F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset")))


def late_event_arrivals(decoded: DataFrame) -> DataFrame:
    """Per event date: records, how many reached the topic over an hour or a day late, how many
    carry an event time after their broker time, and the largest lag in milliseconds.

    Event times outside the years 1 to 9999 count under a NULL date.
    """
    lag = F.try_subtract(F.unix_millis(F.col("record_time")), F.col("timestamp_ms"))
    days = F.expr("timestamp_ms div 86400000") - F.when(F.expr("timestamp_ms % 86400000 < 0"), 1).otherwise(0)
    held = F.expr("timestamp_ms div 1000").between(_MIN_SECONDS, _MAX_SECONDS)
    date = F.when(held, F.date_from_unix_date(days.cast("int")))
    return (decoded.select(date.alias("date"), lag.alias("lag_ms"))
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("lag_ms") > 3600000).alias("late_hour"),
                 F.count_if(F.col("lag_ms") > 86400000).alias("late_day"),
                 F.count_if(F.col("lag_ms") < 0).alias("early"),
                 F.max("lag_ms").alias("max_lag_ms")))


def encode_event_records(events: DataFrame) -> DataFrame:
    """Topic records keyed by user id with the canonical Protobuf value of each event row."""
    value = encode_movie_event(*_FIELD_NAMES)
    return events.select(F.col("partition").alias("source_partition"),
                         F.col("offset").alias("source_offset"),
                         F.col("user_id").cast("binary").alias("key"), value.alias("value"))


def stamp_event_requests(requests: DataFrame, key_columns: list[str], received_at: Column) -> DataFrame:
    """Give each event request an event id and the server receive time in epoch milliseconds.

    The id is a UUID-shaped digest of the request's key columns, so a retried task or a replayed
    batch stamps the same request with the same id.
    """
    digest = F.sha2(F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_columns]), 256)
    uuid_text = F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
                            F.substring(digest, 13, 4), F.substring(digest, 17, 4),
                            F.substring(digest, 21, 12))
    return requests.withColumns({"event_id": uuid_text, "timestamp_ms": F.unix_millis(received_at)})


def lookup_events(events: DataFrame, ids: DataFrame) -> DataFrame:
    """For each requested event id: how many stored rows carry it, and the first of them.

    The first row is the smallest by time, user, movie, type and device; a NULL time comes last.
    Only events with a wanted id are grouped.
    """
    wanted = ids.select("event_id").distinct()
    first = F.min(F.struct(F.col("timestamp").isNull().alias("undated"), "timestamp", "user_id", "movie_id", "event_type",
                           "device_type")).alias("first")
    found = (events.join(wanted, "event_id", "left_semi").groupBy("event_id")
             .agg(F.count(F.lit(1)).alias("copies"), first))
    return (wanted.join(found, "event_id", "left")
            .select("event_id", F.coalesce("copies", F.lit(0)).alias("copies"),
                    *[F.col(f"first.{name}") for name in ("user_id", "movie_id", "event_type", "timestamp", "device_type")]))


def find_events(spark: SparkSession, path: str, ids: list[str]) -> DataFrame:
    """``lookup_events`` for a few ids in the fact table at ``path``.

    The ids reach the scan as equality filters, so that the Bloom filters of the files rule out nearly all
    row groups without such an event.
    """
    one_of = reduce(Column.__or__, [F.col("event_id") == event_id for event_id in ids], F.lit(False))
    wanted = spark.createDataFrame([(event_id,) for event_id in ids], "event_id string")
    return lookup_events(spark.read.parquet(path).where(one_of), wanted)


def session_watch_time(events: DataFrame) -> DataFrame:
    """Per user session with a start, the span from its first start to its last event.

    Sessions that cross midnight stay whole, and repeated events change nothing.  Events with a blank
    user or session belong to no session.
    """
    started = F.min(F.when(F.col("event_type") == "VIEW_STARTED", F.col("timestamp")))
    return (events.where(~_blank(F.col("user_id")) & ~_blank(F.col("session_id"))).groupBy("user_id", "session_id")
            .agg(started.alias("started_at"), F.max("timestamp").alias("ended_at")).where("started_at is not null")
            .withColumn("watch_seconds", F.unix_seconds("ended_at") - F.unix_seconds("started_at")))


def peak_concurrent_sessions(sessions: DataFrame, start, end) -> DataFrame:
    """Per date, the most sessions open in one second and the first such second.

    Sessions are reduced to their net change per second before any ordering.  A window then holds at
    most the seconds of one date, and the sessions open at midnight come from one total per date.
    """
    changes = (sessions.select(F.unix_seconds("started_at").alias("second"), F.lit(1).alias("change"))
               .unionByName(sessions.select((F.unix_seconds("ended_at") + 1).alias("second"), F.lit(-1).alias("change")))
               .groupBy("second").agg(F.sum("change").alias("change"))
               .withColumn("date", F.date_from_unix_date(F.floor(F.col("second") / 86400).cast("int"))))
    dates = sessions.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"))
    midnights = dates.select((F.unix_date("date").cast("long") * 86400).alias("second"), F.lit(0).cast("long").alias("change"), "date")
    changes = changes.unionByName(midnights)
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("date").agg(F.sum("change").alias("net")).select(
        "date", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("carried"))
    # The midnight row may share its second with a change; both then count before that second is read.
    by_second = Window.partitionBy("date").orderBy("second").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    open_now = (changes.join(dates, "date", "left_semi").withColumn("within", F.sum("change").over(by_second))
                .join(carried, "date").withColumn("open", F.col("within") + F.col("carried")))
    return (open_now.groupBy("date").agg(F.max(F.struct("open", (-F.col("second")).alias("earliest"))).alias("top"))
            .select("date", F.col("top.open").alias("peak"),
                    F.when(F.col("top.open") > 0, F.timestamp_seconds(-F.col("top.earliest"))).alias("peak_at")))


def continue_watching(decoded: DataFrame) -> DataFrame:
    """Each user's unfinished movies and the position to resume from.

    The latest viewing event of a user and movie decides; at equal times a finish wins, then the
    furthest progress.
    """
    viewing = F.col("event_type").isin("VIEW_STARTED", "VIEW_PAUSED", "VIEW_RESUMED", "VIEW_FINISHED")
    last = F.max(F.struct("timestamp_ms", (F.col("event_type") == "VIEW_FINISHED").alias("finished"), "progress_seconds"))
    return (decoded.where(viewing & ~_blank(F.col("user_id")) & ~_blank(F.col("movie_id")))
            .groupBy("user_id", "movie_id").agg(last.alias("last")).where("not last.finished")
            .select("user_id", "movie_id", F.col("last.timestamp_ms").alias("last_event_ms"),
                    F.col("last.progress_seconds").alias("resume_seconds")))
