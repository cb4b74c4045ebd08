import datetime as dt

from pyspark.sql import functions as F

from marquee.operators import events as ev
from marquee.plans import viewing
from tests import brute_force, wire
from tests.conftest import data_dir


def test_wire_record_decodes_with_absent_fields_as_defaults(spark):
    value = bytes.fromhex("0a026531120275311a026d3128e7efc792cc3130013a027331")
    records = spark.createDataFrame(
        [(b"u1", value, "movie-events", 0, 0, dt.datetime(2024, 1, 1), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    row = ev.decode_event_records(records).first()
    assert (row.event_id, row.user_id, row.movie_id, row.event_type, row.timestamp_ms,
            row.device_type, row.session_id, row.progress_seconds) == (
        "e1", "u1", "m1", "VIEW_STARTED", 1704067200999, "DESKTOP", "s1", 0)
    stored = ev.stored_events(records).first()
    assert stored.timestamp == dt.datetime(2024, 1, 1, 0, 0, 0)
    assert stored.date == dt.date(2024, 1, 1)


def test_decode_and_rejects_match_an_independent_parser(spark):
    folder = data_dir("odd")
    expected, expected_rejects = brute_force.decoded(brute_force.load_records(folder))
    got = viewing.decode_event_records_job(spark, folder).toPandas()
    cols = ["partition", "offset", "event_id", "user_id", "movie_id", "event_type", "timestamp_ms",
            "device_type", "session_id", "progress_seconds"]
    exp_rows = sorted(map(tuple, expected[cols].astype(str).values.tolist()))
    got_rows = sorted(map(tuple, got[cols].astype(str).values.tolist()))
    assert got_rows == exp_rows
    rejects = viewing.event_record_rejects_job(spark, folder).select("partition", "offset").collect()
    assert sorted((r.partition, r.offset) for r in rejects) == sorted(expected_rejects)
    assert len(expected_rejects) > 0


def test_encode_round_trips_and_matches_canonical_bytes(spark):
    folder = data_dir("odd")
    decoded = viewing.decode_event_records_job(spark, folder)
    encoded = ev.encode_event_records(decoded)
    joined = encoded.join(decoded.withColumnRenamed("partition", "source_partition")
                          .withColumnRenamed("offset", "source_offset"), ["source_partition", "source_offset"])
    for r in joined.limit(2000).collect():
        fields = (r.event_id, r.user_id, r.movie_id, r.event_type, r.timestamp_ms, r.device_type,
                  r.session_id, r.progress_seconds)
        assert bytes(r.value) == wire.encode(*fields)
        assert wire.decode(bytes(r.value)) == fields
        assert bytes(r.key) == r.user_id.encode("utf-8")
    assert encoded.count() == decoded.count()


def test_odd_records_keep_unknown_enums_and_copies_collapse(spark):
    records = spark.createDataFrame(
        [(None, wire.encode("a", "u", "m", "7", 1000, "5", "s", -3), "t", 0, 1, dt.datetime(2024, 1, 1), 0),
         (None, wire.encode("a", "u", "m", "7", 1000, "5", "s", -3), "t", 0, 1, dt.datetime(2024, 1, 1), 0),
         (None, None, "t", 0, 2, dt.datetime(2024, 1, 1), 0),
         (None, b'{"eventId": "x"}', "t", 1, 2, dt.datetime(2024, 1, 1), 0),
         (None, b"", "t", 1, 3, dt.datetime(2024, 1, 1), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    rows = ev.decode_event_records(records).orderBy("partition", "offset").collect()
    assert [(r.partition, r.offset, r.event_type, r.device_type, r.progress_seconds) for r in rows] == [
        (0, 1, "7", "5", -3), (1, 3, "VIEW_STARTED", "MOBILE", 0)]
    rejects = ev.event_record_rejects(records).orderBy("partition", "offset").collect()
    assert [(r.partition, r.offset) for r in rejects] == [(0, 2), (1, 2)]
    problems = ev.event_field_failures(ev.check_event_fields(ev.decode_event_records(records))).collect()
    assert sorted((r.partition, r.offset, r.field) for r in problems) == [
        (0, 1, "device_type"), (0, 1, "event_type"),
        (1, 3, "movie_id"), (1, 3, "session_id"), (1, 3, "user_id")]


def test_event_id_duplicates_pick_earliest_broker_time(spark):
    records = spark.createDataFrame(
        [(None, wire.encode("dup", "u", "m", "LIKED", 1000, "TV", "s", 0), "t", 1, 5, dt.datetime(2024, 1, 2), 0),
         (None, wire.encode("dup", "u", "m", "LIKED", 1000, "TV", "s", 0), "t", 0, 9, dt.datetime(2024, 1, 1), 0),
         (None, wire.encode("dup", "u", "m", "LIKED", 1000, "TV", "s", 0), "t", 0, 9, dt.datetime(2024, 1, 1), 0),
         (None, wire.encode("one", "u", "m", "LIKED", 1000, "TV", "s", 0), "t", 0, 10, dt.datetime(2024, 1, 1), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    rows = ev.event_id_duplicates(ev.decode_event_records(records)).collect()
    assert [(r.event_id, r.copies, r.first_partition, r.first_offset) for r in rows] == [("dup", 2, 0, 9)]


def test_late_arrivals_count_lag_buckets(spark):
    base = 1_700_000_000_000
    records = spark.createDataFrame(
        [(None, wire.encode("a", "u", "m", "LIKED", base, "TV", "s", 0), "t", 0, 1,
          dt.datetime.fromtimestamp((base + 2 * 86_400_000) / 1000, dt.timezone.utc).replace(tzinfo=None), 0),
         (None, wire.encode("b", "u", "m", "LIKED", base, "TV", "s", 0), "t", 0, 2,
          dt.datetime.fromtimestamp((base - 5000) / 1000, dt.timezone.utc).replace(tzinfo=None), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    row = ev.late_event_arrivals(ev.decode_event_records(records)).first()
    assert (row.records, row.late_hour, row.late_day, row.early, row.max_lag_ms) == (2, 1, 1, 1, 2 * 86_400_000)


def test_scan_events_filters_dates_and_types(spark):
    folder = data_dir("sf0.01")
    got = viewing.scan_events_job(spark, folder)
    assert got.where(~F.col("event_type").isin("VIEW_STARTED", "VIEW_FINISHED")).count() == 0
    assert got.where(~F.col("date").between("2026-04-01", "2026-04-07")).count() == 0
    dec, _ = brute_force.decoded(brute_force.load_records(folder))
    evs = brute_force.events(dec)
    mask = evs["event_type"].isin(["VIEW_STARTED", "VIEW_FINISHED"]) & evs["date"].between(
        dt.date(2026, 4, 1), dt.date(2026, 4, 7))
    assert got.count() == int(mask.sum())
