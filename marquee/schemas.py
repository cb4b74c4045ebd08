"""Declared schemas of every relation the jobs read or write.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# Event type and device enums of the MovieEvent message, in wire-number order (0, 1, 2, ...).
EVENT_TYPES = ["VIEW_STARTED", "VIEW_FINISHED", "VIEW_PAUSED", "VIEW_RESUMED", "LIKED", "SEARCHED"]
DEVICE_TYPES = ["MOBILE", "DESKTOP", "TV", "TABLET"]

# One record of the event topic as a Kafka-style source returns it.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The eight fields of MovieEvent after decoding; enums as names (or decimal text when unknown).
EVENT_FIELDS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("progress_seconds", T.IntegerType()),
])

# Stored fact-table row: event time in whole seconds plus its UTC date.
EVENT_COLUMNS = ["event_id", "user_id", "movie_id", "event_type", "timestamp", "device_type",
                 "session_id", "progress_seconds", "date"]

DAILY_METRIC = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.DoubleType()),
    T.StructField("metric_json", T.StringType()),
    T.StructField("computed_at", T.TimestampType()),
])
METRIC_COLUMNS = [f.name for f in DAILY_METRIC.fields]

RETENTION_COHORT = T.StructType([
    T.StructField("cohort_date", T.DateType()),
    T.StructField("day_number", T.IntegerType()),
    T.StructField("cohort_size", T.LongType()),
    T.StructField("retained_users", T.LongType()),
    T.StructField("retention_pct", T.DoubleType()),
    T.StructField("computed_at", T.TimestampType()),
])
COHORT_COLUMNS = [f.name for f in RETENTION_COHORT.fields]

# Names of the five numeric daily metrics and the ranked-list metric.
NUMERIC_METRICS = ["dau", "avg_view_time_seconds", "view_conversion", "retention_d1", "retention_d7"]
TOP_MOVIES_METRIC = "top_movies"

PRODUCT_STATUSES = ["ACTIVE", "INACTIVE", "ARCHIVED"]
ORDER_STATUSES = ["CREATED", "PAYMENT_PENDING", "PAID", "SHIPPED", "COMPLETED", "CANCELED"]
OPEN_ORDER_STATUSES = ["CREATED", "PAYMENT_PENDING"]
FLIGHT_STATUSES = ["SCHEDULED", "DEPARTED", "CANCELLED", "COMPLETED"]

PRODUCT_COLUMNS = ["id", "name", "description", "price", "stock", "category", "status", "seller_id",
                   "created_at", "updated_at"]
MONEY = T.DecimalType(12, 2)
