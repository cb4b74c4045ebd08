"""The viewing-event topic as a batch or streaming source, and as a sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import TOPIC_RECORD


def read_event_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of a stored copy of the topic (one row per record, copies included)."""
    return spark.read.schema(TOPIC_RECORD).format(fmt).load(path)


def read_event_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> DataFrame:
    """Continuous read of the topic.

    ``fmt="kafka"`` reads the live topic (``source`` is the topic name, servers go in
    ``options``); any file format reads a folder or glob of record files with the same columns.
    The record schema is declared, never inferred.
    """
    reader = spark.readStream.options(**(options or {}))
    if fmt == "kafka":
        return (reader.format("kafka").option("subscribe", source).load()
                .select(*[f.name for f in TOPIC_RECORD.fields]))
    return reader.schema(TOPIC_RECORD).format(fmt).load(source)


def read_record_files_stream(spark: SparkSession, folder: str, file_pattern: str = "*",
                             fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous read of record files in ``folder`` whose names match ``file_pattern``."""
    options = {"pathGlobFilter": file_pattern}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return read_event_stream(spark, folder, fmt, options)


def publish_records(records: DataFrame, sink: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> None:
    """Write ``(key, value)`` records to a topic (``fmt="kafka"``, ``sink`` = topic) or a folder."""
    writer = records.write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").option("topic", sink).save()
    else:
        writer.mode("append").format(fmt).save(sink)
