"""Continuous ingest of the event topic into the date-partitioned fact table.

Each micro-batch is decoded with the Protobuf UDF and copies of a record collapse.  Records
already stored are dropped by an anti join on the record key (topic, partition, offset) against
a record-key log partitioned by (topic, partition, offset block): a batch reads only the blocks
its own offset ranges overlap, however old the events in it are.  A replayed batch or a
restarted query therefore never stores a record twice, and no watermark is needed: events of
any age are kept.  Undecodable records go to a rejects table instead.

Stored rows carry the id of the batch that first stored them, so work derived per batch can be
recomputed exactly after a replay.  A batch writes its keys, then its facts and rejects, then a
commit marker; replaying a committed batch does nothing, and replaying a half-written one
writes only what is missing (each Spark write job commits all of its files or none).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.events import RECORD_KEY, decode_all, normalize_events
from marquee.schemas import EVENT_COLUMNS
from marquee.sources.storage import path_exists

BATCH = "batch_id"
FACT_COLUMNS = EVENT_COLUMNS + RECORD_KEY + [BATCH]
REJECT_COLUMNS = RECORD_KEY + ["record_time", "key", "value", BATCH, "record_date"]


OFFSET_BLOCK = 1_000_000
# Event ids are looked up one by one and have no order, so only a Bloom filter can rule out a row group.
_BLOOM_FILTERS = {"parquet.bloom.filter.enabled#event_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def keys_path_of(fact_path: str) -> str:
    return f"{fact_path.rstrip('/')}_record_keys"


def commits_path_of(fact_path: str) -> str:
    return f"{fact_path.rstrip('/')}_commits"


def _offset_ranges(batch: DataFrame) -> list:
    """Offset range of the batch in each topic partition (one row per topic partition)."""
    return (batch.groupBy("topic", "partition")
            .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect())


def _logged_keys(spark: SparkSession, keys_path: str, ranges: list) -> DataFrame | None:
    """Logged record keys within the batch's offset ranges; partition pruning on the offset
    block keeps the read proportional to the batch, not to the log."""
    if not ranges or not path_exists(spark, keys_path):
        return None
    cond = F.lit(False)
    for r in ranges:
        cond = cond | ((F.col("topic") == r.topic) & (F.col("partition") == r.partition)
                       & F.col("offset_block").between(r.lo // OFFSET_BLOCK, r.hi // OFFSET_BLOCK)
                       & F.col("offset").between(r.lo, r.hi))
    return spark.read.parquet(keys_path).where(cond).select(*RECORD_KEY, BATCH)


def _partition_values(df: DataFrame, col: str) -> list:
    """Distinct partition values of a micro-batch: at most one per calendar day."""
    return [r[0] for r in df.select(col).distinct().collect()]


def _written_by(spark: SparkSession, path: str, part_col: str, values: list, batch_id: int) -> bool:
    """Whether a table already holds rows of this batch id in the given partitions (replays only)."""
    if not values or not path_exists(spark, path):
        return False
    cond = F.col(part_col).isin([v for v in values if v is not None])
    if any(v is None for v in values):
        cond = cond | F.col(part_col).isNull()
    stored = spark.read.schema(f"{part_col} date, {BATCH} long").parquet(path)
    return not stored.where(cond & (F.col(BATCH) == batch_id)).isEmpty()


def ingest_batch(batch: DataFrame, batch_id: int, fact_path: str, rejects_path: str) -> list:
    """Store one micro-batch of topic records; returns the event dates of the rows it owns."""
    spark = batch.sparkSession
    keys_path, marker = keys_path_of(fact_path), f"{commits_path_of(fact_path)}/batch={batch_id}"
    decoded = decode_all(batch).persist()
    try:
        logged = _logged_keys(spark, keys_path, _offset_ranges(decoded))
        mine = decoded if logged is None else decoded.join(
            logged.where(F.col(BATCH) < batch_id).select(*RECORD_KEY), RECORD_KEY, "left_anti")
        events = (normalize_events(mine.where("ok"), keep=tuple(RECORD_KEY))
                  .withColumn(BATCH, F.lit(batch_id).cast("long")))
        dates = _partition_values(events, "date")
        if path_exists(spark, marker):
            return dates
        replay = logged is not None and not logged.where(F.col(BATCH) == batch_id).isEmpty()
        new_keys = mine.select(*RECORD_KEY)
        if replay:
            new_keys = new_keys.join(logged.where(F.col(BATCH) == batch_id).select(*RECORD_KEY), RECORD_KEY,
                                     "left_anti")
        (new_keys.withColumn(BATCH, F.lit(batch_id).cast("long"))
         .withColumn("offset_block", F.floor(F.col("offset") / OFFSET_BLOCK).cast("long"))
         .repartition("topic", "partition", "offset_block").sortWithinPartitions("offset")
         .write.mode("append").partitionBy("topic", "partition", "offset_block").parquet(keys_path))

        if not (replay and _written_by(spark, fact_path, "date", dates, batch_id)):
            (events.select(*FACT_COLUMNS).hint("rebalance", "date").sortWithinPartitions("date", "user_id", "timestamp")
             .write.options(**_BLOOM_FILTERS).mode("append").partitionBy("date").parquet(fact_path))
        bad = (mine.where(~F.col("ok"))
               .select(*RECORD_KEY, "record_time", "key", "value", F.lit(batch_id).cast("long").alias(BATCH),
                       F.to_date("record_time").alias("record_date")))
        record_dates = _partition_values(bad, "record_date")
        if not (replay and _written_by(spark, rejects_path, "record_date", record_dates, batch_id)):
            bad.select(*REJECT_COLUMNS).hint("rebalance", "record_date").write.mode("append").partitionBy("record_date").parquet(rejects_path)
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(marker)
        return dates
    finally:
        decoded.unpersist()


def batch_rows(spark: SparkSession, fact_path: str, batch_id: int, dates: list) -> DataFrame:
    """Fact rows first stored by ``batch_id`` (the same after a replay of that batch)."""
    if not dates or not path_exists(spark, fact_path):
        return spark.createDataFrame([], "date date")
    return (spark.read.parquet(fact_path)
            .where(F.col("date").isin([d for d in dates if d is not None]) | F.col("date").isNull())
            .where(F.col(BATCH) == batch_id))


def ingest_event_stream(records: DataFrame, fact_path: str, rejects_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest query over a streaming DataFrame of topic records.

    ``trigger`` defaults to ``availableNow`` (drain what is there, then stop); pass
    ``{"processingTime": "1 minute"}`` to run continuously.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, fact_path, rejects_path)

    writer = records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_fact_table(spark: SparkSession, fact_path: str) -> DataFrame:
    """The stored events, without the bookkeeping columns."""
    return spark.read.parquet(fact_path).select(*EVENT_COLUMNS)
