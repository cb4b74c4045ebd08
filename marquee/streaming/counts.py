"""Running per-day, per-type event counts kept current from the topic stream.

Each micro-batch ingests its records (see ``ingest``) and adds the counts of the rows it newly
stored to the count table, which is partitioned by date.  Only the touched dates are rewritten
(dynamic partition overwrite), and every rewritten date records the batch id that last changed
it: a replayed batch finds its own id on a date and leaves that date alone, so restarts neither
lose nor double count.  Late events simply add to their own (possibly old) date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.session import checkpoint_root
from marquee.sources.storage import path_exists
from marquee.streaming.ingest import batch_rows, ingest_batch

COUNT_SCHEMA = "date date, event_type string, events bigint"
BATCH = "last_batch"


def _day() -> Column:
    """The date as a number that joins also where there is no date."""
    return F.coalesce(F.unix_date("date"), F.lit(-2147483648))


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """The keyed count table: one row per (date, event type)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], COUNT_SCHEMA)
    return spark.read.parquet(root).select("date", "event_type", "events")


def update_counts(spark: SparkSession, fact_path: str, counts_root: str, batch_id: int, dates: list) -> None:
    if not dates:
        return
    checkpoint_root(spark)
    delta = (batch_rows(spark, fact_path, batch_id, dates)
             .groupBy("date", "event_type").agg(F.count(F.lit(1)).alias("delta")).withColumn("day", _day()))
    touched = F.col("date").isin([d for d in dates if d is not None])
    if None in dates:
        touched = touched | F.col("date").isNull()
    current = (spark.read.parquet(counts_root).where(touched)
               if path_exists(spark, counts_root) else spark.createDataFrame([], COUNT_SCHEMA + ", last_batch long"))
    current = current.withColumn("day", _day())
    done = current.where(F.col(BATCH) >= batch_id).select("day").distinct()
    todo = delta.join(done, "day", "left_anti").withColumnRenamed("date", "new_date")
    merged = (current.join(done, "day", "left_anti").join(todo, ["day", "event_type"], "full_outer")
              .select(F.coalesce("date", "new_date").alias("date"), "event_type",
                      (F.coalesce("events", F.lit(0)) + F.coalesce("delta", F.lit(0))).cast("long").alias("events"),
                      F.lit(batch_id).cast("long").alias(BATCH))
              .checkpoint())
    (merged.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(counts_root))


def event_counts_stream(records: DataFrame, fact_path: str, rejects_path: str, counts_root: str,
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the query keeping ``counts_root`` equal to per-(date, type) counts of stored events."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dates = ingest_batch(batch, batch_id, fact_path, rejects_path)
        update_counts(spark, fact_path, counts_root, batch_id, dates)

    writer = records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
