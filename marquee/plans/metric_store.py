"""The metric stores behind the dashboard and the daily export.

* a keyed metric table: one row per (date, metric_name), upserted;
* a versioned aggregate log: every refresh appends its five numeric metrics, and readers keep
  the newest version per key;
* a JSON export: one array of the stored metrics per date;
* a cohort store: the retention matrix, where a refresh replaces its cohort dates whole.

All writes are plain Spark writes of partitioned Parquet or text.  A table that a write also
reads is first checkpointed to the shared checkpoint folder, cutting its lineage.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import COHORT_COLUMNS, METRIC_COLUMNS, NUMERIC_METRICS, RETENTION_COHORT, DAILY_METRIC
from marquee.session import checkpoint_root
from marquee.sources.storage import child_names, delete_own, path_exists, rename

log = logging.getLogger(__name__)
METRIC_KEY = ["date", "metric_name"]
VERSION = "run_seq"


def read_metric_table(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], DAILY_METRIC)
    return spark.read.schema(DAILY_METRIC).parquet(path).select(*METRIC_COLUMNS)


def upsert_metrics(spark: SparkSession, path: str, new: DataFrame) -> None:
    """Insert by (date, metric_name); a key present in ``new`` takes its value, payload and
    ``computed_at`` even when they are NULL.  Only the dates present in ``new`` are rewritten
    (dynamic partition overwrite); other dates stay untouched."""
    checkpoint_root(spark)
    new = new.select(*METRIC_COLUMNS)
    current = read_metric_table(spark, path)
    affected = new.select("date").distinct()
    kept = (current.join(affected, "date", "left_semi")
            .join(new.select(*METRIC_KEY), METRIC_KEY, "left_anti"))
    merged = kept.unionByName(new).checkpoint()
    (merged.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def append_aggregates(metrics: DataFrame, path: str, run_seq: int | None = None) -> None:
    """Append the five numeric metrics of one refresh to the versioned log (payload '')."""
    run_seq = time.time_ns() if run_seq is None else run_seq
    rows = (metrics.where(F.col("metric_name").isin(NUMERIC_METRICS))
            .select("date", "metric_name", "metric_value", F.lit("").alias("metric_json"), "computed_at",
                    F.lit(run_seq).cast("long").alias(VERSION)))
    rows.write.mode("append").partitionBy("date").parquet(path)


def latest_versions(log_df: DataFrame) -> DataFrame:
    """Newest row per (date, metric_name): latest ``computed_at``, ties to the later run.

    ``max_by`` aggregates partially on each task, so a key with many versions never gathers
    them in one place.
    """
    newest = F.max_by(F.struct("metric_value", "metric_json", "computed_at"), F.struct("computed_at", VERSION))
    return (log_df.groupBy(*METRIC_KEY).agg(newest.alias("_v"))
            .select("date", "metric_name", "_v.metric_value", "_v.metric_json", "_v.computed_at"))


def read_latest_aggregates(spark: SparkSession, path: str) -> DataFrame:
    return latest_versions(spark.read.parquet(path))


def metric_series(latest: DataFrame, metric_name: str, column: str) -> DataFrame:
    """A dashboard time series (date, value) of one metric, ordered by date."""
    return (latest.where(F.col("metric_name") == metric_name)
            .select("date", F.col("metric_value").alias(column)).orderBy("date"))


def export_documents(metrics: DataFrame) -> DataFrame:
    """Per date with stored metrics: its object key and one JSON array sorted by metric name.

    Each object has exactly date, metric_name, metric_value (null for the ranked list) and
    computed_at in ISO-8601 UTC; null members are written, not dropped.
    """
    item = F.struct(F.col("metric_name"), F.col("date").cast("string").alias("date"),
                    "metric_value", F.date_format("computed_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("computed_at"))
    ordered = F.transform(F.sort_array(F.collect_list(item)),
                          lambda x: F.struct(x["date"].alias("date"), x["metric_name"].alias("metric_name"),
                                             x["metric_value"].alias("metric_value"),
                                             x["computed_at"].alias("computed_at")))
    return (metrics.groupBy("date").agg(F.to_json(ordered, {"ignoreNullFields": "false"}).alias("json"))
            .select("date", F.concat(F.lit("daily/"), F.col("date").cast("string"), F.lit("/aggregates.json"))
                    .alias("path"), "json"))


def export_metrics(spark: SparkSession, metrics: DataFrame, root: str) -> DataFrame:
    """Write ``<root>/daily/<date>/aggregates.json`` for every date with metrics; returns the documents.

    Spark writes one part file per date folder (the documents are repartitioned by date), then
    each part file is moved to its object key.
    """
    checkpoint_root(spark)
    docs = export_documents(metrics).checkpoint()
    staging = f"{root}/_staging-{time.time_ns()}"
    docs.select("date", "json").repartition("date").write.partitionBy("date").text(staging)
    for folder in child_names(spark, staging):
        if not folder.startswith("date="):
            continue
        parts = [n for n in child_names(spark, f"{staging}/{folder}") if n.startswith("part-")]
        for part in parts:
            rename(spark, f"{staging}/{folder}/{part}", f"{root}/daily/{folder[5:]}/aggregates.json")
    delete_own(spark, staging)
    return docs


def run_daily(spark: SparkSession, metrics: DataFrame, store_root: str, run_seq: int | None = None) -> DataFrame:
    """Store one refresh: upsert the keyed table, append the log, then export JSON per date.

    ``metrics`` is checkpointed once so the three sinks share it.  A failed export is logged and
    does not undo the stored metrics; rerunning with the same input leaves the same latest rows.
    """
    checkpoint_root(spark)
    metrics = metrics.select(*METRIC_COLUMNS).checkpoint()
    table = f"{store_root}/daily_metrics"
    upsert_metrics(spark, table, metrics)
    append_aggregates(metrics, f"{store_root}/daily_aggregates", run_seq)
    try:
        export_metrics(spark, read_metric_table(spark, table).join(metrics.select("date").distinct(), "date",
                                                                   "left_semi"), f"{store_root}/export")
    except Exception:
        log.exception("daily export failed; stored metrics are kept")
    return read_metric_table(spark, table)


def _versions(spark: SparkSession, root: str, finished: bool = True) -> list[int]:
    """Numbers of the stored versions; a write that died left a folder without its success marker."""
    found = sorted(int(n[2:]) for n in child_names(spark, root) if n.startswith("v="))
    return [v for v in found if not finished or path_exists(spark, f"{root}/v={v}/_SUCCESS")]


def read_cohort_store(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the cohort store (empty when nothing was stored)."""
    versions = _versions(spark, root)
    if not versions:
        return spark.createDataFrame([], RETENTION_COHORT)
    return spark.read.schema(RETENTION_COHORT).parquet(f"{root}/v={versions[-1]}")


def store_cohorts(spark: SparkSession, root: str, cohorts: DataFrame, start, end, computed_at,
                  skip_empty: bool = True, only: list | None = None) -> bool:
    """Replace the cohort dates ``start`` to ``end`` whole with ``cohorts``; others stay.

    With ``only`` just the listed dates of that range are replaced.

    Each run writes a complete new version folder, so a cell that no longer exists disappears
    and readers never see a half-written table.  An empty result writes nothing (returns False)
    unless ``skip_empty`` is false, as when a stream must clear cohorts that lost every user.
    """
    checkpoint_root(spark)
    ts = F.lit(str(computed_at)).cast("timestamp")
    fresh = cohorts.withColumn("computed_at", ts).select(*COHORT_COLUMNS).checkpoint()
    if skip_empty and fresh.isEmpty():
        return False
    in_range = F.col("cohort_date").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    if only is not None:
        in_range = in_range & F.col("cohort_date").isin(only)
    kept = read_cohort_store(spark, root).where(~in_range)
    version = max(_versions(spark, root, finished=False), default=0) + 1
    kept.unionByName(fresh).repartition("cohort_date").write.parquet(f"{root}/v={version}")
    return True


def retention_heatmap(cells: DataFrame) -> DataFrame:
    """Stored cells as percentages with one decimal (ties to even); newest cohort first."""
    return (cells.select("cohort_date", "day_number", F.bround(F.col("retention_pct") * 100, 1).alias("pct"))
            .orderBy(F.desc("cohort_date"), "day_number"))
