"""Bulk copies of the marketplace, flight and metric tables between stores.

Copies run as ordinary Spark reads and writes, so every table is split across tasks: Parquet by
file splits, JDBC by a numeric partition column (one range query per task).  A relational store
is reached through ``read_jdbc``/``write_jdbc``; this job copies between Parquet folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.stores import refreshed_metric_tables
from marquee.session import new_work_dir
from marquee.sources.tables import read_table, table_path, write_table

ENTITY_TABLES = ["products", "promo_codes", "market_orders", "order_items", "user_operations", "flights",
                 "seat_reservations", "bookings"]


def copy_tables(tables: dict[str, DataFrame], target_root: str) -> DataFrame:
    """Copy each table to ``target_root`` and return (table, rows_read, rows_written), counted in the copy."""
    summaries = []
    for name, source in tables.items():
        write_table(source, target_root, name)
        copied = source.sparkSession.read.schema(source.schema).parquet(table_path(target_root, name))
        read = source.agg(F.count(F.lit(1)).alias("rows_read")).withColumn("table", F.lit(name))
        written = copied.agg(F.count(F.lit(1)).alias("rows_written")).withColumn("table", F.lit(name))
        summaries.append(read.join(written, "table").select("table", "rows_read", "rows_written"))
    return reduce(DataFrame.unionByName, summaries)


def snapshot_entity_tables_job(spark, root, output=None):
    """Copy the entity tables and the refreshed metric and cohort tables to the new folder ``output``."""
    tables = {name: read_table(spark, root, name) for name in ENTITY_TABLES} | refreshed_metric_tables(spark, root)
    return copy_tables(tables, output or new_work_dir(spark, "snapshot"))
