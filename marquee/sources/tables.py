"""Entity and metric tables: columnar storage or a relational database over JDBC."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import new_work_dir


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named Parquet table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table to a new folder on shared storage and read it back.

    Later stages then neither repeat the work before it nor depend on the executors that did it, and
    each reads only the columns it needs.
    """
    path = new_work_dir(df.sparkSession, name)
    reader = df.sparkSession.read.schema(df.schema)
    if not partition_by:
        df.write.parquet(path)
        return reader.parquet(path)
    df.write.partitionBy(*partition_by).parquet(path)
    return reader.parquet(path).select(*df.columns)


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables that belong together into a new folder and read them back.

    The folder ``complete`` beside them appears last: without it a write died half-way and the
    tables must not be used.
    """
    for name, df in tables.items():
        df.write.parquet(table_path(folder, name))
    spark = next(iter(tables.values())).sparkSession
    spark.createDataFrame([(name,) for name in tables], "name string").write.parquet(f"{folder.rstrip('/')}/complete")
    return {name: spark.read.schema(df.schema).parquet(table_path(folder, name)) for name, df in tables.items()}


def stack_tables(tables: dict[str, DataFrame], columns: dict[str, dict[str, str]], types: dict[str, str]) -> DataFrame:
    """Rows of several tables in one, ``table`` naming the origin.

    ``columns`` maps each table's output columns to its own; an output column it lacks is NULL.
    """
    parts = [tables[name].select(F.lit(name).alias("table"), *[
        (F.col(own[out]) if out in own else F.lit(None)).cast(kind).alias(out) for out, kind in types.items()])
        for name, own in columns.items()]
    return reduce(DataFrame.unionByName, parts)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Parallel JDBC read; with a numeric partition column Spark issues one range query per task."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Parallel JDBC write; each task inserts its partition in batches."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def write_table(df: DataFrame, root: str, name: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Save one named table under ``root`` as Parquet, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_path(root, name))
