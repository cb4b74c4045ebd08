"""File-system helpers for versioned tables, through Hadoop's FileSystem API (works on any
Hadoop-compatible store: HDFS, object stores, local disks)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` with its parents, unless it exists."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file this job wrote to its final object key, replacing what an earlier run left there."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    jvm = spark.sparkContext._jvm
    kinds = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(kinds, 1)
    options[0] = kinds.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(fs.makeQualified(src), fs.makeQualified(dst), options)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the calling job created earlier in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
