"""Exact duplicates by a stateful stream whose state lives on disk and never expires.

Documents arrive in a log of digests.  A streaming aggregation keeps, for each digest it has ever seen, the
smallest document id, the file that holds its text, and the number of copies.  The state is held in RocksDB
and checkpointed to shared storage.  Copies are pre-aggregated before the shuffle, so a text with very many
copies is no hot key.  Where a digest was hit again, the full texts are compared before anything is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import new_work_dir
from marquee.sources.tables import stored

_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each partition has its own store; without this every one reserves megabytes before it holds a row.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def normal_text(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class DuplicateState:
    """Digests seen so far, in one folder that outlives the jobs that add to it.

    ``add`` lands new documents and updates the state with just these.  A restart after a crash goes on
    from the last finished batch, and a repeated batch overwrites its own output.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_work_dir(spark, "seen-texts")

    def add(self, docs: DataFrame) -> None:
        """Log the digests of new documents and bring the state up to date."""
        normal = normal_text(F.col("text"))
        (docs.select("doc_id", F.input_file_name().alias("located_in"), normal.alias("normal"))
         .select("doc_id", "located_in", F.sha2("normal", 256).alias("digest"), F.xxhash64("normal").alias("second"))
         .write.mode("append").parquet(f"{self.folder}/arrivals"))
        before = {key: self.spark.conf.get(key, None) for key in _STATE_STORE}
        for key, value in _STATE_STORE.items():
            self.spark.conf.set(key, value)
        try:
            stream = self.spark.readStream.schema(self.arrivals().schema).parquet(f"{self.folder}/arrivals")
            first = F.min(F.struct("doc_id", "located_in")).alias("first")
            (stream.groupBy("digest").agg(first, F.count("*").alias("copies"))
             .writeStream.outputMode("update").option("checkpointLocation", f"{self.folder}/state")
             .trigger(availableNow=True).foreachBatch(self._save).start().awaitTermination())
        finally:
            for key, value in before.items():
                if value is None:
                    self.spark.conf.unset(key)
                else:
                    self.spark.conf.set(key, value)

    def _save(self, changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{self.folder}/changes/batch={batch}")

    def arrivals(self) -> DataFrame:
        """Every document added so far, with the digest of its text."""
        return self.spark.read.parquet(f"{self.folder}/arrivals")

    def hits(self) -> DataFrame:
        """Digests that came more than once, with the first document and the file of its text."""
        return (self.spark.read.parquet(f"{self.folder}/changes").where("copies > 1").groupBy("digest")
                .agg(F.min("first").alias("first"), F.max("copies").alias("copies"))
                .select("digest", "first.doc_id", "first.located_in", "copies"))


def _judged(docs: DataFrame) -> DataFrame:
    """The result of ``exact_duplicates`` with ``times``, how many equal rows each document has."""
    state = DuplicateState(docs.sparkSession)
    state.add(docs)
    arrivals = state.arrivals().groupBy("doc_id", "digest", "second").agg(F.count("*").alias("times"))
    suspects = state.arrivals().join(state.hits().select("digest"), "digest", "left_semi").select("doc_id")
    # Grouping by the text itself compares all bytes; equal copies merge before they are shuffled.
    groups = stored(
        docs.select("doc_id", "text").join(suspects, "doc_id", "left_semi").select("doc_id", normal_text(F.col("text")).alias("normal"))
        .groupBy(F.sha2("normal", 256).alias("digest"), F.xxhash64("normal").alias("second"), "normal")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).drop("normal"), "equal-texts")
    keep = F.coalesce("first_id", "doc_id")
    return (arrivals.join(groups, ["digest", "second"], "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("copies", "times").alias("group_size"),
                    (keep == F.col("doc_id")).alias("kept"), F.col("digest").alias("text_sha256"), "times"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find the documents whose texts are equal up to the kind and length of white space.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns for each document ``keep_id``
    (the smallest ``doc_id`` with that text), ``group_size`` (rows with that text), ``kept`` and ``text_sha256``.
    Rows equal in ``doc_id`` and text are one document.  Null texts equal empty ones; case and other
    characters must agree; an empty table gives an empty one.
    """
    return _judged(docs).drop("times")


def without_copies(docs: DataFrame) -> DataFrame:
    """Keep one row of each text, with all its columns."""
    judged = stored(_judged(docs), "judged-texts")
    ids = judged.groupBy("doc_id").agg(F.sum("times").alias("times"), F.bool_or("kept").alias("kept"))
    single = docs.join(ids.where("times > 1 or not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    # An id alone doesn't tell which of its rows to keep, so these few are told apart by their texts.
    repeated = judged.where("kept").join(ids.where("times > 1"), "doc_id", "left_semi").select("doc_id", F.col("text_sha256").alias("_digest"))
    rows = docs.join(repeated, "doc_id", "left_semi").withColumn("_digest", F.sha2(normal_text(F.col("text")), 256))
    first = rows.join(repeated, ["doc_id", "_digest"], "left_semi").dropDuplicates(["doc_id", "_digest"])
    return single.unionByName(first.select(docs.columns))
