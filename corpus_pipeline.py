"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage works on everything that the one before it kept.  ``run`` writes every stage's result to
shared storage and reads it back, so a failure repeats one stage and not the whole pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import byte_pairs
from marquee.llm.decontamination import without_benchmark_text
from marquee.llm.exact_duplicates import without_copies
from marquee.llm.near_duplicates import without_near_duplicates
from marquee.llm.quality import good_documents
from marquee.sources.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality, as learned from the labelled ones."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each text."""
    return without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a digest of the text that they decode to."""
    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks_path())
    return byte_pairs.encode_and_decode(docs, ranks).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
