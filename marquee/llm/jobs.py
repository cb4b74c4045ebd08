"""Jobs over a folder of tables: ``(spark, root)`` in, one row per document, page or pair out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import byte_pairs
from marquee.llm.decontamination import benchmark_matches
from marquee.llm.exact_duplicates import exact_duplicates
from marquee.llm.main_text import main_text
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.quality import quality_scores
from marquee.llm.ranked_search import ranked_search
from marquee.llm.token_counts import token_counts
from marquee.llm.url_filter import Rule, filter_urls
from marquee.llm.vector_duplicates import near_vectors
from marquee.llm.web_archives import archive_round_trip
from marquee.sources.tables import read_table

TOKEN_LIMIT = 2048
URL_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]


def byte_pairs_job(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded bytes."""
    ranks = byte_pairs.read_ranks(ranks_path or byte_pairs.default_ranks_path())
    return byte_pairs.encode_and_decode(read_table(spark, root, "documents"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), byte_pairs.id_digest().alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read_table(spark, root, "documents"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones."""
    return quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def benchmark_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """How much benchmark text every document holds, and of which items."""
    found = benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match", "longest_at")


def token_counts_job(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counts = token_counts(read_table(spark, root, "documents"), vocabulary_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def url_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on the address of every page."""
    return filter_urls(read_table(spark, root, "pages"), URL_RULES)


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """For every document the first one with the same text."""
    return exact_duplicates(read_table(spark, root, "documents"))


def web_archives_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and list the records as read back from the archives."""
    return archive_round_trip(read_table(spark, root, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every embedding, among those with its label."""
    return near_vectors(read_table(spark, root, "embeddings"))


def ranked_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
