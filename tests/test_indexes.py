"""Reads that an index or a narrow plan keeps small."""

import random
import re

import pytest
from pyspark.sql import functions as F

from marquee.operators import events as ev
from marquee.plans import catalog_pages, viewing
from marquee.streaming.ingest import ingest_batch, read_fact_table
from tests.conftest import data_dir


def scanned_rows(df):
    """Rows that the scan of a plan without a shuffle hands on."""
    plan = df._jdf.queryExecution().executedPlan()
    df._jdf.collect()
    return plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_any_page_equals_a_sorted_list_and_reads_its_own_ranges(spark, work_dir, monkeypatch):
    monkeypatch.setattr(catalog_pages, "RANGE_ROWS", 100)
    draw = random.Random(4)
    goods = [(f"{draw.randrange(10**9)}", "n", None, 1, draw.choice(["home", "Home", "rare"] + ["kitchen"] * 5), draw.choice(["ACTIVE", "ARCHIVED"]))
             for _ in range(3000)]
    products = spark.createDataFrame(goods, "id string, name string, price decimal(12,2), stock int, category string, status string")
    pages = catalog_pages.CatalogPages.write(products.withColumn("range", F.lit("x")), f"{work_dir}/pages")
    for _ in range(12):
        status, category = draw.choice([None, "ACTIVE", "ARCHIVED"]), draw.choice([None, "rare", "kitchen", "none"])
        wanted = sorted(row for row in goods if status in (None, row[5]) and category in (None, row[4]))
        size = draw.choice([1, 7, 100])
        number = draw.randrange(len(wanted) // size + 2)
        expected = [(*row, len(wanted)) for row in wanted[number * size:(number + 1) * size]]
        assert [tuple(row) for row in pages.page(status, category, number, size).collect()] == (expected or [(None,) * 6 + (len(wanted),)])
    middle = pages.page(None, None, 70, 20)
    assert [row.id for row in middle.collect()] == sorted(row[0] for row in goods)[1400:1420]
    ranges = re.search(r"range#\d+ (?:IN \(|= )([\d,]+)\)", middle._jdf.queryExecution().optimizedPlan().toString())[1]
    assert 1 <= len(ranges.split(",")) <= 2


@pytest.mark.parametrize("size, page", [(0, 0), (101, 0), (5, -1)])
def test_odd_page_numbers_are_refused(spark, size, page):
    with pytest.raises(ValueError):
        catalog_pages.CatalogPages(spark, "unused").page(None, None, page, size)


def test_a_few_event_ids_read_few_rows(spark, work_dir):
    fact = f"{work_dir}/events"
    ingest_batch(viewing.records(spark, data_dir("sf0.01")), 0, fact, f"{work_dir}/rejects")
    stored = read_fact_table(spark, fact)
    ids = [row.event_id for row in stored.where("event_id <> ''").orderBy(F.xxhash64("event_id")).limit(9).collect()] + ["never arrived"]
    found = ev.find_events(spark, fact, ids)
    assert {tuple(row) for row in found.collect()} == {
        tuple(row) for row in ev.lookup_events(stored, spark.createDataFrame([(i,) for i in ids], "event_id string")).collect()}
    scan = spark.read.parquet(fact).where(F.col("event_id").isin(ids)).select("event_id")
    assert scanned_rows(scan) < stored.count() / 4


@pytest.mark.parametrize("job, needed", [
    (viewing.movie_engagement_job, {"user_id", "movie_id", "event_type"}),
    (viewing.top_movies_daily_job, {"timestamp_ms", "user_id", "movie_id", "event_type"}),
    (viewing.avg_view_time_job, {"timestamp_ms", "user_id", "event_type", "progress_seconds"}),
    (viewing.view_conversion_job, {"timestamp_ms", "user_id", "event_type", "progress_seconds"})])
def test_copies_of_records_are_removed_on_needed_columns_only(spark, job, needed):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    lines = [line for line in plan.splitlines() if "Aggregate [" in line and "offset#" in line]
    assert lines
    keys = {part.split("#")[0].strip(" [") for part in lines[0].split("Aggregate [")[1].split("]")[0].split(",")}
    assert keys <= needed | {"topic", "partition", "offset", "record_time"}
