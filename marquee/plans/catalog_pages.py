"""A catalog stored for paging: rows in ranges of ids, with a rank index that leads to the range of a page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGE_ROWS = 100_000
LISTED = ["id", "name", "price", "stock", "category", "status"]


class CatalogPages:
    """Pages of the products in a folder that ``write`` made.

    The index counts the rows of each id range by status and category.  Running totals of these counts
    tell which ranges hold a page, so a page far into the catalog costs as much as the first one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @classmethod
    def write(cls, products: DataFrame, folder: str) -> CatalogPages:
        """Store the products and their index in a new folder."""
        ranges = max(1, -(-products.count() // RANGE_ROWS))
        (products.select(*LISTED).repartitionByRange(ranges, "id").withColumn("range", F.spark_partition_id())
         .write.partitionBy("range").parquet(f"{folder}/rows"))
        pages = cls(products.sparkSession, folder)
        pages._rows().groupBy("range", "status", "category").agg(F.count("*").alias("rows")).write.parquet(f"{folder}/index")
        return pages

    def _rows(self) -> DataFrame:
        return self.spark.read.schema("id string, name string, price decimal(12,2), stock int, category string, status string, "
                                      "range int").parquet(f"{self.folder}/rows")

    def page(self, status: str | None, category: str | None, page: int = 0, size: int = 20) -> DataFrame:
        """One zero-based page of the filtered catalog ordered by id, each row with the filtered total.

        An empty page still returns the total, as one row with NULL product columns.
        """
        if not 1 <= size <= 100 or page < 0:
            raise ValueError("page must be >= 0 and size between 1 and 100")
        chosen = _equal("status", status) & _equal("category", category)
        counts = self.spark.read.parquet(f"{self.folder}/index").where(chosen).groupBy("range").agg(F.sum("rows").alias("rows"))
        # One row per range of many products, so these running totals fit one task.
        through = F.sum("rows").over(Window.orderBy("range")).alias("through")
        ranks = counts.select("range", "rows", through).withColumn("total", F.max("through").over(Window.partitionBy()))
        first = page * size
        # Each range found holds a row of the page, except that the first one is there for the total alone.
        here = (F.col("through") > first) & (F.col("through") - F.col("rows") < first + size)
        found = ranks.where(here | (F.col("through") == F.col("rows"))).orderBy("range").collect()
        total = found[0].total if found else 0
        held = [row for row in found if row.through > first]
        skipped = first - (held[0].through - held[0].rows) if held else 0
        rows = self._rows().where(F.col("range").isin([row.range for row in held]) & chosen)
        rows = rows.drop("range").orderBy("id").offset(max(skipped, 0)).limit(size)
        totals = self.spark.range(1).select(F.lit(total).cast("long").alias("total"))
        return totals.join(rows, F.lit(True), "left").select(*LISTED, "total")


def _equal(column: str, value: str | None) -> Column:
    return F.lit(True) if value is None else F.col(column) == value
