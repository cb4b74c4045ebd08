"""Daily sketches of viewers and view times, which answer for any range of dates without reading events again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.metrics import FINISHED, as_date, date_spine
from marquee.operators.retention import HORIZON, first_view_dates
from marquee.plans import params as P
from marquee.plans import viewing
from marquee.session import new_work_dir
from marquee.sources.tables import stored

# 2**14 kept hashes estimate a distinct count within about 1 %, in 128 KB a day.
USERS_LOG_SIZE = 14
# Rank errors of a view-time quantile stay near 0.7 %.
QUANTILE_SIZE = 400
SKETCHES = "users binary, newcomers binary, view_times binary, date date"


class DailySketches:
    """One row a day in ``folder``: its users, its newcomers (first view on that day), and its view times.

    Users are Theta sketches, which unite over days and intersect with each other.  View times, the
    progress of finished views in seconds, are KLL sketches, which merge.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def update(self, events: DataFrame, first_views: DataFrame) -> None:
        """Replace the days that ``events`` hold, which must be complete days of the fact table.

        A late first view also changes the newcomers of another day; include that day in ``events``.
        """
        user = F.xxhash64("user_id")
        days = events.where("date is not null").groupBy("date").agg(
            F.theta_sketch_agg(user, USERS_LOG_SIZE).alias("users"),
            F.kll_sketch_agg_bigint(F.when(F.col("event_type") == FINISHED, F.col("progress_seconds").cast("long")), QUANTILE_SIZE)
            .alias("view_times"))
        newcomers = first_views.groupBy(F.col("first_date").alias("date")).agg(F.theta_sketch_agg(user, USERS_LOG_SIZE).alias("newcomers"))
        (days.join(newcomers, "date", "left").select("users", "newcomers", "view_times", "date").repartition("date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(self.folder))

    def _days(self, start, end) -> DataFrame:
        days = self.spark.read.schema(SKETCHES).parquet(self.folder)
        return days.where(F.col("date").between(as_date(start), as_date(end)))

    def active_users(self, start, end, period: str) -> DataFrame:
        """Estimated distinct users of each ``period`` (week, month, quarter or year), within the range."""
        return (self._days(start, end).groupBy(F.trunc("date", period).alias("starts_on"))
                .agg(F.theta_sketch_estimate(F.theta_union_agg("users", USERS_LOG_SIZE)).alias("users_estimate"))
                .select(F.lit(period).alias("period"), "starts_on", "users_estimate"))

    def _windows(self, start, end, lengths: tuple[int, ...]) -> DataFrame:
        """The summary of each day that lies in the last ``days`` days before and on each ``date`` of the range."""
        spans = date_spine(self.spark, start, end).select("date", F.explode(F.array(*map(F.lit, lengths))).alias("days"))
        covered = spans.select("date", "days", F.explode(F.sequence(F.date_sub("date", F.col("days") - 1), "date")).alias("day"))
        first = F.date_sub(as_date(start), max(lengths) - 1)
        return covered.join(self._days(first, end).withColumnRenamed("date", "day"), "day", "left")

    def rolling_users(self, start, end, lengths: tuple[int, ...] = (7, 28)) -> DataFrame:
        """Per date, estimated users of the last ``days`` days, and how many of them also came in as many days before.

        Users are about 1 % off; those who returned by about 1 % of the users of both spans together.
        """
        since = F.date_sub(as_date(start), max(lengths))
        united = self._windows(since, end, lengths).groupBy("date", "days").agg(F.theta_union_agg("users", USERS_LOG_SIZE).alias("users"))
        earlier = united.select(F.date_add("date", F.col("days")).alias("date"), "days", F.col("users").alias("before"))
        return united.where(F.col("date") >= as_date(start)).join(earlier, ["date", "days"]).select(
            "date", "days", F.theta_sketch_estimate("users").alias("users_estimate"),
            F.theta_sketch_estimate(F.theta_intersection("users", "before")).alias("returning_estimate"))

    def rolling_view_times(self, start, end, lengths: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
        """Per date, finished views of the last ``days`` days with the median and 95th percentile of their view time."""
        merged = self._windows(start, end, lengths).groupBy("date", "days").agg(F.kll_merge_agg_bigint("view_times").alias("sketch"))
        finished = F.coalesce(F.kll_sketch_get_n_bigint("sketch"), F.lit(0))
        quantile = lambda share: F.when(finished > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)))
        return merged.select("date", "days", finished.alias("finished"), quantile(0.5).alias("median_seconds"), quantile(0.95).alias("p95_seconds"))

    def retention(self, start, end, period: str = "month", horizon: int = HORIZON) -> DataFrame:
        """Estimated newcomers of each period and how many came back 1 to ``horizon`` days after their first view.

        The error grows with the number of users of a day and not with those who return, so small
        overlaps of large days are rough.
        """
        cohorts = self._days(start, end).where("newcomers is not null").select("date", "newcomers")
        later = self._days(start, F.date_add(as_date(end), horizon)).select(F.col("date").alias("later"), "users")
        offset = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("day_number")
        pairs = (cohorts.select("*", offset).withColumn("later", F.date_add("date", F.col("day_number"))).join(later, "later", "left"))
        back = F.coalesce(F.theta_sketch_estimate(F.theta_intersection("newcomers", "users")), F.lit(0))
        sizes = pairs.groupBy(F.trunc("date", period).alias("starts_on"), "day_number").agg(
            F.sum(F.theta_sketch_estimate("newcomers")).alias("newcomers_estimate"), F.sum(back).alias("returned_estimate"))
        return sizes.withColumn("retention", F.col("returned_estimate") / F.col("newcomers_estimate"))

    def view_times(self, start, end, period: str, shares: tuple[float, ...] = (0.5, 0.95)) -> DataFrame:
        """Finished views of each period and quantiles of their view time in seconds, such as ``p50`` and ``p95``."""
        merged = self._days(start, end).groupBy(F.trunc("date", period).alias("starts_on")).agg(
            F.kll_merge_agg_bigint("view_times").alias("sketch"))
        views = F.kll_sketch_get_n_bigint("sketch")
        quantiles = [F.when(views > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(share))).alias(f"p{round(100 * share)}")
                     for share in shares]
        return merged.select("starts_on", views.alias("views"), *quantiles)


def _sketches(spark: SparkSession, root: str, folder: str | None) -> DailySketches:
    """The sketches in ``folder``, or new ones of all events under ``root``."""
    if folder:
        return DailySketches(spark, folder)
    sketches = DailySketches(spark, new_work_dir(spark, "daily-sketches"))
    rows = stored(viewing.events(spark, root, columns=["date", "user_id", "event_type", "progress_seconds"]), "sketched-events")
    sketches.update(rows, first_view_dates(rows))
    return sketches


def active_users_by_period_job(spark, root, start=P.REPORT_START, end=P.REPORT_END, sketches=None):
    """Estimated distinct users of each week, month and quarter."""
    found = _sketches(spark, root, sketches)
    return reduce(DataFrame.unionByName, [found.active_users(start, end, period) for period in ("week", "month", "quarter")])


def approx_retention_by_month_job(spark, root, start=P.REPORT_START, end=P.REPORT_END, sketches=None):
    """Estimated share of each month's newcomers who came back 1 to 7 days later."""
    return _sketches(spark, root, sketches).retention(start, end)


def rolling_active_users_job(spark, root, start=P.REPORT_START, end=P.REPORT_END, sketches=None):
    """Estimated weekly and four-weekly users of every date, and how many of them had been there in the span before."""
    return _sketches(spark, root, sketches).rolling_users(start, end)


def view_time_percentiles_job(spark, root, start=P.REPORT_START, end=P.REPORT_END, sketches=None):
    """Median and 95th percentile of the view time of every date, of its last week and of its last four weeks."""
    return _sketches(spark, root, sketches).rolling_view_times(start, end)
