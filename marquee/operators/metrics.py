"""Daily viewing metrics over the event fact table.

Distinct counts are written as two grouping levels, ``(date, user)`` then ``date``: the first
level pre-aggregates map-side, so a very active account collapses to one row per task before
the shuffle, and the second level moves only one partial row per date and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.events import filter_events
from marquee.schemas import NUMERIC_METRICS, TOP_MOVIES_METRIC

STARTED, FINISHED, LIKED = "VIEW_STARTED", "VIEW_FINISHED", "LIKED"
WATCH_TYPES = ["VIEW_STARTED", "VIEW_FINISHED", "VIEW_PAUSED", "VIEW_RESUMED", "LIKED"]


def as_date(value) -> Column:
    return value if isinstance(value, Column) else F.lit(str(value)).cast("date")


def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row per calendar date from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(as_date(start), as_date(end), F.expr("interval 1 day"))).alias("date"))


def daily_event_stats(events: DataFrame, start, end) -> DataFrame:
    """Per date: distinct users, finished views with their progress sum, and started views.

    One scan feeds the active-user, view-time and conversion metrics.
    """
    per_user = (filter_events(events, start, end)
                .groupBy("date", "user_id")
                .agg(F.count_if(F.col("event_type") == STARTED).alias("started"),
                     F.count_if(F.col("event_type") == FINISHED).alias("finished"),
                     F.sum(F.when(F.col("event_type") == FINISHED, F.col("progress_seconds").cast("long")))
                     .alias("progress")))
    per_day = (per_user.groupBy("date")
               .agg(F.count(F.lit(1)).alias("dau"), F.sum("started").alias("started"),
                    F.sum("finished").alias("finished"), F.sum("progress").alias("progress")))
    spine = date_spine(events.sparkSession, start, end)
    return (spine.join(per_day, "date", "left")
            .select("date",
                    F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
                    F.coalesce("started", F.lit(0)).cast("long").alias("started"),
                    F.coalesce("finished", F.lit(0)).cast("long").alias("finished"),
                    F.coalesce("progress", F.lit(0)).cast("long").alias("progress")))


def _avg_view_time(stats: DataFrame) -> Column:
    return F.when(F.col("finished") > 0, F.col("progress") / F.col("finished")).otherwise(F.lit(0.0))


def _conversion(stats: DataFrame) -> Column:
    return (F.col("finished") / F.greatest(F.col("started"), F.lit(1))).cast("double")


def daily_active_users(events: DataFrame, start, end) -> DataFrame:
    """Distinct users with any event (searches included) per date; 0 for a date without events."""
    return daily_event_stats(events, start, end).select("date", "dau")


def approx_daily_active_users(events: DataFrame, start, end, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of daily distinct users; deterministic and 0 for an empty date."""
    est = (filter_events(events, start, end).groupBy("date")
           .agg(F.approx_count_distinct("user_id", rsd).alias("dau_estimate")))
    return (date_spine(events.sparkSession, start, end).join(est, "date", "left")
            .select("date", F.coalesce("dau_estimate", F.lit(0)).cast("long").alias("dau_estimate")))


def avg_view_time(events: DataFrame, start, end) -> DataFrame:
    """Mean progress of finished views per date, every repeated row counted; 0.0 when none."""
    stats = daily_event_stats(events, start, end)
    return stats.select("date", _avg_view_time(stats).alias("avg_view_time_seconds"))


def view_conversion(events: DataFrame, start, end) -> DataFrame:
    """Finished views divided by max(started views, 1) per date; events, not sessions, count."""
    stats = daily_event_stats(events, start, end)
    return stats.select("date", _conversion(stats).alias("view_conversion"))


def movie_day_viewers(events: DataFrame) -> DataFrame:
    """Per (date, movie): distinct users who started it and the number of start events."""
    per_user = (events.where(F.col("event_type") == STARTED)
                .groupBy("date", "movie_id", "user_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_user.groupBy("date", "movie_id")
            .agg(F.count(F.lit(1)).alias("viewers"), F.sum("n").alias("views")))


def top_movies_daily(events: DataFrame, k: int = 10, start=None, end=None) -> DataFrame:
    """Per date, the ``k`` movies with most distinct starters; ties by movie id (code points).

    The per-date ranking runs as a window with a group limit, so each task keeps only its local
    top ``k`` per date before the shuffle.
    """
    if start is not None:
        events = filter_events(events, start, end)
    ranked = movie_day_viewers(events).withColumn(
        "rank", F.row_number().over(Window.partitionBy("date").orderBy(F.desc("viewers"), "movie_id")))
    return (ranked.where(F.col("rank") <= k)
            .select("date", F.col("rank").cast("int").alias("rank"), "movie_id", "viewers", "views"))


def top_movies_payload(top: DataFrame, spark: SparkSession, start, end) -> DataFrame:
    """Each date's ranked list as one JSON array text; ``[]`` for a date without starts."""
    lists = (top.groupBy("date")
             .agg(F.to_json(F.sort_array(F.collect_list(
                 F.struct("rank", "movie_id", "viewers", "views")))).alias("payload")))
    return (date_spine(spark, start, end).join(lists, "date", "left")
            .select("date", F.coalesce("payload", F.lit("[]")).alias("payload")))


def trending_movies(events: DataFrame, today, days: int = 7, k: int = 10) -> DataFrame:
    """Top ``k`` movies by distinct starters dated on or after ``today - days`` (no upper bound)."""
    since = F.date_sub(as_date(today), days)
    per_user = (events.where((F.col("event_type") == STARTED) & (F.col("date") >= since))
                .select("movie_id", "user_id").distinct())
    top = (per_user.groupBy("movie_id").agg(F.count(F.lit(1)).alias("viewers"))
           .orderBy(F.desc("viewers"), "movie_id").limit(k))
    return top.select(F.row_number().over(Window.orderBy(F.desc("viewers"), "movie_id")).cast("int")
                      .alias("rank"), "movie_id", "viewers")


def movie_viewers(events: DataFrame) -> DataFrame:
    """Who ever started which movie; blank users and movies are left out."""
    named = [F.trim(F.regexp_replace(c, r"\s", " ")) != "" for c in ("user_id", "movie_id")]
    return events.where((F.col("event_type") == STARTED) & named[0] & named[1]).select("user_id", "movie_id").distinct()


def co_watched_movies(started: DataFrame, top: int = 10, block_movies: int = 1000) -> DataFrame:
    """Per movie, the others with the most similar audience, from the rows of ``movie_viewers``.

    Similarity is the share of viewers of either movie who started both.  A user counts once per pair of
    movies.  The movies of a user who started very many are split into blocks, and each two blocks meet
    apart from the others, so that the pairs of one user spread over tasks.  Each task adds up its pairs before
    the shuffle.  A pair is counted in one direction and mirrored afterwards.
    """
    viewers = started.groupBy("movie_id").agg(F.count(F.lit(1)).alias("viewers"))
    blocks = started.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block_movies).cast("int").alias("blocks"))
    own = started.join(blocks, "user_id").withColumn("own", F.pmod(F.xxhash64("movie_id"), F.col("blocks")).cast("int"))
    left = own.select("user_id", "movie_id", F.col("own").alias("low"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("high"))
    right = own.select("user_id", F.col("movie_id").alias("other_movie_id"), F.explode(F.sequence(F.lit(0), "own")).alias("low"), F.col("own").alias("high"))
    pairs = (left.join(right, ["user_id", "low", "high"]).where("low < high or movie_id < other_movie_id")
             .groupBy(F.least("movie_id", "other_movie_id").alias("movie_id"), F.greatest("movie_id", "other_movie_id").alias("other_movie_id"))
             .agg(F.count(F.lit(1)).alias("common_viewers")).join(viewers, "movie_id")
             .join(viewers.select(F.col("movie_id").alias("other_movie_id"), F.col("viewers").alias("other_viewers")), "other_movie_id"))
    pairs = pairs.select("movie_id", "other_movie_id", "common_viewers", (
        F.col("common_viewers") / (F.col("viewers") + F.col("other_viewers") - F.col("common_viewers"))).alias("similarity"))
    both = pairs.unionByName(pairs.select(F.col("movie_id").alias("other_movie_id"), F.col("other_movie_id").alias("movie_id"),
                                          "common_viewers", "similarity"))
    best = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "other_movie_id")
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("movie_id", "rank", "other_movie_id", "common_viewers", "similarity"))


def movie_feed(started: DataFrame, similar: DataFrame, top: int = 20, similar_top: int = 10) -> DataFrame:
    """Per user, the movies not started yet that gather most points from the movies they did start.

    ``started`` are the rows of ``movie_viewers`` and ``similar`` those of ``co_watched_movies``: a movie gives its
    most similar one ``similar_top`` points, the next one less each.  The rows made per user are bounded by
    ``similar_top`` times the user's movies.
    """
    points = similar.select("movie_id", F.col("other_movie_id").alias("next_id"), (F.lit(similar_top + 1) - F.col("rank")).alias("points"))
    offers = (started.join(points, "movie_id").groupBy("user_id", F.col("next_id").alias("movie_id"))
              .agg(F.sum("points").cast("long").alias("points")).join(started, ["user_id", "movie_id"], "left_anti"))
    best = Window.partitionBy("user_id").orderBy(F.desc("points"), "movie_id")
    return (offers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("user_id", "rank", "movie_id", "points"))


def movie_engagement(events: DataFrame) -> DataFrame:
    """Lifetime starts, finishes, likes, distinct starters and completion ratio per movie."""
    per_user = (events.where(F.col("event_type").isin(WATCH_TYPES))
                .groupBy("movie_id", "user_id")
                .agg(F.count_if(F.col("event_type") == STARTED).alias("starts"),
                     F.count_if(F.col("event_type") == FINISHED).alias("finishes"),
                     F.count_if(F.col("event_type") == LIKED).alias("likes")))
    per_movie = (per_user.groupBy("movie_id")
                 .agg(F.sum("starts").alias("starts"), F.sum("finishes").alias("finishes"),
                      F.sum("likes").alias("likes"), F.count_if(F.col("starts") > 0).alias("viewers")))
    return per_movie.select(
        "movie_id", F.col("starts").cast("long").alias("starts"),
        F.col("finishes").cast("long").alias("finishes"), F.col("likes").cast("long").alias("likes"),
        F.col("viewers").cast("long").alias("viewers"),
        (F.col("finishes") / F.greatest(F.col("starts"), F.lit(1))).cast("double").alias("completion"))


def approx_movie_reach(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct starters per (calendar month, movie)."""
    return (events.where(F.col("event_type") == STARTED)
            .groupBy(F.trunc("date", "month").alias("month"), "movie_id")
            .agg(F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).cast("long")
                 .alias("reach_estimate")))


def metric_rows(stats: DataFrame, retention: DataFrame, payload: DataFrame, computed_at) -> DataFrame:
    """Six metric rows per date: five numbers and the ranked-list payload."""
    joined = stats.join(retention.select("date", "retention_d1", "retention_d7"), "date", "left") \
        .join(payload, "date", "left")
    numbers = {
        "dau": F.col("dau").cast("double"),
        "avg_view_time_seconds": _avg_view_time(stats),
        "view_conversion": _conversion(stats),
        "retention_d1": F.coalesce("retention_d1", F.lit(0.0)),
        "retention_d7": F.coalesce("retention_d7", F.lit(0.0)),
    }
    entries = [F.struct(F.lit(name).alias("metric_name"), numbers[name].alias("metric_value"),
                        F.lit(None).cast("string").alias("metric_json")) for name in NUMERIC_METRICS]
    entries.append(F.struct(F.lit(TOP_MOVIES_METRIC).alias("metric_name"),
                            F.lit(None).cast("double").alias("metric_value"),
                            F.coalesce("payload", F.lit("[]")).alias("metric_json")))
    ts = computed_at if isinstance(computed_at, Column) else F.lit(str(computed_at)).cast("timestamp")
    return (joined.select("date", F.explode(F.array(*entries)).alias("m"))
            .select("date", "m.metric_name", "m.metric_value", "m.metric_json",
                    ts.alias("computed_at")))


def daily_metrics(events: DataFrame, start, end, computed_at, first_views: DataFrame | None = None) -> DataFrame:
    """The six metric rows per date that the dashboard, the metric store and the export read.

    ``first_views`` may supply a maintained first-view table; by default it is derived from
    ``events``, which must then cover all history.
    """
    from marquee.operators.retention import retention_d1_d7

    spark = events.sparkSession
    stats = daily_event_stats(events, start, end)
    retention = retention_d1_d7(events, start, end, first_views)
    payload = top_movies_payload(top_movies_daily(events, start=start, end=end), spark, start, end)
    return metric_rows(stats, retention, payload, computed_at)
